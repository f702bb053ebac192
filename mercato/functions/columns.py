"""Column expressions shared by the pipelines.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: one hour before ``start`` is -1.

    ``datediff`` and ``timestampdiff(DAY)`` truncate towards zero, which turns
    that hour into 0, so the microsecond difference is floored instead.
    """
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def seeded_hash(*parts: str | Column) -> Column:
    """First 8 hex digits of ``md5(concat(parts))`` read as an unsigned number.

    A stable hash for folds, splits and samples that any engine with ``md5``
    reproduces; ``parts`` are concatenated as text.
    """
    text = F.concat(*[col_(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def date_parts(date: str | Column, prefix: str = "") -> dict[str, Column]:
    """Calendar year, month, ISO week, day of month and weekday (Monday = 0)."""
    d = col_(date)
    return {
        f"{prefix}year": F.year(d),
        f"{prefix}month": F.month(d),
        f"{prefix}week": F.weekofyear(d),
        f"{prefix}day": F.dayofmonth(d),
        f"{prefix}dayofweek": F.weekday(d),
    }


def parse_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text such as ``2023-12-18 00:00:00`` to a timestamp without time zone."""
    return F.to_timestamp_ntz(col_(c), F.lit(fmt))
