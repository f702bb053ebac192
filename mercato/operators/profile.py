"""Table profiling: integer ranges with their narrowest type, and data-quality counts.

Wide tables (more than ``WIDE`` integer columns, such as one column per day)
are profiled in long form: their integer columns are packed into one array,
exploded with the position, and aggregated per position.  That keeps the
plan to a handful of expressions however many columns there are, where one
aggregate expression per column would make a plan (and generated code) that
grows with the width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.joins import attach_scalars

# Integer types from narrowest to widest with their value ranges.
INTEGER_RANGES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]
WIDE = 64
#: Values of the rows that one task compares to find repeated ones.
VALUES_PER_TASK = 1_000_000
_INTEGERS = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def _integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGERS)]


def _names_at(cols: list[str], pos: str) -> F.Column:
    return F.element_at(F.array(*[F.lit(c) for c in cols]), F.col(pos) + 1)


def _ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, min_value, max_value)`` per integer column."""
    if len(cols) > WIDE:
        packed = df.select(F.posexplode(F.array(*[F.col(c).cast("bigint") for c in cols])).alias("_pos", "_v"))
        agg = packed.groupBy("_pos").agg(F.min("_v").alias("min_value"), F.max("_v").alias("max_value"))
        return agg.select(_names_at(cols, "_pos").alias("column_name"), "min_value", "max_value")
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("bigint")).alias(f"{c}__min"), F.max(F.col(c).cast("bigint")).alias(f"{c}__max")]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for c in cols
    ])
    return df.agg(*aggs).select(F.inline(rows))


def integer_profile(df: DataFrame, table: str) -> DataFrame:
    """Per integer column: min, max and the narrowest type whose range *strictly* contains both.

    127 needs ``smallint``; all three are null for a column without values.
    """
    cols = _integer_columns(df)
    schema = "table_name string, column_name string, min_value bigint, max_value bigint, narrow_type string"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = F.col("min_value"), F.col("max_value")
    narrow = F.lit(None).cast("string")
    for name, tmin, tmax in reversed(INTEGER_RANGES):
        inside = (lo > F.lit(tmin).cast("bigint")) & (hi < F.lit(tmax).cast("bigint"))
        narrow = F.when(inside, F.lit(name)).otherwise(narrow)
    return _ranges(df, cols).select(
        F.lit(table).alias("table_name"), "column_name", "min_value", "max_value", narrow.alias("narrow_type")
    )


def narrow_integer_types(df: DataFrame) -> DataFrame:
    """Cast integer columns to their narrowest strictly containing type (one aggregation, one select).

    Only the per-column profile (one row per column) reaches the driver.
    """
    prof = {r["column_name"]: r["narrow_type"] for r in integer_profile(df, "t").collect()}
    return df.select(*[F.col(c).cast(prof[c]).alias(c) if prof.get(c) else F.col(c) for c in df.columns])


def quality_report(df: DataFrame, table: str) -> DataFrame:
    """Per column: the table's row count, repeated-row count and the column's null count.

    Nulls are counted where the rows are read.  Only to find repeated rows are
    they dealt out by all their values (wide integer blocks packed into one
    array), to as many tasks as the number of values asks for, so no task has
    to remember more rows when the table grows.
    """
    ints = _integer_columns(df)
    packed_cols = ints if len(ints) > WIDE else []
    scalars = [c for c in df.columns if c not in packed_cols]
    view = df.select(*scalars, *([F.array(*[F.col(c) for c in packed_cols]).alias("_packed")] if packed_cols else []))
    n_rows = df.count()
    dealt = view.repartition(1 + n_rows * len(df.columns) // VALUES_PER_TASK, *view.columns)

    per_col = []
    if scalars:
        nulls = view.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in scalars])
        per_col.append(nulls.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in scalars
        ]))))
    if packed_cols:
        cells = view.select(F.posexplode("_packed").alias("_pos", "_v"))
        nulls = cells.groupBy("_pos").agg(F.count_if(F.col("_v").isNull()).alias("n_null"))
        per_col.append(nulls.select(_names_at(packed_cols, "_pos").alias("column_name"), "n_null"))
    cols = per_col[0]
    for extra in per_col[1:]:
        cols = cols.unionByName(extra)
    return attach_scalars(cols, dealt.distinct().agg(F.count(F.lit(1)).alias("_distinct"))).select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        (F.lit(n_rows) - F.col("_distinct")).cast("bigint").alias("n_repeated"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
    )
