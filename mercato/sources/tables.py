"""Readers for the retail and auction inputs.

Each table lives at ``{data_dir}/{name}.parquet`` and is read with its declared
schema.  The wide sales table and the forecast form are declared from the
number of day (``d_k``) and step (``F k``) columns the file holds, which is
footer metadata, so no data is scanned to declare them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from mercato.sources import schemas

_DAY = re.compile(r"^d_(\d+)$")
_STEP = re.compile(r"^F(\d+)$")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _count_numbered(spark: SparkSession, path: str, pattern: re.Pattern) -> int:
    numbers = [int(m.group(1)) for c in spark.read.parquet(path).columns if (m := pattern.match(c))]
    if not numbers:
        raise ValueError(f"{path} has no numbered columns matching {pattern.pattern}")
    if sorted(numbers) != list(range(1, max(numbers) + 1)):
        raise ValueError(f"{path}: numbered columns are not contiguous from 1")
    return max(numbers)


def history_days(spark: SparkSession, data_dir: str) -> int:
    """Number of history day columns in the wide sales table."""
    return _count_numbered(spark, table_path(data_dir, "store_sales"), _DAY)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    path = table_path(data_dir, name)
    if name == "store_sales":
        schema = schemas.store_sales_schema(history_days(spark, data_dir))
    elif name == "forecast_template":
        schema = schemas.forecast_template_schema(_count_numbered(spark, path, _STEP))
    else:
        schema = schemas.FIXED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
