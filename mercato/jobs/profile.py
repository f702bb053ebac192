"""Input profiling and event ingest jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs.common import run_dir
from mercato.operators.profile import integer_profile, quality_report
from mercato.sources.events import ingest_events
from mercato.sources.schemas import AUCTION_TABLES, RETAIL_TABLES
from mercato.sources.tables import read_table

INPUT_TABLES = [*RETAIL_TABLES, *AUCTION_TABLES]


def narrow_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and narrowest integer type of every integer column of the inputs."""
    parts = [integer_profile(read_table(spark, data_dir, t), t) for t in INPUT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, repeated-row and per-column null counts of every input."""
    parts = [quality_report(read_table(spark, data_dir, t), t) for t in INPUT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed watch, bid and sale events stored by kind and event date; untimed rows quarantined."""
    return ingest_events(spark, data_dir, run_dir(spark, "event_log_ingest"))
