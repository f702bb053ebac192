"""Shared pieces of the ``(spark, data_dir)`` job entry points."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mercato.session import new_run_dir
from mercato.sources.tables import read_tables

log = logging.getLogger("mercato")


def inputs(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *names)


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def report(job: str, **values) -> None:
    """Log a job's headline figures (validation scores, counts)."""
    log.warning("%s: %s", job, ", ".join(f"{k}={v}" for k, v in values.items()))
