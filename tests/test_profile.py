"""Data-quality counts stay right when equal rows are dealt out to many tasks."""

import re

from pyspark.sql import functions as F

from mercato.operators import profile


def test_repeated_rows_are_found_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(profile, "VALUES_PER_TASK", 20, raising=False)
    # Each of 25 rows four times.
    rows = spark.range(100).select((F.col("id") % 25).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id") % 25).alias("b"))
    found = profile.quality_report(rows, "t")
    assert sorted(tuple(r) for r in found.collect()) == [("t", "a", 100, 75, 0), ("t", "b", 100, 75, 20)]
    # 200 values, 20 a task.
    assert re.search(r"hashpartitioning\(a#\d+L?, b#\d+L?, 11\)", found._jdf.queryExecution().toString())
