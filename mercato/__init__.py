"""mercato: Spark jobs for retail demand forecasting and auction recommendation.

The package is organised by role:

* ``sources``   -- declared schemas, table readers and writers.
* ``functions`` -- column expressions (dates, hashes, safe ratios).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the retail and auction pipelines built from operators.
* ``streaming`` -- Structured Streaming jobs over the event logs.
* ``jobs``      -- one ``(spark, data_dir)`` entry point per job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
