"""One ``(spark, data_dir)`` entry point per job."""
