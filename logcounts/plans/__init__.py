"""Named jobs, each ``(spark, data_dir) -> DataFrame``, grouped by subject."""
