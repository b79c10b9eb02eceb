"""Named jobs.  Each public job is a function ``job(spark, data_dir) -> DataFrame``
that reads the rating tables under ``data_dir`` and returns its result."""
