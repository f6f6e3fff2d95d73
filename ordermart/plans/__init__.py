"""Runnable jobs.

Each job takes ``(spark, raw_dir)``, where ``raw_dir`` holds the six raw
exports as ``<table>.parquet``, and returns a DataFrame.  Jobs that publish
store their tables under the shared folder named by ``spark.checkpoint.dir``.
Where the result can be stated in plain SQL, a constant ``*_SQL`` beside the
job gives it over the raw tables (as views named after them); the tests run
it and compare.
"""
