"""Named jobs. Each takes ``(spark, tables_dir)`` plus optional parameters and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``submissions.parquet`` and so on).
"""
