"""Keyword and sentiment analytics over forum posts, comments and message topics on Spark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions shared by
batch jobs and Structured Streaming queries:

* ``functions``  column expressions: payload decoding, time parsing, keyword patterns, sentiment.
* ``operators``  multi-row operators: latest-row dedup, skew-safe ranking, aggregates, comments.
* ``sources``    tables, message topics (Kafka or Parquet folders) and the stored-post table.
* ``streaming``  long-running queries: keyword relay, sentiment feed and totals, store consumer.
* ``plans``      the named jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
