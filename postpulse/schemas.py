"""Record layouts shared by producers and consumers. Every field is nullable."""

from pyspark.sql import types as T

# A post as published to a community topic.
POST = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("authorName", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
])

# A flat comment.
COMMENT = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("author", T.StringType()),
])

# A row of the stored-post table.
STORED = T.StructType([
    T.StructField("local_id", T.LongType()),
    T.StructField("reddit_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
])

# A message as a topic reader sees it.
ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

STORED_COLUMNS = [f.name for f in STORED.fields]
