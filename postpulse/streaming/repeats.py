"""A relay that does not repeat itself: a payload published again soon after it was sent is held back.

Equal payloads of one topic are gone through in the order of their times, and one is sent unless the last one sent is too recent. So
a message can be judged only when none from before it can still arrive. With a bound on lateness, the stream keeps the
messages of each payload until the watermark has passed them, and forgets the payload once nothing can repeat it. Without one,
the stream gathers the matching messages, and they are judged when it has caught up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from postpulse.sources.batches import path_exists
from postpulse.sources.topics import read_topics
from postpulse.streaming.relay import filter_and_encode
from postpulse.streaming.runner import AVAILABLE_NOW, Trigger, run

SENT = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                     T.StructField("offset", T.LongType()), T.StructField("value", T.StringType())])
_KEPT = T.StructType([*SENT.fields, T.StructField("payload", T.StringType()), T.StructField("timestamp", T.TimestampType())])
# Of one payload: its relayed form, when it was last sent (microseconds), and the messages not judged yet.
_STATE = "value string, last long, times array<long>, partitions array<int>, offsets array<long>"


def _kept(spark: SparkSession, source, keywords: list[str], topics) -> DataFrame:
    messages = read_topics(spark, source, topics, stream=True).withColumn("payload", F.sha2("value", 256))
    return filter_and_encode(messages, keywords, ("payload",))


def without_repeats(kept: DataFrame, hold_seconds: int) -> DataFrame:
    """The rows of ``kept`` to send. Equal payloads pass through one task in order, which remembers only the last time sent."""
    hold = hold_seconds * 1_000_000

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payload = last = None
        for batch in batches:
            sent = []
            for topic, digest, at in zip(*(batch.column(name).to_pylist() for name in ("topic", "payload", "at"))):
                if (topic, digest) != payload:
                    payload, last = (topic, digest), None
                sent.append(last is None or at - last >= hold)
                last = at if sent[-1] else last
            yield batch.filter(pa.array(sent, pa.bool_())).select(["topic", "partition", "offset"])

    line = kept.select("topic", "payload", F.unix_micros("timestamp").alias("at"), "partition", "offset")
    ordered = line.repartition("topic", "payload").sortWithinPartitions("topic", "payload", "at", "partition", "offset")
    return kept.join(ordered.mapInArrow(judge, "topic string, partition int, offset long"), ["topic", "partition", "offset"], "left_semi").select(SENT.names)


def _judged_in_time(hold_seconds: int):
    hold = hold_seconds * 1_000_000

    def judge(key, frames, state):
        value, last, *waiting = state.get if state.exists else (None, None, [], [], [])
        rows = list(zip(*waiting))
        for frame in frames:
            rows += zip(frame["at"].tolist(), frame["partition"].tolist(), frame["offset"].tolist())
            value = frame["value"].iloc[0] if len(frame) else value
        passed = state.getCurrentWatermarkMs()
        sent, left = [], []
        for row in sorted(rows):
            if row[0] >= passed * 1000:
                left.append(row)
            elif last is None or row[0] - last >= hold:
                sent.append(row)
                last = row[0]
        due = left[0][0] // 1000 + 1 if left else None if last is None else (last + hold) // 1000 + 1
        if due is None or (not left and due <= passed):
            state.remove()
        else:
            state.update((value, last, *([list(x) for x in zip(*left)] or ([], [], []))))
            state.setTimeoutTimestamp(max(due, passed + 1))
        yield pd.DataFrame({"topic": [key[0]] * len(sent), "partition": [r[1] for r in sent], "offset": [r[2] for r in sent], "value": [value] * len(sent)})

    return judge


def start_repeat_free_relay(spark: SparkSession, source, sink: str, checkpoint: str, keywords: list[str], topics=None, hold_seconds: int = 86_400,
                            lateness: str | None = None, trigger: Trigger = AVAILABLE_NOW):
    """Relay matching messages to the file topic ``sink``, a payload at most once in ``hold_seconds``.

    ``lateness`` is how late a message may arrive and still be judged rightly. Without it the trigger must end by itself.
    """
    kept = _kept(spark, source, keywords, topics)
    if lateness is not None:
        groups = kept.withWatermark("timestamp", lateness).withColumn("at", F.unix_micros("timestamp")).groupBy("topic", "payload")
        sent = groups.applyInPandasWithState(_judged_in_time(hold_seconds), SENT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
        return run(sent.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint), trigger, sink)
    if not trigger.available_now or trigger.interval_seconds:
        raise ValueError("a relay that never ends needs a bound on lateness")
    query = run(kept.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint), trigger, f"{checkpoint}-kept")
    sent = without_repeats(spark.read.schema(_KEPT).parquet(f"{checkpoint}-kept"), hold_seconds)
    if path_exists(spark, sink):  # what an earlier run sent stays sent
        sent = sent.join(spark.read.schema(SENT).parquet(sink), ["topic", "partition", "offset"], "left_anti")
    sent.write.mode("append").parquet(sink)
    return query
