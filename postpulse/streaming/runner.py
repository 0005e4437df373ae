"""Starting stream writers and waiting for them.

``Trigger`` describes when micro-batches run: continuously every N seconds in production, or
``available_now`` to process everything readable and stop (used by reports and tests).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.sources import batches


@dataclass(frozen=True)
class Trigger:
    available_now: bool = True
    interval_seconds: int | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.interval_seconds:
            return writer.trigger(processingTime=f"{int(self.interval_seconds)} seconds")
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer


AVAILABLE_NOW = Trigger()


def snapshot_writer(stream, out_dir: str, checkpoint: str, mode: str = "complete") -> DataStreamWriter:
    """Write each micro-batch's result (the whole table in complete mode) as one committed batch.

    Batch ids are the stream's own, so a batch replayed after a failure is written once.
    """
    def save(batch_df, batch_id):
        batches.write_batch(batch_df, out_dir, batch_id)

    return (stream.writeStream.outputMode(mode).foreachBatch(save)
            .option("checkpointLocation", checkpoint))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; when one fails, stop the others and raise its error."""
    try:
        pending = list(queries)
        while pending:
            for q in list(pending):
                if q.awaitTermination(0.5) or not q.isActive:
                    pending.remove(q)
                    if q.exception() is not None:
                        raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def start_together(writers: list[tuple[DataStreamWriter, str | None]], trigger: Trigger = AVAILABLE_NOW) -> None:
    """Start writers, each with its path if it has one, and wait for them; if any fails, even at its start, the others stop."""
    queries: list[StreamingQuery] = []
    try:
        for writer, path in writers:
            queries.append(trigger.apply(writer).start(path) if path else trigger.apply(writer).start())
    except Exception:
        for query in queries:
            query.stop()
        raise
    await_all(queries)


def run(writer: DataStreamWriter, trigger: Trigger = AVAILABLE_NOW, path: str | None = None) -> StreamingQuery:
    """Start one writer and, for ``available_now``, wait until it has caught up."""
    query = trigger.apply(writer).start(path) if path else trigger.apply(writer).start()
    if trigger.available_now and not trigger.interval_seconds:
        await_all([query])
    return query
