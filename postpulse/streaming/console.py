"""Printing results for people watching a job: the console sink for streams, ``show`` for batches.

Only small result tables belong here (totals per label, counts per window); the console sink
brings every emitted row to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postpulse.streaming.runner import AVAILABLE_NOW, Trigger, run


def start_console(stream: DataFrame, output_mode: str, checkpoint: str, truncate: bool = False,
                  num_rows: int = 100, trigger: Trigger = AVAILABLE_NOW):
    """Print each micro-batch's output (``append`` or ``complete``) to standard output."""
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("truncate", str(truncate).lower()).option("numRows", num_rows)
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)
