"""What tasks and stored steps leave behind in memory and on disk."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from postpulse.llm.rows import stored, tidy


def _resident() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096


def test_a_task_gives_its_memory_back():
    if not Path("/proc/self/statm").exists():
        pytest.skip("needs Linux to tell a process's memory")
    kept = []

    def run(batches):
        blocks = [b"x" * (60_000 + i % 7) for i in range(3000)]
        kept.append(b"x" * 60_000)  # lies above the others, so the heap cannot just be cut off below it
        yield len(blocks)

    before = _resident()
    assert list(tidy(run)([])) == [3000]
    assert _resident() - before < 60_000_000


def _shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_storing_rows_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = stored(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert rows.count() == 1000
