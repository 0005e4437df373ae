"""Streams give the same rows for a table in one file and in a folder of several."""

from __future__ import annotations

import os

import pytest
from conftest import normalized_rows, tables_dir
from pyspark.sql import functions as F

from postpulse.functions import payload as pl
from postpulse.functions.keywords import valid_keywords
from postpulse.plans import streams


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name in ("topic_messages", "stored_posts", "lexicon"):
        spark.read.parquet(os.path.join(tables_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", [streams.topic_union_read, streams.topic_minute_counts])
def test_folder_equals_file(spark, folder, job):
    expected = normalized_rows(job(spark, tables_dir("sf0.001")).collect())
    assert expected and normalized_rows(job(spark, folder).collect()) == expected


# The payloads are made up for the tests.
@pytest.mark.parametrize("text", ['{"title":"a"} junk}', '{"title":"a"}{"title":"b"}', '{"title":"a"},{"title":"b"}', '[{"title":"a"}]', '{"title":"a"'])
def test_text_beyond_one_object_is_malformed(spark, text):
    assert spark.range(1).select(pl.json_object(F.lit(text)).isNull()).first()[0]


def test_time_without_date_is_none(spark):
    times = [spark.range(1).select(pl.iso_text_to_timestamp(F.lit(t))).first()[0] for t in ("T12:30:00", "2026-03-01T12:30:00")]
    assert times[0] is None and times[1] is not None


def test_keywords_must_be_valid_one_by_one(spark):
    with pytest.raises(ValueError):
        valid_keywords(spark, ["a)|(b"])
