"""Prepare the ``documents`` table for training: filter, deduplicate, decontaminate and pack it.

Each stage reads what the one before it wrote, so a failed run can go on from the last stage's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.decontamination import remove_passages
from postpulse.llm.language import keep_known_languages
from postpulse.llm.line_duplicates import drop_repeated_lines
from postpulse.llm.near_duplicates import keep_one_of_each_group
from postpulse.llm.packing import pack_documents
from postpulse.llm.rows import corpus, stored
from postpulse.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels; those without letters or like none of them go."""
    return keep_known_languages(spark, docs, sf_dir)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of equal lines or similar long ones; documents that consist of such lines only go."""
    return drop_repeated_lines(spark, docs, sf_dir)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(spark, docs, sf_dir)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Benchmark passages are cut out; documents that are mostly such passages go."""
    return remove_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of what is left, in pieces that fill training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known languages", known_languages),
    ("unrepeated lines", unrepeated_lines),
    ("distinct documents", distinct_documents),
    ("without benchmarks", without_benchmarks),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the files of the one before it."""
    docs = corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
