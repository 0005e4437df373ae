"""Near-duplicate documents by MinHash: one permutation, optimal densification, banded buckets.

Documents with equal sets of word shingles form one class at once. For the rest, one hash of each
shingle fills a signature: its bins keep their smallest values, and empty bins borrow from others. Classes
whose signatures agree in a whole band meet in a bucket. There each is paired with the bucket's hub
only, and a pair counts as a link once the full sets confirm it.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.components import apart, confirmed, connected_components, star_pairs
from postpulse.llm.rows import add_columns, corpus, stored, text_bytes
from postpulse.llm.word_windows import mixed, shingles

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in per cent of the union of their sets.
SIMILARITY = 75
#: At the least similarity a pair misses all 32 bands of 4 bins in five of a million cases.
BANDS, BAND_BINS = 32, 4
_BINS = BANDS * BAND_BINS


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bin all bins in the random order in which it asks them for a value, itself first."""
    order = np.random.default_rng(3).random((_BINS, _BINS))
    np.fill_diagonal(order, -1)
    return np.argsort(order, axis=1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, sorted distinct ``hashes`` given; empty bins take that of their first filled lender."""
    bins = (hashes >> np.uint64(64 - _BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    values, full = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    values[filled], full[filled] = hashes[first], True
    empty = np.flatnonzero(~full)
    lenders = _lenders()[empty]
    values[empty] = values[lenders[np.arange(len(empty)), full[lenders].argmax(axis=1)]]
    return values


def buckets(hashes: np.ndarray) -> np.ndarray:
    """One bucket for each band of the signature."""
    bands = signature(hashes).reshape(BANDS, BAND_BINS)
    code = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        code = mixed(code ^ column) + np.uint64(1)
    return code.view(np.int64)


def _sketch(documents: DataFrame, words: int) -> DataFrame:
    """``n_shingles``, the digest of the set (null if empty) and its buckets, for each document."""

    def start():
        def work(batch):
            sets = [shingles(text.lower(), words) for text in text_bytes(batch)]
            return [pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([buckets(s) if len(s) else None for s in sets], pa.list_(pa.int64()))]

        return work

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    return add_columns(rows, "n_shingles long, item binary, buckets array<long>", start, drop=("text",))


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``item`` and ``shingles`` of the classes whose representatives ``wanted`` names."""

    def start():
        def work(batch):
            sets = [shingles(text.lower(), words) for text in text_bytes(batch)]
            return [pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

        return work

    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.xxhash64("d.text") == F.col("w.text_code"))
    texts = documents.select("doc_id", "text").alias("d").join(wanted.alias("w"), same, "left_semi").select("text")
    return add_columns(texts, "item binary, shingles array<long>", start, drop=("text",)).dropDuplicates(["item"])


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents(doc_id, text)``.

    A document's set holds its distinct runs of ``words`` lower-case words, or all its words if it has fewer. Documents are
    linked if their sets share ``similarity`` per cent of their union; ``component_id`` is the smallest id that links lead
    to, and only that document is ``kept``. A null or blank text has an empty set and is linked with nothing.
    """
    sketches = stored(_sketch(documents, words), "sketches")
    classes = sketches.where("item IS NOT NULL").groupBy("item").agg(
        F.min(F.struct("doc_id", "text_code")).alias("first"), F.count("*").alias("copies"), F.min("buckets").alias("buckets"))
    posts = classes.select("item", "copies", F.posexplode("buckets").alias("band", "bucket"))
    # In every other band the most copied text is the hub, as it is likely the origin of the others; elsewhere any may be.
    priority = F.struct(F.when(F.col("band") % 2 == 0, F.col("copies")).otherwise(0), F.xxhash64("item", "band"))
    pairs = stored(star_pairs(posts, priority), "pairs")
    involved = pairs.select("item").union(pairs.select("hub")).distinct()
    sets = stored(_full_sets(documents, classes.join(involved, "item", "left_semi").select("first.*"), words), "shingles")

    # The hub that an item met most often decides most cases; other pairs matter only between components.
    likely = pairs.groupBy("item").agg(F.max(F.struct("met", "hub"))["hub"].alias("hub"))
    links = stored(confirmed(likely, sets, similarity), "links")
    components = connected_components(links)
    links = links.union(stored(confirmed(apart(pairs, components), sets, similarity), "links"))
    components = connected_components(links)
    # Once more with the best linked item of each bucket as its hub, for large groups whose origin was no hub so far.
    degrees = links.union(links.select("b", "a")).groupBy("a").agg(F.count("*").alias("degree")).withColumnRenamed("a", "item")
    shared = posts.join(involved, "item", "left_semi").join(degrees, "item", "left")
    again = star_pairs(shared, F.struct(F.coalesce("degree", F.lit(0)), F.xxhash64("item"))).join(pairs, ["item", "hub"], "left_anti")
    more = stored(confirmed(apart(again, components), sets, similarity), "links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    roots = classes.select("item", "first.doc_id").join(components, "item", "left").withColumn("root", F.coalesce("root", "item"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = sketches.join(roots.select("item", "root").join(smallest, "root").select("item", "component_id"), "item", "left")
    component = F.when(F.col("item").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(corpus(spark, tables_dir, "doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; repeated rows count once."""
    kept = near_duplicates(documents).where("kept").select(F.col("doc_id").alias("kept_id"))
    same = documents["doc_id"].eqNullSafe(F.col("kept_id"))
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
