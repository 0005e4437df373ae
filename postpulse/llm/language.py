"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, with word edges) of a
language in order of frequency. A document gets the language whose profile is the least out of
place: for each of the document's own most frequent n-grams, how many ranks apart the two lists
hold it, and the profile's full length where the language does not list it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.rows import add_columns, corpus, remainder, small

UNDETERMINED = "und"
PROFILE_SIZE = 300
#: About so many labelled documents of each language are read to learn its profile.
SAMPLE_PER_LANGUAGE = 2000
#: Documents that resemble their best profile less than this are in none of the known languages.
MIN_SCORE = 0.2

_EDGE = 32
_BITS = 21  # of a Unicode code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a word edge if it is none."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else _EDGE for i in range(0x110000)], np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text, most frequent first (ties by n-gram), and their counts."""
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    letters = letters[np.concatenate(([True], (letters[1:] != _EDGE) | (letters[:-1] != _EDGE)))]
    if len(letters) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = letters[:-1] << _BITS | letters[1:]
    triples = (pairs[:-1] << _BITS | letters[2:])[letters[1:-1] != _EDGE]
    grams, counts = np.unique(np.concatenate((letters[letters != _EDGE], pairs, triples)), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


def learn_profiles(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of each ``lang`` of ``labelled(text, lang)``, from a sample of bounded size.

    Rows without a text or a language teach nothing; without any labelled row there are no profiles.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    sample = labelled.sampleBy("lang", {k: min(1.0, sample_per_language / n) for k, n in counts.items()}, seed=1)

    def count(batches):
        for batch in small(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                grams, n = ngrams(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    totals = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.where(F.col("rank") <= size).collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def _classifier(profiles: dict[str, list[int]], size: int) -> Callable[[str], tuple[str, float]]:
    languages = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[k], np.int64) for k in languages] or [np.empty(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(languages)), size)  # the last row stands for n-grams of no profile
    for column, language in enumerate(languages):
        ranks[np.searchsorted(known, profiles[language]), column] = np.arange(len(profiles[language]))

    def classify(text: str) -> tuple[str, float]:
        grams = ngrams(text)[0][:size]
        if not len(grams) or not languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        own = np.arange(len(grams))[:, None]
        distance = np.where(ranks[at] < size, np.abs(ranks[at] - own), size).sum(axis=0)
        best = int(np.argmin(distance))
        return languages[best], 1.0 - float(distance[best]) / (size * len(grams))

    return classify


def identify_languages(documents: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0: nothing in common with the profile, 1: the same ranks).

    Only ``text`` is looked at, and all of it. A null text, or one without a letter, is ``und`` with score 0,
    and so is every text if there are no profiles. Equal distances go to the first language by name.
    """

    def start():
        classify = _classifier(profiles, size)

        def work(batch):
            found = [classify(text or "") for text in batch.column("text").to_pylist()]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return work

    return add_columns(documents, "lang_pred string, score double", start)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    held_out = remainder("doc_id", 4) == 2
    profiles = learn_profiles(corpus(spark, tables_dir, "doc_id", "text", "lang").where(~held_out))
    found = identify_languages(corpus(spark, tables_dir, "doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents written in one of the languages that ``documents.lang`` names.

    Documents without a letter, and those that resemble no profile (``MIN_SCORE``), go.
    """
    found = identify_languages(documents, learn_profiles(documents))
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_SCORE))
    return known.select(*documents.columns)
