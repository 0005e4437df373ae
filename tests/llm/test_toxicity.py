"""Toxicity scores on texts made up for the tests; the rude words are invented."""

from __future__ import annotations

import random

import numpy as np

from postpulse.llm.toxicity import ToxicityModel, document_toxicity, learn_toxicity, score_toxicity
from conftest import tables_dir

PLAIN = ["the river and this stone under a bridge with light".split(), "der fluss und dieser stein unter einer brücke mit licht".split()]
RUDE = ["grobnik", "flumpig"]


def made_up(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) if rng.random() < 0.3 else rng.choice(PLAIN[seed % 2]) for _ in range(rng.randrange(20, 60))]
    for _ in range(3 if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "er", "s"]))
    return " ".join(words)


def test_rude_texts_stand_out_in_any_language(spark):
    rows = [(made_up(i, i % 5 < 2), int(i % 5 < 2)) for i in range(600)]
    model = learn_toxicity(spark.createDataFrame([*rows, (None, 1), ("text", None), ("odd", 7)], "text string, label int"))
    held_out = [(i, made_up(i, i % 3 == 0), int(i % 3 == 0)) for i in range(1000, 1200)]
    texts = spark.createDataFrame([*held_out, (1, None, 0), (2, "", 0), (3, "12 !?", 0), (4, " ".join(PLAIN[0] * 5000), 0), (4, "grobnik", 1)], "doc_id long, text string, score int")
    found = score_toxicity(texts, model).collect()
    expected = {(i, text): label for i, text, label in held_out}
    assert len(found) == len(held_out) + 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert np.mean([r.predicted == expected[r.doc_id, r.text] for r in found if r.doc_id >= 1000]) > 0.95
    assert all(r.predicted == 0 for r in found if r.doc_id < 4)


def test_without_both_labels_nothing_is_toxic(spark):
    model = learn_toxicity(spark.createDataFrame([("some text", 1)], "text string, label int"))
    assert model == ToxicityModel({}, offset=-5.0)
    assert score_toxicity(spark.createDataFrame([("some text",)], "text string"), model).first().predicted == 0


def test_held_out_documents(spark):
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet").select("doc_id", "toxic")
    found = document_toxicity(spark, tables_dir("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    toxic, ordinary = ([r.predicted for r in found if r.toxic == label] for label in (1, 0))
    assert np.mean(toxic) > 0.7 and np.mean(ordinary) < 0.04
