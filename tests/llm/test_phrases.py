"""Phrase mining against counting all phrases one by one; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from postpulse.llm import phrases

WORDS = "red Red stone river über a b \x00 \x05x light walks under".split(" ")


def made_up_texts():
    rng = random.Random(3)
    passage = "one two three four five six"
    texts = []
    for i in range(400):
        words = rng.choices(WORDS, k=rng.randrange(1, 30))
        words.insert(rng.randrange(len(words)), passage if i % 2 else "red  stone\triver")
        texts.append(("".join(w + rng.choice([" ", " ", " ", "\t", ". ", "\n", ",", "\r\n"]) for w in words), rng.choice(["en", "en", "de", "", None])))
    return texts + [(None, "en"), ("", "en"), (" .,\n", "de"), ("only", "fr"), ("long " * 20_000, "de"), texts[0]]


def brute_counts(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own = counts["und" if lang is None else lang]
            own[()] += len(words)
            own.update(tuple(words[i: i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts


def brute_phrases(rows, least, reported):
    for lang, counts in brute_counts(rows).items():
        found = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        inside = Counter()
        for phrase, n in found.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    inside[phrase[i: i + k]] = max(n, inside[phrase[i: i + k]])
        ranked = []
        for phrase, a in found.items():
            if 100 * inside[phrase] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:reported], 1):
            yield lang, rank, phrase.decode(), -a, left, right, counts[()], -score


@pytest.mark.parametrize("range_bytes, pair_places", [(8 << 20, 1 << 23), (2000, 1 << 9)])
def test_phrases_equal_those_counted_one_by_one(spark, monkeypatch, range_bytes, pair_places):
    """Many small ranges cut phrases at their edges, and a crowded table of pairs tells little; neither changes the result."""
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    rows = made_up_texts()
    documents = spark.createDataFrame([(*row, 1, "clash") for row in rows], "text string, lang string, n int, phrase string").repartition(3)
    counted = {(r.lang, r.phrase): r.n for r in phrases.count_phrases(documents, 5, pair_places).collect()}
    assert counted == {(lang, " ".join(p) if p else None): n for lang, counts in brute_counts(rows).items() for p, n in counts.items() if n >= 5}
    found = phrases.mine_phrases(documents, least=5, reported=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_phrases(rows, 5, 25))


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_quicksort_finds_heavy_prefixes():
    rng = np.random.default_rng(1)
    keys, weights = rng.integers(1, 6, (500, 4)).astype(np.uint64), rng.integers(1, 4, 500)
    keys[rng.random(500) < 0.3, 3] = 0
    expected = Counter()
    for row, weight in zip(keys.tolist(), weights.tolist()):
        for length in range(1, 5 if row[3] else 4):
            expected[tuple(row[:length])] += weight
    rows, lengths, found = phrases.frequent_prefixes(keys, weights, 12)
    assert {tuple(keys[r, :n].tolist()): w for r, n, w in zip(rows, lengths, found.tolist())} == {k: w for k, w in expected.items() if w >= 12}
    assert len(phrases.frequent_prefixes(keys[:0], weights[:0], 1)[0]) == 0
