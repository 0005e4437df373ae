"""How much memory an encoder takes besides the words it remembers, and how it encodes new ones."""

from __future__ import annotations

import os
import tracemalloc

from postpulse.llm.tokenizing import TextEncoder


def test_long_texts_are_cut_into_words_a_part_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    texts = [b"the river walks under an old stone bridge, " * 50_000] * 2
    known = encoder.encode(texts)
    tracemalloc.start()
    assert encoder.encode(texts) == known
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(texts[0])


def test_new_words_are_encoded_together():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            encoder = TextEncoder(file.read())
        words = [f" Wort{chr(97 + i % 26)}{i}é" for i in range(1000)] + [" a", " Ü", " 7"]
        together, apart = encoder._encode_joined(words), encoder._encode_apart(words)
        assert together[0].tolist() == apart[0].tolist() and together[1].tolist() == apart[1].tolist()
