"""Finding credentials in texts: known shapes, and other strings that look randomly generated.

Long runs of key characters that mix letters and digits are candidates. Their encoding (hexadecimal,
base 32, base 36 or base 64) gives the alphabet, and three tests ask whether the string could be
a uniformly random one over it: chi-squared on the symbols, the number of runs above and below the
middle of the alphabet, and the correlation of neighbours. Identifiers and words fail them; keys do not.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.rows import add_columns, corpus, stored

#: Known shapes: pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
RANDOM = "random"
_ORDER = {kind: i for i, kind in enumerate([*SHAPES, RANDOM])}
_LONG_HEX = re.compile(r"[0-9a-f]{24}")

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: A candidate may be a path or a name that holds a key, so what stands between separators is tested too.
_PARTS = [re.compile(letters + "{20,}={0,2}") for letters in ("[A-Za-z0-9_-]", "[A-Za-z0-9+/]", "[A-Za-z0-9]")]
#: Alphabets by encoding, the narrowest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "url base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_INDEX = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
#: A random string of fewer bits is too short to serve as a key.
MIN_BITS = 80
#: Of the candidates that are turned down as not random, at most about this share may be random after all.
FALSE_DISCOVERIES = 0.01


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every string of a known shape."""
    found = []
    for kind, (pattern, group, least) in SHAPES.items():
        if kind == "access" and "AKIA" not in text or kind == "hex" and not _LONG_HEX.search(text):
            continue
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def randomness(value: str) -> float | None:
    """The probability that a random string over the value's alphabet looks as irregular as ``value``.

    ``None`` if it has not both letters and digits, fits no encoding, or is too short for a key.
    """
    value = value.rstrip("=")
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return None
    encoding = next((name for name, index in _INDEX.items() if all(c in index for c in value)), None)
    if encoding is None or len(value) * math.log2(len(ALPHABETS[encoding])) < MIN_BITS:
        return None
    size, n = len(ALPHABETS[encoding]), len(value)
    at = np.array([_INDEX[encoding][c] for c in value])
    parts = max(2, min(size, n // 5))  # so many groups of symbols that each is expected five times
    edges = np.arange(parts + 1) * size // parts
    expected = np.diff(edges) * n / size
    counts = np.bincount(np.searchsorted(edges, at, side="right") - 1, minlength=parts)
    chi = float(((counts - expected) ** 2 / expected).sum())
    # Wilson and Hilferty's normal approximation of chi-squared.
    spread = 2 / (9 * (parts - 1))
    uniform = _upper_tail(((chi / (parts - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    high = at >= size // 2
    runs = 1 + int((high[1:] != high[:-1]).sum())
    alternating = _two_tails((runs - 1 - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    middle = at - (size - 1) / 2
    serial = _two_tails(float((middle[1:] * middle[:-1]).sum()) / ((size**2 - 1) / 12 * math.sqrt(n - 1)))
    # Fisher's method for three tests.
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, alternating, serial))
    return min(1.0, math.exp(-half) * (1 + half + half**2 / 2))


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _two_tails(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _scan(text: str) -> tuple[list, list]:
    known, candidates = known_secrets(text), []
    for match in _CANDIDATE.finditer(text):
        for start, end in sorted({match.span(), *(part.span() for parts in _PARTS for part in parts.finditer(text, *match.span()))}):
            if not any(a < end and start < b for a, b, _ in known) and (p := randomness(text[start:end])) is not None:
                candidates.append({"start": start, "end": end, "p": p})
    return [{"start": a, "end": b, "kind": kind} for a, b, kind in sorted(known, key=lambda s: (s[0], _ORDER[s[2]]))], candidates


def _regular_below(scanned: DataFrame, share: float) -> float:
    """The threshold on ``p / length`` at or below which candidates count as regular.

    This is Benjamini and Hochberg's procedure with weights in proportion to length, because the tests tell
    more about longer strings. It needs only how many candidates lie in each of some hundred intervals.
    """
    value = F.ln(F.greatest(F.col("c.p"), F.lit(1e-300)) / (F.col("c.end") - F.col("c.start")))
    counts = scanned.select(F.explode("candidates").alias("c")).groupBy(F.ceil(value * 2).alias("step")).agg(
        F.count("*").alias("n"), F.sum(F.col("c.end") - F.col("c.start")).alias("length")).collect()
    total, length, below, threshold = sum(r.n for r in counts), sum(r.length for r in counts), 0, 0.0
    for row in sorted(counts, key=lambda r: r.step):
        below += row.n
        if (upper := math.exp(row.step / 2)) * length / total <= share * below / total:
            threshold = upper
    return threshold


def _merged(spans: Column) -> Column:
    """``spans``, in order of their starts, with those that overlap joined: a key and its parts are one secret."""
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, s: F.struct(last(done).start.alias("start"), F.greatest(last(done).end, s.end).alias("end"), s.kind.alias("kind"))
    add = lambda done, s: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end > s.start),
                                 F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined(done, s)))).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def find_secrets(documents: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Replace ``text`` by ``secrets``: ``start``, ``end`` (in code points) and ``kind`` of each, in order.

    Whole texts are scanned. Strings of a known shape are always in; the kind of the others is ``random``.
    Null and empty texts have none.
    """
    span = "array<struct<start: long, end: long, kind: string>>"
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    scores = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())]))

    def scan():
        def work(batch):
            found = [_scan(text or "") for text in batch.column("text").to_pylist()]
            return [pa.array([x[0] for x in found], spans), pa.array([x[1] for x in found], scores)]

        return work

    scanned = stored(add_columns(documents, f"secrets {span}, candidates array<struct<start: long, end: long, p: double>>", scan, drop=("text",)), "secrets")
    threshold = _regular_below(scanned, false_discoveries)
    random = _merged(F.transform(F.filter("candidates", lambda c: c.p / (c.end - c.start) > threshold),
                         lambda c: F.struct(c.start.alias("start"), c.end.alias("end"), F.lit(RANDOM).alias("kind"))))
    # Sorting by start alone keeps kinds in order: random strings never overlap the others.
    in_order = F.when(F.size(random) == 0, F.col("secrets")).otherwise(F.array_sort(F.concat("secrets", random), lambda a, b: F.when(a.start == b.start, 0).otherwise(F.signum(a.start - b.start)).cast("int")))
    return scanned.withColumn("secrets", in_order).drop("candidates")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by known shape, a digest of those, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    known = F.filter("secrets", lambda s: s.kind != RANDOM)
    return find_secrets(corpus(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in SHAPES], F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
