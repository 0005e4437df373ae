"""Plain-Python versions of the rules, written independently of the Spark expressions, for tests."""

from __future__ import annotations

import math
import string
from decimal import ROUND_HALF_UP, Decimal

PUNCT = string.punctuation


def _isupper(tok: str) -> bool:
    return tok.upper() == tok and tok.lower() != tok


def tokens(text: str) -> list[str]:
    out = []
    for tok in text.split():
        stripped = tok.strip(PUNCT)
        tok = stripped if len(stripped) >= 2 else tok
        if len(tok) >= 2:
            out.append(tok)
    return out


def score(text, lexicon_rows):
    """lexicon_rows: iterable of (word, kind, valence)."""
    if text is None:
        return None
    words, kinds = {}, {}
    for word, kind, valence in lexicon_rows:
        kinds[word] = kind
        if kind == "word" and valence is not None:
            words[word] = valence
    toks = tokens(text)
    lows = [t.lower() for t in toks]
    any_not_caps = any(not _isupper(t) for t in toks)
    but = lows.index("but") if "but" in lows else -1
    total = 0.0
    for i, tok in enumerate(toks):
        low = lows[i]
        if low not in words:
            continue
        v = words[low]
        if any_not_caps and _isupper(tok):
            v = v + 0.733 if v > 0 else v - 0.733
        for d, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d < 0:
                continue
            prev = lows[i - d]
            if prev in words:
                continue
            kind = kinds.get(prev)
            sign = -1.0 if v < 0 else 1.0
            if kind == "booster":
                v = v + sign * 0.293 * decay
            elif kind == "dampener":
                v = v - sign * 0.293 * decay
            if kind == "negator" or "n't" in prev:
                v = v * -0.74
        if but >= 0:
            if i < but:
                v *= 0.5
            elif i > but:
                v *= 1.5
        total += v
    if total != 0:
        bangs = min(text.count("!"), 4) * 0.292
        q = text.count("?")
        qm = 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
        total = total + bangs + qm if total > 0 else total - bangs - qm
    raw = total / math.sqrt(total * total + 15)
    return float(Decimal(raw).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def label(s):
    if s is None:
        return None
    if s > 0.08:
        return "good"
    if s < 0.03:
        return "bad"
    return "neutral"


def decode_object(value: bytes | None):
    """The payload as a dict when it is exactly one JSON object, else None."""
    import json
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def json_text(x) -> str:
    import json
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x, ensure_ascii=False) if not isinstance(x, str) else x


def string_value(obj, key):
    if obj is None or key not in obj:
        return None
    x = obj[key]
    if x is None or isinstance(x, (dict, list)):
        return None
    return json_text(x)


def int_value(obj, key):
    if obj is None:
        return None
    x = obj.get(key)
    if isinstance(x, bool) or not isinstance(x, int):
        return None
    return x if -2**31 <= x < 2**31 else None


def time_value(obj, key):
    """Epoch seconds (number or numeric text) or ISO-8601 text as a UTC datetime, else None."""
    import datetime as dt
    import re
    from decimal import Decimal, InvalidOperation
    if obj is None:
        return None
    x = obj.get(key)
    if isinstance(x, bool) or x is None:
        return None
    secs = None
    if isinstance(x, (int, float)):
        secs = Decimal(repr(x)) if isinstance(x, float) else Decimal(x)
    elif isinstance(x, str):
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", x):
            try:
                secs = Decimal(x.strip())
            except InvalidOperation:
                return None
        else:
            try:
                t = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
            except ValueError:
                return None
            if t.tzinfo is None:
                t = t.replace(tzinfo=dt.timezone.utc)
            return t.astimezone(dt.timezone.utc)
    else:
        return None
    if not (Decimal(-62135596800) <= secs < Decimal(253402300800)):
        return None
    micros = int((secs * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
