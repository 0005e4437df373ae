"""Lexicon-and-rules sentiment scoring of text, as one native Spark SQL expression.

The scorer follows the five heuristics of Hutto and Gilbert, "VADER: A Parsimonious Rule-based
Model for Sentiment Analysis of Social Media Text" (ICWSM 2014), with the lexicon supplied as a
table of ``word, kind, valence`` rows:

1. Split at white space; strip each token's outer ASCII punctuation unless fewer than two
   characters would remain; drop tokens shorter than two characters.
2. A token's valence is the ``word`` entry equal to the lower-cased token; other tokens score 0.
3. An ALL-CAPS token moves 0.733 away from zero when some token is not all caps.
4. For d = 1, 2, 3, a valence-free token d places earlier adjusts it: a booster moves it away
   from zero and a dampener towards zero by 0.293 x (1, 0.95, 0.9)[d]; a negator, or a token
   containing "n't", multiplies it by -0.74.
5. Valences before the first "but" (any case) are halved, those after it multiplied by 1.5.

The sum S is pushed away from zero by 0.292 per "!" (at most four) and by 0.18 per "?" when there
are two or three, 0.96 when more; the score is round(S / sqrt(S^2 + 15), 4). Empty text scores 0
and NULL stays NULL. Labels: good above 0.08, bad below 0.03, neutral otherwise.

Design: the lexicon is a small dimension table. It is read once (with a bound on its size) into a
literal array of hash buckets, each a small map, so a lookup costs one CRC32 and one tiny map
probe inside the task. Scoring is then a narrow, shuffle-free expression evaluated where the
rows are; there is no join, no regrouping of tokens and no Python in the hot path.
"""

from __future__ import annotations

import json
import string
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule constants of the scorer (VADER paper values).
CAPS_INCREMENT = 0.733
DEGREE_INCREMENT = 0.293
DEGREE_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_INCREMENT = 0.18
MANY_QUESTIONS_INCREMENT = 0.96
NORMALIZATION_ALPHA = 15

# Label thresholds: good when score > 0.08, bad when score < 0.03, neutral otherwise.
GOOD_ABOVE = 0.08
BAD_BELOW = 0.03

# Kinds of lexicon entries and their codes inside the lookup literal.
KIND_CODES = {"word": 0, "booster": 1, "dampener": 2, "negator": 3}

# Up to so many entries travel with every task as a literal. Batch jobs join a larger lexicon to the tokens instead.
MAX_LEXICON_ENTRIES = 50_000

# White space as str.split() sees it, and ASCII punctuation (Java regex classes).
_WHITESPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
               r"\u2028\u2029\u202F\u205F\u3000]+")
_PUNCT = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
_OUTER_PUNCT = f"^{_PUNCT}+|{_PUNCT}+$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double(x: float) -> str:
    return f"{float(x)!r}D"


@dataclass(frozen=True)
class Lexicon:
    """Sentiment words with valences, plus boosters, dampeners and negators.

    Lookups compare the lower-cased token with the entry exactly, so entries that are not
    lower-case can never match. A lexicon within ``MAX_LEXICON_ENTRIES`` is held as ``entries``
    and travels inside the plan; a larger one stays a DataFrame (``table``) and is joined to
    the tokens instead (see ``score_rows``).
    """

    entries: tuple[tuple[str, int, float | None], ...] | None
    table: DataFrame | None = None

    @property
    def is_literal(self) -> bool:
        return self.entries is not None

    @classmethod
    def from_rows(cls, rows) -> "Lexicon":
        seen: dict[str, tuple[str, int, float | None]] = {}
        for word, kind, valence in rows:
            if word is None or kind not in KIND_CODES:
                continue
            code = KIND_CODES[kind]
            value = float(valence) if (code == 0 and valence is not None) else None
            seen[word] = (word, code, value)
        return cls(tuple(seen.values()))

    @classmethod
    def from_dataframe(cls, table: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES) -> "Lexicon":
        """Read a ``word, kind, valence`` table: as a literal up to ``max_entries`` rows, else kept as
        a normalised table (``word, k, v``: kind code and valence) for the join path."""
        rows = table.select("word", "kind", "valence").limit(max_entries + 1).collect()
        if len(rows) <= max_entries:
            return cls.from_rows((r["word"], r["kind"], r["valence"]) for r in rows)
        code = F.element_at(F.create_map(*[x for k, v in KIND_CODES.items() for x in (F.lit(k), F.lit(v))]),
                            F.col("kind"))
        normalised = (table.where(F.col("word").isNotNull() & code.isNotNull())
                      .select("word", code.alias("k"),
                              F.when(code == 0, F.col("valence").cast("double")).alias("v"))
                      .dropDuplicates(["word"]))
        return cls(None, normalised)

    def as_literal(self) -> "Lexicon":
        """The lexicon as a literal whatever its size, for streams and SQL functions, which cannot join it to the tokens."""
        if self.is_literal:
            return self
        return Lexicon(tuple((r["word"], r["k"], r["v"]) for r in self.table.collect()))

    def bucket_count(self) -> int:
        n = 1
        while n * 2 <= max(1, len(self.entries) // 2):
            n *= 2
        return n

    def literal_sql(self) -> str:
        """The lexicon as a constant array of hash buckets, bucket = crc32(word) mod count."""
        count = self.bucket_count()
        buckets: list[dict] = [{} for _ in range(count)]
        for word, code, valence in self.entries:
            buckets[zlib.crc32(word.encode("utf-8")) % count][word] = {"k": code, "v": valence}
        text = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
        return f"from_json({sql_string(text)}, 'array<map<string,struct<k:int,v:double>>>')"


def _tokens_sql(text: str) -> str:
    # Only tokens that begin or end with ASCII punctuation go through the regex, once each.
    punct = sql_string(string.punctuation)
    edged = f"instr({punct}, substr(t, 1, 1)) > 0 OR instr({punct}, substr(t, -1, 1)) > 0"
    stripped = (f"element_at(transform(array(regexp_replace(t, {sql_string(_OUTER_PUNCT)}, '')), "
                f"s -> CASE WHEN length(s) >= 2 THEN s ELSE t END), 1)")
    kept = f"CASE WHEN {edged} THEN {stripped} ELSE t END"
    return (f"filter(transform(split({text}, {sql_string(_WHITESPACE)}), t -> {kept}), "
            f"t -> length(t) >= 2)")


def text_tokens(column: str) -> Column:
    """The tokens of a text column, as the scorer splits, strips and drops them."""
    return F.expr(_tokens_sql(_quoted(column)))


def _annotated_sql(text: str, lexicon: Lexicon) -> str:
    lookup = (f"try_element_at(get({lexicon.literal_sql()}, "
              f"CAST(pmod(crc32(encode(l, 'UTF-8')), {lexicon.bucket_count()}) AS INT)), l)")
    entry = f"named_struct('t', t, 'l', l, 'e', {lookup}, 'caps', upper(t) = t AND l != t)"
    return f"transform({_tokens_sql(text)}, t -> element_at(transform(array(lower(t)), l -> {entry}), 1))"


def _sum_sql() -> str:
    """Valence sum S over the annotated tokens ``a`` with row facts ``m`` (let-bound)."""
    has_valence = "x.e.k = 0 AND x.e.v IS NOT NULL"
    caps = (f"CASE WHEN m.nc AND x.caps THEN (CASE WHEN x.e.v > 0 THEN x.e.v + {_double(CAPS_INCREMENT)} "
            f"ELSE x.e.v - {_double(CAPS_INCREMENT)} END) ELSE x.e.v END")
    decay = "element_at(array(" + ", ".join(_double(d) for d in DEGREE_DECAY) + "), d)"
    step_size = f"{_double(DEGREE_INCREMENT)} * {decay}"
    free = "(p IS NOT NULL AND (p.e IS NULL OR p.e.k != 0 OR p.e.v IS NULL))"
    toward = "(CASE WHEN v < 0 THEN -1D ELSE 1D END)"
    degree = (f"CASE WHEN {free} AND p.e.k = 1 THEN v + {toward} * {step_size} "
              f"WHEN {free} AND p.e.k = 2 THEN v - {toward} * {step_size} ELSE v END")
    negate = f"{free} AND (p.e.k = 3 OR instr(p.l, \"n't\") > 0)"
    step = (f"element_at(transform(array(get(a, i - d)), p -> "
            f"(CASE WHEN {negate} THEN ({degree}) * {_double(NEGATION_FACTOR)} ELSE ({degree}) END)), 1)")
    adjusted = f"aggregate(array(1, 2, 3), {caps}, (v, d) -> {step})"
    but_weight = (f"(CASE WHEN m.bp = 0 THEN 1D WHEN i + 1 < m.bp THEN {_double(BEFORE_BUT_FACTOR)} "
                  f"WHEN i + 1 > m.bp THEN {_double(AFTER_BUT_FACTOR)} ELSE 1D END)")
    contribution = f"CASE WHEN {has_valence} THEN {adjusted} * {but_weight} ELSE 0D END"
    facts = ("named_struct('nc', exists(a, x -> NOT x.caps), "
             "'bp', array_position(transform(a, x -> x.l), 'but'))")
    total = f"aggregate(transform(a, (x, i) -> {contribution}), 0D, (acc, c) -> acc + c)"
    return f"element_at(transform(array({facts}), m -> {total}), 1)"


def score_from_tokens_sql(text: str, annotated: str) -> str:
    """SQL expression of the score of ``text`` given its annotated token array ``annotated``
    (elements with fields ``t, l, e struct<k, v>, caps`` in token order)."""
    bangs = f"least(length({text}) - length(replace({text}, '!', '')), {MAX_EXCLAMATIONS})"
    questions = f"(length({text}) - length(replace({text}, '?', '')))"
    emphasis = (f"({bangs} * {_double(EXCLAMATION_INCREMENT)} + CASE WHEN {questions} > 3 THEN "
                f"{_double(MANY_QUESTIONS_INCREMENT)} WHEN {questions} > 1 THEN {questions} * "
                f"{_double(QUESTION_INCREMENT)} ELSE 0D END)")
    total = f"element_at(transform(array({annotated}), a -> {_sum_sql()}), 1)"
    pushed = f"CASE WHEN s > 0 THEN s + {emphasis} WHEN s < 0 THEN s - {emphasis} ELSE 0D END"
    normalized = f"round(z / sqrt(z * z + {NORMALIZATION_ALPHA}), 4)"
    final = f"element_at(transform(array({pushed}), z -> {normalized}), 1)"
    return f"CASE WHEN {text} IS NULL THEN CAST(NULL AS DOUBLE) ELSE element_at(transform(array({total}), s -> {final}), 1) END"


def score_sql(text: str, lexicon: Lexicon) -> str:
    """SQL expression of the score in [-1, 1] of the SQL expression ``text``."""
    return score_from_tokens_sql(text, _annotated_sql(text, lexicon.as_literal()))


def label_sql(score: str) -> str:
    """SQL expression of the label of the SQL expression ``score``."""
    return (f"CASE WHEN {score} > {_double(GOOD_ABOVE)} THEN 'good' WHEN {score} < {_double(BAD_BELOW)} "
            f"THEN 'bad' WHEN {score} IS NOT NULL THEN 'neutral' END")


def text_label_sql(text: str, lexicon: Lexicon) -> str:
    """SQL expression of the label of the SQL expression ``text``, scoring it once."""
    return f"element_at(transform(array({score_sql(text, lexicon)}), q -> {label_sql('q')}), 1)"


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def sentiment_score(column: str, lexicon: Lexicon) -> Column:
    """Score of a text column in [-1, 1]; NULL for NULL."""
    return F.expr(score_sql(_quoted(column), lexicon))


def sentiment_label(score: Column) -> Column:
    """good / bad / neutral from a score; zero and text without sentiment words are bad."""
    return (F.when(score > GOOD_ABOVE, F.lit("good"))
            .when(score < BAD_BELOW, F.lit("bad"))
            .when(score.isNotNull(), F.lit("neutral")))


def text_label(column: str, lexicon: Lexicon) -> Column:
    """Label of a text column, scoring each row once."""
    return F.expr(text_label_sql(_quoted(column), lexicon))


def score_rows(df: DataFrame, column: str, lexicon: Lexicon, key: list[str] | None = None,
               score_col: str = "score") -> DataFrame:
    """Add the score of ``column``.

    With a literal lexicon this is a narrow projection. With a table lexicon (beyond the size
    bound) the tokens are exploded with their positions, joined to the lexicon (adaptive
    execution picks broadcast or a shuffle join, and splits skewed tokens), regrouped per row by
    ``key`` (columns that identify a row), and scored by the same rules.
    """
    if lexicon.is_literal:
        return df.withColumn(score_col, sentiment_score(column, lexicon))
    if not key:
        raise ValueError("scoring with a table lexicon needs key columns that identify each row")
    tokens = F.expr(_tokens_sql(_quoted(column)))
    exploded = df.select(*key, F.posexplode(tokens).alias("_pos", "_t")).withColumn("_l", F.lower("_t"))
    entries = lexicon.table.select(F.col("word").alias("_l"), "k", "v")
    annotated = exploded.join(entries, "_l", "left").select(
        *key, F.struct(F.col("_pos").alias("pos"), F.col("_t").alias("t"), F.col("_l").alias("l"),
                       F.when(F.col("k").isNotNull(), F.struct("k", "v")).alias("e"),
                       ((F.upper("_t") == F.col("_t")) & (F.col("_l") != F.col("_t"))).alias("caps")).alias("_tok"))
    per_row = annotated.groupBy(*key).agg(F.array_sort(F.collect_list("_tok")).alias("_tokens"))
    empty = F.array().cast(per_row.schema["_tokens"].dataType)
    joined = df.join(per_row, key, "left")
    scored = joined.withColumn("_tokens", F.coalesce(F.col("_tokens"), empty)).withColumn(
        score_col, F.expr(score_from_tokens_sql(_quoted(column), "`_tokens`")))
    return scored.drop("_tokens")


def label_rows(df: DataFrame, column: str, lexicon: Lexicon, key: list[str] | None = None,
               label_col: str = "sentiment", score_col: str | None = None) -> DataFrame:
    """Add the label of ``column`` (and its score when ``score_col`` is given)."""
    if lexicon.is_literal and score_col is None:
        return df.withColumn(label_col, text_label(column, lexicon))
    name = score_col or "_score"
    scored = score_rows(df, column, lexicon, key, name)
    labelled = scored.withColumn(label_col, sentiment_label(F.col(name)))
    return labelled if score_col else labelled.drop(name)


def label_texts(df: DataFrame, column: str, lexicon: Lexicon, label_col: str = "sentiment") -> DataFrame:
    """Add the label of ``column`` when rows have no key: a table lexicon labels each distinct
    text once and the labels are joined back on the text (NULL text keeps a NULL label)."""
    if lexicon.is_literal:
        return df.withColumn(label_col, text_label(column, lexicon))
    texts = df.select(column).where(F.col(column).isNotNull()).distinct()
    labels = label_rows(texts, column, lexicon, [column], label_col)
    return df.join(labels, column, "left")


def with_sentiment(df: DataFrame, column: str, lexicon: Lexicon, score_col: str = "score",
                   label_col: str = "sentiment", key: list[str] | None = None) -> DataFrame:
    """Add the score and label of ``column``; the label reuses the computed score."""
    return label_rows(df, column, lexicon, key, label_col, score_col)


def register_label_function(spark: SparkSession, lexicon: Lexicon,
                            name: str = "analyzer_function") -> str:
    """Register a temporary SQL function ``name(text STRING) -> STRING`` returning the label."""
    body = text_label_sql("input_text", lexicon)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(input_text STRING) "
              f"RETURNS STRING RETURN {body}")
    return name
