"""Decoding message payloads into typed records.

A payload is UTF-8 JSON. Decoding never raises: invalid bytes become U+FFFD, a value that is
not one complete JSON object yields NULL fields, and a field of the wrong JSON type is NULL.
Parsing uses Spark's variant type, so each payload is parsed once and every field keeps its
JSON type for the checks below; all of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of a post payload, in the order producers write them.
POST_KEYS = ("title", "selftext", "url", "score", "authorName", "id", "created_utc",
             "permalink", "ups", "downs", "num_comments")
# Text fields and integer fields of a post payload.
STRING_KEYS = ("title", "selftext", "url", "authorName", "id", "permalink", "subreddit")
INT_KEYS = ("score", "ups", "downs", "num_comments")
# Keys a payload must hold (JSON null allowed) to be written to the stored-post table.
REQUIRED_STORE_KEYS = ("id", "title", "selftext", "num_comments", "ups", "downs")

# Epoch seconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z: the years a timestamp may hold.
_MIN_EPOCH_SECONDS = -62135596800
_END_EPOCH_SECONDS = 253402300800
_SECONDS_TYPE = "decimal(24,6)"
_NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ZONE_SUFFIX = r"([zZ]|[+-]\d{2}(:?\d{2})?)$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_STARTS_WITH_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}"
# ISO 8601 also allows dates and times without separators, and times without seconds.
_COMPACT_TIME = r"^(\d{4})(\d{2})(\d{2})T(\d{2}):?(\d{2}):?(\d{2})?"
_NO_SECONDS = r"^(\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}):?(?=$|[zZ+-])"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def payload_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each maximal invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def json_object(text: Column) -> Column:
    """The text parsed as a variant when it is exactly one JSON object, else NULL."""
    # The parser ignores what follows a complete value. As the first of two array items, the text must end where the
    # object ends, or the second item, a hash of the text that it cannot hold itself, is not found in its place.
    end = F.xxhash64(text).cast("string")
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    first = F.variant_get(parsed, "$[0]", "variant")
    is_object = F.startswith(F.schema_of_variant(first), F.lit("OBJECT"))
    return F.when(is_object & (F.try_variant_get(parsed, "$[1]", "string") == end), first)


def parse_payload(value: Column) -> Column:
    """Binary payload to a JSON-object variant (NULL when malformed)."""
    return json_object(payload_text(value))


def _path(key: str) -> str:
    return f"$.{key}"


def field_type(obj: Column, key: str) -> Column:
    """JSON type of a key: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null), OBJECT..., ARRAY...;
    NULL when the key is absent."""
    return F.schema_of_variant(F.variant_get(obj, _path(key), "variant"))


def has_key(obj: Column, key: str) -> Column:
    """Whether the object holds the key, even with a JSON null."""
    return F.variant_get(obj, _path(key), "variant").isNotNull()


def raw_number_text(text: Column, key: str) -> Column:
    """The literal JSON text of a number stored under ``key``, e.g. ``1774284391.0``, as written."""
    number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    return F.nullif(F.regexp_extract(text, f'"{key}"\\s*:\\s*{number}', 1), F.lit(""))


def string_field(obj: Column, key: str, text: Column | None = None) -> Column:
    """A JSON string as is, a number or boolean as its JSON text; objects, arrays and null give NULL.

    With the payload ``text``, a number keeps its literal text as written (see ``raw_field_text``).
    """
    kind = field_type(obj, key)
    nested = F.startswith(kind, F.lit("OBJECT")) | F.startswith(kind, F.lit("ARRAY"))
    value = F.variant_get(obj, _path(key), "string")
    if text is not None:
        literal = raw_number_text(text, key)
        same = literal.try_cast("double") == F.try_variant_get(obj, _path(key), "double")
        value = F.when(kind.rlike(_NUMBER_TYPE) & same, literal).otherwise(value)
    return F.when(~nested, value)


def int_field(obj: Column, key: str) -> Column:
    """A JSON integer within INT range; strings, fractions and larger numbers give NULL."""
    kind = field_type(obj, key)
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(obj, _path(key), "int"))


def raw_field_text(obj: Column, key: str, text: Column | None = None) -> Column:
    """The value's JSON text with strings unquoted; NULL when missing or JSON null.

    A number keeps its literal text from the payload ``text`` when given (``1774284391.0`` stays
    as written), provided the literal has the parsed value; otherwise its canonical JSON text.
    """
    kind = field_type(obj, key)
    canonical = F.to_json(F.variant_get(obj, _path(key), "variant"))
    if text is not None:
        literal = raw_number_text(text, key)
        same = literal.try_cast("double") == F.try_variant_get(obj, _path(key), "double")
        canonical = F.when(kind.rlike(_NUMBER_TYPE) & same, literal).otherwise(canonical)
    return (F.when(kind == "STRING", F.variant_get(obj, _path(key), "string"))
            .when(kind != "VOID", canonical))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Exact epoch seconds (decimal) to a timestamp; outside years 1 to 9999 gives NULL."""
    secs = seconds.try_cast(_SECONDS_TYPE)
    in_range = (secs >= F.lit(_MIN_EPOCH_SECONDS)) & (secs < F.lit(_END_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(secs))


def double_seconds_to_timestamp(seconds: Column) -> Column:
    """A DOUBLE of epoch seconds to a timestamp, to the microsecond."""
    return epoch_seconds_to_timestamp(seconds.try_cast(_SECONDS_TYPE))


def iso_text_to_timestamp(text: Column) -> Column:
    """ISO-8601 text to an instant; text naming no offset is read as UTC, and a time without a date is none."""
    text = F.regexp_replace(F.regexp_replace(text, _COMPACT_TIME, "$1-$2-$3T$4:$5:$6"), _NO_SECONDS, "$1:00")
    normalized = (F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
                  .when(text.rlike(_ZONE_SUFFIX), text)
                  .otherwise(F.concat(text, F.lit("Z"))))
    ts = normalized.try_cast("timestamp")
    return F.when(text.rlike(_STARTS_WITH_DATE) & F.year(ts).between(1, 9999), ts)


def text_to_timestamp(text: Column) -> Column:
    """Text holding only a number is epoch seconds; other text is ISO-8601."""
    numeric = text.rlike(_NUMERIC_TEXT)
    from_number = epoch_seconds_to_timestamp(F.trim(text).try_cast(_SECONDS_TYPE))
    return F.when(numeric, from_number).otherwise(iso_text_to_timestamp(text))


def time_field(obj: Column, key: str) -> Column:
    """A creation time given as epoch seconds (integer or fraction, number or numeric text) or ISO-8601."""
    kind = field_type(obj, key)
    from_number = epoch_seconds_to_timestamp(F.try_variant_get(obj, _path(key), _SECONDS_TYPE))
    from_text = text_to_timestamp(F.variant_get(obj, _path(key), "string"))
    return F.when(kind.rlike(_NUMBER_TYPE), from_number).when(kind == "STRING", from_text)


def post_columns(obj: Column, with_subreddit: bool = True, text: Column | None = None) -> list[Column]:
    """The typed post record read from a parsed payload, in producer key order."""
    cols = []
    keys = POST_KEYS + (("subreddit",) if with_subreddit else ())
    for key in keys:
        if key in INT_KEYS:
            cols.append(int_field(obj, key).alias(key))
        elif key == "created_utc":
            cols.append(time_field(obj, key).alias(key))
        else:
            cols.append(string_field(obj, key, text).alias(key))
    return cols


def decode_posts(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset"),
                 value: str = "value", fields: tuple[str, ...] | None = None) -> DataFrame:
    """Each message with its payload decoded into the typed post record, or only its named ``fields``.

    ``keep`` lists the envelope columns carried through unchanged.
    """
    parsed = messages.select(*keep, payload_text(F.col(value)).alias("_text"),
                             parse_payload(F.col(value)).alias("_payload"))
    # A generator's output is computed once a row, so that later filters and columns don't parse the payload again.
    fields = [c for c, name in zip(post_columns(F.col("_payload"), text=F.col("_text")), (*POST_KEYS, "subreddit")) if fields is None or name in fields]
    return parsed.select(*keep, F.inline(F.array(F.struct(*fields))))


def title_or_blank(obj: Column, text: Column | None = None) -> Column:
    """The title as text, or one space when the payload or its title is unusable. Never NULL.

    With the payload ``text``, a number keeps its literal text.
    """
    return F.coalesce(string_field(obj, "title", text), F.lit(" "))


def missing_store_keys(obj: Column) -> Column:
    """Array of the required store keys the object lacks, in the required order; all of them for no object."""
    # The object is named only once: Spark may parse the payload anew for each mention in a filter.
    held = F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
    return F.array_except(F.array(*map(F.lit, REQUIRED_STORE_KEYS)), F.coalesce(held, F.array().cast("array<string>")))


def store_key_check(obj: Column) -> tuple[Column, Column]:
    """(accepted, reason): malformed payloads and payloads missing required keys are rejected."""
    missing = missing_store_keys(obj)
    accepted = F.size(missing) == 0
    reason = (F.when(obj.isNull(), F.lit("malformed"))
              .when(F.size(missing) > 0, F.concat(F.lit("missing:"), F.array_join(missing, ","))))
    return accepted, reason


def analysis_columns(obj, text: Column | None = None) -> list:
    """The analysis record of a filtered-topic payload: post id and creation text with fallbacks."""
    return [
        F.coalesce(string_field(obj, "reddit_id", text), string_field(obj, "id", text)).alias("reddit_id"),
        string_field(obj, "title", text).alias("title"),
        string_field(obj, "selftext", text).alias("selftext"),
        string_field(obj, "subreddit", text).alias("subreddit"),
        F.coalesce(raw_field_text(obj, "created", text), raw_field_text(obj, "created_utc", text)).alias("created"),
        int_field(obj, "num_comments").alias("num_comments"),
        int_field(obj, "ups").alias("ups"),
        int_field(obj, "downs").alias("downs"),
    ]


def store_columns(obj, topic, text: Column | None = None) -> list:
    """Stored-table columns of a decoded post; the community falls back to the message topic."""
    return [
        string_field(obj, "id", text).alias("reddit_id"),
        string_field(obj, "title", text).alias("title"),
        string_field(obj, "selftext", text).alias("selftext"),
        F.coalesce(string_field(obj, "subreddit", text), topic).alias("subreddit"),
        int_field(obj, "num_comments").alias("num_comments"),
        int_field(obj, "ups").alias("ups"),
        int_field(obj, "downs").alias("downs"),
    ]


def post_to_json(struct: Column, keep_nulls: bool = False, epoch_seconds: bool = False) -> Column:
    """Serialise a post struct as compact JSON with non-ASCII kept.

    NULL fields are left out unless ``keep_nulls``; timestamps are written as ISO-8601 UTC with
    microseconds, or the struct may carry epoch seconds as a number already.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
               "ignoreNullFields": "false" if keep_nulls else "true"}
    return F.to_json(struct, options)
