"""Jobs over the words of titles: what to watch for next, and who already watches for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.keywords import pattern_is_valid
from postpulse.functions.sentiment import text_tokens
from postpulse.functions.text import epoch_to_timestamp
from postpulse.operators.dedup import latest_posts
from postpulse.operators.ordering import top_in_groups
from postpulse.sources import tables

# Rising words are compared with so many days before.
TRAILING_DAYS = 7
# Letters of the fragments that keywords and titles are indexed by.
FRAGMENT = 4
# What a keyword may hold besides plain characters to be indexed: any text between its parts.
_ANY_TEXT = r"\.\*"
_INDEXED = rf"^(?:[A-Za-z0-9 ]|{_ANY_TEXT})*$"


def _titled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.submissions(spark, tables_dir).select("id", "title", "created_utc", "fetched_at")
    return latest_posts(posts).where(F.col("title").isNotNull())


def rising_words(posts: DataFrame, per_day: int = 20) -> DataFrame:
    """For each day the ``per_day`` words of ``posts(title, created_utc)`` used most above what the week before leads to expect.

    Words are tokens as the sentiment scorer cuts them, in lower case, and count once a post. The week before is a range of days
    over each word's own counts, so days without the word cost nothing.
    """
    day = F.unix_date(F.to_date(epoch_to_timestamp(F.col("created_utc"))))
    dated = posts.select(day.alias("day"), "title")
    before = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(-TRAILING_DAYS, -1)
    days = dated.groupBy("day").agg(F.count("*").alias("all_posts")).withColumn("all_before", F.sum("all_posts").over(before()))
    words = dated.select("day", F.explode(F.array_distinct(F.transform(text_tokens("title"), F.lower))).alias("word"))
    used = words.groupBy("day", "word").agg(F.count("*").alias("posts")).withColumn("before", F.coalesce(F.sum("posts").over(before("word")), F.lit(0)))
    expected = F.col("before") * F.col("all_posts") / F.col("all_before")
    scored = used.join(days.where(F.col("all_before") > 0), "day").withColumn("expected", expected.cast("double"))
    risen = scored.withColumn("rise", F.round((F.col("posts") - F.col("expected")) / F.sqrt(F.col("expected") + 1), 6))
    top = top_in_groups(risen, ["day"], [F.desc("rise"), F.asc("word")], per_day)
    return top.select(F.date_from_unix_date("day").alias("day"), "rank", "word", "posts", "expected", "rise")


def rising_title_words(spark: SparkSession, tables_dir: str, per_day: int = 20) -> DataFrame:
    """The title words whose use rose most on each day, as candidates for new keywords."""
    return rising_words(_titled_posts(spark, tables_dir), per_day)


def adjacent_word_keywords(titles: DataFrame) -> DataFrame:
    """A list of keywords as many users would have it: ``A.*B`` for each two longer words that follow each other in a title."""
    words = F.filter(F.regexp_extract_all("title", F.lit("[A-Za-z]+"), F.lit(0)), lambda w: F.length(w) >= 4)
    pairs = F.transform(words, lambda w, i: F.concat(w, F.lit(".*"), F.get(words, i + 1)))
    return titles.select(F.explode(pairs).alias("keyword")).where(F.col("keyword").isNotNull()).distinct()


def _fragments(text, size: int = FRAGMENT):
    """All runs of ``size`` characters within lines of ``text``; of shorter parts none."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?=(.{{{size}}}))"), F.lit(1)))


def match_keywords(titles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs of ``id`` and ``keyword`` for every title that holds a keyword of ``keywords(keyword)``.

    A title can match a keyword of plain parts only if it holds all fragments of these parts. So each keyword waits in an index
    under the fragments of two parts, of each part the one that fewest titles hold. Titles look up all pairs of such fragments that
    they hold, and only what is found that way is matched as an expression. One fragment would not do: a common word's titles would
    each meet all keywords with that word. Keywords of another form, or without a fragment, are few by nature and are matched with
    every title.
    """
    valid = keywords.select("keyword").distinct().where(pattern_is_valid(F.col("keyword")))
    parts = F.filter(F.split("keyword", _ANY_TEXT), lambda p: F.length(p) >= FRAGMENT)
    plain = F.when(F.col("keyword").rlike(_INDEXED), F.transform(parts, lambda part: _fragments(part)))
    listed = valid.withColumn("parts", F.coalesce(plain, F.array().cast("array<array<string>>")))
    held = titles.select("id", F.explode(_fragments(F.col("title"))).alias("fragment"))
    index = _keyword_index(listed, held.groupBy("fragment").agg(F.count("*").alias("titles")))
    used = index.select(F.explode(F.array("first", "second")).alias("fragment")).distinct()
    own = held.join(used, "fragment", "left_semi").groupBy("id").agg(F.sort_array(F.collect_set("fragment")).alias("own"))
    pairs = F.transform("own", lambda a, i: F.transform(F.slice("own", i + 1, F.size("own")), lambda b: F.xxhash64(a, b)))
    found = own.select("id", F.explode(F.flatten(pairs)).alias("code")).join(index.select("keyword", F.xxhash64("first", "second").alias("code")), "code")
    candidates = found.select("id", "keyword").join(titles.select("id", "title"), "id")
    others = titles.select("id", "title").join(listed.where(F.size("parts") == 0).select("keyword"), F.expr("title RLIKE keyword"))
    return candidates.where(F.expr("title RLIKE keyword")).select("id", "keyword").union(others.select("id", "keyword"))


def _keyword_index(listed: DataFrame, frequency: DataFrame) -> DataFrame:
    """``keyword`` and the fragments ``first`` and ``second``, in this order, that a title must hold; equal ones for a single part.

    Keywords with a fragment that no title holds match nothing and are left out.
    """
    parts = listed.select("keyword", F.posexplode("parts").alias("part", "fragments"))
    offered = parts.select("keyword", "part", F.explode("fragments").alias("fragment")).join(frequency, "fragment", "left")
    rarest = offered.groupBy("keyword", "part").agg(
        F.min(F.struct("titles", "fragment")).alias("rarest"), (F.count("titles") == F.count("*")).alias("held"))
    chosen = rarest.groupBy("keyword").agg(F.slice(F.sort_array(F.collect_set("rarest")), 1, 2)["fragment"].alias("chosen"), F.every("held").alias("held"))
    return chosen.where("held").select("keyword", F.array_min("chosen").alias("first"), F.array_max("chosen").alias("second"))


def keyword_list_matches(spark: SparkSession, tables_dir: str, keywords: DataFrame | None = None) -> DataFrame:
    """For each keyword of a long list, how many current posts match it and the newest of them.

    ``keywords`` has a column ``keyword`` of any regular expressions; ``invalid_keywords`` names those that are none. Without a list,
    one is made from the titles themselves.
    """
    posts = _titled_posts(spark, tables_dir)
    matches = match_keywords(posts, adjacent_word_keywords(posts) if keywords is None else keywords)
    newest = F.max_by("id", F.struct("created_utc", "id"))
    return matches.join(posts.select("id", "created_utc"), "id").groupBy("keyword").agg(F.count("*").alias("posts"), newest.alias("newest_id"))


def invalid_keywords(keywords: DataFrame) -> DataFrame:
    """The distinct keywords that are no valid expressions."""
    return keywords.select("keyword").distinct().where(F.col("keyword").isNotNull() & ~pattern_is_valid(F.col("keyword")))
