"""Jobs over time, deliveries and words against plain-Python versions; small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute_force
from conftest import normalized_rows, tables_dir
from postpulse.operators.comment_readings import CommentReadings
from postpulse.operators.reply_trees import reply_trees
from postpulse.plans import comments, delivery, history, payloads, words

FOLDERS = ["sf0.01", "odd"]
UTC = dt.timezone.utc


def rows_of(spark, folder, table, *columns):
    return spark.read.parquet(f"{tables_dir(folder)}/{table}.parquet").select(*columns or "*").collect()


def current(rows):
    newest = {}
    for r in rows:
        if r.id not in newest or r.fetched_at > newest[r.id].fetched_at:
            newest[r.id] = r
    return list(newest.values())


def brute_trees(rows):
    """rows: id, post_id, parent_id. Follows the parents of every comment step by step."""
    known = {r[0]: r for r in rows}
    parent = {i: p[3:] if p and p.startswith("t1_") and p[3:] in known else None for i, _, p in known.values()}
    replies, found = Counter(), {}
    for i in known:
        path, at = [], i
        while parent[at] is not None and at not in path:
            path.append(at)
            at = parent[at]
        if parent[at] is None:
            replies.update(path[1:] + [at] if path else [])
            found[i] = (at, len(path), known[at][2] == f"t3_{known[at][1]}")
    return sorted((i, p, found[i][0], found[i][1], replies[i], found[i][2]) if i in found else (i, p, None, None, None, None) for i, p, _ in known.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_reply_trees_of_all_comments(spark, folder):
    raw = [tuple(r) for r in spark.read.parquet(f"{tables_dir(folder)}/post_comments.parquet").where("NOT kind <=> 'more'").select("id", "post_id", "parent_id").collect()]
    assert sorted(map(tuple, comments.comment_reply_trees(spark, tables_dir(folder)).collect())) == brute_trees(raw)


def test_long_chains_and_circles(spark):
    chain = [(f"c{i}", "p", f"t1_c{i - 1}" if i else "t3_p") for i in range(10_000)]
    circle = [("x", "p", "t1_y"), ("y", "p", "t1_z"), ("z", "p", "t1_x"), ("below", "p", "t1_x"), ("self", "p", "t1_self"), ("lost", "q", "t1_unknown"), ("on lost", "p", "t1_lost")]
    table = spark.createDataFrame([(*r, "comment") for r in chain + circle + chain[:3]], "id string, post_id string, parent_id string, kind string")
    found = {r.id: r for r in reply_trees(table).collect()}
    assert len(found) == 10_000 + len(circle)
    assert all(tuple(found[f"c{i}"])[2:] == ("c0", i, 9_999 - i, True) for i in range(10_000))
    assert all(found[i].root_id is None and found[i].replies is None for i in ("x", "y", "z", "below", "self"))
    assert tuple(found["on lost"])[2:] == ("lost", 1, 0, False) and found["lost"].replies == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_readings_merge_in_any_order(spark, folder):
    where = tables_dir(folder)
    fetches = spark.read.parquet(f"{where}/comment_fetches.parquet")
    whole = normalized_rows(comments.comment_refetch_merge(spark, where).collect())
    merged = None
    for part in (2, 0, 1):  # whole readings, out of order
        own = CommentReadings.of(fetches.where(F.pmod(F.xxhash64("post_id", "fetched_at"), F.lit(3)) == part))
        merged = own if merged is None else merged.merged(own)
    assert normalized_rows(merged.current().collect()) == whole

    latest, folds, newest, first = {}, defaultdict(bool), {}, {}
    for r in fetches.select("post_id", "fetched_at", "id", "kind").collect():
        latest[r.post_id] = max(r.fetched_at, latest.get(r.post_id, r.fetched_at))
        folds[r.post_id, r.fetched_at] |= r.kind == "more"
        if r.kind != "more":
            first[r.id] = min(r.fetched_at, first.get(r.id, r.fetched_at))
            newest[r.id] = max((r.fetched_at, r.post_id), newest.get(r.id, (r.fetched_at, r.post_id)))
    expected = {i: (first[i], seen, "present" if seen == latest[p] else "folded" if folds[p, latest[p]] else "gone") for i, (seen, p) in newest.items()}
    assert {r.id: (r.first_seen, r.last_seen, r.state) for r in comments.comment_refetch_merge(spark, where).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_cycles_take_each_stored_row_once(spark, folder, tmp_path):
    where = tables_dir(folder)
    stored, reads, lexicon = (rows_of(spark, folder, t) for t in ("stored_posts", "drain_reads", "lexicon"))
    ends = sorted({r.up_to_id for r in reads if r.up_to_id is not None})
    totals, spans = defaultdict(lambda: [0, [], [], []]), defaultdict(list)
    for r in stored:
        end = next((e for e in ends if e >= r.local_id), None)
        if end is not None:
            score = brute_force.score(r.title, lexicon)
            label = None if score is None else "good" if score > 0.08 else "bad" if score < 0.03 else "neutral"
            row = totals[end, label]
            row[0] += label is not None
            for values, value in zip(row[1:], (r.ups, r.downs, r.num_comments)):
                values.extend([] if value is None else [value])
            spans[end].append(r.local_id)
    read = {e: min((r.read_at, r.read_id) for r in reads if r.up_to_id == e) for e in ends}
    expected = [(read[e][1], read[e][0], min(spans[e]), max(spans[e]), label, n, *(sum(v) if v else None for v in values)) for (e, label), (n, *values) in totals.items()]
    folder_of_history = str(tmp_path / "history")
    found = history.stored_sentiment_history(spark, where, folder_of_history)
    assert normalized_rows(found.collect()) == normalized_rows(expected)
    again = history.stored_sentiment_history(spark, where, folder_of_history)
    assert again.count() == len(expected)  # nothing is taken twice
    middle = stored[len(stored) // 2].local_id
    later = history.stored_sentiment_history(spark, where, last_id=middle).agg(F.min("first_id")).first()[0]
    assert later is None or later > middle


@pytest.mark.parametrize("folder", FOLDERS)
def test_votes_hour_by_hour(spark, folder):
    readings = defaultdict(dict)
    for r in rows_of(spark, folder, "submissions"):
        readings[r.id][r.fetched_at] = (r.score, r.ups, r.downs, r.num_comments)
    hour, expected = dt.timedelta(hours=1), []
    for i, own in readings.items():
        mark = min(own).replace(minute=0, second=0, microsecond=0)
        mark += hour if mark < min(own) else 0 * hour
        before = None
        while True:
            at = max(t for t in own if t <= mark)
            gain = None if before is None or before[0] is None or own[at][0] is None else own[at][0] - before[0]
            expected.append((i, mark, at, *own[at], gain))
            before = own[at]
            if at == max(own):
                break
            mark += hour
    assert normalized_rows(history.vote_history_hourly(spark, tables_dir(folder)).collect()) == normalized_rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_posts_are_followed_to_the_store(spark, folder):
    where = tables_dir(folder)
    sent = payloads.post_payload_parse(spark, where).select("topic", "id").where("id IS NOT NULL").collect()
    reached = [{r.id for r in sent if r.topic != "filtered_results"}, None, {r.id for r in sent if r.topic == "filtered_results"}, {r.reddit_id for r in rows_of(spark, folder, "stored_posts")}]
    counts, lost = defaultdict(lambda: [0] * 5), []
    for r in current(rows_of(spark, folder, "submissions", "id", "subreddit", "title", "fetched_at")):
        counts[r.subreddit][0] += 1
        for n, ids in enumerate(reached, 1):
            if not (re.search("food|science|war", r.title or "") if ids is None else r.id in ids):
                lost += [] if ids is None else [(r.id, r.subreddit, ("published", "", "relayed", "stored")[n - 1])]
                break
            counts[r.subreddit][n] += 1
    assert normalized_rows(delivery.post_delivery_audit(spark, where).collect()) == normalized_rows([(k, *v) for k, v in counts.items()])
    assert normalized_rows(delivery.lost_posts(spark, where).collect()) == normalized_rows(lost)


@pytest.mark.parametrize("folder", FOLDERS)
def test_words_rise_against_the_week_before(spark, folder):
    days, used = Counter(), defaultdict(Counter)
    for r in current(rows_of(spark, folder, "submissions", "id", "title", "created_utc", "fetched_at")):
        if r.title is not None:
            day = dt.datetime.fromtimestamp(r.created_utc, UTC).date()
            days[day] += 1
            used[day].update({t.lower() for t in brute_force.tokens(r.title)})
    expected = []
    for day in days:
        week = [day - dt.timedelta(days=n) for n in range(1, 8)]
        before = sum(days[d] for d in week)
        ranked = []
        for word, posts in used[day].items() if before else ():
            likely = sum(used[d][word] for d in week if d in used) * days[day] / before
            ranked.append((-round((posts - likely) / math.sqrt(likely + 1), 6), word.encode(), posts, likely))
        expected += [(day, n, word.decode(), posts, likely, -rise) for n, (rise, word, posts, likely) in enumerate(sorted(ranked)[:20], 1)]
    found = words.rising_title_words(spark, tables_dir(folder)).collect()
    assert sorted((r.day, r["rank"], r.word, r.posts, round(r.expected, 6), round(r.rise, 5)) for r in found) == sorted((*r[:4], round(r[4], 6), round(r[5], 5)) for r in expected)


def test_each_keyword_of_a_list_is_what_it_gives_alone(spark):
    rng = random.Random(2)
    parts = "game software warehouse endgame news a.c Foo bar x".split()
    titles = [(str(i), " ".join(rng.choices(parts, k=5)) + rng.choice(["", "\n", "aa"])) for i in range(200)] + [("n", None), ("e", "")]
    keywords = ["game.*ware", "game.*ware", "ware", "soft.*news.*game", "end", "(.)\\1", "^Foo", "bar$", "", "game.*absent", "a\\.c", "x?", "ware news", "[", "(unclosed"]
    table = spark.createDataFrame(titles, "id string, title string").where("title IS NOT NULL")
    listed = spark.createDataFrame([(k,) for k in [*keywords, None]], "keyword string")
    found = sorted(map(tuple, words.match_keywords(table, listed).select("id", "keyword").collect()))
    assert found == sorted((i, k) for k in set(keywords) - {"[", "(unclosed"} for i, t in titles if t is not None and re.search(k, t))
    assert sorted(r.keyword for r in words.invalid_keywords(listed).collect()) == ["(unclosed", "["]


def test_titles_meet_only_keywords_whose_parts_they_hold(spark):
    others = [f"{a}{b}word" for a in "abcdefgh" for b in "klmnopqr"]
    titles = spark.createDataFrame([(w, f"common {w}") for w in others], "id string, title string")
    listed = spark.createDataFrame([(f"common.*{w}",) for w in others], "keyword string")
    frequency = titles.select(F.explode(words._fragments(F.col("title"))).alias("fragment")).groupBy("fragment").agg(F.count("*").alias("titles"))
    parts = listed.withColumn("parts", F.transform(F.split("keyword", r"\.\*"), lambda p: words._fragments(p)))
    index = {r.keyword: {r.first, r.second} for r in words._keyword_index(parts, frequency).collect()}
    assert index == {f"common.*{w}": {w[:4], "comm"} for w in others}
    assert sorted(map(tuple, words.match_keywords(titles, listed).collect())) == sorted((w, f"common.*{w}") for w in others)


def test_keyword_counts_and_newest_posts(spark):
    found = words.keyword_list_matches(spark, tables_dir("sf0.01")).collect()
    posts = [r for r in current(rows_of(spark, "sf0.01", "submissions", "id", "title", "created_utc", "fetched_at")) if r.title is not None]
    listed = set()
    for r in posts:
        own = [w for w in re.findall("[A-Za-z]+", r.title) if len(w) >= 4]
        listed.update(f"{a}.*{b}" for a, b in zip(own, own[1:]))
    assert {r.keyword for r in found} <= listed and len(found) == len(listed)
    for r in random.Random(1).sample(found, 60):
        hits = [(p.created_utc, p.id) for p in posts if re.search(r.keyword, p.title)]
        assert (r.posts, r.newest_id) == (len(hits), max(hits)[1])
