"""Tracked phrases, repost threads, line differences and suggested topics on small made-up rows."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tagstream.operators import phrases as ph
from tagstream.operators import spread_of_posts as sp
from tagstream.operators.phrases import phrase_mentions
from tagstream.operators.topic_words import suggest_topics
from tagstream.sources.config import Taxonomy


def at(df, seconds="delivery_id"):
    return df.withColumn("received_at", F.timestamp_seconds(seconds))


def test_many_phrases_equal_brute_force(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(60)]
    pick = lambda n: random.choices(words, weights=[1 / (i + 1) for i in range(60)], k=n)
    posts = [(i, ", ".join(pick(random.randint(0, 12)))) for i in range(400)] + [(400, "Night-Train #day"), (401, "")]
    phrases = [(i, " ".join(pick(random.randint(1, 4))).upper()) for i in range(3000)]
    phrases += [(3000, None), (3001, "  !? "), (3002, "train NIGHT night"), (3003, "day"), (3004, "#day")]
    got = phrase_mentions(at(spark.createDataFrame(posts, "delivery_id long, text string")), spark.createDataFrame(phrases, "doc_id long, title string"))
    terms = lambda s: set("".join(c if c.isalnum() or c in "#_" else " " for c in (s or "").lower()).split())
    held, want = [(i, terms(t)) for i, t in posts], {}
    for n, title in phrases:
        hits = [i for i, h in held if terms(title) and terms(title) <= h]
        if hits:
            want[n] = (title, len(hits), min(hits))
    assert {r.doc_id: (r.title, r.posts, r.s) for r in got.withColumn("s", F.unix_seconds("first_received_at")).collect()} == want
    assert 3002 in want and 3004 in want and 3003 not in want


def test_posts_in_several_blocks_leave_only_counts(monkeypatch):
    monkeypatch.setattr(ph, "BLOCK", 100)
    monkeypatch.setattr(ph, "SLICE", 7)
    rng = random.Random(9)
    held = [sorted({f"w{rng.randrange(12)}" for _ in range(rng.randint(1, 8))}) for _ in range(730)]
    times = rng.sample(range(10_000), 730)
    posts = pa.table({"held": held, "time": times}).to_batches(max_chunksize=64)
    wanted = [sorted(rng.sample([f"w{i}" for i in range(14)], rng.randint(1, 4))) for _ in range(200)]
    blocks = [row for batch in ph.index_posts(posts) for row in batch.to_pylist()]
    assert [len(b["times"]) // 8 for b in blocks] == [100] * 7 + [30]
    pairs = pa.RecordBatch.from_pylist([{**b, "group": 5, "phrases": wanted} for b in blocks])
    rows = [r for batch in ph.count_mentions([pairs]) for r in batch.to_pylist()]
    assert len(rows) <= len(blocks) * len(wanted) and {r["group"] for r in rows} == {5}
    for i, terms in enumerate(wanted):
        found, hits = [r for r in rows if r["at"] == i], [t for h, t in zip(held, times) if set(terms) <= set(h)]
        assert (sum(r["posts"] for r in found), min((r["first"] for r in found), default=None)) == (len(hits), min(hits, default=None))


def test_threads_of_reposts(spark):
    # (delivery, post, author, repost of): a chain through an undelivered post, a redelivery, a self-link, a lone post.
    rows = [(1, 10, 1, None), (2, 11, 2, 10), (3, 12, 2, 11), (9, 11, 2, 10), (4, 20, None, 5), (5, 21, 3, 5), (6, 30, 4, 30), (7, 40, 4, None), (8, None, 4, 10)]
    posts = at(spark.createDataFrame(rows, "delivery_id long, post_id long, author_id long, repost_of long"))
    read = lambda df: {tuple(r) for r in sp.repost_threads(df).select(
        "thread_id", "posts", "authors", F.unix_seconds("first_received_at"), F.unix_seconds("last_received_at")).collect()}
    assert read(posts) == {(10, 3, 2, 1, 9), (5, 2, 1, 4, 5)}
    assert read(posts.limit(0)) == set()


def test_line_differences(spark):
    lines = lambda rows: spark.createDataFrame([(r,) for r in rows], "line string")
    got = sp.line_differences(lines(["a", "a", "b", "", "same", "x", "y"]), lines(["a\r", "b", "b", "same", "A", "x\ry"]))
    assert {tuple(r) for r in got.collect()} == {("a", 2, 1), ("b", 1, 2), ("", 1, 0), ("A", 0, 1)}


def test_suggested_topics(spark):
    taxonomy = Taxonomy({"#sun": "Energy", "#bus": "Travel"}, ("Energy", "Travel", "Unused"))
    lines = lambda rows: spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")
    rows = ["#sun panels roof", "#bus late again", "Panels on the roof", "late LATE", "unheard of", "", None]
    got = {r.line_id: r.topic for r in suggest_topics(lines(rows), taxonomy).collect()}
    assert got == {2: "Energy", 3: "Travel", 4: "Energy", 5: "Energy", 6: "Energy"}
    assert [tuple(r) for r in suggest_topics(lines(["no tag"]), taxonomy).collect()] == [(0, None, None)]
