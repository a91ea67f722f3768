"""Hashtag trends: tokens, watchlist matches, occurrence counts, trending top-k and chart payloads.

Tokens are the pieces between single spaces, as the live job splits lines; no
other cleaning happens, so '#ai,' or '#ai<TAB>#vr' are not '#ai'. Matching keeps
only the tokens of interest inside the array before exploding, so the row count
grows with matches, not with tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import EOL, col_of, is_hashtag, space_tokens
from tagstream.functions.timebucket import DAY, HOUR, bucket_start


def _in(c: Column, values: Sequence[str]) -> Column:
    return c.isin(*values) if values else F.lit(False)


def tokenize(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per space-separated piece (``token_no`` from 0), empty pieces included."""
    return lines.select(*keep, F.posexplode(space_tokens(line)).alias("token_no", "token")) \
        .withColumn("token_no", F.col("token_no").cast("int"))


def _indexed_matches(line: str, keep_token) -> Column:
    pairs = F.transform(space_tokens(line), lambda t, i: F.struct(i.cast("int").alias("token_no"), t.alias("token")))
    return F.filter(pairs, lambda s: keep_token(s["token"]))


def watchlist_filter(lines: DataFrame, watchlist: Sequence[str], line: str = "line",
                     keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Tokens whose lower-case form is in ``watchlist``, as written, with their position."""
    return lines.select(*keep, F.inline(_indexed_matches(line, lambda t: _in(F.lower(t), watchlist))))


def hashtag_mentions(lines: DataFrame, watchlist: Sequence[str], line: str = "line",
                     keep: Sequence[str] = ("line_id", "received_at")) -> DataFrame:
    """Each watchlist occurrence as its lower-case key, with the line's other columns."""
    m = watchlist_filter(lines, watchlist, line, keep)
    return m.select(*keep[:1], "token_no", *keep[1:], F.lower("token").alias("hashtag"))


def mention_keys(lines: DataFrame, watchlist: Sequence[str], line: str = "line",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Lower-cased watchlist occurrences only (no positions): the cheapest input to counting."""
    keys = F.filter(F.transform(space_tokens(line), F.lower), lambda t: _in(t, watchlist))
    return lines.select(*keep, F.explode(keys).alias("hashtag"))


def hashtag_counts(lines: DataFrame, watchlist: Sequence[str], line: str = "line",
                   by: Sequence[str] = ()) -> DataFrame:
    """All-time occurrences per watchlist tag (and per ``by`` columns); unseen tags have no row.

    The count is a partial aggregate on each partition before the shuffle, so a
    hot tag costs one row per partition on the wire.
    """
    return (mention_keys(lines, watchlist, line, keep=by)
            .groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count")))


def hashtag_tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every lower-cased token that looks like a hashtag ('#' plus at least one character)."""
    return lines.select(F.explode(F.filter(F.transform(space_tokens(line), F.lower), is_hashtag)).alias("hashtag"))


def top_hashtags(lines: DataFrame, k: int = 10, line: str = "line") -> DataFrame:
    """The ``k`` most frequent hashtags of any kind; ties by hashtag in code-point order."""
    counts = hashtag_tokens(lines, line).groupBy("hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))
    top = counts.orderBy(F.desc("hashtag_count"), F.asc("hashtag")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("hashtag_count"), F.asc("hashtag")))
    return top.select(rank.cast("int").alias("rank"), "hashtag", "hashtag_count")


def rising_hashtags(lines: DataFrame, k: int = 10, ts: str = "received_at", line: str = "line") -> DataFrame:
    """For each UTC day after the first, the ``k`` hashtags whose mentions rose most over the calendar day before.

    Only rises above 0 count; ties go by hashtag in code-point order. Lines without a time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / (DAY * 1_000_000)).cast("int"))
    dated = lines.select(day.alias("day"), line).where("day is not null")
    tags = F.filter(F.transform(space_tokens(line), F.lower), is_hashtag)
    counts = dated.select("day", F.explode(tags).alias("hashtag")).groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("mentions"))
    # A day's counts are also the next day's previous counts.
    none = F.lit(0).cast("long")
    both = counts.select("day", "hashtag", "mentions", none.alias("previous_mentions")).union(
        counts.select(F.date_add("day", 1), "hashtag", none, "mentions"))
    rises = (both.groupBy("day", "hashtag").agg(F.sum("mentions").alias("mentions"), F.sum("previous_mentions").alias("previous_mentions"))
             .where((F.col("mentions") > F.col("previous_mentions")) & (F.col("day") > dated.select(F.min("day")).scalar())))
    order = Window.partitionBy("day").orderBy(F.desc(F.col("mentions") - F.col("previous_mentions")), "hashtag")
    return (rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "hashtag", "mentions", "previous_mentions"))


def hashtag_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every two hashtags that share a line: number of lines with both, and with each of them.

    A line counts once however often it repeats a hashtag. Pairs are formed within one line only.
    """
    held = lines.select(F.array_distinct(F.filter(F.transform(space_tokens(line), F.lower), is_hashtag)).alias("tags"))
    totals = held.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (held.where(F.size("tags") > 1).select("tags", F.explode("tags").alias("hashtag_a"))
             .select("hashtag_a", F.explode(F.filter("tags", lambda t: t > F.col("hashtag_a"))).alias("hashtag_b"))
             .groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("lines")))
    return (pairs.join(totals.select(F.col("hashtag").alias("hashtag_a"), F.col("n").alias("lines_a")), "hashtag_a")
            .join(totals.select(F.col("hashtag").alias("hashtag_b"), F.col("n").alias("lines_b")), "hashtag_b")
            .select("hashtag_a", "hashtag_b", "lines", "lines_a", "lines_b"))


def approx_top_hashtags(lines: DataFrame, k: int = 10, max_items_tracked: int = 10_000,
                        line: str = "line") -> DataFrame:
    """Approximate top-``k`` hashtags from a mergeable frequent-items sketch.

    Each partition builds a sketch of at most ``max_items_tracked`` items and the
    sketches merge, so memory stays bounded whatever the number of distinct tags.
    The count error is at most about 3.5 / max_items_tracked of all hashtag tokens.
    """
    sketch = hashtag_tokens(lines, line).agg(
        F.call_function("approx_top_k", F.col("hashtag"), F.lit(k), F.lit(max_items_tracked)).alias("top"))
    return sketch.select(F.inline("top")).select(
        F.col("item").alias("hashtag"), F.col("count").cast("long").alias("approx_count"))


def chart_payload(counts: DataFrame, label: str = "hashtag", value: str = "hashtag_count") -> DataFrame:
    """One row of aligned label and count arrays (count descending, then label) and their JSON text.

    The snapshot is bounded by the watchlist, so folding it into one row is safe.
    """
    pairs = F.array_sort(F.collect_list(F.struct((-F.col(value)).alias("k"), F.col(label).alias("l"),
                                                 F.col(value).alias("v"))))
    folded = counts.agg(pairs.alias("p"))
    labels = F.transform("p", lambda s: s["l"])
    values = F.transform("p", lambda s: s["v"].cast("long"))
    out = folded.select(labels.alias("labels"), values.alias("counts"))
    return out.select("labels", "counts", F.to_json(F.struct("labels", "counts")).alias("payload"))


def snapshot_sql(snapshot: DataFrame, query: str = "SELECT hashtag, hashtag_count FROM hashtags",
                 view: str = "hashtags") -> DataFrame:
    """Expose ``snapshot`` to SQL as ``view`` (replacing an earlier one) and run ``query`` over it."""
    snapshot.createOrReplaceTempView(view)
    return snapshot.sparkSession.sql(query)


def hourly_counts(mentions: DataFrame, ts: str = "received_at", key: str = "hashtag") -> DataFrame:
    return (mentions.groupBy(bucket_start(col_of(ts), HOUR).alias("hour_start"), key)
            .agg(F.count(F.lit(1)).alias("mentions")))


def posting_day(created_at: str) -> Column:
    """UTC date of a time like ``Mon Mar 02 04:03:36 +0000 2026``, or null if it cannot be read."""
    rest = F.regexp_extract(created_at, r"^[A-Z][a-z]{2} ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})$", 1)
    days = F.floor(F.unix_seconds(F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))) / DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def each_post_once(posts: DataFrame) -> DataFrame:
    """Of the deliveries of a post the first that arrived; deliveries without an id are posts of their own."""
    columns = [c for c in posts.columns if c != "post_id"]
    first = posts.where("post_id is not null").groupBy("post_id").agg(
        F.min_by(F.struct(*columns), F.struct("received_at", "delivery_id")).alias("p")).select("post_id", "p.*")
    return first.select(posts.columns).union(posts.where("post_id is null"))


def daily_hashtags(posts: DataFrame) -> DataFrame:
    """Posts and authors by day of posting and hashtag; a post counts once however often it repeats a tag or was delivered.

    ``posts`` has delivery_id, received_at, post_id, author_id, text and created_at.
    """
    tokens = F.split(F.regexp_replace("text", EOL, " "), " ", -1)
    tags = F.array_distinct(F.transform(F.filter(tokens, is_hashtag), F.lower))
    mentions = each_post_once(posts).select(posting_day("created_at").alias("day"), "author_id", F.explode(tags).alias("hashtag"))
    by_author = mentions.groupBy("day", "hashtag", "author_id").agg(F.count(F.lit(1)).alias("posts"))
    return by_author.groupBy("day", "hashtag").agg(F.sum("posts").alias("posts"), F.count("author_id").alias("authors"))
