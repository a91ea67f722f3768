"""How posts travel: threads of reposts, and lines that differ between the feed and the relay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.operators.components import connected_components
from tagstream.session import materialize


def repost_threads(posts: DataFrame) -> DataFrame:
    """One row per group of two or more posts that reposts link, directly or through others.

    ``posts`` has a row per delivery with post_id, repost_of, author_id and received_at. A
    reposted post need not have been delivered; it still joins its reposts, and may
    give the thread its id, the smallest in it. Deliveries without an id are left out.
    """
    seen = materialize(posts.where("post_id is not null").select("post_id", "repost_of", "author_id", "received_at"), "thread_posts")
    members = connected_components(seen.select(F.col("post_id").alias("a"), F.col("repost_of").alias("b")))
    # Repeated deliveries are folded first, so that a thread's rows are its posts and their authors.
    deliveries = seen.groupBy("post_id", "author_id").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return (deliveries.join(members, F.col("post_id") == F.col("node")).groupBy(F.col("root").alias("thread_id"))
            .agg(F.count_distinct("post_id").alias("posts"), F.count_distinct("author_id").alias("authors"),
                 F.min("first").alias("first_received_at"), F.max("last").alias("last_received_at")))


def line_differences(expected: DataFrame, forwarded: DataFrame, line: str = "line") -> DataFrame:
    """Lines that occur more often in one table than in the other, with both numbers.

    A forwarded line may end in a carriage return, which is dropped; any other one in it
    ends a line. The tables are counted together in one pass, not joined, so a line
    repeated a million times costs one row per partition.
    """
    sent = F.explode(F.split(F.regexp_replace(line, r"\r\z", ""), r"\r", -1))
    sides = expected.select(F.col(line).alias("line"), F.lit(1).alias("e"), F.lit(0).alias("f")).union(
        forwarded.select(sent.alias("line"), F.lit(0), F.lit(1)))
    return (sides.groupBy("line").agg(F.sum("e").alias("expected"), F.sum("f").alias("forwarded"))
            .where("expected <> forwarded"))
