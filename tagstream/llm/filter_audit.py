"""What quality filters remove, for every order in which they can be applied.

Five filters judge whole documents: A too few words, B too few distinct words, C too many
capitals, D symbols of markup or code, E a text that an earlier document has already. Their overlap decides how
much each removes at its place in a sequence, so the audit counts documents by the combination of
filters that they fail, a number from 0 to 31, and derives all orders from these counts.

A to D are expressions over the text. E is an existential self-join: a document fails if a row with the same hash,
the same text and a smaller id exists. The other side of that join holds one row for each repeated
text, so a group of copies never meets itself, and texts shared by a large part of all rows are dealt to many tasks.
The ids that fail E are then put together with those that fail the others.

Null texts are empty texts, and equal to each other. Null sources and empty ones are one part, the empty string. Rows
repeated with their id count as documents of their own and do not make each other fail E. Documents without a row in
``labels`` are neither good nor toxic; of repeated labels the largest counts. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.tables import WHITE

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# Texts held by more than this share of all rows are dealt to SPREAD tasks; there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 1 / 256
SPREAD = 64


def failed_rules(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0)).cast("int")


def later_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, text_key, ...) whose exact text a smaller doc_id has, without the text."""
    total = docs.count()
    shared = docs.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max(1, HOT_SHARE * total))
    hot = [r.text_key for r in shared.select("text_key").collect()]  # fewer than 1 / HOT_SHARE
    is_hot = F.col("text_key").isin(hot) if hot else F.lit(False)
    first = (docs.groupBy("text_key", "text").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("lane", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0))))).alias("first"))
    rows = docs.withColumn("lane", F.when(is_hot, F.pmod("doc_id", F.lit(SPREAD))).otherwise(0).cast("int")).alias("row")
    same = [F.col(f"row.{c}") == F.col(f"first.{c}") for c in ("text_key", "lane", "text")]
    return rows.join(first, [*same, F.col("first.first_id") < F.col("row.doc_id")], "left_semi").drop("text", "lane")


def failure_counts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Documents by ``part`` and ``failed``, the bits of the filters they fail: n, good and toxic."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source), F.lit("")).alias("part"), F.xxhash64(whole).alias("text_key"),
                       whole.alias("text"))
    ruled = rows.select("doc_id", "part", "text_key", failed_rules(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(rows).select("doc_id", "part", "text_key", F.lit(COPY).alias("failed"), F.lit(0).alias("n"))
    failed = ruled.unionByName(copies).groupBy("doc_id", "part", "text_key").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    count = lambda mark: F.coalesce(F.sum(F.when(F.col(mark), F.col("n"))), F.lit(0)).alias(mark)
    return failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(F.sum("n").alias("n"), count("good"), count("toxic"))


def steps(spark: SparkSession) -> DataFrame:
    """Every step of every order of the filters: its filter's bit and those of the filters ``before`` it."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for n, f in enumerate(order, 1):
            rows.append(("".join(FILTERS[i] for i in order), n, 1 << f, before))
            before |= 1 << f
    return spark.createDataFrame(rows, "filter_order string, step int, bit int, before int")


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order and step, from the ``failure_counts``."""
    spark = counts.sparkSession
    places = sorted({(1 << f, before) for f in range(len(FILTERS)) for before in range(1 << len(FILTERS)) if not before >> f & 1})
    place = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before")) for bit, before in places]))
    rows = counts.select("*", place.alias("at")).select("*", "at.*")
    fails, reached = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda where, what="n": F.coalesce(F.sum(F.when(where, F.col(what))), F.lit(0))
    at_place = rows.groupBy("part", "bit", "before").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"))
    every = at_place.join(F.broadcast(steps(spark)), ["bit", "before"])  # 600 rows
    over_orders = every.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return every.join(over_orders, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order and step: documents kept and removed, failures that came too late, and what only this filter finds."""
    return audit_orders(failure_counts(docs, labels))


# The same result for a query engine without Spark, from the tables documents and labels.
FILTER_AUDIT_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id FROM docs),
failing AS (SELECT doc_id, part,
    CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
    || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
    || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
    || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
    || CASE WHEN first_id < doc_id THEN 'E' ELSE '' END AS failed FROM worded),
marks AS (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id),
judged AS (SELECT part, failed, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad FROM failing LEFT JOIN marks USING (doc_id)),
combined AS (SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (bad) AS bad FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
places AS (SELECT filter_order, step, filter_order[step] AS f, filter_order[:step - 1] AS earlier FROM orders, range(1, 6) r(step)),
met AS (SELECT part, filter_order, step, f, n, good, bad, failed, contains(failed, f) AS fails,
        earlier = '' OR translate(failed, earlier, '') = failed AS reached FROM places, combined)
SELECT part, filter_order, step::INT AS step, coalesce(sum(n) FILTER (reached AND NOT fails), 0)::BIGINT AS kept,
       coalesce(sum(n) FILTER (reached AND fails), 0)::BIGINT AS removed, coalesce(sum(n) FILTER (fails AND NOT reached), 0)::BIGINT AS redundant,
       coalesce(sum(n) FILTER (failed = f), 0)::BIGINT AS unique_fails, coalesce(sum(good) FILTER (reached AND fails), 0)::BIGINT AS good_lost,
       coalesce(sum(bad) FILTER (reached AND fails), 0)::BIGINT AS toxic_lost,
       (sum(coalesce(sum(n) FILTER (reached AND fails), 0)) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM met GROUP BY part, filter_order, step, f
"""
