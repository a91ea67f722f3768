"""Raw feed payloads: validation, quarantine, language and track filters, line framing.

The producer side of the pipeline, re-expressed as DataFrame transforms that
work the same on a batch table and on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.payload import INTEGER_KINDS, PAYLOAD_MEMBERS, payload_document, rejection_reason, typed_member
from tagstream.functions.rows import select_where
from tagstream.functions.text import NON_TERM, text_lines


def _checked(feed: DataFrame, raw: str = "raw") -> DataFrame:
    """The feed with its parsed document ``_doc`` (parsed once per row).

    An object may repeat a member name; the last value counts. The session setting
    for that is switched on here.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return feed.withColumn("_doc", payload_document(F.col(raw)))


def _is_checked(feed: DataFrame) -> bool:
    """Whether ``feed`` comes from check_payloads."""
    return {"reason", "post_id", "lang", "text"} <= set(feed.columns)


def parse_posts(feed: DataFrame, raw: str = "raw", also: Sequence[str] = ()) -> DataFrame:
    """Valid deliveries: ``raw`` is one JSON object whose ``text`` is a JSON string.

    ``also`` names further members of the payload to return, null where they are not of the type that they should have.
    Columns: delivery_id, received_at, author_id, post_id, lang, text.
    ``post_id`` is member ``id`` only when it is a 64-bit integer; ``lang`` only when a string.
    """
    if _is_checked(feed):
        return feed.where("reason is null").select("delivery_id", "received_at", "author_id", "post_id", "lang", "text", *also)
    doc = F.col("_doc")
    fields = {"_reason": rejection_reason(doc),
              "post_id": typed_member(doc, "id", "bigint"),
              "lang": typed_member(doc, "lang", "string"),
              "text": F.variant_get(doc, "$.text", "string"),
              **{name: typed_member(doc, name, "bigint" if PAYLOAD_MEMBERS[name] == INTEGER_KINDS else "string") for name in also}}
    valid = select_where(_checked(feed, raw), ["delivery_id", "received_at", "author_id"], fields,
                         lambda r: r["_reason"].isNull())
    return valid.drop("_reason")


def rejected_posts(feed: DataFrame, raw: str = "raw") -> DataFrame:
    """Every delivery that parse_posts rejects, with ``raw`` unchanged and the reason."""
    if _is_checked(feed):
        return feed.where("reason is not null").select("delivery_id", "received_at", raw, "reason")
    return select_where(_checked(feed, raw), ["delivery_id", "received_at", raw],
                        {"reason": rejection_reason(F.col("_doc"))}, lambda r: r["reason"].isNotNull())


def check_payloads(feed: DataFrame, raw: str = "raw") -> DataFrame:
    """Every delivery with its payload parsed; parse_posts and rejected_posts take the result in place of the feed.

    When several tables come from one batch, keeping this result spares them parsing it again. Columns: those of
    parse_posts, ``reason`` as in rejected_posts, null if the payload is valid, and ``raw``, null if it is valid.
    """
    doc = F.col("_doc")
    fields = {"reason": rejection_reason(doc),
              "post_id": typed_member(doc, "id", "bigint"),
              "lang": typed_member(doc, "lang", "string"),
              "text": F.variant_get(doc, "$.text", "string")}
    checked = select_where(_checked(feed, raw), ["delivery_id", "received_at", "author_id", raw], fields, lambda r: F.lit(True))
    return checked.withColumn(raw, F.when(F.col("reason").isNotNull(), F.col(raw)))


def rejection_summary(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("deliveries"))


def language_filter(posts: DataFrame, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Keep posts whose ``lang`` equals one of ``languages`` exactly; nothing is detected from text."""
    return posts.where(F.col("lang").isin(*languages))


def track_filter(posts: DataFrame, terms: Sequence[str], text: str = "text") -> DataFrame:
    """Keep posts with a whole-term match of a tracked term, ignoring case.

    The lower-cased text is cut at every character that is not a letter, number,
    '_' or '#', and a piece must equal a (lower-cased) term.
    """
    wanted = sorted({t.lower() for t in terms})
    if not wanted:
        return posts.where(F.lit(False))
    pieces = F.split(F.lower(F.col(text)), NON_TERM, -1)
    return posts.where(F.exists(pieces, lambda p: p.isin(*wanted)))


def frame_lines(posts: DataFrame, text: str = "text", keep: Sequence[str] = ("delivery_id", "received_at", "lang")) -> DataFrame:
    """One row per line of each post, ``line_no`` from 0; empty pieces are kept."""
    return posts.select(*keep, F.posexplode(text_lines(F.col(text))).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no").cast("int"))
