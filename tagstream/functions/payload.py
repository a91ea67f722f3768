"""Strict JSON checks for raw feed payloads, built from Spark's variant functions.

``try_parse_json`` rejects malformed JSON but stops after the first value, so
``{"text":"a"} junk`` would pass. A payload is exactly one JSON document when
``[raw]`` parses to a one-element array and ``[raw,0]`` to a two-element array:
trailing bytes either break the array, add elements, or (when they start with
``]``) close it early so that the second form has only one element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Members of a feed payload that the jobs read, with the variant kind each must have.
PAYLOAD_MEMBERS = {"id": INTEGER_KINDS, "lang": ("STRING",), "text": ("STRING",), "created_at": ("STRING",),
                   "repost_of": INTEGER_KINDS}

REASON_INVALID = "invalid_json"
REASON_MISSING = "missing_text"
REASON_NON_STRING = "non_string_text"


def _wrapped(raw: Column, suffix: str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(suffix)))


def payload_document(raw: Column) -> Column:
    """The payload as a variant when it is exactly one JSON document, else null."""
    one = _wrapped(raw, "]")
    two = _wrapped(raw, ",0]")
    single = (F.variant_get(one, "$[1]", "variant").isNull()
              & F.variant_get(two, "$[1]", "variant").isNotNull()
              & F.variant_get(two, "$[2]", "variant").isNull())
    return F.when(single, F.variant_get(one, "$[0]", "variant"))


def variant_kind(v: Column) -> Column:
    """Top-level kind of a variant, e.g. OBJECT, STRING, BIGINT, VOID (JSON null)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def member_kind(doc: Column, name: str) -> Column:
    return variant_kind(F.variant_get(doc, f"$.{name}", "variant"))


def typed_member(doc: Column, name: str, spark_type: str) -> Column:
    """Member ``name`` cast to ``spark_type`` only when its JSON kind matches the payload schema."""
    kinds = PAYLOAD_MEMBERS[name]
    return F.when(member_kind(doc, name).isin(*kinds),
                  F.try_variant_get(doc, f"$.{name}", spark_type))


def rejection_reason(doc: Column) -> Column:
    """Null for a valid payload, else one of invalid_json, missing_text, non_string_text."""
    kind = variant_kind(doc)
    text_kind = member_kind(doc, "text")
    return (F.when(doc.isNull() | (F.coalesce(kind, F.lit("")) != "OBJECT"), F.lit(REASON_INVALID))
            .when(text_kind.isNull(), F.lit(REASON_MISSING))
            .when(text_kind != "STRING", F.lit(REASON_NON_STRING)))
