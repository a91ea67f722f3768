"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every word and sample
two gamma variables and an offset are drawn from hashes of the word, so that all texts
see the same draws; they turn the weight into a quantised level and a race time, and the
first word of the race is the sample, with its level. Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.

Everything runs as column expressions and grouped minima, with no user-defined functions.
Null and empty texts have an empty fingerprint. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
WHITE = r"[\x20\x09-\x0D]+"

# A race entry is one long: its time in the upper 32 bits, the sample's value in the lower 31.
VALUE_BITS = 31
TIME_STEPS = float(1 << 24)
TIME_SHIFT = 128.0


def _uniform(bits: Column, count: int) -> Column:
    """A number inside (0, 1) from ``count`` random bits."""
    return (bits + F.lit(0.5)) * F.lit(2.0 ** -count)


def race_entry(term: Column, log_weight: Column, sample: int) -> Column:
    """Race time and value of a term in one sample, packed so that the smallest long wins."""
    x, y = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    low = lambda bits, count: bits.bitwiseAND(F.lit((1 << count) - 1))
    gamma = lambda h: -F.ln(_uniform(F.shiftrightunsigned(h, 39), 25) * _uniform(low(F.shiftrightunsigned(h, 14), 25), 25))
    offset = _uniform(low(x, 14) * F.lit(1 << 14) + low(y, 14), 28)
    level = F.floor(log_weight / gamma(x) + offset)
    time = F.ln(gamma(y)) - gamma(x) * (level - offset + 1)
    steps = ((time + F.lit(TIME_SHIFT)) * F.lit(TIME_STEPS)).cast("long")
    return F.shiftleft(steps, VALUE_BITS).bitwiseOR(low(F.xxhash64(term, level, F.lit(sample)), VALUE_BITS))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples``, an array of ints, for every key whose text has a word.

    Words are counted and raced where the texts are: ``texts`` should be partitioned by
    some of ``keys``, else the words themselves are shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(F.col(text), WHITE)).alias("word")).where("word <> ''")
    terms = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("weight"))
    first = [F.min(race_entry(F.col("term"), F.ln("weight"), i)).alias(f"s{i}") for i in range(samples)]
    value = lambda i: F.col(f"s{i}").bitwiseAND(F.lit((1 << VALUE_BITS) - 1)).cast("int")
    return terms.groupBy(*keys).agg(*first).select(*keys, F.array(*map(value, range(samples))).alias("samples"))


def fingerprint_text(samples: Column) -> Column:
    """The samples as hexadecimal text; empty for a text without words."""
    return F.coalesce(F.concat_ws("", F.transform(samples, lambda v: F.lpad(F.hex(v), 8, "0"))), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: 1 for two texts without words, 0 if only one has none."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return (F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0)
            .otherwise(equal / F.size(a))).cast("double")
