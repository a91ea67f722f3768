"""Saved hourly summaries: error bounds of merged periods, late batches, and batches written again."""

import datetime as dt
import uuid
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tagstream.operators import hashtag_summaries as hs
from tagstream.plans import inputs, trends
from tagstream.session import checkpoint_root

HOUR = dt.timedelta(hours=1)


def exact_counts(rows):
    """Counts of each hashtag by the hour that holds it, from (time, line) pairs."""
    hours = defaultdict(Counter)
    for at, line in rows:
        hours[at.replace(minute=0, second=0, microsecond=0)].update(t for t in line.lower().split(" ") if t.startswith("#") and len(t) > 1)
    return hours


def within_bounds(exact, approx, k=10):
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    tenth = counts[k - 1] if len(counts) >= k else 0
    assert len(approx) == min(k, len(exact))
    assert all(abs(exact[h] - c) <= 0.001 * n for h, c in approx.items())
    assert all(h in approx for h, c in exact.items() if c > tenth + 0.002 * n)
    assert all(exact[h] >= tenth - 0.002 * n for h in approx)


def test_every_hour_of_the_relay_lines(spark, sf01):
    hours = exact_counts([(r.received_at, r.line) for r in inputs.relay(spark, sf01).select("received_at", "line").collect()])
    got = defaultdict(dict)
    for r in trends.trending_last_day(spark, sf01).collect():
        got[r.period_end][r.hashtag] = r.approx_count
    end, last, periods = min(hours) + HOUR, max(hours) + HOUR, 0
    while end <= last:
        exact = sum((hours[end - i * HOUR] for i in range(1, 25) if end - i * HOUR in hours), Counter())
        within_bounds(exact, got.pop(end, {}))
        end, periods = end + HOUR, periods + 1
    assert not got and periods > 100


def test_late_and_repeated_batches(spark):
    table = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    at = lambda hour: dt.datetime(2026, 3, 2, hour, 30)
    lines = lambda rows: spark.createDataFrame(rows, "received_at timestamp, line string")
    hs.save_hourly_summaries(lines([(at(1), "#a #A #b"), (at(3), "no tags"), (None, "#lost")]), table, batch=1)
    for _ in range(2):  # a batch that is written again adds nothing
        hs.save_hourly_summaries(lines([(at(1), "#b #b #b # plain"), (at(2), "#c")]), table, batch=2)
    saved = hs.read_summaries(spark, table)
    top = lambda start, end: {tuple(r) for r in hs.top_in_period(saved, *[F.lit(dt.datetime(2026, 3, 2, h)) for h in (start, end)]).collect()}
    assert top(1, 2) == {("#a", 2), ("#b", 4)}
    assert top(2, 4) == {("#c", 1)}
    assert top(3, 4) == set()
    by_hour = {(r.period_end.hour, r.hashtag, r.approx_count) for r in hs.top_at_every_hour(saved, hours=2, k=1).collect()}
    assert by_hour == {(2, "#b", 4), (3, "#b", 4), (4, "#c", 1)}
