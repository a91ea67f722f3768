"""Hard negatives against brute force on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tagstream.llm.hard_negatives import LEVELS, mine_hard_negatives, narrow, summaries

SCHEMA = "vec_id long, embedding array<float>, label int, id int, score string, lists int, block string"


def brute(rows, anchors, positives=5, negatives=3):
    rows = [(i, lab, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, lab in rows
            if lab is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    dot = lambda a, b: int(sum(x * y for x, y in zip(a, b)))
    found = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        ranked = sorted((-dot(v, w), i, lab) for i, lab, w in rows if i != a)
        for near, p, _ in [r for r in ranked if r[2] == label][:positives]:
            allowed = [r for r in ranked if r[2] != label and -50 * near <= -100 * r[0] <= -95 * near][:negatives]
            found += [(a, p, n, i, -near, -s) for n, (s, i, _) in enumerate(allowed, 1)]
    return sorted(found)


def mined(spark, rows, anchors, **options):
    frame = spark.createDataFrame([(i, v, lab, 1, "x", 2, "y") for i, v, lab in rows], SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id").isin(anchors), **options).collect())


def test_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(4, 20))
    rows = []
    for i in range(400):
        label = int(rng.integers(4)) if i % 3 else 0  # one label holds many rows
        v = centers[label] + rng.normal(size=20) * 1.5
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], label))
    rows += [(1000 + i, rows[i][1], (rows[i][2] + i) % 4) for i in range(60)]  # ties
    rows += [(2000, None, 1), (2001, rows[0][1], None), (2002, [None] * 20, 1), (2003, [float("nan")] * 20, 1), (2004, [float("inf")] * 20, 1),
             (2005, [], 2), (2006, [0.5, 0.5], 2), (2007, [0.0] * 20, 3)]
    anchors = [*range(0, 400, 7), 1001, 2000, 2005, 2006, 2007]
    want = brute(rows, anchors)
    assert len(want) > 300 and mined(spark, rows, anchors) == want
    assert mined(spark, rows, anchors, positives=2, negatives=9) == brute(rows, anchors, 2, 9)


def test_repeated_rows_and_empty_tables(spark):
    # The repeated row 2 is a positive of 1 twice; the repeated anchor asks once.
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.5, 0.0], 0), (2, [0.5, 0.0], 0), (3, [0.4, 0.0], 1)]
    assert mined(spark, rows, [1]) == [(1, 2, 1, 3, 128 * 256, 102 * 256)] * 2
    assert mined(spark, rows[:1], [1]) == [] and mined(spark, rows, [9]) == [] and mined(spark, [], [1]) == []


def test_bounds_never_close_a_possible_pair():
    rng = np.random.default_rng(5)
    for width in (16, 64):
        a, b = (np.floor(256 * rng.normal(size=(n, width)) * rng.random((n, 1))) for n in (40, 300))
        scores = a @ b.T
        floor, ceiling = np.quantile(scores, 0.9, axis=1), np.quantile(scores, 0.97, axis=1)
        stored = [np.concatenate([summaries(v, n) for n in LEVELS], 1) for v in (a, b)]
        open_, kept = narrow(np.ones(scores.shape, bool), *stored, floor, ceiling)
        wanted = (scores >= floor[:, None]) & (scores <= ceiling[:, None])
        assert open_[wanted[:, kept]].all() and not wanted[:, np.setdiff1d(np.arange(300), kept)].any()
