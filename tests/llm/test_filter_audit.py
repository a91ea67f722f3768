"""The filter audit against brute force on small made-up tables, and against its reference SQL."""

import os
import re
from itertools import permutations

import duckdb
import pytest

from tagstream.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters
from tagstream.llm.jobs import filter_orders
from tests.compare import assert_same_rows, duck_rows, spark_rows

LABELS = "doc_id long, quality int, toxic int"


def failed(text, doc_id, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any(t == text and i < doc_id for i, t in docs)}
    return {f for f, hit in tests.items() if hit}


def test_orders_match_brute_force(documents, spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [(long, "a"), (long, "b"), (long, None), (None, "a"), ("", ""), (long + " #", "a"), (long.upper(), "b"), ("a " * 80, "b"),
             ("few & FEW", "a"), ("few & FEW", "a"), (long + " ", "a"), ("é" * 30, "b")] + [("hot text", "c")] * 300
    frame = documents(texts)
    frame = frame.union(frame.where("doc_id = 1"))  # a row repeated with its id
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (3, 0, 1), (9, 1, 1), (50, 1, None), (999, 1, 1)], LABELS)
    docs = [(i, t or "") for i, (t, _) in enumerate(texts)]
    rows = [(s or "", failed(t or "", i, docs), i in (1, 9, 50), i in (3, 9)) for i, (t, s) in enumerate(texts)]
    rows.append(rows[1])
    removed, want = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [r for r in left if f in r[1]]
                want[part, "".join(order), step] = (len(left) - len(out), len(out), sum(f in r[1] for r in gone),
                                                    sum(r[0] == part and r[1] == {f} for r in rows), sum(r[2] for r in out), sum(r[3] for r in out))
                removed[part, f] = removed.get((part, f), 0) + len(out)
                left, gone = [r for r in left if f not in r[1]], gone + out
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(frame, labels).collect()}
    assert {k: tuple(r)[3:9] for k, r in got.items()} == want
    assert all(r.shapley == removed[part, order[step - 1]] for (part, order, step), r in got.items())


def test_empty_tables(documents, spark):
    none = spark.createDataFrame([], LABELS)
    assert audit_filters(documents(["x"]).where("doc_id < 0"), none).collect() == []
    assert audit_filters(documents(["x"]), none).count() == 600


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    df = filter_orders(spark, path)
    assert_same_rows(spark_rows(df), duck_rows(con, FILTER_AUDIT_SQL, df.columns))
