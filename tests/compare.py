"""Order-free comparison of a Spark result with rows from DuckDB or hand-written expectations."""

import datetime
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def assert_same_rows(got, want, limit=8):
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())
    extra = list((g - w).elements())
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {missing[:limit]}; unexpected {extra[:limit]}")
