"""Removal of repeated passages against brute force on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from tagstream.llm import repeated_passages as rp


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - length + 1):
            if seen[d[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        rows.append((i, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return sorted(rows)


def made_up_texts():
    rng = random.Random(11)
    noise = lambda n: "".join(rng.choices("abcdeé ", k=n))
    line, passage, near = noise(45), noise(400), noise(900)
    texts = [None, "", "short", "a" * 300, "a" * 59, "abc" * 90, noise(30) + "ab" * 200, "\0" * 70 + noise(50), "\0" * 70]
    texts += [noise(rng.randint(0, 200)) + line + noise(rng.randint(0, 200)) for _ in range(60)]  # a common line, shorter than a passage
    texts += [noise(100) + passage[rng.randint(0, 100):][:rng.randint(50, 300)] + noise(100) for _ in range(30)]
    for _ in range(30):  # near copies
        at = rng.randrange(900)
        texts.append(near[:at] + "x" + near[at + 1:])
    texts += [texts[-1], passage + passage, passage + "!" + passage]
    return texts


@pytest.mark.parametrize("piece", [rp.PIECE, 4000, 300])
def test_matches_brute_force(documents, monkeypatch, piece):
    monkeypatch.setattr(rp, "PIECE", piece)  # keys with more text than this are cut again with longer cores
    texts = made_up_texts()
    want = brute(texts, 60)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rp.remove_repeats(documents(texts), length=60).collect())
    assert got == want and sum(r[2] > 0 for r in want) > 60 and sum(r[2] == 0 for r in want) > 40


def test_every_text_has_one_list_of_spans(spark, monkeypatch):
    monkeypatch.setattr(rp, "PIECE", 300)  # so that the passages are found with cores of several lengths
    texts = [t.encode() for t in made_up_texts()[-33:]]
    rows = spark.createDataFrame([(i, 0, 1, t) for i, t in enumerate(texts)], "a long, b long, copies long, data binary")
    found = rp.repeated_spans(rp.WorkTables(spark, "test_spans"), rows, 60, rp.CORE).collect()
    assert len({r.a for r in found}) == len(found) == 33
    for r in found:
        ends = [end for s in r.spans for end in (s.start, s.stop)]
        assert ends == sorted(set(ends)) and ends[-1] <= len(texts[r.a])


def test_repeated_rows_and_empty_tables(documents):
    docs = documents(["b" + "".join(map(str, range(200))), "plain"])
    assert [r.n_removed for r in rp.remove_repeats(docs).orderBy("doc_id").collect()] == [0, 0]
    assert [r.n_removed for r in rp.remove_repeats(docs.union(docs)).orderBy("doc_id").collect()] == [491, 491, 0, 0]
    assert rp.remove_repeats(docs.where("doc_id < 0")).collect() == []


def test_two_stage_order_and_prefixes():
    rng = np.random.default_rng(2)
    for trial in range(60):
        data = rng.integers(0, (2, 3, 250)[trial % 3], rng.integers(1, 300)).astype(np.uint8)
        if trial % 4 == 0:
            data = np.repeat(data, 7)
        text, depth = data.tobytes(), (3, 8, 20)[trial % 3]
        order = rp.two_stage_order(data, depth)
        assert sorted(order.tolist()) == list(range(len(data)))
        order = order[order + depth <= len(data)]
        heads = [text[i:i + depth] for i in order]
        assert heads == sorted(heads)
        shared = [next((n for n in range(depth) if a[n] != b[n]), depth) for a, b in zip(heads, heads[1:])]
        assert rp.common_prefixes(data, order, depth).tolist() == shared


def test_long_texts_are_cut_with_an_overlap(monkeypatch):
    monkeypatch.setattr(rp, "PIECE", 50)
    texts = [bytes(range(200)), b"", b"x" * 9, b"y" * 10]
    windows = Counter()
    for data, number, place, offset in rp.pieces(texts, 10):
        room = rp.remaining(place, len(data))
        for at in np.flatnonzero(room >= 10):
            own = np.searchsorted(place, at, side="right") - 1
            windows[number[own], at - place[own] + offset[own], data[at:at + 10]] += 1
    assert windows == Counter((i, at, t[at:at + 10]) for i, t in enumerate(texts) for at in range(len(t) - 9))
