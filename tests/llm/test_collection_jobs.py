"""Operators over whole tables against brute force on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tagstream.operators.components import connected_components
from tagstream.llm.hash_ring import assign_shards, place_cells
from tagstream.llm.shingle_join import link_near_copies, tree_join
from tagstream.llm.source_mix import mix_sources
from tagstream.llm.tables import word_count
from tagstream.llm.token_packing import OpenSequences, pack_documents
from tagstream.llm.warc import read_archives, read_manifest, write_archives
from tagstream.llm.weighted_fingerprints import fingerprints, likeness
from tagstream.session import new_work_dir


def words(seed, n, stock=500):
    rng = random.Random(seed)
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


def test_archives_round_trip(spark):
    body = "x" * 2000
    rows = [(1, "u1", body), (2, None, body), (3, "a b\r\nc", "short"), (4, "u", "short"), (5, "u", None), (None, "u", ""),
            (7, "u", "\x1f\x08é" * 400), (8, "u", "".join(map(chr, random.Random(1).choices(range(32, 900), k=90_000))))]
    folder = new_work_dir(spark, "test_archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    files = read_manifest(spark, folder)
    for size in (1 << 25, 1000):
        got = {r.record_id: r for r in read_archives(spark, files, range_bytes=size).collect()}
        assert len(got) == len(rows)
        for page_id, _, html in rows:
            data, r = (html or "").encode(), got[page_id]
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
            assert page_id == 1 or bytes(r.payload) == data
    assert got[3].target_uri == "a%20b%0D%0Ac"


def test_source_mix_meets_targets(documents):
    rng = random.Random(5)
    docs = [(" ".join(words(i, rng.randint(1, 90))), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs += [("one two", "tiny"), (None, "a"), ("", "b")]
    rows = mix_sources(documents(docs), word_count("text")).selectExpr("doc.source as source", "size", "source_size", "target", "copies")
    rows = rows.collect()
    total, taken, target = Counter(), Counter(), {}
    for r in rows:
        total[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert len(rows) == len(docs) and abs(sum(target.values()) - sum(total.values())) < 1e-6
    assert target["tiny"] == 6 and all(abs(taken[s] - target[s]) <= max(1, 0.01 * target[s]) for s in target)


def test_packing_is_gapless_and_tight(documents):
    from tokenizers import Tokenizer
    texts = [" ".join(words(i, n)) for i, n in enumerate([3, 900, 0, 40, 2500, 10] * 8)] + [None, "é  ü\n\n<|endoftext|>'ll  "]
    rows = pack_documents(documents(texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (n == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert len(places) <= sum(r.length for r in rows) / 1024 * 1.05 + 1


def test_sequences_hold_the_tokens_of_their_documents(documents):
    from tokenizers import Tokenizer
    texts = [" ".join(words(i, n)) for i, n in enumerate([3, 900, 2500, 10])] + [None]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = defaultdict(list)
    for r in pack_documents(documents(texts)).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 2 * r.length
        got[r.doc_id] += np.frombuffer(r.ids, "<u2").tolist()
    assert got == {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for i, text in enumerate(texts)}


def test_fullest_sequence_closes_first():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 5, 9)] == [(0, 0), (1, 0), (2, 0)]  # a third open one closes the fullest, 2
    assert bins.place(1) == (0, 6) and bins.place(5) == (1, 5)


def test_shards_are_even_and_move_little(documents):
    docs = documents(["x" * (i % 40 + 1) for i in range(3000)] + [None])
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = assign_shards(docs, F.col("doc_id"), size).selectExpr("row.text", "shard", "slot").collect()
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        load[r.shard] += len(r.text or "") + 1
        slots[r.shard].append(r.slot)
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    loads = {cell: 1 for cell in range(0, 1 << 16, 16)}
    before, after = place_cells(loads, 8, 128, 0.2), place_cells(loads, 9, 128, 0.2)
    assert sum(before[c] != after[c] for c in loads) < 0.3 * len(loads)


def test_fingerprints_estimate_weighted_jaccard(spark):
    texts = [(0, " ".join(words(1, 300, 60))), (1, " ".join(words(1, 200, 60) + words(2, 100, 60))), (2, " ".join(words(1, 300, 60))),
             (3, " ".join(f"z{i}" for i in range(50))), (4, ""), (5, None)]
    frame = spark.createDataFrame(texts, "id long, text string").repartition(3, "id")
    got = {r.id: r.samples for r in fingerprints(frame, ["id"], samples=256).collect()}
    a, b = Counter(texts[0][1].split()), Counter(texts[1][1].split())
    want = sum((a & b).values()) / sum((a | b).values())
    share = lambda i, j: sum(x == y for x, y in zip(got[i], got[j])) / 256
    assert abs(share(0, 1) - want) < 0.12 and share(0, 2) == 1 and share(0, 3) == 0 and set(got) == {0, 1, 2, 3}
    pair = spark.createDataFrame([([1, 2], [1, 3]), (None, None), ([1], None)], "a array<int>, b array<int>")
    assert [r[0] for r in pair.select(likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0]


def components_by_hand(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 30)] + [(rng.randrange(40, 90), rng.randrange(40, 90)) for _ in range(30)]
    want = components_by_hand({n for l in links for n in l}, links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n in got} and all(n in got or a == b for a, b in links for n in (a, b))


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def test_near_copies_match_brute_force(documents):
    rng = random.Random(6)
    shared, texts = words(7, 40), [None, "", " \n", "Two words", "two WORDS", "İ two words"]
    for i in range(25):
        base = words(100 + i, rng.choice([12, 60, 300])) + (shared if i % 2 else [])
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts.append(texts[-1])
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = components_by_hand(range(len(texts)), links)
    rows = link_near_copies(documents(texts)).collect()
    assert len(links) > 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_tree_lets_every_similar_pair_through():
    rng = np.random.default_rng(8)
    counts = rng.integers(0, 9, (150, 64))
    counts[75:] = counts[:75] + (rng.random((75, 64)) < 0.05)
    sizes, one = counts.sum(1), np.zeros(150, bool)
    a, b = tree_join(sizes, counts, np.arange(150), one)
    bound = np.minimum(counts[:, None], counts[None]).sum(2)
    want = {(i, j) for i in range(150) for j in range(i) if 9 * bound[i, j] >= 4 * (sizes[i] + sizes[j])}
    assert {(max(p), min(p)) for p in zip(a.tolist(), b.tolist())} == want and len(want) >= 75


def test_empty_documents_table(documents):
    none = documents(["x"]).where("doc_id < 0")
    assert link_near_copies(none).collect() == []
    assert mix_sources(none, word_count("text")).collect() == []
    assert pack_documents(none).collect() == []
    assert assign_shards(none, F.col("doc_id"), F.lit(1)).collect() == []
