"""Ranked search against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from spotwise.llm import lexical_search
from spotwise.llm.lexical_search import build_index, pack, rank_documents, search, unpack

DOCS, ITEMS = "doc_id bigint, text string, shard string, term int", "item_id bigint, text string, block int"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered)


def ranking(docs, item, count):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for doc_id, own in counts:
        size, score = 50 + 50 * own.total() * total // length, 0
        for term in set(terms(item)) & set(own):
            df = sum(term in c for _, c in counts)
            score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10**9 * own[term] // (1000 * own[term] + 20 * size))
        if score:
            found.append((-score, -1 if doc_id is None else doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:count], 1)]


def made_up():
    rng = random.Random(1)
    words = ["the", "of", *[f"{a}{b}" for a in "abcdefghij" for b in ("ar", "Él", "9", "ox", "ñu")]]
    prose = lambda n: " ".join(rng.choices(words, [200, 100, *(60 / i for i in range(1, 51))], k=n))
    docs = [(i, prose(rng.randint(1, 200))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, "--- !!"), (None, docs[0][1]), (5, docs[5][1]), (5, "other words"), (603, prose(30_000))]
    items = [(i, prose(12)) for i in range(8)] + [(8, None), (9, "?"), (10, "unseen-word"), (11, "THE the éL"), (1, "of"), (None, "aar the")]
    return docs, items


def test_ranking(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    docs, items = made_up()
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(3)
    found = {}
    for r in rank_documents(table, spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], ITEMS), 50).collect():
        found.setdefault(r.item_id, []).append((r["rank"], -1 if r.doc_id is None else r.doc_id, r.score))
    expected = {}
    for item_id, text in items:
        if best := ranking(docs, text, 50):
            expected[item_id] = sorted(expected.get(item_id, []) + best)
    assert {k: sorted(v) for k, v in found.items()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "x", 1)], DOCS)
    items = spark.createDataFrame([(1, "some", 1)], ITEMS)
    assert rank_documents(docs, items).count() == 1
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_an_index_serves_several_searches(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "red stone", "x", 1), (2, "red red river", "x", 1)], DOCS)
    index = build_index(docs, f"{scratch_dir}/index")
    ask = lambda text: [r.doc_id for r in search(index, spark.createDataFrame([(1, text, 1)], ITEMS), 1).collect()]
    assert ask("red") == [2] and ask("stone") == [1] and ask("sand") == []


def test_packed_numbers():
    numbers = np.array([0, 1, 127, 128, 300, 16_383, 16_384, 2**31])
    packed, sizes = pack(numbers)
    assert (unpack(packed.tobytes()) == numbers).all() and sizes.tolist() == [1, 1, 1, 2, 2, 2, 3, 5]
    assert len(unpack(b"")) == 0


def test_memory_of_an_index_shard():
    rng, shard = random.Random(3), lexical_search._Shard()
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(1_000)]
    # Tables that every piece shares are made before.
    lexical_search._Shard().add(pa.array([0]), ["a"])
    tracemalloc.start()
    for start in range(0, len(texts), 50):
        shard.add(pa.array(range(start, start + 50)), texts[start : start + 50])
    tracemalloc.reset_peak()
    blocks = 0
    for batch in shard.rows(0, pa.int64()):
        assert batch.num_rows <= lexical_search.ROWS_AT_ONCE
        blocks += batch.num_rows - batch.column("term").null_count
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert blocks == len({w for t in texts for w in t.split()})
    assert peak < 100 * shard.size
