"""Corpus operators against plain versions on small tables with odd rows. All texts,
addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
import brute
from spotwise.llm import packing, queries, suffix_dedup
from spotwise.llm.chunk_dedup import dedup_chunks
from spotwise.llm.decontamination import find_passages
from spotwise.llm.fingerprints import fingerprint, likeness
from spotwise.llm.line_dedup import dedup_lines
from spotwise.llm.ngram_join import common_prefixes, join_similar
from spotwise.llm.packing import fill_patterns, pack_documents
from spotwise.llm.personal_data import find_personal_data, known_forms, spans_text
from spotwise.llm.suffix_dedup import dedup_substrings
from spotwise.llm.texts import row_key
from spotwise.llm.toxicity import fit_toxicity, score_toxicity
from spotwise.llm.warc import assemble_captures, read_archives, write_archives

SCHEMA = "doc_id bigint, text string, row_key string, line_key int, `key` string"


def prose(rng, words):
    text = " ".join(rng.choice("ab cd efg hij klmn opq rst uvwé xyz ñandú over under river stone".split()) + rng.choice("abcdefgh") for _ in range(words))
    return text.replace(" stonea", ".\n")


def odd_rows():
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = prose(rng, 80)
    near = passage.split(" ")
    near[40] = "changed"
    texts += [passage, passage, " ".join(near), f"{texts[0]} {passage} {texts[1]}", None, "", " \n\n ", "a" * 700, prose(rng, 20_000), passage.upper()]
    texts += ["\n".join(["one line that many texts have in common here", f"a line that differs in word {i} only at the end"]) for i in range(30)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(d, t, "x", 1, None) for d, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines(docs, rows, empty):
    found = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    assert found == brute.kept_lines(rows)
    assert dedup_lines(empty).count() == 0


def test_short_lines_that_repeat(spark):
    rows = [(1, "all rights reserved.\n\nhome"), (2, "All  rights reserved.\n\nall rights kept.\nHome"), (3, "home\n \nhome again")]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: rows[0][1], 2: "\nall rights kept.", 3: " \nhome again"}


def test_substrings(docs, rows, empty):
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in dedup_substrings(docs).collect()}
    gone = brute.removed_bytes(rows)
    for doc_id, text in rows:
        left = bytes(b for b, g in zip((text or "").encode(), gone[doc_id], strict=True) if not g)
        assert found[doc_id] == (sum(gone[doc_id]), hashlib.sha256(left).hexdigest())
    assert dedup_substrings(empty).count() == 0


def test_substrings_around_common_phrases(spark, docs, rows, monkeypatch):
    """Anchors are split as soon as they have three places."""
    monkeypatch.setattr(suffix_dedup, "PLACES_PER_TASK", 2)
    rng = random.Random(8)
    phrase = prose(rng, 30)
    more = [(1000 + i, f"{prose(rng, 9)} {phrase[i % 7 : 60 + i % 60]} {prose(rng, 9)}") for i in range(120)]
    rows = [*rows[:50], *more, (None, phrase), (None, None)]
    found = dedup_substrings(spark.createDataFrame([*rows, more[0]], "doc_id bigint, text string").repartition(3)).collect()
    gone = brute.removed_bytes([(-1 if d is None and t else -2 if d is None else d, t) for d, t in rows])
    assert len(found) == len(rows) + 1
    assert {(r.doc_id, r.n_removed) for r in found} == {(None if d < 0 else d, sum(g)) for d, g in gone.items()}


def test_substrings_of_texts_that_share_a_short_phrase(spark):
    for seed in range(4):
        rng = random.Random(seed)
        noise = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300))
        phrase = noise()[:60]
        rows = [(i, f"{noise()}{phrase}{noise()}") for i in range(2)]
        found = dedup_substrings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert sorted((r.doc_id, r.n_removed) for r in found) == [(0, 0), (1, 0)]


def test_substrings_of_repeated_rows(spark):
    rng = random.Random(3)
    phrase = prose(rng, 12)[:60]
    first, second = (f"{prose(rng, 60)}{phrase}{prose(rng, 60)}" for _ in range(2))
    rows = [(1, first), (1, first), (2, second), (3, first)]
    found = {(r.doc_id, r.n_removed) for r in dedup_substrings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(1, 0), (2, 0), (3, len(first.encode()))}


def test_lines_of_repeated_rows(spark):
    line = "the quick brown fox jumps over the lazy dog"
    rows = [(1, line), (1, line), (2, line.replace("brown", "red")), (3, "nothing like the other lines here")]
    found = sorted((r.doc_id, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert found == [(1, 0), (1, 0), (2, 1), (3, 0)]


def test_similar_documents(docs, rows, empty):
    found = {r.doc_id: r.class_id for r in join_similar(docs).collect()}
    assert found == brute.similar_classes(rows)
    assert join_similar(empty).count() == 0


def test_large_group_of_near_copies(spark):
    rng = random.Random(9)
    words = prose(rng, 120).split()
    rows = [(i, " ".join([*words[: i % 110], f"edit{i}", *words[i % 110 + 1 :]])) for i in range(300)]
    assert {r.class_id for r in join_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()} == {0}


def test_prefixes_are_shortened_for_barely_similar_pairs(spark):
    """Each text has a partner with one run of words replaced: 200 pairs at 0.8 to 0.82."""
    rng = random.Random(21)
    rows = []
    for pair in range(200):
        words = [f"w{rng.randrange(10**9)}" for _ in range(204)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:90], *(f"x{pair}y{i}" for i in range(17)), *words[107:]]))]
    kept = brute.similar_classes(rows)
    assert sum(d != c for d, c in kept.items()) == 200
    found = {r.doc_id: r.class_id for r in join_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(found[d] == c for d, c in kept.items()) >= 0.99 * len(rows)


def test_barely_similar_pairs_are_found_among_many_closer_ones(spark):
    """Of 1,000 pairs, 900 differ in one word and 100 in a run of words, at 0.8 to 0.82."""
    rng = random.Random(22)
    rows = []
    for pair in range(1000):
        words = [f"w{rng.randrange(10**9)}" for _ in range(204)]
        end = 107 if pair % 10 == 0 else 91
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:90], *(f"x{pair}y{i}" for i in range(end - 90)), *words[end:]]))]
    found = {r.doc_id: r.class_id for r in join_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(found[2 * pair + 1] == 2 * pair for pair in range(0, 1000, 10)) >= 99


def test_common_prefixes():
    one = np.array([[[1, 2, 3], [4, 5, 6]], [[1, 2, 3], [4, 5, 6]]])
    other = np.array([[[1, 0, 3], [4, 5, 0]], [[0, 2, 3], [0, 5, 6]]])
    assert common_prefixes(one, other).tolist() == [2, 0]


def test_every_near_text_counts(spark, docs, rows):
    assert {r.doc_id: r.n_links for r in join_similar(docs).collect()} == brute.near_texts(rows)
    rng = random.Random(12)
    words = prose(rng, 600).split()
    copies = [(i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]])) for i in range(300)]
    found = join_similar(spark.createDataFrame([*copies, (300, copies[0][1])], "doc_id bigint, text string")).collect()
    assert len(found) == 301 and {r.n_links for r in found} == {299}


def test_chunks_keep_first_copies(docs, rows, empty):
    found = {r.doc_id: r for r in dedup_chunks(docs).collect()}
    gone = brute.removed_bytes(rows, 64)
    for doc_id, text in rows:
        assert found[doc_id].n_bytes == len((text or "").encode())
        assert found[doc_id].n_removed <= sum(gone[doc_id])
    assert found[41].n_removed == found[41].n_bytes and found[43].n_removed > 100
    assert dedup_chunks(empty).count() == 0


def test_passages(spark, empty):
    rng = random.Random(6)
    item = prose(rng, 40).replace("\n", " ")
    edited = item[:50] + "#" + item[51:120] + item[121:]
    docs = spark.createDataFrame(
        [(1, prose(rng, 300) + item.upper() + "é"), (2, "éé" + edited + prose(rng, 50)), (3, prose(rng, 400)), (4, None), (5, "")], "doc_id bigint, text string"
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7].edits == 0
    assert abs(found[2, 7].start - 2) <= 5
    assert find_passages(empty, benchmark).count() == find_passages(docs, benchmark.limit(0)).count() == 0


def test_items_too_short_for_edits(spark):
    texts = ["Q: What is 12\ttimes 12? A: 144", "what is 12 times 13?", "Ja, 144.", "1440 or a144", "\u00f1144", "yes", "an eye-opener: YES", None]
    items = {1: "What is 12 times 12?", 2: "144", 3: "yes", 4: " ", 5: "", 6: "or", 7: "z", 8: "times 12? a:"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = find_passages(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()
    spaced = [(t or "").lower().replace("\t", " ") for t in texts]
    alone = lambda item, text: re.search(rf"(?<!\w){re.escape(item)}(?!\w)", text)
    expected = {(d, i) for d, text in enumerate(spaced) for i, item in items.items()
                if item.strip() and (item.lower() in text if len(item) >= 12 else alone(item, text))}
    assert {(r.doc_id, r.item_id) for r in found} == expected == {(0, 1), (0, 2), (0, 8), (2, 2), (3, 6), (5, 3), (6, 3)}
    assert all(texts[r.doc_id][r.start : r.end].lower().replace("\t", " ") == items[r.item_id].lower() for r in found)


def test_short_excerpts_of_items(spark):
    rng = random.Random(8)
    item = prose(rng, 60).replace("\n", " ")[:300]
    starts = [0, 7, 33, 101, 158, 231]
    rows = [(s, f"{prose(rng, 80)} {item[s : s + 69]} {prose(rng, 80)}") for s in starts] + [(1000, prose(rng, 160))]
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = find_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert sorted(r.doc_id for r in found) == starts


def test_fingerprints(docs, rows, empty):
    prints = fingerprint(docs).withColumnRenamed("fingerprint", "one")
    found = {r.doc_id: r.one for r in prints.collect()}
    assert len(found) == len(rows) and found[40] == found[41] == found[49] != found[0] and found[44] == found[45] == found[46]
    near = prints.filter("doc_id = 40").select("one").crossJoin(prints.filter("doc_id = 42").select(F.col("one").alias("other")))
    assert near.select(likeness(F.col("one"), F.col("other"))).first()[0] > 0.8
    assert fingerprint(empty).count() == 0


def test_personal_data(spark, empty):
    texts = ["mail a.b@c.example.org, a@b or x@y.z@w.v", "ip 10.0.0.256 10.0.0.1.2 1.2.3.4", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
             "+1 (555) 010-9999 +12 34", None, "", "9" * 5000, "@" * 300]
    texts += [f"my customer number 10.0.{i}.7 is fine" for i in range(30)] + ["my customer number AB-77 is fine"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).select(
        "doc_id", spans_text(F.col("known")).alias("known"), spans_text(F.col("learnt")).alias("learnt")
    )
    found = {r.doc_id: r for r in found.collect()}
    for doc_id, text in enumerate(texts):
        assert found[doc_id].known == ",".join(brute.personal_spans(text))
    assert found[len(texts) - 1].learnt == "ip:19:24"
    assert find_personal_data(empty).count() == 0


def test_addresses_with_very_long_numbers():
    assert known_forms("1.2.3." + "0" * 5000 + "9") == [(0, 5007, "ip")]
    assert known_forms("1.2.3.1" + "0" * 5000) == []


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) + (" you awfulword" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (-1, None, 0)], "doc_id bigint, text string, toxic int")
    weights = fit_toxicity(docs, docs.filter("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, weights).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[600:])
    assert score_toxicity(empty, fit_toxicity(empty, docs)).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 30) + (" badword" if i % 2 else ""), i % 2) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    part = F.pmod(F.xxhash64(row_key()), F.lit(2))
    apart = [fit_toxicity(docs.filter(part == i), docs) for i in range(2)]
    weights = fit_toxicity(docs, docs, part_rows=400)
    assert weights == pytest.approx({f: sum(w.get(f, 0) for w in apart) / 2 for f in {*apart[0], *apart[1]}})


def test_packing(docs, rows, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    pieces = pack_documents(docs, path).collect()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 4096
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
    assert pack_documents(empty, path).count() == 0


def test_words_known_and_new_have_the_tokenizers_ids(monkeypatch):
    pytest.importorskip("tokenizers")
    monkeypatch.setattr(packing, "CACHED_WORDS", 400)
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(5)
    texts = ["", " ", "<|endoftext|> a <|ENDOFTEXT|>", "don't. 'S o.k., ok.. a., b", "\u0130. \u03a3. E\u0301. 1. 2,", "x" * 5_000, "a.\nb,\n\nc."]
    texts += ["".join(rng.choices("aB.,' \n\t1é\u0301<|>\u03a3\u0130 -", k=rng.randint(1, 40))) for _ in range(3_000)]
    for group in (texts[:3], texts[3:], texts[::-1][:1_000], texts):
        expected = words.tokenizer.encode_batch_fast(group, add_special_tokens=False)
        assert [ids.tolist() for ids in words.encode(group)] == [e.ids for e in expected]


def test_patterns_use_up_the_histogram():
    counts = np.random.default_rng(1).integers(0, 50, 65)
    counts[0] = 0
    used = np.zeros_like(counts)
    for lengths, repeats in fill_patterns(counts):
        assert sum(n * k for n, k in lengths.items()) <= 64
        for n, k in lengths.items():
            used[n] += k * repeats
    assert (used == counts).all()


def test_archives(spark, scratch_dir):
    html = "<p>WARC/1.1\r\n\r\nñ</p>" * 10
    pages = [(1, "http://a.example/x y", html), (2, None, html), (3, "http://b.example", None), (4, "http://c.example/?q#f", "short"), (5, "u", "short")]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch_dir}/archives")
    found = {int(r.metadata.fields["page-id"]): r for r in assemble_captures(read_archives(spark, f"{scratch_dir}/archives")).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    assert bytes(found[1].response.payload).decode() == html and found[1].target_uri == "http://a.example/x%20y"
    assert found[2].response.record_type == "revisit" and found[2].response.refers_to == found[1].capture_id
    assert found[2].response.payload_digest == hashlib.sha256(html.encode()).hexdigest() and found[2].response.payload_bytes == len(html.encode())
    assert found[5].response.record_type == "response" and all(r.request for r in found.values())


def test_archived_pages(spark, scratch_dir):
    long = "<p>" + "x" * 100
    pages = [(3, "u", long), (1, "v", long), (2, "w", long), (None, "n", "short"), (4, "w", "short"), (5, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{scratch_dir}/web/pages.parquet")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in queries.archived_pages(spark, f"{scratch_dir}/web").collect()}
    assert found == {1: (103, "response", None), 2: (103, "revisit", 1), 3: (103, "revisit", 1), None: (5, "response", None),
                     4: (5, "response", None), 5: (0, "response", None)}
