"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string, rest int, `_key` string"


@pytest.fixture(scope="module")
def corpus(spark, scratch_dir):
    """Documents whose texts repeat lines, resemble each other or quote a benchmark item, with
    further columns whose names the stages use themselves."""
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    line, item, passage = prose(9), prose(30), prose(80)
    texts = {1: f"{line}\n{prose(40)}", 2: f"{prose(50)}\n{line}", 3: line, 4: passage, 5: f"{passage} end", 6: f"{prose(30)} {item} {prose(30)}", 7: None, 8: "", 9: prose(20)}
    rows = [(i, t, "en", "web", len(t or ""), "x", 1, None) for i, t in texts.items()] + [(9, texts[9], "en", "web", len(texts[9]), "x", 1, None)]
    folder = f"{scratch_dir}/corpus"
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, texts, folder


def test_repeated_lines_go(spark, corpus):
    docs, texts, folder = corpus
    left = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    found = {r.doc_id: r for r in left.collect()}
    assert left.columns == docs.columns and left.count() == 8  # text 9 stays twice
    # Nothing is left of text 3, and text 5 is a line with one word more than text 4.
    assert sorted(found) == [1, 2, 4, 6, 7, 8, 9] and found[7].text is None and found[8].text == ""
    assert found[1].text == texts[1] and found[2].text == texts[2].split("\n")[0] and found[2].n_chars == len(found[2].text)
    assert (found[2].rest, found[2].row_key, found[2].lang) == (1, "x", "en")


def test_one_of_similar_and_no_quotes_stay(spark, corpus):
    docs, texts, folder = corpus
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    single = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert 4 in ids(single) and 5 not in ids(single) and ids(single).count(9) == 1 and single.columns == docs.columns
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert ids(clean) == [1, 2, 3, 4, 5, 7, 8, 9, 9] and clean.columns == docs.columns


def test_all_stages_in_a_row(spark, corpus):
    pytest.importorskip("tokenizers")
    assert "TOKENIZER_DIR" in os.environ
    packed = {r.doc_id for r in corpus_pipeline.run(spark, corpus[2]).collect()}
    assert {1, 2, 4, 9} <= packed and not packed & {3, 5, 6}
