"""Runnable jobs over the corpus tables: each takes the session and the folder with the
tables and returns its result over all rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwise.llm import warc
from spotwise.llm.chunk_dedup import dedup_chunks
from spotwise.llm.decontamination import find_passages
from spotwise.llm.lexical_search import rank_documents
from spotwise.llm.line_dedup import dedup_lines
from spotwise.llm.ngram_join import join_similar
from spotwise.llm.packing import pack_documents
from spotwise.llm.personal_data import KINDS, find_personal_data, spans_text
from spotwise.llm.suffix_dedup import dedup_substrings
from spotwise.llm.texts import cut_lineage
from spotwise.llm.toxicity import fit_toxicity, score_toxicity
from spotwise.llm.vector_dedup import link_vectors
from spotwise.session import checkpoint_dir

TOXIC_FROM = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return dedup_lines(read_table(spark, sf_dir, "documents")).drop("row_key")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold passages of benchmark items."""
    return find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("row_key")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return join_similar(read_table(spark, sf_dir, "documents")).drop("row_key")


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 100-byte strings that start earlier."""
    found = dedup_substrings(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and list the captures."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages = read_table(spark, sf_dir, "pages")
    warc.write_archives(pages, folder)
    page_type = pages.schema["page_id"].dataType
    captures = warc.assemble_captures(warc.read_archives(spark, folder)).select(
        F.col("metadata.fields")["page-id"].cast(page_type).alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("response.refers_to").alias("refers"),
        "capture_id",
        "target_uri",
    )
    captures = cut_lineage(captures)
    originals = captures.select(F.col("capture_id").alias("refers"), F.col("page_id").alias("refers_to"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"]
    # Responses refer to nothing, so only revisits have to find their original.
    revisits = captures.filter("refers IS NOT NULL").join(originals, "refers", "left").select(columns)
    return revisits.unionByName(captures.filter("refers IS NULL").withColumn("refers_to", F.lit(None).cast(page_type)).select(columns))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return dedup_chunks(read_table(spark, sf_dir, "documents")).drop("row_key")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted to three quarters of the labels; the
    rest, chosen by a checksum of the id, is held out to measure it."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents as tokens, packed into sequences of 4096. TOKENIZER_DIR names the folder
    with the tokenizer's file."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, sf_dir, "documents"), path).drop("row_key")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of what its form gives away,
    and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    counts = [F.size(F.filter("known", lambda s, i=i: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("known", "learnt"))).alias("spans"), F.size("learnt").cast("long").alias("n_learnt"),
    )


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's near-duplicates by cosine: how many, and the group they form."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
