"""Prepare the documents of a corpus for training, stage by stage.

Every stage takes the session, the documents its predecessor left and the folder with the
corpus tables. What a stage returns is written as Parquet and read again by the next one,
so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwise.llm.decontamination import find_passages
from spotwise.llm.line_dedup import dedup_lines
from spotwise.llm.ngram_join import join_similar
from spotwise.llm.packing import pack_documents
from spotwise.llm.queries import TOKENIZER_FILE, TOXIC_FROM, read_table
from spotwise.llm.texts import keep_rows, row_key
from spotwise.llm.toxicity import fit_toxicity, score_toxicity
from spotwise.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return keep_rows(docs, scores.filter(F.col("score") >= TOXIC_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus. Documents of which
    nothing is left go; n_chars follows the text. Missing texts stay missing, and exact
    repeats of a row all stay."""
    rest = [c for c in docs.columns if c != "text"]
    others = docs.select(row_key().alias("row_key"), F.struct(*rest).alias("rest"), F.col("text").isNotNull().alias("has_text"))
    # The texts stay where dedup_lines left them, by row_key; only the other columns move.
    edited = dedup_lines(docs).select("row_key", "text", "n_removed").dropDuplicates(["row_key"])
    joined = others.join(edited, "row_key").filter("n_removed = 0 OR trim(text) <> ''")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))
    changed = {"text": F.when(F.col("has_text"), F.col("text")), "n_chars": length}
    return joined.select(*[changed.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id out of each class of near-duplicates."""
    classes = join_similar(docs)
    first = classes.filter("first_of_class").select("row_key").distinct()
    return keep_rows(docs, classes.select("row_key").distinct().join(first, "row_key", "left_anti")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return keep_rows(docs, find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("row_key").distinct())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).drop("row_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
