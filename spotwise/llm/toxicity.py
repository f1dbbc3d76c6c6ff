"""Score texts for toxicity with a linear model over hashed word n-grams.

Method: logistic regression fitted by FTRL-proximal. Every coordinate has its own
learning rate, and L1 regularisation leaves most weights at exactly zero, so the model
is a short list of hashed features and weights that is cheap to broadcast.

Features are the presence of single words, pairs of neighbours and pairs with one word
skipped between them; letters, digits and non-ASCII characters make words.

FTRL learns from one example after the other. So that fitting spreads over the cluster,
the labelled texts are dealt by a hash into parts of about ``part_rows``. Every part is
fitted by a task of its own, and the model is the mean of their weights: every labelled
text counts, and chance in a single part counts less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.llm.hashing import PUNCTUATION, mix, pieces, word_hashes
from spotwise.llm.texts import read_texts

FEATURE_BITS = 20
PART_ROWS = 12_000
PASSES = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.5
BIAS = 0


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and feature numbers of the features present in each text."""
    words, offsets = word_hashes(texts, PUNCTUATION)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    rows, found = [row], [words]
    for gap in (1, 2):
        inside = row[gap:] == row[:-gap]
        rows.append(row[gap:][inside])
        found.append(mix(words[:-gap][inside] * np.uint64(gap * 2 + 1) + words[gap:][inside]))
    numbers = (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return np.concatenate(rows), np.where(numbers == BIAS, 1, numbers)


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights fitted to examples of present features and a 0/1 label; weight BIAS is
    the intercept, which is not regularised."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        w = np.where(np.abs(z[at]) <= L1, 0.0, w)
        return np.where(at == BIAS, -z[at] / ((BETA + np.sqrt(n[at])) / ALPHA), w)

    for _ in range(passes):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(np.arange(1 << FEATURE_BITS))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", part_rows: int = PART_ROWS,
) -> dict[int, float]:
    """The non-zero weights, by feature number, learnt from all texts whose id has a 0/1
    label. Rows without id, label or text are left out; of an id with several labels the
    larger counts. Without labelled texts the model is empty and scores everything 0.5."""
    judged = (
        labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    parts = max(1, -(-docs.select(F.col(id_column).alias("doc_id")).join(judged, "doc_id").count() // part_rows))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "row_key"])
        examples = []
        for start in range(0, len(rows), 500):
            part = rows.iloc[start : start + 500]
            row, found = features(part["text"].tolist())
            pairs = np.unique(row << FEATURE_BITS | found)
            ends = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(part) + 1))
            pairs = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            examples += [
                (np.append(pairs[a:b], np.int32(BIAS)), label) for a, b, label in zip(ends[:-1], ends[1:], part["label"], strict=True)
            ]
        weights = ftrl(examples)
        kept = np.flatnonzero(weights)
        return pd.DataFrame({"feature": kept, "weight": weights[kept]})

    place = F.xxhash64("row_key")
    examples = read_texts(docs, id_column, text_column).join(judged, "doc_id").select(
        "row_key", "text", "label", place.alias("place"), F.pmod(place, F.lit(parts)).alias("part")
    )
    fitted = examples.groupBy("part").applyInPandas(fit, "feature long, weight double")
    # Sorted, so that sums do not depend on the order in which tasks end.
    mean = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda x, w: x + w) / parts
    return {r.feature: r.weight for r in fitted.groupBy("feature").agg(mean.alias("weight")).collect()}


def score_toxicity(docs: DataFrame, weights: dict[int, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """row_key, doc_id and score (0 to 1, higher for likelier toxic) of every row. A
    missing or empty text gets the score of a text without known features."""
    texts = read_texts(docs, id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[list(shared.value)] = list(shared.value.values())
        for batch, rows in pieces(batches):
            row, found = features(rows)
            known = table[found] != 0
            pairs = np.unique(row[known] << FEATURE_BITS | found[known])
            sums = np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)], minlength=len(rows))
            scores = 1 / (1 + np.exp(-np.clip(sums + table[BIAS], -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(scores)], names=["row_key", "doc_id", "score"]
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"row_key bigint, doc_id {kind}, score double")
