"""Hard negatives by bounds along a spanning tree of anchors.

A hard negative of an anchor and one of its positives is a row with another label that
scores nearly as high as the positive. Scores are inner products. If two anchors lie
close together, so do their scores with any candidate: they differ by at most the
distance of the anchors times the norm of the candidate. The anchors of a block are
therefore hung into a minimal spanning tree. The root scores every candidate; further
down, a parent's scores bound those of its child, and only candidates whose bounds
overlap the window that matters are scored again.

Anchors and candidates meet block by block, so that memory does not depend on the size of
the table. Each pair of blocks returns the few best rows per anchor, which windows merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwise.llm.texts import cut_lineage
from spotwise.llm.vectors import finite, matrix, of_common_length

ANCHOR_ROWS = 512
CANDIDATE_ROWS = 4_096


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Edges of a minimal spanning tree from the first point on, parents before their
    children: child, parent (-1 for the root) and distance."""
    squares = (points**2).sum(1)
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    waiting = np.ones(len(points), dtype=bool)
    at = 0
    for _ in points:
        yield at, int(parent[at]), float(np.sqrt(nearest[at])) if parent[at] >= 0 else 0.0
        waiting[at] = False
        away = np.maximum(squares + squares[at] - 2 * points @ points[at], 0)
        closer = waiting & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.where(waiting, nearest, np.inf).argmin())


def scores_in_windows(
    anchors: np.ndarray, candidates: np.ndarray, window: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor the candidates that ``window`` keeps, given the anchor's number
    and the least and greatest score each candidate may have, with their exact scores."""
    norms = np.sqrt((candidates**2).sum(1))
    edges = list(spanning_tree(anchors))
    children = np.bincount([p for _, p, _ in edges if p >= 0], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for child, parent, distance in edges:
        if parent < 0:
            low = high = candidates @ anchors[child]
            kept = np.flatnonzero(window(child, low, high))
        else:
            # A little more than the bound makes up for rounding.
            room = distance * norms * (1 + 1e-9) + 1e-6
            low, high = bounds[parent][0] - room, bounds[parent][1] + room
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
            kept = np.flatnonzero(window(child, low, high))
            low[kept] = high[kept] = candidates[kept] @ anchors[child]
        if children[child]:
            bounds[child] = (low, high)
        yield child, kept, low[kept]


def _first(count: int, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The highest scores, ties by smaller id."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))


def _split(cell: pa.Table, scale: float):
    is_anchor = cell["is_anchor"].to_numpy()
    vectors = np.floor(scale * matrix(cell["vector"]))
    ids, labels = cell["id"].to_numpy(), cell["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    return is_anchor, vectors, ids, labels


def _positives(count: int, scale: float):
    def best(cell: pa.Table) -> pa.Table:
        is_anchor, vectors, ids, labels = _split(cell, scale)
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        if is_anchor.any() and not is_anchor.all():
            anchor_ids, anchor_labels, other_ids, other_labels = ids[is_anchor], labels[is_anchor], ids[~is_anchor], labels[~is_anchor]

            def window(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                alike = (other_labels == anchor_labels[at]) & (other_ids != anchor_ids[at])
                least = np.partition(low[alike], -count)[-count] if alike.sum() > count else -np.inf
                return alike & (high >= least)

            for at, kept, scores in scores_in_windows(vectors[is_anchor], vectors[~is_anchor], window):
                top = _first(count, scores, other_ids[kept])
                found.append([np.full(len(top), anchor_ids[at]), other_ids[kept][top], scores[top].astype(np.int64)])
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["anchor_id", "positive_id", "positive_score"])

    return best


def _negatives(count: int, scale: float, least_percent: int):
    def best(cell: pa.Table) -> pa.Table:
        is_anchor, vectors, ids, labels = _split(cell, scale)
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 5]
        if is_anchor.any() and not is_anchor.all():
            anchor_ids, anchor_labels, other_ids, other_labels = ids[is_anchor], labels[is_anchor], ids[~is_anchor], labels[~is_anchor]
            positives = [[(p["positive_id"], p["positive_score"]) for p in x] for x in cell["positives"].filter(pa.array(is_anchor)).to_pylist()]

            def window(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                limits = [score for _, score in positives[at]]
                return (other_labels != anchor_labels[at]) & (100 * high >= least_percent * min(limits)) & (low <= max(limits))

            for at, kept, scores in scores_in_windows(vectors[is_anchor], vectors[~is_anchor], window):
                order = np.lexsort((other_ids[kept], -scores))
                scores, rivals = scores[order], other_ids[kept][order]
                for positive_id, score in positives[at]:
                    start = np.searchsorted(-scores, -score)
                    top = np.arange(start, min(start + count, len(scores)))
                    top = top[100 * scores[top] >= least_percent * score]
                    same = lambda x: np.full(len(top), x, dtype=np.int64)
                    found.append([same(anchor_ids[at]), same(positive_id), same(score), rivals[top], scores[top].astype(np.int64)])
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return best


def _cells(anchors: DataFrame, candidates: DataFrame, anchor_blocks: int, candidate_blocks: int):
    """Every block of anchors with every block of candidates."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = anchors.select("*", F.lit(True).alias("is_anchor"), part(anchor_blocks).alias("anchor_block"), every(candidate_blocks).alias("candidate_block"))
    others = candidates.select("*", F.lit(False).alias("is_anchor"), every(anchor_blocks).alias("anchor_block"), part(candidate_blocks).alias("candidate_block"))
    return asked.unionByName(others, allowMissingColumns=True).groupBy("anchor_block", "candidate_block")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256.0,
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``is_anchor`` is a condition on the column ``id`` that tells which rows are anchors; ids
    are whole numbers. Scores are inner products of
    vectors whose components are scaled and rounded down, so they are whole numbers that
    do not depend on the order of adding (below 2**53). Higher scores come first, ties by
    smaller id. An anchor's positives are the first ``positives`` other rows with its
    label. A positive's negatives are the first ``negatives`` rows with another label that
    score no higher than the positive, and at least ``least_percent`` of its score.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without an id, label or vector, or with a missing or infinite component, take no
    part, nor do vectors of another length than most. Of rows that share an id the one
    with the smallest label and vector counts. Further columns are ignored.
    """
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    usable = named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))
    single = of_common_length(usable, "vector").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = cut_lineage(single.select("id", "row.label", "row.vector", F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    candidates, anchors = rows.drop("asks"), rows.filter("asks").drop("asks")
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS)), max(1, -(-candidates.count() // CANDIDATE_ROWS))
    first = lambda keys, score, other: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))

    best = _cells(anchors, candidates, *blocks).applyInArrow(_positives(positives, scale), "anchor_id long, positive_id long, positive_score long")
    ranked = best.withColumn("place", first(["anchor_id"], "positive_score", "positive_id")).filter(F.col("place") <= positives)
    chosen = ranked.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = cut_lineage(anchors.join(chosen, "id"))

    rivals = _cells(asking, candidates, *blocks).applyInArrow(
        _negatives(negatives, scale, least_percent), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    keys = ["anchor_id", "positive_id"]
    return rivals.withColumn("rank", first(keys, "negative_score", "negative_id")).filter(F.col("rank") <= negatives).select(
        *keys, "rank", "negative_id", "positive_score", "negative_score"
    )
