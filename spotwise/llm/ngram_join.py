"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Method: a MinHash LSH forest. Each text has one MinHash signature per tree, and each tree
is a prefix trie of its signatures. Texts that share a trie node are candidates, and the
shingle sets themselves decide. Long prefixes give few candidates but lose some similar
pairs. So prefixes are the longest that reach the recall even if all pairs are only just
similar enough, whatever the texts.

Equal shingle sets are one node of the join, however many documents hold them. Where
many different texts share a prefix, they are compared in blocks. A block gives each text
its number of near partners and one link to its class, never the pairs. Texts that share
several prefixes are compared under the first of them only, so each pair counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.llm.components import connected_components
from spotwise.llm.hashing import mix, pieces, shingles
from spotwise.llm.texts import cut_lineage, read_texts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
MOST_DEPTH = 8
TARGET_RECALL = 0.995
# Up to so many texts under one prefix are joined in pairs, more are compared in blocks.
SMALL_GROUP = 8
BLOCK_TEXTS = 256
# The last bits of a group's number name its tree.
_TREE_BITS = 8
# Each value of a signature keeps so many bytes.
_VALUE_BYTES = 2


def sufficient_depth(similarity: float, trees: int, recall: float) -> int:
    """The longest prefix that reaches the recall even if all pairs are only just similar
    enough. No data need a shorter one."""
    depth = MOST_DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _min_hashes(found: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, a block of the set at a time."""
    lows = np.full(len(seeds), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 1 << 12):
        hashed = seeds[:, None] * found[None, start : start + (1 << 12)]
        lows = np.minimum(lows, (hashed ^ (hashed >> np.uint64(32))).min(axis=1))
    return lows


def _signatures(texts: DataFrame, trees: int, depth: int) -> DataFrame:
    """row_key, doc_id, node (a hash of the shingle set) and signature (the trees' values,
    tree after tree)."""
    seeds = np.random.default_rng(7).integers(1, 2**63, trees * depth, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            nodes, lows = np.zeros(len(rows), np.uint64), np.zeros((len(rows), len(seeds)), np.uint64)
            for i, found in enumerate(shingles(rows, SHINGLE_WORDS)):
                nodes[i] = mix(np.bitwise_xor.reduce(mix(found + np.uint64(11)), keepdims=True) + np.uint64(len(found)))[0]
                lows[i] = _min_hashes(found, seeds)
            values = mix(lows).astype(f"u{_VALUE_BYTES}")
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(nodes.view(np.int64)), pa.array([v.tobytes() for v in values], pa.binary())],
                names=["row_key", "doc_id", "node", "signature"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"row_key bigint, doc_id {kind}, node bigint, signature binary")


def _trie_members(signed: DataFrame, trees: int, depth: int) -> DataFrame:
    """The texts under every trie node that holds several: row_key, node, group (the trie
    node) and size (its texts)."""
    width = depth * _VALUE_BYTES
    nodes = signed.groupBy("node").agg(F.min("row_key").alias("row_key"), F.min("signature").alias("signature"))
    branches = nodes.select("row_key", "node", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    branch = F.substring("signature", F.col("tree") * width + 1, F.lit(width))
    group = F.shiftleft(F.xxhash64("tree", branch), _TREE_BITS).bitwiseOR(F.col("tree").cast("long"))
    placed = branches.select("row_key", "node", group.alias("group"))
    shared = placed.groupBy("group").agg(F.count("*").alias("size"))
    return cut_lineage(placed.join(shared.filter("size > 1"), "group"))


def common_prefixes(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For pairs of signatures (pair, tree, value) the longest prefix shared in any tree:
    a pair meets when it is as long as the trie is deep."""
    return np.cumprod(one == other, axis=2).sum(axis=2).max(axis=1)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            found = [s.view(np.int64) for s in shingles(rows, SHINGLE_WORDS)]
            offsets = np.cumsum([0] + [len(s) for s in found]).astype(np.int32)
            values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(pa.array(offsets), values)], names=["node", "shingles"]
            )

    return texts.mapInArrow(cut, "node bigint, shingles array<bigint>")


def _paired_links(members: DataFrame, sets: DataFrame, reach: float) -> DataFrame:
    """Near pairs inside small groups, without those that a large group holds as well."""
    small = members.filter(F.col("size") <= SMALL_GROUP).select("group", "node")
    pairs = small.withColumnRenamed("node", "a").join(small.withColumnRenamed("node", "b"), "group").filter("a > b").select("a", "b").distinct()
    shared = F.size(F.array_intersect("shingles", "other"))
    return (
        pairs.join(sets.withColumnRenamed("node", "a"), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"), F.col("large").alias("other_large")), "b")
        .filter(~F.arrays_overlap("large", "other_large"))
        .filter(1 - shared / (F.size("shingles") + F.size("other") - shared) <= reach)
        .select("a", "b")
    )


def _near_partners(rows: pd.DataFrame, reach: float) -> pd.DataFrame:
    """Compare the texts of two blocks of a group, or of one block with each other: a (a
    text), b (a text of its class) and near (its partners that no earlier tree groups
    with it)."""
    group, low, high = (int(rows[c].iloc[0]) for c in ("group", "low", "high"))
    tree, nodes, at = group & ((1 << _TREE_BITS) - 1), rows["node"].to_numpy(), np.arange(len(rows))
    large = np.concatenate(rows["large"].tolist())
    owner, of_tree = np.repeat(at, rows["large"].map(len)), large & ((1 << _TREE_BITS) - 1)
    before = np.zeros((len(rows), tree), dtype=np.int64)
    before[owner[of_tree < tree], of_tree[of_tree < tree]] = large[of_tree < tree]

    sizes = rows["shingles"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    _, number = np.unique(np.concatenate(rows["shingles"].tolist()), return_inverse=True)
    held = np.zeros(len(number), dtype=bool)
    in_low = (rows["block"] == low).to_numpy()
    near, root = np.zeros(len(rows), dtype=np.int64), at.copy()
    for i in np.flatnonzero(in_low):
        open_pairs = at > i if low == high else ~in_low
        open_pairs &= ~((before == before[i]) & (before[i] != 0)).any(axis=1)
        # Sets of too different sizes cannot be similar.
        open_pairs &= np.minimum(sizes, sizes[i]) >= (1 - reach) * np.maximum(sizes, sizes[i])
        others = np.flatnonzero(open_pairs)
        if not len(others):
            continue
        own, many = number[begins[i] : begins[i] + sizes[i]], sizes[others]
        ends = np.cumsum(many)
        held[own] = True
        found = held[number[np.repeat(begins[others] - ends + many, many) + np.arange(ends[-1])]]
        held[own] = False
        shared = np.add.reduceat(found, ends - many, dtype=np.int64)
        partners = others[1 - shared / (many + sizes[i] - shared) <= reach]
        near[i] += len(partners)
        near[partners] += 1
        classes = np.unique(root[partners])
        if (classes != root[i]).any():
            root[np.isin(root, classes)] = root[i]
    return pd.DataFrame({"a": nodes, "b": nodes[root], "near": near})[near > 0]


def _compared_links(members: DataFrame, large: DataFrame, sets: DataFrame, reach: float) -> DataFrame:
    """The results of _near_partners for all large groups. Blocks of a group are compared
    with each other, so a task holds two blocks at most."""
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (
        members.join(large, "group")
        .select("group", "node", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .join(sets, "node")
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
    )
    return dealt.groupBy("group", "low", "high").applyInPandas(lambda rows: _near_partners(rows, reach), "a bigint, b bigint, near bigint")


def join_similar(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    trees: int = TREES,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Every document with its class of near-duplicates: row_key, doc_id, class_id (the
    smallest id of the class), in_class (rows in the class), n_links (different texts
    found near and checked) and first_of_class (true for one row).

    Words are lower-case and parted by white space. Texts of fewer than five words match
    texts with the same words; texts without words match each other. Missing texts count
    as empty, and rows that repeat an id are rows like all others.
    """
    texts = read_texts(docs, id_column, text_column)
    depth = sufficient_depth(similarity, trees, recall)
    signed = cut_lineage(_signatures(texts, trees, depth))
    members = _trie_members(signed, trees, depth)
    wanted = members.select("row_key", "node").distinct()
    large = (
        members.filter(F.col("size") > SMALL_GROUP)
        .groupBy("group", "size")
        .agg(F.bit_xor(F.xxhash64("node")).alias("texts"))
        # Trees often agree on a group; it is compared once.
        .groupBy("texts", "size")
        .agg(F.min("group").alias("group"))
        .select("group", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("blocks"))
    )
    large = cut_lineage(large)
    of_node = members.join(large, "group").groupBy("node").agg(F.collect_list("group").alias("large"))
    sets = cut_lineage(
        _shingle_sets(texts.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["node"]))
        .join(of_node, "node", "left")
        .withColumn("large", F.coalesce("large", F.array().cast("array<bigint>")))
    )
    # Rounding must not part texts that are exactly as similar as asked.
    reach = 1 - similarity + 1e-9
    pairs = _paired_links(members, sets, reach)
    both_ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    links = cut_lineage(
        both_ways.select("p.a", "p.b", F.lit(1).cast("long").alias("near")).union(_compared_links(members.select("group", "node"), large, sets, reach))
    )
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("near").alias("n_links"))
    classes = connected_components(links.select("a", "b"))
    placed = (
        signed.select("row_key", "doc_id", "node")
        .join(classes, "node", "left")
        .join(counts, "node", "left")
        .select("row_key", "doc_id", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    first = placed.groupBy("root").agg(
        F.min(F.struct("doc_id", "row_key")).alias("first"), F.min("doc_id").alias("class_id"), F.count("*").alias("in_class")
    )
    return placed.join(first, "root").select(
        "row_key", "doc_id", "class_id", "in_class", "n_links",
        (F.struct("doc_id", "row_key") == F.col("first")).alias("first_of_class"),
    )
