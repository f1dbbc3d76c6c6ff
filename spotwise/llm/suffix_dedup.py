"""Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

Method: a suffix array of the places where strings can repeat, sorted deep-shallow.
Multikey quicksort orders suffixes by their first SHALLOW bytes, eight at a time; groups
that still agree there are ordered by blind tries, which keep only the positions where
suffixes part and compare each newcomer with one leaf. Suffixes that agree on 100 bytes
stand together, and all but the earliest are repeats.

To sort a corpus in pieces, every 100-byte window names an anchor: the place in it where
the hash of the next 32 bytes is smallest. Equal windows have equal anchors at the same
distance, so suffixes are dealt out by anchor, and anchors that occur once need no
sorting. The windows that share an anchor make its context. Equal contexts collapse to
the earliest before anything is dealt out, so a passage copied into a third of all
documents is sorted once.

A short phrase can stand in very many different contexts. Such an anchor is split before
sorting. Equal windows have it at the same distance, so windows are dealt out by ranges of
that distance and by the bytes that all windows of a range share. What is still too common
is split again, by narrower ranges, down to single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.llm.hashing import mix, pieces, prefix_sums, substring_hashes
from spotwise.llm.texts import cut_lineage, read_texts

WINDOW = 100
GRAM = 32
SHALLOW = 32
POOL_BYTES = 16 << 20
# Anchors with more places than this are split, by ever narrower ranges of distances.
PLACES_PER_TASK = 100_000
RANGE_WIDTHS = (35, 12, 4, 1)
# Places in a piece of text; a string cannot be longer.
_PLACE_BITS = 32


def anchors(encoded: list[bytes]) -> tuple[np.ndarray, ...]:
    """The anchors of each text: row number, first window start, number of windows,
    distance from the first window start to the anchor, hash of the anchor's bytes and
    hash of its context."""
    data = np.frombuffer(b"\n".join([*encoded, b"\n" * WINDOW]), dtype=np.uint8)
    lengths = np.array([len(e) for e in encoded], dtype=np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    sums = prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = substring_hashes(sums, at, at + GRAM)
    # The smallest hash, and the leftmost of equals, over all places of a window.
    low = (grams & ~np.uint64((1 << _PLACE_BITS) - 1)) | at.astype(np.uint64)
    places, width = WINDOW - GRAM + 1, 1
    while 2 * width <= places:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (places - width)], low[places - width :])
    anchor = (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    windows = np.maximum(0, lengths - WINDOW + 1)
    row = np.repeat(np.arange(len(encoded)), windows)
    starts = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + begins[row]
    anchor = anchor[starts]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))) if len(starts) else np.zeros(0, np.int64)
    span = np.diff(np.append(new, len(starts)))
    first, anchor, row = starts[new], anchor[new], row[new]
    contexts = substring_hashes(sums, first, first + span + WINDOW - 1)
    contexts = mix(contexts + (span << 8 | (anchor - first)).astype(np.uint64))
    return row, first - begins[row], span, anchor - first, grams[anchor], contexts


def _blind_trie(pool: bytes, suffixes: list[int]) -> list[list[int]]:
    """Groups of suffixes with equal first WINDOW bytes, in sorted order.

    A node is [position, {byte: child}], a leaf the list of its equal suffixes."""
    root: list = [suffixes[0]]
    for suffix in suffixes[1:]:
        node = root
        while isinstance(node, tuple):  # the way down looks at branching positions only
            node = node[1].get(pool[suffix + node[0]]) or next(iter(node[1].values()))
        new, old = pool[suffix : suffix + WINDOW], pool[node[0] : node[0] + WINDOW]
        if new == old:
            node.append(suffix)
            continue
        parts = _first_difference(new, old)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < parts:
            above, node = node, node[1][new[node[0]]]
        if isinstance(node, tuple) and node[0] == parts:
            node[1][new[parts]] = [suffix]
        else:
            branch = (parts, {old[parts]: node, new[parts]: [suffix]})
            if above is None:
                root = branch
            else:
                above[1][new[above[0]]] = branch
    groups, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, tuple):
            open_nodes += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            groups.append(node)
    return groups


def _first_difference(a: bytes, b: bytes) -> int:
    differs = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (differs.bit_length() + 7) // 8


def equal_suffixes(pool: bytes, suffixes: np.ndarray) -> Iterator[list[int]]:
    """The suffixes of ``pool`` that share their first WINDOW bytes with another one,
    group by group in sorted order."""
    data = np.frombuffer(pool + b"\0" * 8, dtype=np.uint8)
    order, group = suffixes, np.zeros(len(suffixes), dtype=np.int64)
    for depth in range(0, SHALLOW, 8):
        if not len(order):
            return
        key = np.zeros(len(order), dtype=np.uint64)
        for i in range(8):
            key = key << np.uint64(8) | data[order + depth + i].astype(np.uint64)
        sort = np.lexsort((key, group))
        order, key, group = order[sort], key[sort], group[sort]
        group = np.cumsum(np.append(False, (key[1:] != key[:-1]) | (group[1:] != group[:-1])))
        # A suffix alone in its group is in its final place and needs no deeper sorting.
        shared = np.bincount(group)[group] > 1
        order, group = order[shared], group[shared]
    cuts = np.flatnonzero(np.diff(group)) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield from (g for g in _blind_trie(pool, part.tolist()) if len(g) > 1)


def _repeated_windows(contexts: DataFrame, kind: str) -> DataFrame:
    """The windows of contexts (sorted by anchor, row_key and start within partitions)
    that an earlier context has too: row_key, start and span."""

    def sort(rows: list[dict]) -> pa.RecordBatch:
        pool = b"".join(r["bytes"] for r in rows)
        spans = np.array([r["span"] for r in rows], dtype=np.int64)
        begins = np.cumsum([0] + [len(r["bytes"]) for r in rows])[:-1]
        suffixes = np.repeat(begins - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        place = [(r["doc_id"] is not None, r["doc_id"], r["row_key"]) for r in rows]
        keys, starts = [], []
        for group in equal_suffixes(pool, suffixes):
            owner = np.searchsorted(begins, group, side="right") - 1
            found = sorted((*place[o], rows[o]["start"] + s - int(begins[o])) for o, s in zip(owner.tolist(), group, strict=True))
            keys += [f[2] for f in found[1:]]
            starts += [f[3] for f in found[1:]]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array([1] * len(keys), pa.int64())], names=["row_key", "start", "span"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                # Exact repeats of a row bring the same place again.
                if rows and all(row[c] == rows[-1][c] for c in ("anchor", "row_key", "start")):
                    continue
                # Contexts of one anchor are sorted together, several anchors at a time.
                if size > POOL_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield sort(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield sort(rows)

    return contexts.mapInArrow(run, "row_key bigint, start bigint, span bigint")


def split_context(data: bytes, span: int, at: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """The windows of a context with its anchor at ``at``, by ranges of ``width`` distances:
    first window, number of windows, the anchor's place seen from there, and a hash of the
    range and of the bytes that all its windows share."""
    nearest = at - span + 1
    for part in range(nearest // width, at // width + 1):
        farthest = min(at, part * width + width - 1)
        shared = at - part * width
        digest = hashlib.blake2b(data[shared : shared + WINDOW + 1 - width] + bytes([part]), digest_size=8).digest()
        yield at - farthest, farthest - max(nearest, part * width) + 1, farthest, int.from_bytes(digest, "big", signed=True)


def _split_common(contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contexts to sort, none of whose anchors is too common, and the windows found to be
    repeats on the way there: row_key, start and span."""
    columns = contexts.columns
    to_sort, repeats = [], []
    for width in RANGE_WIDTHS:

        def split(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    for first, many, at, anchor in split_context(row["bytes"], row["span"], row["at"], width):
                        data = row["bytes"][first : first + many + WINDOW - 1]
                        rows.append(row | {"anchor": anchor, "start": row["start"] + first, "span": many, "at": at, "bytes": data})
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

        times = contexts.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1")
        common = F.col("times") > PLACES_PER_TASK
        to_sort.append(contexts.join(times.filter(~common), "anchor", "left_semi"))
        parts = cut_lineage(contexts.join(times.filter(common), "anchor", "left_semi").select(columns).mapInArrow(split, contexts.schema))
        place = F.struct("doc_id", "row_key", "start")
        firsts = cut_lineage(parts.groupBy("anchor", "at", "span", "bytes").agg(F.min(place).alias("first"), F.count("*").alias("copies")))
        copied = parts.join(firsts.filter("copies > 1"), ["anchor", "at", "span", "bytes"]).filter(place != F.col("first"))
        repeats.append(copied.select("row_key", "start", "span"))
        contexts = firsts.select("anchor", "at", "span", "bytes", "first.*").select(columns)
        if contexts.isEmpty():
            break
    # Single windows that differ have nothing left to compare.
    return reduce(DataFrame.union, [t.select(columns) for t in to_sort]), reduce(DataFrame.union, repeats)


def dedup_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes it repeats: row_key, doc_id, text (what is left,
    as bytes), n_bytes (UTF-8, before), n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of what is left).

    A byte goes when a 100-byte string over it starts earlier too: in a document with a
    smaller id, or earlier in the same one. Strings may overlap, never cross documents,
    and are judged on the input. Missing texts count as empty; exact repeats of a row
    count as the same place and are left alone by each other.
    """
    texts = read_texts(docs, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            row, start, span, at, anchor, context = anchors([t.encode("utf-8", "replace") for t in rows])
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), batch.column("row_key").take(taken), batch.column("doc_id").take(taken), pa.array(start << 16 | at << 8 | span)],
                names=["anchor", "context", "row_key", "doc_id", "windows"],
            )

    # The first window, the anchor's distance from it and the number of windows (69 at most) share a column.
    found = texts.mapInArrow(anchor, f"anchor bigint, context bigint, row_key bigint, doc_id {kind}, windows bigint")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1").select("anchor")
    place = F.struct("doc_id", "row_key", "windows")
    hits = cut_lineage(found.join(repeated, "anchor"))
    contexts = hits.groupBy("anchor", "context").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    start, span = F.shiftright("windows", 16), F.col("windows").bitwiseAND(F.lit(255))
    copied = (
        hits.join(contexts.filter("copies > 1"), ["anchor", "context"])
        .filter(place != F.col("first"))
        .select("row_key", start.alias("start"), span.alias("span"))
    )
    several = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).filter("contexts > 1").select("anchor")
    wanted = (
        contexts.join(several, "anchor")
        .groupBy(F.col("first.row_key").alias("row_key"))
        .agg(F.collect_list(F.struct("anchor", F.col("first.windows").alias("windows"))).alias("wanted"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            columns = [[], [], [], [], [], [], []]
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("row_key").to_pylist()
            for text, doc_id, key, wanted in zip(rows, ids, keys, batch.column("wanted").to_pylist(), strict=True):
                data = text.encode("utf-8", "replace")
                for w in wanted:
                    first, at, many = w["windows"] >> 16, w["windows"] >> 8 & 255, w["windows"] & 255
                    for column, value in zip(columns, (w["anchor"], key, doc_id, first, many, at, data[first : first + many + WINDOW - 1]), strict=True):
                        column.append(value)
            types = [pa.int64(), pa.int64(), batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor", "row_key", "doc_id", "start", "span", "at", "bytes"])

    pool = texts.join(wanted, "row_key").mapInArrow(
        fetch, f"anchor bigint, row_key bigint, doc_id {kind}, start bigint, span bigint, at bigint, bytes binary"
    )
    # Few anchors can be so common: each stands for more than PLACES_PER_TASK rows.
    common = cut_lineage(hits.groupBy("anchor").agg(F.count("*").alias("places")).filter(F.col("places") > PLACES_PER_TASK).select("anchor"))
    if not common.isEmpty():
        pool = cut_lineage(pool)
        to_sort, repeats = _split_common(pool.join(common, "anchor", "left_semi"))
        pool, copied = pool.join(common, "anchor", "left_anti").unionByName(to_sort), copied.union(repeats)
    sorted_out = _repeated_windows(pool.repartition("anchor").sortWithinPartitions("anchor", "row_key", "start"), kind)
    gone = copied.union(sorted_out).groupBy("row_key").agg(F.collect_list(F.struct("start", "span")).alias("gone"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            columns = [[], [], [], [], []]
            lists = batch.column("gone")
            for i, text in enumerate(rows):
                data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if lists[i].is_valid:
                    values = lists[i].values
                    starts, spans = (values.field(f).to_numpy() for f in ("start", "span"))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + spans + WINDOW - 1, -1)
                out = np.cumsum(edges)[:-1] > 0
                left = data[~out].tobytes()
                runs = int(np.count_nonzero(out[1:] & ~out[:-1]) + (len(out) > 0 and out[0]))
                for column, value in zip(columns, (left, len(data), int(out.sum()), runs, hashlib.sha256(left).hexdigest()), strict=True):
                    column.append(value)
            types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["row_key", "doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return texts.join(gone, "row_key", "left").mapInArrow(
        remove, f"row_key bigint, doc_id {kind}, text binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
