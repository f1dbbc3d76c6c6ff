"""Pack tokenised documents into training sequences of 4096 tokens with little padding.

Documents longer than a sequence are cut into full sequences and a rest; all others stay
whole. Method: non-negative least squares on the histogram of lengths. Lengths count in
units of 16 tokens. Every combination of up to three lengths that fills a sequence is a
column; the solver finds how often to use each one so that together they use up the
histogram. Rounded down, these are the first sequences; what is left over is packed
greedily, the longest first and then whatever still fits.

Only the histogram (256 counts) meets on the driver. Pieces find their sequence by their
running number among pieces of their length, which Spark counts in blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwise.llm.hashing import pieces
from spotwise.llm.texts import cut_lineage, read_texts

SEQUENCE = 4096
UNIT = 16
END_OF_TEXT = 2
BLOCK_ROWS = 100_000
CACHED_WORDS = 600_000


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins text across blanks, so
    that each distinct word between blanks is encoded once and then looked up.

    Many new words are encoded as one text with a special token between them, which costs
    far less than a call for each. Where the tokenizer ignores letter case, or always parts
    a full stop or comma from the word before it, words are folded that way first, which
    leaves fewer to encode.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.special = sorted(special.values())
        self.between, self.between_text = next(iter(special.items()), (None, None))
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = ids("QUEEN") == ids("queen")
        self.parts_stops = all(ids(f"queen{stop}") == ids("queen") + ids(stop) for stop in ".,")
        self.forget()

    def forget(self) -> None:
        """Free the memory that known words take."""
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        whole = " ".join(words)
        if self.between is not None and not any(token in whole for token in self.special):
            texts = [self.between_text.join(words[i : i + 20]) for i in range(0, len(words), 20)]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array([*f.ids, self.between], dtype="<u4") for f in found])
            ends = np.flatnonzero(ids == self.between)
            if len(ends) == len(words):
                return ids[ids != self.between], np.diff(ends, prepend=-1) - 1
        found = [f.ids for f in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype="<u4"), np.array([len(ids) for ids in found])

    def _words(self, texts: list[str]) -> pa.Array:
        joined = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        # Special tokens count only in their own letter case.
        lowered = pc.ascii_lower(joined) if self.ignores_case else joined
        if self.ignores_case and not any(pc.any(pc.match_substring(lowered, token.lower())).as_py() for token in self.special):
            joined = lowered
        if self.parts_stops:
            # Not after a capital: lower-casing one can leave a mark that joins the stop.
            joined = pc.replace_substring_regex(joined, r"(\p{Ll})([.,]) ", r"\1 \2 ")
        return pc.split_pattern(joined, " ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = self._words(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        missing = [w for w in distinct if w not in self.known]
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.forget()
            missing = distinct
        if missing:
            ids, lengths = self._encode_words(missing)
            self.known.update(zip(missing, range(len(self.known), len(self.known) + len(missing))))
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        used = np.array([self.known[w] for w in distinct], dtype=np.int64)[coded.indices.to_numpy()]
        lengths = self.starts[used + 1] - self.starts[used]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        tokens = self.ids[np.repeat(self.starts[used] - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[words.offsets.to_numpy()]
        return [tokens[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker. It outlives them; their words do not."""
    return WordTokenizer(path)


def _pieces(texts: DataFrame, tokenizer_path: str, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(tokenizer_path)
        try:
            for batch, rows in pieces(batches):
                found = []
                for row, ids in enumerate(tokenizer.encode(rows)):
                    ids = np.append(ids, np.array([END_OF_TEXT], dtype="<u4"))
                    found += [
                        (row, start, len(part), zlib.crc32(part.tobytes()), len(ids))
                        for start in range(0, len(ids), length)
                        for part in [ids[start : start + length]]
                    ]
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(columns[0]), batch.column("doc_id").take(columns[0]), *columns[1:]],
                    names=["row_key", "doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )
        finally:
            tokenizer.forget()

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        cut, f"row_key bigint, doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    )


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-6 * max(1.0, np.abs(b).max()):
            break
        active[gain.argmax()] = True
        while active.any():
            used = np.flatnonzero(active)
            part = a[:, used]
            best = np.linalg.solve(part.T @ part + 1e-9 * np.eye(len(used)), part.T @ b)
            if best.min() > 0:
                x[:] = 0
                x[used] = best
                break
            falls = best <= 0
            step = (x[used][falls] / np.maximum(x[used][falls] - best[falls], 1e-12)).min()
            x[used] += step * (best - x[used])
            active[used[x[used] <= 1e-9]] = False
            x[~active] = 0
    return x


def fill_patterns(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """How to use up ``counts[n]`` pieces of n units, n up to the units of a sequence:
    combinations (how many pieces of which length) and how many sequences repeat each."""
    left, full = counts.astype(np.int64).copy(), len(counts) - 1
    combinations = [(full,)] + [(a, full - a) for a in range(1, full // 2 + 1)]
    combinations += [(a, b, full - a - b) for a in range(1, full // 3 + 1) for b in range(a, (full - a) // 2 + 1)]
    combinations = [c for c in combinations if all(left[n] for n in c)]
    patterns = []

    def use(lengths, most):
        uses = {n: lengths.count(n) for n in set(lengths)}
        repeats = min(most, *(int(left[n]) // k for n, k in uses.items()))
        if repeats > 0:
            patterns.append((uses, repeats))
            for n, k in uses.items():
                left[n] -= k * repeats

    if combinations:
        a = np.zeros((full + 1, len(combinations)))
        for column, lengths in enumerate(combinations):
            np.add.at(a[:, column], list(lengths), 1)
        for lengths, times in zip(combinations, nnls(a, counts.astype(float)), strict=True):
            use(lengths, int(times))
    while left.any():
        lengths, space, rest = [], full, left.copy()
        while (fits := np.flatnonzero(rest[: space + 1])).size:
            take = int(min(rest[fits[-1]], space // fits[-1]))
            lengths += [int(fits[-1])] * take
            rest[fits[-1]] -= take
            space -= take * int(fits[-1])
        use(lengths, int(left.max()))
    return patterns


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", sequence: int = SEQUENCE
) -> DataFrame:
    """One row per piece of a document: row_key, doc_id, start (tokens of the document
    before it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset in that sequence.

    A document's tokens are those of its text and an end-of-text token, so that missing
    and empty texts have one token. Rows that repeat an id are packed as rows of their
    own. No document is cut unless it is longer than a sequence.
    """
    parts = _pieces(read_texts(docs, id_column, text_column), tokenizer_path, sequence)
    parts = cut_lineage(parts.withColumn("units", F.ceil(F.col("length") / UNIT)))
    total = parts.count()
    block = F.pmod(F.xxhash64("row_key", "start"), F.lit(1 + total // BLOCK_ROWS))
    parts = parts.withColumn("block", block)
    sizes = parts.groupBy("units", "block").agg(F.count("*").alias("pieces"))
    counts = np.zeros(-(-sequence // UNIT) + 1, dtype=np.int64)
    for row in sizes.groupBy("units").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row.units] = row.pieces
    # For each length, runs of running numbers and the sequences that take them.
    runs, next_sequence, used = [], 0, np.zeros_like(counts)
    for uses, repeats in fill_patterns(counts):
        for units, times in uses.items():
            runs.append((units, int(used[units]), repeats, next_sequence))
            used[units] += times * repeats
        next_sequence += repeats
    runs.sort()
    shared = docs.sparkSession.sparkContext.broadcast(np.array(runs, dtype=np.int64).reshape(-1, 4))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        begins = runs[:, 0] * (1 << 48) + runs[:, 1]
        for batch in batches:
            units, number = (batch.column(c).to_numpy() for c in ("units", "number"))
            run = runs[np.searchsorted(begins, units * (1 << 48) + number, side="right") - 1]
            sequences = run[:, 3] + (number - run[:, 1]) % run[:, 2]
            yield batch.drop_columns(["units", "number"]).append_column("sequence_id", pa.array(sequences))

    before = Window.partitionBy("units").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("units", "block", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("units", "block").orderBy("row_key", "start")
    numbered = (
        parts.withColumn("number", F.row_number().over(inside) - 1)
        .join(starts, ["units", "block"])
        .withColumn("number", F.col("number") + F.col("first"))
        .drop("first", "block")
    )
    schema = numbered.drop("units", "number").schema.add("sequence_id", "long")
    along = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row_key", "start").rowsBetween(Window.unboundedPreceding, -1)
    # Exact repeats of a row share a key; the order among them does not matter.
    return cut_lineage(numbered.mapInArrow(place, schema)).withColumn("offset", F.coalesce(F.sum("length").over(along), F.lit(0)))
