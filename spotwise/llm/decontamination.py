"""Find passages of benchmark items in documents, with up to five edits in 100 bytes.

Method: q-gram lemma filtering. A probe of m bytes that occurs with at most e edits
shares at least m + 1 - q * (e + 1) of its q-grams with the place where it occurs, all
on diagonals (position in the text less position in the probe) at most e from where the
occurrence starts. Shared q-grams are counted in overlapping bands of diagonals, bands
that reach the bound are kept, and an alignment confined to the band decides.

Items are probed in overlapping windows of two widths. Those of 60 bytes start every 10
bytes, so that any excerpt of 69 bytes is found, with up to three edits in a window. Those
of 100 bytes find passages whose edits stand close together. Items under 24 bytes are too
short for edits and must occur exactly, those under 12 bytes as words of their own. Case and
the kind of white space do not matter.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spotwise.llm.hashing import mix, pieces
from spotwise.llm.texts import read_texts

GRAM = 12
PROBE_BYTES = 100
# The width of windows and how far apart they start.
WINDOWS = ((PROBE_BYTES, 50), (60, 10))
EDIT_RATE = 0.05
# Items are searched a block at a time; each block's probes are what a task holds.
BLOCK_BYTES = 2 << 20


def plain_bytes(text: str) -> bytes:
    """Lower case with every white-space byte as a blank; code points keep their places."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.encode("utf-8", "replace").translate(_BLANKS)


_BLANKS = bytes(32 if b < 33 else b for b in range(256))
# No letter or digit right before and after.
_APART = rb"(?<![0-9a-z\x80-\xff])", rb"(?![0-9a-z\x80-\xff])"


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    one = data.astype(np.uint64)
    two = one[:-1] | (one[1:] << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    eight = four[:-4] | (four[4:] << np.uint64(32))
    return mix(eight[: len(eight) - 4] * np.uint64(0x9E3779B97F4A7C15) ^ four[8:])


def edit_distance(a: bytes, b: bytes, most: int) -> tuple[int, int]:
    """The fewest edits that turn ``a`` into a piece of ``b``, and where that piece ends.
    Cells that need more than ``most`` edits beyond a free start are not told apart."""
    text = np.frombuffer(b, dtype=np.uint8)
    at = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, byte in enumerate(a, 1):
        step = np.empty_like(row)
        step[0] = i
        step[1:] = np.minimum(row[:-1] + (text != byte), row[1:] + 1)
        row = np.minimum.accumulate(step - at) + at
        if row.min() > most:
            break
    end = int(row.argmin())
    return int(row[end]), end


class Probes:
    """The q-grams of a block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items, self.texts, self.short = [], [], []
        for item, text in items:
            data = plain_bytes(text)
            if len(data) < GRAM and data.strip():
                self.short.append((item, re.compile(_APART[0] + re.escape(data) + _APART[1])))
            probes = set()
            for width, stride in WINDOWS:
                last = max(0, len(data) - width)
                probes |= {data[start : start + width] for start in (*range(0, last, stride), last)}
            for probe in probes:
                if len(probe) >= GRAM:
                    self.items.append(item)
                    self.texts.append(probe)
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.where(lengths < 2 * GRAM, 0, np.floor(lengths * EDIT_RATE)).astype(np.int64)
        self.least = np.maximum(1, lengths + 1 - GRAM * (self.edits + 1))
        found = [_grams(np.frombuffer(t, dtype=np.uint8)) for t in self.texts]
        grams = np.concatenate(found) if found else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.probe = np.repeat(np.arange(len(found)), [len(f) for f in found])[order]
        self.place = np.concatenate([np.arange(len(f)) for f in found] or [np.zeros(0, np.int64)])[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def search(self, texts: list[str]) -> Iterator[tuple[int, object, int, int, int]]:
        """Row number, item, start, end and edits of each occurrence of a probe."""
        encoded = [plain_bytes(t) for t in texts]
        for item, pattern in self.short:
            for row, text in enumerate(encoded):
                if found := pattern.search(text):
                    first, last = (len(text[:end].decode("utf-8", "ignore")) for end in found.span())
                    yield row, item, first, last, 0
        data = b"\n".join([*encoded, b"\n" * GRAM])
        if not len(self.grams):
            return
        grams = _grams(np.frombuffer(data, dtype=np.uint8))
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        low, high = (np.searchsorted(self.grams, grams[at], side=s) for s in ("left", "right"))
        at, low, many = at[high > low], low[high > low], (high - low)[high > low]
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at, probe = np.repeat(at, many), self.probe[entry]
        diagonal, step = at - self.place[entry] + PROBE_BYTES, 2 * self.edits[probe] + 1
        # Every band overlaps half of the one before, so each hit counts in two.
        keys = np.concatenate([probe * (len(data) + 4 * PROBE_BYTES) + np.maximum(0, diagonal // step - i) * step for i in (0, 1)])
        hits = np.concatenate([self.place[entry]] * 2)
        # A q-gram of the probe counts once in a band.
        keys = np.unique(keys * PROBE_BYTES + hits) // PROBE_BYTES
        bands, counts = np.unique(keys, return_counts=True)
        probes, bands = np.divmod(bands, len(data) + 4 * PROBE_BYTES)
        starts = np.cumsum([0] + [len(e) + 1 for e in encoded])
        reported = set()
        for p, band in zip(*(x[counts >= self.least[probes]] for x in (probes, bands)), strict=True):
            edits, text = int(self.edits[p]), self.texts[p]
            start = max(0, int(band) - PROBE_BYTES - edits)
            row = int(np.searchsorted(starts, min(start + 2 * edits + len(text) // 2, len(data)), side="right")) - 1
            if row >= len(encoded) or (row, p) in reported:
                continue
            begin = max(start, int(starts[row]))
            region = data[begin : min(start + len(text) + 6 * edits + 2, int(starts[row + 1]) - 1)]
            if (place := region.find(text)) >= 0:
                distance, end = 0, place + len(text)
            else:
                distance, end = edit_distance(text, region, edits)
                place = max(0, end - len(text))
            if distance <= edits:
                reported.add((row, p))
                offset = begin - int(starts[row])
                first = len(encoded[row][: offset + place].decode("utf-8", "ignore"))
                yield row, self.items[p], first, first + len(region[place:end].decode("utf-8", "ignore")), distance


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Each document and benchmark item that share a passage: row_key, doc_id, item_id,
    start and end of the stretch from the first to the last shared passage (in code
    points, end exclusive, exact to the edits allowed), passages (windows of the item
    that were found) and edits (the fewest in one of them).

    Missing texts count as empty, items that repeat an id are one item, and an empty
    benchmark or table of documents gives no rows.
    """
    texts = read_texts(docs, id_column, text_column)
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    id_type, item_type = texts.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"row_key bigint, doc_id {id_type}, item_id {item_type}, start bigint, end bigint, edits bigint"
    item_arrow = to_arrow_type(items.schema["item_id"].dataType)
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        probes = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def search(batches: Iterator[pa.RecordBatch], probes=probes) -> Iterator[pa.RecordBatch]:
            known = Probes(probes.value)
            for batch, piece in pieces(batches):
                hits = [*zip(*known.search(piece), strict=True)] or [()] * 5
                rows = pa.array(hits[0], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(rows), batch.column("doc_id").take(rows), pa.array(hits[1], item_arrow)]
                    + [pa.array(h, pa.int64()) for h in hits[2:]],
                    names=["row_key", "doc_id", "item_id", "start", "end", "edits"],
                )

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found.groupBy("row_key", "doc_id", "item_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("passages"), F.min("edits").alias("edits")
    )
