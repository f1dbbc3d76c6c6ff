"""Remove passages that repeat earlier text, wherever they stand in a document.

Method: content-defined chunking. A gear hash rolls over the bytes of a text, and a chunk
ends where it falls under a limit. Where chunks end depends on the 32 bytes before, so
text inserted in front of a passage does not shift the chunks inside it. Chunks with the
digest of an earlier chunk are copies; runs of copies of at least 64 bytes are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwise.llm.hashing import mix, pieces, prefix_sums, substring_hashes
from spotwise.llm.texts import read_texts

MEAN_BYTES = 48
MIN_RUN_BYTES = 64
REACH = 32
_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: h = 2 * h + gear[byte] modulo 2**32."""
    h = _GEAR[data]
    width = 1
    while width < REACH:
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
        width *= 2
    return h


def chunks(encoded: list[bytes], mean_bytes: int = MEAN_BYTES) -> tuple[np.ndarray, ...]:
    """Row number, start, length and digest of the chunks of each text."""
    gap = b"\0" * REACH
    data = np.frombuffer(gap + gap.join(encoded) + gap, dtype=np.uint8)
    lengths = np.array([len(e) for e in encoded], dtype=np.int64)
    begins = np.cumsum(lengths + REACH) - lengths
    limit = np.uint32((1 << 32) // mean_bytes)
    cuts = np.flatnonzero(gear_hashes(data) < limit) + 1
    row = np.searchsorted(begins, cuts, side="right") - 1
    cuts = cuts[(row >= 0) & (cuts < (begins + lengths)[row])]
    starts = np.union1d(begins[lengths > 0], cuts)
    row = np.searchsorted(begins, starts, side="right") - 1
    # Empty texts share their beginning with nothing: only texts with bytes have chunks.
    ends = np.minimum(np.append(starts[1:], len(data)), (begins + lengths)[row])
    digests = mix(substring_hashes(prefix_sums(data), starts, ends) + (ends - starts).astype(np.uint64))
    return row, starts - begins[row], ends - starts, digests


def dedup_chunks(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    mean_bytes: int = MEAN_BYTES, min_run_bytes: int = MIN_RUN_BYTES,
) -> DataFrame:
    """Every document without the passages it repeats: row_key, doc_id, text, n_bytes
    (UTF-8, before), n_removed (bytes) and n_spans (removed passages).

    A passage is a run of chunks that each start earlier too, in a document with a
    smaller id or higher up in the same one, as judged on the input. A character cut in
    two by the end of a passage goes with it. Missing texts count as empty; exact repeats
    of a row count as the same place and are left alone by each other.
    """
    texts = read_texts(docs, id_column, text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            row, starts, lengths, digests = chunks([t.encode("utf-8", "replace") for t in rows], mean_bytes)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(at), batch.column("doc_id").take(at), pa.array(starts), pa.array(lengths), pa.array(digests.view(np.int64))],
                names=["row_key", "doc_id", "start", "length", "digest"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(cut, f"row_key bigint, doc_id {kind}, start bigint, length bigint, digest bigint")
    place = F.struct("doc_id", "row_key", "start")
    repeated = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    later = found.join(repeated.select("digest", "first"), "digest").filter(place != F.col("first"))
    # Copies that follow each other directly make one run.
    order = Window.partitionBy("row_key").orderBy("start")
    spans = (
        later.select("row_key", "start", (F.col("start") + F.col("length")).alias("end"))
        .distinct()
        .withColumn("new", F.when(F.lag("end").over(order) == F.col("start"), 0).otherwise(1))
        .withColumn("run", F.sum("new").over(order))
        .groupBy("row_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= min_run_bytes)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            kept, sizes, removed, counts = [], [], [], []
            for text, gone in zip(rows, batch.column("spans").to_pylist(), strict=True):
                data = text.encode("utf-8", "replace")
                edges = [0, *(x for s in gone or () for x in (s["start"], s["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode("utf-8", "ignore"))
                sizes.append(len(data))
                removed.append(sum(s["end"] - s["start"] for s in gone or ()))
                counts.append(len(gone or ()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(kept, pa.string()), *(pa.array(c, pa.int64()) for c in (sizes, removed, counts))],
                names=["row_key", "doc_id", "text", "n_bytes", "n_removed", "n_spans"],
            )

    return texts.join(spans, "row_key", "left").mapInArrow(
        remove, f"row_key bigint, doc_id {kind}, text string, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
