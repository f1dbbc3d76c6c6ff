"""Vectorised hashing of words inside tasks, a piece of text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays over a piece, in every worker at once, take some hundred bytes a character.
PIECE_CHARS = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_kept_powers: list[np.ndarray] = []
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


_WHITE_SPACE = np.arange(256) <= 32
#: White space and ASCII punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], text_column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Arrow batches cut into runs of rows with about PIECE_CHARS characters, so that a
    task's memory depends on its longest text and not on the batch size."""
    for batch in batches:
        texts = batch.column(text_column)
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = min(int(np.searchsorted(ends, before + PIECE_CHARS)) + 1, len(texts))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_kept_powers) < 2 or len(_kept_powers[0]) < n:
        _kept_powers.clear()
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            powers = np.full(max(n, 1 << 20), factor, dtype=np.uint64)
            powers[0] = 1
            _kept_powers.append(np.multiply.accumulate(powers))
    return _kept_powers[0], _kept_powers[1]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which substring_hashes gets the hash of any stretch of ``data``."""
    up, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start up to each end."""
    _, down = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[str], blanks: np.ndarray = _WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-case word, and the offset at which each text's words
    start, with the total at the end. ``blanks`` tells for each byte whether it parts
    words; by default white space does."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)
    blank = blanks[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    words = substring_hashes(prefix_sums(data), starts, ends)
    text_starts = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return words, np.searchsorted(starts, text_starts)


def shingles(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words. A text
    with fewer words has one shingle of all its words, or none without words."""
    words, offsets = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    runs = np.zeros(len(words), dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(_BASE) + padded[i : i + len(words)]
    runs = mix(runs)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        elif end > start:
            yield mix(np.cumsum(mix(words[start:end] + np.arange(end - start, dtype=np.uint64)), dtype=np.uint64)[-1:])
        else:
            yield np.zeros(0, dtype=np.uint64)
