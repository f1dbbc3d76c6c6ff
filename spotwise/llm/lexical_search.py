"""Ranked lexical search with an inverted index in blocks (Block-Max MaxScore).

``build_index`` writes the index once as Parquet. Each task turns its documents into
shards. A shard lists, for every term, the documents that hold it, in compressed blocks
that also tell the greatest number of occurrences and the shortest document they cover.

``search`` ranks documents for many items at once, shard by shard. It adds up an item's
term lists from the highest possible contribution to the lowest. Once all lists that are
left cannot lift a new document into the best ones, only documents seen so far matter. For
those, the blocks' maxima tell which blocks can still change the outcome; the others are
never unpacked. The best documents of all shards are merged at the end.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwise.llm.hashing import pieces, prefix_sums, substring_hashes
from spotwise.llm.texts import cut_lineage
from spotwise.session import checkpoint_dir

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_DOCS = 16_384
SHARD_POSTINGS = 4_000_000
BLOCK_POSTINGS = 128
ROWS_AT_ONCE = 1 << 16
ITEMS_AT_ONCE = 1_024

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as bytes, seven bits in each, small numbers in fewer bytes; and how
    many bytes each took."""
    sizes = np.ones(len(numbers), dtype=np.uint8)
    for k in range(1, 5):
        sizes += numbers >= 1 << 7 * k
    ends = np.cumsum(sizes, dtype=np.int64)
    packed = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint8)
    for k in range(5):
        longer = sizes > k
        more = (sizes[longer] > k + 1) * 128
        packed[(ends - sizes)[longer] + k] = (numbers[longer] >> 7 * k & 127) + more
    return packed, sizes


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` made bytes of."""
    data = np.frombuffer(packed, dtype=np.uint8).astype(np.int64)
    starts = np.flatnonzero(np.append(True, data[:-1] < 128)) if len(data) else np.zeros(0, dtype=np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127) << 7 * place, starts) if len(data) else data


class _Shard:
    """Documents of one task, collected until they make a shard. What is kept of a document
    are numbers of a few bytes each, and the spelling of a term once for every piece."""

    def __init__(self):
        self.ids, self.lengths, self.spellings, self.postings, self.docs, self.size = [], [], [], [], 0, 0

    def add(self, ids: pa.Array, texts: list[str]) -> None:
        encoded = [t.encode("utf-8", "replace").translate(_LOWER) for t in texts]
        joined = b" " + b" ".join(encoded) + b" "
        data = np.frombuffer(joined, dtype=np.uint8)
        inside = _IN_TERM[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        terms = substring_hashes(prefix_sums(data), starts, ends)
        lengths = np.diff(np.searchsorted(starts, np.cumsum([1] + [len(e) + 1 for e in encoded])))
        docs = np.repeat(np.arange(self.docs, self.docs + len(texts), dtype=np.int32), lengths)
        order = np.argsort(terms, kind="stable")
        terms, docs = terms[order], docs[order]
        other = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
        if len(terms):
            # Terms and the gaps between them take turns.
            stretches = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(joined)])
            self.spellings.append(stretches.take(pa.array(2 * order[other])))
        new = np.flatnonzero(other | np.append(True, docs[1:] != docs[:-1])[: len(docs)])
        self.postings.append((terms[new], docs[new], np.diff(np.append(new, len(docs))).astype(np.int32), other[new]))
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.docs += len(texts)
        self.size += len(new)

    def full(self) -> bool:
        return self.docs >= SHARD_DOCS or self.size >= SHARD_POSTINGS

    def rows(self, number: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """One row with the documents and one for every block of a term's documents. The
        shard is empty afterwards."""
        terms, docs, times, spelled = (np.concatenate(x) for x in zip(*self.postings, strict=True))
        self.postings.clear()
        lengths = np.concatenate(self.lengths)
        yield _index_rows(
            number, 1, ids=pa.array([pa.concat_arrays(self.ids).to_pylist()], pa.list_(id_type)), lengths=pa.array([lengths], pa.list_(pa.int64()))
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        lists = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
        total = len(terms)
        del terms
        # A term's first document is the first of its piece, where its spelling was kept.
        spellings = pa.chunked_array(self.spellings, pa.large_string())
        first_spelled = np.searchsorted(np.flatnonzero(spelled), order[lists])
        docs, times = docs[order], times[order]
        del order, spelled
        many = np.diff(np.append(lists, total))
        of_list = np.repeat(np.arange(len(lists)), -(-many // BLOCK_POSTINGS))
        nth = np.arange(len(of_list)) - np.searchsorted(of_list, of_list)
        blocks = np.append(lists[of_list] + nth * BLOCK_POSTINGS, total)
        for start in range(0, len(of_list), ROWS_AT_ONCE):
            some = blocks[start : start + ROWS_AT_ONCE + 1]
            low, high, begins = some[0], some[-1], some[:-1] - some[0]
            held, occurs, n = docs[low:high], times[low:high], len(begins)
            steps = np.diff(held, prepend=held[:1])
            steps[begins] = held[begins]
            packed, sizes = pack(np.column_stack([steps, occurs]).ravel())
            offsets = np.append(0, np.cumsum(np.add.reduceat(sizes, 2 * begins, dtype=np.int64))).astype(np.int32)
            yield _index_rows(
                number, n,
                term=spellings.take(pa.array(first_spelled[of_list[start : start + n]])).combine_chunks().cast(pa.string()),
                docs=np.diff(some), last_doc=held[some[1:] - low - 1],
                most_times=np.maximum.reduceat(occurs, begins), shortest=np.minimum.reduceat(lengths[held], begins),
                packed=pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(packed)]),
                ids=pa.nulls(n, pa.list_(id_type)),
            )


def _index_rows(number: int, n: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """``n`` rows of a shard; columns that are not given are missing."""
    kinds = {
        "ids": None, "lengths": pa.list_(pa.int64()), "term": pa.string(), "docs": pa.int64(), "last_doc": pa.int64(),
        "most_times": pa.int64(), "shortest": pa.int64(), "packed": pa.binary(),
    }
    whole = lambda x, kind: pa.nulls(n, kind) if x is None else pa.array(x, kind) if isinstance(x, np.ndarray) else x
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, number)), *[whole(columns.get(name), kind) for name, kind in kinds.items()]], names=["shard", *kinds]
    )


def build_index(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the index of all terms of all documents to a new ``folder`` and read it.

    Each row is a document of its own, also where ids or texts repeat. Missing texts hold
    no terms. Only A to Z are lower-cased. Within a shard, terms are told apart by 64-bit
    hashes; between shards, by their text.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 24, _Shard()
        for batch, texts in pieces(batches):
            id_type = batch.schema.field("doc_id").type
            shard.add(batch.column("doc_id"), texts)
            if shard.full():
                yield from shard.rows(number, id_type)
                number, shard = number + 1, _Shard()
        if shard.ids:
            yield from shard.rows(number, id_type)

    read = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    read.mapInArrow(
        shards,
        f"shard long, ids array<{kind}>, lengths array<long>, term string, docs long, last_doc long, most_times long, shortest long, packed binary",
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


class _TermList:
    """Documents of one shard that hold a term, with what the term adds to their scores."""

    def __init__(self, weight: int, last_doc: np.ndarray, highest: np.ndarray, packed: list[bytes], size: np.ndarray):
        self.weight, self.last_doc, self.highest, self.packed, self.size = weight, last_doc, highest, packed, size
        self.bound = int(highest.max())
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for b in blocks.tolist():
            if b not in self.known:
                numbers = unpack(self.packed[b])
                docs = np.cumsum(numbers[::2])
                self.known[b] = docs, self.weight * term_share(numbers[1::2], self.size[docs])
            yield self.known[b]


def term_share(times: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How much a term's occurrences count in a document of a relative size: more with
    each, but ever less, and less in long documents."""
    return 1_000_000_000 * times // (1_000 * times + 20 * size)


def relative_sizes(lengths: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """Half of 100, and half in proportion to the document's length: 100 at the mean. In
    whole numbers of any size, so that large corpora do not overflow."""
    distinct, place = np.unique(lengths, return_inverse=True)
    return np.array([50 + 50 * n * docs // terms for n in distinct.tolist()], dtype=np.int64)[place]


def best_documents(lists: list[_TermList], docs: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that are among the ``count`` best, ties at the end included,
    with their scores."""
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = [*accumulate((x.bound for x in reversed(lists)), initial=0)][::-1]
    scores = np.zeros(docs, dtype=np.int64)
    least = lambda x: int(np.partition(x, -count)[-count]) if len(x) >= count else 0
    floor, at = 0, 0
    while at < len(lists) and rest[at] >= floor:
        for found, shares in lists[at].read(np.arange(len(lists[at].packed))):
            scores[found] += shares
        at += 1
        floor = least(scores)
    open_docs = np.flatnonzero(scores)
    for i in range(at, len(lists)):
        open_docs = open_docs[scores[open_docs] + rest[i] >= floor]
        block = np.searchsorted(lists[i].last_doc, open_docs)
        highest = np.append(lists[i].highest, 0)[block]
        open_docs, block = (x[scores[open_docs] + highest + rest[i + 1] >= floor] for x in (open_docs, block))
        for found, shares in lists[i].read(np.unique(block[block < len(lists[i].packed)])):
            scores[found] += shares
        floor = max(floor, least(scores[open_docs]))
    open_docs = open_docs[scores[open_docs] >= max(floor, 1)]
    return open_docs, scores[open_docs]


def _searched(docs: int, terms: int, count: int, id_type: pa.DataType):
    def search_shard(postings: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if postings.num_rows and asked.num_rows:
            ids = asked["ids"].combine_chunks()[0].values
            size = relative_sizes(asked["lengths"].combine_chunks()[0].values.to_numpy(), docs, terms)
            postings = postings.sort_by([("term", "ascending"), ("last_doc", "ascending")])
            names, weights, last_doc, packed = postings["term"].to_pylist(), postings["weight"].to_numpy(), postings["last_doc"].to_numpy(), postings["packed"].to_pylist()
            highest = weights * term_share(postings["most_times"].to_numpy(), relative_sizes(postings["shortest"].to_numpy(), docs, terms))
            starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            lists = {
                names[a]: _TermList(int(weights[a]), last_doc[a:b], highest[a:b], packed[a:b], size)
                for a, b in zip(starts, [*starts[1:], len(names)], strict=True)
            }
            for item in asked["items"][0].as_py():
                best, scores = best_documents([lists[t] for t in item["terms"] if t in lists], len(size), count)
                rows = pa.table({"item": pa.array(np.full(len(best), item["item"])), "doc_id": ids.take(pa.array(best)), "score": pa.array(scores)})
                order = pc.sort_indices(rows, [("score", "descending"), ("doc_id", "ascending")], null_placement="at_start")
                found.append(rows.take(order[:count]))
        empty = pa.table({"item": pa.array([], pa.int64()), "doc_id": pa.array([], id_type), "score": pa.array([], pa.int64())})
        return pa.concat_tables([empty, *found])

    return search_shard


def search(index: DataFrame, items: DataFrame, count: int = 50, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``count`` highest-scoring documents of each item: item_id, rank (from 1),
    doc_id and score. Equal scores go by ascending doc_id.

    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))) for N documents with any term, of
    which df hold this one. A document's score adds up each weight times ``term_share``.
    Documents with score 0 are left out, and so are items without terms. Items that repeat
    with id and text count once; those that share only an id are ranked apart.
    """
    lowered = F.translate(F.coalesce(F.col(text_column), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    asked = items.select(F.col(id_column).alias("item_id"), F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("terms"))
    asked = cut_lineage(asked.filter(F.size("terms") > 0).distinct().withColumn("item", F.monotonically_increasing_id()))
    blocks = max(1, -(-asked.count() // ITEMS_AT_ONCE))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))

    shards, postings = index.filter("term IS NULL"), index.filter("term IS NOT NULL")
    size = shards.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    docs, terms = size.docs, size.terms or 1

    wanted = asked.select("block", F.explode("terms").alias("term")).distinct()
    held = postings.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(docs) + 2) / (2 * F.col("df") + 1)))
    found = postings.join(wanted.join(held.select("term", weight.alias("weight")), "term"), "term")

    together = asked.groupBy(F.col("block").alias("item_block")).agg(F.collect_list(F.struct("item", "terms")).alias("items"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("item_block")
    everywhere = shards.select(F.col("shard").alias("doc_shard"), "ids", "lengths", copies).join(together, "item_block")
    id_kind = index.schema["ids"].dataType.elementType
    id_type = index.select("ids").limit(0).toArrow().schema.field("ids").type.value_type
    best = (
        found.select("shard", "block", "term", "weight", "last_doc", "most_times", "shortest", "packed").groupBy("shard", "block")
        .cogroup(everywhere.groupBy("doc_shard", "item_block"))
        .applyInArrow(_searched(docs, terms, count, id_type), f"item long, doc_id {id_kind.simpleString()}, score long")
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """Index all documents in the shared checkpoint folder and search them once."""
    index = build_index(docs, f"{checkpoint_dir(docs.sparkSession)}/lexical-index-{uuid.uuid4().hex}")
    return search(index, items, count)
