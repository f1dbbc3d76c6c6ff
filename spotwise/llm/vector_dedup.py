"""Near-duplicate vectors by product quantisation.

The space of directions is cut into lists around centroids. Each vector lives in the list
of its nearest centroid, with what is left of it after subtracting the centroid stored as
one short code per subspace. A vector is compared with the lists close to it: sums over
small tables give its distance to every code there, and pairs that may be alike by that
distance, given how far each code is off, are compared exactly.

Which lists a vector visits follows from the border between its own list and another one.
Of two vectors on both sides of a border, one is at most half their distance away from
it. Visiting every list whose border is nearer than half the distance of the least
similar pair would thus miss nothing. Few pairs point straight across a border, so the
reach is set by the sample: it finds all but one in a hundred of the pairs at the very
limit, and more of those that are closer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.llm.components import connected_components
from spotwise.llm.texts import cut_lineage
from spotwise.llm.vectors import finite, matrix, of_common_length

SAMPLE = 16_384
LIST_ROWS = 256
MOST_LISTS = 1_024
SUBSPACES = 8
CODES = 128
FOUND_AT_LIMIT = 0.99
BLOCK_ROWS = 2_048
SLICE = 256


@dataclass
class VectorIndex:
    """Centroids of the lists, the codebook of each subspace, and how near the border of
    another list has to be for a vector to visit it."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    reach: float = 0.0

    def borders(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list each vector lives in, and its distance to the border of every list."""
        half_squares = (self.centroids**2).sum(1) / 2
        closeness = units @ self.centroids.T - half_squares
        home = closeness.argmax(1)
        rows = np.arange(len(units))
        own = self.centroids[home]
        apart = np.sqrt(np.maximum(2 * (half_squares[home][:, None] + half_squares - own @ self.centroids.T), 1e-18))
        away = (closeness[rows, home][:, None] - closeness) / apart
        away[rows, home] = 0
        return home, away

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, len(self.codebooks), axis=1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One code per subspace, and how far the codes are from the encoded rows."""
        codes = np.zeros((len(rest), len(self.codebooks)), dtype=np.uint8)
        error = np.zeros(len(rest))
        for i, (part, book) in enumerate(zip(self.parts(rest), self.codebooks, strict=True)):
            codes[:, i] = (part @ book.T - (book**2).sum(1) / 2).argmax(1)
            error += ((part - book[codes[:, i]]) ** 2).sum(1)
        return codes, np.sqrt(error)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every row of ``rest`` to every code, summed up from tables."""
        total = np.zeros((len(rest), len(codes)))
        for i, (part, book) in enumerate(zip(self.parts(rest), self.codebooks, strict=True)):
            table = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _means(rows: np.ndarray, count: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """Centres of ``count`` groups of rows that lie close together."""
    centres = rows[rng.choice(len(rows), count, replace=len(rows) < count)]
    for _ in range(steps):
        nearest = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        order = np.argsort(nearest, kind="stable")
        groups, starts = np.unique(nearest[order], return_index=True)
        sizes = np.diff(np.append(starts, len(rows)))
        centres[groups] = np.add.reduceat(rows[order], starts, axis=0) / sizes[:, None]
    return centres


def fit_index(sample: np.ndarray, lists: int, least_cosine: float) -> VectorIndex:
    """Centroids, codebooks and reach from a sample of unit vectors."""
    rng = np.random.default_rng(11)
    index = VectorIndex(_means(sample, lists, rng), [])
    home, _ = index.borders(sample)
    rest = np.array_split(sample - index.centroids[home], min(SUBSPACES, sample.shape[1]), axis=1)
    index.codebooks = [_means(part, CODES, rng) for part in rest]
    # Partners at the limit, in directions in which the sample itself spreads.
    some = sample[rng.choice(len(sample), min(len(sample), 4_096), replace=False)]
    aside = sample[rng.choice(len(sample), len(some))] - some + rng.normal(0, 1e-6, some.shape)
    aside -= (aside * some).sum(1, keepdims=True) * some
    partners = least_cosine * some + np.sqrt(1 - least_cosine**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    rows = np.arange(len(some))
    (home, away), (partner_home, partner_away) = index.borders(some), index.borders(partners)
    index.reach = float(np.quantile(np.minimum(away[rows, partner_home], partner_away[rows, home]), FOUND_AT_LIMIT))
    return index


def _placed(index: VectorIndex):
    """Each vector with its list, codes and the lists it visits."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                units = unit_rows(matrix(batch.column("vector")))
                home, away = index.borders(units)
                codes, error = index.encode(units - index.centroids[home])
                row, visited = np.nonzero(away <= index.reach)
                offsets = np.searchsorted(row, np.arange(len(units) + 1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home.astype(np.int32)), pa.ListArray.from_arrays(offsets.astype(np.int32), visited.astype(np.int32)),
                     pa.array([c.tobytes() for c in codes]), pa.array(error)],
                    names=["node", "copies", "vector", "home", "visits", "code", "error"],
                )

    return place


def _joined(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each row's and each column's node reaches over links."""
    none = np.iinfo(np.int64).max
    while True:
        low_columns = np.minimum(columns, np.where(near, rows[:, None], none).min(0))
        low_rows = np.minimum(rows, np.where(near, low_columns, none).min(1))
        if (low_rows == rows).all() and (low_columns == columns).all():
            return rows, columns
        rows, columns = low_rows, low_columns


def _compared(index: VectorIndex, least_cosine: float):
    """Compare the visitors of one block of a list with the vectors that live there."""
    limit = np.sqrt(2 - 2 * least_cosine)

    def compare(cell: pa.Table) -> pa.Table:
        node, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
        home, units = cell["home"].to_numpy(), unit_rows(matrix(cell["vector"]))
        visitor = cell["visitor"].to_numpy()
        guests, hosts = np.flatnonzero(visitor), np.flatnonzero(~visitor)
        if not len(guests) or not len(hosts):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        centroid = index.centroids[home[hosts[0]]]
        codes = np.frombuffer(b"".join(cell["code"].take(pa.array(hosts)).to_pylist()), dtype=np.uint8).reshape(len(hosts), -1)
        error = cell["error"].to_numpy()[hosts]
        near = np.zeros((len(guests), len(hosts)), dtype=bool)
        for start in range(0, len(guests), SLICE):
            some = units[guests[start : start + SLICE]]
            maybe = index.distances(some - centroid, codes) <= limit + error + 1e-6
            rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
            cosine = some[rows] @ units[hosts[columns]].T
            near[np.ix_(start + rows, columns)] = maybe[np.ix_(rows, columns)] & (cosine >= least_cosine)
        others = near & (node[guests][:, None] != node[hosts])
        rows, columns = np.flatnonzero(others.any(1)), np.flatnonzero(others.any(0))
        near, others, guests, hosts = near[np.ix_(rows, columns)], others[np.ix_(rows, columns)], guests[rows], hosts[columns]
        # A host that visits the guest's list counts this link there, any other host here.
        visits = cell["visits"].take(pa.array(hosts)).to_pylist()
        returned = np.zeros((len(hosts), len(index.centroids)), dtype=bool)
        returned[np.repeat(np.arange(len(hosts)), [len(v) for v in visits]), np.array(sum(visits, []), dtype=np.int64)] = True
        here = others & ~returned[:, home[guests]].T
        guest_roots, host_roots = _joined(near, node[guests], node[hosts]) if len(guests) else (node[guests], node[hosts])
        return pa.table({
            "node": np.concatenate([node[guests], node[hosts]]),
            "links": np.concatenate([others @ copies[hosts], here.T @ copies[guests]]),
            "root": np.concatenate([guest_roots, host_roots]),
        })

    return compare


def _cells(placed: DataFrame) -> DataFrame:
    """Every list with its visitors, cut into blocks of bounded size: hosts meet each
    block of guests and guests meet each block of hosts."""
    guests = placed.select("*", F.explode("visits").alias("list"))
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    # One row per list, of which there are MOST_LISTS at most.
    sizes = F.broadcast(blocks(placed.withColumn("list", F.col("home")), "host_blocks").join(blocks(guests, "guest_blocks"), "list"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    columns = ["list", "node", "copies", "vector", "home", "visits", "code", "error"]
    hosting = placed.withColumn("list", F.col("home")).join(sizes, "list")
    visiting = guests.join(sizes, "list")
    return hosting.select(*columns, part("host_blocks").alias("host_block"), every("guest_blocks").alias("guest_block"), F.lit(False).alias("visitor")).union(
        visiting.select(*columns, every("host_blocks").alias("host_block"), part("guest_blocks").alias("guest_block"), F.lit(True).alias("visitor"))
    )


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine is ``least_cosine`` or more.

    Returns one row per input row: its id, n_links (other rows linked directly),
    component_id (the smallest id reachable by links) and kept (whether that is the row's
    own id). No pair below the limit is linked; of the pairs at the limit about one in a
    hundred is missed, of closer ones fewer.

    Rows with equal vectors link whatever their ids; they are compared once and counted
    as often as they occur. Missing and zero vectors, vectors with missing or infinite
    components and vectors of another length than most link with nothing. A missing id
    never names a component that has another id. Further columns are ignored.

    Centroids and codes come from a sample of SAMPLE to twice as many vectors; every vector
    is indexed and compared. Distinct vectors that are all alike are compared with each
    other in blocks, which takes time with the square of their number but emits no pairs.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = of_common_length(rows.filter(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)), "vector")
    known = cut_lineage(
        usable.groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("first_id")).withColumn("node", F.monotonically_increasing_id())
    )
    total = known.count()
    results = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if total:
        sample = known.filter(F.pmod(F.xxhash64("node"), F.lit(max(1, total // SAMPLE))) == 0).select("vector").limit(2 * SAMPLE).toArrow()
        if not sample.num_rows:
            sample = known.select("vector").limit(1).toArrow()
        lists = min(max(1, total // LIST_ROWS), MOST_LISTS)
        index = fit_index(unit_rows(matrix(sample["vector"])), lists, least_cosine)
        kept = known.select("node", "copies", "vector")
        kind = kept.schema["vector"].dataType.simpleString()
        placed = cut_lineage(kept.mapInArrow(_placed(index), f"node long, copies long, vector {kind}, home int, visits array<int>, code binary, error double"))
        found = cut_lineage(
            _cells(placed).groupBy("list", "host_block", "guest_block").applyInArrow(_compared(index, least_cosine), "node long, links long, root long")
        )
        members = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        groups = known.join(members, "node", "left").withColumn("root", F.coalesce("root", "node"))
        first = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        classes = groups.join(first, "root").join(links, "node", "left").select(
            "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("known")
        )
        results = rows.join(classes, "vector", "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("known"), F.col("component_id")).otherwise(F.col("id")).alias("component_id")
        )
    return results.select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
