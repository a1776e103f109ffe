"""Near-duplicate vectors by an inverted multi-index.

Both halves of the unit vectors get a codebook of their own, and a pair of codes is a cell.
Each vector belongs to the cell of its two nearest codes. It also looks into the cells next
nearest to it, in order of distance, until the wanted share of its neighbours is reached. How
far that is comes from made-up neighbours at exactly the least cosine, the hardest to find.

Vectors that meet in a cell are compared in double precision, in blocks. A block sends back
one row per vector: how many it is linked to, and which group of the block it belongs to.
Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.components import components
from tablelens.llm.staging import staged
from tablelens.sources.feeds import read_table

#: Vectors that the codebooks are fitted on.
SAMPLE = 20_000
#: Vectors a cell holds on average. Those that get over twice as many are compared in blocks.
CELL = 1_500
#: Share of neighbours at the least cosine that a search has to reach.
RECALL = 0.99


def unit_vectors(vectors: list[list[float] | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable ``vectors`` with length one in double precision, and where they stood."""
    rows = [i for i, v in enumerate(vectors) if v is not None and len(v) == size and None not in v]
    found = np.array([vectors[i] for i in rows], float).reshape(len(rows), size)
    with np.errstate(all="ignore"):
        found /= np.abs(found).max(axis=1, initial=0, keepdims=True)  # squares neither overflow nor vanish
        found /= np.sqrt((found**2).sum(axis=1, keepdims=True))
    good = np.isfinite(found).all(axis=1)
    return found[good], np.array(rows, int)[good]


def _codes(points: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """``k`` centres of ``points`` (k-means)."""
    centres = points[random.choice(len(points), k, replace=len(points) < k)]
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=k)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class MultiIndex:
    """The codebooks of both halves, and how much farther than its own cell a vector looks."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance of each point to each code of each half, less a constant."""
        half = self.halves[0].shape[1]
        pairs = zip(self.halves, (points[:, :half], points[:, half:]))
        return tuple((codes**2).sum(axis=1) - 2 * part @ codes.T for codes, part in pairs)

    def cells(self, points: np.ndarray) -> list[list[int]]:
        """The cells each point looks into, its own first."""
        first, second = self.distances(points)
        orders = zip(first.argsort(axis=1), second.argsort(axis=1))
        return [self._traverse(a[i], b[j], i, j) for a, b, (i, j) in zip(first, second, orders)]

    def _traverse(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[int]:
        """Cells in order of distance: each one taken opens the next of both halves."""
        width, end = len(b), a[0] + b[0] + self.reach
        found, ready = [], [(a[0] + b[0], 0, 0)]
        while ready and ready[0][0] <= end:
            _, x, y = heapq.heappop(ready)
            found.append(int(i[x]) * width + int(j[y]))
            if y + 1 < width:
                heapq.heappush(ready, (a[x] + b[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(a):
                heapq.heappush(ready, (a[x + 1] + b[0], x + 1, 0))
        return found


def fit_index(sample: np.ndarray, rows: int, least: float, seed: int = 7) -> MultiIndex:
    """Fit codebooks for ``rows`` vectors on a ``sample`` of unit vectors."""
    random = np.random.default_rng(seed)
    k = int(min(max(1, np.ceil(np.sqrt(rows / CELL))), max(1, len(sample) // 8)))
    half = sample.shape[1] // 2
    index = MultiIndex((_codes(sample[:, :half], k, random), _codes(sample[:, half:], k, random)))
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.sqrt((aside**2).sum(axis=1, keepdims=True)), 1e-12)
    near = least * sample + np.sqrt(1 - least**2) * aside
    here, there = index.distances(sample), index.distances(near)
    every = np.arange(len(sample))

    def farther(own: tuple, other: tuple) -> np.ndarray:
        return sum(d[every, o.argmin(axis=1)] - d.min(axis=1) for d, o in zip(own, other))

    # either of the two may find the other
    index.reach = float(np.quantile(np.minimum(farther(here, there), farther(there, here)), RECALL))
    return index


_PLACED = pa.schema([("id", pa.int64()), ("key", pa.string()), ("cells", pa.list_(pa.int64())), ("vector", pa.list_(pa.float64()))])


def _place(batches: Iterator[pa.RecordBatch], index: MultiIndex, size: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, rows = unit_vectors(batch.column(1).to_pylist(), size)
        keys, cells = np.full(len(batch), None, object), np.full(len(batch), None, object)
        for row, point, own in zip(rows.tolist(), points + 0.0, index.cells(points)):
            keys[row] = hashlib.blake2b(point.tobytes(), digest_size=16).hexdigest()
            cells[row] = own
        vectors = batch.column(1).cast(pa.list_(kind))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.string()), pa.array(cells, pa.list_(pa.int64())), vectors], names=_PLACED.names
        )


def group_labels(linked: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a symmetric matrix of links."""
    labels = np.arange(len(linked), dtype=np.int32)
    while True:
        low = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked)))
        low = low[low]
        if (low == labels).all():
            return labels
        labels = low


def _compare(cell: pa.Table, least: float, size: int) -> pa.Table:
    """Links between the vectors of a cell, or between two blocks of a large one.

    A pair from two cells may meet in both. It counts in the one with the smaller number.
    """
    here = cell["cell"][0].as_py()
    points, _ = unit_vectors(cell["vector"].to_pylist(), size)
    cells = cell["cells"].to_pylist()
    home = np.array([own[0] for own in cells])
    linked = points @ points.T >= least
    np.fill_diagonal(linked, False)
    guest = home != here
    linked[np.ix_(guest, guest)] = False
    for other in np.unique(home[guest & (home < here)]).tolist():
        both_ways = np.array([other in own for own in cells]) & ~guest
        linked[np.ix_(home == other, both_ways)] = False
        linked[np.ix_(both_ways, home == other)] = False
    block = cell["block"].to_numpy()
    if (block != block[0]).any() or cell["low"][0] != cell["high"][0]:
        linked &= block[:, None] != block[None, :]
    found = linked.any(axis=1)
    keys = np.array(cell["key"].to_pylist(), object)
    links = linked @ cell["copies"].to_numpy()
    roots = keys[group_labels(linked)]
    return pa.table({"key": pa.array(keys[found], pa.string()), "links": links[found], "root": pa.array(roots[found], pa.string())})


def link_vectors(rows: DataFrame, id_col: str, vector_col: str, least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``least``: ``id``, ``n_links``, ``component`` per row.

    ``component`` is the smallest id reachable over links. Vectors that are null or zero, or hold
    a null or non-finite number, link with nothing; so do those that are not of the table's
    most frequent length. Rows without an id take part; ids may repeat, and rows with equal
    vectors are linked. Other columns are ignored.
    """
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    single = dict(rows.dtypes)["vector"] == "array<float>"
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = tuple(lengths) if lengths else (1, 0)
    chosen = rows.where(F.size("vector") == size).orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLE).select("vector").collect()
    sample, _ = unit_vectors([r[0] for r in chosen], size)
    if not len(sample):
        sample = np.zeros((1, size))
    index = fit_index(np.unique(sample, axis=0), total, least)

    kind = "float" if single else "double"
    place = partial(_place, index=index, size=size, kind=pa.float32() if single else pa.float64())
    placed = staged(rows.mapInArrow(place, f"id long, key string, cells array<long>, vector array<{kind}>"), "placed-vectors")
    distinct = (
        placed.where("key is not null")
        .groupBy("key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("cells").alias("cells"), F.any_value("vector").alias("vector"))
    )
    looks = distinct.select("key", "copies", "cells", "vector", F.explode("cells").alias("cell"))
    blocks = F.when(F.col("count") > 2 * CELL, F.ceil(F.col("count") / F.lit(CELL))).otherwise(1)
    sizes = distinct.select(F.explode("cells").alias("cell")).groupBy("cell").count().select("cell", blocks.alias("blocks"))
    dealt = (
        looks.join(sizes, "cell")
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "copies", "cells", "vector")
    )

    def compare(cell: pa.Table) -> pa.Table:
        return _compare(cell, least, size)

    found = staged(dealt.groupBy("cell", "low", "high").applyInArrow(compare, "key string, links long, root string"), "vector-links")
    linked = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.join(linked, "key", "left")
        .join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "first_id", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component"))
    return placed.select("id", "key").join(known.join(smallest, "root").select("key", "n_links", "component"), "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group stays."""
    links = link_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    kept = F.col("id") == F.col("component")
    return links.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept.alias("kept"))
