"""Compress vectors to one byte for each of their parts, with codebooks trained over all of them.

Vectors are cut into parts, and each part gets a codebook by Lloyd's rounds.
Blocks of vectors are arranged once as cover trees, one for each part.  A round
walks down the trees: where the triangle inequality gives a whole subtree to
one codebook entry, the subtree's sum, a difference of two cumulative sums, is
added at once.  Only what remains in doubt at the bottom is compared by itself.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow.llm.lookup import join_counted
from cartonflow.llm.workers import tidy
from cartonflow.session import cut_lineage

#: Whole components beyond these bounds are set to them, so that squared distances fit into 64 bits.
LARGEST = 1 << 26
_SHRINK = 0.7  # radius of a subtree over that of the tree it belongs to
_BLOCK = 1024
_EXACT = 1 << 52  # floats hold whole numbers up to here


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors, for every point and entry."""
    most = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * points.shape[1] * int(most) ** 2 < _EXACT else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    found = (points * points).sum(1)[:, None] + (entries * entries).sum(1) - 2 * (points @ entries.T)
    return found.astype(np.int64)


class CoverTree:
    """Distinct points in an order in which each subtree is a run, with cumulative sums.

    A level holds runs as ``first``, ``end`` and ``radius``.  A run's first
    point is its centre, all its points lie within the radius, and the centres
    that a run is split into are further apart than the radius of their runs.
    """

    def __init__(self, vectors: np.ndarray):
        points, self.row_of, copies = np.unique(vectors, axis=0, return_inverse=True, return_counts=True)
        self.row_of = self.row_of.reshape(-1)
        apart = np.sqrt(squared_distances(points, points).astype(np.float64))
        order = np.arange(len(points))
        runs = [(0, len(points), float(apart[0].max()))]
        self.levels: list[np.ndarray] = []
        while runs:
            self.levels.append(np.array(runs))
            runs = [part for run in runs if run[1] - run[0] > 1 for part in self._split(order, apart, *run)]
        place = np.empty(len(points), np.int64)
        place[order] = np.arange(len(points))
        self.row_of = place[self.row_of]
        self.points, self.copies = points[order], copies[order]
        self.sums = np.zeros((len(points) + 1, vectors.shape[1] + 1), np.int64)  # the last column counts
        np.cumsum(np.column_stack([self.points * self.copies[:, None], self.copies]), axis=0, out=self.sums[1:])

    @staticmethod
    def _split(order: np.ndarray, apart: np.ndarray, first: int, end: int, radius: float) -> Iterator[tuple[int, int, float]]:
        """Reorder a run into runs of a smaller radius and name them."""
        left, goal, at = order[first:end].copy(), radius * _SHRINK, first
        while len(left):
            away = apart[left[0], left]
            near = away <= goal
            own = left[near]
            order[at : at + len(own)] = own
            yield at, at + len(own), float(away[near].max())
            at, left = at + len(own), left[~near]

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, int]:
        """Nearest entry of each distinct point, and the number of distances computed for it.

        Of equally near entries the first one counts.
        """
        _, distinct = np.unique(entries, axis=0, return_index=True)
        distinct = np.sort(distinct)
        nearest, compared = np.full(len(self.points), -1), 0
        for level in self.levels:
            first, end, radius = level[:, 0].astype(int), level[:, 1].astype(int), level[:, 2]
            open_ = nearest[first] < 0
            first, end, radius = first[open_], end[open_], radius[open_]
            if not len(first):
                continue
            away = squared_distances(self.points[first], entries[distinct])
            compared += away.size
            best = away.argmin(1)
            if len(distinct) > 1:
                two = np.sqrt(np.partition(away, 1, axis=1)[:, :2].astype(np.float64))
                sure = (end - first == 1) | (two[:, 1] - two[:, 0] > 2 * radius * (1 + 1e-9) + 1e-6)
            else:
                sure = np.ones(len(first), bool)
            for a, b, e in zip(first[sure], end[sure], distinct[best[sure]]):
                nearest[a:b] = e
        return nearest, compared

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Sum and, in the last column, number of the vectors nearest to each entry."""
        nearest, _ = self.assign(entries)
        starts = np.flatnonzero(np.diff(nearest, prepend=-1))
        runs = self.sums[np.append(starts[1:], len(nearest))] - self.sums[starts]
        out = np.zeros((len(entries), runs.shape[1]), np.int64)
        np.add.at(out, nearest[starts], runs)
        return out


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), x.cast("array<double>")).where(
        F.coalesce(finite & (F.size(x) > 0) & (F.size(x) % parts == 0), F.lit(False))
    )


def _whole(column: pa.Array, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def plant_trees(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """Blocks of vectors: their ``ids``, their ``labels`` and the pickled ``trees`` of all parts."""

    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            whole = _whole(table["embedding"].combine_chunks(), scale)
            trees = pickle.dumps([CoverTree(part) for part in np.split(whole, parts, axis=1)])
            lists = [pa.array([table[c].to_pylist()], pa.list_(kind)) for c, kind in (("vec_id", pa.int64()), ("label", pa.int32()))]
            return pa.record_batch([*lists, pa.array([trees], pa.binary())], ["ids", "labels", "trees"])

        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, _BLOCK - rows)
                waiting.append(part)
                at, rows = at + part.num_rows, rows + part.num_rows
                if rows == _BLOCK:
                    yield block()
                    waiting, rows = [], 0
        if rows:
            yield block()

    return vectors.mapInArrow(tidy(plant), "ids array<long>, labels array<int>, trees binary")


def refine(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for data in batch.column("trees"):
                for own, tree, book in zip(total, pickle.loads(data.as_py()), books):
                    own += tree.totals(book)
        for part, own in enumerate(total):
            used = np.flatnonzero(own[:, -1])
            columns = [np.full(len(used), part), used, own[used, -1]]
            columns = [pa.array(c) for c in columns] + [pa.array(own[used, :-1].tolist(), pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["part", "entry", "n", "sums"])

    found = trees.select("trees").mapInArrow(tidy(sums), "part long, entry long, n long, sums array<long>")
    width = books[0].shape[1]
    added = [F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(width)]
    books = [b.copy() for b in books]
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *added).toLocalIterator():
        books[row["part"]][row["entry"]] = [row[f"s{k}"] // row["n"] for k in range(width)]
    return books


def encode_vectors(trees: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (one byte for each part) and ``error`` of every vector."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, data in zip(*batch.columns):
                codes, error = [], 0
                for tree, book in zip(pickle.loads(data.as_py()), books):
                    nearest, _ = tree.assign(book)
                    away = tree.points - book[nearest]
                    error = error + (away * away).sum(1)[tree.row_of]
                    codes.append(nearest[tree.row_of].astype(np.uint8))
                rows = np.stack(codes, 1)
                columns = [ids.values, labels.values, pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(error)]
                yield pa.record_batch(columns, ["vec_id", "label", "codes", "error"])

    return trees.mapInArrow(tidy(encode), "vec_id long, label int, codes binary, error long")


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, as ``encode_vectors`` gives them, and the codebooks.

    Components count as whole numbers, ``scale`` times their value rounded
    down.  Codebooks start from the vectors with the smallest ids (at most 256,
    as a code is a byte; equal ids in the order of their vectors, missing ids
    last).  Entries that no vector is nearest to stay as they are.

    Left out are vectors that are null or empty, hold a null or non-finite
    component, don't divide into ``parts`` or differ in length from the vector
    with the smallest id.  Repeated rows get a code each; an empty table gives
    an empty result and empty codebooks.  Other columns are ignored.
    """
    usable = _usable(vectors, parts)
    order = [F.asc_nulls_last("vec_id"), "embedding"]
    first = usable.orderBy(*order).limit(1).select(F.size("embedding")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, label int, codes binary, error long"), []
    usable = usable.where(F.size("embedding") == first[0])
    start = usable.orderBy(*order).limit(entries).toArrow()
    books = np.split(_whole(start["embedding"].combine_chunks(), scale), parts, axis=1)
    trees = cut_lineage(plant_trees(usable, parts, scale), "trees")
    for _ in range(rounds):
        books = refine(trees, books)
    return encode_vectors(trees, books), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the sum of ``error`` over rows of the same label; nulls count as one."""
    coded = cut_lineage(coded, "codes")
    total = cut_lineage(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "codes")
    return join_counted(coded, total, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.reshape(-1).tolist()).encode()).hexdigest()
