"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are the products of two random codes, one for each half of
the dimensions, so that a vector's cosine with 4,096 directions follows from
its products with 128 codewords.  A vector passes the filters of all directions
whose cosine is close to its best one.  Vectors that pass a common filter are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow.llm import candidates, components
from cartonflow.session import cut_lineage


def codewords(dim: int, words: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors for the first and the second half of the dimensions."""
    rng = np.random.default_rng([seed, dim])
    halves = [rng.normal(size=(words, max(1, n))) for n in (dim - dim // 2, dim // 2)]
    return tuple(h / np.linalg.norm(h, axis=1, keepdims=True) for h in halves)


def exceeding_filters(unit: np.ndarray, words: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Vector and filter of every filter that a vector passes.

    A direction is a pair of codewords.  It passes if its cosine is within
    ``margin`` of the vector's best direction; a codeword that falls short of
    the best one of its half by more can't be part of such a pair.
    """
    first, second = codewords(unit.shape[1], words)
    half = len(first[0])
    a = unit[:, :half] @ first.T / np.sqrt(2)
    b = unit[:, half:] @ second.T / np.sqrt(2) if unit.shape[1] > 1 else np.zeros((len(unit), 1))
    a, b = a - a.max(1, keepdims=True), b - b.max(1, keepdims=True)
    row, one = np.nonzero(a >= -margin)
    pair, other = np.nonzero(a[row, one][:, None] + b[row] >= -margin)
    return row[pair], one[pair] * words + other


def _unit_vectors(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    vectors = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = vectors.reshape(len(rows), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares stay in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(column: str) -> F.Column:
    """True for vectors with a direction: not null or empty, only finite components, not all zero."""
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def linked_vectors(classes: DataFrame, min_cosine: float, words: int, margin: float) -> DataFrame:
    """For each vector and block: ``node``, ``links`` (vectors linked there, copies counted) and ``root``.

    ``classes`` has ``node``, ``label``, ``embedding`` and ``copies``.  Two
    vectors may meet in several filters; their link counts in the first only.
    """

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                unit = _unit_vectors(batch.column("embedding"), rows)
                for at in range(0, len(rows), 500):
                    vector, passed = exceeding_filters(unit[at : at + 500], words, margin)
                    filters = np.split(passed, np.flatnonzero(np.diff(vector)) + 1)
                    some = pa.array(rows[at : at + 500])
                    columns = [batch.column(c).take(some) for c in ("node", "label", "copies")]
                    columns += [pa.array(list(unit[at : at + 500]), pa.list_(pa.float64())), pa.array(filters, pa.list_(pa.int32()))]
                    yield pa.record_batch(columns, ["node", "label", "copies", "unit", "filters"])

    schema = "node long, label int, copies long, unit array<double>, filters array<int>"
    passed = classes.mapInArrow(listed, schema)
    keyed = passed.withColumn("dim", F.size("unit")).withColumn("filter", F.explode("filters"))
    blocks = candidates.comparison_blocks(keyed, ["label", "dim", "filter"], "node")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in candidates.whole_blocks(batches, 4_000):
            node, copies, here = (table[c].to_numpy() for c in ("node", "copies", "filter"))
            lists = table["filters"].combine_chunks()
            left, right = [np.zeros(0, int)], [np.zeros(0, int)]
            sizes = table["dim"].to_numpy()
            for dim in np.unique(sizes):
                own = np.flatnonzero(sizes == dim)
                unit = table["unit"].combine_chunks().take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
                for i, j in candidates.pairs_in_blocks(table.take(pa.array(own)), 20_000):
                    close = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
                    left.append(own[i[close]])
                    right.append(own[j[close]])
            i, j = np.concatenate(left), np.concatenate(right)
            first = _first_common(lists, i, j) == here[i]
            i, j = i[first], j[first]
            links = np.zeros(len(node), np.int64)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            some = np.flatnonzero(links)
            root = components.local_roots(len(node), i, j)
            yield pa.record_batch([pa.array(x[some]) for x in (node, links, node[root])], ["node", "links", "root"])

    return blocks.drop("label").mapInArrow(compare, "node long, links long, root long")


def _first_common(lists: pa.ListArray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest filter that both rows of each pair pass."""
    values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    out = np.empty(len(i), np.int64)
    # One number holds row and filter, so one sorted search tells whether a row passes a filter.
    wide = np.int64(1) << 32
    keys = row * wide + values
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    at, open_pairs = starts[i].copy(), np.arange(len(i))
    while len(open_pairs):
        tried = values[at[open_pairs]]
        wanted = j[open_pairs] * wide + tried
        spot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        common = keys[spot] == wanted
        out[open_pairs[common]] = tried[common]
        open_pairs = open_pairs[~common]
        at[open_pairs] += 1
    return out


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, words: int = 64, margin: float = 0.06
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two rows are linked if their ``label`` is equal and not null and the cosine
    of their ``embedding`` is at least ``min_cosine`` in double precision.
    ``n_links`` counts the rows linked directly, ``component_id`` is the
    smallest ``vec_id`` that can be reached, and ``kept`` marks the row that
    bears it.  Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, nor do vectors of different length.  Rows with
    equal vectors and labels are compared once and counted as often as they
    occur.  A row without ``vec_id`` is counted by others, but isn't kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("int"),
        F.col("embedding").cast("array<double>"),
        (_usable("embedding") & F.col("label").isNotNull()).alias("usable"),
    )
    node = F.when(F.col("usable"), F.xxhash64("label", "embedding"))
    rows = rows.withColumn("node", node)
    members = cut_lineage(rows.select("vec_id", "node"), "vectors")
    classes = (
        rows.where("usable")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    )
    found = cut_lineage(linked_vectors(classes, min_cosine, words, margin), "vectors")
    roots = components.connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    own = members.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))
    own = own.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = own.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = own.join(named, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return members.join(classes, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(
            F.col("vec_id") == F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")), F.lit(False)
        ).alias("kept"),
    )
