"""Drop lines that many documents share.

Lines are counted by hash.  The frequent ones go into an index of minimal
perfect hashes, one for each shard: it gives every line a place of its own in
two plain arrays, its fingerprint and its count.  Documents look their lines
up in these arrays, so neither lines nor texts are joined or shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow.llm.workers import tidy
from cartonflow.session import cut_lineage

_BITS = np.uint64(64)


class LineIndex:
    """Counts of distinct 64-bit hashes, found through a minimal perfect hash.

    Each level is a bit array in which a hash owns its bit if no other hash of
    that level falls on it; the others go on to the next level.  A hash's place
    is the number of owned bits before its own.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self._levels: list[np.ndarray] = []
        left = hashes
        while len(left):
            bits = -(-2 * len(left) // 64) * 64
            at = self._spot(left, len(self._levels), bits)
            own = np.bincount(at, minlength=bits) == 1
            self._levels.append(np.packbits(own, bitorder="little").view("<u8"))
            left = left[~own[at]]
        self._before = np.concatenate([[0], *[np.bitwise_count(x) for x in self._levels]]).cumsum()
        self._fingerprint, self._count = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.uint32)
        place = self._place(hashes)
        self._fingerprint[place], self._count[place] = hashes, np.minimum(counts, 0xFFFFFFFF)

    @staticmethod
    def _spot(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((mixed >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash; -1 for some of those that aren't in the index."""
        place, open_, first = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, words in enumerate(self._levels):
            at = self._spot(hashes[open_], level, len(words) * 64)
            word, bit = words[at // 64], (at % 64).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            place[open_[own]] = (self._before[first + at // 64] + np.bitwise_count(lower))[own]
            open_, first = open_[~own], first + len(words)
        return place

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Count of each hash, 0 for those that aren't in the index."""
        if not len(self._count):
            return np.zeros(len(hashes), np.uint32)
        place = self._place(hashes)
        return np.where((place >= 0) & (self._fingerprint[place] == hashes), self._count[place], 0)


def line_hashes(text: str | None, min_chars: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Lines of a text, the hash of each line's key, and whether the key is long enough to count."""
    from xxhash import xxh3_64_intdigest

    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    keys = [line.strip().lower() for line in lines]  # of bytes: only ASCII blanks and A-Z
    long_enough = [len(k) >= min_chars and (min_chars < 2 or len(k.decode("utf-8", "replace")) >= min_chars) for k in keys]
    return lines, np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys)), np.array(long_enough)


def frequent_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """``hash`` and ``count`` (of documents) of the line keys found in at least ``min_docs`` documents."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = [np.zeros(0, np.uint64)]
                for text in batch.column("text").slice(at, 1000):
                    _, hashes, counted = line_hashes(text.as_py(), min_chars)
                    found.append(np.unique(hashes[counted]))
                hashes, docs_here = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(docs_here)], ["hash", "n"])

    keys = docs.select("text").mapInArrow(tidy(listed), "hash long, n long")
    return keys.groupBy("hash").agg(F.sum("n").alias("count")).where(F.col("count") >= min_docs)


def build_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard with its pickled ``LineIndex``."""

    def build(table: pa.Table) -> pa.Table:
        index = LineIndex(table["hash"].to_numpy().view(np.uint64), table["count"].to_numpy())
        return pa.table({"shard": table["shard"][:1], "index": pa.array([pickle.dumps(index)], pa.binary())})

    numbered = lines.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
    return numbered.groupBy("shard").applyInArrow(build, "shard int, index binary")


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, shard_lines: int = 500_000, shards_at_once: int = 16
) -> DataFrame:
    """``row`` (all columns but ``text``), ``text``, ``n_lines`` and ``n_dropped`` for every document.

    Lines are split at line feeds; a line's key is the line without blanks at
    either end and with A-Z in lower case.  A key of at least ``min_chars``
    characters found in at least ``min_docs`` documents loses all its lines
    everywhere.  A null or empty text is one empty line.  Repeated rows count
    as documents of their own.

    The index goes to the executors ``shards_at_once`` shards at a time, about
    16 bytes for each of ``shard_lines`` lines in a shard; the documents pass
    once for every such group, so no size of the index is too large.
    """
    spark = docs.sparkSession
    lines = cut_lineage(frequent_lines(docs, min_docs, min_chars), "lines")
    shards = max(1, -(-lines.count() // shard_lines))
    indexes = cut_lineage(build_shards(lines, shards), "lines")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    left = docs.select(F.struct(*others).alias("row"), "text", F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    for first in range(0, shards, shards_at_once):
        group = indexes.where(F.col("shard").between(first, first + shards_at_once - 1))
        held = spark.sparkContext.broadcast({r["shard"]: bytes(r["index"]) for r in group.toLocalIterator()})
        left = left.mapInArrow(tidy(_dropper(held, shards, min_docs, min_chars)), left.schema)
    return left


def _dropper(held, shards: int, min_docs: int, min_chars: int):
    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {shard: pickle.loads(data) for shard, data in held.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                split = [line_hashes(t.as_py(), min_chars) for t in part.column("text")]
                hashes = np.concatenate([h for _, h, _ in split])
                shard = hashes.view(np.int64) % shards
                counts = np.zeros(len(hashes), np.int64)
                for number, index in indexes.items():
                    own = np.flatnonzero(shard == number)
                    counts[own] = index.counts(hashes[own])
                drop_line = (counts >= min_docs) & np.concatenate([c for _, _, c in split])
                sizes = np.array([len(h) for _, h, _ in split])
                ends = np.cumsum(sizes)
                texts, dropped = [], []
                for (own_lines, _, _), size, end in zip(split, sizes, ends):
                    gone = drop_line[end - size : end]
                    dropped.append(int(gone.sum()))
                    texts.append(b"\n".join([x for x, g in zip(own_lines, gone) if not g] if dropped[-1] else own_lines))
                before = part.column("n_lines").to_pylist()
                yield pa.record_batch(
                    [
                        part.column("row"),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                        pa.array([int(n) if b is None else b for b, n in zip(before, sizes)], pa.int64()),
                        pa.array(part.column("n_dropped").to_numpy() + np.array(dropped, np.int64)),
                    ],
                    ["row", "text", "n_lines", "n_dropped"],
                )

    return drop


def without_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with the frequent lines removed from ``text``; all columns stay."""
    left = drop_frequent_lines(docs, min_docs, min_chars)
    return left.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
