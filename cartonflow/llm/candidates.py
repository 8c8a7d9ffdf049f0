"""Compare all rows that share a key, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_blocks(members: DataFrame, keys: list[str], member: str, size: int = 1024, order: str | None = None) -> DataFrame:
    """Deal rows out so that every two rows with equal keys meet in exactly one block.

    Keys with a single row are dropped.  The rows of a larger key are split
    into chunks of about ``size`` rows by a hash of ``member``, and there is a
    block for every two chunks, so a key that holds a large share of the rows
    is spread over many tasks.  Rows come sorted by block (and within it by
    ``order``, if given), with the columns
    ``block`` and ``chunk``; two rows of a block that joins two chunks are to
    be compared only if their chunks differ.
    """
    chunks = members.groupBy(keys).agg(F.count("*").alias("n")).where("n > 1")
    chunks = chunks.select(*keys, F.ceil(F.col("n") / size).cast("int").alias("chunks"))
    dealt = members.join(chunks, keys).withColumn("chunk", F.pmod(F.xxhash64(member), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    block = F.xxhash64(*keys, F.least("chunk", "other"), F.greatest("chunk", "other"))
    dealt = dealt.withColumn("block", block).withColumn("joins_two", F.col("chunk") != F.col("other"))
    # The own chunk's block holds one chunk; every other block holds two.
    return dealt.drop("chunks", "other").repartition("block").sortWithinPartitions("block", *([order] if order else []))


def whole_blocks(batches: Iterable[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Join sorted batches into tables that end where a block ends."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < rows:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        block = table["block"].to_numpy()
        cut = int(np.flatnonzero(block != block[-1]).max(initial=-1)) + 1
        if cut:
            yield table.slice(0, cut)
        waiting = table.slice(cut).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def pairs_in_blocks(
    table: pa.Table, most: int = 200_000, order: np.ndarray | None = None, apart: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, a bounded number at a time.

    If blocks are sorted by ``order``, pairs whose values are more than
    ``apart`` apart are never formed.
    """
    block, chunk = table["block"].to_numpy(), table["chunk"].to_numpy()
    two = table["joins_two"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rows, waiting, step = np.arange(len(block)), 0, 1
    while len(rows):
        rows = rows[rows + step < len(block)]
        rows = rows[block[rows] == block[rows + step]]
        if order is not None:  # later rows of the block are further apart still
            rows = rows[order[rows + step] - order[rows] <= apart]
        other = rows + step
        keep = ~two[rows] | (chunk[rows] != chunk[other])
        found.append((rows[keep], other[keep]))
        waiting, step = waiting + len(rows), step + 1
        if waiting >= most:
            yield tuple(map(np.concatenate, zip(*found)))
            found, waiting = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))
