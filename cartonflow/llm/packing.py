"""Pack token sequences of varying length into training sequences of one length.

Best-fit packing in rounds.  Each partition packs its pieces best-fit, longest
first.  Bins that are nearly full are final.  The others become items of the
next round, which runs on a quarter of the partitions, until one partition
remains; it only sees the few bins that no earlier round could fill.

Documents are encoded and packed for the first time in one Python step, since
each further step of a task has a worker of its own, with its own memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartonflow.llm import encoding
from cartonflow.llm.workers import ArrowStep, tidy
from cartonflow.session import cut_lineage

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long, full boolean"
#: A round in one partition numbers its bins from ``partition * _BINS``.
_BINS = 1 << 32
_ROUND = 1 << 58


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, packed best-fit with the largest first."""
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r is set where a bin with room r is open
    made = 0
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            b, room, made = made, capacity, made + 1
        bins[i], offsets[i] = b, capacity - room
        room -= size
        if room:
            open_bins[room].append(b)
            rooms |= 1 << room
    return bins, offsets


def _cut_step(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> ArrowStep:
    """Encodes documents and cuts those longer than ``capacity``: one row per piece, with a checksum of its ids."""
    spec = docs.sparkSession.sparkContext.broadcast(encoding.load_spec(tokenizer))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.encoder_for(spec.value)
        for table in encoding.gather_batches(batches, "text", 2_000_000):
            ids, lengths = encoding.with_end(*encoder.encode(table["text"].combine_chunks()), end_id)
            count = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            size = np.minimum(capacity, lengths[doc] - start)
            at = (np.cumsum(lengths) - lengths)[doc] + start
            crc = [encoding.crc32_of(ids[a : a + n]) for a, n in zip(at, size)]
            yield pa.record_batch(
                [
                    table["doc_id"].combine_chunks().cast(pa.int64()).take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(size),
                    pa.array(crc, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode documents and cut those longer than ``capacity``: one row per piece, with a checksum of its ids."""
    return docs.select("doc_id", "text").mapInArrow(tidy(_cut_step(docs, tokenizer, capacity, end_id)), PIECE_SCHEMA)


def _pack_step(number: int, capacity: int, nearly_full: int) -> ArrowStep:
    """Packs what shares a ``sequence_id`` as one item; in round 0 every piece is an item of its own."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        if not sum(b.num_rows for b in got):
            return
        table = pa.Table.from_batches(got)
        part = TaskContext.get().partitionId()
        length = table["length"].to_numpy()
        if number:
            _, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
            offset = table["offset"].to_numpy()
        else:
            item, offset = np.arange(len(length)), np.zeros(len(length), np.int64)
        sizes = np.zeros(int(item.max()) + 1, np.int64)
        np.add.at(sizes, item, length)
        bins, at = best_fit(sizes, capacity)
        filled = np.zeros(int(bins.max()) + 1, np.int64)
        np.add.at(filled, bins, sizes)
        columns = [table[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        columns += [
            pa.array(number * _ROUND + part * _BINS + bins[item]),
            pa.array(offset + at[item]),
            pa.array(filled[bins[item]] >= nearly_full),
        ]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "full"]
        yield from pa.table(columns, names).to_batches(max_chunksize=50_000)

    return pack


def _pack(rows: DataFrame, to_pieces: ArrowStep, capacity: int, nearly_full: float = 0.998) -> DataFrame:
    """Place the pieces that ``to_pieces`` makes of the rows."""
    least = int(capacity * nearly_full)
    first = _pack_step(0, capacity, least)
    packed = cut_lineage(rows.mapInArrow(tidy(lambda batches: first(to_pieces(batches))), PACKED_SCHEMA), "packing")
    partitions, number, done = packed.rdd.getNumPartitions(), 0, []
    while partitions > 1:
        partitions, number = -(-partitions // 4), number + 1
        done.append(packed.where("full"))
        rest = packed.where("not full").repartition(partitions, "sequence_id")
        packed = cut_lineage(rest.mapInArrow(tidy(_pack_step(number, capacity, least)), PACKED_SCHEMA), "packing")
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("full")


def pack_pieces(pieces: DataFrame, capacity: int = 2048, nearly_full: float = 0.998) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset``.

    Offsets within a sequence run from 0 without gaps.  Sequence ids are unique
    but not consecutive.  Pieces have lengths from 1 to ``capacity``.
    """
    return _pack(pieces, iter, capacity, nearly_full)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode, cut and pack all documents: one row per piece with its place.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is a document of one end id.  Repeated rows are packed as often as
    they occur.  No documents give no rows.
    """
    return _pack(docs.select("doc_id", "text"), _cut_step(docs, tokenizer, capacity, end_id), capacity)
