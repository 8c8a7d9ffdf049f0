"""Write token ids of documents to compressed, checksummed files and read them back.

A file is a Parquet table, so that any storage Spark can reach will do and a
write is complete or absent.  Each row holds one segment in a binary format of
its own: whole documents in ascending ``doc_id`` order, coded in blocks by
``range_coder``.  Every block carries a CRC-32 of its ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartonflow.llm import encoding, range_coder

_HEAD = struct.Struct("<4sIQII")  # magic, ids in a block, ids, documents, bytes of the tables
_MAGIC = b"TIX1"
FILE_SCHEMA = "part int, piece int, n_ids long, segment binary"


def pack_segment(doc_ids: list, lengths: np.ndarray, ids: np.ndarray, block: int) -> bytes:
    """One segment: the header, compressed tables (documents, ids, blocks), then the coded blocks."""
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    symbols = (np.cumsum(counts > 0) - 1)[ids]
    freq, bits = range_coder.quantise(counts[known]) if len(known) else (np.zeros(0, np.int64), 0)
    words, used = range_coder.encode(symbols, freq, bits, block)
    checks = [encoding.crc32_of(ids[at : at + block]) for at in range(0, len(ids), block)]
    missing = np.fromiter((d is None for d in doc_ids), np.uint8, len(doc_ids))
    numbers = np.fromiter((0 if d is None else d for d in doc_ids), "<i8", len(doc_ids))
    tables = [missing, numbers, lengths.astype("<i8"), known.astype("<u4"), freq.astype("<u4"), used.astype("<u4"), np.array(checks, "<u4")]
    packed = zlib.compress(struct.pack("<IB", len(known), bits) + b"".join(t.tobytes() for t in tables), 1)
    return _HEAD.pack(_MAGIC, block, len(ids), len(doc_ids), len(packed)) + packed + words.astype("<u4").tobytes()


def unpack_segment(segment: bytes) -> tuple[list, np.ndarray, np.ndarray]:
    """Document ids, lengths and token ids; raises ``ValueError`` where a checksum doesn't fit."""
    magic, block, total, docs, size = _HEAD.unpack_from(segment)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    tables = zlib.decompress(segment[_HEAD.size : _HEAD.size + size])
    kinds, bits = struct.unpack_from("<IB", tables)
    blocks = -(-total // block)
    at = 5

    def table(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(tables, kind, n, at)
        at += out.nbytes
        return out

    missing, numbers, lengths = table("u1", docs), table("<i8", docs), table("<i8", docs)
    known, freq, used, checks = (table("<u4", n) for n in (kinds, kinds, blocks, blocks))
    words = np.frombuffer(segment, "<u4", offset=_HEAD.size + size)
    ids = known[range_coder.decode(words, used.astype(np.int64), total, freq.astype(np.int64), bits, block)]
    for k, at in enumerate(range(0, total, block)):
        if encoding.crc32_of(ids[at : at + block]) != checks[k]:
            raise ValueError(f"block {k} of a token segment is damaged")
    return [None if m else int(n) for m, n in zip(missing, numbers)], lengths, ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, block: int = 1024) -> None:
    """Encode ``text`` of every document and write the ids to ``path``.

    ``tokenizer`` is the path of a tokenizer file on the driver; ``end_id`` is
    appended to each document.  Documents lie in ascending ``doc_id`` order
    over all files, those without an id first and equal ids in an order that
    depends on their texts only.  A null or empty text gives only the end id.
    Other columns are ignored.  ``path`` must not exist.
    """
    spec = docs.sparkSession.sparkContext.broadcast(encoding.load_spec(tokenizer))

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.encoder_for(spec.value)
        for piece, table in enumerate(encoding.gather_batches(batches, "text")):
            ids, lengths = encoding.with_end(*encoder.encode(table["text"].combine_chunks()), end_id)
            data = pack_segment(table["doc_id"].to_pylist(), lengths, ids, block)
            yield pa.record_batch(
                [
                    pa.array([table["part"][0].as_py()], pa.int32()),
                    pa.array([piece], pa.int32()),
                    pa.array([len(ids)], pa.int64()),
                    pa.array([data], pa.binary()),
                ],
                ["part", "piece", "n_ids", "segment"],
            )

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ordered.withColumn("part", F.spark_partition_id())
    numbered.mapInArrow(segments, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    return _decoded(spark, path, "ids array<int>", lambda ids: pa.array(ids.tolist(), pa.list_(pa.int32())))


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with ``ids_crc32`` in place of the ids themselves."""
    return _decoded(spark, path, "ids_crc32 long", lambda ids: pa.array([encoding.crc32_of(x) for x in ids], pa.int64()))


class _Documents(list):
    """Id arrays of some documents."""

    def tolist(self) -> list:
        return [x.tolist() for x in self]


def _decoded(spark: SparkSession, path: str, column: str, values) -> DataFrame:
    segments = spark.read.schema(FILE_SCHEMA).parquet(path)
    # Ids before each part: one row per part goes through the one-partition window.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        segments.select("part", "piece", "n_ids")
        .withColumn("piece_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
        .join(parts, "part")
        .select("part", "piece", (F.col("part_start") + F.col("piece_start")).alias("segment_start"))
    )

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, piece, segment in zip(*(batch.column(c) for c in ("part", "piece", "segment"))):
                doc_ids, lengths, ids = unpack_segment(segment.as_py())
                ends = np.cumsum(lengths)
                for at in range(0, len(doc_ids), 2000):
                    some = slice(at, at + 2000)
                    n = len(doc_ids[some])
                    own = _Documents(ids[e - k : e] for e, k in zip(ends[some], lengths[some]))
                    yield pa.record_batch(
                        [
                            pa.array([part.as_py()] * n, pa.int32()),
                            pa.array([piece.as_py()] * n, pa.int32()),
                            pa.array(doc_ids[some], pa.int64()),
                            pa.array(ends[some] - lengths[some]),
                            pa.array(lengths[some]),
                            values(own),
                        ],
                        ["part", "piece", "doc_id", "local_start", "n_tokens", column.split()[0]],
                    )

    schema = f"part int, piece int, doc_id long, local_start long, n_tokens long, {column}"
    found = segments.select("part", "piece", "segment").mapInArrow(documents, schema)
    return found.join(starts, ["part", "piece"]).select(
        "doc_id", (F.col("segment_start") + F.col("local_start")).alias("start"), "n_tokens", column.split()[0]
    )
