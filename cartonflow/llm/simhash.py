"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most shingle hashes have the
bit set.  Documents are linked when their fingerprints differ in few bits.
A table holds the Hamming distances of each fingerprint to a set of reference
fingerprints (pivots), computed once.  By the triangle inequality, two
fingerprints whose distances to any pivot differ by more than the limit can't be
linked: sorted by the first distance, most pairs are never formed, the other
distances discard most of the rest, and only survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow.llm import candidates, components
from cartonflow.llm.lookup import join_counted
from cartonflow.llm.workers import tidy
from cartonflow.session import cut_lineage

_PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 8, np.uint64).view(np.int64).tolist()


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """SimHash of the shingles of ``words`` lower-cased words (only A-Z change case).

    A text with fewer words is one shingle; a text without words gives zero.
    Words end at spaces and at the control characters 9 to 13.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    shingles = zip(starts, ends[words - 1 :] or ends[-1:])
    set_bits, count = np.zeros(64, np.uint64), max(1, len(found) - words + 1)
    hashes = np.fromiter((xxh64_intdigest(joined[a : b - 1], seed) for a, b in shingles), ">u8", count)
    for at in range(0, count, 50_000):
        set_bits += np.unpackbits(hashes[at : at + 50_000].view(np.uint8)).reshape(-1, 64).sum(0, np.uint64)
    return int(np.packbits(2 * set_bits > count).view(">u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every document."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(tidy(hashed), "doc_id long, fingerprint long")


def pivot_distances(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints with ``far``, their distance to each pivot."""
    far = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in _PIVOTS]
    return prints.select("fingerprint").distinct().select("fingerprint", F.array(*far).alias("far"))


def close_pairs(table: pa.Table, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Pairs of rows that differ in at most ``most`` bits, and how many pairs were formed to find them."""
    prints = table["fingerprint"].to_numpy().view(np.uint64)
    far = table["far"].combine_chunks().flatten().to_numpy().reshape(len(prints), -1).T
    for i, j in candidates.pairs_in_blocks(table, order=far[0], apart=most):
        formed = len(i)
        for distance in far[1:]:
            near = np.abs(distance[i] - distance[j]) <= most
            i, j = i[near], j[near]
        close = np.bitwise_count(prints[i] ^ prints[j]) <= most
        yield i[close], j[close], formed


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``-``b`` that join all distinct fingerprints within ``max_bits`` bits into components.

    Of the links found in a block, only those of a spanning forest are
    returned.  To find partners without comparing all fingerprints, the bits
    are cut into ``max_bits + 2`` blocks: fingerprints within the limit agree
    in two blocks at least, and only those that do are compared.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(masks, 2)]
    same = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("bits", "shared")
    keyed = pivot_distances(prints).select("fingerprint", "far", same)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in candidates.whole_blocks(batches):
            own = table["fingerprint"].to_numpy()
            left, right = [np.zeros(0, int)], [np.zeros(0, int)]
            for i, j, _ in close_pairs(table, max_bits):
                left.append(i)
                right.append(j)
            root = components.local_roots(len(own), np.concatenate(left), np.concatenate(right))
            hung = np.flatnonzero(root != np.arange(len(own)))
            yield pa.record_batch([pa.array(own[hung]), pa.array(own[root[hung]])], ["a", "b"])

    blocks = candidates.comparison_blocks(keyed, ["bits", "shared"], "fingerprint", order="far")
    return blocks.select("block", "chunk", "joins_two", "fingerprint", "far").mapInArrow(tidy(compare), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` and ``root`` (the group's smallest fingerprint) of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints that differ in at most ``max_bits`` bits, its own
    included.  Equal fingerprints are linked, so all texts without words form
    one group.  Null texts count as empty.  Rows without ``doc_id`` take part
    but can't name a component; repeated rows stay repeated.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, words), "fingerprints")
    roots = components.connected_components(linked_fingerprints(prints, max_bits))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    smallest = smallest.join(roots, F.col("fingerprint") == F.col("node"), "left")
    smallest = smallest.select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    named = smallest.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(smallest.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "root"
    )


def keep_one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are told apart by their fingerprints, so
    different texts with one ``doc_id`` each stay for their own group, and of
    repeated rows one stays.  Documents without ``doc_id`` all stay, because no
    row can stand for them.
    """
    found = cut_lineage(near_duplicates(docs, words, max_bits).where("doc_id is not null"), "fingerprints")
    repeated = cut_lineage(found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "fingerprints")
    dropped = found.where("doc_id != component_id").select("doc_id").unionByName(repeated).distinct()
    content = F.xxhash64("text")
    shared = join_counted(docs, repeated, "doc_id", "left_semi")
    prints = fingerprints(shared.select(content.alias("doc_id"), "text"), words).distinct()
    prints = prints.select(F.col("doc_id").alias("content"), "fingerprint")
    first = found.where("doc_id = component_id").join(repeated, "doc_id", "left_semi").distinct()
    rows = shared.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"), F.struct(*docs.columns).alias("row"))
    one_each = rows.join(prints, "content").join(first, ["doc_id", "fingerprint"]).dropDuplicates(["root"])
    one_each = one_each.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
    kept = join_counted(docs, cut_lineage(dropped, "fingerprints"), "doc_id", "left_anti")
    return kept.select(*docs.columns).unionByName(one_each)
