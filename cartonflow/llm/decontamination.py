"""Find benchmark passages in documents by a prefix-filtered join.

A document holds a window of ten item words only if it holds all of the
window's word pairs, so it is enough to look for one of them.  Pairs are
ordered by how often they occur in all documents, and each window is looked up
by its rarest pair.  What is found there is compared word by word.  Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonflow.llm.lookup import join_counted
from cartonflow.llm.quality import let
from cartonflow.session import cut_lineage

#: Everything in ASCII but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PAIR = 2


def plain_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _shingles(words: Column, size: int) -> Column:
    """Hash of every single word or of every two neighbours."""
    if size == 1:
        return F.transform(words, lambda w: F.xxhash64(w))
    return F.slice(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(words) - 1, F.lit(0)))


class _Members:
    """A bit table of hashes: says of any hash whether it may be among them."""

    def __init__(self, hashes: DataFrame, most_bits: int = 23):
        size = max(1, hashes.count())
        self._bits = min(most_bits, max(10, (32 * size).bit_length()))
        spot = self._spot(F.col("hash"))
        bits = F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))")
        found = hashes.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("slot")).agg(bits.alias("bits"))
        table = ["0"] * (1 << (self._bits - 6))
        for row in found.toLocalIterator():
            table[row["slot"]] = str(row["bits"])
        self._table = F.split(F.lit(",".join(table)), ",").cast("array<long>")

    def _spot(self, value: Column) -> Column:
        return value.bitwiseAND(F.lit((1 << self._bits) - 1))

    def may_hold(self, value: Column) -> Column:
        spot = self._spot(value)
        word = F.get(self._table, F.shiftright(spot, 6).cast("int"))
        return F.call_function("bit_get", word, spot.bitwiseAND(F.lit(63)).cast("int")) == 1


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows of ``width`` words (``words``) and the ``items`` that hold them.

    An item of fewer words is one window; an item without words has none.
    """
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(1)))
    windows = let(plain_words(F.col("text")), lambda w: F.when(F.size(w) > 0, F.transform(starts(w), lambda i: F.slice(w, i, width))))
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.explode(windows).alias("words"))
    return named.groupBy("words").agg(F.collect_set("item").alias("items"))


def _by_rarest_shingle(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``windows`` with the ``hash`` and the ``offset`` of the shingle that is rarest in all ``texts``.

    Windows with a shingle that occurs nowhere are left out.
    """
    size = F.least(F.size("words"), F.lit(_PAIR)).alias("size")
    shingles = F.when(F.size("words") == 1, _shingles(F.col("words"), 1)).otherwise(_shingles(F.col("words"), _PAIR))
    placed = cut_lineage(windows.select("words", size, F.posexplode(shingles).alias("offset", "hash")), "shingles")
    wanted = placed.select("hash").distinct()
    members = _Members(wanted)
    sizes = [r["size"] for r in placed.select("size").distinct().collect()]
    if not sizes:
        return windows.select("*", F.lit(0).alias("size"), F.lit(0).alias("offset"), F.lit(0).cast("long").alias("hash")).limit(0)
    seen = let(plain_words(F.col("text")), lambda w: F.concat(*[F.filter(_shingles(w, s), members.may_hold) for s in sizes]))
    often = texts.select(F.explode(seen).alias("hash")).groupBy("hash").agg(F.count("*").alias("n"))
    known = placed.join(often, "hash", "left")
    rarest = known.groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "offset", "size")).alias("r"))
    return windows.join(rarest.where("r.n > 0"), "words").select("words", "items", "r.size", "r.offset", "r.hash")


def covered_words(spans: Column) -> Column:
    """Number of places inside sorted (start, length) spans."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def extend(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + F.greatest(end - F.greatest(seen["end"], span["start"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, begin, extend, lambda s: s["n"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``row`` (all columns but ``text``), ``n_words``, ``spans``, ``n_hit`` and ``items`` for every document.

    ``spans`` lists the occurrences of item windows as ``start`` and ``length``
    in words, ``n_hit`` counts the words inside them, and ``items`` names the
    items that they come from, sorted as strings.  Words are runs of digits,
    letters and all characters beyond ASCII, with A-Z in lower case.

    A null or empty text has no words and no spans, and such an item is never
    found.  An item without ``item_id`` is named ``''``; items that share an
    id count as one.  Repeated documents are judged each.
    """
    windows = cut_lineage(_by_rarest_shingle(cut_lineage(item_windows(items, width), "windows"), docs.select("text")), "windows")
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    members = _Members(windows.select("hash").distinct())
    around = width - 1  # words before a shingle that a window may reach back to

    def probes(w: Column) -> Column:
        """Places of a document where a window may lie, with the words around them."""

        def of_size(size: int) -> Column:
            at = F.transform(_shingles(w, size), lambda h, i: F.struct(i.alias("at"), h.alias("hash")))
            first = lambda p: F.greatest(p["at"] - around, F.lit(0))
            near = lambda p: F.slice(w, first(p) + 1, 2 * width)
            return F.transform(
                F.filter(at, lambda p: members.may_hold(p["hash"])),
                lambda p: F.struct(p["at"].alias("at"), p["hash"].alias("hash"), first(p).alias("first"), near(p).alias("near")),
            )

        none = F.array().cast("array<struct<at:int,hash:bigint,first:int,near:array<string>>>")
        return F.struct(F.size(w).cast("long").alias("n_words"), F.concat(none, *map(of_size, sizes)).alias("probes"))

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    read = docs.select(F.struct(*others).alias("row"), let(plain_words(F.col("text")), probes).alias("found"))
    read = cut_lineage(read.select(F.monotonically_increasing_id().alias("number"), "row", "found.*"), "passages")

    start, length = F.col("at") - F.col("offset"), F.size("words")
    placed = join_counted(read.select("number", "n_words", F.inline("probes")), windows, "hash")
    placed = placed.where((start >= 0) & (start + length <= F.col("n_words")))
    same = placed.where(F.slice("near", start - F.col("first") + 1, length) == F.col("words"))
    spans = F.sort_array(F.collect_set(F.struct(start.alias("start"), length.alias("length"))))
    hits = same.groupBy("number").agg(spans.alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return read.drop("probes").join(hits, "number", "left").select(
        "row",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
