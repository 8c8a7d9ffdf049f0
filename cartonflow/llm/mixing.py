"""Mix sources to target weights.

Every document gets a fixed random number from its content.  A source fills
its target by taking all documents below a threshold of that number, which a
histogram of sizes over ranges of the number finds without sorting documents;
a second histogram divides the range in which the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonflow.llm.lookup import join_counted
from cartonflow.session import cut_lineage

WORD = r"[^ \t-\r]+"
#: Bits of the draw that each histogram divides sources by.
_BITS = 12


def size_of(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_of(doc_id: Column, text: Column) -> Column:
    """The document's random number: the same in every run, and equal for repeated rows."""
    return F.xxhash64(doc_id, text)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the size of all documents accordingly.  A target stops at ``most`` times
    its source's size, and the others share the rest by weight.  One row per
    source goes through windows without partitions.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    totals = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # Taken by limit / weight, sources reach their limit until one doesn't; then no later one does.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before("limit")) / (F.sum("weight").over(every) - before("weight"))
    totals = totals.withColumn("full", F.col("limit") <= level * F.col("weight"))
    taken = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    rest = F.try_divide((F.sum("source_size").over(every) - taken) * F.col("weight"), sharing)
    return totals.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(rest).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, passes: int = 4) -> DataFrame:
    """How each source reaches its target: one row per source.

    ``sizes`` has ``source``, ``size`` and ``draw``.  Every document is taken
    ``copies`` times, and once more for each of the ``cuts`` it passes, up to
    ``most`` times in all.  A cut is a largest size and a highest draw.  The
    first one allows any size and stops before the document that would exceed
    the target; each further one fills the gap with documents small enough for it.
    """
    plan = source_targets(sizes, weights, most)
    copies = F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0)).cast("int")
    plan = plan.withColumn("copies", copies).withColumn("gap", F.col("target") - F.col("copies") * F.col("source_size"))
    cuts = F.array().cast("array<struct<size:double,draw:bigint>>")
    plan = cut_lineage(plan.withColumn("cuts", cuts), "mixing")
    for number in range(passes):
        plan = cut_lineage(_next_cut(sizes, plan, most, any_size=number == 0), "mixing")
    return plan.drop("gap")


def _times(most: int) -> Column:
    passed = F.filter("cuts", lambda c: (F.col("size") <= c["size"]) & (F.col("draw") <= c["draw"]))
    return F.least(F.col("copies") + F.size(passed), F.lit(most))


def _filled(free: DataFrame, bits: int) -> DataFrame:
    """How far whole ranges of draws, of ``bits`` bits each, go within the gap of each source.

    ``free`` has ``base``, the size that earlier ranges take.  Returns ``of``
    (the source), ``last`` (highest draw taken), ``filled`` (size taken) and
    ``edge`` (the range that would exceed the gap).
    """
    ranges = free.groupBy("source", F.shiftright("draw", 64 - bits).alias("range")).agg(
        F.sum("size").alias("size"), F.max("draw").alias("last"), F.first("gap").alias("gap"), F.first("base").alias("base")
    )
    running = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("sum", F.col("base") + F.sum("size").over(running))
    whole = F.col("sum") <= F.col("gap")
    return ranges.groupBy(F.col("source").alias("of")).agg(
        F.max(F.when(whole, F.col("last"))).alias("last"),
        F.coalesce(F.max(F.when(whole, F.col("sum"))), F.first("base")).alias("filled"),
        F.min(F.when(~whole, F.col("range"))).alias("edge"),
    )


def _next_cut(sizes: DataFrame, plan: DataFrame, most: int, any_size: bool) -> DataFrame:
    same_source = F.col("source").eqNullSafe(F.col("of"))
    targets = plan.where("gap >= 1").select(F.col("source").alias("of"), "gap", "copies", "cuts")
    free = join_counted(sizes, targets, same_source)
    if not any_size:
        free = free.where((F.col("size") > 0) & (F.col("size") <= F.col("gap")))
    free = free.where(_times(most) < most).select("source", "size", "draw", "gap", F.lit(0).cast("long").alias("base"))
    coarse = cut_lineage(_filled(free, _BITS), "mixing")
    edges = coarse.where("edge is not null").select("of", "edge", "filled")
    at_edge = join_counted(free.drop("base"), edges, same_source & (F.shiftright("draw", 64 - _BITS) == F.col("edge")))
    fine = _filled(at_edge.withColumnRenamed("filled", "base").drop("of", "edge"), 2 * _BITS)
    fine = fine.select(F.col("of").alias("at"), F.col("last").alias("fine_last"), F.col("filled").alias("fine_filled"))
    found = coarse.join(fine, F.col("of").eqNullSafe(F.col("at")), "left").select(
        "of", F.coalesce("fine_last", "last").alias("last"), F.coalesce("fine_filled", "filled").alias("filled")
    )
    joined = plan.join(found, same_source, "left")
    largest = F.lit(float("inf")) if any_size else F.col("gap").cast("double")
    cut = F.struct(largest.alias("size"), F.col("last").alias("draw"))
    added = F.when(F.col("last").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(cut)))
    left = F.col("gap") - F.coalesce("filled", F.lit(0))
    return joined.select("source", "source_size", "target", "copies", left.alias("gap"), added.alias("cuts"))


def take(sizes: DataFrame, plan: DataFrame, most: int = 3) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times`` (how often the mix takes the document) to ``sizes``.

    The plan has one row per source and is sent to the documents, unless there
    are very many sources.
    """
    joined = join_counted(sizes, plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.withColumn("times", _times(most)).drop("of", "copies", "cuts")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``times`` of every document.

    Sizes are words; null texts have none.  A document is taken whole, at most
    ``most`` times.  Repeated rows are taken or left together.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    sizes = docs.select("doc_id", "source", size_of(F.col("text")).alias("size"), draw_of(F.col("doc_id"), F.col("text")).alias("draw"))
    sizes = cut_lineage(sizes, "mixing")
    return take(sizes, mixing_plan(sizes, weights, most), most).select("doc_id", "size", "source_size", "target", "times")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``docs`` as the mix takes them: left out, once or repeated; the columns stay."""
    measured = docs.select(
        "source", size_of(F.col("text")).alias("size"), draw_of(F.col("doc_id"), F.col("text")).alias("draw"), F.struct("*").alias("row")
    )
    plan = mixing_plan(cut_lineage(measured.drop("row"), "mixing"), weights, most)
    repeated = take(measured, plan, most).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
