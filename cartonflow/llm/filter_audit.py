"""What each quality filter removes, alone and after others, in every order.

Documents shrink to one row for each combination of failed filters.  A walk in
Gray-code order then switches one filter on or off at a time and notes how many
documents survive every set of filters; each step of an order is the difference
of two such states.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonflow.llm.quality import let, words_of

FILTERS = "ABCDE"
_TEXT_FILTERS = FILTERS[:-1]
_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: fewer than 200 words.  B: less than half of the words are distinct.
    C: over 3% of the characters are A-Z.  D: any of ``#$%&*|``.
    """
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = lambda w: (
        F.size(w) < 200,
        F.size(F.array_distinct(w)) * 100 < F.size(w) * 50,
        capitals * 100 > F.length(text) * 3,
        text.rlike("[#$%&*|]"),
    )
    return let(words_of(text), lambda w: sum((f.cast("int") * (1 << k) for k, f in enumerate(fails(w))), F.lit(0)))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``failed`` (bits of all filters): ``n``, ``good`` and ``toxic``.

    Filter E fails a document whose text equals that of a smaller ``doc_id``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("failed"), F.unhex(F.md5(text)).alias("digest"))
    marked = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    rows = rows.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    same = ["digest", "part", "failed", "good", "toxic"]
    # Rows of one id first, so that the rows of a text's smallest id can be counted without gathering its copies.
    by_id = rows.groupBy(*same, "doc_id").agg(F.count("*").alias("n"))
    copies = by_id.groupBy(*same).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("least"),
        F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("at_least"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("no_id"),
    )
    first = copies.groupBy("digest").agg(F.min("least").alias("first"), F.collect_list(F.struct(*same[1:], "n", "least", "at_least", "no_id")).alias("cells"))
    cell = first.select("first", F.explode("cells").alias("c")).select("first", "c.*")
    passing = F.col("no_id") + F.when(F.col("least") == F.col("first"), F.col("at_least")).otherwise(0)
    sides = F.array(
        F.struct(F.col("failed").alias("failed"), passing.alias("n")),
        F.struct((F.col("failed") + (1 << len(_TEXT_FILTERS))).alias("failed"), (F.col("n") - passing).alias("n")),
    )
    split = cell.select("part", "good", "toxic", F.explode(sides).alias("s")).select("part", "good", "toxic", "s.*")
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Column sums of ``counts`` over the cells that pass, for every set of filters.

    ``failed`` holds the bits of the filters that each cell fails.  Sets are
    visited so that neighbours differ in one filter; each cell's counter tells
    how many of the filters now on it fails.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failing, alive, on = np.zeros(len(failed), np.int64), counts.sum(0), 0
    states[0] = alive
    for step in range(1, 1 << filters):
        toggled = step & -step
        hit = failed & toggled != 0
        if on & toggled:
            failing[hit] -= 1
            alive = alive + counts[hit & (failing == 0)].sum(0)
        else:
            alive = alive - counts[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        on ^= toggled
        states[on] = alive
    return states


def audit_steps(failed: np.ndarray, counts: np.ndarray, names: str = FILTERS) -> list[tuple]:
    """Order, step and figures for every step of every order; ``counts`` holds all, good and toxic documents."""
    size = len(names)
    states = survivors(failed, counts, size)
    fails = [int(counts[failed & (1 << f) != 0, 0].sum()) for f in range(size)]
    alone = [int(counts[failed == 1 << f, 0].sum()) for f in range(size)]
    shapley = [0] * size
    for f in range(size):
        for before in range(1 << size):
            if not before & (1 << f):
                earlier = before.bit_count()
                orders = factorial(earlier) * factorial(size - 1 - earlier)
                shapley[f] += orders * int(states[before, 0] - states[before | 1 << f, 0])
    out = []
    for order in permutations(range(size)):
        on = 0
        for step, f in enumerate(order, 1):
            removed, good, toxic = (int(x) for x in states[on] - states[on | 1 << f])
            on |= 1 << f
            out.append(("".join(names[k] for k in order), step, int(states[on, 0]), removed, fails[f] - removed, alone[f], good, toxic, shapley[f]))
    return out


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for every ``part`` (language), order of the five filters and step.

    ``kept`` and ``removed`` count documents after and at the step,
    ``redundant`` those that fail its filter but were removed before, and
    ``unique_fails`` those that fail no other filter.  ``good_lost`` and
    ``toxic_lost`` count removed documents with that label.  ``shapley`` is the
    filter's ``removed``, summed over all orders.

    A null text is empty, and a null language is the part ``''``.  A document
    without ``doc_id`` has no labels, is no one's earlier copy and never fails
    as a copy.  Repeated rows count each; repeated labels count once, if any of
    them is 1.  An empty table gives an empty result.  Other columns are ignored.
    """

    def steps(table: pa.Table) -> pa.Table:
        counts = np.stack([table[c].to_numpy() for c in ("n", "good", "toxic")], 1)
        found = audit_steps(table["failed"].to_numpy().astype(np.int64), counts)
        columns = [pa.array(x) for x in zip(*found)]
        columns[1] = columns[1].cast(pa.int32())
        names = [c.split()[0] for c in _RESULT.split(", ")]
        return pa.table([pa.array([table["part"][0].as_py()] * len(found)), *columns], names)

    return failure_cells(docs, labels).groupBy("part").applyInArrow(steps, _RESULT)
