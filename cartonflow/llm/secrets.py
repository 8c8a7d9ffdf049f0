"""Find credentials in texts, also those that only show when their parts stand together.

Everything is built from Spark's own functions.  Texts are searched where they
are read; only the places of the matches are shuffled, to find which parts
stand near each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonflow.llm.quality import let

_ASSIGNED = r"""["']? *[:=] *["']?"""
#: Findings that count alone, in the order in which equal starts are listed: pattern, and least length of the value.
STRONG = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)" + _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
#: Parts that are too common to count alone.
WEAK = {
    "identifier": (r"(?i:\b(?:user(?:name)?|login|account|client_?id|access_?key_?id))" + _ASSIGNED + r"([A-Za-z0-9@_.-]+)", 3),
    "opaque": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])([A-Za-z0-9+/]{16,}={0,2})", 16),
    "endpoint": (r"""((?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[^\s"'<>]+)""", 8),
}
KINDS = [*STRONG, *WEAK]
#: Stands for the text itself, so that texts without findings stay in the result.
_TEXT = len(KINDS)


def matches_of(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind, as lengths in code points.

    An array of ``kind`` (its place in ``KINDS``), ``number``, ``gap`` (what
    lies between the match before and this one), ``length``, and ``value``
    (length of the part that counts).
    """
    pattern, _ = (STRONG | WEAK)[kind]
    extract = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def measured(found: Column, gaps: Column, values: Column) -> Column:
        return F.transform(
            found,
            lambda match, i: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                i.alias("number"),
                F.length(F.get(gaps, i)).alias("gap"),
                F.length(match).alias("length"),
                F.length(F.get(values, i)).alias("value"),
            ),
        )

    none = F.array().cast("array<struct<kind:int,number:int,gap:int,length:int,value:int>>")
    located = lambda found: let(F.split(text, pattern, -1), lambda gaps: let(extract(1), lambda values: measured(found, gaps, values)))
    return let(extract(0), lambda found: F.when(F.size(found) == 0, none).otherwise(located(found)))


def located_spans(matches: DataFrame) -> DataFrame:
    """``row``, ``start``, ``kind`` and ``end`` (exclusive) of the matches that are long enough."""
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    least = F.array(*[F.lit(n) for _, n in (STRONG | WEAK).values()], F.lit(0))
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
    return placed.where(F.col("value") >= F.get(least, F.col("kind"))).select(
        "row", (F.col("end") - F.col("length")).alias("start"), "kind", "end"
    )


def linked_spans(spans: DataFrame, scope: int) -> DataFrame:
    """Strong spans, and the weak ones that complete a credential.

    An identifier needs a secret nearby, an opaque value an identifier, and an
    endpoint both.  Parts are near if at most ``scope`` characters lie between
    them and they don't overlap.  Starts and ends are walked in order, once in
    each direction, so each span meets only the nearest part before and after
    it, however many a text has.
    """
    among = lambda *kinds: F.col("kind").isin([KINDS.index(k) for k in kinds])
    groups = {"identifier": among("access", "identifier"), "secret": among("assign", "hex", "opaque")}
    edge = lambda at, opens: F.struct(F.col(at).alias("at"), F.lit(opens).alias("opens"))
    edges = spans.select("*", F.inline(F.array(edge("end", 0), edge("start", 1))))
    before = Window.partitionBy("row").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("at"), F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0)
    opens = F.col("opens") == 1
    for name, belongs in groups.items():
        edges = edges.withColumn(f"{name}_before", F.max(F.when(~opens & belongs, F.col("at"))).over(before))
    for name, belongs in groups.items():
        edges = edges.withColumn(f"{name}_after", F.min(F.when(opens & belongs, F.col("at"))).over(after))
    near = {
        name: F.max(F.when(opens, F.col("at") - F.col(f"{name}_before") <= scope).otherwise(F.col(f"{name}_after") - F.col("at") <= scope))
        for name in groups
    }
    judged = edges.groupBy("row", "start", "kind", "end").agg(*[F.coalesce(c, F.lit(False)).alias(f"near_{n}") for n, c in near.items()])
    needs_identifier, needs_secret = among("opaque", "endpoint"), among("identifier", "endpoint")
    return judged.where((~needs_identifier | F.col("near_identifier")) & (~needs_secret | F.col("near_secret"))).select("row", "start", "kind", "end")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    as_text = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), as_text), ",")


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id``, an array of spans for each strong kind, and ``linked``, the weak spans that complete a credential.

    Parts belong together if at most ``scope`` characters lie between them.  A
    null or empty text has no spans.  Repeated rows are searched one by one,
    other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    itself = F.array(F.struct(F.lit(_TEXT).alias("kind"), *[F.lit(0).alias(c) for c in ("number", "gap", "length", "value")]))
    row = F.struct(F.monotonically_increasing_id().alias("number"), "doc_id").alias("row")
    found = docs.select(row, F.concat(itself, *[matches_of(text, kind) for kind in KINDS]).alias("matches"))
    matches = found.select("row", F.inline("matches"))
    spans = linked_spans(located_spans(matches.repartition("row")), scope)
    among = lambda kinds: F.col("kind").isin([KINDS.index(k) for k in kinds])
    listed_as = lambda kinds: F.collect_list(F.when(among(kinds), F.struct("start", "kind", "end")))
    found = spans.groupBy("row").agg(*[listed_as([kind]).alias(kind) for kind in STRONG], listed_as(WEAK).alias("linked"))
    return found.select("row.doc_id", *STRONG, "linked")
