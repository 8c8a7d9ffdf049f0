"""Advance ship notices: reference backfill and reconciliation.

Each payload is parsed once.  Per-message totals are computed inside the row
with higher-order array functions, so no shuffle is needed per message; only
the final per-shipment sums group rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonflow.functions.columns import is_blank, not_blank
from cartonflow.sources import xmldocs as X
from cartonflow.sources.tables import spread

QTY_T = "decimal(28,0)"
CARTON_ASN = "LPNLevelASN"
PO_ASN = "POLevelASN"
MISSING_REFERENCE = 25


# The document element must be tXML (after an optional XML declaration).
TXML_ROOT = r"^\s*(<\?xml[^>]*\?>\s*)?<tXML[\s/>]"


def parsed_messages(asn_messages: DataFrame) -> DataFrame:
    """Messages with their parsed ASN list and a well-formedness flag.

    ``asns`` lists the ``tXML/Message/ASN`` elements in document order; it is
    empty when the document element is not ``tXML`` and NULL when the
    payload is NULL, empty or not well-formed.
    """
    p = X.parse(F.col("payload"), X.ASN_DOCUMENT)
    txml = F.coalesce(F.col("payload").rlike(TXML_ROOT), F.lit(False))
    return spread(asn_messages).select(
        "message_id", "msg_type", "reference_id", "result_code", "is_msg_stored", "created_dttm",
        X.is_malformed(p).alias("malformed"),
        F.when(~X.is_malformed(p), F.when(txml, X.asn_list(p)).otherwise(X.empty(X.arr(X.ASN)))).alias("asns"),
    )


def _first_shipment_id(asns: Column) -> Column:
    return F.try_element_at(asns, F.lit(1))["ShipmentID"]


def carton_candidates(msgs: DataFrame) -> Column:
    return (F.col("msg_type") == CARTON_ASN) & (F.col("result_code") == MISSING_REFERENCE) & is_blank("reference_id")


def po_candidates(msgs: DataFrame) -> Column:
    return (
        (F.col("msg_type") == PO_ASN)
        & (F.col("result_code") == MISSING_REFERENCE)
        & (F.col("is_msg_stored") == 1)
        & is_blank("reference_id")
    )


def carton_asn_backfill(parsed: DataFrame, message: int | None = None) -> DataFrame:
    """New reference of carton-level messages missing one; 'ERROR' when unreadable."""
    c = parsed.filter(carton_candidates(parsed))
    if message is not None:
        c = c.filter(F.col("message_id") == message)
    sid = _first_shipment_id(F.col("asns"))
    return c.select(
        "message_id",
        F.when(F.col("malformed") | is_blank(sid), F.lit("ERROR")).otherwise(sid).alias("new_reference"),
    )


def po_asn_backfill(parsed: DataFrame, message: int | None = None) -> DataFrame:
    """New reference of stored purchase-order messages missing one; NULL when unreadable."""
    c = parsed.filter(po_candidates(parsed))
    if message is not None:
        c = c.filter(F.col("message_id") == message)
    sid = _first_shipment_id(F.col("asns"))
    return c.select(
        "message_id",
        F.when(F.col("malformed") | is_blank(sid), F.lit(None).cast("string")).otherwise(sid).alias("new_reference"),
    )


def backfilled(parsed: DataFrame) -> DataFrame:
    """Messages with both backfills applied to ``reference_id``."""
    sid = _first_shipment_id(F.col("asns"))
    bad = F.col("malformed") | is_blank(sid)
    ref = (
        F.when(carton_candidates(parsed), F.when(bad, F.lit("ERROR")).otherwise(sid))
        .when(po_candidates(parsed), F.when(bad, F.lit(None).cast("string")).otherwise(sid))
        .otherwise(F.col("reference_id"))
    )
    return parsed.withColumn("reference_id", ref)


def _rounded(v: Column) -> Column:
    return F.round(v.try_cast("decimal(38,6)"), 0).cast(QTY_T)


def _sum_or_null(values: Column) -> Column:
    """Sum of the non-NULL values, NULL when there are none."""
    kept = F.filter(values, lambda x: x.isNotNull())
    return F.when(
        F.size(kept) > 0,
        F.aggregate(kept, F.lit(0).cast(QTY_T), lambda acc, x: (acc + x).cast(QTY_T)),
    )


def _carton_rows(asns: Column) -> Column:
    """LPN x LPNDetail rows of all ASNs: (sid, lpn, q)."""
    return F.flatten(
        F.transform(
            F.coalesce(asns, X.empty(X.arr(X.ASN))),
            lambda a: F.flatten(
                F.transform(
                    F.coalesce(a["LPN"], X.empty(X.ASN["LPN"].dataType)),
                    lambda lp: F.transform(
                        F.coalesce(lp["LPNDetail"], X.empty(X.ASN["LPN"].dataType.elementType["LPNDetail"].dataType)),
                        lambda d: F.struct(
                            a["ShipmentID"].alias("sid"),
                            lp["LPNID"].alias("lpn"),
                            d["LPNDetailQuantity"]["ShippedAsnQuantity"].alias("q"),
                        ),
                    ),
                )
            ),
        )
    )


def _po_values(asns: Column) -> Column:
    """Rounded ShippedQty of every ASNDetail of all ASNs."""
    return F.flatten(
        F.transform(
            F.coalesce(asns, X.empty(X.arr(X.ASN))),
            lambda a: F.transform(
                F.coalesce(a["ASNDetail"], X.empty(X.ASN["ASNDetail"].dataType)),
                lambda d: _rounded(d["Quantity"]["ShippedQty"]),
            ),
        )
    )


def message_totals(msgs: DataFrame) -> DataFrame:
    """One row per message: its reference and its totals, in one pass over the parsed payloads.

    Carton-level: rows are LPN x LPNDetail pairs over all ASNs; ``n`` counts
    distinct LPNIDs and ``q`` sums rounded quantities.  The message is
    rejected when it is unreadable, yields no rows, or names more than one
    shipment among those rows.  Purchase-order: ``n_vals`` ShippedQty values,
    ``n_nonnull`` of them not NULL, ``po_sum`` their rounded sum.
    """
    m = msgs.select(
        "message_id", "msg_type", "reference_id", "created_dttm", "malformed",
        F.when(F.col("msg_type") == CARTON_ASN, _carton_rows(F.col("asns"))).alias("rows"),
        F.when(F.col("msg_type") == PO_ASN, _po_values(F.col("asns"))).alias("vals"),
    )
    rows = F.coalesce(F.col("rows"), X.empty(X.arr(X.st(("sid", X.S), ("lpn", X.S), ("q", X.S)))))
    sids = F.array_distinct(F.transform(rows, lambda r: F.coalesce(r["sid"], F.lit("\u0000"))))
    lpns = F.array_distinct(F.filter(F.transform(rows, lambda r: r["lpn"]), lambda x: x.isNotNull()))
    qs = F.transform(rows, lambda r: _rounded(r["q"]))
    rejected = F.col("malformed") | (F.size(rows) == 0) | (F.size(sids) > 1)
    vals = F.coalesce(F.col("vals"), F.array().cast(f"array<{QTY_T}>"))
    is_carton = F.col("msg_type") == CARTON_ASN
    return m.select(
        "message_id",
        "msg_type",
        "reference_id",
        "created_dttm",
        is_carton.alias("is_carton"),
        (is_carton & rejected).alias("rejected"),
        F.when(is_carton & ~rejected, F.size(lpns)).otherwise(0).cast("bigint").alias("n"),
        F.when(is_carton & ~rejected, _sum_or_null(qs)).otherwise(F.lit(0).cast(QTY_T)).alias("q"),
        F.when(~is_carton, F.size(vals)).otherwise(0).alias("n_vals"),
        F.when(~is_carton, F.size(F.filter(vals, lambda x: x.isNotNull()))).otherwise(0).alias("n_nonnull"),
        F.when(~is_carton, _sum_or_null(vals)).alias("po_sum"),
    )


def asn_results(keys: DataFrame, date_cols: list[str], stats: DataFrame) -> DataFrame:
    """ASN totals per shipment for each cut-off date column of ``keys``.

    ``keys`` has one row per ``tc_shipment_id`` and one or more date columns;
    messages count for a date when created strictly after it (none when the
    date is NULL).  For each date column ``d`` the result carries
    ``d_asn_cartons``, ``d_asn_qty``, ``d_rejected`` and ``d_po_qty``.
    """
    k = keys.select("tc_shipment_id", *date_cols)
    st = stats.withColumnRenamed("reference_id", "tc_shipment_id")
    earliest = F.least(*[F.col(d) for d in date_cols]) if len(date_cols) > 1 else F.col(date_cols[0])
    j = k.join(st, "tc_shipment_id").filter(F.col("created_dttm") > earliest)
    aggs = []
    for d in date_cols:
        inn = F.col("created_dttm") > F.col(d)
        ctn = inn & F.col("is_carton")
        acc = ctn & ~F.col("rejected")
        po = inn & ~F.col("is_carton")
        aggs += [
            F.sum(F.when(acc, F.col("n"))).alias(f"{d}_n"),
            F.sum(F.when(acc, F.col("q"))).alias(f"{d}_q"),
            F.max(F.when(acc, F.col("q").isNull())).alias(f"{d}_qnull"),
            F.count(F.when(ctn & F.col("rejected"), 1)).alias(f"{d}_rej"),
            F.sum(F.when(po, F.col("n_vals"))).alias(f"{d}_pv"),
            F.sum(F.when(po, F.col("n_nonnull"))).alias(f"{d}_pnn"),
            F.sum(F.when(po, F.col("po_sum"))).alias(f"{d}_ps"),
        ]
    out = k.join(j.groupBy("tc_shipment_id").agg(*aggs), "tc_shipment_id", "left")
    cols = [F.col("tc_shipment_id")]
    for d in date_cols:
        cols += [
            F.coalesce(F.col(f"{d}_n"), F.lit(0)).cast("bigint").alias(f"{d}_asn_cartons"),
            F.when(F.coalesce(F.col(f"{d}_qnull"), F.lit(False)), F.lit(None).cast(QTY_T))
            .otherwise(F.coalesce(F.col(f"{d}_q"), F.lit(0)).cast(QTY_T))
            .alias(f"{d}_asn_qty"),
            F.coalesce(F.col(f"{d}_rej"), F.lit(0)).cast("int").alias(f"{d}_rejected"),
            F.when(F.coalesce(F.col(f"{d}_pv"), F.lit(0)) == 0, F.lit(0).cast(QTY_T))
            .when(F.col(f"{d}_pnn") == 0, F.lit(None).cast(QTY_T))
            .otherwise(F.col(f"{d}_ps").cast(QTY_T))
            .alias(f"{d}_po_qty"),
        ]
    return out.select(*cols)


class AsnFacts:
    """Per-message totals of carton-level and purchase-order messages that name a shipment."""

    def __init__(self, asn_messages: DataFrame | None = None, totals: DataFrame | None = None):
        """From messages, or from ``message_totals`` of them that were stored before."""
        self._messages, self._totals = asn_messages, totals

    @functools.cached_property
    def stats(self) -> DataFrame:
        totals = self._totals
        if totals is None:
            totals = message_totals(backfilled(parsed_messages(self._messages)))
        return totals.filter(F.col("msg_type").isin(CARTON_ASN, PO_ASN) & F.col("reference_id").isNotNull()).drop("msg_type")

    def limited_to(self, shipments: DataFrame) -> AsnFacts:
        """Facts that suffice for the given ``tc_shipment_id``; messages for others aren't parsed."""
        if self._messages is None:
            return self
        named = self._messages.filter(~is_blank("reference_id"))
        own = named.join(shipments, F.col("reference_id") == shipments["tc_shipment_id"], "left_semi")
        return AsnFacts(own.unionByName(self._messages.filter(is_blank("reference_id"))))

    def results(self, keys: DataFrame, date_cols: list[str]) -> DataFrame:
        return asn_results(keys, date_cols, self.stats)

    def rejected(self) -> DataFrame:
        return self.stats.filter("rejected").select("message_id", "reference_id")


def asn_intake(parsed: DataFrame) -> DataFrame:
    """Validity and counts of every message, with its effective reference."""
    asns = F.coalesce(F.col("asns"), X.empty(X.arr(X.ASN)))
    lpns = F.flatten(F.transform(asns, lambda a: F.coalesce(a["LPN"], X.empty(X.ASN["LPN"].dataType))))
    lpn_q = F.flatten(
        F.transform(
            lpns,
            lambda lp: F.transform(
                F.coalesce(lp["LPNDetail"], X.empty(X.ASN["LPN"].dataType.elementType["LPNDetail"].dataType)),
                lambda d: d["LPNDetailQuantity"]["ShippedAsnQuantity"],
            ),
        )
    )
    po_q = F.flatten(
        F.transform(
            asns,
            lambda a: F.transform(
                F.coalesce(a["ASNDetail"], X.empty(X.ASN["ASNDetail"].dataType)),
                lambda d: d["Quantity"]["ShippedQty"],
            ),
        )
    )
    qvals = F.filter(
        F.transform(F.concat(lpn_q, po_q), lambda v: v.try_cast("decimal(38,6)")), lambda v: v.isNotNull()
    )
    valid = ~F.col("malformed") & (F.size(asns) > 0)
    b = backfilled(parsed)
    return b.select(
        "message_id",
        "msg_type",
        valid.alias("valid"),
        F.when(valid, F.size(asns)).otherwise(0).cast("int").alias("asn_count"),
        F.when(valid, F.size(lpns)).otherwise(0).cast("int").alias("lpn_count"),
        F.when(
            valid & (F.size(qvals) > 0),
            F.aggregate(qvals, F.lit(0).cast("decimal(38,6)"), lambda a, x: (a + x).cast("decimal(38,6)")),
        )
        .cast("bigint")
        .alias("detail_qty"),
        F.when(not_blank("reference_id"), F.col("reference_id")).alias("reference"),
    )
