"""Shipment-history maintenance.

The history table holds one row per trailer.  A maintenance cycle runs eight
steps in a fixed order, each seeing the table left by the one before:
insert new, cancel, refresh open, close, refresh closed, invoice, re-verify and
final refresh.  A shipment can go 60 -> 80 -> 81 -> 83 -> 85 in one cycle.

Rather than eight joins, every per-shipment fact is joined once onto the
history rows, the row is carried as one struct column ``r``, and each step
is a projection that replaces ``r`` where the step applies.  The only
shuffles are those that build the facts.

Which shipments a step can change shows in the history rows and the shipment
headers alone.  They are found first, and cartons, lines, log and ASNs are
limited to them, so shipments verified long ago cost nothing.
"""

from __future__ import annotations

import datetime as _dt
import functools
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.functions.columns import ts
from cartonflow.functions.semijoin import sized
from cartonflow.operators import shipments as sh
from cartonflow.operators.asn import QTY_T, AsnFacts
from cartonflow.session import cut_lineage

H = sh.HISTORY_COLUMNS
HEADER_PAIRS = ("bol", "trailer_number", "carrier", "ship_via", "destination")


class HistoryFacts:
    """Every per-shipment input of the history steps, built once.

    Each fact is aggregated to one row per ``tc_shipment_id`` and joined to
    the history rows exactly once; the fresh snapshot row is an expression
    over those joined columns, not a second join.
    """

    def __init__(
        self,
        shipments: DataFrame,
        cartons: DataFrame,
        carton_lines: DataFrame,
        item_bom: DataFrame,
        activity_log: DataFrame,
        wms_codes: DataFrame,
        asn_messages: DataFrame | AsnFacts | None = None,
        as_of: _dt.datetime = config.DEFAULT_AS_OF,
        whse: str = config.DEFAULT_WHSE,
    ):
        """``asn_messages`` may be given as facts already derived from them."""
        self.as_of, self.whse = as_of, whse
        self.shipments = shipments
        self.inputs = (cartons, carton_lines, item_bom, activity_log)
        self.wms_codes = wms_codes
        self.asn = AsnFacts(asn_messages) if isinstance(asn_messages, DataFrame) else asn_messages

    @functools.cached_property
    def facts(self) -> DataFrame:
        return sh.shipment_fact_table(*self.inputs[:3])

    @functools.cached_property
    def close_agg(self) -> DataFrame:
        return sh.close_time_aggregates(self.shipments, self.inputs[3], self.whse)

    @functools.cached_property
    def first_shipped(self) -> DataFrame:
        return sh.first_shipped(self.inputs[0])

    def limited_to(self, keys: DataFrame) -> HistoryFacts:
        """The facts of the given shipments only, from inputs cut down to them; see ``sized`` for ``keys``."""
        cartons, lines, bom, log = self.inputs
        cartons = cartons.join(keys, "tc_shipment_id", "left_semi")
        loaded = sized(cut_lineage(sh.loaded_cartons(cartons).select("lpn_id"), "loaded"))
        return HistoryFacts(
            self.shipments.join(keys, "tc_shipment_id", "left_semi"),
            cartons,
            lines.join(loaded, "lpn_id", "left_semi"),
            bom,
            log.join(keys, F.col("ref_field_1") == keys["tc_shipment_id"], "left_semi"),
            self.wms_codes,
            self.asn and self.asn.limited_to(keys),
            self.as_of,
            self.whse,
        )

    def shipment_side(self) -> DataFrame:
        """One row per shipment: header, route and partner, status and invoiced count."""
        return sh.with_route_partner(self.shipments, self.wms_codes).select(
            "tc_shipment_id",
            F.col("shipment_status").alias("s_status"),
            F.col("invoiced_lpn_count").alias("s_invoiced"),
            F.struct(
                "shipment_id", "shipment_status", "bill_of_lading_number", "trailer_number",
                sh.shipment_carrier().alias("carrier"), "assigned_ship_via", "d_facility_id",
                "business_partner_id", "route_alias_id",
            ).alias("hdr"),
            F.lit(True).alias("s_exists"),
        )

    def state(self, history: DataFrame, extra_dates: dict[str, Column] | None = None) -> DataFrame:
        """History rows (and shipments without one) with all facts attached.

        ASN totals are attached for two cut-off dates: ``h`` the row's stored
        invoice date and ``f`` the first ship time, plus any ``extra_dates``.
        """
        hist = history.select("tc_shipment_id", F.struct(*H).alias("r"), F.lit(True).alias("has_hist"))
        facts = self.facts.select(
            "tc_shipment_id",
            F.struct(
                F.coalesce("cartons", F.lit(0)).cast("bigint").alias("cartons"),
                "weight", "quantity", "nominal_qty",
            ).alias("st"),
        )
        w = (
            hist.join(self.shipment_side(), "tc_shipment_id", "full")
            .join(facts, "tc_shipment_id", "left")
            .join(self.close_agg.withColumnsRenamed({"close_date_first": "st_close_first", "close_date_last": "st_close_last"}),
                  "tc_shipment_id", "left")
            .join(self.first_shipped, "tc_shipment_id", "left")
        )
        if self.asn is not None:
            keys = history.select("tc_shipment_id", F.col("invoice_date").alias("h")).join(
                self.first_shipped.select("tc_shipment_id", F.col("first_shipped").alias("f")), "tc_shipment_id", "full"
            )
            # A shipment with neither date still has totals: zero.
            keys = keys.join(self.shipments.select("tc_shipment_id").distinct(), "tc_shipment_id", "full")
            dates = ["h", "f"]
            for name, expr in (extra_dates or {}).items():
                keys = keys.withColumn(name, expr)
                dates.append(name)
            w = w.join(self.asn.results(keys, dates), "tc_shipment_id", "left")
        return w.select(
            "*",
            F.coalesce("has_hist", F.lit(False)).alias("_has_hist"),
            F.coalesce("s_exists", F.lit(False)).alias("_s_exists"),
            _snapshot(self.as_of).alias("snap"),
        ).drop("has_hist", "s_exists").withColumnsRenamed({"_has_hist": "has_hist", "_s_exists": "s_exists"})


def _snapshot(as_of: _dt.datetime) -> Column:
    """The fresh history row of a shipment, from the joined shipment columns."""
    hdr, st = F.col("hdr"), F.col("st")
    closed = hdr["shipment_status"] == config.SHIPMENT_CLOSED
    fields = {
        "tc_shipment_id": F.col("tc_shipment_id"),
        "shipment_id": hdr["shipment_id"],
        "shipment_status": hdr["shipment_status"],
        "bol": hdr["bill_of_lading_number"],
        "trailer_number": hdr["trailer_number"],
        "carrier": hdr["carrier"],
        "ship_via": hdr["assigned_ship_via"],
        "destination": hdr["d_facility_id"],
        "invoice_verified": F.lit("N"),
        "last_updated_dttm": ts(as_of),
        "business_partner_id": hdr["business_partner_id"],
        "route_alias_id": hdr["route_alias_id"],
        "cartons": F.coalesce(st["cartons"], F.lit(0)).cast("bigint"),
        "weight": st["weight"].cast(sh.WEIGHT_T),
        "quantity": st["quantity"].cast(sh.QUANTITY_T),
        "nominal_qty": st["nominal_qty"].cast(sh.NOMINAL_T),
        "close_date_first": F.when(closed, F.col("st_close_first")),
        "close_date_last": F.when(closed, F.col("st_close_last")),
        "invoice_date": F.lit(None).cast("timestamp_ntz"),
    }
    return F.when(F.col("hdr").isNotNull(), F.struct(*[fields[c].alias(c) for c in H]))


# ---------------------------------------------------------------- row updates

def _r(c: str) -> Column:
    return F.col("r")[c]


def stats_refresh(r: Column) -> Column:
    """Recompute totals and last close; keep an existing first close."""
    st = F.col("st")
    return (
        r.withField("cartons", F.coalesce(st["cartons"], F.lit(0)).cast("bigint"))
        .withField("weight", st["weight"].cast(sh.WEIGHT_T))
        .withField("quantity", st["quantity"].cast(sh.QUANTITY_T))
        .withField("nominal_qty", st["nominal_qty"].cast(sh.NOMINAL_T))
        .withField("close_date_last", F.col("st_close_last"))
        .withField("close_date_first", F.coalesce(r["close_date_first"], F.col("st_close_first")))
    )


def header_changed(r: Column, any_change: bool) -> Column:
    snap = F.col("snap")
    if any_change:
        return F.greatest(*[~r[c].eqNullSafe(snap[c]) for c in HEADER_PAIRS])
    # Every pair must differ; a comparison with NULL is not a difference.
    return F.coalesce(F.least(*[r[c] != snap[c] for c in HEADER_PAIRS]), F.lit(False))


def header_refresh_row(r: Column, any_change: bool) -> Column:
    snap = F.col("snap")
    ch = header_changed(r, any_change) & F.col("s_exists")
    out = r
    for c in HEADER_PAIRS:
        out = out.withField(c, F.when(ch, snap[c]).otherwise(r[c]))
    return out


def _key_filter(shipment: str | None) -> Column:
    return F.lit(True) if shipment is None else (F.col("tc_shipment_id") == shipment)


def _invoiced(yes: bool) -> Column:
    n = F.col("s_invoiced")
    return (n > 0) if yes else (n.isNull() | (n == 0))


def _stale(as_of, col: Column) -> Column:
    return col < (ts(as_of) - F.expr(f"INTERVAL {config.HISTORY_STALE_HOURS} HOURS"))


# ---------------------------------------------------------------- step conditions on the stored row

def cond_insert_new(shipment=None) -> Column:
    return ~F.col("has_hist") & F.col("s_exists") & _key_filter(shipment)


def cond_cancel(shipment=None) -> Column:
    return (
        F.col("has_hist") & (_r("shipment_status") < 85)
        & (F.col("s_status") == config.SHIPMENT_CANCELLED) & _key_filter(shipment)
    )


def cond_refresh_open(as_of, shipment=None) -> Column:
    return (
        F.col("has_hist") & (_r("shipment_status") == 60) & (F.col("s_status") == 60)
        & _stale(as_of, _r("last_updated_dttm")) & _key_filter(shipment)
    )


def cond_close(shipment=None) -> Column:
    return F.col("has_hist") & (_r("shipment_status") == 60) & (F.col("s_status") == 80) & _key_filter(shipment)


def cond_refresh_closed(as_of, shipment=None) -> Column:
    return (
        F.col("has_hist") & (_r("shipment_status") == 80) & (F.col("s_status") == 80)
        & _stale(as_of, _r("last_updated_dttm")) & _invoiced(False) & _key_filter(shipment)
    )


def cond_invoice(shipment=None) -> Column:
    return (
        F.col("has_hist") & (_r("shipment_status") == 80) & (F.col("s_status") == 80)
        & _invoiced(True) & _key_filter(shipment)
    )


def cond_reverify(shipment=None) -> Column:
    return (
        F.col("has_hist") & (F.col("s_status") == 80)
        & _r("shipment_status").between(81, 84) & _key_filter(shipment)
    )


def _final_window(as_of, status: Column, last_updated: Column, invoice_date: Column) -> Column:
    if as_of.hour != 1:
        return F.lit(False)
    return (
        (status == 85)
        & (last_updated < ts(as_of) - F.expr("INTERVAL 1 DAY"))
        & (invoice_date >= ts(as_of) - F.expr("INTERVAL 3 DAYS"))
    )


def cond_final_refresh(as_of, shipment=None) -> Column:
    return F.col("has_hist") & _key_filter(shipment) & _final_window(
        as_of, _r("shipment_status"), _r("last_updated_dttm"), _r("invoice_date")
    )


def cond_any(as_of, shipment=None) -> Column:
    """Stored rows that some step of a cycle changes; all others pass through it as they are."""
    steps = (cond_insert_new, cond_cancel, cond_close, cond_invoice, cond_reverify)
    dated = (cond_refresh_open, cond_refresh_closed, cond_final_refresh)
    hit = [F.coalesce(c, F.lit(False)) for c in (*(f(shipment) for f in steps), *(f(as_of, shipment) for f in dated))]
    return functools.reduce(or_, hit)


def affected_shipments(history: DataFrame, shipments: DataFrame, cond: Column) -> DataFrame:
    """``tc_shipment_id`` of the shipments that meet a step's condition, ready to be joined."""
    rows = history.select("tc_shipment_id", F.struct(*H).alias("r"), F.lit(True).alias("has_hist"))
    heads = shipments.select(
        "tc_shipment_id", F.col("shipment_status").alias("s_status"), F.col("invoiced_lpn_count").alias("s_invoiced"), F.lit(True).alias("s_exists")
    )
    both = rows.join(heads, "tc_shipment_id", "full").fillna(False, ["has_hist", "s_exists"])
    return sized(cut_lineage(both.filter(cond).select("tc_shipment_id").distinct(), "affected"))


def _affected_state(history: DataFrame, hf: HistoryFacts, cond: Column, extra_dates: dict[str, Column] | None = None) -> DataFrame:
    """The rows that meet ``cond``, with all facts attached."""
    keys = affected_shipments(history, hf.shipments, cond)
    return hf.limited_to(keys).state(history.join(keys, "tc_shipment_id", "left_semi"), extra_dates).filter(cond)


# ---------------------------------------------------------------- ASN checks

def _check_outcome(start: Column, ck_ok: Column, po_qty: Column, nominal: Column, strict: bool) -> tuple[Column, Column, Column, Column]:
    """Status after the ASN checks that a row at ``start`` receives.

    Rows at 81 or 82 get the carton check, then the PO check (in strict mode
    only when the carton check passed).  Rows at 83 or 84 get the PO check.
    Messages are read only for rows at 83 or 84 by then; a row that failed the
    carton check has a PO quantity of 0.  Returns the new status, whether the
    carton check ran, whether the PO check ran and the PO quantity it used.
    """
    ck_ran = start.isin(81, 82)
    after_ck = F.when(ck_ran, F.when(ck_ok, F.lit(83)).otherwise(F.lit(82))).otherwise(start)
    po_ran = start.isin(81, 82, 83, 84) if not strict else after_ck.isin(83, 84)
    used = F.when(after_ck.isin(83, 84), po_qty).otherwise(F.lit(0).cast(QTY_T))
    po_ok = F.coalesce(used == nominal, F.lit(False))
    final = F.when(po_ran, F.when(po_ok, F.lit(85)).otherwise(F.lit(84))).otherwise(after_ck)
    return final, ck_ran, po_ran, used


_FLAG = {81: "K", 82: "K", 83: "L", 84: "O", 85: "Y"}


def _flag_of(status: Column, keep: Column) -> Column:
    out = keep
    for code, flag in _FLAG.items():
        out = F.when(status == code, F.lit(flag)).otherwise(out)
    return out


def _checks(prefix: str, cartons: Column, nominal: Column) -> tuple[Column, Column]:
    ck_ok = F.coalesce(
        (F.col(f"{prefix}_asn_cartons") == cartons) & (F.col(f"{prefix}_asn_qty") == nominal), F.lit(False)
    )
    po_ok = F.coalesce(F.col(f"{prefix}_po_qty") == nominal, F.lit(False))
    return ck_ok, po_ok


def _checked(w: DataFrame, start: Column, strict: bool, prefix: str) -> DataFrame:
    """Apply the ASN checks to every row of ``w`` (its ``r`` starting at ``start``)."""
    ck_ok, _ = _checks(prefix, _r("cartons"), _r("nominal_qty"))
    final, ck_ran, _, _ = _check_outcome(start, ck_ok, F.col(f"{prefix}_po_qty"), _r("nominal_qty"), strict)
    r = F.col("r")
    return w.select(
        "*",
        final.alias("_st"),
        F.when(ck_ran, ck_ok).alias("carton_check_passed"),
    ).withColumn(
        "r",
        r.withField("shipment_status", F.col("_st")).withField(
            "invoice_verified", _flag_of(F.col("_st"), r["invoice_verified"])
        ),
    )


def _marked(r: Column, invoice_date: Column) -> Column:
    """Status 81 / 'K' with the invoice date, then refreshed statistics."""
    return stats_refresh(
        r.withField("shipment_status", F.lit(81))
        .withField("invoice_verified", F.lit("K"))
        .withField("invoice_date", invoice_date)
    )


def output(w: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return w.select(*[F.col("r")[c].alias(c) for c in H], *extra)


# ---------------------------------------------------------------- the cycle

def _pick(ev_invoice: Column, suffix: str) -> Column:
    """ASN total for the row's cut-off: first ship time when invoiced now, else stored date."""
    return F.when(ev_invoice, F.col(f"f_{suffix}")).otherwise(F.col(f"h_{suffix}"))


def history_cycle_state(
    history: DataFrame,
    hf: HistoryFacts,
    strict: bool = False,
    shipment: str | None = None,
) -> DataFrame:
    """Run the eight steps; keep step flags and check values on each row.

    Only the status, last-update time and invoice date decide which later
    steps apply, so those three run through the steps as plain columns.  The
    row content is then chosen once: the fresh snapshot for rebuilt rows,
    else the stored row, with the final refresh laid on top.  A shipment is
    checked against its ASNs with one cut-off date per cycle: the newly set
    invoice date when it is invoiced now, else the one it already has.  Rows
    that no step changes carry nothing but themselves.
    """
    as_of = hf.as_of
    now = ts(as_of)
    cutoff = now - F.expr(f"INTERVAL {config.HISTORY_STALE_HOURS} HOURS")
    key = _key_filter(shipment)
    s = F.col("s_status")
    snap_status = F.col("snap")["shipment_status"]
    keys = affected_shipments(history, hf.shipments, cond_any(as_of, shipment))
    unchanged = history.join(keys, "tc_shipment_id", "left_anti").select("tc_shipment_id", F.struct(*H).alias("r"))
    # One row per affected shipment; written once so that the steps below plan and compile apart from the facts.
    w = cut_lineage(hf.limited_to(keys).state(history.join(keys, "tc_shipment_id", "left_semi")), "facts")

    ev_insert = ~F.col("has_hist") & F.col("s_exists") & key
    w = w.select("*", ev_insert.alias("ev_insert"))
    live = (F.col("has_hist") | F.col("ev_insert")) & key
    st1 = F.when(F.col("ev_insert"), snap_status).otherwise(_r("shipment_status"))
    lu1 = F.when(F.col("ev_insert"), now).otherwise(_r("last_updated_dttm"))
    w = w.select("*", live.alias("live"), st1.alias("st1"), lu1.alias("lu1"))
    live = F.col("live")
    ev_cancel = live & (F.col("st1") < 85) & (s == config.SHIPMENT_CANCELLED)
    w = w.select("*", ev_cancel.alias("ev_cancel"))
    st2 = F.when(F.col("ev_cancel"), snap_status).otherwise(F.col("st1"))
    lu2 = F.when(F.col("ev_cancel"), now).otherwise(F.col("lu1"))
    w = w.select("*", st2.alias("st2"), lu2.alias("lu2"))
    ev_open = live & (F.col("st2") == 60) & (s == 60) & (F.col("lu2") < cutoff)
    ev_close = live & (F.col("st2") == 60) & (s == 80)
    w = w.select("*", ev_open.alias("ev_refresh_open"), ev_close.alias("ev_close"))
    st4 = F.when(F.col("ev_close"), snap_status).otherwise(F.col("st2"))
    lu4 = F.when(F.col("ev_close") | F.col("ev_refresh_open"), now).otherwise(F.col("lu2"))
    w = w.select("*", st4.alias("st4"), lu4.alias("lu4"))
    ev_closed = live & (F.col("st4") == 80) & (s == 80) & (F.col("lu4") < cutoff) & _invoiced(False)
    ev_invoice = live & (F.col("st4") == 80) & (s == 80) & _invoiced(True)
    w = w.select("*", ev_closed.alias("ev_refresh_closed"), ev_invoice.alias("ev_invoice"))
    rebuilt = (
        F.col("ev_insert") | F.col("ev_cancel") | F.col("ev_refresh_open") | F.col("ev_close") | F.col("ev_refresh_closed")
    )
    w = w.select(
        "*",
        rebuilt.alias("rebuilt"),
        F.when(rebuilt | F.col("ev_invoice"), F.col("snap")).otherwise(F.col("r")).alias("base"),
    )
    b = F.col("base")
    ev_inv = F.col("ev_invoice")
    asn_cartons, asn_qty, po_qty = _pick(ev_inv, "asn_cartons"), _pick(ev_inv, "asn_qty"), _pick(ev_inv, "po_qty")
    ck_ok = F.coalesce((asn_cartons == b["cartons"]) & (asn_qty == b["nominal_qty"]), F.lit(False))
    st6_inv, ck6, po6, used6 = _check_outcome(F.lit(81), ck_ok, po_qty, b["nominal_qty"], strict)
    st6 = F.when(ev_inv, st6_inv).otherwise(b["shipment_status"])
    w = w.select(
        "*",
        st6.alias("st6"),
        ck_ok.alias("_ck_ok"), used6.alias("_used6"),
        asn_cartons.alias("_asn_cartons"), asn_qty.alias("_asn_qty"), po_qty.alias("_po_qty"),
        F.when(ev_inv, F.col("first_shipped")).otherwise(b["invoice_date"]).alias("inv7"),
    )
    ev_rv = live & (s == 80) & F.col("st6").between(81, 84)
    w = w.select("*", ev_rv.alias("ev_reverify"))
    ev_rv = F.col("ev_reverify")
    st7_rv, ck7, po7, used7 = _check_outcome(F.col("st6"), F.col("_ck_ok"), F.col("_po_qty"), b["nominal_qty"], strict)
    st6_inv_ck = ev_inv & ck6
    ck_ran = st6_inv_ck | (ev_rv & ck7)
    w = w.select(
        "*",
        F.when(ev_rv, st7_rv).otherwise(F.col("st6")).alias("st7"),
        F.when(ck_ran, F.col("_ck_ok")).alias("carton_check_passed"),
        F.when(ck_ran, F.col("_asn_cartons")).alias("ck_asn_cartons"),
        F.when(ck_ran, F.col("_asn_qty")).alias("ck_asn_qty"),
        F.when(ev_rv & po7, used7).when(ev_inv & po6, F.col("_used6")).alias("ck_po_qty"),
    )
    ev_final = live & _final_window(as_of, F.col("st7"), b["last_updated_dttm"], F.col("inv7"))
    w = w.select("*", ev_final.alias("ev_final"))
    fin = F.col("ev_final")
    hdr = fin & header_changed(b, False) & F.col("s_exists")
    st = F.col("st")
    fields = {c: b[c] for c in H}
    fields["shipment_status"] = F.col("st7")
    fields["invoice_verified"] = F.when(ev_inv | ev_rv, _flag_of(F.col("st7"), b["invoice_verified"])).otherwise(
        b["invoice_verified"]
    )
    fields["invoice_date"] = F.col("inv7")
    for c in HEADER_PAIRS:
        fields[c] = F.when(hdr, F.col("snap")[c]).otherwise(b[c])
    fields["cartons"] = F.when(fin, F.coalesce(st["cartons"], F.lit(0)).cast("bigint")).otherwise(b["cartons"])
    fields["weight"] = F.when(fin, st["weight"].cast(sh.WEIGHT_T)).otherwise(b["weight"])
    fields["quantity"] = F.when(fin, st["quantity"].cast(sh.QUANTITY_T)).otherwise(b["quantity"])
    fields["nominal_qty"] = F.when(fin, st["nominal_qty"].cast(sh.NOMINAL_T)).otherwise(b["nominal_qty"])
    fields["close_date_last"] = F.when(fin, F.col("st_close_last")).otherwise(b["close_date_last"])
    fields["close_date_first"] = F.when(fin, F.coalesce(b["close_date_first"], F.col("st_close_first"))).otherwise(
        b["close_date_first"]
    )
    w = w.withColumn("r", F.struct(*[fields[c].alias(c) for c in H]))
    return w.filter(F.col("has_hist") | F.col("ev_insert")).unionByName(unchanged, allowMissingColumns=True)


def history_cycle(history: DataFrame, hf: HistoryFacts, strict: bool = False, shipment: str | None = None) -> DataFrame:
    return output(history_cycle_state(history, hf, strict, shipment))


def history_export_events(state: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Outbox events: one per close and per invoice transition of a cycle."""
    ev = F.filter(
        F.array(
            F.when(F.col("ev_close"), F.struct(F.lit("close").alias("event"), F.lit(1).alias("event_order"))),
            F.when(F.col("ev_invoice"), F.struct(F.lit("invoice").alias("event"), F.lit(2).alias("event_order"))),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        state.filter(F.col("ev_close") | F.col("ev_invoice"))
        .select("tc_shipment_id", F.explode(ev).alias("e"))
        .select("tc_shipment_id", "e.event", F.col("e.event_order").cast("int").alias("event_order"), ts(as_of).alias("as_of"))
    )


def asn_discrepancy_report(state: DataFrame) -> DataFrame:
    """History rows left at 82 or 84, with both sides of the failed check.

    The cycle's rows are materialised once before the filter: pushed into
    the step projections, the status test would inline the whole step chain
    into one generated method.
    """
    narrow = cut_lineage(state.select("tc_shipment_id", "r", "ck_asn_cartons", "ck_asn_qty", "ck_po_qty"), "history")
    return narrow.filter(_r("shipment_status").isin(82, 84)).select(
        "tc_shipment_id",
        _r("shipment_status").alias("status"),
        _r("cartons").alias("cartons"),
        F.col("ck_asn_cartons").alias("asn_cartons"),
        _r("nominal_qty").alias("nominal_qty"),
        F.col("ck_asn_qty").alias("asn_qty"),
        F.col("ck_po_qty").alias("po_qty"),
    )


# ---------------------------------------------------------------- single steps

def _single_rebuild(history: DataFrame, hf: HistoryFacts, cond: Column) -> DataFrame:
    return output(_affected_state(history, hf, cond).withColumn("r", F.col("snap")))


def history_insert_new(history, hf, shipment=None):
    return _single_rebuild(history, hf, cond_insert_new(shipment))


def history_cancel(history, hf, shipment=None):
    return _single_rebuild(history, hf, cond_cancel(shipment))


def history_refresh_open(history, hf, shipment=None):
    return _single_rebuild(history, hf, cond_refresh_open(hf.as_of, shipment))


def history_close(history, hf, shipment=None):
    return _single_rebuild(history, hf, cond_close(shipment))


def history_refresh_closed(history, hf, shipment=None):
    return _single_rebuild(history, hf, cond_refresh_closed(hf.as_of, shipment))


def history_invoice(history, hf, strict=False, shipment=None):
    """Rebuild closed shipments with invoiced output, then mark them invoiced."""
    w = _affected_state(history, hf, cond_invoice(shipment))
    w = w.withColumn("r", _marked(F.col("snap"), F.col("first_shipped")))
    return output(_checked(w, F.lit(81), strict, "f"), ("carton_check_passed",))


def mark_invoiced(history, hf, invoice_date: _dt.datetime | None = None, strict=False, shipment=None):
    """Standalone: history rows at 80 whose shipment has invoiced output."""
    cond = F.col("has_hist") & (_r("shipment_status") == 80) & _invoiced(True) & _key_filter(shipment)
    if invoice_date is not None:
        w = _affected_state(history, hf, cond, {"g": ts(invoice_date)})
        date, prefix = ts(invoice_date), "g"
        w = w.withColumn("r", _marked(F.col("r"), date))
    else:
        w = _affected_state(history, hf, cond)
        use_first = F.col("first_shipped").isNotNull()
        for part in ("asn_cartons", "asn_qty", "po_qty"):
            w = w.withColumn(f"d_{part}", F.when(use_first, F.col(f"f_{part}")).otherwise(F.col(f"h_{part}")))
        prefix = "d"
        w = w.withColumn("r", _marked(F.col("r"), F.coalesce(F.col("first_shipped"), _r("invoice_date"))))
    return output(_checked(w, F.lit(81), strict, prefix), ("carton_check_passed",))


def history_reverify(history, hf, strict=False, shipment=None):
    w = _affected_state(history, hf, cond_reverify(shipment))
    return output(_checked(w, _r("shipment_status"), strict, "h"), ("carton_check_passed",))


def history_final_refresh(history, hf, shipment=None):
    w = _affected_state(history, hf, cond_final_refresh(hf.as_of, shipment))
    return output(w.withColumn("r", stats_refresh(header_refresh_row(F.col("r"), False))))


def invoiced_stats_refresh(history, hf):
    w = hf.state(history).filter(F.col("has_hist"))
    return output(w.withColumn("r", stats_refresh(F.col("r"))))


def header_refresh(history, hf, any_change: bool = False):
    """Header fields of each history row, recopied from its shipment where they differ."""
    header = hf.shipments.select(
        "tc_shipment_id",
        F.struct(
            F.col("bill_of_lading_number").alias("bol"), "trailer_number", sh.shipment_carrier().alias("carrier"),
            F.col("assigned_ship_via").alias("ship_via"), F.col("d_facility_id").alias("destination"),
        ).alias("snap"),
        F.lit(True).alias("s_exists"),
    )
    w = history.select("tc_shipment_id", F.struct(*H).alias("r")).join(header, "tc_shipment_id")
    changed = header_changed(F.col("r"), any_change)
    w = w.withColumn("refreshed", changed).withColumn("r", header_refresh_row(F.col("r"), any_change))
    return w.select("tc_shipment_id", *[_r(c).alias(c) for c in HEADER_PAIRS], "refreshed")


def carton_asn_reconcile(history, hf):
    w = _affected_state(history, hf, F.col("has_hist") & _r("shipment_status").isin(81, 82))
    ok, _ = _checks("h", _r("cartons"), _r("nominal_qty"))
    return w.select(
        "tc_shipment_id",
        F.col("h_asn_cartons").alias("asn_cartons"),
        F.col("h_asn_qty").alias("asn_qty"),
        F.when(ok, F.lit(83)).otherwise(F.lit(82)).alias("shipment_status"),
        F.when(ok, F.lit("L")).otherwise(F.lit("K")).alias("invoice_verified"),
        F.col("h_rejected").alias("rejected_messages"),
    )


def po_asn_reconcile(history, hf):
    w = _affected_state(history, hf, F.col("has_hist") & _r("shipment_status").isin(83, 84))
    _, ok = _checks("h", _r("cartons"), _r("nominal_qty"))
    return w.select(
        "tc_shipment_id",
        F.col("h_po_qty").alias("po_qty"),
        F.when(ok, F.lit(85)).otherwise(F.lit(84)).alias("shipment_status"),
        F.when(ok, F.lit("Y")).otherwise(F.lit("O")).alias("invoice_verified"),
    )


# Reference statements of the single rebuild steps (default as_of), in DuckDB SQL.
_REBUILD_SQL = """
WITH snap AS (""" + sh.SHIPMENT_SNAPSHOT_SQL + """)
SELECT snap.* FROM snap
JOIN shipments s ON NULLIF(s.tc_shipment_id, '') = snap.tc_shipment_id
{join} shipment_history h ON h.tc_shipment_id = snap.tc_shipment_id
WHERE {cond}
"""

HISTORY_INSERT_NEW_SQL = _REBUILD_SQL.format(join="LEFT JOIN", cond="h.tc_shipment_id IS NULL")
HISTORY_CANCEL_SQL = _REBUILD_SQL.format(join="JOIN", cond="h.shipment_status < 85 AND s.shipment_status = 120")
HISTORY_REFRESH_OPEN_SQL = _REBUILD_SQL.format(
    join="JOIN",
    cond="h.shipment_status = 60 AND s.shipment_status = 60 "
         "AND h.last_updated_dttm < TIMESTAMP '2026-12-01 06:00:00' - INTERVAL 4 HOUR",
)
HISTORY_CLOSE_SQL = _REBUILD_SQL.format(join="JOIN", cond="h.shipment_status = 60 AND s.shipment_status = 80")
HISTORY_REFRESH_CLOSED_SQL = _REBUILD_SQL.format(
    join="JOIN",
    cond="h.shipment_status = 80 AND s.shipment_status = 80 AND coalesce(s.invoiced_lpn_count, 0) = 0 "
         "AND h.last_updated_dttm < TIMESTAMP '2026-12-01 06:00:00' - INTERVAL 4 HOUR",
)

HEADER_REFRESH_SQL = """
WITH snap AS (""" + sh.SHIPMENT_SNAPSHOT_SQL + """),
j AS (
  SELECT h.tc_shipment_id, NULLIF(h.bol, '') AS bol, NULLIF(h.trailer_number, '') AS trailer_number,
         NULLIF(h.carrier, '') AS carrier, NULLIF(h.ship_via, '') AS ship_via, h.destination,
         snap.bol AS s_bol, snap.trailer_number AS s_trailer, snap.carrier AS s_carrier, snap.ship_via AS s_via,
         snap.destination AS s_dest
  FROM shipment_history h JOIN snap ON snap.tc_shipment_id = h.tc_shipment_id
), f AS (
  SELECT *, coalesce(bol <> s_bol AND trailer_number <> s_trailer AND carrier <> s_carrier AND ship_via <> s_via
                     AND destination <> s_dest, false) AS refreshed FROM j
)
SELECT tc_shipment_id,
       CASE WHEN refreshed THEN s_bol ELSE bol END AS bol,
       CASE WHEN refreshed THEN s_trailer ELSE trailer_number END AS trailer_number,
       CASE WHEN refreshed THEN s_carrier ELSE carrier END AS carrier,
       CASE WHEN refreshed THEN s_via ELSE ship_via END AS ship_via,
       CASE WHEN refreshed THEN s_dest ELSE destination END AS destination,
       refreshed
FROM f
"""

INVOICED_STATS_REFRESH_SQL = """
WITH lines AS (SELECT DISTINCT lpn_detail_id, lpn_id, item_id, size_value FROM carton_lines),
loaded AS (
  SELECT lpn_id, tc_shipment_id FROM cartons
  WHERE NULLIF(tc_shipment_id, '') IS NOT NULL AND inbound_outbound_indicator = 'O' AND lpn_facility_status IN (50, 90)
),
tot AS (
  SELECT l.tc_shipment_id, count(DISTINCT l.lpn_id) AS cartons,
         CAST(sum(b.quantity_dtl * b.unit_weight_dtl * ln.size_value) AS DECIMAL(28, 6)) AS weight,
         CAST(sum(b.quantity_dtl * ln.size_value) AS DECIMAL(28, 4)) AS quantity
  FROM loaded l JOIN lines ln ON ln.lpn_id = l.lpn_id JOIN item_bom b ON b.item_id_hdr = ln.item_id
  GROUP BY 1
),
nom AS (
  SELECT l.tc_shipment_id, CAST(sum(ln.size_value) AS DECIMAL(19, 2)) AS nominal_qty
  FROM loaded l JOIN lines ln ON ln.lpn_id = l.lpn_id GROUP BY 1
),
cls AS (""" + sh.SHIPMENT_CLOSE_TIMES_SQL + """)
SELECT h.tc_shipment_id, h.shipment_id, h.shipment_status, NULLIF(h.bol, '') AS bol,
       NULLIF(h.trailer_number, '') AS trailer_number, NULLIF(h.carrier, '') AS carrier, NULLIF(h.ship_via, '') AS ship_via,
       h.destination, NULLIF(h.invoice_verified, '') AS invoice_verified, h.last_updated_dttm,
       NULLIF(h.business_partner_id, '') AS business_partner_id, NULLIF(h.route_alias_id, '') AS route_alias_id,
       CAST(coalesce(tot.cartons, 0) AS BIGINT) AS cartons, tot.weight, tot.quantity, nom.nominal_qty,
       coalesce(h.close_date_first, cls.close_date_first) AS close_date_first, cls.close_date_last, h.invoice_date
FROM shipment_history h
LEFT JOIN tot ON tot.tc_shipment_id = h.tc_shipment_id
LEFT JOIN nom ON nom.tc_shipment_id = h.tc_shipment_id
LEFT JOIN cls ON cls.tc_shipment_id = h.tc_shipment_id
"""
