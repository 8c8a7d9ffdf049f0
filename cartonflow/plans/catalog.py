"""One function per named query, taking ``(spark, base)``.

``base`` is the folder holding the warehouse tables as ``<name>.parquet``.
Each function reads what it needs through the typed readers and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartonflow import config
from cartonflow.operators import asn
from cartonflow.operators import documents as dc
from cartonflow.operators import provisioning as pv
from cartonflow.operators import reports as rp
from cartonflow.operators import responses as rs
from cartonflow.operators import sweeps as sw
from cartonflow.operators import history as hi
from cartonflow.operators import labels as lb
from cartonflow.operators import requests as rq
from cartonflow.operators import routing as ro
from cartonflow.operators import shipments as sh
from cartonflow.operators import trailer_checks as tc
from cartonflow.sources import ipc
from cartonflow.sources.tables import Tables, read_raw, normalise, warehouse_scan as _scan


def session_id_for(as_of=config.DEFAULT_AS_OF) -> int:
    """Session id of one run: the run's instant as yyyyMMddHHmm digits."""
    return int(as_of.strftime("%Y%m%d%H%M"))


def _facts(t: Tables) -> DataFrame:
    return sh.shipment_fact_table(t.cartons, t.carton_lines, t.item_bom)


def shipment_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sh.shipment_totals(t.shipments, _facts(t))


def shipment_nominal_qty(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sh.shipment_nominal_qty(t.shipments, _facts(t))


def shipment_close_times(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sh.shipment_close_times(t.shipments, t.activity_log)


def shipment_route_partner(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sh.shipment_route_partner(t.shipments, t.wms_codes)


def shipment_snapshot(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sh.shipment_snapshot(
        t.shipments,
        _facts(t),
        sh.shipment_close_times(t.shipments, t.activity_log),
        sh.shipment_route_partner(t.shipments, t.wms_codes),
    )


def invoice_dates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sh.invoice_dates(t.shipment_history, t.cartons)


# ---------------------------------------------------------------- history

def _history_facts(t: Tables, with_asn: bool = True, as_of=None) -> hi.HistoryFacts:
    return hi.HistoryFacts(
        t.shipments, t.cartons, t.carton_lines, t.item_bom, t.activity_log, t.wms_codes,
        t.asn_messages if with_asn else None,
        as_of=as_of or config.DEFAULT_AS_OF,
    )


def history_insert_new(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_insert_new(t.shipment_history, _history_facts(t, False))


def history_cancel(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_cancel(t.shipment_history, _history_facts(t, False))


def history_refresh_open(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_refresh_open(t.shipment_history, _history_facts(t, False))


def history_close(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_close(t.shipment_history, _history_facts(t, False))


def history_refresh_closed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_refresh_closed(t.shipment_history, _history_facts(t, False))


def history_invoice(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_invoice(t.shipment_history, _history_facts(t))


def mark_invoiced(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.mark_invoiced(t.shipment_history, _history_facts(t))


def history_reverify(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_reverify(t.shipment_history, _history_facts(t))


def history_final_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_final_refresh(t.shipment_history, _history_facts(t, False))


def invoiced_stats_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.invoiced_stats_refresh(t.shipment_history, _history_facts(t, False))


def header_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.header_refresh(t.shipment_history, _history_facts(t, False))


def carton_asn_reconcile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.carton_asn_reconcile(t.shipment_history, _history_facts(t))


def po_asn_reconcile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.po_asn_reconcile(t.shipment_history, _history_facts(t))


def history_cycle(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.history_cycle(t.shipment_history, _history_facts(t))


def history_export_events(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    hf = _history_facts(t)
    return hi.history_export_events(hi.history_cycle_state(t.shipment_history, hf), hf.as_of)


def asn_discrepancy_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hi.asn_discrepancy_report(hi.history_cycle_state(t.shipment_history, _history_facts(t)))


def asn_carton_diff(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tc.asn_carton_diff(t.asn_messages, t.cartons, sh.distinct_lines(t.carton_lines, ("size_value",)))


def carrier_manifest_check(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tc.carrier_manifest_check(t.cartons, t.carrier_responses)


def routing_fault_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ro.routing_fault_report(t.cartons, t.wms_codes)


# ---------------------------------------------------------------- ASN messages

def carton_asn_backfill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return asn.carton_asn_backfill(asn.parsed_messages(t.asn_messages))


def po_asn_backfill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return asn.po_asn_backfill(asn.parsed_messages(t.asn_messages))


# ---------------------------------------------------------------- sources

def warehouse_scan(spark: SparkSession, base: str, keys=None) -> DataFrame:
    raw = read_raw(spark, base, "cartons")
    if keys is not None:
        # Filter the raw column so Parquet can skip row groups; '' never matches.
        raw = _scan(raw, [k for k in keys if k != ""])
    return normalise(raw)


def command_log_scan(spark: SparkSession, base: str) -> DataFrame:
    return ipc.command_log_scan(Tables(spark, base).ipc_files)


def command_route(spark: SparkSession, base: str) -> DataFrame:
    return ipc.command_route(Tables(spark, base).ipc_files)


def spool_route(spark: SparkSession, base: str) -> DataFrame:
    return ipc.spool_route(Tables(spark, base).ipc_files)


# ---------------------------------------------------------------- routing

def ship_via_carrier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ro.ship_via_carrier(t.cartons, t.wms_codes)


def resolve_ship_via(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ro.resolve_ship_via(t.cartons, t.wms_codes)


def service_mix_by_site(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ro.service_mix_by_site(t.cartons, ro.resolve_ship_via(t.cartons, t.wms_codes))


def latest_label(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ro.latest_label(t.cartons, t.carrier_docs)


def invoiced_carton_count(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ro.invoiced_carton_count(t.shipments, t.cartons)


def load_batches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ro.load_batches(t.cartons, t.wms_codes)


def _decisions(t: Tables) -> DataFrame:
    printers = ipc.accepted(ipc.command_route(t.ipc_files), "Printer")
    return ro.label_decision(
        printers, ro.resolve_ship_via(t.cartons, t.wms_codes), ro.latest_label(t.cartons, t.carrier_docs)
    )


def label_decision(spark: SparkSession, base: str) -> DataFrame:
    return _decisions(Tables(spark, base))


# ---------------------------------------------------------------- labels

def label_fields(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lb.label_fields(t.cartons, t.facilities, t.wms_codes)


def _carton_labels(t: Tables) -> DataFrame:
    return lb.carton_labels(lb.label_fields(t.cartons, t.facilities, t.wms_codes, how="left"))


def carton_labels(spark: SparkSession, base: str) -> DataFrame:
    return _carton_labels(Tables(spark, base))


def error_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lb.error_labels(_decisions(t), _carton_labels(t))


# ---------------------------------------------------------------- requests

def delivery_address(spark: SparkSession, base: str) -> DataFrame:
    return rq.delivery_address(Tables(spark, base).facilities)


def return_address(spark: SparkSession, base: str) -> DataFrame:
    return rq.return_address(Tables(spark, base).facilities)


def declared_value(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rq.declared_value(t.cartons, t.carton_lines)


def customs_items(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rq.customs_items(t.cartons, t.carton_lines, t.item_bom)


def create_request(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rq.create_request(t.cartons, t.facilities, session_id_for())


def create_request_intl(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rq.create_request_intl(t.cartons, t.carton_lines, t.item_bom, t.facilities, session_id_for())


def _create_request_via(t: Tables) -> DataFrame:
    return rq.create_request_via(
        t.cartons, t.carton_lines, t.item_bom, t.facilities,
        ro.resolve_ship_via(t.cartons, t.wms_codes), _carton_labels(t), session_id_for(),
    )


def create_request_via(spark: SparkSession, base: str) -> DataFrame:
    return _create_request_via(Tables(spark, base))


def cancel_request(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rq.cancel_request(ipc.accepted(ipc.command_route(t.ipc_files)), session_id_for())


def _load_request(t: Tables) -> DataFrame:
    return rq.load_request(ro.load_batches(t.cartons, t.wms_codes), t.shipments, session_id_for())


def load_request(spark: SparkSession, base: str) -> DataFrame:
    return _load_request(Tables(spark, base))


def _manifest_request(t: Tables) -> DataFrame:
    return rq.manifest_request(ipc.accepted(ipc.command_route(t.ipc_files)), t.shipments, session_id_for())


def manifest_request(spark: SparkSession, base: str) -> DataFrame:
    return _manifest_request(Tables(spark, base))


def request_keys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    sid = session_id_for()
    return rq.request_keys(
        rq.create_request(t.cartons, t.facilities, sid),
        rq.cancel_request(ipc.accepted(ipc.command_route(t.ipc_files)), sid),
        _load_request(t),
        _manifest_request(t),
        sid,
    )


# ---------------------------------------------------------------- responses

def create_responses(spark: SparkSession, base: str) -> DataFrame:
    return rs.create_responses(Tables(spark, base).carrier_responses).drop("key", "received_at")


def cancel_responses(spark: SparkSession, base: str) -> DataFrame:
    return rs.cancel_responses(Tables(spark, base).carrier_responses).drop("received_at", "error_number")


def load_responses(spark: SparkSession, base: str) -> DataFrame:
    return rs.load_responses(Tables(spark, base).carrier_responses).drop("received_at")


def manifest_responses(spark: SparkSession, base: str) -> DataFrame:
    return rs.manifest_responses(Tables(spark, base).carrier_responses).drop("received_at")


def manifest_reports(spark: SparkSession, base: str) -> DataFrame:
    return rs.manifest_reports(Tables(spark, base).carrier_responses)


def _load_progress(t: Tables) -> DataFrame:
    return rs.load_progress(
        rs.load_responses(t.carrier_responses),
        ro.invoiced_carton_count(t.shipments, t.cartons),
        ro.load_batch_size(t.wms_codes),
    )


def load_progress(spark: SparkSession, base: str) -> DataFrame:
    return _load_progress(Tables(spark, base))


def upgrade_outcomes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rs.upgrade_outcomes(
        ipc.accepted(ipc.command_route(t.ipc_files)),
        rs.cancel_responses(t.carrier_responses),
        rs.create_responses(t.carrier_responses),
    )


def trailer_closeout(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rs.trailer_closeout(ipc.accepted(ipc.command_route(t.ipc_files)), ro.load_batches(t.cartons, t.wms_codes))


# ---------------------------------------------------------------- documents

def label_upsert(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dc.label_upsert(rs.create_responses(t.carrier_responses), t.carrier_docs)


def tracking_update(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dc.tracking_update(rs.create_responses(t.carrier_responses), t.cartons)


def label_cancel(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dc.label_cancel(rs.cancel_responses(t.carrier_responses), t.carrier_docs, t.cartons)


def manifest_append(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dc.manifest_append(rs.manifest_reports(t.carrier_responses), t.shipments, t.carrier_docs)


# ---------------------------------------------------------------- sweeps and set-up

def unmanifested_shipments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sw.unmanifested_shipments(t.shipment_history, t.wms_codes, t.carrier_docs)


def freight_shipped_cartons(spark: SparkSession, base: str) -> DataFrame:
    return sw.freight_shipped_cartons(Tables(spark, base).cartons)


def invoice_commands(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sw.invoice_commands(sw.unmanifested_shipments(t.shipment_history, t.wms_codes, t.carrier_docs), t.shipment_history)


def cancel_commands(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sw.cancel_commands(sw.freight_shipped_cartons(t.cartons), t.cartons)


def store_code_backfill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pv.store_code_backfill(t.facilities, t.wms_codes)


def store_counter_backfill(spark: SparkSession, base: str) -> DataFrame:
    return pv.store_counter_backfill(Tables(spark, base).wms_codes)


# ---------------------------------------------------------------- reports

def label_reprint_summary(spark: SparkSession, base: str) -> DataFrame:
    return rp.label_reprint_summary(Tables(spark, base).carrier_docs)


def carrier_error_summary(spark: SparkSession, base: str) -> DataFrame:
    r = Tables(spark, base).carrier_responses
    return rp.carrier_error_summary(
        rs.create_responses(r), rs.cancel_responses(r), rs.load_responses(r), rs.manifest_responses(r)
    )


def store_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rp.store_daily_volume(t.cartons, sh.distinct_lines(t.carton_lines, ("size_value", "unit_price")))


def top_packs_by_units(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rp.top_packs_by_units(t.cartons, sh.distinct_lines(t.carton_lines, ("item_id", "size_value")))


def trailer_dwell_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rp.trailer_dwell_quantiles(t.shipments, sh.shipment_close_times(t.shipments, t.activity_log))


def distinct_cartons_by_store(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rp.distinct_cartons_by_store(ipc.accepted(ipc.command_route(t.ipc_files), "Printer"))


def print_to_label_latency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rp.print_to_label_latency(
        ipc.accepted(ipc.command_route(t.ipc_files), "Printer"),
        rs.create_responses(t.carrier_responses).filter("row_no <= 1"),
    )


def lpn_root_resolve(spark: SparkSession, base: str) -> DataFrame:
    return rp.lpn_root_resolve(Tables(spark, base).cartons)


def asn_intake_rows(spark: SparkSession, base: str) -> DataFrame:
    return asn.asn_intake(asn.parsed_messages(Tables(spark, base).asn_messages))


def carton_weight_model(spark: SparkSession, base: str) -> DataFrame:
    from cartonflow.operators import weights

    t = Tables(spark, base)
    return weights.carton_weight_model(t.cartons, t.carton_lines, t.item_bom)
