"""Whole jobs: read the inputs, run the operators, publish the outputs.

Each job writes into the ``TableStore`` of its input folder and returns the
rows its caller reports on.  Jobs are safe to rerun: versions are new
folders, outbox and quarantine appends skip keys already present, and state
carried between runs (applied responses, history, set-up codes) is read back
from the store.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.operators import asn as an
from cartonflow.operators import documents as dc
from cartonflow.operators import history as hi
from cartonflow.operators import labels as lb
from cartonflow.operators import printing as pr
from cartonflow.operators import provisioning as pv
from cartonflow.operators import requests as rq
from cartonflow.operators import responses as rs
from cartonflow.operators import routing as ro
from cartonflow.operators import sweeps as sw
from cartonflow.plans.documents_table import DocumentsTable
from cartonflow.plans.store import TableStore, key_join
from cartonflow.session import cut_lineage
from cartonflow.sources import ipc
from cartonflow.sources.tables import IDENTITY, SCHEMAS, TABLES, Tables, normalise, read_raw

def session_id_for(as_of: _dt.datetime) -> int:
    return int(as_of.strftime("%Y%m%d%H%M"))


# ---------------------------------------------------------------- print job

def routed_commands(ipc_files: DataFrame) -> DataFrame:
    """Logged commands plus the print commands found in spool headers."""
    logged = ipc.command_route(ipc_files)
    spooled = ipc.spool_route(ipc_files).filter("is_command").select(
        "file_path", F.lit(1).cast("bigint").alias("line_no"), F.lit(None).cast("timestamp_ntz").alias("logged_at"),
        F.col("command").alias("raw"),
    )
    return logged.unionByName(ipc.route_commands(spooled))


def label_print_run(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Route commands, decide labels, and write decisions, requests and print jobs.

    The routed commands and the decisions feed several outputs, so each is
    computed once and kept (memory, spilling to disk) for the job's writes.
    """
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    routed = routed_commands(t.ipc_files).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [routed]
    try:
        store.quarantine(
            "command_lines",
            routed.filter(~F.col("accepted")).select("file_path", "line_no", "command", "key", "printer", "reject_reason"),
            ["file_path", "line_no"],
        )
        ok = routed.filter("accepted")
        store.append_outbox(
            "routed_commands",
            ok.filter(F.col("command") != "Printer").select("file_path", "line_no", "logged_at", "command", "key", "printer"),
            ["file_path", "line_no"],
        )
        printers = ok.filter(F.col("command") == "Printer")
        cartons = commanded_cartons(t.cartons, printers)
        resolved = ro.resolve_ship_via(cartons, t.wms_codes).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(resolved)
        decisions = ro.label_decision(printers, resolved, ro.latest_label(cartons, t.carrier_docs)).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(decisions)
        decided = store.append_outbox("label_decisions", decisions, ["file_path", "line_no"])
        labels = lb.carton_labels(lb.label_fields(t.cartons, t.facilities, t.wms_codes, how="left"))
        # A request belongs to the latest command that asked for it: a carton cancelled and printed again gets a new one.
        command = F.struct("file_path", "line_no")
        wanted = decisions.filter(F.col("decision") == "create").groupBy("tc_lpn_id", F.col("resolved_ship_via").alias("via"))
        wanted = wanted.agg(F.max(command).alias("command"))
        creates = wanted.select("tc_lpn_id", "via")
        requests = rq.create_request_via(
            t.cartons.join(creates.select("tc_lpn_id"), "tc_lpn_id", "left_semi"), t.carton_lines, t.item_bom,
            t.facilities, resolved, labels, session_id_for(as_of), via=creates,
        )
        causes = wanted.groupBy("tc_lpn_id").agg(F.max("command").alias("command"))
        requests = requests.join(causes, "tc_lpn_id").select(requests["*"], "command.file_path", "command.line_no")
        store.append_outbox("create_requests", requests, ["tc_lpn_id", "file_path", "line_no"])
        errors = decisions.filter(F.col("decision") == "error")
        jobs = pr.print_job_output(decisions, pr.label_texts(t.carrier_responses), lb.error_labels(errors, labels))
        store.append_outbox("print_jobs", jobs, ["file_path", "line_no"])
        cols = ["file_path", "line_no", "tc_lpn_id", "printer", "resolved_ship_via", "label_url", "decision", "error_code"]
        result = decided.join(decisions.select("file_path", "line_no"), ["file_path", "line_no"], "left_semi").select(*cols)
        return cut_lineage(result, "label_print_run")
    finally:
        for df in kept:
            df.unpersist()


def label_refetch_requests(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Requests that fetch existing labels again, one per print command that needs it."""
    t = Tables(spark, base)
    printers = routed_commands(t.ipc_files).filter(F.col("accepted") & (F.col("command") == "Printer"))
    cartons = commanded_cartons(t.cartons, printers)
    decisions = ro.label_decision(printers, ro.resolve_ship_via(cartons, t.wms_codes), ro.latest_label(cartons, t.carrier_docs))
    return rq.refetch_request(decisions, session_id_for(as_of))


def commanded_cartons(cartons: DataFrame, commands: DataFrame) -> DataFrame:
    """The cartons that print commands name, so that labels and services are looked up for no others."""
    return cartons.join(commands.select(F.col("key").alias("tc_lpn_id")).distinct(), "tc_lpn_id", "left_semi")


def print_job_output(spark: SparkSession, base: str) -> DataFrame:
    """Print jobs of all print commands, written partitioned by printer."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    printers = ipc.accepted(ipc.command_route(t.ipc_files), "Printer")
    decisions = ro.label_decision(printers, ro.resolve_ship_via(t.cartons, t.wms_codes), ro.latest_label(t.cartons, t.carrier_docs))
    labels = lb.carton_labels(lb.label_fields(t.cartons, t.facilities, t.wms_codes, how="left"))
    jobs = pr.print_job_output(decisions, pr.label_texts(t.carrier_responses), lb.error_labels(decisions, labels))
    path = store.publish("print_jobs", jobs, partition_by=["printer"])
    return spark.read.schema(jobs.schema).parquet(path).select(*jobs.columns)


# ---------------------------------------------------------------- responses

def apply_response_batch(
    store: TableStore, t: Tables, responses: DataFrame, as_of: _dt.datetime, version: int | None = None
) -> DataFrame:
    """Apply responses not seen before to documents and tracking numbers; return the current documents.

    Malformed responses go to the quarantine.  ``version`` numbers the change,
    as a stream's batch id does.
    """
    creates, cancels = rs.create_responses(responses).cache(), rs.cancel_responses(responses).cache()
    manifests = rs.manifest_responses(responses)
    try:
        malformed = [
            rows.filter("malformed").select("seq", "key", F.lit(f"malformed {kind}").alias("reason"))
            for kind, rows in (("create", creates), ("cancel", cancels), ("manifest", manifests))
        ]
        store.quarantine("responses", functools.reduce(DataFrame.unionByName, malformed), ["seq"])
        table = DocumentsTable(store, t)
        table.apply(dc.response_events(creates, cancels, rs.manifest_reports(responses), t.shipments, as_of), version)
        return table.documents()
    finally:
        creates.unpersist()
        cancels.unpersist()


def carrier_response_apply(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Apply every captured response in seq order to documents and tracking numbers."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    docs = apply_response_batch(store, t, t.carrier_responses, as_of)
    return docs.select("doc_id", "object_id", "ship_via", "doc_type", "doc_url", "print_count", "stat_code")


def message_audit_append(spark: SparkSession, base: str) -> DataFrame:
    """Append switched-on responses to the message audit log, once each."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    rows = rs.audit_rows(t.carrier_responses, t.wms_codes)
    log = store.append_outbox("message_audit", rows, ["source_seq"])
    return log.join(rows.select("source_seq"), "source_seq", "left_semi")


# ---------------------------------------------------------------- history

def stored_message_totals(store: TableStore, messages: DataFrame) -> DataFrame:
    """Totals of every ASN message, kept between runs; only payloads that arrived since are parsed."""
    name, keys = "asn_totals", ["message_id"]
    known = store.read_outbox(name)
    new = messages if known is None else messages.join(known.select(*keys), keys, "left_anti")
    return store.append_outbox(name, an.message_totals(an.backfilled(an.parsed_messages(new))), keys)


def history_maintenance_run(
    spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, strict: bool = False
) -> DataFrame:
    """Backfill ASN references, run one history cycle and publish the result."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    with store.lock("shipment_history"):
        totals = stored_message_totals(store, t.asn_messages)
        references = totals.select("message_id", "reference_id")
        columns = [f.name for f in SCHEMAS["asn_messages"].fields]
        store.publish("asn_messages", t.asn_messages.drop("reference_id").join(references, "message_id").select(*columns))
        hf = hi.HistoryFacts(
            t.shipments, t.cartons, t.carton_lines, t.item_bom, t.activity_log, t.wms_codes, an.AsnFacts(totals=totals), as_of=as_of
        )
        # The cycle always starts from the input history, so a rerun with the
        # same as_of over the same inputs publishes the same table.
        state = hi.history_cycle_state(t.shipment_history, hf, strict).cache()
        try:
            path = store.publish("shipment_history", hi.output(state))
            store.append_outbox("history_events", hi.history_export_events(state, as_of), ["tc_shipment_id", "event", "as_of"])
            rejected = hf.asn.rejected().select("message_id", "reference_id", F.lit("carton ASN rejected").alias("reason"))
            store.quarantine("asn_rejected", rejected, ["message_id"])
        finally:
            state.unpersist()
    return spark.read.schema(SCHEMAS["shipment_history"]).parquet(path)


def asn_intake(spark: SparkSession, base: str) -> DataFrame:
    """Validate ASN messages, quarantine unreadable ones and publish the backfilled set."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    parsed = an.parsed_messages(t.asn_messages)
    rows = an.asn_intake(parsed).cache()
    store.quarantine(
        "asn_payloads",
        rows.filter(~F.col("valid")).join(t.asn_messages.select("message_id", "payload"), "message_id").select(
            "message_id", "msg_type", "payload", F.lit("not a readable ASN document").alias("reason")
        ),
        ["message_id"],
    )
    cols = [f.name for f in SCHEMAS["asn_messages"].fields]
    store.publish(
        "asn_messages",
        t.asn_messages.drop("reference_id").join(an.backfilled(parsed).select("message_id", "reference_id"), "message_id").select(*cols),
    )
    return rows


# ---------------------------------------------------------------- trailers

def trailer_invoice_run(
    spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, minutes: int = config.DEFAULT_MANIFEST_MINUTES
) -> DataFrame:
    """Queue invoice commands for unmanifested trailers and build their requests."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    cand = sw.unmanifested_shipments(t.shipment_history, t.wms_codes, t.carrier_docs, as_of, minutes)
    cmds = sw.invoice_commands(cand, t.shipment_history, as_of)
    store.append_outbox("invoice_commands", cmds, ["tc_shipment_id", "name"])
    batches = ro.load_batches(t.cartons, t.wms_codes).join(cmds.select("tc_shipment_id"), "tc_shipment_id", "left_semi")
    sid = session_id_for(as_of)
    loads = rq.load_request(batches, t.shipments, sid)
    as_commands = cmds.select(
        F.lit("invoice").alias("file_path"), F.lit(0).cast("bigint").alias("line_no"),
        F.lit("LoadAndInvoice").alias("command"), F.col("tc_shipment_id").alias("key"),
    )
    manifests = rq.manifest_request(as_commands, t.shipments, sid)
    run = F.lit(sid).cast("bigint")
    store.append_outbox("load_requests", loads.withColumn("session_id", run), ["tc_shipment_id", "part_num", "session_id"])
    store.append_outbox("manifest_requests", manifests.withColumn("session_id", run), ["tc_shipment_id", "session_id"])
    steps = rs.trailer_closeout(as_commands, batches)
    return steps.join(loads.select("tc_shipment_id", "part_num", "carton_count"), ["tc_shipment_id", "part_num"], "left").select(
        "tc_shipment_id", "step_no", "kind", "part_num",
        F.when(F.col("kind") == "load", F.col("carton_count")).cast("int").alias("carton_count"),
    )


def trailer_settlement(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Judge load progress and store the reports of the latest manifest reply."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    resp = t.carrier_responses
    loads = rs.load_responses(resp)
    progress = rs.load_progress(loads, ro.invoiced_carton_count(t.shipments, t.cartons), ro.load_batch_size(t.wms_codes))
    manifests = rs.manifest_responses(resp)
    store.quarantine(
        "responses",
        loads.filter("malformed").select("seq", F.col("tc_shipment_id").alias("key"), F.lit("malformed load").alias("reason"))
        .unionByName(manifests.filter("malformed").select("seq", "key", F.lit("malformed manifest").alias("reason"))),
        ["seq"],
    )
    latest = manifests.groupBy(F.col("key").alias("tc_shipment_id")).agg(
        F.max_by(F.struct("seq", "result", "malformed", "is_error"), "seq").alias("m")
    )
    reports = rs.manifest_reports(resp).join(latest.select(F.col("m.seq").alias("seq")), "seq", "left_semi")
    DocumentsTable(store, t).apply(dc.manifest_events(reports, t.shipments, as_of))
    added = reports.groupBy("seq").agg(F.count(F.lit(1)).alias("reports_added"))
    keys = loads.select("tc_shipment_id").union(latest.select("tc_shipment_id")).distinct()
    j = (
        keys.join(progress, "tc_shipment_id", "left")
        .join(latest, "tc_shipment_id", "left")
        .join(added, F.col("m.seq") == F.col("seq"), "left")
    )
    return j.select(
        "tc_shipment_id", "expected_parts", "missing_parts", "complete", "fully_loaded",
        F.col("m.seq").alias("manifest_seq"), F.col("m.result").alias("manifest_result"),
        F.when(F.col("m.seq").isNotNull(), F.coalesce("reports_added", F.lit(0))).cast("int").alias("reports_added"),
    )


# ---------------------------------------------------------------- set-up and sweeps

def store_provisioning_run(spark: SparkSession, base: str) -> DataFrame:
    """Add missing store codes, then the counters they need; report new counters.

    What is missing is judged against the input code table, and appends skip
    codes and counters already stored, so a second run adds nothing and
    reports the same fixes.
    """
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    new_codes, new_counters, report = pv.store_provisioning(t.facilities, t.wms_codes)
    store.append_outbox("store_codes", new_codes, ["code_id"])
    store.append_outbox("store_counters", new_counters, ["rec_type_id"])
    return report


def freight_cancel_sweep(
    spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, days: int = config.DEFAULT_FREIGHT_DAYS
) -> DataFrame:
    """Queue a cancel command for each freight carton that still carries parcel tracking."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    cmds = sw.cancel_commands(sw.freight_shipped_cartons(t.cartons, as_of, days), t.cartons)
    tracked = cmds.join(t.cartons.select("lpn_id", "tracking_nbr"), "lpn_id")
    store.append_outbox("cancel_commands", tracked.distinct(), ["lpn_id", "tracking_nbr"])
    return cmds


# ---------------------------------------------------------------- extract load

def warehouse_extract_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every raw table, normalise, collapse repeats, quarantine key conflicts."""
    store = TableStore.for_input(spark, base)
    reports = []
    for name in TABLES:
        raw = read_raw(spark, base, name)
        norm = normalise(raw)
        ident = list(IDENTITY[name])
        counted = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = counted.groupBy(*ident).agg(F.count(F.lit(1)).alias("_variants"))
        tagged = counted.join(per_key, ident, "left").withColumn(
            "reason",
            F.when(functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ident]), F.lit("identity column is NULL"))
            .when(F.col("_variants") > 1, F.lit("conflicting rows share the identity")),
        ).cache()
        try:
            stats = tagged.agg(
                F.sum("_copies").alias("rows_read"),
                F.sum(F.col("_copies") - 1).alias("rows_repeated"),
                F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("rows_rejected"),
            ).first()
            kept = tagged.filter(F.col("reason").isNull()).select(*norm.columns)
            store.publish(f"clean_{name}", kept.repartition(*[F.col(c) for c in ident]).sortWithinPartitions(*ident))
            rejected = tagged.filter(F.col("reason").isNotNull()).select(
                F.lit(name).alias("table_name"), F.to_json(F.struct(*norm.columns)).alias("row"), "reason"
            )
            store.quarantine("extract_rows", rejected, ["table_name", "row"])
            read = int(stats["rows_read"] or 0)
            rep = int(stats["rows_repeated"] or 0)
            rej = int(stats["rows_rejected"] or 0)
            reports.append((name, read, rep, rej, read - rep - rej))
        finally:
            tagged.unpersist()
    return spark.createDataFrame(
        reports, "table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint, rows_kept bigint"
    )


# ---------------------------------------------------------------- single operators that write

def label_upsert(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Upsert the latest successful create per carton in the documents table."""
    t = Tables(spark, base)
    creates = cut_lineage(rs.create_responses(t.carrier_responses), "creates")
    DocumentsTable(TableStore.for_input(spark, base), t).apply(dc.label_events(creates, as_of))
    return dc.label_upsert(creates, t.carrier_docs)


def tracking_update(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Store new tracking numbers from successful creates."""
    t = Tables(spark, base)
    creates = cut_lineage(rs.create_responses(t.carrier_responses), "creates")
    DocumentsTable(TableStore.for_input(spark, base), t).apply(dc.tracking_events(creates, as_of))
    return dc.tracking_update(creates, t.cartons)


def label_cancel(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Delete cancelled cartons' labels and clear their tracking numbers, as one change."""
    t = Tables(spark, base)
    cancels = cut_lineage(rs.cancel_responses(t.carrier_responses), "cancels")
    DocumentsTable(TableStore.for_input(spark, base), t).apply(dc.cancel_events(cancels, as_of))
    return dc.label_cancel(cancels, t.carrier_docs, t.cartons)


def manifest_append(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Append one manifest document per report row to the documents table."""
    t = Tables(spark, base)
    reports = cut_lineage(rs.manifest_reports(t.carrier_responses), "reports")
    DocumentsTable(TableStore.for_input(spark, base), t).apply(dc.manifest_events(reports, t.shipments, as_of))
    return dc.manifest_append(reports, t.shipments, t.carrier_docs)


def _publish_messages(store: TableStore, t: Tables, name: str, new_refs: DataFrame) -> None:
    cols = [f.name for f in SCHEMAS["asn_messages"].fields]
    refs = new_refs.select("message_id", F.col("new_reference").alias("_ref"), F.lit(True).alias("_cand"))
    msgs = t.asn_messages.join(refs, "message_id", "left")
    store.publish(name, msgs.select(
        *[F.when(F.col("_cand").isNotNull(), F.col("_ref")).otherwise(F.col(c)).alias(c)
          if c == "reference_id" else F.col(c) for c in cols]
    ))


def carton_asn_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill carton-level ASN references and publish the messages version."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    refs = cut_lineage(an.carton_asn_backfill(an.parsed_messages(t.asn_messages)), "asn_backfill")
    _publish_messages(store, t, "asn_messages_carton_backfill", refs)
    return refs


def po_asn_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill stored purchase-order ASN references and publish the messages version."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    refs = cut_lineage(an.po_asn_backfill(an.parsed_messages(t.asn_messages)), "asn_backfill")
    _publish_messages(store, t, "asn_messages_po_backfill", refs)
    return refs


def store_code_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Append the missing store system codes to the code table."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    codes = pv.store_code_backfill(t.facilities, t.wms_codes)
    store.append_outbox("store_codes", codes, ["code_id"])
    return codes


def store_counter_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Append the missing carton counters."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    counters = pv.store_counter_backfill(t.wms_codes)
    store.append_outbox("store_counters", counters, ["rec_type_id"])
    return counters


def invoice_commands(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Append load-and-invoice commands for unmanifested trailers to the outbox."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    cmds = sw.invoice_commands(sw.unmanifested_shipments(t.shipment_history, t.wms_codes, t.carrier_docs, as_of),
                               t.shipment_history, as_of)
    store.append_outbox("invoice_commands", cmds, ["tc_shipment_id", "name"])
    return cmds


def cancel_commands(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Append cancel commands for freight cartons with parcel tracking to the outbox."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    cmds = sw.cancel_commands(sw.freight_shipped_cartons(t.cartons, as_of), t.cartons)
    tracked = cmds.join(t.cartons.select("lpn_id", "tracking_nbr"), "lpn_id")
    store.append_outbox("cancel_commands", tracked.distinct(), ["lpn_id", "tracking_nbr"])
    return cmds


def message_audit_requests(spark: SparkSession, base: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Append the run's generated requests to the audit log where their switch is on."""
    t = Tables(spark, base)
    store = TableStore.for_input(spark, base)
    sid = session_id_for(as_of)
    commands = ipc.accepted(ipc.command_route(t.ipc_files))
    rows = rq.audit_request_rows(
        rq.create_request(t.cartons, t.facilities, sid),
        rq.cancel_request(commands, sid),
        rq.load_request(ro.load_batches(t.cartons, t.wms_codes), t.shipments, sid),
        rq.manifest_request(commands, t.shipments, sid),
        t.wms_codes,
        sid,
        as_of,
    )
    keys = ["message_context", "object_key", "part_num", "session_id"]
    log = store.append_outbox("message_audit_requests", rows, keys)
    return key_join(log, rows, keys, "left_semi")
