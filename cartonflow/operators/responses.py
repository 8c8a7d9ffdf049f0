"""Carrier responses: shred the SOAP replies and judge trailer progress.

Every parser reads ``carrier_responses`` rows of one kind, parses the payload
once with a declared schema and flags payloads that are NULL, empty or not
well-formed as ``malformed`` instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow.functions.columns import blank_to_null
from cartonflow.functions.ranking import skew_safe_rank
from cartonflow.sources import xmldocs as X
from cartonflow.sources.tables import spread


def _of_kind(responses: DataFrame, kind: str) -> DataFrame:
    return spread(responses.filter(F.col("kind") == kind))


def create_responses(responses: DataFrame) -> DataFrame:
    """One row per SHIP_UNIT_SHIP_INFO_ROW; row 0 for malformed or empty replies."""
    p = X.parse(F.col("payload"), X.CREATE_RESPONSE)
    rows = X.soap_doc(p, "CreateShipUnits", "CREATE_SHIP_UNIT_DOC")["SHIP_UNIT_SHIP_INFO_ROW"]
    base = _of_kind(responses, "create").select(
        "seq", "key", "received_at", X.is_malformed(p).alias("bad"), F.when(~X.is_malformed(p), rows).alias("rows")
    )
    has_rows = ~F.col("bad") & (F.coalesce(F.size("rows"), F.lit(0)) > 0)
    ex = base.select(
        "seq", "key", "received_at", (~has_rows).alias("malformed"),
        F.posexplode_outer(F.when(has_rows, F.col("rows"))).alias("pos", "row"),
    )
    info, err = F.col("row.SHIP_UNIT_SHIP_INFO"), F.col("row.ERROR")
    is_error = err.isNotNull()
    url = info["LABEL"]["LabelURL"]
    ok = F.col("malformed")
    return ex.select(
        "seq",
        "key",
        "received_at",
        F.when(ok, F.lit(0)).otherwise(F.col("pos") + 1).cast("int").alias("row_no"),
        "malformed",
        F.when(~ok, F.coalesce(info["CartonNumber"], err["CartonNumber"])).alias("carton_number"),
        F.when(~ok, info["ShipVia"]).alias("ship_via"),
        F.when(~ok, info["TrackingNumber"]).alias("tracking_number"),
        F.when(~ok, url).alias("label_url"),
        F.when(~ok, err["Number"].try_cast("int")).alias("error_number"),
        F.when(~ok, err["Description"]).alias("error_description"),
        F.when(~ok, is_error).alias("is_error"),
        F.when(~ok, ~is_error & F.coalesce(url.startswith("http"), F.lit(False))).alias("success"),
    )


def cancel_responses(responses: DataFrame) -> DataFrame:
    """Cancelled carton id, or '1' when the reply carries an ERROR."""
    p = X.parse(F.col("payload"), X.CANCEL_RESPONSE)
    doc = X.soap_doc(p, "CancelShipUnits", "SHIP_UNIT_RESULT_DOC")
    rows = F.coalesce(doc["SHIP_UNIT_RESULT_ROW"], X.empty(X.CANCEL_ROWS))
    deeper = F.coalesce(F.col("payload").rlike(r"(?s)<(?:[\w.-]+:)?SHIP_UNIT_RESULT_DOC[\s>].*<(?:[\w.-]+:)?ERROR[\s/>]"), F.lit(False))
    any_error = doc["ERROR"].isNotNull() | F.exists(rows, lambda r: r["ERROR"].isNotNull()) | deeper
    bad = X.is_malformed(p)
    result = F.when(bad, None).when(any_error, F.lit("1")).otherwise(F.try_element_at(rows, F.lit(1))["CartonNumber"])
    row_error = F.try_element_at(F.filter(rows, lambda r: r["ERROR"].isNotNull()), F.lit(1))["ERROR"]["Number"]
    number = F.when(~bad, F.coalesce(doc["ERROR"]["Number"], row_error).try_cast("int"))
    out = _of_kind(responses, "cancel").select(
        "seq", "key", "received_at", bad.alias("malformed"), result.alias("result"), number.alias("error_number")
    )
    return out.withColumn("success", F.coalesce(F.col("result") == F.col("key"), F.lit(False)))


def load_responses(responses: DataFrame) -> DataFrame:
    """Unit count of each load reply, -547 when already loaded, 0 for other errors."""
    p = X.parse(F.col("payload"), X.LOAD_RESPONSE)
    doc = X.soap_doc(p, "LoadShipUnits", "LOAD_SHIP_UNITS_DOC")
    bad = X.is_malformed(p)
    num = doc["ERROR"]["Number"].try_cast("int")
    has_err = ~bad & doc["ERROR"].isNotNull()
    result = (
        F.when(bad, None)
        .when(has_err, F.when(num == 547, F.lit(-547)).otherwise(F.lit(0)))
        .otherwise(doc["TRAILER_INFO"]["TotalUnitCount"].try_cast("int"))
    )
    return _of_kind(responses, "load").select(
        "seq",
        F.col("key").alias("tc_shipment_id"),
        "part_num",
        "received_at",
        bad.alias("malformed"),
        F.when(has_err, num).alias("error_number"),
        result.cast("int").alias("result"),
    )


def _manifest_parsed(responses: DataFrame) -> DataFrame:
    p = X.parse(F.col("payload"), X.MANIFEST_RESPONSE)
    doc = X.soap_doc(p, "ManifestTrailer", "MANIFEST_RESULTS_DOC")
    return _of_kind(responses, "manifest").select("seq", "key", "received_at", X.is_malformed(p).alias("malformed"), doc.alias("doc"))


def manifest_responses(responses: DataFrame) -> DataFrame:
    """Trailer, units, weight and error count of each manifest reply."""
    m = _manifest_parsed(responses)
    d = F.col("doc")
    bad = F.col("malformed")
    is_error = F.when(~bad, d["ERROR"].isNotNull())
    num = d["ERROR"]["Number"].try_cast("int")
    good = ~bad & ~d["ERROR"].isNotNull()
    errors = d["TotalErrorCount"].try_cast("int")
    return m.select(
        "seq",
        "key",
        "received_at",
        "malformed",
        is_error.alias("is_error"),
        F.when(is_error, num).alias("error_number"),
        F.when(good, d["TrailerNumber"]).alias("trailer_number"),
        F.when(good, d["TotalShipUnitCount"].try_cast("int")).alias("units"),
        F.when(good, d["TotalWeight"].try_cast("decimal(18,2)")).alias("weight"),
        F.when(good, errors).alias("error_count"),
        F.when(bad, None)
        .when(is_error, F.when(num == 547, F.lit(-547)).otherwise(F.lit(0)))
        .otherwise(errors)
        .cast("int")
        .alias("result"),
    )


NO_REPORT_TYPE = "CARRIER"
NO_REPORT_URL = "No URL in Response"


def manifest_reports(responses: DataFrame) -> DataFrame:
    """Report links of each good manifest reply, or one placeholder row."""
    m = _manifest_parsed(responses).filter(~F.col("malformed") & F.col("doc.ERROR").isNull())
    ex = m.select("seq", F.col("key").alias("tc_shipment_id"), F.posexplode_outer("doc.REPORT").alias("pos", "rep"))
    none = F.col("pos").isNull()
    return ex.select(
        "seq",
        "tc_shipment_id",
        F.when(none, F.lit(1)).otherwise(F.col("pos") + 1).cast("int").alias("position"),
        F.when(none, F.lit(NO_REPORT_TYPE)).otherwise(blank_to_null(F.col("rep.Type"))).alias("report_type"),
        F.when(none, F.lit(NO_REPORT_URL)).otherwise(blank_to_null(F.col("rep.ReportURL"))).alias("report_url"),
    )


def load_progress(loads: DataFrame, invoiced: DataFrame, batch_size: int) -> DataFrame:
    """Expected load parts against the latest reply per part, per shipment.

    ``invoiced`` is ``invoiced_carton_count``; a shipment it does not know is
    reported as unknown (-8).  ``batch_size`` is the cartons per load request.
    """
    keys = loads.select("tc_shipment_id").distinct()
    inv = invoiced.select("tc_shipment_id", F.col("result").alias("c"), F.lit(True).alias("_known"))
    c = keys.join(inv, "tc_shipment_id", "left").select(
        "tc_shipment_id", F.when(F.col("_known").isNull(), F.lit(-8)).otherwise(F.col("c")).alias("c")
    )
    positive = F.coalesce(F.col("c") > 0, F.lit(False))
    c = c.select(
        "tc_shipment_id",
        F.when(positive, F.lit(None).cast("int")).otherwise(F.col("c")).alias("error_code"),
        F.when(positive, F.ceil(F.col("c") / F.lit(batch_size))).otherwise(F.lit(0)).cast("int").alias("expected_parts"),
    )
    # sequence(1, 0) would count down, so only positive counts are expanded.
    parts = c.filter(F.col("expected_parts") > 0).select(
        "tc_shipment_id", F.explode(F.sequence(F.lit(1), F.col("expected_parts"))).alias("part_num")
    )
    latest = loads.groupBy("tc_shipment_id", "part_num").agg(
        F.max_by(F.struct("result", "error_number"), "seq").alias("last")
    )
    pj = parts.join(latest, ["tc_shipment_id", "part_num"], "left")
    per = pj.groupBy("tc_shipment_id").agg(
        F.count(F.when(F.col("last").isNull(), 1)).alias("missing_parts"),
        F.count(F.when(F.col("last.error_number").isNotNull() & (F.col("last.error_number") != 547), 1)).alias("failed_parts"),
        F.sum(F.when(F.col("last.result") != -547, F.col("last.result"))).alias("total_units"),
        F.max(F.coalesce(F.col("last.result") == -547, F.lit(False))).alias("fully_loaded"),
    )
    j = c.join(per, "tc_shipment_id", "left")
    fully = F.coalesce(F.col("fully_loaded"), F.lit(False))
    missing = F.coalesce(F.col("missing_parts"), F.lit(0)).cast("int")
    failed = F.coalesce(F.col("failed_parts"), F.lit(0)).cast("int")
    return j.select(
        "tc_shipment_id",
        F.col("error_code").cast("int").alias("error_code"),
        "expected_parts",
        missing.alias("missing_parts"),
        failed.alias("failed_parts"),
        F.coalesce(F.col("total_units"), F.lit(0)).cast("bigint").alias("total_units"),
        fully.alias("fully_loaded"),
        (fully | ((missing == 0) & (failed == 0) & F.col("error_code").isNull())).alias("complete"),
    )


def upgrade_outcomes(commands: DataFrame, cancels: DataFrame, creates: DataFrame) -> DataFrame:
    """Cancel then create: 0 with the new URL, 1 when the cancel failed, 2 when the create did."""
    keys = commands.filter(F.col("command") == "UpgradeShipUnit").select(F.col("key").alias("tc_lpn_id")).distinct()
    last_cancel = cancels.groupBy(F.col("key").alias("tc_lpn_id")).agg(
        F.max_by(F.struct("seq", "success"), "seq").alias("cx")
    )
    j = keys.join(last_cancel, "tc_lpn_id", "left")
    cr = creates.filter(~F.col("malformed")).select(
        F.col("carton_number").alias("tc_lpn_id"), F.col("seq").alias("cr_seq"), F.col("success").alias("cr_ok"),
        F.col("label_url").alias("cr_url"),
    )
    ok_cancel = j.filter(F.col("cx.success"))
    nxt = (
        ok_cancel.select("tc_lpn_id", F.col("cx.seq").alias("cancel_seq"))
        .join(cr, "tc_lpn_id")
        .filter(F.col("cr_seq") > F.col("cancel_seq"))
        .groupBy("tc_lpn_id")
        .agg(F.min_by(F.struct("cr_seq", "cr_ok", "cr_url"), "cr_seq").alias("cr"))
    )
    out = j.join(nxt, "tc_lpn_id", "left")
    cancel_ok = F.coalesce(F.col("cx.success"), F.lit(False))
    create_ok = F.coalesce(F.col("cr.cr_ok"), F.lit(False))
    result = F.when(~cancel_ok, F.lit(1)).when(create_ok, F.lit(0)).otherwise(F.lit(2))
    return out.select(
        "tc_lpn_id",
        F.col("cx.seq").alias("cancel_seq"),
        F.col("cr.cr_seq").alias("create_seq"),
        result.cast("int").alias("result"),
        F.when(result == 0, F.col("cr.cr_url")).alias("new_label_url"),
    )


def trailer_closeout(commands: DataFrame, batches: DataFrame) -> DataFrame:
    """Ordered carrier requests per trailer command: load parts, then the manifest."""
    cmds = commands.filter(F.col("command").isin("LoadShipUnits", "ManifestTrailer", "LoadAndInvoice")).select(
        "file_path", "line_no", "command", F.col("key").alias("tc_shipment_id")
    )
    parts = batches.select("tc_shipment_id", "part_num").distinct()
    # Parts are distinct per trailer, so their rank is their step; the rank
    # spreads a trailer with very many parts over several tasks.
    parts = skew_safe_rank(parts, "tc_shipment_id", "part_num", "step")
    nparts = parts.groupBy("tc_shipment_id").agg(F.count(F.lit(1)).alias("n_parts"))
    loads = cmds.filter(F.col("command").isin("LoadShipUnits", "LoadAndInvoice")).join(parts, "tc_shipment_id").select(
        "file_path", "line_no", F.col("step").cast("int").alias("step_no"), F.lit("load").alias("kind"),
        "tc_shipment_id", F.col("part_num").cast("int").alias("part_num"),
    )
    man = cmds.filter(F.col("command").isin("ManifestTrailer", "LoadAndInvoice")).join(nparts, "tc_shipment_id", "left").select(
        "file_path", "line_no",
        F.when(F.col("command") == "LoadAndInvoice", F.coalesce(F.col("n_parts"), F.lit(0)) + 1).otherwise(F.lit(1)).cast("int").alias("step_no"),
        F.lit("manifest").alias("kind"), "tc_shipment_id", F.lit(None).cast("int").alias("part_num"),
    )
    return loads.unionByName(man)


def audit_rows(responses: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Responses whose context has its RESPONSE audit switch set to 'Y'."""
    r = responses.filter(F.col("kind").isin("create", "cancel", "load", "manifest")).withColumn(
        "message_context", F.upper("kind")
    )
    switches = wms_codes.filter(
        (F.col("code_set") == "AUDIT_SWITCH") & (F.col("code_value") == "RESPONSE") & (F.col("misc_flags") == "Y")
    ).select(F.col("code_key").alias("message_context")).distinct()
    on = r.join(F.broadcast(switches), "message_context", "left_semi")
    key = F.col("key")
    load = F.substring(F.concat(key, F.col("part_num").cast("string")), 3, 9)
    man = F.substring(key, 3, 8)

    def num(c):
        return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))

    group = (
        F.when(F.col("kind").isin("create", "cancel"), num(key))
        .when(F.col("kind") == "load", num(load))
        .otherwise(num(man))
    )
    return on.select(
        F.col("seq").alias("audit_id"),
        F.col("seq").alias("source_seq"),
        "message_context",
        F.lit("RESPONSE").alias("msg_type"),
        # A key that gives no number takes the negated seq, which no real key uses.
        F.coalesce(group, -F.col("seq")).alias("msg_group_id"),
        F.col("payload").alias("message"),
        F.col("received_at").alias("created_dttm"),
    )


# Reference statement of the trailer close-out over the routed commands and load batches.
def trailer_closeout_sql(command_route_sql: str, load_batches_sql: str) -> str:
    return """
WITH cmd AS (SELECT * FROM (""" + command_route_sql + """) r
             WHERE accepted AND command IN ('LoadShipUnits', 'ManifestTrailer', 'LoadAndInvoice')),
parts AS (SELECT DISTINCT tc_shipment_id, part_num FROM (""" + load_batches_sql + """) b),
steps AS (SELECT tc_shipment_id, part_num, row_number() OVER (PARTITION BY tc_shipment_id ORDER BY part_num) AS step,
                 count(*) OVER (PARTITION BY tc_shipment_id) AS n FROM parts)
SELECT c.file_path, c.line_no, CAST(s.step AS INTEGER) AS step_no, 'load' AS kind, c.key AS tc_shipment_id,
       CAST(s.part_num AS INTEGER) AS part_num
FROM cmd c JOIN steps s ON s.tc_shipment_id = c.key
WHERE c.command IN ('LoadShipUnits', 'LoadAndInvoice')
UNION ALL
SELECT c.file_path, c.line_no,
       CAST(CASE WHEN c.command = 'LoadAndInvoice' THEN coalesce((SELECT max(n) FROM steps s WHERE s.tc_shipment_id = c.key), 0) + 1
            ELSE 1 END AS INTEGER),
       'manifest', c.key, CAST(NULL AS INTEGER)
FROM cmd c WHERE c.command IN ('ManifestTrailer', 'LoadAndInvoice')
"""
