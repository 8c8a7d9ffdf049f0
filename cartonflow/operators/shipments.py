"""Per-shipment facts: loaded cartons, weights, quantities, close times, routes.

Each fact is aggregated to one row per ``tc_shipment_id`` before it is joined
anywhere, so the bill-of-materials fan-out never multiplies other facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.functions.columns import first_non_blank, ts

WEIGHT_T = "decimal(28,6)"
QUANTITY_T = "decimal(28,4)"
NOMINAL_T = "decimal(19,2)"


LINE_COLUMNS = ("lpn_detail_id", "lpn_id", "item_id", "size_value")


def distinct_lines(carton_lines: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """The given columns of carton lines, with repeated extract rows collapsed.

    Rows that share ``lpn_detail_id`` are exact copies, so they also share
    ``lpn_id`` and any columns that include ``lpn_detail_id`` tell lines
    apart.  Columns are chosen first so the scan reads only those.
    Partitioning by ``lpn_id`` lets the de-duplication, the per-carton
    aggregation and the join to cartons reuse one shuffle.  Nearly every line
    is a group of its own, so copies are found by sorting, which takes a
    fraction of the memory of ``distinct`` and its hash tables.
    """
    cols = list(dict.fromkeys(("lpn_detail_id", "lpn_id", *columns)))
    copies = Window.partitionBy("lpn_id", *(c for c in cols if c != "lpn_id")).orderBy("lpn_detail_id")
    lines = carton_lines.select(*cols).repartition("lpn_id")
    return lines.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") == 1).drop("copy")


def bom_per_pack(item_bom: DataFrame) -> DataFrame:
    """Weight and quantity of one unit of each pack, summed over components.

    ``unit_weight`` is NULL when no component has both a quantity and a
    weight; it then contributes nothing, exactly like the per-component
    products it replaces.
    """
    return item_bom.groupBy(F.col("item_id_hdr").alias("item_id")).agg(
        F.sum(F.col("quantity_dtl") * F.col("unit_weight_dtl")).cast("decimal(20,6)").alias("unit_weight"),
        F.sum("quantity_dtl").cast("decimal(16,2)").alias("unit_quantity"),
        F.lit(True).alias("in_bom"),
    )


def loaded_cartons(cartons: DataFrame) -> DataFrame:
    """Cartons and pallets that are loaded (50) or shipped (90) on a shipment."""
    return cartons.filter(
        F.col("tc_shipment_id").isNotNull()
        & (F.col("inbound_outbound_indicator") == "O")
        & F.col("lpn_facility_status").isin(config.CARTON_LOADED, config.CARTON_SHIPPED)
    ).select("lpn_id", "tc_shipment_id")


def carton_facts(cartons: DataFrame, carton_lines: DataFrame, item_bom: DataFrame) -> DataFrame:
    """One row per loaded carton with line and bill-of-materials sums.

    Each line meets one row of pack totals, and lines are summed once, per
    carton: a carton seldom holds a pack twice, so sums per (carton, pack)
    would keep nearly every line in memory again.
    """
    # Narrow decimal types keep every product below 38 digits, so no step rounds.
    joined = distinct_lines(carton_lines).join(bom_per_pack(item_bom), "item_id", "left")
    has_bom = F.col("in_bom").isNotNull()
    per_carton = joined.groupBy("lpn_id").agg(
        F.sum("size_value").alias("nominal"),
        F.sum(F.when(has_bom, F.col("size_value") * F.col("unit_weight"))).alias("weight"),
        F.sum(F.when(has_bom, F.col("size_value") * F.col("unit_quantity"))).alias("quantity"),
        F.max(has_bom).alias("has_bom"),
    )
    return loaded_cartons(cartons).join(per_carton, "lpn_id", "left")


def shipment_fact_table(cartons: DataFrame, carton_lines: DataFrame, item_bom: DataFrame) -> DataFrame:
    """Totals and nominal quantity per ``tc_shipment_id`` found on loaded cartons."""
    return (
        carton_facts(cartons, carton_lines, item_bom)
        .groupBy("tc_shipment_id")
        .agg(
            F.count(F.when(F.col("has_bom"), F.lit(1))).cast("bigint").alias("cartons"),
            F.sum("weight").cast(WEIGHT_T).alias("weight"),
            F.sum("quantity").cast(QUANTITY_T).alias("quantity"),
            F.sum("nominal").cast(NOMINAL_T).alias("nominal_qty"),
        )
    )


def shipment_totals(shipments: DataFrame, facts: DataFrame) -> DataFrame:
    """Loaded cartons with components, and their component weight and quantity."""
    return shipments.select("tc_shipment_id").join(facts, "tc_shipment_id", "left").select(
        "tc_shipment_id",
        F.coalesce("cartons", F.lit(0)).cast("bigint").alias("cartons"),
        "weight",
        "quantity",
    )


def shipment_nominal_qty(shipments: DataFrame, facts: DataFrame) -> DataFrame:
    """Sum of line sizes over loaded cartons, without the bill of materials."""
    return shipments.select("tc_shipment_id").join(facts, "tc_shipment_id", "left").select(
        "tc_shipment_id", "nominal_qty"
    )


def close_events(activity_log: DataFrame, whse: str = config.DEFAULT_WHSE) -> DataFrame:
    return activity_log.filter(
        (F.col("tran_type") == "800")
        & (F.col("tran_code") == "003")
        & (F.col("menu_optn_name") == "RF Close Trailer")
        & (F.col("whse") == whse)
    ).select(F.col("ref_field_1").alias("tc_shipment_id"), "mod_date_time")


def shipment_close_times(shipments: DataFrame, activity_log: DataFrame, whse: str = config.DEFAULT_WHSE) -> DataFrame:
    """First and last trailer close strictly after the shipment was created."""
    ev = close_events(activity_log, whse).distinct()
    hdr = shipments.select("tc_shipment_id", "created_dttm")
    matched = hdr.join(ev, "tc_shipment_id").filter(F.col("mod_date_time") > F.col("created_dttm"))
    agg = matched.groupBy("tc_shipment_id").agg(
        F.min("mod_date_time").alias("close_date_first"),
        F.max("mod_date_time").alias("close_date_last"),
    )
    return shipments.select("tc_shipment_id").join(agg, "tc_shipment_id", "left")


def close_time_aggregates(shipments: DataFrame, activity_log: DataFrame, whse: str = config.DEFAULT_WHSE) -> DataFrame:
    """First and last close per shipment that has one (no row otherwise)."""
    ev = close_events(activity_log, whse).distinct()
    hdr = shipments.select("tc_shipment_id", "created_dttm")
    matched = hdr.join(ev, "tc_shipment_id").filter(F.col("mod_date_time") > F.col("created_dttm"))
    return matched.groupBy("tc_shipment_id").agg(
        F.min("mod_date_time").alias("close_date_first"),
        F.max("mod_date_time").alias("close_date_last"),
    )


def route_codes(wms_codes: DataFrame) -> DataFrame:
    """One ROUTE row per key (lowest row id when a key repeats)."""
    routes = wms_codes.filter(F.col("code_set") == "ROUTE")
    return routes.groupBy("code_key").agg(
        F.min_by(F.struct("code_value", "code_desc"), "code_row_id").alias("r")
    ).select(
        F.col("code_key").alias("route_key"),
        F.col("r.code_value").alias("route_alias_id"),
        F.col("r.code_desc").alias("route_partner"),
    )


def partner_codes(wms_codes: DataFrame) -> DataFrame:
    return (
        wms_codes.filter(F.col("code_set") == "PARTNER")
        .select(F.col("code_key").alias("partner_key"))
        .distinct()
    )


def with_route_partner(shipments: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Shipments with ``route_alias_id`` and ``business_partner_id`` added.

    The partner is the lane when it is a valid partner, else the route's;
    both are NULL when the route is unknown.
    """
    routes = route_codes(wms_codes)
    partners = partner_codes(wms_codes)
    j = shipments.join(routes, F.col("static_route_id").cast("string") == F.col("route_key"), "left").join(
        partners, F.col("lane_name") == F.col("partner_key"), "left"
    )
    partner = (
        F.when(F.col("route_key").isNull(), F.lit(None).cast("string"))
        .when(F.col("partner_key").isNotNull(), F.col("lane_name"))
        .otherwise(F.col("route_partner"))
    )
    return j.withColumn("business_partner_id", partner).drop("route_key", "route_partner", "partner_key")


def shipment_route_partner(shipments: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Route alias, and the lane as partner when it is a valid one, else the route's."""
    return with_route_partner(shipments, wms_codes).select("tc_shipment_id", "route_alias_id", "business_partner_id")


HISTORY_COLUMNS = (
    "tc_shipment_id", "shipment_id", "shipment_status", "bol", "trailer_number",
    "carrier", "ship_via", "destination", "invoice_verified", "last_updated_dttm",
    "business_partner_id", "route_alias_id", "cartons", "weight", "quantity",
    "nominal_qty", "close_date_first", "close_date_last", "invoice_date",
)


def shipment_carrier() -> F.Column:
    return first_non_blank("dsg_carrier_code", "assigned_carrier_code")


def shipment_snapshot(
    shipments: DataFrame,
    facts: DataFrame,
    close_times: DataFrame,
    route_partner: DataFrame,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    """A freshly built history row for every shipment."""
    j = (
        shipments.join(facts, "tc_shipment_id", "left")
        .join(close_times, "tc_shipment_id", "left")
        .join(route_partner, "tc_shipment_id", "left")
    )
    closed = F.col("shipment_status") == config.SHIPMENT_CLOSED
    return j.select(
        "tc_shipment_id",
        "shipment_id",
        "shipment_status",
        F.col("bill_of_lading_number").alias("bol"),
        "trailer_number",
        shipment_carrier().alias("carrier"),
        F.col("assigned_ship_via").alias("ship_via"),
        F.col("d_facility_id").alias("destination"),
        F.lit("N").alias("invoice_verified"),
        ts(as_of).alias("last_updated_dttm"),
        "business_partner_id",
        "route_alias_id",
        F.coalesce("cartons", F.lit(0)).cast("bigint").alias("cartons"),
        F.col("weight").cast(WEIGHT_T).alias("weight"),
        F.col("quantity").cast(QUANTITY_T).alias("quantity"),
        F.col("nominal_qty").cast(NOMINAL_T).alias("nominal_qty"),
        F.when(closed, F.col("close_date_first")).alias("close_date_first"),
        F.when(closed, F.col("close_date_last")).alias("close_date_last"),
        F.lit(None).cast("timestamp_ntz").alias("invoice_date"),
    )


def invoice_dates(shipment_history: DataFrame, cartons: DataFrame) -> DataFrame:
    """Earliest ship time of the shipment's shipped outbound cartons."""
    first = first_shipped(cartons)
    return shipment_history.select("tc_shipment_id", "invoice_date").join(first, "tc_shipment_id", "left").select(
        "tc_shipment_id",
        "first_shipped",
        F.coalesce("first_shipped", "invoice_date").alias("invoice_date"),
    )


def first_shipped(cartons: DataFrame) -> DataFrame:
    return (
        cartons.filter(
            F.col("tc_shipment_id").isNotNull()
            & (F.col("inbound_outbound_indicator") == "O")
            & (F.col("lpn_facility_status") == config.CARTON_SHIPPED)
        )
        .groupBy("tc_shipment_id")
        .agg(F.min("shipped_dttm").alias("first_shipped"))
    )


# Reference statements in DuckDB SQL over the raw tables.
SHIPMENT_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT lpn_detail_id, lpn_id, item_id, size_value FROM carton_lines),
loaded AS (
  SELECT lpn_id, tc_shipment_id FROM cartons
  WHERE NULLIF(tc_shipment_id, '') IS NOT NULL AND inbound_outbound_indicator = 'O' AND lpn_facility_status IN (50, 90)
),
j AS (
  SELECT l.tc_shipment_id, l.lpn_id,
         b.quantity_dtl * b.unit_weight_dtl * ln.size_value AS w, b.quantity_dtl * ln.size_value AS q
  FROM loaded l JOIN lines ln ON ln.lpn_id = l.lpn_id JOIN item_bom b ON b.item_id_hdr = ln.item_id
),
agg AS (SELECT tc_shipment_id, count(DISTINCT lpn_id) AS cartons, sum(w) AS weight, sum(q) AS quantity FROM j GROUP BY 1)
SELECT NULLIF(s.tc_shipment_id, '') AS tc_shipment_id, CAST(coalesce(a.cartons, 0) AS BIGINT) AS cartons,
       CAST(a.weight AS DECIMAL(28, 6)) AS weight, CAST(a.quantity AS DECIMAL(28, 4)) AS quantity
FROM shipments s LEFT JOIN agg a ON a.tc_shipment_id = NULLIF(s.tc_shipment_id, '')
"""

SHIPMENT_NOMINAL_QTY_SQL = """
WITH lines AS (SELECT DISTINCT lpn_detail_id, lpn_id, size_value FROM carton_lines),
loaded AS (
  SELECT lpn_id, tc_shipment_id FROM cartons
  WHERE NULLIF(tc_shipment_id, '') IS NOT NULL AND inbound_outbound_indicator = 'O' AND lpn_facility_status IN (50, 90)
),
agg AS (SELECT l.tc_shipment_id, sum(ln.size_value) AS q FROM loaded l JOIN lines ln ON ln.lpn_id = l.lpn_id GROUP BY 1)
SELECT NULLIF(s.tc_shipment_id, '') AS tc_shipment_id, CAST(a.q AS DECIMAL(19, 2)) AS nominal_qty
FROM shipments s LEFT JOIN agg a ON a.tc_shipment_id = NULLIF(s.tc_shipment_id, '')
"""

SHIPMENT_CLOSE_TIMES_SQL = """
SELECT NULLIF(s.tc_shipment_id, '') AS tc_shipment_id,
       min(a.mod_date_time) AS close_date_first, max(a.mod_date_time) AS close_date_last
FROM shipments s
LEFT JOIN activity_log a
  ON a.ref_field_1 = s.tc_shipment_id AND a.tran_type = '800' AND a.tran_code = '003'
 AND a.menu_optn_name = 'RF Close Trailer' AND a.whse = 'W01' AND a.mod_date_time > s.created_dttm
GROUP BY s.shipment_id, s.tc_shipment_id
"""

SHIPMENT_ROUTE_PARTNER_SQL = """
WITH r AS (
  SELECT code_key, arg_min(NULLIF(code_value, ''), code_row_id) AS route_alias_id,
         arg_min(NULLIF(code_desc, ''), code_row_id) AS partner
  FROM wms_codes WHERE code_set = 'ROUTE' GROUP BY code_key
), p AS (SELECT DISTINCT code_key FROM wms_codes WHERE code_set = 'PARTNER')
SELECT NULLIF(s.tc_shipment_id, '') AS tc_shipment_id, r.route_alias_id,
       CASE WHEN r.code_key IS NULL THEN NULL WHEN p.code_key IS NOT NULL THEN NULLIF(s.lane_name, '') ELSE r.partner END
         AS business_partner_id
FROM shipments s
LEFT JOIN r ON r.code_key = CAST(s.static_route_id AS VARCHAR)
LEFT JOIN p ON p.code_key = NULLIF(s.lane_name, '')
"""

INVOICE_DATES_SQL = """
WITH f AS (
  SELECT tc_shipment_id, min(shipped_dttm) AS first_shipped FROM cartons
  WHERE inbound_outbound_indicator = 'O' AND lpn_facility_status = 90 AND NULLIF(tc_shipment_id, '') IS NOT NULL
  GROUP BY 1
)
SELECT NULLIF(h.tc_shipment_id, '') AS tc_shipment_id, f.first_shipped, coalesce(f.first_shipped, h.invoice_date) AS invoice_date
FROM shipment_history h LEFT JOIN f ON f.tc_shipment_id = h.tc_shipment_id
"""


SHIPMENT_SNAPSHOT_SQL = """
WITH tot AS (""" + SHIPMENT_TOTALS_SQL + """),
nom AS (""" + SHIPMENT_NOMINAL_QTY_SQL + """),
cls AS (""" + SHIPMENT_CLOSE_TIMES_SQL + """),
rte AS (""" + SHIPMENT_ROUTE_PARTNER_SQL + """)
SELECT NULLIF(s.tc_shipment_id, '') AS tc_shipment_id, s.shipment_id, s.shipment_status,
       NULLIF(s.bill_of_lading_number, '') AS bol, NULLIF(s.trailer_number, '') AS trailer_number,
       coalesce(NULLIF(s.dsg_carrier_code, ''), NULLIF(s.assigned_carrier_code, '')) AS carrier,
       NULLIF(s.assigned_ship_via, '') AS ship_via, s.d_facility_id AS destination, 'N' AS invoice_verified,
       TIMESTAMP '2026-12-01 06:00:00' AS last_updated_dttm, rte.business_partner_id, rte.route_alias_id,
       tot.cartons, tot.weight, tot.quantity, nom.nominal_qty,
       CASE WHEN s.shipment_status = 80 THEN cls.close_date_first END AS close_date_first,
       CASE WHEN s.shipment_status = 80 THEN cls.close_date_last END AS close_date_last,
       CAST(NULL AS TIMESTAMP) AS invoice_date
FROM shipments s
LEFT JOIN tot ON tot.tc_shipment_id = NULLIF(s.tc_shipment_id, '')
LEFT JOIN nom ON nom.tc_shipment_id = NULLIF(s.tc_shipment_id, '')
LEFT JOIN cls ON cls.tc_shipment_id = NULLIF(s.tc_shipment_id, '')
LEFT JOIN rte ON rte.tc_shipment_id = NULLIF(s.tc_shipment_id, '')
"""
