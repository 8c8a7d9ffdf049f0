"""Sweeps for missed work: unmanifested trailers and freight cartons with parcel labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.functions.columns import not_blank, ts


def unmanifested_shipments(
    history: DataFrame,
    wms_codes: DataFrame,
    docs: DataFrame,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    minutes: int = config.DEFAULT_MANIFEST_MINUTES,
) -> DataFrame:
    """Recently invoiced ITGL or remapped-UPS trailers without a manifest document."""
    recent = history.filter(
        (F.col("shipment_status") >= 81) & (F.col("invoice_date") >= ts(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    ).join(
        docs.filter(F.col("doc_type") == "3").select(F.col("object_id").alias("tc_shipment_id")),
        "tc_shipment_id",
        "left_anti",
    )
    itgl = recent.filter((F.col("carrier") == "ITGL") & F.col("ship_via").isin(*config.ITGL_MANIFEST_SHIP_VIAS))
    alts = wms_codes.filter(
        (F.col("code_set") == "ALT_SHIP_VIA")
        & (F.col("carrier_code") == "UPS")
        & F.col("code_value").isin(*config.UPS_MANIFEST_ALTERNATES)
        & (F.col("code_value") != F.col("code_key"))
    ).select(F.col("code_key").alias("ship_via")).distinct()
    remapped = recent.join(F.broadcast(alts), "ship_via", "left_semi")
    return itgl.select("tc_shipment_id", "ship_via").union(remapped.select("tc_shipment_id", "ship_via")).distinct()


def freight_shipped_cartons(
    cartons: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF, days: int = config.DEFAULT_FREIGHT_DAYS
) -> DataFrame:
    """Shipped, tracked outbound cartons on a non-parcel ship via in the look-back."""
    return cartons.filter(
        (F.col("tc_company_id") == 1)
        & (F.col("lpn_type") == 1)
        & (F.col("inbound_outbound_indicator") == "O")
        & (F.col("lpn_facility_status") >= config.CARTON_SHIPPED)
        & not_blank("tracking_nbr")
        & (F.col("last_updated_dttm") > ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))
        & not_blank("ship_via")
        & ~F.col("ship_via").isin(*config.PARCEL_SHIP_VIAS)
    ).select("lpn_id", "tc_lpn_id", "ship_via", "lpn_facility_status")


def invoice_commands(candidates: DataFrame, history: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """A LoadAndInvoice command per candidate whose history is closed or later."""
    ids = candidates.select("tc_shipment_id").distinct()
    closed = history.filter(F.col("shipment_status") >= 80).select("tc_shipment_id")
    stamp = as_of.strftime("%Y%m%d%H%M")
    return ids.join(closed, "tc_shipment_id", "left_semi").select(
        "tc_shipment_id",
        F.concat(F.col("tc_shipment_id"), F.lit("_" + stamp)).alias("name"),
        F.concat(F.lit("LoadAndInvoice|"), F.col("tc_shipment_id"), F.lit("|0|")).alias("command"),
    )


def cancel_commands(freight: DataFrame, cartons: DataFrame) -> DataFrame:
    """A CancelShipUnit command per freight carton that still has a tracking number."""
    trk = cartons.select("lpn_id", "tracking_nbr")
    return freight.join(trk, "lpn_id").filter(not_blank("tracking_nbr")).select(
        "lpn_id",
        "tc_lpn_id",
        F.concat(F.lit("CancelShipUnit|"), F.col("tc_lpn_id"), F.lit("|0|")).alias("command"),
    )


# Reference statements in DuckDB SQL over the raw tables (default parameters).
FREIGHT_SHIPPED_CARTONS_SQL = """
SELECT lpn_id, tc_lpn_id, ship_via, lpn_facility_status FROM cartons
WHERE tc_company_id = 1 AND lpn_type = 1 AND inbound_outbound_indicator = 'O' AND lpn_facility_status >= 90
  AND NULLIF(tracking_nbr, '') IS NOT NULL
  AND last_updated_dttm > TIMESTAMP '2026-12-01 06:00:00' - INTERVAL 12 DAY
  AND NULLIF(ship_via, '') IS NOT NULL
  AND ship_via NOT IN ('UTST', 'UTSA', 'UCEX', 'UCST', 'IUE1', 'IUE2', 'IUEG', 'IUW1', 'IUW2', 'IUWG', 'IUA1', 'IUA2',
    'IUAG', 'FA1D', 'FA2D', 'FAGD', 'FE1D', 'FE2D', 'FEGD', 'FW1D', 'FW2D', 'FWGD', 'UA3D', 'UE1D', 'UE2D', 'UE3D',
    'UEGD', 'UP1D', 'UP2D', 'UPCN', 'UPG', 'UPWW', 'USTD', 'UW1D', 'UW2D', 'UW3D', 'UWEX', 'UWGD', 'UWSS')
"""

CANCEL_COMMANDS_SQL = """
SELECT lpn_id, tc_lpn_id, 'CancelShipUnit|' || tc_lpn_id || '|0|' AS command
FROM (""" + FREIGHT_SHIPPED_CARTONS_SQL + """) f
"""

UNMANIFESTED_SHIPMENTS_SQL = """
WITH recent AS (
  SELECT * FROM shipment_history h
  WHERE shipment_status >= 81 AND invoice_date >= TIMESTAMP '2026-12-01 06:00:00' - INTERVAL 120 MINUTE
    AND NOT EXISTS (SELECT 1 FROM carrier_docs d WHERE d.doc_type = '3' AND d.object_id = h.tc_shipment_id)
)
SELECT tc_shipment_id, ship_via FROM recent
WHERE carrier = 'ITGL' AND ship_via IN ('IUE1', 'IUE2', 'UE2D', 'IUEG', 'IUW1', 'IUW2', 'IUWG', 'IUA1', 'IUA2', 'IUAG')
UNION
SELECT tc_shipment_id, ship_via FROM recent h
WHERE EXISTS (
  SELECT 1 FROM wms_codes a
  WHERE a.code_set = 'ALT_SHIP_VIA' AND a.code_key = h.ship_via AND a.carrier_code = 'UPS'
    AND a.code_value IN ('UWGD', 'UW3D', 'UW2D', 'UW1D', 'UEGD', 'UE3D', 'UE2D', 'UE1D') AND a.code_value <> a.code_key
)
"""

INVOICE_COMMANDS_SQL = """
SELECT DISTINCT u.tc_shipment_id, u.tc_shipment_id || '_202612010600' AS name,
       'LoadAndInvoice|' || u.tc_shipment_id || '|0|' AS command
FROM (""" + UNMANIFESTED_SHIPMENTS_SQL + """) u
JOIN shipment_history h ON h.tc_shipment_id = u.tc_shipment_id AND h.shipment_status >= 80
"""
