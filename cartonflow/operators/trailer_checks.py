"""Compare what trailers were said to hold with what the warehouse loaded.

Both checks explain a difference instead of only counting it: carton by carton
against advance ship notices, and trailer by trailer against the carrier's
manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.functions.columns import is_blank, not_blank, outbound_carton
from cartonflow.operators.asn import CARTON_ASN, parsed_messages
from cartonflow.operators.responses import manifest_responses

QUANTITY = "decimal(28,2)"


def announced_cartons(asn_messages: DataFrame) -> DataFrame:
    """``tc_shipment_id``, ``tc_lpn_id``, ``messages`` and ``asn_qty`` of every carton in carton-level ASNs.

    An ASN counts for the shipment it names itself.  The quantity is that of
    the newest message that names the carton.  A shipment whose ASN lists no
    carton has one row without ``tc_lpn_id``.
    """
    parsed = parsed_messages(asn_messages.filter(F.col("msg_type") == CARTON_ASN)).select("message_id", F.explode("asns").alias("asn"))
    named = parsed.filter(not_blank("asn.ShipmentID"))
    listed = named.select("message_id", F.col("asn.ShipmentID").alias("tc_shipment_id"), F.explode_outer("asn.LPN").alias("lpn"))
    values = F.transform("lpn.LPNDetail", lambda d: F.coalesce(d["LPNDetailQuantity"]["ShippedAsnQuantity"].try_cast(QUANTITY), F.lit(0)))
    total = F.aggregate(values, F.lit(0).cast(QUANTITY), lambda a, x: (a + x).cast(QUANTITY))
    carton = F.when(not_blank("lpn.LPNID"), F.col("lpn.LPNID")).alias("tc_lpn_id")
    per_message = listed.groupBy("tc_shipment_id", carton, "message_id").agg(F.coalesce(F.sum(total), F.lit(0)).cast(QUANTITY).alias("qty"))
    return per_message.groupBy("tc_shipment_id", "tc_lpn_id").agg(
        F.count("*").alias("messages"), F.max_by("qty", "message_id").alias("asn_qty")
    )


def asn_carton_diff(asn_messages: DataFrame, cartons: DataFrame, lines: DataFrame) -> DataFrame:
    """Cartons on which a trailer's ASN and the warehouse disagree, with the first difference that applies.

    ``not_loaded`` (only in the ASN), ``not_in_asn`` (only loaded),
    ``quantity``, or ``repeated`` (named by several messages).  Shipments
    without any ASN are left out.  ``lines`` holds each carton line once.
    """
    announced = announced_cartons(asn_messages)
    loaded = cartons.filter(
        outbound_carton() & F.col("lpn_facility_status").isin(config.CARTON_LOADED, config.CARTON_SHIPPED)
        & not_blank("tc_shipment_id") & not_blank("tc_lpn_id")
    ).select("lpn_id", "tc_shipment_id", "tc_lpn_id")
    per_carton = lines.groupBy("lpn_id").agg(F.sum("size_value").alias("size"))
    loaded = loaded.join(announced.select("tc_shipment_id").distinct(), "tc_shipment_id", "left_semi").join(per_carton, "lpn_id", "left")
    loaded = loaded.groupBy("tc_shipment_id", "tc_lpn_id").agg(F.coalesce(F.sum("size"), F.lit(0)).cast(QUANTITY).alias("loaded_qty"))
    both = announced.filter("tc_lpn_id is not null").join(loaded, ["tc_shipment_id", "tc_lpn_id"], "full")
    finding = (
        F.when(F.col("loaded_qty").isNull(), "not_loaded")
        .when(F.col("messages").isNull(), "not_in_asn")
        .when(F.col("asn_qty") != F.col("loaded_qty"), "quantity")
        .when(F.col("messages") > 1, "repeated")
    )
    found = both.select(
        "tc_shipment_id", "tc_lpn_id", finding.alias("finding"), F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "asn_qty", "loaded_qty"
    )
    return found.filter("finding is not null")


def carrier_manifest_check(cartons: DataFrame, carrier_responses: DataFrame) -> DataFrame:
    """Shipped cartons of each trailer next to the units and weight that the carrier manifested.

    The newest good manifest reply counts.  ``finding`` is
    ``not_manifested``, ``short``, ``over`` or ``match``, and NULL where the
    manifest gives no units.
    """
    shipped = cartons.filter(outbound_carton() & (F.col("lpn_facility_status") == config.CARTON_SHIPPED) & not_blank("tc_shipment_id"))
    shipped = shipped.groupBy("tc_shipment_id").agg(
        F.count("*").alias("shipped"),
        F.count(F.when(is_blank("tracking_nbr") | (F.col("tracking_nbr") == "0"), 1)).alias("untracked"),
        F.sum(F.coalesce("weight", "estimated_weight")).cast("decimal(19,2)").alias("shipped_weight"),
    )
    good = manifest_responses(carrier_responses).filter(~F.col("malformed") & ~F.col("is_error") & not_blank("key"))
    manifest = good.groupBy(F.col("key").alias("tc_shipment_id")).agg(F.max_by(F.struct("units", "weight"), "seq").alias("manifest"))
    units, count = F.col("manifest.units"), F.coalesce("shipped", F.lit(0)).cast("bigint")
    finding = (
        F.when(F.col("manifest").isNull(), "not_manifested").when(units < count, "short").when(units > count, "over").when(units == count, "match")
    )
    return shipped.join(manifest, "tc_shipment_id", "full").select(
        "tc_shipment_id",
        count.alias("shipped_cartons"),
        F.coalesce("untracked", F.lit(0)).cast("bigint").alias("untracked_cartons"),
        "shipped_weight",
        units.alias("manifest_units"),
        F.col("manifest.weight").alias("manifest_weight"),
        finding.alias("finding"),
    )
