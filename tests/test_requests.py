"""Generated carrier requests parse back to the fields they carry."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartonflow.config import INTERNATIONAL_SHIP_VIAS
from cartonflow.operators import requests
from cartonflow.plans import catalog
from cartonflow.sources.xmldocs import XML_READ_OPTIONS

S = T.StringType()


def st(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


def nest(path, leaf):
    """Struct type that wraps ``leaf`` in one single-field struct per path element."""
    out = leaf
    for name in reversed(path):
        out = st((name, out))
    return out


ADDRESS = st(("Class", S), ("CompanyName", S), ("StreetAddress", S), ("City", S), ("ZIPCode", S), ("Country", S),
             ("PhoneNumber", S))
UNIT = st(("CartonNumber", S), ("DistributionCenter", S), ("OrderNumber", S), ("Quantity", S), ("EstimatedWeight", S),
          ("ShipVia", S), ("Weight", S), ("ADDRESS", ADDRESS))
CREATE = st(("Body", st(
    ("SessionID", S),
    ("CreateShipUnits", nest(["CreateShipUnitsParams", "CREATE_SHIP_UNITS_PARAMS"], st(("SHIP_UNIT", T.ArrayType(UNIT))))),
)))


def test_create_request_round_trip(spark, sf001):
    df = catalog.create_request(spark, sf001).filter(F.col("route") == "domestic")
    p = F.from_xml("xml", CREATE, XML_READ_OPTIONS)
    u = p["Body"]["CreateShipUnits"]["CreateShipUnitsParams"]["CREATE_SHIP_UNITS_PARAMS"]["SHIP_UNIT"][0]
    back = df.select(
        "carton_number", "order_number", "ship_via", "quantity", "weight",
        u["CartonNumber"].alias("x_carton"), u["OrderNumber"].alias("x_order"), u["ShipVia"].alias("x_via"),
        u["Quantity"].cast("decimal(9,2)").alias("x_qty"), u["Weight"].cast("decimal(9,2)").alias("x_weight"),
        u["ADDRESS"]["Class"].alias("x_class"), p["Body"]["SessionID"].alias("x_session"),
    )
    bad = back.filter(
        ~F.col("carton_number").eqNullSafe(F.col("x_carton")) | ~F.col("order_number").eqNullSafe(F.col("x_order"))
        | ~F.col("ship_via").eqNullSafe(F.col("x_via")) | ~F.col("quantity").eqNullSafe(F.col("x_qty"))
        | ~F.col("weight").eqNullSafe(F.col("x_weight")) | (F.col("x_class") != "DELIVER_TO") | F.col("x_session").isNull()
    )
    assert df.count() > 0
    assert bad.count() == 0


def test_load_request_round_trip(spark, sf001):
    df = catalog.load_request(spark, sf001)
    params = st(
        ("TRAILER", st(("DistributionCenter", S), ("TrailerNumber", S), ("CarrierID", S))),
        ("CartonNumber", T.ArrayType(S)), ("DistributionCenter", S),
    )
    schema = nest(["Body", "LoadShipUnits", "LoadShipUnitsParam", "LOAD_SHIP_UNITS_PARAMS"], params)
    p = F.from_xml("xml", schema, XML_READ_OPTIONS)["Body"]["LoadShipUnits"]["LoadShipUnitsParam"]["LOAD_SHIP_UNITS_PARAMS"]
    back = df.select("carton_numbers", "carrier_id", "trailer_number", p.alias("p"))
    bad = back.filter(
        (F.col("carton_numbers") != F.col("p.CartonNumber")) | ~F.col("carrier_id").eqNullSafe(F.col("p.TRAILER.CarrierID"))
        | ~F.col("trailer_number").eqNullSafe(F.col("p.TRAILER.TrailerNumber"))
    )
    assert df.count() > 0 and bad.count() == 0
    sizes = df.groupBy("tc_shipment_id").agg(F.max("carton_count").alias("m"))
    assert sizes.filter(F.col("m") > 100).count() == 0


def test_cancel_and_manifest_round_trip(spark, sf001):
    c = catalog.cancel_request(spark, sf001)
    cs = nest(["Body", "CancelShipUnits", "ShipUnitList", "SHIP_UNIT_LIST_PARAMS"],
              st(("CartonNumber", S), ("DistributionCenter", S)))
    p = F.from_xml("xml", cs, XML_READ_OPTIONS)["Body"]["CancelShipUnits"]["ShipUnitList"]["SHIP_UNIT_LIST_PARAMS"]
    assert c.filter(~F.col("carton_number").eqNullSafe(p["CartonNumber"]) | (p["DistributionCenter"] != "DC01")).count() == 0
    m = catalog.manifest_request(spark, sf001)
    ms = nest(["Body", "ManifestTrailer"], st(("TrailerNumber", S), ("DistributionCenter", S)))
    q = F.from_xml("xml", ms, XML_READ_OPTIONS)["Body"]["ManifestTrailer"]
    assert m.filter(~F.col("trailer_number").eqNullSafe(q["TrailerNumber"])).count() == 0


def test_intl_request_items_in_order(spark, sf001):
    df = catalog.create_request_intl(spark, sf001)
    item = st(("CI_LineNumber", S), ("ExportClassID", S))
    unit = st(
        ("DeclaredValue", S),
        ("INTERNATIONAL_SHIP_UNIT", st(("ITEM", T.ArrayType(item)))),
        ("REFERENCE_NOTES", st(("SHIP_UNIT_REFERENCE_NOTES", T.ArrayType(st(("ReferenceNote", S)))))),
    )
    schema = nest(["Body", "CreateShipUnits", "CreateShipUnitsParams", "CREATE_SHIP_UNITS_PARAMS"],
                  st(("SHIP_UNIT", T.ArrayType(unit))))
    u = F.from_xml("xml", schema, XML_READ_OPTIONS)["Body"]["CreateShipUnits"]["CreateShipUnitsParams"][
        "CREATE_SHIP_UNITS_PARAMS"]["SHIP_UNIT"][0]
    back = df.select(
        "item_count", "declared_value", "note_1", "note_2",
        F.coalesce(F.size(u["INTERNATIONAL_SHIP_UNIT"]["ITEM"]), F.lit(0)).alias("n"),
        F.transform(F.coalesce(u["INTERNATIONAL_SHIP_UNIT"]["ITEM"], F.array().cast(T.ArrayType(item))),
                    lambda i: i["CI_LineNumber"].cast("int")).alias("nos"),
        u["DeclaredValue"].cast("decimal(29,4)").alias("dv"),
        u["REFERENCE_NOTES"]["SHIP_UNIT_REFERENCE_NOTES"].alias("notes"),
    )
    assert back.count() > 0
    assert back.filter(F.col("n") != F.col("item_count")).count() == 0
    assert back.filter(F.col("nos") != F.sequence(F.lit(1), F.greatest(F.col("n"), F.lit(1))).cast("array<int>")).filter(F.col("n") > 0).count() == 0
    assert back.filter(~F.col("declared_value").eqNullSafe(F.col("dv"))).count() == 0
    assert back.filter((F.col("notes")[0]["ReferenceNote"] != F.col("note_1")) | (F.col("notes")[1]["ReferenceNote"] != F.col("note_2"))).count() == 0
