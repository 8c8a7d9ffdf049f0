"""Trailers against their ASNs and manifests, on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from cartonflow.operators import requests as rq
from cartonflow.operators import trailer_checks as tc
from cartonflow.plans import catalog, jobs
from tests.test_asn import lpn_doc, messages

CARTON = "lpn_id long, tc_lpn_id string, tc_shipment_id string, lpn_type int, inbound_outbound_indicator string, lpn_facility_status int"


def test_cartons_that_differ_from_the_asn(spark):
    asns = messages(spark, [
        ("LPNLevelASN", "CS9", 0, 1, lpn_doc(("CS1", [("A", [1, "x", 2]), ("B", [5]), ("C", [7]), ("", [1])]), ("CS2", []))),
        ("LPNLevelASN", None, 0, 1, lpn_doc(("CS1", [("B", [4]), ("D", [None])]))),
        ("LPNLevelASN", None, 0, 1, "<tXML><Message><ASN>"),
        ("POLevelASN", None, 0, 1, lpn_doc(("CS3", [("E", [1])]))),
    ])
    rows = [(1, "A", "CS1"), (2, "B", "CS1"), (4, "D", "CS1"), (5, "E", "CS3"), (6, "F", "CS2"), (7, "G", "CS1")]
    cartons = spark.createDataFrame([(*r, 1, "O", 50 if r[0] % 2 else 90) for r in rows] + [(3, "C", "CS1", 1, "O", 40)], CARTON)
    lines = spark.createDataFrame([(1, 1, 3), (2, 2, 4), (3, 7, None), (4, 3, 7)], "lpn_detail_id long, lpn_id long, size_value long")
    found = {tuple(r) for r in tc.asn_carton_diff(asns, cartons, lines).collect()}
    d = Decimal
    assert found == {
        ("CS1", "B", "repeated", 2, d(4), d(4)),
        ("CS1", "C", "not_loaded", 1, d(7), None),
        ("CS1", "G", "not_in_asn", 0, None, d(0)),
        ("CS2", "F", "not_in_asn", 0, None, d(0)),
    }


def test_manifests_on_the_sample(spark, sf0001):
    checked = catalog.carrier_manifest_check(spark, sf0001).collect()
    shipped = spark.read.parquet(f"{sf0001}/cartons.parquet").where(
        "lpn_type = 1 and inbound_outbound_indicator = 'O' and lpn_facility_status = 90 and tc_shipment_id != ''"
    )
    assert sum(r["shipped_cartons"] for r in checked) == shipped.count()
    assert len({r["tc_shipment_id"] for r in checked}) == len(checked)
    for r in checked:
        units, count = r["manifest_units"], r["shipped_cartons"]
        if r["finding"] in ("short", "over", "match"):
            assert r["finding"] == ("short" if units < count else "over" if units > count else "match")
        else:
            assert units is None
    assert {"not_manifested", "match"} <= {r["finding"] for r in checked}


def test_refetch_requests_follow_their_decisions(spark, sf0001):
    decisions = spark.createDataFrame([("f", 1, "8<1&", "refetch"), ("f", 2, "81", "create"), ("f", 3, "8<1&", "refetch")],
                                      "file_path string, line_no long, tc_lpn_id string, decision string")
    import xml.etree.ElementTree as ET

    found = rq.refetch_request(decisions, 7, "DC09").collect()
    assert [r["line_no"] for r in found] == [1, 3]
    texts = {e.text for e in ET.fromstring(found[0]["xml"]).iter()}
    assert {"8<1&", "DC09", "7"} <= texts
    assert jobs.label_refetch_requests(spark, sf0001).columns == ["file_path", "line_no", "carton_number", "distribution_center", "xml"]
