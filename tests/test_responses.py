"""Carrier reply parsing and application on small hand-made replies.

All payloads below are made up for the tests; they follow the reply shapes
(SOAP envelope, default namespace) but carry invented values.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cartonflow.operators import responses as rs
from cartonflow.sources.tables import SCHEMAS

ENV = (
    '<?xml version="1.0" encoding="UTF-8"?><soap:Envelope xmlns:soap="urn:test:env"><soap:Body>'
    '<{op}Response xmlns="urn:test:gw"><{op}Result>{body}</{op}Result></{op}Response></soap:Body></soap:Envelope>'
)


def create_ok(carton, via="UE2D", trk="1ZTEST", url="https://labels.test/1"):
    return ENV.format(op="CreateShipUnits", body=(
        "<CREATE_SHIP_UNIT_DOC><SHIP_UNIT_SHIP_INFO_ROW><SHIP_UNIT_SHIP_INFO>"
        f"<CartonNumber>{carton}</CartonNumber><ShipVia>{via}</ShipVia><TrackingNumber>{trk}</TrackingNumber>"
        f"<LABEL><LabelURL>{url}</LabelURL></LABEL></SHIP_UNIT_SHIP_INFO></SHIP_UNIT_SHIP_INFO_ROW></CREATE_SHIP_UNIT_DOC>"))


def cancel_ok(carton):
    return ENV.format(op="CancelShipUnits", body=(
        f"<SHIP_UNIT_RESULT_DOC><SHIP_UNIT_RESULT_ROW><CartonNumber>{carton}</CartonNumber></SHIP_UNIT_RESULT_ROW>"
        "</SHIP_UNIT_RESULT_DOC>"))


T0 = dt.datetime(2026, 11, 1, 8, 0)


def responses(spark, rows):
    data = [(seq, kind, key, part, T0 + dt.timedelta(minutes=seq), payload) for seq, kind, key, part, payload in rows]
    return spark.createDataFrame(data, SCHEMAS["carrier_responses"])


def test_create_reply_shapes(spark):
    two_rows = ENV.format(op="CreateShipUnits", body=(
        "<CREATE_SHIP_UNIT_DOC>"
        "<SHIP_UNIT_SHIP_INFO_ROW><SHIP_UNIT_SHIP_INFO><CartonNumber>A1</CartonNumber><ShipVia>UE2D</ShipVia>"
        "<TrackingNumber>T1</TrackingNumber><LABEL><LabelURL>https://x/ERROR/1</LabelURL></LABEL>"
        "</SHIP_UNIT_SHIP_INFO></SHIP_UNIT_SHIP_INFO_ROW>"
        "<SHIP_UNIT_SHIP_INFO_ROW><ERROR><Number>2601</Number><Description>Dup &amp; more </Description>"
        "<CartonNumber>A2</CartonNumber></ERROR></SHIP_UNIT_SHIP_INFO_ROW>"
        "</CREATE_SHIP_UNIT_DOC>"))
    empty_doc = ENV.format(op="CreateShipUnits", body="<CREATE_SHIP_UNIT_DOC></CREATE_SHIP_UNIT_DOC>")
    df = responses(spark, [
        (1, "create", "A1", None, two_rows),
        (2, "create", "B", None, two_rows[:200]),
        (3, "create", "C", None, None),
        (4, "create", "D", None, ""),
        (5, "create", "E", None, empty_doc),
        (6, "create", "F", None, create_ok("F", url="ftp://not-http")),
    ])
    out = {(r.seq, r.row_no): r for r in rs.create_responses(df).collect()}
    assert set(out) == {(1, 1), (1, 2), (2, 0), (3, 0), (4, 0), (5, 0), (6, 1)}
    ok = out[(1, 1)]
    assert (ok.carton_number, ok.is_error, ok.success) == ("A1", False, True)
    err = out[(1, 2)]
    assert (err.carton_number, err.error_number, err.error_description, err.is_error, err.success) == (
        "A2", 2601, "Dup & more ", True, False)
    for k in [(2, 0), (3, 0), (4, 0), (5, 0)]:
        assert out[k].malformed and out[k].carton_number is None and out[k].is_error is None
    assert out[(6, 1)].success is False


def test_text_after_the_root_makes_a_reply_malformed(spark):
    good = create_ok("G1")
    df = responses(spark, [
        (1, "create", "G1", None, good),
        (2, "create", "G2", None, good + "  \n<!-- trailing comment --><?trace id?>"),
        (3, "create", "G3", None, good + "junk"),
        (4, "create", "G4", None, good + create_ok("G4")),
        (5, "create", "G5", None, good + "</soap:Envelope>"),
        (6, "create", "G6", None, "stray " + good),
    ])
    bad = {r.seq: r.malformed for r in rs.create_responses(df).collect()}
    assert bad == {1: False, 2: False, 3: True, 4: True, 5: True, 6: True}


def test_cancel_load_manifest_replies(spark):
    cancel_err = ENV.format(op="CancelShipUnits", body=(
        "<SHIP_UNIT_RESULT_DOC><ERROR><Number>2210</Number></ERROR></SHIP_UNIT_RESULT_DOC>"))
    load_ok = ENV.format(op="LoadShipUnits", body=(
        "<LOAD_SHIP_UNITS_DOC><TRAILER_INFO><TotalUnitCount>010</TotalUnitCount></TRAILER_INFO></LOAD_SHIP_UNITS_DOC>"))
    load_547 = ENV.format(op="LoadShipUnits", body="<LOAD_SHIP_UNITS_DOC><ERROR><Number>547</Number></ERROR></LOAD_SHIP_UNITS_DOC>")
    load_err = ENV.format(op="LoadShipUnits", body="<LOAD_SHIP_UNITS_DOC><ERROR><Number>12</Number></ERROR></LOAD_SHIP_UNITS_DOC>")
    man_ok = ENV.format(op="ManifestTrailer", body=(
        "<MANIFEST_RESULTS_DOC><TrailerNumber>TR1</TrailerNumber><TotalShipUnitCount>4</TotalShipUnitCount>"
        "<TotalWeight>28.17</TotalWeight><TotalErrorCount>0</TotalErrorCount></MANIFEST_RESULTS_DOC>"))
    man_two = ENV.format(op="ManifestTrailer", body=(
        "<MANIFEST_RESULTS_DOC><TrailerNumber>TR2</TrailerNumber><TotalErrorCount>1</TotalErrorCount>"
        "<REPORT><Type>MANIFEST</Type><ReportURL>https://r/1</ReportURL></REPORT>"
        "<REPORT><Type></Type></REPORT></MANIFEST_RESULTS_DOC>"))
    df = responses(spark, [
        (1, "cancel", "C1", None, cancel_ok("C1")),
        (2, "cancel", "C2", None, cancel_ok("c2")),
        (3, "cancel", "C3", None, cancel_err),
        (4, "cancel", "C4", None, "<broken"),
        (5, "load", "CS1", 1, load_ok),
        (6, "load", "CS1", 2, load_547),
        (7, "load", "CS1", 3, load_err),
        (8, "manifest", "CS1", None, man_ok),
        (9, "manifest", "CS2", None, man_two),
        (10, "manifest", "CS3", None, None),
    ])
    c = {r.seq: r for r in rs.cancel_responses(df).collect()}
    assert (c[1].result, c[1].success) == ("C1", True)
    assert (c[2].result, c[2].success) == ("c2", False)
    assert (c[3].result, c[3].success) == ("1", False)
    assert (c[4].malformed, c[4].result, c[4].success) == (True, None, False)
    ld = {r.seq: r for r in rs.load_responses(df).collect()}
    assert (ld[5].result, ld[5].error_number) == (10, None)
    assert (ld[6].result, ld[6].error_number) == (-547, 547)
    assert (ld[7].result, ld[7].error_number) == (0, 12)
    m = {r.seq: r for r in rs.manifest_responses(df).collect()}
    assert (m[8].is_error, m[8].units, str(m[8].weight), m[8].result) == (False, 4, "28.17", 0)
    assert m[10].malformed and m[10].is_error is None and m[10].result is None
    rep = sorted((r.seq, r.position, r.report_type, r.report_url) for r in rs.manifest_reports(df).collect())
    assert rep == [(8, 1, "CARRIER", "No URL in Response"), (9, 1, "MANIFEST", "https://r/1"), (9, 2, None, None)]


@pytest.mark.parametrize("c,expect", [(None, (None, 0)), (-6, (-6, 0)), (250, (None, 3))])
def test_load_progress_parts(spark, c, expect):
    loads = spark.createDataFrame(
        [(1, "CS9", 1, False, None, 100), (2, "CS9", 2, False, 547, -547), (3, "CS9", 3, False, None, 50)],
        "seq bigint, tc_shipment_id string, part_num int, malformed boolean, error_number int, result int",
    )
    invoiced = spark.createDataFrame([("CS9", c)], "tc_shipment_id string, result int")
    r = rs.load_progress(loads, invoiced, 100).collect()[0]
    assert (r.error_code, r.expected_parts) == expect
    if c == 250:
        assert (r.missing_parts, r.failed_parts, r.total_units, r.fully_loaded, r.complete) == (0, 0, 150, True, True)
    else:
        assert r.total_units == 0 and r.missing_parts == 0
        # A NULL count carries no error code, so nothing is outstanding.
        assert r.complete is (c is None)


def test_payload_check_agrees_with_an_xml_parser(spark):
    """Every mix of prolog, root and trailing text is malformed exactly when
    Python's XML parser rejects it.  The fragments are made up for the test."""
    import itertools
    import xml.etree.ElementTree as ET

    from cartonflow.sources import xmldocs as X

    prologs = ["", "<?xml version='1.0'?>", "<?xml version='1.0'?><!-- c -->\n", "<!-- c --><?pi a?>"]
    roots = ["<r><b>1</b></r>", "<p:r xmlns:p='urn:t'><r>2</r><b>1</b></p:r>", "<r a='1'/>", "<r><r/><b>1</b></r >"]
    tails = ["", " \n", "<!-- c -->", "<?pi x?>", "junk", "<r/>", "</r>", "<r><b>2</b></r>", "<?xml version='1.0'?><r/>",
             "<!-- c -->x", "<s/>"]
    payloads = [p + r + t for p, r, t in itertools.product(prologs, roots, tails)]

    def well_formed(s):
        try:
            ET.fromstring(s)
            return True
        except ET.ParseError:
            return False

    df = spark.createDataFrame([(s,) for s in payloads], "payload string")
    got = {r.payload: not r.bad for r in df.select(
        "payload", X.is_malformed(X.parse(F.col("payload"), X.st(("b", X.S)))).alias("bad")).collect()}
    assert got == {s: well_formed(s) for s in payloads}
