"""ASN backfill and reconciliation on made-up messages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartonflow.operators import asn
from cartonflow.plans import jobs
from cartonflow.plans.store import TableStore
from cartonflow.sources.tables import SCHEMAS, Tables

T = dt.datetime(2026, 11, 1)


def lpn_doc(*asns):
    """Made-up carton-level ASN: each asn is (shipment, [(lpn, [qty, ...]), ...])."""
    body = ""
    for sid, lpns in asns:
        body += f"<ASN><ShipmentID>{sid}</ShipmentID>"
        for lpn, qs in lpns:
            body += f"<LPN><LPNID>{lpn}</LPNID>"
            for q in qs:
                inner = "" if q is None else f"<ShippedAsnQuantity>{q}</ShippedAsnQuantity>"
                body += f"<LPNDetail><LPNDetailQuantity>{inner}</LPNDetailQuantity></LPNDetail>"
            body += "</LPN>"
        body += "</ASN>"
    return f"<tXML><Header><Source>WMS</Source></Header><Message>{body}</Message></tXML>"


def po_doc(sid, qtys):
    details = "".join(f"<ASNDetail><Quantity><ShippedQty>{q}</ShippedQty></Quantity></ASNDetail>" for q in qtys)
    return f"<tXML><Message><ASN><ShipmentID>{sid}</ShipmentID>{details}</ASN></Message></tXML>"


def messages(spark, rows):
    return spark.createDataFrame(
        [(i, typ, ref, rc, stored, T + dt.timedelta(hours=i), payload) for i, (typ, ref, rc, stored, payload) in enumerate(rows)],
        SCHEMAS["asn_messages"],
    )


def test_backfills(spark):
    df = messages(spark, [
        ("LPNLevelASN", None, 25, 1, lpn_doc(("CS1", [("L1", [1])]), ("CS2", []))),
        ("LPNLevelASN", "", 25, 1, "<tXML><Message></Message></tXML>"),
        ("LPNLevelASN", None, 25, 1, "<tXML><Message><ASN>"),
        ("LPNLevelASN", None, 0, 1, lpn_doc(("CS3", []))),
        ("lpnlevelasn", None, 25, 1, lpn_doc(("CS4", []))),
        ("POLevelASN", None, 25, 1, po_doc("CS5", [1])),
        ("POLevelASN", None, 25, 0, po_doc("CS6", [1])),
        ("POLevelASN", None, 25, 1, None),
        ("LPNLevelASN", None, 25, 1, "<other><Message><ASN><ShipmentID>CS7</ShipmentID></ASN></Message></other>"),
    ])
    p = asn.parsed_messages(df)
    assert {r.message_id: r.new_reference for r in asn.carton_asn_backfill(p).collect()} == {0: "CS1", 1: "ERROR", 2: "ERROR", 8: "ERROR"}
    assert {r.message_id: r.new_reference for r in asn.po_asn_backfill(p).collect()} == {5: "CS5", 7: None}


def test_reconcile_totals(spark):
    df = messages(spark, [
        # 0: two LPNs, one without details (not counted); quantities round half up
        ("LPNLevelASN", "CS1", 0, 1, lpn_doc(("CS1", [("L1", ["2.5", 3]), ("L2", [])]))),
        # 1: a resent copy counts again
        ("LPNLevelASN", "CS1", 0, 1, lpn_doc(("CS1", [("L1", ["2.5", 3])]))),
        # 2: two shipments in one message: rejected, adds nothing
        ("LPNLevelASN", "CS1", 0, 1, lpn_doc(("CS1", [("L9", [1])]), ("CS9", [("L8", [1])]))),
        # 3: unreadable: rejected
        ("LPNLevelASN", "CS1", 0, 1, "<tXML"),
        # 4: details with only NULL quantities make the total NULL
        ("LPNLevelASN", "CS2", 0, 1, lpn_doc(("CS2", [("L3", [None])]))),
        ("POLevelASN", "CS1", 0, 1, po_doc("CS1", [4, "5.5"])),
        ("POLevelASN", "CS1", 0, 1, po_doc("CS1", [1])),
    ])
    facts = asn.AsnFacts(df)
    keys = spark.createDataFrame(
        [("CS1", T - dt.timedelta(days=1), None), ("CS2", T - dt.timedelta(days=1), T + dt.timedelta(days=9))],
        "tc_shipment_id string, h timestamp_ntz, f timestamp_ntz",
    )
    r = {x.tc_shipment_id: x for x in facts.results(keys, ["h", "f"]).collect()}
    cs1 = r["CS1"]
    assert (cs1.h_asn_cartons, cs1.h_asn_qty, cs1.h_rejected, cs1.h_po_qty) == (2, Decimal(12), 2, Decimal(11))
    assert (cs1.f_asn_cartons, cs1.f_asn_qty, cs1.f_rejected, cs1.f_po_qty) == (0, Decimal(0), 0, Decimal(0))
    cs2 = r["CS2"]
    assert (cs2.h_asn_cartons, cs2.h_asn_qty) == (1, None)
    assert (cs2.f_asn_cartons, cs2.f_asn_qty) == (0, Decimal(0))


def test_later_runs_parse_only_new_payloads(spark, sf0001, monkeypatch, tmp_path):
    store = TableStore(spark, str(tmp_path))
    messages = Tables(spark, sf0001).asn_messages
    parsed, read = asn.parsed_messages, []

    def counted(new):
        read.append(new.count())
        return parsed(new)

    monkeypatch.setattr(asn, "parsed_messages", counted)
    late = F.col("message_id") % 5 == 0
    jobs.stored_message_totals(store, messages.where(~late))
    for _ in range(2):
        totals = jobs.stored_message_totals(store, messages)
    assert read == [messages.where(~late).count(), messages.where(late).count(), 0]
    monkeypatch.undo()
    whole = asn.message_totals(asn.backfilled(asn.parsed_messages(messages)))
    assert totals.count() == whole.count() and totals.exceptAll(whole).count() == 0
