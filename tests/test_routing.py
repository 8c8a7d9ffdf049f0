"""Routing rules and labels on small hand-made tables (all values made up)."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cartonflow.operators import routing as ro
from cartonflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 11, 1)


def carton(lpn_id, tc, status=None, via=None, site=None, store="0001", typ=1, io="O", ref=None, route=1):
    return (lpn_id, tc, None, ref, "CS1", 1, 1, typ, io, status, via, None, site, "DC01", store, 1, route,
            None, None, None, T0, None, None)


def codes(spark, rows):
    data = [(i, cs, key, site, carrier, value, None, None, T0) for i, (cs, key, site, carrier, value) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["wms_codes"])


def test_resolve_cascade(spark):
    cartons = spark.createDataFrame([
        carton(1, "A", status=50),                       # loaded
        carton(2, "B", status=90),                       # shipped
        carton(3, "C", status=52),                       # other status above 51
        carton(4, "D", status=51, via="UTST"),           # international stays
        carton(5, "E", via="UPX1"),                      # single UPS ship via stays
        carton(6, "F", via="NOPE"),                      # unknown ship via: rejected
        carton(7, "G", via="FDX1", site="GE"),           # non-UPS: alternate for GE
        carton(8, "H", site="GW", store="0002"),         # blank via, store override to NULL -> DFLT
        carton(9, "I", site="XX"),                       # blank via, site AV, alternate IUE1 -> UE1D
        carton(10, "J", via="DUP1", site="GE"),          # two alternates: rejected
        carton(11, "K", typ=2),                          # pallet only: no outbound carton -> ERRR
        carton(12, "L"), carton(13, "L"),                # two outbound rows: rejected
    ], SCHEMAS["cartons"])
    wms = codes(spark, [
        ("SHIP_VIA", "UPX1", None, "UPS", "L1"),
        ("SHIP_VIA", "FDX1", None, "FDEG", "L2"),
        ("SHIP_VIA", "DUP1", None, "FDEG", "L3"),
        ("ALT_SHIP_VIA", "FDX1", "GE", "UPS", "UW2D"),
        ("ALT_SHIP_VIA", "DFLT", "AV", "UPS", "IUE1"),
        ("ALT_SHIP_VIA", "DFLT", "GW", "UPS", "UEGD"),
        ("ALT_SHIP_VIA", "DUP1", "GE", "UPS", "UW1D"),
        ("ALT_SHIP_VIA", "DUP1", "GE", "UPS", "UW3D"),
        ("STORE_SHIP_VIA", "0002", "GW", "UPS", None),
    ])
    got = {r.tc_lpn_id: (r.ship_via, r.rejected) for r in ro.resolve_ship_via(cartons, wms).collect()}
    assert got == {
        "A": ("LOAD", False), "B": ("SHPD", False), "C": ("ERRR", False), "D": ("UTST", False),
        "E": ("UPX1", False), "F": (None, True), "G": ("UW2D", False), "H": ("DFLT", False),
        "I": ("UE1D", False), "J": (None, True), "K": ("ERRR", False), "L": (None, True),
    }
    faults = {tuple(r) for r in ro.routing_fault_report(cartons, wms).collect()}
    assert faults == {("no_carrier", "NOPE", None, 1, 1), ("several_alternates", "DUP1", "GE", 1, 1), ("default_set", None, "GW", 1, 1)}


def test_label_decision_rules(spark):
    cmds = spark.createDataFrame(
        [("f", i, k, "P1") for i, k in enumerate(["E", "U", "R", "C", "X", "Z", "N"])],
        "file_path string, line_no bigint, key string, printer string",
    )
    resolved = spark.createDataFrame(
        [("E", "LOAD", False), ("U", "UGRD", False), ("R", "UE2D", False), ("C", "UE2D", False),
         ("X", "UE2D", False), ("Z", "UE2D", False), ("N", None, True)],
        "tc_lpn_id string, ship_via string, rejected boolean",
    )
    labels = spark.createDataFrame(
        [("E", "x"), ("U", "x"), ("R", "https://l/1"), ("C", "C"), ("X", "1Z999"), ("Z", "0"), ("N", "x")],
        "tc_lpn_id string, label string",
    )
    got = {r.tc_lpn_id: (r.decision, r.error_code, r.error_kind) for r in ro.label_decision(cmds, resolved, labels).collect()}
    assert got == {
        "E": ("error", None, "loaded"), "U": ("upgrade", None, None), "R": ("reuse", None, None),
        "C": ("create", None, None), "X": ("refetch", None, None), "Z": ("error", 2, "generic"),
        "N": ("error", None, "generic"),
    }


def test_lpn_root_resolve_brute_force(spark):
    from cartonflow.operators.reports import lpn_root_resolve

    # Made-up links: chains, a dangling parent, a self loop and a two-cycle feeding a chain.
    links = [("A", "B"), ("B", "C"), ("C", None), ("D", "Z"), ("E", "E"), ("F", "G"), ("G", "F"), ("H", "F"),
             ("I", None), ("J", "A")]
    rows = [carton(i + 1, tc, status=10) for i, (tc, _) in enumerate(links)]
    rows = [r[:2] + (p,) + r[3:] for r, (_, p) in zip(rows, links)]
    df = spark.createDataFrame(rows, SCHEMAS["cartons"])
    parent = dict(links)

    def walk(x):
        seen, cur, steps = {x}, x, 0
        while parent.get(cur) is not None:
            cur = parent[cur]
            steps += 1
            if cur in seen:
                return None, None, False, True
            seen.add(cur)
        return cur, steps, cur not in parent, False

    got = {r.tc_lpn_id: (r.root, r.depth, r.dangling, r.cycle) for r in lpn_root_resolve(df).collect()}
    assert got == {tc: walk(tc) for tc, _ in links}
