"""Command logs, spool headers and carton lists on made-up lines."""

from __future__ import annotations

import datetime as dt

from cartonflow.sources import ipc
from cartonflow.sources.tables import SCHEMAS, normalise


def files(spark, rows):
    return normalise(spark.createDataFrame(rows, SCHEMAS["ipc_files"]))


def test_command_log_scan_and_route(spark):
    p = "logs/h1/ipc_log_20261001.log"
    df = files(spark, [
        (p, 1, "20261001_0930 : Printer|8012300001|PRN1|"),
        (p, 2, " : LoadAndInvoice|CS00000001|0|\u0003"),
        (p, 3, " :"),
        (p, 4, ""),
        (p, 5, "no colon here"),
        (p, 6, "20261301_0000 : Printer||PRN1|"),
        (p, 7, "20261001_0931 : printer|8012300002|PRN1|\r\n"),
        (p, 8, "20261001_0932 :   CancelShipUnit|8012300003|0|\r\n"),
        (p, 9, "20261001_0933 : \t\u0003"),
        (p, 9, "20261001_0933 : \t\u0003"),
        ("spool/PRN1/job1.zpl", 1, "^FX|PPK_Label_2x4|8012300009|^FS"),
    ])
    scan = {r.line_no: r for r in ipc.command_log_scan(df).collect()}
    assert set(scan) == {1, 2, 6, 7, 8}
    assert scan[1].logged_at == dt.datetime(2026, 10, 1, 9, 30)
    assert scan[2].logged_at is None and scan[2].raw == "LoadAndInvoice|CS00000001|0|\u0003"
    assert scan[6].logged_at is None
    assert scan[8].raw == "CancelShipUnit|8012300003|0|\r\n"
    route = {r.line_no: r for r in ipc.command_route(df).collect()}
    assert (route[1].command, route[1].key, route[1].printer, route[1].accepted) == ("Printer", "8012300001", "PRN1", True)
    assert (route[2].command, route[2].key, route[2].printer, route[2].accepted) == ("LoadAndInvoice", "CS00000001", "0", True)
    assert (route[6].accepted, route[6].reject_reason, route[6].printer) == (False, "too_few_tokens", None)
    assert (route[7].accepted, route[7].reject_reason) == (False, "unknown_command")
    assert route[8].key == "8012300003"


def test_spool_route(spark):
    df = files(spark, [
        ("spool/P1/a.zpl", 1, "^FX|PPK_Label_2x4|8012300001|^FS"),
        ("spool/P1/a.zpl", 2, "^XA"),
        ("spool/P2/b.zpl", 1, "^FX|PPK_Label_2x4||^FS"),
        ("spool/P2/c.zpl", 1, "^FX|Other_Label|8012300003|^FS"),
        ("spool/P3/d.zpl", 1, "^XA"),
        ("spool/P3/e.zpl", 2, "^XA"),
        ("spool/P3/f.zpl", 1, "^FX ppk_label_2x4 8012300004"),
    ])
    got = {r.file_path: (r.printer, r.is_command, r.carton, r.command) for r in ipc.spool_route(df).collect()}
    assert got == {
        "spool/P1/a.zpl": ("P1", True, "8012300001", "Printer|8012300001|P1|"),
        "spool/P2/b.zpl": ("P2", True, "^FS", "Printer|^FS|P2|"),
        "spool/P2/c.zpl": ("P2", False, None, None),
        "spool/P3/d.zpl": ("P3", False, None, None),
        "spool/P3/f.zpl": ("P3", False, None, None),
    }


def test_explode_carton_list(spark):
    lists = spark.createDataFrame(
        [("P1", "A,B,A,"), ("P2", "A,,B,"), ("P3", ","), ("P4", " A ,B")], "pallet_id string, carton_list string"
    )
    got = sorted((r.pallet_id, r.position, r.tc_lpn_id) for r in ipc.explode_carton_list(lists).collect())
    assert got == [
        ("P1", 1, "A"), ("P1", 2, "B"), ("P1", 3, "A"),
        ("P2", 1, "A"), ("P2", 2, None), ("P2", 3, "B"),
        ("P4", 1, " A "), ("P4", 2, "B"),
    ]
