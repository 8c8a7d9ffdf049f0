"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import functions as F

from cartonflow.operators import reports as rp
from cartonflow.plans import catalog
from cartonflow.sources import ipc
from cartonflow.sources.tables import Tables


def test_distinct_cartons_by_store(spark, sf001):
    t = Tables(spark, sf001)
    printers = ipc.accepted(ipc.command_route(t.ipc_files), "Printer")
    approx = {r.store: (r.commands, r.approx_cartons) for r in rp.distinct_cartons_by_store(printers).collect()}
    key = F.col("key")
    store = F.when((F.length(key) == 10) & key.startswith("8"), F.substring(key, 2, 4)).otherwise(F.lit("other"))
    exact = {r.store: (r.n, r.d) for r in printers.groupBy(store.alias("store")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("key").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for s, (n, d) in exact.items():
        assert approx[s][0] == n
        if d < 100:
            assert abs(approx[s][1] - d) <= 5
        else:
            assert abs(approx[s][1] - d) <= 0.05 * d


def _rank_ok(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n + 1


def test_trailer_dwell_quantiles(spark, sf001):
    out = {r.carrier: r for r in catalog.trailer_dwell_quantiles(spark, sf001).collect()}
    t = Tables(spark, sf001)
    from cartonflow.operators import shipments as sh

    close = sh.shipment_close_times(t.shipments, t.activity_log).filter(F.col("close_date_first").isNotNull())
    s = t.shipments.filter(F.col("shipment_status") == 80).join(close, "tc_shipment_id")
    rows = s.select(
        F.coalesce(F.col("dsg_carrier_code"), F.col("assigned_carrier_code")).alias("carrier"), "created_dttm", "close_date_first"
    ).collect()
    by = {}
    for r in rows:
        by.setdefault(r.carrier, []).append((r.close_date_first - r.created_dttm) / dt.timedelta(hours=1))
    assert by.keys() == out.keys()
    for c, vals in by.items():
        assert out[c].trailers == len(vals)
        for q, v in ((0.5, out[c].p50), (0.9, out[c].p90), (0.99, out[c].p99)):
            assert _rank_ok(vals, q, v, 0.01), (c, q, v)


def test_print_to_label_latency_pairs(spark, sf001):
    out = {r.printer: r for r in catalog.print_to_label_latency(spark, sf001).collect()}
    t = Tables(spark, sf001)
    printers = ipc.accepted(ipc.command_route(t.ipc_files), "Printer").filter(F.col("logged_at").isNotNull())
    replies = t.carrier_responses.filter(F.col("kind") == "create").select("key", "received_at")
    # Brute force per command: earliest reply at or after it (small sample only).
    pairs = printers.join(replies, "key").filter(F.col("received_at") >= F.col("logged_at")).groupBy(
        "file_path", "line_no", "printer", "logged_at"
    ).agg(F.min("received_at").alias("nx"))
    exact = {}
    for r in pairs.collect():
        exact.setdefault(r.printer, []).append((r.nx - r.logged_at) / dt.timedelta(minutes=1))
    assert exact.keys() == out.keys()
    for p, vals in exact.items():
        assert out[p].pairs == len(vals)
        assert _rank_ok(vals, 0.5, out[p].p50, 0.01) and _rank_ok(vals, 0.95, out[p].p95, 0.01)
