"""Shipment-history maintenance: the cycle against its steps, and step rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartonflow.operators import history as hi
from cartonflow.operators import shipments as sh
from cartonflow.sources.tables import Tables
from tests.conftest import data_dir, rows_of

H = list(sh.HISTORY_COLUMNS)


def _facts(t: Tables, as_of: dt.datetime) -> hi.HistoryFacts:
    return hi.HistoryFacts(
        t.shipments, t.cartons, t.carton_lines, t.item_bom, t.activity_log, t.wms_codes, t.asn_messages, as_of=as_of
    )


def _replace(table, changed):
    changed = changed.select(*H)
    out = table.join(changed.select("tc_shipment_id"), "tc_shipment_id", "left_anti").select(*H).unionByName(changed)
    # Each step reads the previous table twice; materialise to keep plans small.
    return out.checkpoint(eager=True)


def _step_by_step(history, hf, strict):
    h = history.select(*H)
    h = _replace(h, hi.history_insert_new(h, hf))
    h = _replace(h, hi.history_cancel(h, hf))
    h = _replace(h, hi.history_refresh_open(h, hf))
    h = _replace(h, hi.history_close(h, hf))
    h = _replace(h, hi.history_refresh_closed(h, hf))
    h = _replace(h, hi.history_invoice(h, hf, strict=strict))
    h = _replace(h, hi.history_reverify(h, hf, strict=strict))
    h = _replace(h, hi.history_final_refresh(h, hf))
    return h


@pytest.mark.parametrize(
    "folder,as_of,strict",
    [
        ("sf0.01", dt.datetime(2026, 12, 1, 6, 0), False),
        ("sf0.01", dt.datetime(2026, 12, 1, 6, 0), True),
        ("sf0.01", dt.datetime(2026, 10, 12, 1, 30), False),
        ("odd", dt.datetime(2026, 12, 1, 6, 0), False),
        ("odd", dt.datetime(2026, 11, 20, 1, 15), True),
    ],
)
def test_cycle_equals_steps_one_at_a_time(spark, folder, as_of, strict):
    t = Tables(spark, os.path.join(data_dir(), folder))
    hf = _facts(t, as_of)
    cycle = rows_of(hi.history_cycle(t.shipment_history, hf, strict=strict), H)
    steps = rows_of(_step_by_step(t.shipment_history, hf, strict), H)
    assert len(cycle) == len(steps)
    assert cycle == steps


def test_final_refresh_only_in_hour_one(spark, sf001):
    t = Tables(spark, sf001)
    assert hi.history_final_refresh(t.shipment_history, _facts(t, dt.datetime(2026, 12, 1, 6, 0))).count() == 0


def test_strict_mode_holds_rows_at_82(spark, sf001):
    t = Tables(spark, sf001)
    hf = _facts(t, dt.datetime(2026, 12, 1, 6, 0))
    loose = {r.tc_shipment_id: r for r in hi.history_reverify(t.shipment_history, hf).collect()}
    strict = {r.tc_shipment_id: r for r in hi.history_reverify(t.shipment_history, hf, strict=True).collect()}
    assert loose.keys() == strict.keys()
    for k, r in strict.items():
        if r.carton_check_passed is False:
            assert r.shipment_status == 82 and r.invoice_verified == "K"
            assert loose[k].shipment_status in (84, 85)


def test_every_history_row_survives_the_cycle(spark, sf001):
    t = Tables(spark, sf001)
    out = hi.history_cycle(t.shipment_history, _facts(t, dt.datetime(2026, 12, 1, 6, 0)))
    ids = {r[0] for r in out.select("tc_shipment_id").collect()}
    before = {r[0] for r in t.shipment_history.select("tc_shipment_id").collect()}
    new = {r[0] for r in t.shipments.join(t.shipment_history, "tc_shipment_id", "left_anti").select("tc_shipment_id").collect()}
    assert ids == before | new
    assert out.groupBy("tc_shipment_id").count().filter(F.col("count") > 1).count() == 0


def test_verified_shipments_add_no_rows_to_the_joins(spark, sf001):
    t = Tables(spark, sf001)
    as_of = dt.datetime(2026, 12, 1, 6, 0)
    hit = hi.affected_shipments(t.shipment_history, t.shipments, hi.cond_any(as_of))
    every = t.shipments.count()
    assert 0 < hit.count() < every
    lines = lambda history: _facts(t, as_of).limited_to(hi.affected_shipments(history, t.shipments, hi.cond_any(as_of))).inputs[1].count()
    done = t.shipment_history.withColumn("shipment_status", F.when(F.col("shipment_status") > 80, F.lit(85)).otherwise(F.col("shipment_status")))
    assert lines(done) < lines(t.shipment_history) < t.carton_lines.count()


def test_failed_carton_check_leaves_no_purchase_order_quantity(spark, sf001):
    t = Tables(spark, sf001)
    hf = _facts(t, dt.datetime(2026, 12, 1, 6, 0))
    for rows in (hi.history_invoice(t.shipment_history, hf), hi.history_reverify(t.shipment_history, hf)):
        failed = rows.filter("carton_check_passed = false")
        assert failed.count() > 0
        assert failed.filter("shipment_status = 85 and nominal_qty <> 0").count() == 0


def test_cycle_reads_no_purchase_orders_for_rows_stored_at_81_and_82(spark, sf001):
    t = Tables(spark, sf001)
    stored = t.shipment_history.filter("shipment_status in (81, 82)").select("tc_shipment_id")
    state = hi.history_cycle_state(t.shipment_history, _facts(t, dt.datetime(2026, 12, 1, 6, 0))).join(stored, "tc_shipment_id", "left_semi")
    failed = state.filter("carton_check_passed = false and ev_reverify").select("r.shipment_status", "r.nominal_qty", "ck_po_qty").collect()
    assert failed and all(r.ck_po_qty == 0 and (r.shipment_status == 84 or r.nominal_qty == 0) for r in failed)
