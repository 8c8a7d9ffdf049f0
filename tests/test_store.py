"""Versioned tables, idempotent appends and the writer lock."""

from __future__ import annotations

import tempfile

import pytest

from cartonflow.plans.store import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")


def test_append_skips_existing_keys(spark, store):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    store.append_outbox("box", a, ["k"])
    store.append_outbox("box", a, ["k"])
    out = store.append_outbox("box", b, ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_versions_are_new_folders_and_latest_wins(spark, store):
    assert store.current_version("t") is None
    store.publish("t", spark.createDataFrame([(1,)], "a int"))
    store.publish("t", spark.createDataFrame([(2,)], "a int"))
    assert store.current_version("t") == 2
    assert [r.a for r in store.read_current("t").collect()] == [2]
    # An uncommitted folder (no commit marker) is never current and never reused.
    store.write_text(store.version_path("t", 3) + "/part", "partial")
    assert store.current_version("t") == 2
    assert store.next_version("t") == 4


def test_lock_is_exclusive_and_released(store):
    with store.lock("t"):
        with pytest.raises(RuntimeError):
            with store.lock("t"):
                pass
    with store.lock("t"):
        pass


def test_lock_of_a_dead_run_runs_out(store):
    store.write_text(f"{store.root}/locks/t/1", "")
    with pytest.raises(RuntimeError):
        with store.lock("t"):
            pass
    with store.lock("t", lease_hours=0):
        pass


def test_append_with_null_key_parts(spark, store):
    a = spark.createDataFrame([("x", None), ("x", 1)], "k string, p int")
    store.append_outbox("nulls", a, ["k", "p"])
    out = store.append_outbox("nulls", a, ["k", "p"])
    assert sorted((r.k, r.p if r.p is not None else -1) for r in out.collect()) == [("x", -1), ("x", 1)]
