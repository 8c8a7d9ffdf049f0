"""Inputs that once gave wrong results or stopped a job."""

from __future__ import annotations

from pyspark.sql import functions as F
from cartonflow.operators.requests import audit_key
from cartonflow.sources import ipc, xmldocs


def test_long_white_space_around_a_document(spark):
    blank = "\n" * 30_000
    rows = [(f"{blank}<a><b>1</b></a>{blank}<!-- {'x' * 30_000} -->", True), (f"<a/>{blank}<b/>", False)]
    found = spark.createDataFrame(rows, "payload string, clean boolean").select("clean", xmldocs.ends_cleanly(F.col("payload")).alias("found"))
    assert all(r["clean"] == r["found"] for r in found.collect())


def test_log_times_ignore_the_session_zone(spark):
    line = spark.createDataFrame([("logs/a/1", 1, "20260308_0230 : Printer|8|p|")], "file_path string, line_no long, line string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert ipc.command_log_scan(line).select(F.col("logged_at").cast("string")).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_load_key_is_cut_after_the_part_is_added(spark):
    rows = spark.createDataFrame([("CS00000870", 12)], "key string, part int")
    assert rows.select(audit_key(F.lit("load"), F.col("key"), F.col("part"))).first()[0] == 8701
