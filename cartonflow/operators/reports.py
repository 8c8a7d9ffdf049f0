"""Operational reports over labels, carrier replies, shipments and commands."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.functions.columns import first_non_blank, outbound_carton
from cartonflow.functions.ranking import next_event_time
from cartonflow.session import cut_lineage

# Relative accuracy of the approximate quantiles: rank error 1 / 10000.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def label_reprint_summary(docs: DataFrame) -> DataFrame:
    """Per day: label documents, cartons, cartons with several labels, prints."""
    labels = docs.filter(F.col("doc_type") == "1").withColumn("day", F.to_date("created_dttm"))
    per_carton = labels.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_dttm").alias("first_created")
    )
    multi = per_carton.filter(F.col("n") >= 2).groupBy(F.to_date("first_created").alias("day")).agg(
        F.count(F.lit(1)).alias("multi_label_cartons")
    )
    daily = labels.groupBy("day").agg(
        F.count(F.lit(1)).alias("label_docs"),
        F.countDistinct("object_id").alias("cartons"),
        F.sum("print_count").cast("bigint").alias("prints"),
    )
    return daily.join(multi, "day", "left").select(
        "day", "label_docs", "cartons",
        F.coalesce("multi_label_cartons", F.lit(0)).cast("bigint").alias("multi_label_cartons"),
        "prints",
    )


def carrier_error_summary(creates: DataFrame, cancels: DataFrame, loads: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per day, kind and error number: error rows and distinct keys, malformed as -1."""
    def errors(df: DataFrame, kind: str, is_err, num, key) -> DataFrame:
        return df.filter(F.col("malformed") | is_err).select(
            F.to_date("received_at").alias("day"),
            F.lit(kind).alias("kind"),
            F.when(F.col("malformed"), F.lit(-1)).otherwise(num).cast("int").alias("error_number"),
            key.alias("k"),
        )

    u = (
        errors(creates, "create", F.coalesce(F.col("is_error"), F.lit(False)), F.col("error_number"),
               F.coalesce("carton_number", "key"))
        .unionByName(errors(cancels, "cancel", F.coalesce(F.col("result") == "1", F.lit(False)),
                            F.col("error_number"), F.col("key")))
        .unionByName(errors(loads, "load", F.col("error_number").isNotNull(), F.col("error_number"), F.col("tc_shipment_id")))
        .unionByName(errors(manifests, "manifest", F.coalesce(F.col("is_error"), F.lit(False)), F.col("error_number"),
                            F.col("key")))
    )
    return u.groupBy("day", "kind", "error_number").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("k").alias("keys")
    )


def store_daily_volume(cartons: DataFrame, lines: DataFrame) -> DataFrame:
    """Shipped cartons, units, weight and declared value per store and ship day.

    ``lines`` are de-duplicated carton lines; they are summed per carton
    before the store join so no carton is multiplied by its lines.
    """
    shipped = cartons.filter(
        outbound_carton() & (F.col("lpn_facility_status") == config.CARTON_SHIPPED) & F.col("shipped_dttm").isNotNull()
    ).select("lpn_id", "d_facility_alias_id", F.to_date("shipped_dttm").alias("ship_day"), "weight")
    per = lines.join(shipped.select("lpn_id"), "lpn_id", "left_semi").groupBy("lpn_id").agg(
        F.sum("size_value").alias("units"),
        F.sum(F.coalesce(F.col("unit_price"), F.lit(0)) * F.col("size_value")).alias("value"),
    )
    j = shipped.join(per, "lpn_id", "left")
    return j.groupBy("d_facility_alias_id", "ship_day").agg(
        F.count(F.lit(1)).alias("cartons"),
        F.sum("units").cast("decimal(29,2)").alias("units"),
        F.sum("weight").cast("decimal(19,2)").alias("weight"),
        F.sum("value").cast("decimal(38,4)").alias("value"),
    )


def top_packs_by_units(cartons: DataFrame, lines: DataFrame, k: int = 20) -> DataFrame:
    """The k packs with most units in shipped cartons, with their share of all units."""
    shipped = cartons.filter(outbound_carton() & (F.col("lpn_facility_status") == config.CARTON_SHIPPED)).select("lpn_id")
    ln = lines.join(shipped, "lpn_id", "left_semi").filter(F.col("size_value").isNotNull())
    per = ln.groupBy("item_id").agg(F.sum("size_value").cast("decimal(29,2)").alias("units"))
    # Total units: one value, summed from the per-pack totals.
    total = per.agg(F.sum("units")).first()[0]
    top = per.orderBy(F.col("units").desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc(), F.col("item_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "item_id",
        "units",
        (F.col("units").cast("double") / F.lit(float(total) if total is not None else None).cast("double")).alias("share"),
    )


def trailer_dwell_quantiles(shipments: DataFrame, close_times: DataFrame) -> DataFrame:
    """Approximate quantiles of hours from trailer creation to first close, per carrier."""
    s = shipments.filter(F.col("shipment_status") == config.SHIPMENT_CLOSED).select(
        "tc_shipment_id", "created_dttm", first_non_blank("dsg_carrier_code", "assigned_carrier_code").alias("carrier")
    )
    j = s.join(close_times.filter(F.col("close_date_first").isNotNull()), "tc_shipment_id")
    hours = (F.unix_micros(F.col("close_date_first").cast("timestamp")) - F.unix_micros(F.col("created_dttm").cast("timestamp"))) / 3.6e9
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return j.groupBy("carrier").agg(F.count(F.lit(1)).alias("trailers"), q.alias("q")).select(
        "carrier", "trailers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def distinct_cartons_by_store(printers: DataFrame) -> DataFrame:
    """Print commands per store and an approximate count of distinct cartons."""
    key = F.col("key")
    store = F.when((F.length(key) == 10) & key.startswith("8"), F.substring(key, 2, 4)).otherwise(F.lit("other"))
    return printers.groupBy(store.alias("store")).agg(
        F.count(F.lit(1)).alias("commands"),
        F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_cartons"),
    )


def print_to_label_latency(printers: DataFrame, creates: DataFrame) -> DataFrame:
    """Minutes from a print command to the carton's next create reply, per printer.

    Commands and replies of a carton are merged into one time-ordered
    sequence; each command takes the earliest reply at or after it from the
    rows that follow, so no command-reply pairs are enumerated, and a carton
    with very many commands is spread over several partitions.
    """
    cmds = printers.filter(F.col("logged_at").isNotNull()).select(
        F.col("key").alias("k"), F.col("logged_at").alias("t"), F.lit(0).alias("is_reply"), "printer",
        F.lit(None).cast("timestamp_ntz").alias("reply_at"),
    )
    replies = creates.select(
        F.col("key").alias("k"), F.col("received_at").alias("t"), F.lit(1).alias("is_reply"),
        F.lit(None).cast("string").alias("printer"), F.col("received_at").alias("reply_at"),
    ).distinct()
    seq = cmds.unionByName(replies)
    nxt = next_event_time(seq, "k", "t", "is_reply", "reply_at", "next_reply").filter(
        (F.col("is_reply") == 0) & F.col("next_reply").isNotNull()
    )
    minutes = (F.unix_micros(F.col("next_reply").cast("timestamp")) - F.unix_micros(F.col("t").cast("timestamp"))) / 6.0e7
    q = F.percentile_approx(minutes, [0.5, 0.95], QUANTILE_ACCURACY)
    return nxt.groupBy("printer").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q")).select(
        "printer", "pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def printer_burst_rate(printers: DataFrame) -> DataFrame:
    """Print commands and distinct cartons per printer and clock minute."""
    p = printers.filter(F.col("logged_at").isNotNull())
    return p.groupBy("printer", F.date_trunc("minute", "logged_at").cast("timestamp_ntz").alias("minute")).agg(
        F.count(F.lit(1)).alias("commands"), F.countDistinct("key").alias("cartons")
    )


def lpn_root_resolve(cartons: DataFrame) -> DataFrame:
    """Outermost pallet of every LPN by following parent links.

    Pointer doubling: every unfinished id holds the id it reaches after
    2^k steps and the step count; each round composes that pointer with
    itself, so a chain of length L resolves in about log2(L) rounds.  Ids
    that finish leave the active set and serve as final jumps for the rest.
    After more than log2(n) rounds the ids still unfinished lead into a cycle.
    Ids with several rows follow the lowest lpn_id row.  Each round's active
    set is checkpointed, which keeps the plan from growing with the rounds.
    """
    spark = cartons.sparkSession
    one = cartons.groupBy("tc_lpn_id").agg(F.min_by("tc_parent_lpn_id", "lpn_id").alias("parent"))
    nodes = one.select(F.col("tc_lpn_id").alias("node"))
    start = one.select(
        F.col("tc_lpn_id").alias("node"),
        F.coalesce("parent", "tc_lpn_id").alias("end"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        F.col("parent").isNull().alias("done"),
    )
    state = _cut(start, spark)
    n = state.count()
    rounds = max(1, int(math.ceil(math.log2(n + 1))) + 1)
    finished = state.filter("done")
    active = state.filter("not done")
    for _ in range(rounds):
        if active.isEmpty():
            break
        jumps = finished.unionByName(active).select(
            F.col("node").alias("j_node"), F.col("end").alias("j_end"),
            F.col("steps").alias("j_steps"), F.col("done").alias("j_done"),
        )
        stepped = active.join(jumps, F.col("end") == F.col("j_node"), "left").select(
            "node",
            F.when(F.col("j_node").isNull(), F.col("end")).otherwise(F.col("j_end")).alias("end"),
            F.when(F.col("j_node").isNull(), F.col("steps")).otherwise(F.col("steps") + F.col("j_steps")).alias("steps"),
            (F.col("j_node").isNull() | F.col("j_done")).alias("done"),
        )
        stepped = _cut(stepped, spark)
        finished = _cut(finished.unionByName(stepped.filter("done")), spark)
        active = stepped.filter("not done")
    resolved = finished.unionByName(active)
    known = nodes.select(F.col("node").alias("end"), F.lit(True).alias("_known"))
    r = resolved.join(known, "end", "left")
    out = cartons.select("lpn_id", "tc_lpn_id").join(r, F.col("tc_lpn_id") == F.col("node"), "left")
    return out.select(
        "lpn_id",
        "tc_lpn_id",
        F.when(F.col("done"), F.col("end")).alias("root"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
        (F.col("done") & F.col("_known").isNull()).alias("dangling"),
        (~F.col("done")).alias("cycle"),
    )


def _cut(df: DataFrame, spark) -> DataFrame:
    return cut_lineage(df, "lpn_root_resolve")


# Reference statements in DuckDB SQL over the raw tables.
LABEL_REPRINT_SUMMARY_SQL = """
WITH l AS (SELECT *, CAST(created_dttm AS DATE) AS day FROM carrier_docs WHERE doc_type = '1'),
m AS (
  SELECT CAST(min(created_dttm) AS DATE) AS day, object_id FROM l GROUP BY object_id HAVING count(*) >= 2
)
SELECT l.day, count(*) AS label_docs, count(DISTINCT l.object_id) AS cartons,
       (SELECT count(*) FROM m WHERE m.day = l.day) AS multi_label_cartons,
       CAST(sum(print_count) AS BIGINT) AS prints
FROM l GROUP BY l.day
"""

STORE_DAILY_VOLUME_SQL = """
WITH s AS (
  SELECT lpn_id, d_facility_alias_id, CAST(shipped_dttm AS DATE) AS ship_day, weight FROM cartons
  WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O' AND lpn_facility_status = 90 AND shipped_dttm IS NOT NULL
), lines AS (SELECT DISTINCT lpn_detail_id, lpn_id, size_value, unit_price FROM carton_lines),
per AS (SELECT lpn_id, sum(size_value) AS units, sum(coalesce(unit_price, 0) * size_value) AS value FROM lines GROUP BY 1)
SELECT s.d_facility_alias_id, s.ship_day, count(*) AS cartons, CAST(sum(per.units) AS DECIMAL(29, 2)) AS units,
       CAST(sum(s.weight) AS DECIMAL(19, 2)) AS weight, CAST(sum(per.value) AS DECIMAL(38, 4)) AS value
FROM s LEFT JOIN per ON per.lpn_id = s.lpn_id
GROUP BY 1, 2
"""

TOP_PACKS_BY_UNITS_SQL = """
WITH lines AS (
  SELECT DISTINCT l.lpn_detail_id, l.item_id, l.size_value FROM carton_lines l
  JOIN cartons c ON c.lpn_id = l.lpn_id
  WHERE c.lpn_type = 1 AND c.inbound_outbound_indicator = 'O' AND c.lpn_facility_status = 90 AND l.size_value IS NOT NULL
), per AS (SELECT item_id, sum(size_value) AS units FROM lines GROUP BY 1),
tot AS (SELECT sum(size_value) AS t FROM lines)
SELECT CAST(row_number() OVER (ORDER BY units DESC, item_id) AS INTEGER) AS rank, item_id,
       CAST(units AS DECIMAL(29, 2)) AS units, CAST(units AS DOUBLE) / CAST(tot.t AS DOUBLE) AS share
FROM per, tot
ORDER BY units DESC, item_id
LIMIT 20
"""
