"""New-store set-up: store system codes and carton-id counters.

Both steps add only what is missing, so running them again adds nothing.
The inserted rows are returned; they are the record of each fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow.functions.columns import is_number

STORE_TYPE_BITS = 64
STORE_CODE_TYPE = "537"


def store_codes(wms_codes: DataFrame) -> DataFrame:
    return wms_codes.filter(F.col("code_set") == "SYS_S_537")


def store_code_backfill(facilities: DataFrame, wms_codes: DataFrame, alias: str | None = None) -> DataFrame:
    """Store system code for each operational store alias of four numeric characters."""
    cand = facilities.filter(
        (F.col("facility_type_bits") == STORE_TYPE_BITS)
        & (F.col("is_operational") == 1)
        & (F.length("facility_alias_id") == 4)
        & is_number("facility_alias_id")
    )
    if alias is not None:
        cand = cand.filter(F.col("facility_alias_id") == alias)
    have = store_codes(wms_codes).select(F.col("code_key").alias("facility_alias_id"))
    new = cand.join(have, "facility_alias_id", "left_anti")
    a = F.col("facility_alias_id")
    return new.select(
        a.alias("code_id"),
        F.lit("S").alias("rec_type"),
        F.lit(STORE_CODE_TYPE).alias("code_type"),
        F.concat(F.lit("Store "), a, F.lit(" Nextup")).alias("code_desc"),
        F.concat(F.lit("Store "), a).alias("short_desc"),
        "facility_id",
    )


def counter_candidates(codes: DataFrame, counters: DataFrame, alias: str | None = None) -> DataFrame:
    """Distinct store codes (code, description) that still need a counter."""
    c = codes.filter((F.length("code") == 4) & is_number("code") & F.col("descr").startswith("Store"))
    if alias is not None:
        c = c.filter(F.col("code") == alias)
    have = counters.select(F.col("code_key").alias("pfx_field"))
    return (
        c.select("code").distinct()
        .withColumn("pfx_field", F.concat(F.lit("8"), F.col("code")))
        .join(have, "pfx_field", "left_anti")
    )


def counters_for(cand: DataFrame) -> DataFrame:
    return cand.select(
        F.col("code").alias("rec_type_id"),
        "pfx_field",
        F.lit(5).alias("pfx_len"),
        F.lit(1).alias("start_nbr"),
        F.lit(99999).alias("end_nbr"),
        F.lit(1).alias("curr_nbr"),
        F.lit(5).alias("nbr_len"),
        F.lit(1).alias("incr_value"),
        F.lit("Y").alias("repeat_range"),
    )


def store_counter_backfill(wms_codes: DataFrame, alias: str | None = None) -> DataFrame:
    """A counter (prefix 8 + store, 1 to 99999) for each store code without one."""
    codes = store_codes(wms_codes).select(F.col("code_key").alias("code"), F.col("code_desc").alias("descr"))
    counters = wms_codes.filter(F.col("code_set") == "COUNTER")
    return counters_for(counter_candidates(codes, counters, alias))


def store_provisioning(facilities: DataFrame, wms_codes: DataFrame, alias: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New codes, new counters, and the per-counter report of one set-up run."""
    new_codes = store_code_backfill(facilities, wms_codes, alias)
    existing = store_codes(wms_codes).select(F.col("code_key").alias("code"), F.col("code_desc").alias("descr"))
    added = new_codes.select(F.col("code_id").alias("code"), F.col("short_desc").alias("descr"))
    counters = wms_codes.filter(F.col("code_set") == "COUNTER")
    new_counters = counters_for(counter_candidates(existing.unionByName(added), counters, alias))
    report = new_counters.join(
        new_codes.select(F.col("code_id").alias("rec_type_id"), F.lit(True).alias("_new")), "rec_type_id", "left"
    ).select("rec_type_id", "pfx_field", F.coalesce("_new", F.lit(False)).alias("new_code"))
    return new_codes, new_counters, report


# Reference statements in DuckDB SQL over the raw tables.
STORE_CODE_BACKFILL_SQL = """
SELECT facility_alias_id AS code_id, 'S' AS rec_type, '537' AS code_type,
       'Store ' || facility_alias_id || ' Nextup' AS code_desc, 'Store ' || facility_alias_id AS short_desc, facility_id
FROM facilities f
WHERE facility_type_bits = 64 AND is_operational = 1 AND length(facility_alias_id) = 4
  AND regexp_full_match(facility_alias_id, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*')
  AND NOT EXISTS (SELECT 1 FROM wms_codes w WHERE w.code_set = 'SYS_S_537' AND w.code_key = f.facility_alias_id)
"""

STORE_COUNTER_BACKFILL_SQL = """
SELECT DISTINCT code_key AS rec_type_id, '8' || code_key AS pfx_field, 5 AS pfx_len, 1 AS start_nbr, 99999 AS end_nbr,
       1 AS curr_nbr, 5 AS nbr_len, 1 AS incr_value, 'Y' AS repeat_range
FROM wms_codes s
WHERE code_set = 'SYS_S_537' AND length(code_key) = 4
  AND regexp_full_match(code_key, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*')
  AND starts_with(code_desc, 'Store')
  AND NOT EXISTS (SELECT 1 FROM wms_codes c WHERE c.code_set = 'COUNTER' AND c.code_key = '8' || s.code_key)
"""
