"""Carton routing: carrier lookups, service resolution, labels and load batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.functions.columns import is_blank, not_blank, outbound_carton, site_of
from cartonflow.functions.ranking import skew_safe_rank

# wms_codes is a small configuration table (a few hundred rows), so its
# subsets are broadcast explicitly; every other join is left to the planner.


def ship_via_codes(wms_codes: DataFrame) -> DataFrame:
    return wms_codes.filter(F.col("code_set") == "SHIP_VIA").select(
        F.col("code_key").alias("ship_via"), "carrier_code"
    )


def ship_via_matches(wms_codes: DataFrame) -> DataFrame:
    """Per ship via: number of SHIP_VIA rows and the carrier of a single one."""
    return ship_via_codes(wms_codes).groupBy("ship_via").agg(
        F.count(F.lit(1)).cast("int").alias("match_count"),
        F.max("carrier_code").alias("_carrier"),
    ).select(
        "ship_via",
        "match_count",
        F.when(F.col("match_count") == 1, F.col("_carrier")).alias("carrier_code"),
    )


def ship_via_carrier(cartons: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Carrier of every ship via seen on cartons or in the SHIP_VIA codes."""
    used = cartons.filter(not_blank("ship_via")).select("ship_via").distinct()
    known = ship_via_codes(wms_codes).filter(not_blank("ship_via")).select("ship_via")
    vias = used.union(known).distinct()
    m = ship_via_matches(wms_codes)
    j = vias.join(m, "ship_via", "left")
    n = F.coalesce(F.col("match_count"), F.lit(0)).cast("int")
    return j.select(
        "ship_via",
        n.alias("match_count"),
        "carrier_code",
        ((n == 1) & F.coalesce(F.col("carrier_code") == "UPS", F.lit(False))).alias("is_ups"),
    )


def _alt_ship_via(wms_codes: DataFrame) -> DataFrame:
    return (
        wms_codes.filter((F.col("code_set") == "ALT_SHIP_VIA") & (F.col("carrier_code") == "UPS"))
        .groupBy(F.col("code_key").alias("alt_key"), F.col("site").alias("alt_site"))
        .agg(F.count(F.lit(1)).alias("alt_n"), F.first("code_value").alias("alt_value"))
    )


def _store_ship_via(wms_codes: DataFrame) -> DataFrame:
    return (
        wms_codes.filter((F.col("code_set") == "STORE_SHIP_VIA") & (F.col("carrier_code") == "UPS"))
        .groupBy(F.col("code_key").alias("store_key"), F.col("site").alias("store_site"))
        .agg(F.first("code_value").alias("store_value"), F.lit(True).alias("store_hit"))
    )


def carton_per_id(cartons: DataFrame) -> DataFrame:
    """One row per distinct ``tc_lpn_id`` with its outbound row, if exactly one."""
    ob = outbound_carton()
    row = F.struct("lpn_facility_status", "ship_via", "misc_instr_code_5", "d_facility_alias_id")
    return cartons.groupBy("tc_lpn_id").agg(
        F.count(F.when(ob, 1)).alias("n_outbound"),
        F.max_by(F.when(ob, row), F.when(ob, F.col("lpn_id"))).alias("o"),
    )


def resolve_ship_via(cartons: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Effective carrier service for every carton id.

    The first deciding rule wins: no outbound row -> ERRR; status 50 LOAD,
    90 SHPD, other status above 51 ERRR; an international code stays; a
    known UPS ship via stays; otherwise start from DFLT, take the site's UPS
    alternate, let a store override replace it (even with NULL), translate
    international UPS codes and turn NULL into DFLT.  Lookups that match
    several rows, or a ship via with no or several carrier rows, reject.
    """
    return routed_cartons(cartons, wms_codes).select("tc_lpn_id", "ship_via", "rejected")


def routed_cartons(cartons: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Effective service of every carton id as ``resolve_ship_via`` gives it, and why a carton has none.

    ``fault`` is set where a single outbound carton is rejected or left at
    DFLT; ``own_via``, ``site`` and ``store`` are the carton's own values.
    """
    per = carton_per_id(cartons)
    sv = ship_via_matches(wms_codes).withColumnRenamed("ship_via", "sv_key")
    alt = _alt_ship_via(wms_codes)
    store = _store_ship_via(wms_codes)
    o = F.col("o")
    via = o["ship_via"]
    site = site_of(o["misc_instr_code_5"])
    lookup = F.when(is_blank(via), F.lit("DFLT")).otherwise(via)
    j = (
        per.select("tc_lpn_id", "n_outbound", "o", site.alias("site"), lookup.alias("lookup"))
        .join(sv, F.col("o.ship_via") == F.col("sv_key"), "left")
        .join(alt, (F.col("lookup") == F.col("alt_key")) & (F.col("site") == F.col("alt_site")), "left")
        .join(
            store,
            (F.col("o.d_facility_alias_id") == F.col("store_key")) & (F.col("site") == F.col("store_site")),
            "left",
        )
    )
    status = o["lpn_facility_status"]
    n_sv = F.coalesce(F.col("match_count"), F.lit(0))
    after_alt = F.when(F.col("alt_n") == 1, F.col("alt_value")).otherwise(F.lit("DFLT"))
    after_store = F.when(F.col("store_hit").isNotNull(), F.col("store_value")).otherwise(after_alt)
    translated = F.coalesce(
        F.create_map(*[F.lit(x) for kv in config.INTL_UPS_TRANSLATION.items() for x in kv])[after_store],
        after_store,
        F.lit("DFLT"),
    )

    def yes(c):
        return F.coalesce(c, F.lit(False))

    single = F.col("n_outbound") == 1
    by_status = yes(status.isin(50, 90) | (status > 51))
    intl = yes(via.isin(*config.INTERNATIONAL_SHIP_VIAS))
    known_via = not_blank(via) & (n_sv == 1)
    ups_via = known_via & yes(F.col("carrier_code") == "UPS")
    bad_via = not_blank(via) & (n_sv != 1)
    bad_alt = yes(F.col("alt_n") > 1)
    rejected = (F.col("n_outbound") > 1) | (
        single & ~by_status & ~intl & (bad_via | (~ups_via & bad_alt))
    )
    value = (
        F.when(F.col("n_outbound") == 0, F.lit("ERRR"))
        .when(status == 50, F.lit("LOAD"))
        .when(status == 90, F.lit("SHPD"))
        .when(status > 51, F.lit("ERRR"))
        .when(intl, via)
        .when(ups_via, via)
        .otherwise(translated)
    )
    rejected = yes(rejected)
    unused = (F.coalesce("alt_n", F.lit(0)) != 1) & F.col("store_hit").isNull()
    fault = (
        F.when(~single, None)
        .when(rejected & bad_via, F.when(n_sv == 0, "no_carrier").otherwise("several_carriers"))
        .when(rejected, "several_alternates")
        .when(value == "DFLT", F.when(unused, "no_alternate").otherwise("default_set"))
    )
    return j.select(
        "tc_lpn_id",
        F.when(rejected, F.lit(None).cast("string")).otherwise(value).alias("ship_via"),
        rejected.alias("rejected"),
        fault.alias("fault"),
        F.when(not_blank(via), via).alias("own_via"),
        "site",
        o["d_facility_alias_id"].alias("store"),
    )


def routing_fault_report(cartons: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Gaps and conflicts in the routing codes, with the cartons and stores that each one stops.

    A ship via with no carrier or several is a fault at every site, so its
    rows have no ``site``.
    """
    stopped = routed_cartons(cartons, wms_codes).filter("fault is not null")
    site = F.when(~F.col("fault").isin("no_carrier", "several_carriers"), F.col("site"))
    # Cartons are counted per store first, so that one frequent fault isn't one task.
    per_store = stopped.groupBy("fault", F.col("own_via").alias("ship_via"), site.alias("site"), "store").agg(F.count("*").alias("n"))
    return per_store.groupBy("fault", "ship_via", "site").agg(F.sum("n").alias("cartons"), F.count("store").alias("stores"))


def service_mix_by_site(cartons: DataFrame, resolved: DataFrame) -> DataFrame:
    """Cartons per site, original ship via and resolved service."""
    per = carton_per_id(cartons).select(
        "tc_lpn_id",
        F.when(F.col("n_outbound") > 0, site_of(F.col("o.misc_instr_code_5"))).otherwise(F.lit("AV")).alias("site"),
        F.col("o.ship_via").alias("original_ship_via"),
    )
    j = per.join(resolved, "tc_lpn_id")
    return j.groupBy("site", "original_ship_via", F.col("ship_via").alias("resolved_ship_via"), "rejected").agg(
        F.countDistinct("tc_lpn_id").alias("cartons")
    )


def latest_label(cartons: DataFrame, carrier_docs: DataFrame) -> DataFrame:
    """Current label reference per carton id.

    Newest live label (doc type 1, status below 99) by document id, even when
    its URL is NULL; else the single outbound carton's tracking number, else
    its id; else '0'.
    """
    labels = carrier_docs.filter(F.col("doc_type") == "1")
    live = labels.filter(F.col("stat_code") < 99).groupBy(F.col("object_id").alias("tc_lpn_id")).agg(
        F.max_by("doc_url", "doc_id").alias("live_url"), F.lit(True).alias("has_live")
    )
    ob = outbound_carton()
    per = cartons.groupBy("tc_lpn_id").agg(
        F.count(F.when(ob, 1)).alias("n_outbound"),
        F.max(F.when(ob, F.col("tracking_nbr"))).alias("tracking_nbr"),
    )
    ids = cartons.select("tc_lpn_id").union(labels.select(F.col("object_id").alias("tc_lpn_id"))).distinct()
    j = ids.join(live, "tc_lpn_id", "left").join(per, "tc_lpn_id", "left")
    return j.select(
        "tc_lpn_id",
        F.when(F.col("has_live").isNotNull(), F.col("live_url"))
        .when(F.col("n_outbound") == 1, F.when(not_blank("tracking_nbr"), F.col("tracking_nbr")).otherwise(F.col("tc_lpn_id")))
        .otherwise(F.lit("0"))
        .alias("label"),
    )


def invoiced_carton_count(shipments: DataFrame, cartons: DataFrame) -> DataFrame:
    """Shipped outbound cartons per shipment, or the sentinel codes.

    -8 unknown shipment; the shipped count when above 0; else -6 when any
    outbound carton is loaded, -5 when any outbound carton exists; else NULL.
    """
    ob = outbound_carton()
    st = F.col("lpn_facility_status")
    per = cartons.filter(F.col("tc_shipment_id").isNotNull()).groupBy("tc_shipment_id").agg(
        F.count(F.when(ob & (st == config.CARTON_SHIPPED), 1)).alias("shipped"),
        F.count(F.when(ob & (st == config.CARTON_LOADED), 1)).alias("loaded"),
        F.count(F.when(ob, 1)).alias("outbound"),
    )
    known = shipments.select("tc_shipment_id", F.lit(True).alias("known")).dropDuplicates(["tc_shipment_id"])
    j = per.join(known, "tc_shipment_id", "full")
    return j.select(
        "tc_shipment_id",
        F.when(F.col("known").isNull(), F.lit(-8))
        .when(F.col("shipped") > 0, F.col("shipped"))
        .when(F.col("loaded") > 0, F.lit(-6))
        .when(F.col("outbound") > 0, F.lit(-5))
        .cast("int")
        .alias("result"),
    )


def load_batch_size(wms_codes: DataFrame) -> int:
    """Configured cartons per load request: characters 5-8 of the WSP flags.

    One value read from the small code table; the default applies when the
    code is missing or not a positive number.
    """
    wsp = wms_codes.filter(F.col("code_set") == "SYS_C_WSP").select(
        F.trim(F.substring(F.col("misc_flags"), 5, 4)).try_cast("int").alias("n")
    )
    n = wsp.agg(F.min(F.when(F.col("n") > 0, F.col("n")))).first()[0]
    return int(n) if n else config.DEFAULT_LOAD_BATCH_SIZE


def load_batches(cartons: DataFrame, wms_codes: DataFrame) -> DataFrame:
    """Load part of every loadable carton: ``ceil(rank / n)`` within its shipment.

    The rank is by ``tc_lpn_id`` in binary order; equal ids share a rank.
    Ranking is skew-safe, so one huge trailer does not land in one task.
    """
    eligible = cartons.filter(
        (F.col("tc_company_id") == 1)
        & (F.col("inbound_outbound_indicator") == "O")
        & (F.col("lpn_facility_status") >= config.CARTON_LOADED)
        & F.col("tc_shipment_id").isNotNull()
    ).select("lpn_id", "tc_lpn_id", "tc_shipment_id")
    ranked = skew_safe_rank(eligible, "tc_shipment_id", "tc_lpn_id", "rank")
    n = load_batch_size(wms_codes)
    return ranked.select(
        "lpn_id",
        "tc_lpn_id",
        "tc_shipment_id",
        F.ceil(F.col("rank") / F.lit(n)).cast("int").alias("part_num"),
    )


ERROR_KIND = {
    "ERRR": "generic", "DFLT": "generic", "CLSD": "generic", "NSTR": "generic", "LTLR": "generic",
    "LOAD": "loaded", "SHPD": "shipped", "INTL": "intl",
}


def label_decision(commands: DataFrame, resolved: DataFrame, labels: DataFrame) -> DataFrame:
    """Action per print command: error label, upgrade, reuse, create or refetch."""
    # An id that is not a carton at all resolves to ERRR and has label '0'.
    j = (
        commands.select("file_path", "line_no", F.col("key").alias("tc_lpn_id"), "printer")
        .join(resolved.select("tc_lpn_id", F.col("ship_via").alias("_v"), F.lit(True).alias("_known")), "tc_lpn_id", "left")
        .join(labels.select("tc_lpn_id", F.col("label").alias("_url"), F.lit(True).alias("_has_label")), "tc_lpn_id", "left")
        .withColumn("v", F.when(F.col("_known").isNull(), F.lit("ERRR")).otherwise(F.col("_v")))
        .withColumn("label_url", F.when(F.col("_has_label").isNull(), F.lit("0")).otherwise(F.col("_url")))
    )
    v = F.col("v")
    url = F.col("label_url")
    kind_map = F.create_map(*[F.lit(x) for kv in ERROR_KIND.items() for x in kv])
    by_via = v.isNull() | v.isin(*ERROR_KIND) | (v == "UGRD")
    no_label = url.isNull() | (url == "0")
    decision = (
        F.when(v.isNull() | v.isin(*ERROR_KIND), F.lit("error"))
        .when(v == "UGRD", F.lit("upgrade"))
        .when(no_label, F.lit("error"))
        .when(url.startswith("http"), F.lit("reuse"))
        .when(url == F.col("tc_lpn_id"), F.lit("create"))
        .otherwise(F.lit("refetch"))
    )
    kind = F.when(v.isNull(), F.lit("generic")).when(v.isin(*ERROR_KIND), kind_map[v]).when(
        ~by_via & no_label, F.lit("generic")
    )
    return j.select(
        "file_path",
        "line_no",
        "tc_lpn_id",
        "printer",
        v.alias("resolved_ship_via"),
        "label_url",
        decision.alias("decision"),
        F.when(~by_via & no_label, F.lit(2)).cast("int").alias("error_code"),
        kind.alias("error_kind"),
    )


# Reference statements in DuckDB SQL over the raw tables.
INVOICED_CARTON_COUNT_SQL = """
WITH ids AS (
  SELECT NULLIF(tc_shipment_id, '') AS id FROM shipments
  UNION SELECT NULLIF(tc_shipment_id, '') FROM cartons
), c AS (
  SELECT tc_shipment_id AS id,
         count(*) FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O' AND lpn_facility_status = 90) AS shipped,
         count(*) FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O' AND lpn_facility_status = 50) AS loaded,
         count(*) FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O') AS outbound
  FROM cartons GROUP BY 1
)
SELECT ids.id AS tc_shipment_id,
       CAST(CASE WHEN NOT EXISTS (SELECT 1 FROM shipments s WHERE s.tc_shipment_id = ids.id) THEN -8
                 WHEN c.shipped > 0 THEN c.shipped WHEN c.loaded > 0 THEN -6 WHEN c.outbound > 0 THEN -5 END AS INTEGER) AS result
FROM ids LEFT JOIN c ON c.id = ids.id
WHERE ids.id IS NOT NULL
"""

LATEST_LABEL_SQL = """
WITH ids AS (
  SELECT NULLIF(tc_lpn_id, '') AS id FROM cartons
  UNION SELECT NULLIF(object_id, '') FROM carrier_docs WHERE doc_type = '1'
), live AS (
  SELECT object_id AS id, arg_max_null(NULLIF(doc_url, ''), doc_id) AS url FROM carrier_docs
  WHERE doc_type = '1' AND stat_code < 99 GROUP BY 1
), ob AS (
  SELECT tc_lpn_id AS id, count(*) AS n, max(NULLIF(tracking_nbr, '')) AS trk FROM cartons
  WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O' GROUP BY 1
)
SELECT ids.id AS tc_lpn_id,
       CASE WHEN live.id IS NOT NULL THEN live.url
            WHEN ob.n = 1 THEN coalesce(ob.trk, ids.id)
            ELSE '0' END AS label
FROM ids LEFT JOIN live ON live.id = ids.id LEFT JOIN ob ON ob.id = ids.id
WHERE ids.id IS NOT NULL
"""

SHIP_VIA_CARRIER_SQL = """
WITH sv AS (SELECT code_key, NULLIF(carrier_code, '') AS carrier_code FROM wms_codes WHERE code_set = 'SHIP_VIA'),
vias AS (
  SELECT NULLIF(code_key, '') AS v FROM sv UNION SELECT NULLIF(ship_via, '') FROM cartons
), m AS (SELECT code_key, count(*) AS n, max(carrier_code) AS carrier FROM sv GROUP BY 1)
SELECT vias.v AS ship_via, CAST(coalesce(m.n, 0) AS INTEGER) AS match_count,
       CASE WHEN m.n = 1 THEN m.carrier END AS carrier_code,
       coalesce(m.n = 1 AND m.carrier = 'UPS', false) AS is_ups
FROM vias LEFT JOIN m ON m.code_key = vias.v
WHERE vias.v IS NOT NULL
"""

LOAD_BATCHES_SQL = """
WITH n AS (
  SELECT coalesce(min(TRY_CAST(trim(substr(misc_flags, 5, 4)) AS INTEGER)), 100) AS size
  FROM wms_codes WHERE code_set = 'SYS_C_WSP'
), e AS (
  SELECT lpn_id, tc_lpn_id, tc_shipment_id,
         rank() OVER (PARTITION BY tc_shipment_id ORDER BY tc_lpn_id COLLATE "C") AS r
  FROM cartons
  WHERE tc_company_id = 1 AND inbound_outbound_indicator = 'O' AND lpn_facility_status >= 50
    AND NULLIF(tc_shipment_id, '') IS NOT NULL
)
SELECT lpn_id, tc_lpn_id, tc_shipment_id, CAST(ceil(r / n.size) AS INTEGER) AS part_num FROM e, n
"""

RESOLVE_SHIP_VIA_SQL = """
WITH c AS (SELECT *, NULLIF(ship_via, '') AS via FROM cartons),
per AS (
  SELECT NULLIF(tc_lpn_id, '') AS id,
         count(*) FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O') AS n_out,
         arg_max(lpn_facility_status, lpn_id) FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O') AS status,
         arg_max(via, lpn_id) FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O') AS via,
         arg_max(CASE WHEN misc_instr_code_5 IN ('GE', 'GW') THEN misc_instr_code_5 ELSE 'AV' END, lpn_id)
           FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O') AS site,
         arg_max(d_facility_alias_id, lpn_id) FILTER (WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O') AS store
  FROM c GROUP BY 1
), sv AS (SELECT code_key, count(*) AS n, max(carrier_code) AS carrier FROM wms_codes WHERE code_set = 'SHIP_VIA' GROUP BY 1),
alt AS (
  SELECT code_key, site, count(*) AS n, max(NULLIF(code_value, '')) AS v
  FROM wms_codes WHERE code_set = 'ALT_SHIP_VIA' AND carrier_code = 'UPS' GROUP BY 1, 2
), st AS (
  SELECT code_key, site, max(NULLIF(code_value, '')) AS v
  FROM wms_codes WHERE code_set = 'STORE_SHIP_VIA' AND carrier_code = 'UPS' GROUP BY 1, 2
), j AS (
  SELECT per.*, coalesce(sv.n, 0) AS sv_n, sv.carrier, alt.n AS alt_n, alt.v AS alt_v, st.code_key AS st_hit, st.v AS st_v
  FROM per
  LEFT JOIN sv ON sv.code_key = per.via
  LEFT JOIN alt ON alt.code_key = coalesce(per.via, 'DFLT') AND alt.site = per.site
  LEFT JOIN st ON st.code_key = per.store AND st.site = per.site
), d AS (
  SELECT id,
         CASE
           WHEN n_out = 0 THEN 'ERRR'
           WHEN n_out > 1 THEN '#REJ'
           WHEN status = 50 THEN 'LOAD'
           WHEN status = 90 THEN 'SHPD'
           WHEN status > 51 THEN 'ERRR'
           WHEN via IN ('UTST', 'UTSA', 'UCEX', 'UCST') THEN via
           WHEN via IS NOT NULL AND sv_n <> 1 THEN '#REJ'
           WHEN via IS NOT NULL AND carrier = 'UPS' THEN via
           WHEN alt_n > 1 THEN '#REJ'
           ELSE coalesce(
             CASE WHEN st_hit IS NOT NULL THEN
                    CASE st_v WHEN 'IUE1' THEN 'UE1D' WHEN 'IUE2' THEN 'UE2D' WHEN 'IUEG' THEN 'UEGD'
                              WHEN 'IUW1' THEN 'UW1D' WHEN 'IUW2' THEN 'UW2D' WHEN 'IUWG' THEN 'UWGD'
                              WHEN 'IUA1' THEN 'UA1D' WHEN 'IUA2' THEN 'UA2D' WHEN 'IUAG' THEN 'UAGD' ELSE st_v END
                  ELSE
                    CASE coalesce(CASE WHEN alt_n = 1 THEN alt_v ELSE 'DFLT' END, 'DFLT')
                      WHEN 'IUE1' THEN 'UE1D' WHEN 'IUE2' THEN 'UE2D' WHEN 'IUEG' THEN 'UEGD'
                      WHEN 'IUW1' THEN 'UW1D' WHEN 'IUW2' THEN 'UW2D' WHEN 'IUWG' THEN 'UWGD'
                      WHEN 'IUA1' THEN 'UA1D' WHEN 'IUA2' THEN 'UA2D' WHEN 'IUAG' THEN 'UAGD'
                      ELSE CASE WHEN alt_n = 1 THEN alt_v ELSE 'DFLT' END END
             END, 'DFLT')
         END AS v
  FROM j
)
SELECT id AS tc_lpn_id, CASE WHEN v = '#REJ' THEN NULL ELSE v END AS ship_via, v = '#REJ' AS rejected FROM d
WHERE id IS NOT NULL
"""


SERVICE_MIX_BY_SITE_SQL = """
WITH r AS (""" + RESOLVE_SHIP_VIA_SQL + """),
o AS (
  SELECT NULLIF(tc_lpn_id, '') AS id, count(*) AS n,
         arg_max(CASE WHEN misc_instr_code_5 IN ('GE', 'GW') THEN misc_instr_code_5 ELSE 'AV' END, lpn_id) AS site,
         arg_max(NULLIF(ship_via, ''), lpn_id) AS via
  FROM cartons WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O' GROUP BY 1
)
SELECT coalesce(o.site, 'AV') AS site, o.via AS original_ship_via, r.ship_via AS resolved_ship_via, r.rejected,
       count(DISTINCT r.tc_lpn_id) AS cartons
FROM r LEFT JOIN o ON o.id = r.tc_lpn_id
GROUP BY 1, 2, 3, 4
"""
