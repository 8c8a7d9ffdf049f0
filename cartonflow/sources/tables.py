"""Declared schemas and typed reads of the warehouse extract.

Every table is read under an explicit schema, never inferred.  The extract
keeps empty strings, which the source system treats as NULL, so every reader
turns ``''`` into NULL and leaves all other values byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartonflow.functions.columns import blank_to_null

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "facilities": _schema(
        ("facility_alias_id", S), ("facility_id", L), ("facility_name", S),
        ("facility_type_bits", I), ("is_operational", I), ("address_1", S),
        ("address_2", S), ("city", S), ("state_prov", S), ("postal_code", S),
        ("country_code", S), ("store_name", S), ("ship_contact", S),
        ("ship_address_1", S), ("ship_city", S), ("ship_postal_code", S),
        ("return_contact_first", S), ("return_contact_surname", S),
        ("shippoint_id", S), ("return_store", S), ("static_route_id", L),
    ),
    "wms_codes": _schema(
        ("code_row_id", L), ("code_set", S), ("code_key", S), ("site", S),
        ("carrier_code", S), ("code_value", S), ("code_desc", S),
        ("misc_flags", S), ("mod_date_time", TS),
    ),
    "item_bom": _schema(
        ("item_id_hdr", L), ("item_id_dtl", L), ("quantity_dtl", _dec(9, 2)),
        ("unit_weight_dtl", _dec(13, 4)), ("item_name", S), ("commodity_code", S),
        ("description", S), ("primary_uom", S), ("primary_conv", _dec(9, 6)),
        ("secondary_uom", S), ("secondary_conv", _dec(9, 6)),
    ),
    "cartons": _schema(
        ("lpn_id", L), ("tc_lpn_id", S), ("tc_parent_lpn_id", S),
        ("tc_reference_lpn_id", S), ("tc_shipment_id", S), ("tc_company_id", I),
        ("order_id", L), ("lpn_type", I), ("inbound_outbound_indicator", S),
        ("lpn_facility_status", I), ("ship_via", S), ("tracking_nbr", S),
        ("misc_instr_code_5", S), ("o_facility_alias_id", S),
        ("d_facility_alias_id", S), ("d_facility_id", L), ("static_route_id", L),
        ("weight", _dec(9, 2)), ("estimated_weight", _dec(9, 2)),
        ("shipped_dttm", TS), ("last_updated_dttm", TS),
        ("carton_units", _dec(9, 2)), ("summary_ship_via", S),
    ),
    "carton_lines": _schema(
        ("lpn_detail_id", L), ("lpn_id", L), ("item_id", L),
        ("size_value", _dec(9, 2)), ("distribution_order_dtl_id", L),
        ("cntry_of_orgn", S), ("unit_price", _dec(9, 2)),
    ),
    "shipments": _schema(
        ("shipment_id", L), ("tc_shipment_id", S), ("shipment_status", I),
        ("bill_of_lading_number", S), ("trailer_number", S),
        ("dsg_carrier_code", S), ("assigned_carrier_code", S),
        ("assigned_ship_via", S), ("d_facility_id", L), ("lane_name", S),
        ("static_route_id", L), ("created_dttm", TS), ("last_updated_dttm", TS),
        ("invoiced_lpn_count", I),
    ),
    "shipment_history": _schema(
        ("tc_shipment_id", S), ("shipment_id", L), ("shipment_status", I),
        ("bol", S), ("trailer_number", S), ("carrier", S), ("ship_via", S),
        ("destination", L), ("invoice_verified", S), ("last_updated_dttm", TS),
        ("business_partner_id", S), ("route_alias_id", S), ("cartons", L),
        ("weight", _dec(28, 6)), ("quantity", _dec(28, 4)),
        ("nominal_qty", _dec(19, 2)), ("close_date_first", TS),
        ("close_date_last", TS), ("invoice_date", TS),
    ),
    "activity_log": _schema(
        ("tran_id", L), ("tran_type", S), ("tran_code", S), ("menu_optn_name", S),
        ("ref_field_1", S), ("whse", S), ("user_id", S), ("mod_date_time", TS),
    ),
    "asn_messages": _schema(
        ("message_id", L), ("msg_type", S), ("reference_id", S),
        ("result_code", I), ("is_msg_stored", I), ("created_dttm", TS),
        ("payload", S),
    ),
    "carrier_docs": _schema(
        ("doc_id", L), ("object_id", S), ("ship_via", S), ("doc_type", S),
        ("doc_url", S), ("print_count", I), ("stat_code", I),
        ("created_dttm", TS), ("last_updated_dttm", TS),
        ("last_updated_source", S),
    ),
    "carrier_responses": _schema(
        ("seq", L), ("kind", S), ("key", S), ("part_num", I),
        ("received_at", TS), ("payload", S),
    ),
    "ipc_files": _schema(("file_path", S), ("line_no", L), ("line", S)),
}

# Columns that identify a row of each table.
IDENTITY: dict[str, tuple[str, ...]] = {
    "facilities": ("facility_alias_id",),
    "wms_codes": ("code_row_id",),
    "item_bom": ("item_id_hdr", "item_id_dtl"),
    "cartons": ("lpn_id",),
    "carton_lines": ("lpn_detail_id",),
    "shipments": ("shipment_id",),
    "shipment_history": ("tc_shipment_id",),
    "activity_log": ("tran_id",),
    "asn_messages": ("message_id",),
    "carrier_docs": ("doc_id",),
    "carrier_responses": ("seq",),
    "ipc_files": ("file_path", "line_no"),
}

TABLES = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def normalise(df: DataFrame) -> DataFrame:
    """Turn every empty string into NULL; leave every other value as it is."""
    return df.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table under its declared schema, without normalising."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed, normalised read of one warehouse table."""
    return normalise(read_raw(spark, base, name))


class Tables:
    """Lazy, cached-by-name access to the tables under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def warehouse_scan(cartons: DataFrame, keys: Iterable[str] | None = None) -> DataFrame:
    """Cartons, optionally limited to the given ``tc_lpn_id`` values.

    ``keys`` is a list of exact ids; NULL never matches.  The list is turned
    into an ``isin`` predicate, which the Parquet reader can use to skip row
    groups.  Without keys every row is returned unchanged.
    """
    if keys is None:
        return cartons
    keys = [k for k in keys if k is not None]
    return cartons.filter(F.col("tc_lpn_id").isin(keys))


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work (XML parsing) evenly over tasks, whatever the input's splits are."""
    return df.hint("rebalance")


def codes(wms_codes: DataFrame, code_set: str) -> DataFrame:
    return wms_codes.filter(F.col("code_set") == code_set)


# Reference statement of the typed carton read in DuckDB SQL.
WAREHOUSE_SCAN_SQL = """
SELECT lpn_id, NULLIF(tc_lpn_id, '') AS tc_lpn_id, NULLIF(tc_parent_lpn_id, '') AS tc_parent_lpn_id,
       NULLIF(tc_reference_lpn_id, '') AS tc_reference_lpn_id, NULLIF(tc_shipment_id, '') AS tc_shipment_id,
       tc_company_id, order_id, lpn_type, NULLIF(inbound_outbound_indicator, '') AS inbound_outbound_indicator,
       lpn_facility_status, NULLIF(ship_via, '') AS ship_via, NULLIF(tracking_nbr, '') AS tracking_nbr,
       NULLIF(misc_instr_code_5, '') AS misc_instr_code_5, NULLIF(o_facility_alias_id, '') AS o_facility_alias_id,
       NULLIF(d_facility_alias_id, '') AS d_facility_alias_id, d_facility_id, static_route_id, weight, estimated_weight,
       shipped_dttm, last_updated_dttm, carton_units, NULLIF(summary_ship_via, '') AS summary_ship_via
FROM cartons
"""
