"""Carrier request generation: addresses, customs data and request documents.

Each builder works on whole tables and returns typed columns next to the
rendered XML, one row per carton, pallet list, shipment batch or trailer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonflow import config
from cartonflow.functions.columns import digits_only, first_non_blank, not_blank, outbound_carton
from cartonflow.functions.ranking import skew_safe_rank
from cartonflow.functions.xmlgen import el, envelope, node, text
from cartonflow.operators.shipments import distinct_lines

INTL = config.INTERNATIONAL_SHIP_VIAS
ADDRESS_FIELDS = ("company_name", "individual_name", "street_address", "address_1", "city", "state", "zip", "country")


# ---------------------------------------------------------------- addresses

def delivery_address(facilities: DataFrame, company_prefix: str = config.DEFAULT_COMPANY_PREFIX) -> DataFrame:
    """Facility address with the store's own fields laid over it one by one."""
    return facilities.select(
        "facility_alias_id",
        F.coalesce(
            F.when(not_blank("store_name"), F.col("store_name")),
            F.concat(F.lit(company_prefix), F.col("facility_alias_id")),
        ).alias("company_name"),
        F.col("ship_contact").alias("individual_name"),
        first_non_blank("ship_address_1", "address_1").alias("street_address"),
        F.col("address_2").alias("address_1"),
        first_non_blank("ship_city", "city").alias("city"),
        F.col("state_prov").alias("state"),
        first_non_blank("ship_postal_code", "postal_code").alias("zip"),
        F.when(F.col("country_code") == "CA", F.lit("CANADA")).otherwise(F.lit("UNITED STATES")).alias("country"),
        # The carrier gateway reads the phone number field as the postal code.
        first_non_blank("ship_postal_code", "postal_code").alias("phone_number"),
    )


def return_address(facilities: DataFrame) -> DataFrame:
    """Return address: the ship point's return store, else the destination itself."""
    src = facilities.select(
        F.col("facility_alias_id").alias("src_alias"),
        F.col("facility_name").alias("src_name"),
        F.col("return_contact_first").alias("src_first"),
        F.col("return_contact_surname").alias("src_surname"),
        F.col("address_1").alias("src_a1"),
        F.col("address_2").alias("src_a2"),
        F.col("city").alias("src_city"),
        F.col("state_prov").alias("src_state"),
        F.col("postal_code").alias("src_zip"),
        F.col("country_code").alias("src_country"),
    )
    d = facilities.select("facility_alias_id", "return_store")
    ret = d.join(src, F.col("return_store") == F.col("src_alias"), "left").select(
        "facility_alias_id", *[F.col(c).alias("r_" + c) for c in src.columns]
    )
    own = src.withColumnRenamed("src_alias", "facility_alias_id")
    j = ret.join(own, "facility_alias_id", "left")
    use_ret = F.col("r_src_alias").isNotNull()

    def pick(c: str) -> Column:
        return F.when(use_ret, F.col("r_" + c)).otherwise(F.col(c))

    return j.select(
        "facility_alias_id",
        F.when(use_ret, F.col("r_src_alias")).otherwise(F.col("facility_alias_id")).alias("source_alias"),
        pick("src_name").alias("company_name"),
        F.concat(F.coalesce(pick("src_first"), F.lit("")), F.lit(" "), F.coalesce(pick("src_surname"), F.lit(""))).alias(
            "individual_name"
        ),
        F.lit(None).cast("string").alias("address_code"),
        pick("src_a1").alias("street_address"),
        pick("src_a2").alias("address_1"),
        pick("src_city").alias("city"),
        pick("src_state").alias("state"),
        pick("src_zip").alias("zip"),
        pick("src_country").alias("country_code"),
    )


# ---------------------------------------------------------------- customs

def distinct_carton_lines(carton_lines: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Carton lines without repeated extract rows (copies are exact), clustered by carton."""
    return distinct_lines(carton_lines, columns or tuple(carton_lines.columns))


def declared_value(cartons: DataFrame, carton_lines: DataFrame) -> DataFrame:
    """Per carton: sum of (price, NULL as 0) times units over distinct lines."""
    lines = distinct_carton_lines(carton_lines, ("size_value", "unit_price")).join(
        cartons.select("lpn_id"), "lpn_id", "left_semi"
    )
    v = lines.groupBy("lpn_id").agg(
        F.sum(F.coalesce(F.col("unit_price"), F.lit(0)) * F.col("size_value")).cast("decimal(29,4)").alias("value")
    )
    return cartons.select("lpn_id", "tc_lpn_id").join(v, "lpn_id", "left")


def intl_cartons(cartons: DataFrame) -> DataFrame:
    return cartons.filter(outbound_carton() & F.col("ship_via").isin(*INTL))


ITEM_ORDER = (
    "lpn_detail_id", "item_id_dtl", "commodity_code", "item_name", "quantity_dtl", "unit_weight_dtl",
    "primary_uom", "primary_conv", "secondary_uom", "secondary_conv", "description",
)


def customs_items(cartons: DataFrame, carton_lines: DataFrame, item_bom: DataFrame) -> DataFrame:
    """One customs item per carton line and pack component of international cartons."""
    return priced_customs_items(intl_cartons(cartons), carton_lines, item_bom).drop("unit_price")


def priced_customs_items(cartons: DataFrame, carton_lines: DataFrame, item_bom: DataFrame) -> DataFrame:
    """Customs items of all given cartons, with the ``unit_price`` of their order line."""
    c = cartons.select("lpn_id")
    lines = distinct_carton_lines(
        carton_lines, ("item_id", "size_value", "cntry_of_orgn", "unit_price")
    ).join(c, "lpn_id", "left_semi")
    j = lines.join(item_bom, F.col("item_id") == F.col("item_id_hdr"))
    # The bill of materials may repeat a component with other tariff data, so
    # every column takes part in the order to keep the numbering stable.  A
    # struct orders field by field with NULLs first.  The numbering spreads
    # one carton over several tasks, so a very large carton is not one task.
    j = skew_safe_rank(
        j.withColumn("_item_order", F.struct(*[F.col(c) for c in ITEM_ORDER])), "lpn_id", "_item_order", "item_no",
        distinct=True,
    )
    size = F.col("size_value")
    qty = F.ceil(size * F.col("primary_conv")).cast("bigint")
    sec = F.when(F.col("secondary_conv").isNotNull(), F.ceil(size * F.col("secondary_conv")).cast("bigint")).otherwise(qty)
    weight = F.round(size * F.col("quantity_dtl") * F.col("unit_weight_dtl") * F.lit(0.0625).cast("decimal(5,4)"), 4)
    return j.select(
        "lpn_id",
        "item_no",
        "lpn_detail_id",
        "item_id_dtl",
        "commodity_code",
        "item_name",
        F.col("cntry_of_orgn").alias("origin"),
        qty.alias("quantity"),
        "primary_uom",
        sec.alias("secondary_quantity"),
        F.coalesce("secondary_uom", "primary_uom").alias("secondary_uom"),
        weight.cast("decimal(20,4)").alias("weight"),
        (F.col("unit_price") * size).cast("decimal(19,4)").alias("amount"),
        "unit_price",
    )


# ---------------------------------------------------------------- documents

ADDRESS_TAGS = (
    ("AddressCode", "address_code"), ("CompanyName", "company_name"), ("IndividualName", "individual_name"),
    ("StreetAddress", "street_address"), ("Address1", "address_1"), ("City", "city"), ("State", "state"),
    ("ZIPCode", "zip"), ("Country", "country"), ("PhoneNumber", "phone_number"),
)


def _address_el(prefix: str, cls: str, columns: set[str]) -> Column:
    """``ADDRESS`` element from columns named ``prefix + field``; absent fields stay empty."""
    kids = [el(cls, "Class")]
    for tag, field in ADDRESS_TAGS:
        name = prefix + field
        kids.append(el(F.col(name) if name in columns else F.lit(None).cast("string"), tag))
    return F.struct(*kids)


def _ship_unit_fields(ship_via: Column, extra_after_via: list[Column] | None = None,
                      last: list[Column] | None = None, before_via: list[Column] | None = None) -> list[Column]:
    return [
        el(F.col("carton_number"), "CartonNumber"),
        el(F.col("distribution_center"), "DistributionCenter"),
        el(F.col("order_number"), "OrderNumber"),
        el(text(F.col("quantity")), "Quantity"),
        el(text(F.col("estimated_weight")), "EstimatedWeight"),
        el(config.BILLING_ACCOUNT_ID, "BillingAccountID"),
        el(config.SHIP_UNIT_STATUS, "Status"),
        *(before_via or []),
        el(text(F.col("weight")), "Weight"),
        el(ship_via, "ShipVia"),
        *(extra_after_via or []),
        *(last or []),
    ]


def _create_envelope(session_id: Column, units: Column) -> Column:
    op = node(
        "wtm:CreateShipUnits",
        node(
            "wtm:CreateShipUnitsParams",
            node("CREATE_SHIP_UNITS_PARAMS", units.alias("SHIP_UNIT"), el(config.LABEL_OUTPUT_FILE_TYPE, "LabelOutputFileType")),
        ),
    )
    return envelope(session_id, op)


def _request_base(cartons: DataFrame, facilities: DataFrame, distribution_center: str, company_prefix: str) -> DataFrame:
    addr = delivery_address(facilities, company_prefix)
    addr = addr.select(F.col("facility_alias_id").alias("d_facility_alias_id"), *[F.col(c).alias("da_" + c) for c in addr.columns[1:]])
    ob = cartons.filter(outbound_carton())
    return ob.join(addr, "d_facility_alias_id", "left").select(
        "*",
        F.col("tc_lpn_id").alias("carton_number"),
        F.lit(distribution_center).alias("distribution_center"),
        F.col("order_id").cast("string").alias("order_number"),
        F.col("carton_units").alias("quantity"),
    )


DELIVERY_COLUMNS = {"da_" + c for c in ("company_name", "individual_name", "street_address", "address_1", "city",
                                          "state", "zip", "country", "phone_number")}
RETURN_COLUMNS = {"ra_" + c for c in ("address_code", "company_name", "individual_name", "street_address",
                                      "address_1", "city", "state", "zip")} | {"ra_country"}


def _domestic_unit(ship_via: Column, label: Column | None = None) -> Column:
    extra = [node("DataXML", el(label, "Label4By2"))] if label is not None else []
    return F.struct(
        *_ship_unit_fields(ship_via, last=extra),
        _address_el("da_", "DELIVER_TO", DELIVERY_COLUMNS).alias("ADDRESS"),
    )


def route_of(tc_lpn_id: Column, ship_via: Column, intl_first: bool = False) -> Column:
    pallet = F.coalesce(tc_lpn_id.contains(","), F.lit(False))
    intl = F.coalesce(ship_via.isin(*INTL), F.lit(False))
    if intl_first:
        return F.when(intl, "intl").when(pallet, "pallet").otherwise("domestic")
    return F.when(pallet, "pallet").when(intl, "intl").otherwise("domestic")


def create_request(
    cartons: DataFrame,
    facilities: DataFrame,
    session_id: int,
    distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER,
    company_prefix: str = config.DEFAULT_COMPANY_PREFIX,
) -> DataFrame:
    """Domestic create request per outbound carton; other routes carry no XML."""
    b = _request_base(cartons, facilities, distribution_center, company_prefix)
    route = route_of(F.col("tc_lpn_id"), F.col("ship_via"))
    unit = _domestic_unit(F.col("summary_ship_via"))
    return b.select(
        "tc_lpn_id",
        route.alias("route"),
        "carton_number",
        "order_number",
        "quantity",
        "estimated_weight",
        "weight",
        F.col("summary_ship_via").alias("ship_via"),
        F.when(route == "domestic", _create_envelope(F.lit(session_id), F.array(unit))).alias("xml"),
    )


def create_request_pallet(
    lists: DataFrame,
    list_ids: DataFrame,
    cartons: DataFrame,
    facilities: DataFrame,
    session_id: int,
    distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER,
    company_prefix: str = config.DEFAULT_COMPANY_PREFIX,
) -> DataFrame:
    """One create request per carton list.

    ``lists`` holds the exploded lists ``(pallet_id, position, tc_lpn_id)``
    and ``list_ids`` one row per list.  Unknown ids drop out, repeats stay,
    and units are sorted by carton id.  Lists where nothing matched still
    give a row, with count 0 and no XML.
    """
    b = _request_base(cartons, facilities, distribution_center, company_prefix)
    unit = F.struct(F.col("carton_number").alias("k"), _domestic_unit(F.col("summary_ship_via")).alias("u"))
    matched = lists.join(b, "tc_lpn_id").groupBy("pallet_id").agg(F.array_sort(F.collect_list(unit)).alias("units"))
    j = list_ids.select("pallet_id").distinct().join(matched, "pallet_id", "left")
    units = F.coalesce(F.col("units"), F.array().cast(matched.schema["units"].dataType))
    return j.select(
        "pallet_id",
        F.size(units).cast("int").alias("carton_count"),
        F.transform(units, lambda x: x["k"]).alias("carton_numbers"),
        F.when(F.size(units) > 0, _create_envelope(F.lit(session_id), F.transform(units, lambda x: x["u"]))).alias("xml"),
    )


def intl_request_frame(
    cartons: DataFrame,
    carton_lines: DataFrame,
    item_bom: DataFrame,
    facilities: DataFrame,
    distribution_center: str,
    company_prefix: str,
) -> DataFrame:
    """Everything an international request carries, one row per given outbound carton."""
    b = _request_base(cartons, facilities, distribution_center, company_prefix)
    ship_point = facilities.select(F.col("facility_alias_id").alias("d_facility_alias_id"), F.col("shippoint_id"))
    ra = return_address(facilities).withColumnRenamed("country_code", "country")
    ra = ra.select(F.col("facility_alias_id").alias("d_facility_alias_id"), *[F.col(c).alias("ra_" + c) for c in ra.columns[1:]])
    dv = declared_value(cartons, carton_lines).select("lpn_id", F.col("value").alias("declared_value"))
    items = priced_customs_items(cartons, carton_lines, item_bom)
    item = F.struct(
        F.col("item_no"),
        F.struct(
            el(F.col("commodity_code"), "ExportClassID"),
            el(text(F.col("item_id_dtl")), "MasterItemID"),
            el(F.col("item_name"), "ItemDescription"),
            el(text(F.col("item_no")), "CI_LineNumber"),
            el(F.col("origin"), "CI_OriginISOCountryNumber"),
            el(text(F.col("quantity")), "CI_Quantity"),
            el(F.col("primary_uom"), "CI_QuantityUM"),
            el(text(F.col("weight")), "CI_Weight"),
            el(text(F.col("unit_price")), "CI_UnitPrice"),
            el(text(F.col("amount")), "TotalAmount"),
            el(F.col("item_name"), "SED_ScheduleBDescription"),
            el(text(F.col("quantity")), "SED_ScheduleBQty"),
            el(F.col("primary_uom"), "SED_ScheduleBUM"),
            el(text(F.col("secondary_quantity")), "SED_ScheduleBSecondaryQty"),
            el(F.col("secondary_uom"), "SED_ScheduleBSecondaryUM"),
            el(text(F.col("weight")), "SED_Weight"),
        ).alias("x"),
    )
    per = items.groupBy("lpn_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return (
        b.join(ship_point, "d_facility_alias_id", "left")
        .join(ra, "d_facility_alias_id", "left")
        .join(dv, "lpn_id", "left")
        .join(per, "lpn_id", "left")
        .withColumn("items", F.coalesce("items", F.array().cast(per.schema["items"].dataType)))
    )


def _intl_unit(ship_via: Column, label: Column | None = None) -> Column:
    terms = [el(v, k) for k, v in config.EXPORT_TERMS]
    notes = node(
        "REFERENCE_NOTES",
        F.array(
            F.struct(el("REFERENCE1", "ReferenceNoteType"), el(F.col("tc_lpn_id"), "ReferenceNote")),
            F.struct(
                el("REFERENCE2", "ReferenceNoteType"),
                el(F.concat_ws(" ", F.col("tc_lpn_id"), F.col("d_facility_alias_id")), "ReferenceNote"),
            ),
        ).alias("SHIP_UNIT_REFERENCE_NOTES"),
    )
    extra = [el(text(F.col("declared_value")), "DeclaredValue")]
    if label is not None:
        extra.append(node("DataXML", el(label, "Label4By2")))
    fields = _ship_unit_fields(
        ship_via,
        before_via=[el(F.col("tc_parent_lpn_id"), "OutboundPalletID")],
        extra_after_via=[el(F.col("shippoint_id"), "ShipPointID")],
        last=extra,
    )
    addresses = F.array(
        _address_el("da_", "DELIVER_TO", DELIVERY_COLUMNS),
        _address_el("ra_", "RETURN", RETURN_COLUMNS),
    )
    return F.struct(
        *fields,
        addresses.alias("ADDRESS"),
        node("INTERNATIONAL_SHIP_UNIT", *terms, F.transform("items", lambda i: i["x"]).alias("ITEM")),
        notes,
    )


def create_request_intl(
    cartons: DataFrame,
    carton_lines: DataFrame,
    item_bom: DataFrame,
    facilities: DataFrame,
    session_id: int,
    distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER,
    company_prefix: str = config.DEFAULT_COMPANY_PREFIX,
) -> DataFrame:
    """International create request per outbound carton on an international ship via."""
    f = intl_request_frame(intl_cartons(cartons), carton_lines, item_bom, facilities, distribution_center, company_prefix)
    xml = _create_envelope(F.lit(session_id), F.array(_intl_unit(F.col("summary_ship_via"))))
    return f.select(
        "tc_lpn_id",
        F.col("tc_parent_lpn_id").alias("outbound_pallet_id"),
        F.col("shippoint_id").alias("ship_point_id"),
        "declared_value",
        F.size("items").cast("int").alias("item_count"),
        F.col("tc_lpn_id").alias("note_1"),
        F.concat_ws(" ", F.col("tc_lpn_id"), F.col("d_facility_alias_id")).alias("note_2"),
        xml.alias("xml"),
    )


def create_request_via(
    cartons: DataFrame,
    carton_lines: DataFrame,
    item_bom: DataFrame,
    facilities: DataFrame,
    resolved: DataFrame,
    labels: DataFrame,
    session_id: int,
    via: DataFrame | None = None,
    distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER,
    company_prefix: str = config.DEFAULT_COMPANY_PREFIX,
) -> DataFrame:
    """Create request with an explicit ship via per carton, else the resolved one.

    ``via`` is an optional ``(tc_lpn_id, via)`` frame.  The route follows the
    ship via actually sent; international requests use the international
    layout and keep the session id.  Layout 2 of the carton label is embedded.
    """
    b = _request_base(cartons, facilities, distribution_center, company_prefix)
    res = resolved.select("tc_lpn_id", F.col("ship_via").alias("resolved_via"), "rejected")
    b = b.join(res, "tc_lpn_id", "left")
    if via is not None:
        b = b.join(via.select("tc_lpn_id", F.col("via").alias("given_via")), "tc_lpn_id", "left")
        chosen = F.coalesce("given_via", "resolved_via")
    else:
        chosen = F.col("resolved_via")
    b = b.withColumn("req_via", F.when(F.coalesce(F.col("rejected"), F.lit(False)) & chosen.isNull(), None).otherwise(chosen))
    lab = labels.select("lpn_id", F.col("layout_2").alias("label_2"))
    b = b.join(lab, "lpn_id", "left")
    # The ship via that is sent decides what goes abroad, not the carton's own.
    abroad = cartons.join(b.filter(F.col("req_via").isin(*INTL)).select("lpn_id"), "lpn_id", "left_semi")
    intl = intl_request_frame(abroad, carton_lines, item_bom, facilities, distribution_center, company_prefix).select(
        "lpn_id", "shippoint_id", *[c for c in intl_cols()], "declared_value", "items"
    )
    b = b.join(intl, "lpn_id", "left").withColumn(
        "items", F.coalesce("items", F.array().cast(intl.schema["items"].dataType))
    )
    route = route_of(F.col("tc_lpn_id"), F.col("req_via"), intl_first=True)
    label = F.col("label_2")
    domestic = _create_envelope(F.lit(session_id), F.array(_domestic_unit(F.col("req_via"), label)))
    international = _create_envelope(F.lit(session_id), F.array(_intl_unit(F.col("req_via"), label)))
    xml = F.when(F.col("req_via").isNull(), None).when(route == "intl", international).otherwise(domestic)
    return b.select(
        "tc_lpn_id",
        route.alias("route"),
        F.col("req_via").alias("ship_via"),
        "label_2",
        xml.alias("xml"),
    )


def intl_cols() -> list[str]:
    return ["ra_" + c for c in ("address_code", "company_name", "individual_name", "street_address", "address_1",
                                "city", "state", "zip", "country")]


def cancel_request(commands: DataFrame, session_id: int, distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER) -> DataFrame:
    """Cancel request per accepted CancelShipUnit command; the carton is not checked."""
    c = commands.filter(F.col("command") == "CancelShipUnit")
    op = node(
        "wtm:CancelShipUnits",
        node(
            "wtm:ShipUnitList",
            node("SHIP_UNIT_LIST_PARAMS", el(F.col("key"), "CartonNumber"), el(distribution_center, "DistributionCenter")),
        ),
    )
    return c.select(
        "file_path",
        "line_no",
        F.col("key").alias("carton_number"),
        F.lit(distribution_center).alias("distribution_center"),
        envelope(F.lit(session_id), op).alias("xml"),
    )


def refetch_request(decisions: DataFrame, session_id: int, distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER) -> DataFrame:
    """Request for an existing label per ``refetch`` decision: the carton has a tracking number but no label."""
    wanted = decisions.filter(F.col("decision") == "refetch")
    unit = node("SHIP_UNIT_LIST_PARAMS", el(F.col("tc_lpn_id"), "CartonNumber"), el(distribution_center, "DistributionCenter"))
    return wanted.select(
        "file_path",
        "line_no",
        F.col("tc_lpn_id").alias("carton_number"),
        F.lit(distribution_center).alias("distribution_center"),
        envelope(F.lit(session_id), node("wtm:GetShipUnitLabels", node("wtm:ShipUnitList", unit))).alias("xml"),
    )


def load_request(
    batches: DataFrame,
    shipments: DataFrame,
    session_id: int,
    distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER,
    requested: DataFrame | None = None,
) -> DataFrame:
    """One load request per shipment and load part, cartons in id order.

    ``requested`` optionally limits the output to ``(tc_shipment_id, part_num)``
    pairs; a NULL or non-positive part means part 1.
    """
    parts = batches.groupBy("tc_shipment_id", "part_num").agg(F.array_sort(F.collect_list("tc_lpn_id")).alias("carton_numbers"))
    if requested is not None:
        req = requested.select(
            "tc_shipment_id",
            F.when(F.col("part_num").isNull() | (F.col("part_num") <= 0), F.lit(1)).otherwise(F.col("part_num")).alias("part_num"),
        ).distinct()
        parts = parts.join(req, ["tc_shipment_id", "part_num"], "left_semi")
    hdr = shipments.select(
        "tc_shipment_id",
        first_non_blank("dsg_carrier_code", "assigned_carrier_code").alias("carrier_id"),
        F.col("trailer_number"),
    ).dropDuplicates(["tc_shipment_id"])
    j = parts.join(hdr, "tc_shipment_id", "left")
    op = node(
        "wtm:LoadShipUnits",
        node(
            "wtm:LoadShipUnitsParam",
            node(
                "LOAD_SHIP_UNITS_PARAMS",
                node(
                    "TRAILER",
                    el(distribution_center, "DistributionCenter"),
                    el(F.col("trailer_number"), "TrailerNumber"),
                    el(F.col("carrier_id"), "CarrierID"),
                ),
                F.col("carton_numbers").alias("CartonNumber"),
                el(distribution_center, "DistributionCenter"),
            ),
        ),
    )
    return j.select(
        "tc_shipment_id",
        F.col("part_num").cast("int").alias("part_num"),
        "carrier_id",
        "trailer_number",
        F.size("carton_numbers").cast("int").alias("carton_count"),
        "carton_numbers",
        envelope(F.lit(session_id), op).alias("xml"),
    )


def manifest_request(
    commands: DataFrame, shipments: DataFrame, session_id: int, distribution_center: str = config.DEFAULT_DISTRIBUTION_CENTER
) -> DataFrame:
    """Manifest request per distinct trailer of ManifestTrailer or LoadAndInvoice commands."""
    keys = commands.filter(F.col("command").isin("ManifestTrailer", "LoadAndInvoice")).select(
        F.col("key").alias("tc_shipment_id")
    ).distinct()
    known = shipments.select("tc_shipment_id", F.lit(True).alias("_k")).dropDuplicates(["tc_shipment_id"])
    j = keys.join(known, "tc_shipment_id", "left")
    op = node(
        "wtm:ManifestTrailer",
        el(F.col("tc_shipment_id"), "wtm:TrailerNumber"),
        el(distribution_center, "wtm:DistributionCenter"),
    )
    return j.select(
        "tc_shipment_id",
        F.col("tc_shipment_id").alias("trailer_number"),
        F.lit(distribution_center).alias("distribution_center"),
        F.col("_k").isNotNull().alias("known"),
        envelope(F.lit(session_id), op).alias("xml"),
    )


def audit_key(kind: Column, key: Column, part: Column) -> Column:
    """Numeric audit key: carton id for create/cancel, shipment digits (+ part) otherwise."""
    load = F.substring(F.concat(key, part.cast("string")), 3, 9)
    return (
        F.when(kind.isin("create", "cancel"), F.when(digits_only(key), key.try_cast("bigint")))
        .when(kind == "load", F.when(digits_only(load), load.try_cast("bigint")))
        .when(kind == "manifest", F.when(digits_only(F.substring(key, 3, 8)), F.substring(key, 3, 8).try_cast("bigint")))
    )


def request_keys(creates: DataFrame, cancels: DataFrame, loads: DataFrame, manifests: DataFrame, session_id: int) -> DataFrame:
    """Session id and audit key of every generated request."""
    none_i = F.lit(None).cast("int")
    u = (
        creates.filter(F.col("route") == "domestic").select(F.lit("create").alias("kind"), F.col("tc_lpn_id").alias("object_key"), none_i.alias("part_num"))
        .unionByName(cancels.select(F.lit("cancel").alias("kind"), F.col("carton_number").alias("object_key"), none_i.alias("part_num")))
        .unionByName(loads.select(F.lit("load").alias("kind"), F.col("tc_shipment_id").alias("object_key"), F.col("part_num")))
        .unionByName(manifests.select(F.lit("manifest").alias("kind"), F.col("tc_shipment_id").alias("object_key"), none_i.alias("part_num")))
    ).distinct()
    return u.select(
        "kind", "object_key", "part_num",
        F.lit(session_id).cast("bigint").alias("session_id"),
        audit_key(F.col("kind"), F.col("object_key"), F.col("part_num")).alias("audit_key"),
    )


def audit_request_rows(
    creates: DataFrame,
    cancels: DataFrame,
    loads: DataFrame,
    manifests: DataFrame,
    wms_codes: DataFrame,
    session_id: int,
    created_at,
) -> DataFrame:
    """Generated requests whose context has its REQUEST audit switch set to 'Y'.

    One row per request: the rendered XML, the run's session id and the
    numeric audit key used to group a request with its reply.  A request
    whose key gives no number gets a negative group id derived from its key.
    """
    none_i = F.lit(None).cast("int")
    u = (
        creates.filter(F.col("route") == "domestic").select(
            F.lit("create").alias("kind"), F.col("tc_lpn_id").alias("object_key"), none_i.alias("part_num"), "xml")
        .unionByName(cancels.select(
            F.lit("cancel").alias("kind"), F.col("carton_number").alias("object_key"), none_i.alias("part_num"), "xml"))
        .unionByName(loads.select(F.lit("load").alias("kind"), F.col("tc_shipment_id").alias("object_key"), "part_num", "xml"))
        .unionByName(manifests.select(
            F.lit("manifest").alias("kind"), F.col("tc_shipment_id").alias("object_key"), none_i.alias("part_num"), "xml"))
    ).dropDuplicates(["kind", "object_key", "part_num"])
    switches = wms_codes.filter(
        (F.col("code_set") == "AUDIT_SWITCH") & (F.col("code_value") == "REQUEST") & (F.col("misc_flags") == "Y")
    ).select(F.col("code_key").alias("message_context")).distinct()
    on = u.withColumn("message_context", F.upper("kind")).join(F.broadcast(switches), "message_context", "left_semi")
    key = audit_key(F.col("kind"), F.col("object_key"), F.col("part_num"))
    fallback = -F.abs(F.xxhash64("kind", "object_key", "part_num"))
    return on.select(
        "message_context",
        F.lit("REQUEST").alias("msg_type"),
        "object_key",
        "part_num",
        F.coalesce(key, fallback).alias("msg_group_id"),
        F.lit(session_id).cast("bigint").alias("session_id"),
        F.col("xml").alias("message"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_dttm"),
    )


# Reference statements in DuckDB SQL over the raw tables.
DECLARED_VALUE_SQL = """
WITH lines AS (SELECT DISTINCT lpn_detail_id, lpn_id, size_value, unit_price FROM carton_lines),
v AS (SELECT lpn_id, sum(coalesce(unit_price, 0) * size_value) AS value FROM lines GROUP BY 1)
SELECT c.lpn_id, NULLIF(c.tc_lpn_id, '') AS tc_lpn_id, CAST(v.value AS DECIMAL(29, 4)) AS value
FROM cartons c LEFT JOIN v ON v.lpn_id = c.lpn_id
"""

CUSTOMS_ITEMS_SQL = """
WITH c AS (
  SELECT lpn_id FROM cartons
  WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O' AND ship_via IN ('UTST', 'UTSA', 'UCEX', 'UCST')
), lines AS (SELECT DISTINCT * FROM carton_lines WHERE lpn_id IN (SELECT lpn_id FROM c))
SELECT l.lpn_id,
       CAST(row_number() OVER (PARTITION BY l.lpn_id ORDER BY l.lpn_detail_id, b.item_id_dtl,
            NULLIF(b.commodity_code, '') NULLS FIRST, NULLIF(b.item_name, '') NULLS FIRST, b.quantity_dtl NULLS FIRST,
            b.unit_weight_dtl NULLS FIRST, NULLIF(b.primary_uom, '') NULLS FIRST, b.primary_conv NULLS FIRST,
            NULLIF(b.secondary_uom, '') NULLS FIRST, b.secondary_conv NULLS FIRST, NULLIF(b.description, '') NULLS FIRST)
            AS INTEGER) AS item_no,
       l.lpn_detail_id, b.item_id_dtl, NULLIF(b.commodity_code, '') AS commodity_code, NULLIF(b.item_name, '') AS item_name,
       NULLIF(l.cntry_of_orgn, '') AS origin,
       CAST(ceil(l.size_value * b.primary_conv) AS BIGINT) AS quantity,
       NULLIF(b.primary_uom, '') AS primary_uom,
       CAST(ceil(l.size_value * coalesce(b.secondary_conv, b.primary_conv)) AS BIGINT) AS secondary_quantity,
       coalesce(NULLIF(b.secondary_uom, ''), NULLIF(b.primary_uom, '')) AS secondary_uom,
       CAST(round(l.size_value * b.quantity_dtl * b.unit_weight_dtl * 0.0625, 4) AS DECIMAL(20, 4)) AS weight,
       CAST(l.unit_price * l.size_value AS DECIMAL(19, 4)) AS amount
FROM lines l JOIN item_bom b ON b.item_id_hdr = l.item_id
"""

DELIVERY_ADDRESS_SQL = """
SELECT NULLIF(facility_alias_id, '') AS facility_alias_id,
       coalesce(NULLIF(store_name, ''), 'STORE ' || facility_alias_id) AS company_name,
       NULLIF(ship_contact, '') AS individual_name,
       coalesce(NULLIF(ship_address_1, ''), NULLIF(address_1, '')) AS street_address,
       NULLIF(address_2, '') AS address_1,
       coalesce(NULLIF(ship_city, ''), NULLIF(city, '')) AS city,
       NULLIF(state_prov, '') AS state,
       coalesce(NULLIF(ship_postal_code, ''), NULLIF(postal_code, '')) AS zip,
       CASE WHEN country_code = 'CA' THEN 'CANADA' ELSE 'UNITED STATES' END AS country,
       coalesce(NULLIF(ship_postal_code, ''), NULLIF(postal_code, '')) AS phone_number
FROM facilities
"""

RETURN_ADDRESS_SQL = """
SELECT NULLIF(d.facility_alias_id, '') AS facility_alias_id,
       NULLIF(coalesce(r.facility_alias_id, d.facility_alias_id), '') AS source_alias,
       NULLIF(coalesce(r.facility_name, d.facility_name), '') AS company_name,
       CASE WHEN r.facility_alias_id IS NOT NULL
            THEN coalesce(NULLIF(r.return_contact_first, ''), '') || ' ' || coalesce(NULLIF(r.return_contact_surname, ''), '')
            ELSE coalesce(NULLIF(d.return_contact_first, ''), '') || ' ' || coalesce(NULLIF(d.return_contact_surname, ''), '')
       END AS individual_name,
       CAST(NULL AS VARCHAR) AS address_code,
       NULLIF(CASE WHEN r.facility_alias_id IS NOT NULL THEN r.address_1 ELSE d.address_1 END, '') AS street_address,
       NULLIF(CASE WHEN r.facility_alias_id IS NOT NULL THEN r.address_2 ELSE d.address_2 END, '') AS address_1,
       NULLIF(CASE WHEN r.facility_alias_id IS NOT NULL THEN r.city ELSE d.city END, '') AS city,
       NULLIF(CASE WHEN r.facility_alias_id IS NOT NULL THEN r.state_prov ELSE d.state_prov END, '') AS state,
       NULLIF(CASE WHEN r.facility_alias_id IS NOT NULL THEN r.postal_code ELSE d.postal_code END, '') AS zip,
       NULLIF(CASE WHEN r.facility_alias_id IS NOT NULL THEN r.country_code ELSE d.country_code END, '') AS country_code
FROM facilities d LEFT JOIN facilities r ON r.facility_alias_id = NULLIF(d.return_store, '')
"""
