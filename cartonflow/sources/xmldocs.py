"""Declared schemas for the XML documents the jobs read.

Documents are parsed with ``from_xml`` in permissive mode: element names are
matched by local name (namespaces and the SOAP envelope are ignored), text is
entity-decoded and kept untrimmed, and a payload that is not well-formed lands
in ``_corrupt_record`` instead of failing the job.  Payloads with anything but
comments, processing instructions or whitespace after the root element parse
to NULL, so they count as malformed too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
CORRUPT = "_corrupt_record"

XML_READ_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}


def st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


def with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, S, True)])


# Regular expressions for what may stand around the root element: the XML
# declaration, processing instructions, comments and a DOCTYPE before it, and
# whitespace, comments and processing instructions after it.  A comment or
# processing instruction ends at its first terminator.  Loops are possessive:
# they never give back what they matched, so long runs need no stack.
PI = r"<\?(?:(?!\?>).)*+\?>"
COMMENT = r"<!--(?:(?!-->).)*+-->"
PROLOG = r"(?:\s++|" + PI + "|" + COMMENT + r"|<!DOCTYPE[^>]*>)*+"
MISC = r"(?:\s++|" + COMMENT + "|" + PI + ")*+"
ROOT_NAME = r"(?s)^" + PROLOG + r"<([A-Za-z_][\w.\-]*(?::[\w.\-]+)?)"
# The usual document: the root's start tag, text holding no other tag of the
# root's name, the root's close tag, and then only comments, processing
# instructions and whitespace.
PLAIN_DOCUMENT = (
    ROOT_NAME + r"(?:\s[^>]*)?(?<!/)>(?:(?!</?\1[\s/>]).)*+</\1\s*>" + MISC + "$"
)


def _root_walk(payload: Column, name: Column) -> Column:
    """The tags named like the root, walked in order keeping the nesting
    depth, which must come back to zero exactly once: at the last of them,
    after which only comments, processing instructions and whitespace follow.
    """
    quoted = F.concat(F.lit(r"\Q"), name, F.lit(r"\E"))
    tag = F.concat(F.lit("</?"), quoted, F.lit(r"(?:\s[^>]*)?/?>"))
    tags = F.regexp_extract_all(payload, tag, 0)

    def step(acc, t):
        d = acc["d"] + F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1)
        return F.struct(d.alias("d"), (acc["zeros"] + F.when(d == 0, 1).otherwise(0)).alias("zeros"))

    walk = F.aggregate(tags, F.struct(F.lit(0).alias("d"), F.lit(0).alias("zeros")), step)
    tail = F.regexp(payload, F.concat(F.lit(r"(?s)"), tag, F.lit(MISC + "$")))
    return tail & (walk["d"] == 0) & (walk["zeros"] == 1)


def ends_cleanly(payload: Column) -> Column:
    """True when the root element is closed once, by the document's last tag
    of its name, and only comments, processing instructions and whitespace
    follow it.

    ``from_xml`` stops reading at the end of the first element, so a second
    element or stray text after it would otherwise pass as well-formed.  The
    usual document is recognised with one fixed pattern; only the others
    take the slower walk over the root-named tags.
    """
    name = F.regexp_extract(payload, ROOT_NAME, 1)
    return F.when(F.regexp(payload, F.lit(PLAIN_DOCUMENT)), F.lit(True)).otherwise(
        (name != "") & _root_walk(payload, name)
    )


def parse(payload: Column, schema: T.StructType) -> Column:
    """The parsed document, or NULL when text follows the root element."""
    return F.when(ends_cleanly(payload), F.from_xml(payload, with_corrupt(schema), XML_READ_OPTIONS))


def is_malformed(parsed: Column) -> Column:
    """NULL payloads and payloads that failed to parse."""
    return parsed.isNull() | parsed[CORRUPT].isNotNull()


ERROR = st(("Number", S), ("Description", S), ("CartonNumber", S))


def soap(op: str, result_doc: str, doc: T.StructType) -> T.StructType:
    """``Envelope/Body/<op>Response/<op>Result/<doc>`` wrapper."""
    return st(("Body", st((f"{op}Response", st((f"{op}Result", st((result_doc, doc))),))),))


def soap_doc(parsed: Column, op: str, result_doc: str) -> Column:
    return parsed["Body"][f"{op}Response"][f"{op}Result"][result_doc]


CREATE_ROW = st(
    (
        "SHIP_UNIT_SHIP_INFO",
        st(("CartonNumber", S), ("ShipVia", S), ("TrackingNumber", S), ("LABEL", st(("LabelURL", S)))),
    ),
    ("ERROR", ERROR),
)
CREATE_RESPONSE = soap("CreateShipUnits", "CREATE_SHIP_UNIT_DOC", st(("SHIP_UNIT_SHIP_INFO_ROW", arr(CREATE_ROW))))

CANCEL_ROWS = arr(st(("CartonNumber", S), ("ERROR", ERROR)))
CANCEL_RESPONSE = soap(
    "CancelShipUnits",
    "SHIP_UNIT_RESULT_DOC",
    st(("SHIP_UNIT_RESULT_ROW", CANCEL_ROWS), ("ERROR", ERROR)),
)

LOAD_RESPONSE = soap(
    "LoadShipUnits",
    "LOAD_SHIP_UNITS_DOC",
    st(("TRAILER_INFO", st(("TotalUnitCount", S))), ("ERROR", ERROR)),
)

MANIFEST_RESPONSE = soap(
    "ManifestTrailer",
    "MANIFEST_RESULTS_DOC",
    st(
        ("TrailerNumber", S),
        ("TotalShipUnitCount", S),
        ("TotalWeight", S),
        ("TotalErrorCount", S),
        ("REPORT", arr(st(("Type", S), ("ReportURL", S)))),
        ("ERROR", ERROR),
    ),
)

# tXML/Message/ASN[]: carton-level (LPN) and purchase-order-level (ASNDetail).
ASN = st(
    ("ShipmentID", S),
    (
        "LPN",
        arr(st(("LPNID", S), ("LPNDetail", arr(st(("LPNDetailQuantity", st(("ShippedAsnQuantity", S))),))))),
    ),
    ("ASNDetail", arr(st(("Quantity", st(("ShippedQty", S))),))),
)
ASN_DOCUMENT = st(("Message", arr(st(("ASN", arr(ASN)),))))


def empty(t: T.ArrayType) -> Column:
    return F.array().cast(t)


def asn_list(parsed: Column) -> Column:
    """All ASN elements of a parsed tXML document, in document order."""
    messages = F.coalesce(parsed["Message"], empty(ASN_DOCUMENT["Message"].dataType))
    return F.flatten(F.transform(messages, lambda m: F.coalesce(m["ASN"], empty(arr(ASN)))))
