"""Business constants and defaults.

Code lists below are values the carrier integration relies on; they are kept
here in one place so a site can override them without touching the jobs.
"""

from __future__ import annotations

import datetime as _dt

# Reporting instant used by the sample extract; jobs take it as a parameter.
DEFAULT_AS_OF = _dt.datetime(2026, 12, 1, 6, 0, 0)

# Warehouse code sent to the carrier, and warehouse id in the activity log.
DEFAULT_DISTRIBUTION_CENTER = "DC01"
DEFAULT_WHSE = "W01"

# Prefix for the delivery company name when a store has no own name.
DEFAULT_COMPANY_PREFIX = "STORE "

# Cartons per load request when the system code does not say otherwise.
DEFAULT_LOAD_BATCH_SIZE = 100

# Suffix appended to the carton id to name a print job.
PRINT_JOB_SUFFIX = "_integrated_label"

# Carton and shipment status codes.
CARTON_LOADED = 50
CARTON_SHIPPED = 90
SHIPMENT_OPEN = 60
SHIPMENT_CLOSED = 80
SHIPMENT_CANCELLED = 120

# Ship vias that mark an international carton.
INTERNATIONAL_SHIP_VIAS = ("UTST", "UTSA", "UCEX", "UCST")

# International UPS codes and the domestic codes they translate to
# (x = E, W, A): IUx1 -> Ux1D, IUx2 -> Ux2D, IUxG -> UxGD.
INTL_UPS_TRANSLATION = {
    "IUE1": "UE1D", "IUE2": "UE2D", "IUEG": "UEGD",
    "IUW1": "UW1D", "IUW2": "UW2D", "IUWG": "UWGD",
    "IUA1": "UA1D", "IUA2": "UA2D", "IUAG": "UAGD",
}

# Unmanifested-shipment sweep, branch 1: ITGL carrier on these ship vias.
ITGL_MANIFEST_SHIP_VIAS = (
    "IUE1", "IUE2", "UE2D", "IUEG", "IUW1", "IUW2", "IUWG", "IUA1", "IUA2", "IUAG",
)

# Branch 2: UPS alternates that still need a manifest.
UPS_MANIFEST_ALTERNATES = (
    "UWGD", "UW3D", "UW2D", "UW1D", "UEGD", "UE3D", "UE2D", "UE1D",
)

# Parcel ship vias; a shipped carton on anything else travels as freight.
PARCEL_SHIP_VIAS = (
    "UTST", "UTSA", "UCEX", "UCST",
    "IUE1", "IUE2", "IUEG", "IUW1", "IUW2", "IUWG", "IUA1", "IUA2", "IUAG",
    "FA1D", "FA2D", "FAGD", "FE1D", "FE2D", "FEGD", "FW1D", "FW2D", "FWGD",
    "UA3D", "UE1D", "UE2D", "UE3D", "UEGD", "UP1D", "UP2D", "UPCN", "UPG",
    "UPWW", "USTD", "UW1D", "UW2D", "UW3D", "UWEX", "UWGD", "UWSS",
)

# Freight sweep look-back in days; manifest sweep look-back in minutes.
DEFAULT_FREIGHT_DAYS = 12
DEFAULT_MANIFEST_MINUTES = 120

# History rows older than this are rebuilt by the refresh steps.
HISTORY_STALE_HOURS = 4

# The eight commands the print server accepts.
COMMAND_NAMES = (
    "Printer", "CreateShipUnit", "CancelShipUnit", "UpgradeShipUnit",
    "GetShipUnitLabel", "LoadShipUnits", "ManifestTrailer", "LoadAndInvoice",
)

# Spool header label type that is turned into a print command.
SPOOL_LABEL_TYPE = "PPK_Label_2x4"

# Fixed export terms of international create requests, in element order.
EXPORT_TERMS = (
    ("CO_GenerationType", "HOST"),
    ("CI_GenerationType", "HOST"),
    ("CI_ReasonForExport", "Sale"),
    ("CI_TermsOfSale", "FOB"),
    ("CurrencyCode", "USD"),
    ("SED_GenerationType", "SHIPPING SYSTEM AES"),
    ("SED_PartiesToTransaction", "Y"),
)

# Fixed fields of every ship unit in a create request.
BILLING_ACCOUNT_ID = "DC01"
SHIP_UNIT_STATUS = "LABELED"
LABEL_OUTPUT_FILE_TYPE = "Buffer"

# XML namespaces of generated carrier requests.
SOAP_ENV_NS = "http://schemas.xmlsoap.org/soap/envelope/"
CARRIER_NS = "urn:carrier-gateway"
