"""Column names and types of the revenue data model."""

from __future__ import annotations

from pyspark.sql import types as T

# ICMS by economic sector, in report order.
SECTOR_COLUMNS = ["sec_primary", "sec_secondary", "sec_tertiary", "sec_electricity", "sec_fuels"]
# Taxes in report order: the reported grand total first, then its components.
TAX_COLUMNS = ["total", "icms", "ipva", "itcd", "other"]
# The four taxes whose indices and changes the bulletin reports.
INDEX_TAXES = ["total", "icms", "ipva", "itcd"]
# Components of the grand total (the total itself is never stacked or summed with them).
COMPONENT_TAXES = ["icms", "ipva", "itcd", "other"]
# All ten money columns in sheet order.
MEASURES = SECTOR_COLUMNS + ["icms", "ipva", "itcd", "other", "total"]

MONEY = T.DecimalType(22, 2)
MONEY_SUM = T.DecimalType(38, 2)

KEY = ["entity_id", "period"]

# Columns of the loaded revenue sheet, in order.
SHEET_COLUMNS = [
    "id_uf", "co_periodo", "state", "entity_id", "yr", "mo",
    *MEASURES, "loaded_at", "source_file", "obs",
]
# Columns a revenue read cannot do without.
REQUIRED_SHEET_COLUMNS = ["entity_id", "yr", "mo", *MEASURES]

PANEL_COLUMNS = ["entity_id", "state", "period", *MEASURES]

# Schema of the loaded revenue sheet, for stream sources that cannot infer it.
SHEET_DDL = (
    "id_uf string, co_periodo string, state string, entity_id bigint, yr int, mo int, "
    + ", ".join(f"{c} decimal(22,2)" for c in MEASURES)
    + ", loaded_at timestamp_ntz, source_file string, obs string"
)
# Schema of the raw workbook exports.
SHEET_FILES_DDL = "file_id bigint, file_name string, sheet string, snapshot date, content string"
