"""Schema definitions shared by every layer. A position is one item in one store on one day."""

# Stock movements; each has a `_qty` and a `_cost` column.
MOVEMENTS = (
    "sales",
    "returns",
    "voided",
    "purchase",
    "audit_variance",
    "adjustment",
    "shrinkage",
    "transfer_in",
    "transfer_out",
    "housemade",
    "house_consumed",
)
MOVEMENT_COLUMNS = tuple(
    f"{name}_{suffix}" for name in MOVEMENTS for suffix in ("qty", "cost")
)
BALANCE_COLUMNS = ("opening_balance", "opening_cost", "closing_balance", "closing_cost")
MEASURES = (*BALANCE_COLUMNS, "yield_qty", *MOVEMENT_COLUMNS)

# Fixed column order of a flattened position, from landing to silver.
POSITION_COLUMNS = (
    "business_date",
    "store_name",
    "store_code",
    "branch_labels",
    "sku",
    "item_type",
    "category",
    "item_name",
    "measuring_unit",
    *BALANCE_COLUMNS,
    "activity",
    "yield_qty",
    *MOVEMENT_COLUMNS,
)
LINEAGE_COLUMNS = ("source_file", "load_dt", "ingested_at")

# Sort key for fetched records: page, then index within the page.
FETCH_ORDER = ("call_id", "element_no")

# Provenance of a landed row: its writer-assigned ID and its row number within the file.
ORIGIN_COLUMNS = ("row_id", "row_no")

POSITION_KEY = ("business_date", "store_name", "sku")
STORE_SKU = ("store_name", "sku")
REQUEST_KEY = ("run_id", "store_code", "business_date")

SKU_TYPE = "decimal(38,0)"

# Maps each nested record column to its field in the API's JSON response.
RECORD_FIELDS = {
    "sku": "skuCode",
    "item_type": "itemType",
    "category": "categoryName",
    "item_name": "itemName",
    "measuring_unit": "measuringUnit",
    "activity": "activity",
    "opening_balance": "openingBalance",
    "opening_cost": "openingCost",
    "closing_balance": "closingBalance",
    "closing_cost": "closingCost",
    "yield_qty": "Yield",
    "returns_qty": "Returns",
    "returns_cost": "Returns_Cost",
    "housemade_qty": "Housemade",
    "housemade_cost": "Housemade_Cost",
    "house_consumed_qty": "House_Consumed",
    "house_consumed_cost": "House_Consumed_Cost",
}

# Column types in bronze and downstream layers; all other position columns are strings.
COLUMN_TYPES = {
    "business_date": "date",
    "sku": SKU_TYPE,
    **dict.fromkeys(MEASURES, "double"),
    "load_dt": "date",
    "ingested_at": "timestamp_ntz",
    "is_complete": "boolean",
    **dict.fromkeys(ORIGIN_COLUMNS, "bigint"),
}


def text_schema(*columns: str) -> str:
    """Return a DDL schema with every column typed as string."""
    return ", ".join(f"{name} string" for name in columns)


def typed_schema(*columns: str) -> str:
    """Return a DDL schema for position and lineage columns, using their bronze types."""
    return ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns)
