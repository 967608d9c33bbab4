"""Warehouse table definitions and column groups of the sales feed. Schemas are always explicit, never inferred."""

from dataclasses import dataclass, field

UNKNOWN = "Unknown"
"""Placeholder for a missing descriptive attribute."""

MISSING = -1
"""Placeholder for an unparseable number, or for a foreign key with no matching dimension row."""

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

# The columns of a sales file, in their usual order.
FEED_COLUMNS = (
    "invoice_line_no",
    "date",
    "store",
    "name",
    "address",
    "city",
    "zipcode",
    "store_location",
    "county_number",
    "county",
    "category",
    "category_name",
    "vendor_no",
    "vendor_name",
    "itemno",
    "im_desc",
    "pack",
    "bottle_volume_ml",
    "state_bottle_cost",
    "state_bottle_retail",
    "sale_bottles",
    "sale_dollars",
    "sale_liters",
    "sale_gallons",
)
ADDRESS_COLUMNS = ("address", "city", "zipcode", "county_number", "county")
CATEGORY_COLUMNS = ("category", "category_name")
PACKAGING_COLUMNS = ("pack", "bottle_volume_ml")
PRICE_COLUMNS = ("state_bottle_cost", "state_bottle_retail")
SALE_COLUMNS = ("sale_bottles", "sale_dollars", "sale_liters", "sale_gallons")
NUMERIC_COLUMNS = PACKAGING_COLUMNS + PRICE_COLUMNS + SALE_COLUMNS

DESCRIPTIVE_COLUMNS = ADDRESS_COLUMNS + CATEGORY_COLUMNS
"""Optional columns. Missing values are loaded as ``UNKNOWN``."""

ESSENTIAL_COLUMNS = tuple(
    name
    for name in FEED_COLUMNS
    if name not in (*DESCRIPTIVE_COLUMNS, "store_location")
)
"""Required columns. A line that is missing any of them is incomplete and is not loaded."""

IDENTIFYING_COLUMNS = ("invoice_line_no", "store", "date", "itemno", "vendor_no")
"""The natural keys that join a line to its fact row and to the four dimensions."""

LINE_KEY = ("invoice_line_no", "store")
"""The deduplication key. Rows that share it are duplicates or corrections of the same invoice line."""

ARRIVAL_ORDER = ("processed_timestamp", "file_name", "source_row")
"""The sort key that orders staged rows by arrival. ``source_row`` alone is unique, so there are no ties."""

MEASURE_TYPES = {
    "revenue": MONEY,
    "profit": MONEY,
    "cost": MONEY,
    "total_bottles_sold": "bigint",
    "total_volume_sold_in_liters": MONEY,
    "profit_margin": "decimal(5,2)",
    "average_bottle_price": MONEY,
    "volume_per_bottle_sold": MONEY,
}
MEASURES = tuple(MEASURE_TYPES)
MONEY_MEASURES = tuple(
    name for name, sql_type in MEASURE_TYPES.items() if sql_type == MONEY
)
DIMENSION_KEYS = ("date_key", "store_key", "item_key", "vendor_key")


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and storage options of a table.

    ``columns`` maps names to SQL types, and ``required`` lists the non-nullable columns. ``lineage``
    columns are metadata added by loads; they are null in imported rows.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    lineage: dict[str, str] = field(default_factory=dict)
    clustering: tuple[str, ...] = ()
    """Each write is range-partitioned and sorted by these columns, so that readers can skip most files."""
    is_log: bool = False
    """Whether the table receives frequent appends that are compacted as they accumulate."""
    is_streamed: bool = False
    """Whether committed appends are published to streaming readers."""

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | self.lineage

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.stored_columns.items()
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star schema.

    A change in a ``tracked`` column creates a new SCD Type 2 version. ``carried`` columns are stored with each new
    version but never trigger one.
    """

    name: str
    table: Table
    surrogate_key: str
    natural_key: str
    tracked: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()


_SCD2_COLUMNS = {"start_date": "date", "end_date": "date", "is_active": "boolean"}

STAGING_SALES = Table(
    "staging_sales",
    {
        "source_row": "bigint",
        **dict.fromkeys(FEED_COLUMNS, "string"),
        "file_name": "string",
        "processed_timestamp": "timestamp_ntz",
    },
    required=("file_name", "processed_timestamp"),
    lineage={"row_in_file": "bigint"},
    is_streamed=True,
)
PROCESSED_FILES = Table(
    "processed_files",
    {"file_name": "string", "processed_timestamp": "timestamp_ntz"},
    required=("file_name",),
)
DATE_DIM = Table(
    "date_dim",
    {
        "date_key": "bigint",
        "date": "date",
        **dict.fromkeys(("year", "month", "day", "quarter"), "bigint"),
        "weekday": "string",
    },
    required=("date",),
)
STORE_DIM = Table(
    "store_dim",
    {
        "store_key": "bigint",
        "store_id": "bigint",
        **dict.fromkeys(ADDRESS_COLUMNS, "string"),
        **_SCD2_COLUMNS,
    },
    required=("store_id", "start_date"),
)
ITEM_DIM = Table(
    "item_dim",
    {
        "item_key": "bigint",
        **dict.fromkeys(("itemno", "im_desc", *CATEGORY_COLUMNS), "string"),
        **dict.fromkeys(PACKAGING_COLUMNS, "double"),
        **dict.fromkeys(PRICE_COLUMNS, MONEY),
        **_SCD2_COLUMNS,
    },
    required=("itemno", "start_date"),
)
VENDOR_DIM = Table(
    "vendor_dim",
    {
        "vendor_key": "bigint",
        "vendor_no": "string",
        "vendor_name": "string",
        **_SCD2_COLUMNS,
    },
    required=("vendor_no", "start_date"),
)
SALES_FACT = Table(
    "sales_fact",
    {
        "sales_key": "bigint",
        "invoice_line_no": "string",
        **dict.fromkeys(("store", *DIMENSION_KEYS), "bigint"),
        **MEASURE_TYPES,
        "processed_timestamp": "timestamp_ntz",
    },
    required=LINE_KEY + DIMENSION_KEYS,
    lineage={
        "source_row": "bigint",
        "staged_through": "timestamp_ntz",
        "superseded_rows": "bigint",
    },
    # The trailing unique key lets a skewed combination of dimension keys spread across several files.
    clustering=(*DIMENSION_KEYS, "sales_key"),
)
REJECTS = Table(
    "rejects",
    STAGING_SALES.columns | {"reason": "string"},
    required=(*STAGING_SALES.required, "reason"),
    lineage=STAGING_SALES.lineage,
)

WAREHOUSE_TABLES = (
    STAGING_SALES,
    PROCESSED_FILES,
    DATE_DIM,
    STORE_DIM,
    ITEM_DIM,
    VENDOR_DIM,
    SALES_FACT,
)

LANDING_FILES = Table(
    "landing_files",
    {"file_name": "string", "uploaded_at": "timestamp_ntz", "header": "string"},
)
LANDING_RECORDS = Table(
    "landing_records",
    {"record_no": "bigint", "file_name": "string", "csv_text": "string"},
)
UPLOAD_EVENTS = Table(
    "upload_events",
    {"event_id": "bigint", "event_time": "timestamp_ntz", "payload": "string"},
    is_streamed=True,
)

DATE = Dimension("date", DATE_DIM, "date_key", "date")
STORE = Dimension("store", STORE_DIM, "store_key", "store_id", tracked=ADDRESS_COLUMNS)
ITEM = Dimension(
    "item",
    ITEM_DIM,
    "item_key",
    "itemno",
    tracked=CATEGORY_COLUMNS + PACKAGING_COLUMNS + PRICE_COLUMNS,
    carried=("im_desc",),
)
VENDOR = Dimension(
    "vendor", VENDOR_DIM, "vendor_key", "vendor_no", tracked=("vendor_name",)
)

VERSIONED_DIMENSIONS = (STORE, ITEM, VENDOR)
DIMENSIONS = (DATE, *VERSIONED_DIMENSIONS)
