"""Builders for small test tables and CSV files. All names, places and amounts are synthetic."""

import csv
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from starcellar.schemas import (
    FEED_COLUMNS,
    LANDING_FILES,
    LANDING_RECORDS,
    UPLOAD_EVENTS,
    WAREHOUSE_TABLES,
    Table,
)

INPUT_TABLES = (*WAREHOUSE_TABLES, LANDING_FILES, LANDING_RECORDS, UPLOAD_EVENTS)
ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(10,2)": pyarrow.decimal128(10, 2),
    "decimal(5,2)": pyarrow.decimal128(5, 2),
}

LOADED_AT = datetime(2024, 1, 1)
STAGED_AT = datetime(2024, 1, 20)
STORE_ADDRESS = {
    "address": "1 HARBOR ST",
    "city": "ELVTON",
    "zipcode": "01000",
    "county_number": "7",
    "county": "ORV",
}
CATEGORY = {"category": "100", "category_name": "GIN"}
OPEN_VERSION = {"start_date": date(2023, 1, 1), "end_date": None, "is_active": True}


def make_line(invoice_line_no: str | None = "INV-1001", **overrides) -> dict:
    """Build a fully populated feed line with optional column overrides."""
    return {
        "invoice_line_no": invoice_line_no,
        "date": "01/05/2024",
        "store": "1",
        "name": "CORNER SHOP",
        **STORE_ADDRESS,
        "store_location": "POINT (1 2)",
        **CATEGORY,
        "vendor_no": "30",
        "vendor_name": "TIDE DISTILLING",
        "itemno": "20",
        "im_desc": "TIDE GIN",
        "pack": "12",
        "bottle_volume_ml": "750",
        "state_bottle_cost": "10.00",
        "state_bottle_retail": "15.00",
        "sale_bottles": "12",
        "sale_dollars": "180.00",
        "sale_liters": "9.00",
        "sale_gallons": "2.38",
    } | overrides


def staged(*lines: dict, first_row: int = 1) -> list[dict]:
    """Add staging metadata to feed lines, numbering them in the given order."""
    return [
        {
            "source_row": source_row,
            "file_name": "a.csv",
            "processed_timestamp": STAGED_AT,
        }
        | line
        for source_row, line in enumerate(lines, first_row)
    ]


def make_store_version(store_key: int, store_id: int = 1, **overrides) -> dict:
    return {
        "store_key": store_key,
        "store_id": store_id,
        **STORE_ADDRESS,
        **OPEN_VERSION,
    } | overrides


def make_item_version(item_key: int, itemno: str = "20", **overrides) -> dict:
    prices = {"state_bottle_cost": Decimal(10), "state_bottle_retail": Decimal(15)}
    attributes = {
        "im_desc": "TIDE GIN",
        **CATEGORY,
        "pack": 12.0,
        "bottle_volume_ml": 750.0,
        **prices,
    }
    return {
        "item_key": item_key,
        "itemno": itemno,
        **attributes,
        **OPEN_VERSION,
    } | overrides


def make_vendor_version(vendor_key: int, vendor_no: str = "30", **overrides) -> dict:
    return (
        {
            "vendor_key": vendor_key,
            "vendor_no": vendor_no,
            "vendor_name": "TIDE DISTILLING",
        }
        | OPEN_VERSION
        | overrides
    )


def make_date_row(day: date) -> dict:
    parts = {
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "quarter": (day.month + 2) // 3,
    }
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "date": day,
        **parts,
        "weekday": f"{day:%A}",
    }


def make_fact(sales_key: int, invoice_line_no: str = "INV-0001", **overrides) -> dict:
    keys = {
        "store": 1,
        "date_key": 20230601,
        "store_key": 1,
        "item_key": 1,
        "vendor_key": 1,
    }
    amounts = {
        "revenue": Decimal(180),
        "total_bottles_sold": 12,
        "processed_timestamp": LOADED_AT,
    }
    return (
        {"sales_key": sales_key, "invoice_line_no": invoice_line_no}
        | keys
        | amounts
        | overrides
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table.stored_columns, rows), table.ddl
    )


def make_arrow_table(columns: dict[str, str], rows: Iterable[dict]) -> pyarrow.Table:
    schema = pyarrow.schema(
        (name, ARROW_TYPES[sql_type]) for name, sql_type in columns.items()
    )
    return pyarrow.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table.columns, rows.pop(table.name, ()))
        pyarrow.parquet.write_table(arrow_table, folder / f"{table.name}.parquet")
    assert not rows, f"Unknown tables: {list(rows)}"
    return str(folder)


def write_csv(path: Path, *lines: dict, columns: Sequence[str] = FEED_COLUMNS) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(lines)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Nulls sort last."""
    tuples = sorted(
        map(tuple, rows.select(*columns or "*").collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def list_files_recursively(folder: Path | str) -> list[Path]:
    return sorted(path for path in Path(folder).rglob("*") if path.is_file())
