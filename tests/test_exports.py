import csv
from datetime import date

import pyarrow.parquet
import pytest
from pyspark.errors import AnalysisException

from starcellar.reports.exports import export_csv_batches, export_wide_sales
from starcellar.schemas import ARRIVAL_ORDER, FEED_COLUMNS
from tests.support.tables import make_date_row, make_fact


def test_csv_batches_round_trip_feed_in_arrival_order(spark, odd, tmp_path):
    export_csv_batches(spark, odd, str(tmp_path / "out"), chunk_rows=30)
    rows = pyarrow.parquet.read_table(f"{odd}/staging_sales.parquet").to_pylist()
    rows.sort(key=lambda row: [row[name] for name in ARRIVAL_ORDER])
    csv_rows = [[row[name] or "" for name in FEED_COLUMNS] for row in rows]
    expected = {
        f"chunk_{start // 30 + 1}": csv_rows[start : start + 30]
        for start in range(300, len(csv_rows), 30)
    }

    exported = {}
    for partition_dir in (tmp_path / "out").glob("export_name=*"):
        (path,) = partition_dir.glob("*.csv")
        with path.open(newline="", encoding="utf-8") as file:
            header, *exported[partition_dir.name.partition("=")[2]] = csv.reader(file)
        assert header == list(FEED_COLUMNS)
    assert exported == expected | {"total_sale": csv_rows[:300]}


def test_wide_export_partitions_by_month_and_does_not_overwrite(
    spark, tables, tmp_path
):
    location = tables(
        sales_fact=[make_fact(1), make_fact(2, date_key=-1)],
        date_dim=[make_date_row(date(2023, 6, 1))],
    )
    export_wide_sales(spark, location, str(tmp_path / "out"))
    assert {path.name for path in (tmp_path / "out").glob("*=*")} == {
        "sale_month=2023-06",
        "sale_month=Unknown",
    }
    with pytest.raises(AnalysisException, match="already exists"):
        export_wide_sales(spark, location, str(tmp_path / "out"))
