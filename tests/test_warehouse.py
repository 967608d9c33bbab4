from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from starcellar.operators.checks import DataQualityError
from starcellar.plans.create import create_warehouse
from starcellar.schemas import WAREHOUSE_TABLES, Table
from starcellar.sources.scratch import Scratch, get_shared_folder
from starcellar.sources.warehouse import Warehouse, open_for_writing, open_warehouse
from tests.support.tables import ARROW_TYPES, make_fact, values

NUMBERS_TABLE = Table("numbers", {"id": "bigint"}, required=("id",))


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ware [house] {1}"))
    warehouse.append(NUMBERS_TABLE, spark.range(2), batch=7)
    return warehouse


def test_append_adds_rows_and_replace_can_read_target_table(spark, warehouse):
    assert values(warehouse.append(NUMBERS_TABLE, spark.range(1, 3)), "id") == [1, 2]
    assert warehouse.last_batch(NUMBERS_TABLE) == 7
    warehouse.replace(NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).filter("id > 0"))
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [1, 1, 2]
    warehouse.clear(NUMBERS_TABLE)
    assert warehouse.read(NUMBERS_TABLE).isEmpty()


def test_append_small_compacts_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr("starcellar.sources.warehouse.MAX_SMALL_WRITES", 2)
    for batch_id in (8, 9):
        warehouse.append_small(
            NUMBERS_TABLE, spark.range(batch_id, batch_id + 1), batch_id
        )
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [0, 1, 8, 9]
    assert [write.batch for write in warehouse.writes(NUMBERS_TABLE)] == [9]


def test_rewrite_affects_only_files_with_matching_keys(spark, warehouse):
    for start in (10, 20):
        warehouse.append(NUMBERS_TABLE, spark.range(start, start + 2, numPartitions=1))
    warehouse.rewrite(
        NUMBERS_TABLE, spark.range(11, 12), lambda df: df.selectExpr("-id AS id")
    )
    warehouse.rewrite(
        NUMBERS_TABLE, spark.range(-11, -10), lambda df: df.selectExpr("id * 10 AS id")
    )
    warehouse.rewrite(
        NUMBERS_TABLE, spark.range(11, 12), lambda df: df.union(spark.range(5, 6))
    )
    with pytest.raises(Exception, match="must not be null"):
        warehouse.rewrite(
            NUMBERS_TABLE,
            spark.range(20, 21),
            lambda df: df.selectExpr("nullif(id, 21) AS id"),
        )
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [-110, -100, 0, 1, 5, 20, 21]


def test_superseded_file_is_not_read_after_rewrite(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(7, 8, numPartitions=1))
    (superseded_file,) = Path(
        warehouse.newest_write(NUMBERS_TABLE).path.removeprefix("file:")
    ).glob("*.parquet")
    warehouse.rewrite(NUMBERS_TABLE, spark.range(7, 8), lambda df: df)
    superseded_file.write_text("no longer Parquet")
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [0, 1, 7]


def test_null_in_required_column_is_rejected_without_data_loss(spark, warehouse):
    with pytest.raises(Exception, match="numbers.id must not be null"):
        warehouse.replace(
            NUMBERS_TABLE, spark.range(9).select(F.nullif("id", F.lit(8)).alias("id"))
        )
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [0, 1]


def test_string_in_integer_column_is_rejected(spark, warehouse):
    with pytest.raises(DataQualityError, match="id is string"):
        warehouse.append(
            NUMBERS_TABLE, spark.range(1).select(F.col("id").cast("string"))
        )


def test_uncommitted_write_is_ignored_and_does_not_block_retry(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(5, 6))
    Path(
        warehouse.newest_write(NUMBERS_TABLE).path.removeprefix("file:"), "_SUCCESS"
    ).unlink()
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [0, 1]
    warehouse.append(NUMBERS_TABLE, spark.range(5, 6))
    assert values(warehouse.read(NUMBERS_TABLE), "id") == [0, 1, 5]


def test_read_raises_on_concurrent_write_conflict(spark, warehouse, monkeypatch):
    base_write = warehouse.newest_write(NUMBERS_TABLE)
    monkeypatch.setattr(warehouse, "newest_write", lambda table: base_write)
    for _ in range(2):
        warehouse.append(NUMBERS_TABLE, spark.range(1))
    with pytest.raises(RuntimeError, match="Two jobs wrote numbers at once"):
        warehouse.read(NUMBERS_TABLE)


def test_source_warehouse_is_modified_only_when_it_is_the_target(spark, warehouse):
    location = warehouse.folder.path
    dry_run = open_for_writing(spark, location, None)
    dry_run.append(NUMBERS_TABLE, spark.range(2, 3))
    assert (
        values(dry_run.read(NUMBERS_TABLE), "id"),
        values(warehouse.read(NUMBERS_TABLE), "id"),
    ) == ([0, 1, 2], [0, 1])
    in_place = open_for_writing(spark, location, location.removeprefix("file:") + "/")
    in_place.append(NUMBERS_TABLE, spark.range(3, 4))
    assert (
        values(in_place.read(NUMBERS_TABLE), "id")
        == values(warehouse.read(NUMBERS_TABLE), "id")
        == [0, 1, 3]
    )


def test_missing_table_is_empty_but_missing_warehouse_raises(spark, tmp_path):
    df = open_warehouse(spark, str(tmp_path)).read(NUMBERS_TABLE)
    assert df.dtypes == [("id", "bigint")] and df.isEmpty()
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, str(tmp_path / "mistyped"))


def test_create_warehouse_loads_source_rows_idempotently(spark, odd, tmp_path):
    create_warehouse(spark, odd, str(tmp_path))
    report = create_warehouse(spark, odd, str(tmp_path)).collect()
    expected = []
    for table in WAREHOUSE_TABLES:
        source = pyarrow.parquet.read_table(f"{odd}/{table.name}.parquet")
        for position, (name, column) in enumerate(
            zip(source.column_names, source.columns, strict=True), 1
        ):
            expected.append(
                (
                    table.name,
                    name,
                    position,
                    column.type,
                    len(column),
                    len(column) - column.null_count,
                )
            )
    actual = {
        (*row[:3], ARROW_TYPES[row.data_type], row.row_count, row.non_null_count)
        for row in report
    }
    assert actual == set(expected) and len(report) == len(expected)
    assert sum(row.required for row in report) == 16


def test_create_warehouse_rejects_fact_with_null_foreign_key(spark, tables):
    with pytest.raises(Exception, match="sales_fact.item_key must not be null"):
        create_warehouse(spark, tables(sales_fact=[make_fact(1, item_key=None)]))


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with Scratch() as scratch:
        scratch_file = Path(
            scratch.table(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_tables_use_zstd_compression(warehouse, tmp_path):
    footers = [
        pyarrow.parquet.read_metadata(path) for path in tmp_path.rglob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
