from datetime import date, datetime
from decimal import Decimal

import pytest

from starcellar.operators.checks import DataQualityError
from starcellar.plans.create import rebuild_warehouse
from starcellar.plans.dimensions import load_item_dim, load_store_dim
from starcellar.plans.progress import LOAD_LOG
from starcellar.plans.rules import LoadRules
from starcellar.plans.transform import transform, transform_increment
from starcellar.quality.dimensions import join_fanout_check
from starcellar.quality.feed import price_range_check
from starcellar.schemas import (
    ITEM_DIM,
    REJECTS,
    STORE,
    STORE_DIM,
    WAREHOUSE_TABLES,
)
from starcellar.sources.folders import Folder
from starcellar.sources.warehouse import Warehouse
from tests.support.tables import (
    LOADED_AT,
    make_fact,
    make_item_version,
    make_line,
    staged,
    make_store_version,
    values,
    make_vendor_version,
    write_csv,
    write_tables,
)

RUN_TIME = datetime(2024, 2, 1)
DANGLING_KEY = 10**9


def set_up_warehouse(base_dir):
    """Create a warehouse with one existing fact and a staging backlog, plus a landing file covering each load outcome."""
    write_csv(
        base_dir / "landing/new.csv",
        make_line("CORRECTED", sale_dollars="150"),
        make_line("INCOMPLETE", vendor_name="NA"),
        make_line("UNDATED", date="pending", store="2"),
        make_line("HUGE", sale_dollars="400123456789"),
        make_line("AMBIGUOUS", vendor_no="31"),
        make_line("NO STORE", store="closed", itemno="21.0"),
        make_line("MOVED", address="9 NEW ST", store_location=""),
    )
    location = write_tables(
        base_dir / "warehouse",
        staging_sales=staged(
            make_line("PASSED", processed_timestamp=LOADED_AT), make_line("CORRECTED")
        ),
        sales_fact=[make_fact(5, "OLD", item_key=DANGLING_KEY)],
        store_dim=[make_store_version(1)],
        item_dim=[make_item_version(1)],
        vendor_dim=[
            make_vendor_version(1),
            make_vendor_version(2, "31"),
            make_vendor_version(3, "31"),
        ],
    )
    return str(base_dir / "landing"), location


def snapshot_tables(warehouse):
    tables = (*WAREHOUSE_TABLES, REJECTS, LOAD_LOG)
    return {
        table.name: values(warehouse.read(table).drop("fact_version"))
        for table in tables
    }


def test_rejects_unknown_dedup_rule():
    with pytest.raises(ValueError, match="keep_first"):
        LoadRules(dedup="keep_first")


def test_drops_line_when_latest_record_is_incomplete(spark, tables):
    location = tables(
        staging_sales=staged(
            make_line("A"), make_line("A", sale_gallons=None), make_line("B", city=None)
        )
    )
    assert values(transform_increment(spark, location), "invoice_line_no", "city") == [
        ("B", "Unknown")
    ]


def test_unparseable_price_is_stored_as_minus_one_with_warning(spark, tables, caplog):
    items_df = load_item_dim(
        spark,
        tables(staging_sales=staged(make_line(state_bottle_cost="$9.50", pack="case"))),
    )
    assert values(items_df, "state_bottle_cost", "pack") == [(Decimal(-1), None)]
    assert "unreadable price" in caplog.text


def test_dimension_merge_is_idempotent(spark, tables):
    location = tables(
        staging_sales=staged(make_line(city="ORVBY")), store_dim=[make_store_version(1)]
    )
    dry_run = values(load_store_dim(spark, location))
    first_run, second_run = (
        values(load_store_dim(spark, location, location, time))
        for time in (RUN_TIME, None)
    )
    assert len(first_run) == 2 and dry_run == first_run == second_run


def test_join_fanout_check_fails_on_duplicate_active_versions(spark, tables):
    location = tables(
        staging_sales=staged(make_line()),
        store_dim=[make_store_version(1), make_store_version(2)],
    )
    with pytest.raises(DataQualityError, match="multiply rows"):
        join_fanout_check(spark, location, fail=True)


def test_in_place_rebuild_is_atomic(spark, tables, monkeypatch):
    old_tables = {
        "sales_fact": [make_fact(1, "OLD")],
        "store_dim": [make_store_version(1, 5)],
        "item_dim": [make_item_version(1)],
    }
    location = tables(
        staging_sales=staged(
            make_line("NEW"), make_line(itemno="21", state_bottle_cost="4e11")
        ),
        **old_tables
    )
    warehouse = Warehouse(spark, location)
    lenient_rules = LoadRules(fail_on_oversized_price=False)
    tables_before = snapshot_tables(warehouse)
    original_move = Folder.move

    def fail_on_item_dim_move(folder, name, destination):
        if name.startswith(ITEM_DIM.name):
            raise OSError("stopped by the test")
        original_move(folder, name, destination)

    with pytest.raises(DataQualityError):
        rebuild_warehouse(spark, location, location)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Folder, "move", fail_on_item_dim_move)
        rebuild_warehouse(spark, location, location, rules=lenient_rules)
    assert snapshot_tables(warehouse) == tables_before
    assert values(
        rebuild_warehouse(spark, location, location, rules=lenient_rules),
        "invoice_line_no",
    ) == ["NEW"]
    assert values(warehouse.read(STORE_DIM), "store_id") == [1]
