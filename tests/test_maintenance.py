"""Tests for the data persisted by maintenance jobs. Their returned rows are compared with SQL elsewhere."""

from datetime import date, datetime

import pyarrow.parquet
import pytest

from starcellar.maintenance.backfill import backfill_skipped_sales
from starcellar.maintenance.dimensions import (
    add_missing_dates,
    add_missing_stores,
    repair_dimension_duplicates,
    repair_item_history,
    replay_store_history,
)
from starcellar.maintenance.facts import (
    compact_fact_table,
    upsert_fact_corrections,
    upsert_facts,
)
from starcellar.maintenance.rollback import roll_back_loads
from starcellar.plans.progress import get_high_water_mark
from starcellar.quality.dimensions import (
    dimension_history_audit,
    duplicate_dimension_keys,
)
from starcellar.schemas import (
    DIMENSION_KEYS,
    ITEM,
    ITEM_DIM,
    PROCESSED_FILES,
    REJECTS,
    SALES_FACT,
    STORE_DIM,
)
from starcellar.sources.warehouse import Warehouse
from tests.support.compare import as_tuples
from tests.support.failures import dying_before_write_to
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import (
    LOADED_AT,
    make_date_row,
    make_fact,
    list_files_recursively,
    make_item_version,
    make_line,
    staged,
    make_store_version,
    values,
)


@pytest.fixture
def location(tables):
    return tables(**make_edge_case_tables(seed=2))


def test_dimension_deduplication_removes_all_conflicts(spark, location):
    first_run, second_run = (
        repair_dimension_duplicates(spark, location, location).collect()
        for _ in range(2)
    )
    assert any(row.removed_rows for row in first_run) and not any(
        row.removed_rows for row in second_run
    )
    assert sorted(row[:3] for row in first_run) == sorted(row[:3] for row in second_run)
    assert duplicate_dimension_keys(spark, location).filter("is_conflict").isEmpty()


def test_repaired_item_history_passes_audit_and_preserves_tracked_columns(
    spark, location
):
    rows_before = values(
        Warehouse(spark, location).read(ITEM_DIM), "item_key", *ITEM.tracked
    )
    assert True in values(repair_item_history(spark, location, location), "repaired")
    assert True not in values(
        repair_item_history(spark, location, location), "repaired"
    )
    assert "item" not in values(dimension_history_audit(spark, location), "dimension")
    assert (
        values(Warehouse(spark, location).read(ITEM_DIM), "item_key", *ITEM.tracked)
        == rows_before
    )


def test_history_replay_assigns_unique_keys_and_never_overwrites_referenced_dimension(
    spark, location, tmp_path
):
    version_count = replay_store_history(
        spark, location, str(tmp_path / "replay")
    ).count()
    assert (
        len(
            set(
                values(
                    Warehouse(spark, str(tmp_path / "replay")).read(STORE_DIM),
                    "store_key",
                )
            )
        )
        == version_count
    )
    with pytest.raises(ValueError, match="depend on the store dimension"):
        replay_store_history(spark, location, location)


def test_add_missing_stores_rekeys_facts_after_interrupted_run(spark, tables):
    facts = [
        make_fact(1),
        make_fact(2, store=7, store_key=-1),
        make_fact(3, store=7, store_key=55),
        make_fact(4, store=-1, store_key=-1),
    ]
    location = tables(sales_fact=facts, store_dim=[make_store_version(1)])
    with dying_before_write_to(STORE_DIM):
        add_missing_stores(spark, location, location)
    (key,) = values(add_missing_stores(spark, location, location), "store_key")
    warehouse = Warehouse(spark, location)
    assert values(warehouse.read(SALES_FACT), "sales_key", "store_key") == [
        (1, 1),
        (2, key),
        (3, key),
        (4, -1),
    ]
    assert values(warehouse.read(STORE_DIM), "store_key", "address") == [
        (1, "1 HARBOR ST"),
        (key, "Unknown"),
    ]


def test_compaction_clusters_facts_and_is_idempotent(spark, location):
    compacted_rows = values(
        compact_fact_table(spark, location, location), *SALES_FACT.columns
    )
    facts_df = Warehouse(spark, location).read(SALES_FACT)
    assert values(facts_df, *SALES_FACT.columns) == compacted_rows
    for file in facts_df.inputFiles():
        keys = as_tuples(pyarrow.parquet.read_table(file, columns=list(DIMENSION_KEYS)))
        assert keys == sorted(keys)
    assert set(
        values(compact_fact_table(spark, location, location), "superseded_rows")
    ) == {0}


def test_upsert_keeps_keys_unique_and_is_idempotent(spark, tables):
    facts = [
        make_fact(3, "A"),
        make_fact(2, "A"),
        make_fact(4, "A", store=2),
        make_fact(5, "KEPT"),
    ]
    location = tables(
        sales_fact=facts,
        staging_sales=staged(make_line("A", sale_dollars="7"), make_line("B")),
    )
    upsert_fact_corrections(spark, location, location)
    facts_df = Warehouse(spark, location).read(SALES_FACT)
    rows = values(facts_df, "sales_key", "invoice_line_no", "revenue")
    assert rows[:3] == [(2, "A", 7), (4, "A", 180), (5, "KEPT", 180)] and [
        row[1] for row in rows[3:]
    ] == ["B"]
    assert values(
        upsert_facts(facts_df, facts_df.filter("source_row IS NOT NULL"))
    ) == values(facts_df)
    assert set(
        values(upsert_fact_corrections(spark, location, location), "action")
    ) == {"kept"}


def test_missing_dates_are_added_once(spark, tables):
    date_keys = [20240229, 20240229, 20230229, 20230601, 2023061, -1]
    facts = [
        make_fact(sales_key, date_key=date_key)
        for sales_key, date_key in enumerate(date_keys)
    ]
    location = tables(sales_fact=facts, date_dim=[make_date_row(date(2023, 6, 1))] * 2)
    leap_day = (20240229, date(2024, 2, 29), 2024, 2, 29, 1, "Thursday", 2, 360)
    assert [values(add_missing_dates(spark, location, location)) for _ in range(2)] == [
        [leap_day],
        [],
    ]


def test_backfill_preserves_newer_versions_and_high_water_mark(spark, tables):
    old_lines = [
        make_line("OLD"),
        make_line("STALE", address="OLD ST"),
        make_line("NEW", store="2"),
        make_line("HUGE", sale_dollars="4e11"),
    ]
    rows = staged(
        *(row | {"processed_timestamp": LOADED_AT} for row in old_lines),
        make_line("BACKLOG")
    )
    location = tables(
        staging_sales=rows,
        sales_fact=[make_fact(1, "OLD")],
        store_dim=[make_store_version(1, address="NOW ST")],
    )
    backfilled_df = backfill_skipped_sales(
        spark, location, location, datetime(2024, 2, 1)
    )
    assert values(
        backfilled_df, "invoice_line_no", "address", "store_since", "itemno", "revenue"
    ) == [
        ("NEW", "1 HARBOR ST", date(2024, 2, 1), "20", 180),
        ("STALE", "NOW ST", date(2023, 1, 1), "20", 180),
    ]
    warehouse = Warehouse(spark, location)
    files_before = list_files_recursively(location)
    assert values(warehouse.read(REJECTS), "invoice_line_no", "reason") == [
        ("HUGE", "overflow")
    ]
    assert get_high_water_mark(warehouse) == LOADED_AT
    assert (
        backfill_skipped_sales(spark, location, location).isEmpty()
        and list_files_recursively(location) == files_before
    )


def test_rollback_reverts_loads_since_cutoff_after_interrupted_run(spark, tables):
    cutoff = datetime(2023, 6, 1)
    cutoff_date = date(2023, 6, 1)
    before_cutoff = datetime(2023, 5, 31, 23, 59)
    file_timestamps = {
        "early.csv": before_cutoff,
        "late.csv": cutoff,
        "a.csv": cutoff,
        "timeless.csv": None,
    }
    location = tables(
        sales_fact=[
            make_fact(1, processed_timestamp=before_cutoff),
            make_fact(2, processed_timestamp=cutoff),
            make_fact(3, processed_timestamp=None, store_key=2, item_key=7),
        ],
        store_dim=[
            make_store_version(1, end_date=cutoff_date, is_active=False),
            make_store_version(2, start_date=cutoff_date),
        ],
        item_dim=[make_item_version(7, start_date=cutoff_date)],
        processed_files=[
            {"file_name": name, "processed_timestamp": time}
            for name, time in file_timestamps.items()
        ]
        * 2,
        staging_sales=staged(make_line()),
    )
    assert values(roll_back_loads(spark, location, cut_off=cutoff)) == [
        ("item_dim", "7", "removed", None, None, None),
        ("processed_files", "late.csv", "removed", None, None, None),
        ("sales_fact", "2", "removed", None, None, None),
        ("sales_fact", "3", "rekeyed", 1, -1, 1),
        ("store_dim", "1", "reopened", None, None, None),
        ("store_dim", "2", "removed", None, None, None),
    ]
    with pytest.raises(ValueError, match="needs a cut-off"):
        roll_back_loads(spark, location, location)
    with dying_before_write_to(ITEM_DIM):
        roll_back_loads(spark, location, location, cutoff)
    roll_back_loads(spark, location, location, cutoff)
    warehouse = Warehouse(spark, location)
    files_before = list_files_recursively(location)
    assert values(warehouse.read(SALES_FACT), "sales_key", "store_key", "item_key") == [
        (1, 1, 1),
        (3, 1, -1),
    ]
    assert values(warehouse.read(STORE_DIM), "store_key", "end_date", "is_active") == [
        (1, None, True)
    ]
    assert set(
        values(warehouse.read(PROCESSED_FILES), "file_name")
    ) == file_timestamps.keys() - {"late.csv"}
    assert (
        roll_back_loads(spark, location, location, cutoff).isEmpty()
        and list_files_recursively(location) == files_before
    )
