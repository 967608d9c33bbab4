"""Tests for the shuffle volume of jobs whose tables are too large to broadcast."""

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from starcellar.jobs import JOBS
from starcellar.maintenance.facts import reload_ambiguous, upsert_facts
from starcellar.plans.rules import DRY_RUN_TIME
from starcellar.plans.star import with_attributes
from starcellar.schemas import ITEM, LINE_KEY, REJECTS, SALES_FACT, STAGING_SALES, STORE
from starcellar.sources.warehouse import Warehouse
from tests.support.shuffles import (
    PAYLOAD_BYTES,
    LINES,
    NO_BROADCAST_SETTINGS,
    make_large_lines,
    measure_shuffle_bytes,
)
from tests.support.tables import (
    make_arrow_table,
    make_fact,
    make_dataframe,
    make_item_version,
    make_line,
    staged,
    make_store_version,
    values,
    write_tables,
)

NUM_FACTS = 100_000


@pytest.fixture(scope="module")
def session(session_with):
    return session_with(NO_BROADCAST_SETTINGS)


@pytest.fixture(scope="module")
def bulky(tmp_path_factory):
    lines = make_large_lines()
    ambiguous_versions = [
        make_store_version(key, store_id=2, city=lines[3]["city"]) for key in (1, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        staging_sales=staged(*lines),
        store_dim=ambiguous_versions,
    )


def test_upsert_shuffles_only_matched_lines(session, bulky, local_dir):
    df = (
        Warehouse(session, bulky)
        .read(STAGING_SALES)
        .withColumnRenamed("source_row", "sales_key")
    )
    df = df.select("sales_key", *LINE_KEY, "city")
    key = F.col("sales_key")
    existing_df = df.filter(key <= 500)
    incoming_df = df.filter(key.between(491, LINES)).withColumn(
        "sales_key", key + LINES
    )
    merged, shuffle_bytes = measure_shuffle_bytes(
        local_dir, upsert_facts(existing_df, incoming_df).collect
    )
    assert sorted(row.sales_key for row in merged) == [
        *range(1, 501),
        *range(LINES + 501, 2 * LINES + 1),
    ]
    assert 0 < shuffle_bytes < PAYLOAD_BYTES / 4


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("upsert_fact_corrections", LINES - 2),
        ("duplicate_full_rows", 1),
        ("rebuild_warehouse", LINES - 1),
        ("correction_field_changes", 1),
        ("reload_rejected_sales", 1),
        ("transform_increment", LINES),
    ],
)
def test_payloads_of_unique_lines_are_not_shuffled(
    session, bulky, local_dir, name, row_count
):
    rows, shuffle_bytes = measure_shuffle_bytes(
        local_dir, lambda: JOBS[name](session, bulky).collect()
    )
    assert len(rows) == row_count
    assert 0 < shuffle_bytes < PAYLOAD_BYTES / 4


def test_store_attributes_are_not_shuffled_in_item_join(session, tables, local_dir):
    cities = [line["city"] for line in make_large_lines()[:50]]
    location = tables(
        sales_fact=[
            make_fact(key, store_key=key % 50, item_key=key // 50)
            for key in range(LINES)
        ],
        store_dim=[
            make_store_version(key, key, city=city) for key, city in enumerate(cities)
        ],
        item_dim=[make_item_version(key, str(key)) for key in range(LINES // 50)],
    )
    warehouse = Warehouse(session, location)
    joined_df = with_attributes(
        warehouse.read(SALES_FACT),
        warehouse,
        {STORE: ["address", "city"], ITEM: ["itemno"]},
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        local_dir, joined_df.select("sales_key", "city", "itemno").collect
    )
    assert sorted(map(tuple, rows)) == [
        (key, cities[key % 50], str(key // 50)) for key in range(LINES)
    ]
    assert 0 < shuffle_bytes < PAYLOAD_BYTES / 8


@pytest.fixture(scope="module")
def scattered(tmp_path_factory):
    """Stage the large lines in files of 40 rows, with each file referencing the same 40 stores."""
    location = tmp_path_factory.mktemp("scattered")
    staging_dir = location / "staging_sales.parquet"
    staging_dir.mkdir()
    rows = staged(
        *(
            line | {"store": str(i % 40)}
            for i, line in enumerate(make_large_lines()[:LINES])
        )
    )
    for start in range(0, LINES, 40):
        chunk = make_arrow_table(STAGING_SALES.columns, rows[start : start + 40])
        pyarrow.parquet.write_table(chunk, staging_dir / f"{start}.parquet")
    return str(location)


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("rebuild_warehouse", LINES - 1),
        ("reload_rejected_sales", 0),
    ],
)
def test_store_attributes_are_not_shuffled_once_per_input_file(
    session_with, scattered, local_dir, name, row_count
):
    session = session_with({"spark.sql.files.maxPartitionBytes": "1m"})
    rows, shuffle_bytes = measure_shuffle_bytes(
        local_dir, lambda: JOBS[name](session, scattered).collect()
    )
    assert len(rows) == row_count
    assert 0 < shuffle_bytes < PAYLOAD_BYTES / 4


@pytest.fixture(scope="module")
def corrected(tmp_path_factory):
    """Stage each large line as a correction to an earlier, smaller line with the same key."""
    lines = make_large_lines()[:LINES]
    rows = staged(*(line | {"city": None} for line in lines), *lines)
    return write_tables(tmp_path_factory.mktemp("corrected"), staging_sales=rows)


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("rebuild_warehouse", LINES - 1),
        ("transform_increment", LINES),
    ],
)
def test_corrections_are_not_shuffled_with_superseded_lines(
    session, corrected, local_dir, name, row_count
):
    rows, shuffle_bytes = measure_shuffle_bytes(
        local_dir, lambda: JOBS[name](session, corrected).collect()
    )
    assert len(rows) == row_count and all(row.source_row > LINES for row in rows)
    assert 0 < shuffle_bytes < PAYLOAD_BYTES / 4


def test_reload_does_not_shuffle_unrelated_facts(session, tables, local_dir):
    warehouse = Warehouse(session, tables(store_dim=[make_store_version(1)]))
    id_columns = {
        "sales_key": F.col("id"),
        "source_row": F.col("id"),
        "invoice_line_no": F.concat(F.lit("L"), "id"),
    }
    facts_df = (
        session.range(2, NUM_FACTS)
        .crossJoin(make_dataframe(session, SALES_FACT, [make_fact(0)]))
        .withColumns(id_columns)
    )
    warehouse.append(SALES_FACT, facts_df)
    rejects = staged(
        make_line("L1", reason="ambiguous_key"), make_line("L2", reason="ambiguous_key")
    )
    warehouse.append(REJECTS, make_dataframe(session, REJECTS, rejects))
    reloaded_df, shuffle_bytes = measure_shuffle_bytes(
        local_dir, lambda: reload_ambiguous(warehouse, DRY_RUN_TIME)
    )
    assert (
        values(reloaded_df, "invoice_line_no") == ["L1"]
        and warehouse.read(REJECTS).isEmpty()
    )
    assert 0 < shuffle_bytes < NUM_FACTS
