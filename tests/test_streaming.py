"""The streams across several deliveries, restarts and failures. A single delivery is compared with SQL elsewhere."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet
import pytest

from starcellar.plans.extract import REFUSED_FILES
from starcellar.schemas import (
    PROCESSED_FILES,
    REJECTS,
    SALES_FACT,
    STAGING_SALES,
    STORE_DIM,
    UPLOAD_EVENTS,
)
from starcellar.sources.warehouse import Warehouse
from starcellar.sql_files import read_sql
from starcellar.streaming.landing import watch_landing
from starcellar.streaming.runner import read_key_ranges
from starcellar.streaming.totals import (
    DAILY_COUNTY_SALES,
    SEEN_LINES,
    STORE_TOTALS,
    stream_corrected_store_totals,
    stream_daily_county_sales,
)
from starcellar.streaming.triggered import load_notified_files
from starcellar.streaming.uploads import (
    COUNTED_EVENTS,
    UPLOAD_DECISIONS,
    route_upload_events,
    stream_upload_bursts,
)
from starcellar.streaming.vendors import VENDOR_HISTORY, stream_vendor_history
from tests.support.compare import assert_same_table, run_sql
from tests.support.failures import dying_before_write_to
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import (
    list_files_recursively,
    make_dataframe,
    make_line,
    staged,
    values,
    write_csv,
    write_tables,
)


def make_upload_event(
    event_id, name, event_time=datetime(2024, 1, 5), bucket="feed-landing"
):
    payload = json.dumps({"data": {"bucket": bucket, "name": name}})
    return {"event_id": event_id, "event_time": event_time, "payload": payload}


def delete_last_commit(folder):
    """Leave the checkpoint as if the stream had died just after its last batch's writes."""
    commit = max(
        folder.glob("checkpoints/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "source", "last_written"),
    [
        (stream_daily_county_sales, STAGING_SALES, DAILY_COUNTY_SALES),
        (stream_corrected_store_totals, STAGING_SALES, SEEN_LINES),
        (stream_vendor_history, STAGING_SALES, VENDOR_HISTORY),
        (route_upload_events, UPLOAD_EVENTS, UPLOAD_DECISIONS),
        (stream_upload_bursts, UPLOAD_EVENTS, COUNTED_EVENTS),
    ],
)
def test_result_does_not_depend_on_order_batches_or_stops(
    spark, odd, tables, tmp_path, job, source, last_written
):
    rows = pyarrow.parquet.read_table(f"{odd}/{source.name}.parquet").to_pylist()
    random.Random(13).shuffle(rows)
    location = tables(**make_edge_case_tables(seed=1) | {source.name: rows[::3]})
    target = tmp_path / "live"

    def deliver(delivery):
        Warehouse(spark, location).append(
            source, make_dataframe(spark, source, delivery)
        )

    job(spark, location, str(target))
    deliver(rows[1::3])
    with dying_before_write_to(last_written):
        job(spark, location, str(target))
    deliver(rows[2::3])
    job(spark, location, str(target))
    delete_last_commit(target)
    assert_same_table(
        job(spark, location, str(target)).toArrow(),
        run_sql(read_sql(job.__name__), odd),
    )


def test_county_totals_are_the_same_with_too_many_stores_to_broadcast(
    session_with, odd
):
    totals = stream_daily_county_sales(
        session_with({"spark.sql.autoBroadcastJoinThreshold": "1"}), odd
    ).toArrow()
    assert_same_table(totals, run_sql(read_sql("stream_daily_county_sales"), odd))


@pytest.mark.parametrize(
    "job",
    [stream_daily_county_sales, stream_corrected_store_totals, stream_vendor_history],
)
def test_the_files_of_an_unfinished_write_are_not_streamed(spark, tmp_path, job):
    warehouse = Warehouse(spark, str(tmp_path / "ware house 100%"))
    warehouse.append(
        STAGING_SALES,
        make_dataframe(
            spark, STAGING_SALES, staged(make_line(vendor_name="DEAD"), first_row=2)
        ),
    )
    Path(
        warehouse.newest_write(STAGING_SALES).path.removeprefix("file:"), "_SUCCESS"
    ).unlink()
    warehouse.append(
        STAGING_SALES, make_dataframe(spark, STAGING_SALES, staged(make_line()))
    )
    expected = run_sql(
        read_sql(job.__name__),
        write_tables(tmp_path / "plain", staging_sales=staged(make_line())),
    )
    assert_same_table(job(spark, warehouse.folder.path).toArrow(), expected)


def test_bursts_ignore_a_change_to_summer_time(session_with, tables):
    events = [
        make_upload_event(hour, "a.csv", datetime(2024, 3, 10, hour, 30))
        for hour in (2, 3)
    ]
    session = session_with({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert values(
        stream_upload_bursts(session, tables(upload_events=events)), "event_count"
    ) == [1, 1]


def test_many_small_batches_with_late_rows_leave_few_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starcellar.streaming.runner.MAX_FILES_PER_BATCH", 1)
    monkeypatch.setattr("starcellar.sources.warehouse.LOG_FAN_IN", 3)
    monkeypatch.setattr("starcellar.sources.warehouse.MAX_SMALL_WRITES", 4)
    source = Warehouse(spark, str(tmp_path / "source"))
    output = Warehouse(spark, str(tmp_path / "live"))
    rows = []
    for batch in range(10):
        new = make_line(f"INV-{batch}00000001", date=f"{batch + 1}/1/2023")
        rows += staged(
            new,
            make_line("INV-000000001", sale_dollars=str(batch)),
            first_row=2 * batch,
        )
        source.append(STAGING_SALES, make_dataframe(spark, STAGING_SALES, rows[-2:]))
    totals = stream_corrected_store_totals(
        spark, source.folder.path, output.folder.path
    ).toArrow()
    plain = write_tables(tmp_path / "plain", staging_sales=rows)
    assert_same_table(totals, run_sql(read_sql("stream_corrected_store_totals"), plain))
    assert [
        len(output.read(table).inputFiles()) for table in (SEEN_LINES, STORE_TOTALS)
    ] == [2, 2]
    near = read_key_ranges(
        output, SEEN_LINES, make_dataframe(spark, STAGING_SALES, rows[-2:])
    )
    assert set(values(near, "invoice_line_no")) == {"INV-000000001", "INV-900000001"}


def test_arriving_files_are_loaded_once_and_archived(spark, tmp_path):
    landing, location, archive = (
        tmp_path / name for name in ("landing", "warehouse", "archive")
    )

    def watch():
        watch_landing(spark, str(landing), str(location), str(archive))

    write_csv(
        landing / "a [1].csv",
        make_line("A", sale_dollars="1"),
        make_line("A", sale_dollars="2"),
    )
    write_csv(
        landing / "late/a [1].csv",
        make_line("BAR CODE", state_bottle_cost="4e11"),
        make_line("A", sale_dollars="3"),
    )
    write_csv(
        landing / "refused.csv",
        make_line("FINE", store="9"),
        make_line("LAST", store="9", state_bottle_cost="4e11"),
    )
    write_csv(landing / "b.csv.tmp", make_line("UNFINISHED"))
    with dying_before_write_to(SALES_FACT):
        watch()
    watch()
    delete_last_commit(location)
    write_csv(landing / "old.csv", make_line("B"))
    os.utime(landing / "old.csv", (86_400, 86_400))
    watch()

    warehouse = Warehouse(spark, str(location))
    assert values(warehouse.read(SALES_FACT), "invoice_line_no", "revenue") == [
        ("A", 2),
        ("A", 3),
        ("B", 180),
    ]
    assert values(warehouse.read(REJECTS), "invoice_line_no", "reason") == [
        ("BAR CODE", "overflow")
    ]
    assert values(warehouse.read(PROCESSED_FILES), "file_name") == [
        "a [1].csv",
        "late/a [1].csv",
        "old.csv",
    ]
    assert values(warehouse.read(REFUSED_FILES), "file_name", "reason") == [
        ("refused.csv", "oversized_price")
    ]
    assert values(warehouse.read(STORE_DIM), "store_id") == [1]
    assert [path.name for path in list_files_recursively(landing)] == [
        "b.csv.tmp",
        "refused.csv",
    ]
    assert sorted(path.name for path in list_files_recursively(archive)) == [
        "a [1].csv",
        "a [1].csv",
        "old.csv",
    ]


def test_a_running_stream_also_loads_hidden_and_empty_files(spark, tmp_path):
    landing, location, archive = (
        tmp_path / name for name in ("landing", "warehouse", "archive")
    )
    names = [".d.csv", "_b.csv", "_late/c.csv", "at 10:30.csv"]
    for name in names:
        write_csv(landing / name, make_line(name))
    (landing / "empty.csv").touch()
    with ThreadPoolExecutor() as pool:
        watching = pool.submit(
            watch_landing,
            spark,
            str(landing),
            str(location),
            str(archive),
            every="1 second",
        )
        deadline = time.monotonic() + 300
        while (
            list_files_recursively(landing)
            and not watching.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        for query in spark.streams.active:
            query.stop()
    assert not list_files_recursively(landing), watching.exception()
    assert (
        values(Warehouse(spark, str(location)).read(SALES_FACT), "invoice_line_no")
        == names
    )


def test_notified_files_are_loaded_once_across_a_stop(spark, tables, tmp_path):
    landing = tmp_path / "landing"
    write_csv(
        landing / "a.csv",
        make_line("A"),
        make_line("UNDATED", date="soon"),
        make_line("INCOMPLETE", name=""),
    )
    write_csv(landing / "huge.csv", make_line(state_bottle_retail="1e9"))
    for name in ("known.csv", "unnamed.csv", "notes.txt"):
        write_csv(landing / name, make_line())
    write_csv(landing / "none.csv")
    named = [
        "a.csv",
        "a.csv",
        "huge.csv",
        "known.csv",
        "notes.txt",
        "none.csv",
        "gone.csv",
    ]
    events = [
        *(make_upload_event(*event) for event in enumerate(named)),
        make_upload_event(0, "a.csv"),
        make_upload_event(9, "unnamed.csv", bucket="x"),
    ]
    location = tables(
        upload_events=events, processed_files=[{"file_name": "known.csv"}]
    )
    with dying_before_write_to(SALES_FACT):
        load_notified_files(spark, location, str(landing), location)
    Warehouse(spark, location).append(
        UPLOAD_EVENTS,
        make_dataframe(spark, UPLOAD_EVENTS, [make_upload_event(10, "a.csv")]),
    )
    assert values(load_notified_files(spark, location, str(landing), location)) == [
        ("a.csv", 3, "loaded", 3, 1, 1, 180),
        ("gone.csv", 1, "missing", 0, 0, 0, 0),
        ("huge.csv", 1, "refused", 0, 0, 0, 0),
        ("known.csv", 1, "processed", 0, 0, 0, 0),
        ("none.csv", 1, "loaded", 0, 0, 0, 0),
        ("notes.txt", 1, "not_csv", 0, 0, 0, 0),
    ]


def test_an_archive_inside_the_landing_folder_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the landing folder"):
        watch_landing(
            spark, str(tmp_path), str(tmp_path / "warehouse"), str(tmp_path / "done")
        )
