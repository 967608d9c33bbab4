from datetime import date

import pytest

from starcellar.cli import main
from starcellar.jobs import JOBS
from starcellar.operators.checks import DataQualityError
from starcellar.schemas import STORE_DIM
from starcellar.sources.warehouse import Warehouse
from tests.support.tables import (
    make_line,
    staged,
    make_store_version,
    values,
    write_csv,
)


def test_loads_new_warehouse_and_runs_reports(spark, tmp_path, capsys):
    landing, warehouse, report = (
        str(tmp_path / name) for name in ("landing", "warehouse", "report")
    )
    write_csv(
        tmp_path / "landing/a.csv",
        make_line(),
        make_line(),
        make_line(),
        make_line("INV-1002", itemno="21", sale_dollars="5"),
    )
    main(["load", landing, warehouse, "--dedup", "keep_last"])
    assert "loaded: 2" in capsys.readouterr().out

    main(["top_items_per_county", warehouse, "--places", "1", "--output", report])
    assert values(spark.read.parquet(report)) == [(2024, "ORV", 1, "20", 180, 12)]
    main(["quarterly_profit_report", warehouse])
    assert "2024-Q1" in capsys.readouterr().out


def test_extract_stages_files_for_validation_without_loading(spark, tmp_path, capsys):
    write_csv(tmp_path / "landing/a.csv", make_line(state_bottle_cost="4e11"))
    main(["extract", str(tmp_path / "landing"), str(tmp_path / "warehouse")])
    assert capsys.readouterr().out == "a.csv\n"
    with pytest.raises(DataQualityError):
        main(["price_range_check", str(tmp_path / "warehouse"), "--fail"])


def test_single_step_accepts_load_options(spark, tables):
    location = tables(
        staging_sales=staged(make_line(city="ORVBY"), make_line(store="2")),
        store_dim=[make_store_version(1)],
    )
    main(
        [
            "load_store_dim",
            location,
            "--target",
            location,
            "--run-time",
            "2025-03-04",
            "--match",
            "all",
        ]
    )
    stores_df = Warehouse(spark, location).read(STORE_DIM)
    assert values(stores_df, "store_id", "start_date") == [
        (1, date(2023, 1, 1)),
        (2, date(2025, 3, 4)),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_rejects_timezone_aware_run_time(capsys):
    with pytest.raises(SystemExit):
        main(["load", "landing", "warehouse", "--run-time", "2024-02-01T00:00+01:00"])
    assert "no zone" in capsys.readouterr().err
