import csv
import random
import re
from datetime import datetime, timedelta

import pytest

from starcellar.functions.csv_text import NULL_MARKERS
from starcellar.plans.extract import REFUSED_FILES, extract
from starcellar.quality.landing import landing_file_check, preview_landing_files
from starcellar.schemas import FEED_COLUMNS, PROCESSED_FILES, STAGING_SALES
from starcellar.sources.landing import parse_records, read_csv_files
from starcellar.sources.scratch import Scratch
from starcellar.sources.warehouse import Warehouse
from tests.support.failures import dying_before_write_to
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import (
    make_fact,
    list_files_recursively,
    make_line,
    staged,
    values,
    write_csv,
)

RUN_TIME = datetime(2024, 2, 1)
LATER_RUN_TIME = RUN_TIME + timedelta(hours=1)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing 100% [a]+b"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def odd_landing(landing):
    """Write the edge-case landing files and return each file's header and non-blank records, parsed by ``csv``."""
    tables, parsed = make_edge_case_tables(seed=1), {}
    records = sorted(tables["landing_records"], key=lambda record: record["record_no"])
    for file in tables["landing_files"]:
        name = file["file_name"]
        texts = (
            [
                file["header"],
                *(r["csv_text"] for r in records if r["file_name"] == name),
            ]
            if file["header"]
            else []
        )
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text(
            "".join(f"{text}\n" for text in texts), encoding="utf-8"
        )
        parsed[name] = [next(csv.reader([text])) for text in texts if text.strip(" ")]
    return parsed


def test_staged_rows_match_python_csv_parser(
    spark, odd, landing, odd_landing, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "branch"), base=Warehouse(spark, odd))
    new_files = [
        "empty.csv",
        "header only.csv",
        "late/a.csv",
        "month end [1] 50%+é.csv",
        "narrow.csv",
    ]
    assert extract(warehouse, str(landing), RUN_TIME) == new_files

    expected = []
    for name in new_files:
        for row_number, fields in enumerate(odd_landing[name][1:], 1):
            row = {
                k: v
                for k, v in zip(odd_landing[name][0], fields, strict=False)
                if v not in NULL_MARKERS
            }
            expected.append((name, row_number, *map(row.get, FEED_COLUMNS), RUN_TIME))
    staging_df = warehouse.read(STAGING_SALES)
    columns = ("file_name", "row_in_file", *FEED_COLUMNS, "processed_timestamp")
    assert values(staging_df.filter("row_in_file > 0"), *columns) == expected
    assert staging_df.select("source_row").distinct().count() == staging_df.count()
    assert values(warehouse.read(PROCESSED_FILES).dropna()) == [
        (name, RUN_TIME) for name in new_files
    ]


@pytest.mark.parametrize("job", [landing_file_check, preview_landing_files])
def test_landing_folder_and_landing_tables_give_same_results(
    spark, odd, landing, odd_landing, job
):
    assert values(job(spark, odd, landing=str(landing))) == values(job(spark, odd))


@pytest.mark.parametrize(("line_end", "split_bytes"), [("\n", "37"), ("\r\n", "301")])
def test_parses_records_across_partition_boundaries(
    session_with, tmp_path, monkeypatch, line_end, split_bytes
):
    monkeypatch.setattr("starcellar.sources.landing._LINES_PER_BLOCK", 3)
    rng = random.Random(11)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        '"',
        ",",
        " ",
        "é",
        "\\",
        "plain text",
        '\n"',
        "\n" * 40,
    ]
    records = [
        [
            str(n),
            *("".join(rng.choices(fragments, k=rng.randrange(1, 6))) for _ in "bc"),
        ]
        for n in range(120)
    ]
    with (tmp_path / "big.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([["a", "b", "c"], *records])
    session = session_with({"spark.sql.files.maxPartitionBytes": split_bytes})
    parsed_df = parse_records(
        read_csv_files(session, str(tmp_path), ["big.csv"]), ["a", "b", "c"]
    )
    assert values(parsed_df, "record_no", "a", "b", "c") == [
        (n, *record) for n, record in enumerate(records, 1)
    ]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'a,b\n1,BOX 12"\n2,"two\nlines"\n3,7" LID\n4,no line end'
    )
    parsed_df = parse_records(
        read_csv_files(spark, str(tmp_path), ["a.csv"]), ["a", "b"]
    )
    assert values(parsed_df, "a", "b") == [
        ("1", 'BOX 12"'),
        ("2", "two\nlines"),
        ("3", '7" LID'),
        ("4", "no line end"),
    ]


def test_long_fields_and_records_are_not_truncated(spark, tmp_path):
    records = [
        ["1", 'a"b,\n' * 50_000],
        ["2", 'x"' * 400_000],
        ["3", "y", *["surplus"] * 3000],
        ["4", "end"],
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["a", "b"], *records])
    parsed_df = parse_records(
        read_csv_files(spark, str(tmp_path), ["a.csv"]), ["a", "b"]
    )
    assert values(parsed_df, "a", "b") == [tuple(record[:2]) for record in records]


def test_extract_is_idempotent(warehouse, landing, tmp_path):
    write_csv(landing / "a.csv", make_line())
    extract(warehouse, str(landing), RUN_TIME)
    files_before = list_files_recursively(tmp_path)
    assert extract(warehouse, str(landing), LATER_RUN_TIME) == []
    assert list_files_recursively(tmp_path) == files_before


@pytest.mark.parametrize("retry_time", [RUN_TIME, LATER_RUN_TIME])
def test_retry_after_failed_processed_files_write_stages_no_duplicates(
    warehouse, landing, retry_time
):
    write_csv(landing / "a.csv", make_line("A1"), make_line("A2"))
    write_csv(landing / "none.csv")
    with dying_before_write_to(PROCESSED_FILES):
        extract(warehouse, str(landing), RUN_TIME)
    write_csv(landing / "b.csv", make_line("B1"))
    extract(warehouse, str(landing), retry_time)
    assert values(warehouse.read(STAGING_SALES), "source_row", "invoice_line_no") == [
        (1, "A1"),
        (2, "A2"),
        (3, "B1"),
    ]
    assert values(warehouse.read(PROCESSED_FILES), "file_name") == [
        "a.csv",
        "b.csv",
        "none.csv",
    ]


def test_defers_new_files_when_run_time_is_reused(warehouse, landing):
    write_csv(landing / "a.csv", make_line())
    extract(warehouse, str(landing), RUN_TIME)
    write_csv(landing / "b.csv", make_line())
    assert extract(warehouse, str(landing), RUN_TIME) == []
    assert extract(warehouse, str(landing), LATER_RUN_TIME) == ["b.csv"]


def test_row_id_sequence_continues_after_run_with_only_empty_files(
    spark, tables, landing
):
    warehouse = Warehouse(
        spark, tables(staging_sales=staged(make_line(), first_row=90))
    )
    landing.mkdir()
    (landing / "empty.csv").touch()
    assert extract(warehouse, str(landing), RUN_TIME) == ["empty.csv"]
    write_csv(landing / "b.csv", make_line())
    extract(warehouse, str(landing), LATER_RUN_TIME)
    assert values(warehouse.read(STAGING_SALES), "source_row") == [90, 91]


def test_stages_files_that_spark_treats_as_hidden(warehouse, landing):
    names = [".d.csv", "_b é.csv", "_late/c.csv", "a.csv", "sales 2024-01-05T10:30.csv"]
    for name in names:
        write_csv(landing / name, make_line(name))
    assert extract(warehouse, str(landing), RUN_TIME) == names
    assert values(warehouse.read(STAGING_SALES), "file_name", "invoice_line_no") == [
        (name, name) for name in names
    ]


def test_record_with_many_extra_fields_is_staged_and_previewed(
    spark, warehouse, landing
):
    landing.mkdir()
    (landing / "a.csv").write_text('store,name\n1,"a, b"' + ',"x"' * 21_000 + "\n2,c\n")
    extract(warehouse, str(landing), RUN_TIME)
    assert values(warehouse.read(STAGING_SALES), "store", "name") == [
        ("1", "a, b"),
        ("2", "c"),
    ]
    preview_df = preview_landing_files(spark, warehouse.folder.path, str(landing))
    assert values(preview_df, "field_value") == ["1", "2", "a, b", "c"]


def test_preview_avoids_full_file_scan(spark, empty, landing, monkeypatch):
    write_csv(landing / "a.csv", *(make_line(f"L{index}") for index in range(1000)))
    monkeypatch.delattr("starcellar.sources.landing._scan_lines")
    assert values(
        preview_landing_files(spark, empty, str(landing), rows=2, columns=1),
        "field_value",
    ) == ["L0", "L1"]


def test_defers_files_until_run_time_exceeds_high_water_mark(spark, tables, landing):
    warehouse = Warehouse(
        spark, tables(sales_fact=[make_fact(1, processed_timestamp=LATER_RUN_TIME)])
    )
    write_csv(landing / "a.csv", make_line())
    files_per_run = [
        extract(warehouse, str(landing), time)
        for time in (RUN_TIME, LATER_RUN_TIME, LATER_RUN_TIME + timedelta(seconds=1))
    ]
    assert files_per_run == [[], [], ["a.csv"]]


def test_file_with_unclosed_quote_is_rejected_and_logged(warehouse, landing, caplog):
    # The quoting is intentionally malformed.
    write_csv(landing / "fine.csv", make_line())
    (landing / "open.csv").write_text('store,name\n1,"SHOP\n' + "2,OTHER\n" * 3000)
    (landing / "runs on.csv").write_text('store,name\n1,"SHOP\n2,OTHER\n3,"A, B"\n')
    assert extract(warehouse, str(landing), RUN_TIME) == ["fine.csv"]
    assert values(warehouse.read(STAGING_SALES), "file_name") == ["fine.csv"]
    assert "open.csv is refused" in caplog.text

    write_csv(landing / "open.csv", make_line())
    assert extract(warehouse, str(landing), LATER_RUN_TIME) == ["open.csv"]
    assert values(warehouse.read(PROCESSED_FILES), "file_name") == [
        "fine.csv",
        "open.csv",
    ]
    expected_rejections = [
        (name, "unclosed_quote", RUN_TIME) for name in ("open.csv", "runs on.csv")
    ]
    assert values(warehouse.read(REFUSED_FILES)) == expected_rejections


def test_shuffles_only_multiline_records_and_detects_modified_file(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text('a\n111\n"2\n2"\n')
    with Scratch() as scratch:
        records_df = read_csv_files(
            spark, str(tmp_path), ["a.csv"], scratch.table
        ).records
        records_df.explain()
        assert re.findall(
            r"\bExchange \w+\((\w+)\S+ (\w+)", capsys.readouterr().out
        ) == [("file_name", "record_no")]
        (tmp_path / "a.csv").write_text('a\n1\n1\n"2\n2"\n')
        with pytest.raises(Exception, match="while it was being read"):
            records_df.collect()
