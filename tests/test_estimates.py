"""Check that sketches and sampling stay within their error bounds relative to exact counts."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet
import pytest

from starcellar.quality.feed import (
    ID_COLUMNS,
    approx_column_cardinality,
    approx_heavy_keys,
)
from starcellar.reports.feed import sample_invoices
from starcellar.reports.invoices import (
    QUANTILES,
    approx_category_reach,
    approx_invoice_quantiles,
)
from starcellar.schemas import FEED_COLUMNS
from starcellar.sql_files import read_sql
from tests.support.compare import run_sql
from tests.support.tables import values


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_staged_rows(folder):
    return pyarrow.parquet.read_table(f"{folder}/staging_sales.parquet").to_pylist()


def read_dated_facts(folder):
    facts = run_sql(read_sql("reported_facts"), folder).to_pylist()
    return [fact for fact in facts if fact["sale_date"] and fact["store"] != -1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark, folder):
    rows = read_staged_rows(folder)
    non_null_values = {
        name: [row[name] for row in rows if row[name] is not None]
        for name in FEED_COLUMNS
    }
    assert {
        row[0]: row[1:] for row in approx_column_cardinality(spark, folder).collect()
    } == {
        name: (len(texts), approx_count(len(set(texts))))
        for name, texts in non_null_values.items()
    }


@pytest.mark.parametrize("share", [0.01, 0.09])
def test_heavy_keys(spark, folder, share):
    rows = read_staged_rows(folder)
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in ID_COLUMNS
        if row[name] is not None
    )
    estimates = {
        row[:2]: row.rows_estimate
        for row in approx_heavy_keys(spark, folder, share).collect()
    }
    assert (
        estimates
        and {key for key, count in counts.items() if count >= share * len(rows)}
        <= estimates.keys()
    )
    for key, estimate in estimates.items():
        assert counts[key] >= share / 2 * len(rows) >= abs(estimate - counts[key])


def test_category_reach(spark, folder):
    periods = defaultdict(list)
    for fact in read_dated_facts(folder):
        for period in (f"{fact['sale_date']:%Y-%m}", f"{fact['sale_date']:%Y}", "all"):
            periods[fact["category_name"], period].append(
                (fact["store"], fact["invoice"])
            )
    assert {
        row[:2]: row[2:] for row in approx_category_reach(spark, folder).collect()
    } == {
        key: (
            len(lines),
            approx_count(len({store for store, _ in lines})),
            approx_count(len(set(lines))),
        )
        for key, lines in periods.items()
    }


def test_invoice_quantiles(spark, folder):
    invoices = defaultdict(list)
    totals_by_quarter = defaultdict(list)
    for fact in read_dated_facts(folder):
        invoices[fact["store"], fact["invoice"]].append(fact)
    for facts in invoices.values():
        totals_by_quarter[min(fact["year_quarter"] for fact in facts)].append(
            sum(fact["revenue"] for fact in facts)
        )
    report = approx_invoice_quantiles(spark, folder).collect()
    assert {row.year_quarter: row.invoices for row in report} == {
        quarter: len(totals) for quarter, totals in totals_by_quarter.items()
    }
    for row in report:
        totals = totals_by_quarter[row.year_quarter]
        for name, quantile in QUANTILES.items():
            assert row[name] in totals
            assert (
                sum(total < row[name] for total in totals) / len(totals)
                <= quantile + 0.005
            )
            assert (
                sum(total <= row[name] for total in totals) / len(totals)
                >= quantile - 0.005
            )


def test_samples_ten_percent_of_complete_invoices_independently_of_other_rows(
    spark, folder, tables
):
    rows = read_staged_rows(folder)
    sampled_ids = set(values(sample_invoices(spark, folder), "source_row"))
    invoices = defaultdict(set)
    for row in rows:
        if row["store"] is not None and row["invoice_line_no"] is not None:
            invoices[row["store"], row["invoice_line_no"][:-3]].add(row["source_row"])
    sampled_invoices = [
        row_ids for row_ids in invoices.values() if row_ids & sampled_ids
    ]
    assert set().union(*sampled_invoices) == sampled_ids
    assert abs(len(sampled_invoices) - len(invoices) / 10) <= math.sqrt(len(invoices))

    subset = rows[::-2]
    resampled_ids = values(
        sample_invoices(spark, tables(staging_sales=subset)), "source_row"
    )
    assert set(resampled_ids) == sampled_ids & {row["source_row"] for row in subset}
