"""Tests for the reports, using hand-calculated results and boundary cases on both sides of each threshold."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from starcellar.models.elasticity import category_price_elasticity
from starcellar.quality.feed import file_quality_scorecard
from starcellar.reports.feed import quarterly_profit_report
from starcellar.reports.items import (
    item_abc_classes,
    price_change_effect,
    unusual_quantities,
)
from starcellar.reports.sales import geography_rollup
from starcellar.reports.stores import store_order_cadence
from tests.support.tables import (
    make_date_row,
    make_fact,
    make_item_version,
    make_line,
    staged,
    make_store_version,
    values,
)

DAY = date(2023, 6, 1)
CALENDAR = [make_date_row(DAY + timedelta(offset)) for offset in range(-400, 60)]


def make_facts(*overrides):
    """Build one fact row per dict of column overrides, where ``on`` is the offset in days from ``DAY``."""
    date_rows = (
        make_date_row(DAY + timedelta(override.get("on", 0))) for override in overrides
    )
    return [
        make_fact(key, date_key=date_row["date_key"], **overrides[key])
        for key, date_row in enumerate(date_rows)
    ]


def test_quarterly_profit(spark, tables):
    lines = [
        # Deduplication keeps the last two of three duplicates: 3 + 4 bottles at a profit of 5 each.
        *(
            make_line("THRICE", date="3/31/2023", sale_bottles=bottles)
            for bottles in ("100", "3", "4")
        ),
        make_line(
            "THRICE",
            store="2",
            date="2023-01-01T08:00",
            state_bottle_retail=" 10.25",
            sale_bottles="2",
            name=None,
        ),
        make_line("LOSS", date="4/1/2023", state_bottle_cost="1.6e1"),
        make_line("CORRECTED AWAY"),
        make_line("CORRECTED AWAY", sale_bottles="1"),
        make_line("RETURN", sale_bottles="-12"),
        make_line("ONE GALLON", sale_gallons="1.00"),
        make_line("JUNK", sale_dollars="$180"),
        make_line("UNDATED", date="2/30/2023"),
    ]
    report_df = quarterly_profit_report(spark, tables(staging_sales=staged(*lines)))
    assert report_df.collect() == [
        (2023, 1, "2023-Q1", 35.5, 9),
        (2023, 2, "2023-Q2", -12, 12),
    ]


def test_geography_rollup(spark, tables):
    facts = make_facts(
        {
            "revenue": Decimal(100),
            "profit": Decimal(25),
            "total_volume_sold_in_liters": Decimal(9),
        },
        {"store": 2, "revenue": Decimal(300), "profit": Decimal(150)},
        {"store": 3, "store_key": -1, "revenue": Decimal(-50), "profit": Decimal(0)},
    )
    assert values(
        geography_rollup(
            spark,
            tables(sales_fact=facts, store_dim=[make_store_version(1, city=None)]),
        )
    ) == [
        ("city", "ORV", "Unknown", None, 2, 400, 175, 9, 43.75),
        ("city", "Unknown", "Unknown", None, 1, -50, 0, 0, 0),
        ("county", "ORV", None, None, 2, 400, 175, 9, 43.75),
        ("county", "Unknown", None, None, 1, -50, 0, 0, 0),
        ("store", "ORV", "Unknown", 1, 1, 100, 25, 9, 25),
        ("store", "ORV", "Unknown", 2, 1, 300, 150, 0, 50),
        ("store", "Unknown", "Unknown", 3, 1, -50, 0, 0, 0),
        ("total", None, None, None, 3, 350, 175, 9, 50),
    ]


@pytest.mark.parametrize(
    ("cents", "classes"), [((8000, 1500, 500), "ABC"), ((7999, 1500, 501), "AAB")]
)
def test_abc_class_thresholds_are_exactly_80_and_95_percent(
    spark, tables, cents, classes
):
    facts = make_facts(
        *(
            {"item_key": key, "profit": Decimal(amount) / 100}
            for key, amount in enumerate([*cents, -900])
        )
    )
    location = tables(
        sales_fact=facts,
        item_dim=[make_item_version(key, str(key)) for key in range(4)],
    )
    assert values(item_abc_classes(spark, location), "itemno", "abc_class") == list(
        zip("012", classes, strict=True)
    )


def test_price_change_window_spans_56_days_before_to_55_days_after(spark, tables):
    facts = make_facts(
        *(
            {"on": day, "total_bottles_sold": 10**power}
            for power, day in enumerate([-57, -56, -1, 0, 55, 56])
        )
    )
    versions = [
        make_item_version(1),
        make_item_version(2, start_date=DAY, state_bottle_retail=Decimal(16)),
    ]
    location = tables(sales_fact=facts, item_dim=versions, date_dim=CALENDAR)
    assert values(price_change_effect(spark, location)) == [
        (2, "20", DAY, 15, 16, 110, 11_000)
    ]


def test_store_lapses_when_inactive_over_90_days_and_three_times_median_gap(
    spark, tables
):
    order_days = {
        1: [0, 0, -1, -5],
        2: [-90],
        3: [-91],
        4: [-120, -160],
        5: [-121, -161],
    }
    facts = make_facts(
        *(
            {"store": store, "on": day}
            for store, days in order_days.items()
            for day in days
        )
    )
    cadence_df = store_order_cadence(spark, tables(sales_fact=facts, date_dim=CALENDAR))
    assert values(
        cadence_df,
        "store",
        "order_days",
        "median_gap",
        "longest_gap",
        "days_silent",
        "lapsed",
    ) == [
        (1, 3, 2.5, 4, 0, False),
        (2, 1, None, None, 90, False),
        (3, 1, None, None, 91, True),
        (4, 2, 40, 40, 120, False),
        (5, 2, 40, 40, 121, True),
    ]


def test_scorecard_counts_rows_as_late_after_45_days(spark, tables):
    lines = [
        make_line("A", date="12/6/2023"),
        make_line("B", date="12/5/2023", sale_liters="x"),
        make_line("C", date=None),
    ]
    location = tables(
        staging_sales=staged(*lines, make_line("A", file_name="b.csv", city=None))
    )
    assert values(file_quality_scorecard(spark, location)) == [
        ("a.csv", 3, 0, 1, 1, 1, 1, date(2023, 12, 5), date(2023, 12, 6)),
        ("b.csv", 1, 1, 0, 0, 0, 0, date(2024, 1, 5), date(2024, 1, 5)),
    ]


def test_quantity_outliers_exceed_20_times_median_of_at_least_ten_lines(spark, tables):
    bottles = {1: [1, 1, 1, 1, 2, 3, 3, 3, 50, 51], 2: [1] * 8 + [999, -1]}
    facts = make_facts(
        *(
            {"item_key": key, "total_bottles_sold": n}
            for key, counts in bottles.items()
            for n in counts
        )
    )
    outliers_df = unusual_quantities(
        spark,
        tables(
            sales_fact=facts,
            item_dim=[make_item_version(1), make_item_version(2, "21")],
        ),
    )
    assert values(
        outliers_df, "itemno", "total_bottles_sold", "item_lines", "median_bottles"
    ) == [("20", 51, 10, 2.5)]


def test_elasticity_is_minus_two_when_doubling_price_quarters_quantity(spark, tables):
    points = [
        (1, 10, 8),
        (1, 20, 2),
        (2, 50, 400),
        (2, 100, 100),
        (2, 1, 7),
        (3, 5, 1),
        (3, 5, 9),
    ]
    facts = make_facts(
        *(
            {"item_key": i, "average_bottle_price": Decimal(p), "total_bottles_sold": n}
            for i, p, n in points
        )
    )
    versions = [
        make_item_version(1),
        make_item_version(2, "21"),
        make_item_version(3, "22", category_name=None),
    ]
    assert values(
        category_price_elasticity(spark, tables(sales_fact=facts, item_dim=versions))
    ) == [
        ("GIN", 4, 2, pytest.approx(-2)),
        ("Unknown", 2, 1, None),
    ]
