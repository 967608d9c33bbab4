import random
from datetime import date, timedelta

import pytest

from starcellar.operators.history import lookup_keys_as_of, collapse_to_periods
from starcellar.operators.scd2 import scd2_assign_keys, scd2_classify, scd2_merge
from starcellar.schemas import STORE, STORE_DIM
from tests.support.tables import (
    STORE_ADDRESS,
    make_dataframe,
    make_store_version,
    values,
)

TODAY = date(2024, 2, 1)


@pytest.fixture
def stores(spark):
    return lambda *rows: make_dataframe(spark, STORE_DIM, rows)


@pytest.fixture
def incoming(stores):
    return lambda changes: stores(
        *(
            make_store_version(0, store_id, **overrides)
            for store_id, overrides in changes.items()
        )
    ).select("store_id", *STORE_ADDRESS)


def merge(versions_df, incoming, match="any", keys_above=-1):
    return scd2_merge(
        versions_df,
        scd2_assign_keys(incoming, versions_df, STORE, match, keys_above),
        STORE,
        TODAY,
    )


@pytest.mark.parametrize(("match", "changed"), [("any", [2, 3]), ("all", [3])])
def test_merge_expires_and_inserts_versions_for_changed_stores(
    stores, incoming, match, changed
):
    versions_df = stores(*(make_store_version(key, key) for key in (1, 2, 3, 4)))
    batch_df = incoming(
        {
            1: {},
            2: {"address": "9 NEW ST"},
            3: dict.fromkeys(STORE_ADDRESS, "ELSEWHERE"),
            5: {},
        }
    )
    merged = merge(versions_df, batch_df, match).collect()
    assert sorted(
        row.store_id for row in merged if row.is_active and row.end_date is None
    ) == [1, 2, 3, 4, 5]
    assert sorted(
        (row.store_key, row.end_date) for row in merged if not row.is_active
    ) == [(k, TODAY) for k in changed]
    assert sorted(row.store_id for row in merged if row.start_date == TODAY) == [
        *changed,
        5,
    ]
    assert len({row.store_key for row in merged}) == len(merged)
    assert sorted(
        merge(stores(*(row.asDict() for row in merged)), batch_df, match).collect()
    ) == sorted(merged)


def test_classification_compares_every_active_row(stores, incoming):
    versions_df = stores(
        *(make_store_version(1, 1), make_store_version(2, 1)),
        *(
            make_store_version(3, 2, city=None),
            make_store_version(4, 2, county="orv"),
            make_store_version(5, 2),
        ),
        make_store_version(6, 3, is_active=None),
        make_store_version(7, 4),
        make_store_version(8, 5, city=None),
    )
    classified_df = scd2_classify(
        incoming({1: {}, 2: {}, 3: {}, 5: {"city": None}}), versions_df, STORE
    )
    assert values(classified_df, "store_id", "status", "changed_columns") == [
        (1, "unchanged", ""),
        (2, "changed", "city,county"),
        (3, "new", ""),
        (4, "absent", ""),
        (5, "unchanged", ""),
    ]


def test_initial_load_inserts_active_versions_above_existing_keys(stores, incoming):
    merged = merge(stores(), incoming({1: {}, 2: {}}), keys_above=10**12).collect()
    assert sorted((row.store_id, row.start_date) for row in merged) == [
        (1, TODAY),
        (2, TODAY),
    ]
    assert all(row.is_active for row in merged)
    assert min(row.store_key for row in merged) > 10**12


def test_reverting_to_previous_state_starts_new_period(spark):
    days = [date(2024, 1, day) for day in (1, 2, 9, 10, 11)]
    states_df = spark.createDataFrame(
        zip("kkkkk", days, ["a", "a", None, "a", "a"], strict=True),
        ["key", "day", "state"],
    )
    assert values(
        collapse_to_periods(states_df, "key", "day", ["state"]).drop("key")
    ) == [
        (days[0], "a", days[2], False, 2),
        (days[2], None, days[3], False, 1),
        (days[3], "a", None, True, 2),
    ]


def test_as_of_lookup_falls_back_to_earlier_overlapping_version(spark, stores):
    versions_df = stores(
        make_store_version(1, start_date=date(2023, 1, 2), end_date=date(2023, 1, 6)),
        make_store_version(2, start_date=date(2023, 1, 3), end_date=date(2023, 1, 4)),
        make_store_version(3, start_date=date(2023, 1, 5), end_date=date(2023, 1, 5)),
        make_store_version(4, start_date=date(2023, 1, 7)),
    )
    sales_df = spark.createDataFrame(
        [(1, date(2023, 1, day)) for day in range(1, 9)], "store_id bigint, day date"
    )
    rows = (
        lookup_keys_as_of(sales_df, versions_df, STORE, "day", "key")
        .orderBy("day")
        .collect()
    )
    assert [row.key for row in rows] == [None, 1, 2, 1, 1, None, 4, 4]


def test_as_of_lookup_handles_thousands_of_overlapping_versions_per_key(spark, stores):
    rng = random.Random(3)
    days = [date(1960, 1, 1) + timedelta(3 * step) for step in range(4000)]
    start_dates = rng.choices(days, k=3000)
    periods = [
        (start, key, start + timedelta(rng.choice([-1, 0, 1, 3, 9, 64])))
        for key, start in enumerate(start_dates)
    ]
    periods.append((days[-300], -5, None))
    versions_df = stores(
        *(
            make_store_version(key, start_date=start, end_date=end)
            for start, key, end in periods
        )
    )
    sales_df = stores(
        *(make_store_version(0, start_date=day) for day in days[::3])
    ).selectExpr("store_id", "start_date AS day")
    assert values(
        lookup_keys_as_of(sales_df, versions_df, STORE, "day", "key"), "day", "key"
    ) == [
        (
            day,
            max(
                (
                    period
                    for period in periods
                    if period[0] <= day < (period[2] or date.max)
                ),
                default=(None, None),
            )[1],
        )
        for day in days[::3]
    ]
