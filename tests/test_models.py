"""Test the models on held-out data and against brute-force implementations."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy
import pandas
import pytest

from starcellar.models.categories import predict_missing_category
from starcellar.models.demand import back_test, forecast_category_demand
from starcellar.models.recommendations import (
    PRIOR_ITEMS,
    recommend,
    recommend_store_items,
)
from starcellar.models.segments import cluster, segment_stores
from starcellar.sql_files import read_sql
from tests.support.compare import as_tuples, assert_same_rows, run_sql
from tests.support.tables import make_fact, make_item_version, make_line, staged, values


def query_facts(columns, condition, location):
    return run_sql(
        f"SELECT {columns} FROM ({read_sql('reported_facts')}) WHERE {condition}",
        location,
    )


def query_purchases(location):
    return set(
        as_tuples(
            query_facts(
                "store, itemno",
                "store <> -1 AND bottles > 0 AND itemno IS NOT NULL",
                location,
            )
        )
    )


@pytest.mark.parametrize(
    ("data", "error_ratio"), [("sample", 1.2), ("large_sample", 0.85)]
)
def test_forecast_error_relative_to_baseline(request, spark, data, error_ratio):
    location = request.getfixturevalue(data)
    liters = Counter()
    dated_facts = query_facts(
        "category_name, year * 12 + month(sale_date) - 1, liters",
        "year IS NOT NULL",
        location,
    )
    for category, month, amount in as_tuples(dated_facts):
        liters[category, month] += amount
    holdout_start = max(month for _, month in liters) - 5
    baselines = {
        name: float(sum(liters[name, holdout_start - lag] for lag in range(1, 13)) / 12)
        for name, _ in liters
    }

    rows = forecast_category_demand(spark, location).collect()
    assert_same_rows(
        (row[:4] for row in rows),
        (
            (
                name,
                f"{month // 12}-{month % 12 + 1:02d}",
                round(Decimal(liters[name, month]), 2),
                baseline,
            )
            for name, baseline in baselines.items()
            for month in range(holdout_start, holdout_start + 6)
        ),
    )
    forecast_error = sum(
        abs(float(row.actual_liters) - row.forecast_liters) for row in rows
    )
    assert forecast_error < error_ratio * sum(
        abs(float(row.actual_liters) - row.baseline_liters) for row in rows
    )


def test_forecast_reproduces_stable_seasonality_without_holdout_leakage(spark):
    history = [
        ("GIN", date(year, month, 1), month)
        for year in (2021, 2022)
        for month in range(1, 13)
    ]
    edge_cases = [
        ("GIN", date(2023, 2, 1), 9999),
        ("RETURNS", date(2022, 5, 1), 0),
        ("NEW", date(2023, 1, 1), 5),
    ]
    monthly_df = spark.createDataFrame(
        history + edge_cases, "category_name string, month date, liters int"
    )
    assert_same_rows(
        back_test(monthly_df, 2)
        .select("category_name", "sale_month", "forecast_liters")
        .collect(),
        [("GIN", "2023-01", 1.0), ("GIN", "2023-02", 2.0)]
        + [
            (name, month, 0.0)
            for name in ("RETURNS", "NEW")
            for month in ("2023-01", "2023-02")
        ],
    )


def test_forecast_is_finite_and_non_negative_on_edge_case_facts(spark, odd):
    forecasts = values(forecast_category_demand(spark, odd), "forecast_liters")
    assert numpy.isfinite(forecasts).all() and min(forecasts) >= 0


# About one item in eight is mislabelled or has a description that fits several categories.
@pytest.mark.parametrize(
    ("data", "accuracy"), [("sample", 0.7), ("large_sample", 0.85)]
)
def test_category_accuracy_on_held_out_items(request, spark, data, accuracy):
    test_rows = (
        predict_missing_category(spark, request.getfixturevalue(data))
        .where("role = 'test'")
        .collect()
    )
    assert (
        sum(row.predicted_category == row.known_category for row in test_rows)
        >= accuracy * len(test_rows)
        > 0
    )


def test_categories_are_learned_from_training_items_only(spark, tables):
    items = [
        *(("1", "OLD TEXT", "RUM"), ("1.0", "WEISS GIN", "GIN"), ("1", None, None)),
        *(("2", "DARK RUM", "RUM"), ("3", "SPICED RUM", "RUM"), ("4", None, "RUM")),
        *(
            ("10", "SECRET", "TEST ONLY"),
            ("6", "weiß", None),
            ("7", "", None),
            (None, "NO ID", "GIN"),
        ),
    ]
    lines = (
        make_line(itemno=itemno, im_desc=description, category=category)
        for itemno, description, category in items
    )
    predictions_df = predict_missing_category(
        spark, tables(staging_sales=staged(*lines))
    )
    assert values(
        predictions_df, "itemno", "known_category", "role", "predicted_category"
    ) == [
        ("1", "GIN", "train", "GIN"),
        ("10", "TEST ONLY", "test", "RUM"),
        ("2", "RUM", "train", "RUM"),
        ("3", "RUM", "train", "RUM"),
        ("6", None, "unlabelled", "GIN"),
        ("7", None, "unlabelled", "RUM"),
    ]


def test_prediction_is_null_without_training_items(spark, tables):
    assert values(
        predict_missing_category(spark, tables(staging_sales=staged(make_line()))),
        "predicted_category",
    ) == [None]


def test_segments_are_compact_converged_and_independent_of_partitioning(
    spark, session_with, sample
):
    facts_pdf = query_facts("store, category_name", "store <> -1", sample).to_pandas()
    profiles = pandas.crosstab(
        facts_pdf.store, facts_pdf.category_name, normalize="index"
    )
    result_pdf = (
        segment_stores(spark, sample).toPandas().set_index("store").sort_index()
    )
    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = numpy.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy()[None], axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert result_pdf.line_count.to_dict() == facts_pdf.store.value_counts().to_dict()
    assert numpy.allclose(
        result_pdf.distance, distances[range(len(result_pdf)), result_pdf.segment]
    )
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    no_aqe_df = segment_stores(
        session_with({"spark.sql.adaptive.enabled": "false"}), sample
    )
    assert values(no_aqe_df, "store", "segment") == list(result_pdf.segment.items())


def test_segmentation_handles_edge_case_facts(spark, tables):
    # Stores 1 and 2 have the same category mix: a null category and a missing item version both count as unknown.
    item_keys_by_store = {1: [1, 2], 2: [1, 1, -1, 99], 3: [1], -1: [2]}
    lines = [
        (store, item_key)
        for store, item_keys in item_keys_by_store.items()
        for item_key in item_keys
    ]
    facts = [
        make_fact(key, store=store, item_key=item_key)
        for key, (store, item_key) in enumerate(lines)
    ]
    location = tables(
        sales_fact=facts,
        item_dim=[make_item_version(1), make_item_version(2, "21", category_name=None)],
    )
    store_1, store_2, store_3 = (
        segment_stores(spark, location).orderBy("store").collect()
    )
    assert [(row.line_count, row.distance) for row in (store_1, store_2, store_3)] == [
        (2, 0),
        (4, 0),
        (1, 0),
    ]
    assert store_1.segment == store_2.segment != store_3.segment


@pytest.mark.parametrize("different", [1, 5])
def test_rare_profiles_get_separate_segments(spark, different):
    profiles = [[0.0, 1.0]] * 300 + [
        [10.0 ** (-2 * power), 1.0] for power in range(different - 1)
    ]
    rows = cluster(
        spark.createDataFrame(enumerate(profiles), "id bigint, profile array<double>"),
        "id",
        5,
    ).collect()
    assert (
        len({row.segment for row in rows}) == different
        and max(row.distance for row in rows) < 1e-9
    )


def test_recommendations_match_brute_force_scoring(spark, sample, monkeypatch):
    monkeypatch.setattr("starcellar.models.recommendations._RANKS_PER_RUN", 7)
    purchases = query_purchases(sample) | {(-7, "only here")}
    buyer_counts = Counter(item for _, item in purchases)
    purchases |= {(-8, item) for item in sorted(buyer_counts)[2:]}
    buyer_counts = Counter(item for _, item in purchases)
    category_by_item = {item: item[-1].strip("0") or None for item in buyer_counts}
    global_counts = Counter(category_by_item[item] for _, item in purchases)
    counts_by_store = defaultdict(Counter)
    for store, item in purchases:
        counts_by_store[store][category_by_item[item]] += 1

    expected = []
    for store, counts in counts_by_store.items():
        affinity = {
            c: (counts[c] / (global_counts[c] / len(purchases)) + PRIOR_ITEMS)
            / (counts.total() + PRIOR_ITEMS)
            for c in global_counts
        }
        candidates = (item for item in buyer_counts if (store, item) not in purchases)
        ranked = sorted(
            (-buyer_counts[item] * affinity[category_by_item[item]], item)
            for item in candidates
        )
        expected += [
            (store, item, -score, rank)
            for rank, (score, item) in enumerate(ranked[:5], 1)
        ]
    categories_df = spark.createDataFrame(
        category_by_item.items(), "itemno string, category string"
    )
    result_df = recommend(
        spark.createDataFrame(purchases, "store bigint, itemno string"),
        categories_df,
        5,
    )
    assert_same_rows(result_df.collect(), expected)


def test_recommendations_ignore_returns_and_unknown_keys(spark, tables):
    items = [
        make_item_version(1),
        make_item_version(2, category_name=None),
        make_item_version(3, "21"),
        make_item_version(4, "22"),
    ]
    facts = [
        make_fact(1, store=1, item_key=1),
        make_fact(2, store=2, item_key=2),
        make_fact(3, store=2, item_key=3),
    ]
    ignored_facts = [
        make_fact(4, item_key=3, total_bottles_sold=-2),
        make_fact(5, store=-1, item_key=4),
        make_fact(6, item_key=-1),
    ]
    orders = staged(make_line(store=" 1.0", itemno="21.0"), make_line(store=None))
    result_df = recommend_store_items(
        spark,
        tables(sales_fact=facts + ignored_facts, item_dim=items, staging_sales=orders),
    )
    assert values(result_df.drop("score")) == [(1, 1, "21", True)]


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(spark, sample):
    purchases = query_purchases(sample)
    later_orders = set(
        as_tuples(
            run_sql(
                f"SELECT store_id, item_id FROM ({read_sql('parsed_feed')})", sample
            )
        )
    )
    buyer_counts = Counter(item for _, item in purchases)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    candidates = (
        [(store, item) for item in best_sellers if (store, item) not in purchases]
        for store in dict(purchases)
    )
    baseline_hits = sum(
        pair in later_orders for pairs in candidates for pair in pairs[:5]
    )

    rows = recommend_store_items(spark, sample).collect()
    assert all(
        row.ordered_later == ((row.store, row.itemno) in later_orders) for row in rows
    )
    assert sum(row.ordered_later for row in rows) >= 0.9 * baseline_hits > 0
