import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pyarrow
import pytest
from pyspark.sql import functions as F

from starcellar.operators.batches import preview_rows, split_batches
from starcellar.operators.checks import DataQualityError, require_columns, require_empty
from starcellar.operators.dedup import (
    dedup_drop_first,
    dedup_keep_first,
    dedup_keep_last,
    number_duplicates,
    prefilter_last_rows,
    find_duplicate_rows,
)
from starcellar.operators.joins import skew_join
from starcellar.operators.keys import add_keys_from_ids, add_surrogate_keys
from starcellar.operators.prefilter import (
    FILTER_WORDS_SETTING,
    split_possible_duplicates,
)
from starcellar.operators.windows import (
    GROUP_LIMIT_SETTING,
    with_running_columns,
    exact_median,
    lead_struct,
    last_non_null,
    number_rows,
    lag_struct,
    running_count,
    running_sum,
)
from tests.support.tables import values


@pytest.fixture(scope="module")
def copies(spark):
    rows = [
        ("A", "A1"),
        ("B", "B1"),
        ("B", "B2"),
        (None, "N1"),
        (None, "N2"),
        (None, "N3"),
    ]
    return spark.createDataFrame(rows[::-1], "key string, copy string").cache()


def test_dedup_drop_first_keeps_two_of_three_duplicates(copies):
    assert values(dedup_drop_first(copies, ["key"], ["copy"]), "copy") == [
        "A1",
        "B2",
        "N2",
        "N3",
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    df = spark.createDataFrame(
        [("A", None, 1), (None, "A", 2)], "line string, store string, id int"
    )
    assert (
        len(set(values(df.select(F.xxhash64("line", "store").alias("hash")), "hash")))
        == 1
    )
    assert values(dedup_drop_first(df, ["line", "store"], ["id"]), "id") == [1, 2]


@pytest.mark.parametrize(
    ("words", "most_suspects"), [("1", 3000), ("40", 1000), ("100000", 610)]
)
def test_prefilter_false_positives_do_not_change_dedup_result(
    session_with, words, most_suspects
):
    df = (
        session_with({FILTER_WORDS_SETTING: words})
        .range(3000)
        .selectExpr("nullif(id % 2700, 0) AS key", "id")
    )
    candidate_ids, unique_ids = (
        values(split_df, "id") for split_df in split_possible_duplicates(df, ["key"])
    )
    assert sorted(candidate_ids + unique_ids) == list(range(3000))
    assert (
        set(unique_ids) <= set(range(300, 2700)) and len(candidate_ids) <= most_suspects
    )
    assert values(dedup_drop_first(df, ["key"], ["id"]), "id") == list(range(300, 3000))


def test_dedup_keep_last_and_keep_first(copies):
    assert values(dedup_keep_last(copies, ["key"], ["copy"]), "copy", "copies") == [
        ("A1", 1),
        ("B2", 2),
        ("N3", 3),
    ]
    assert values(dedup_keep_first(copies, ["key"], ["copy"]), "copy") == [
        "A1",
        "B1",
        "N1",
    ]


@pytest.mark.parametrize("words", [1, 1000])
def test_prefilter_always_keeps_last_row_per_key(session_with, words):
    ids_df = session_with({FILTER_WORDS_SETTING: str(words)}).range(3000)
    df = ids_df.selectExpr(
        "id", "nullif(id % 100, 0) AS key", "nullif(2 - id DIV 1000, 0) AS batch"
    )
    candidates_df = prefilter_last_rows(df, ["key"], ["batch", "id"])
    assert values(
        dedup_keep_last(candidates_df, ["key"], ["batch", "id"]), "id"
    ) == list(range(900, 1000))
    assert words == 1 or candidates_df.count() < 110


def test_duplicate_rows_are_numbered(copies):
    numbered_df = number_duplicates(
        find_duplicate_rows(copies, ["key"]), ["key"], ["copy"]
    )
    assert values(numbered_df, "copy", "copy_no") == [
        ("B1", 1),
        ("B2", 2),
        ("N1", 1),
        ("N2", 2),
        ("N3", 3),
    ]


def test_skew_join_matches_null_keys(spark, copies):
    labels_df = spark.createDataFrame([("A", 1), (None, 2)], "key string, label int")
    assert values(skew_join(copies, labels_df, ["key"]), "label") == [
        1,
        2,
        2,
        2,
        None,
        None,
    ]


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed rows with two hot keys (one of them null) and a mostly null ``note`` column."""
    rng = random.Random(3)
    return [
        {
            "key": rng.choice([None, 20, 20, rng.randrange(40)]),
            "time": time,
            "amount": rng.randrange(-5, 50),
            "note": rng.choice([None] * 60 + [str(time)]),
        }
        for time in rng.sample(range(-(10**12), 10**12), 600)
    ]


@pytest.mark.parametrize(
    ("keys", "limit"), [(["key"], "1000"), (["key"], "10"), ([], "10")]
)
def test_running_columns_match_sequential_computation(
    session_with, lopsided, keys, limit
):
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = session_with(settings | {GROUP_LIMIT_SETTING: limit}).createDataFrame(
        pyarrow.Table.from_pylist(lopsided)
    )
    result_df = with_running_columns(
        df,
        keys,
        ["time"],
        place=running_count(),
        total=running_sum(F.col("amount")),
        before=lag_struct("note"),
        after=lead_struct("time"),
        note=last_non_null("note"),
    )

    groups, expected = defaultdict(list), {}
    for row in sorted(lopsided, key=lambda row: row["time"]):
        groups[tuple(row[key] for key in keys)].append(row)
    for group in groups.values():
        times = [row["time"] for row in group]
        notes = [row["note"] for row in group]
        columns = (
            range(1, len(group) + 1),
            accumulate(row["amount"] for row in group),
            [None, *zip(notes[:-1], strict=True)],
            [*zip(times[1:], strict=True), None],
            accumulate(notes, lambda last_note, note: note or last_note),
        )
        expected.update(zip(times, zip(*columns, strict=True), strict=True))
    assert {
        row.time: (row.place, row.total, row.before, row.after, row.note)
        for row in result_df.collect()
    } == expected


def test_rows_are_numbered_across_partitions(session_with, lopsided):
    session = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        session.createDataFrame(pyarrow.Table.from_pylist(lopsided)), ["time"], "row"
    )
    assert values(numbered_df, "row", "time") == list(
        enumerate(sorted(row["time"] for row in lopsided), 1)
    )


def test_exact_median(spark, lopsided):
    df = spark.createDataFrame(pyarrow.Table.from_pylist(lopsided)).withColumn(
        "weight", F.lit(1)
    )
    medians = {
        row.key: (row.weight, row.median)
        for row in exact_median(df, ["key"], "amount", "weight").collect()
    }
    amounts_by_key = defaultdict(list)
    for row in lopsided:
        amounts_by_key[row["key"]].append(row["amount"])
    assert medians == {
        key: (len(amounts), statistics.median(amounts))
        for key, amounts in amounts_by_key.items()
    }


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    keyed_dfs = [
        add_surrogate_keys(
            spark.range(200_000, numPartitions=n), "key", ["id"], above=41
        )
        for n in (1, 7)
    ]
    distinct_count, min_key = (
        keyed_dfs[0].agg(F.count_distinct("key"), F.min("key")).first()
    )
    assert distinct_count == 200_000 and min_key > 41
    assert keyed_dfs[0].exceptAll(keyed_dfs[1]).isEmpty()


def test_surrogate_keys_are_never_negative(spark):
    assert (
        min(
            values(
                add_surrogate_keys(spark.range(9), "key", ["id"], above=-(10**9)), "key"
            )
        )
        >= 0
    )


def test_add_surrogate_keys_raises_on_duplicate_rows(spark):
    with pytest.raises(Exception, match="Several rows have the same id"):
        add_surrogate_keys(
            spark.range(5).union(spark.range(1)), "key", ["id"], above=0
        ).collect()


def test_keys_are_offset_from_ids_unless_id_range_is_too_wide(spark):
    assert values(
        add_keys_from_ids(spark.range(-3, 4, 3), "key", "id", (-3, 3), above=41), "key"
    ) == [42, 45, 48]
    sparse_ids_df = spark.range(-1, 2).select((F.col("id") * (2**63 - 1)).alias("id"))
    keys = values(
        add_keys_from_ids(sparse_ids_df, "key", "id", (1 - 2**63, 2**63 - 1), above=41),
        "key",
    )
    assert len(set(keys)) == 3 and 41 < min(keys) and max(keys) < 10**6


def test_split_batches(spark):
    batches_df = split_batches(spark.range(8), ["id"], first_size=3, size=2).orderBy(
        "id"
    )
    assert batches_df.drop("id").collect() == [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1),
    ]


def test_preview_numbers_head_and_tail_in_ascending_order(spark):
    assert values(preview_rows(spark.range(9), ["id"], 2)) == [(1, 0), (2, 1)]
    assert values(preview_rows(spark.range(9), ["id"], 2, tail=True)) == [
        (1, 7),
        (2, 8),
    ]


def test_require_columns_rejects_missing_columns_and_type_mismatches(copies):
    require_columns(copies, {"key": "string"})
    with pytest.raises(
        DataQualityError, match="key is string, not bigint; store is missing"
    ):
        require_columns(copies, {"key": "bigint", "store": "bigint"})


def test_require_empty_error_includes_sample_rows(copies):
    require_empty(copies.filter("key = 'Z'"), "Stray keys")
    with pytest.raises(DataQualityError, match="Stray keys.*A1"):
        require_empty(copies.filter("key = 'A'"), "Stray keys")
