"""Test connected components, frequent itemsets and address standardization against brute-force or hand-written results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from starcellar.models.stores import standardize_store_addresses
from starcellar.operators.components import group_linked_nodes
from starcellar.operators.itemsets import find_frequent_itemsets
from tests.support.tables import make_line, staged, make_store_version, values


def test_long_chain_and_large_hub_each_form_one_connected_component(spark):
    chain = random.Random(5).sample(range(-20, 80), 100)
    hub = range(1000, 1300)
    links = [
        (node, f"step {step}")
        for step, edge in enumerate(pairwise(chain))
        for node in edge
    ]
    links += [(node, "hub") for node in hub] + [(5000, "alone"), (5000, "alone")]
    components_df = group_linked_nodes(
        spark.createDataFrame(links, "node bigint, link string")
    )
    assert values(components_df) == [(node, -20) for node in range(-19, 80)] + [
        (node, 1000) for node in hub[1:]
    ]


@pytest.mark.parametrize(("min_baskets", "large_basket"), [(4, 100), (3, 4), (1, 4)])
def test_frequent_itemsets_are_exact_for_any_large_basket_threshold(
    spark, min_baskets, large_basket
):
    rng = random.Random(7)
    items = ["", *"abcdefghijklmé"]
    baskets = [
        rng.sample(items, size)
        for size in (15, 15, 13, 9, 9, 6, *rng.choices([1, 2, 3, 4], k=30))
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket string, item string"),
        min_baskets,
        4,
        large_basket,
    )
    assert sorted(
        (tuple(row.items), row.baskets) for row in itemsets_df.collect()
    ) == sorted(
        (itemset, count) for itemset, count in counts.items() if count >= min_baskets
    )


def test_detects_typo_at_end_of_long_address(spark, tables):
    prefix = "12 HARBOR ST " + "KEEP PALLETS UPRIGHT " * 5000
    lines = [
        make_line(address=prefix + suffix)
        for suffix in ("REAR DOOR", "REAR DOOR", "RAER DOOR", "FRONT DOOR")
    ]
    standardized = values(
        standardize_store_addresses(spark, tables(staging_sales=staged(*lines))),
        "standard_address",
    )
    assert [address.removeprefix(prefix) for address in standardized] == [
        "FRONT DOOR",
        "REAR DOOR",
        "REAR DOOR",
    ]


def test_only_spelling_variants_share_standard_address(spark, tables):
    # Synthetic, intentionally misspelled addresses.
    variants = [
        "12 north Harbor Street",
        " 12 N. HARBOR ST.\n",
        "12 N HABOR ST",
        "12 N HARBRO ST",
        "12 N HARBOUR STREET",
    ]
    non_matches = [
        "13 N HARBOR ST",
        "12 S HARBOR ST",
        "12 N MARKET ST",
        "12 N HARBOR RD",
        "",
    ]
    lines = [
        make_line(address=address)
        for address in [*variants, *non_matches, None, "Unknown"]
    ]
    lines += [make_line(store="2", address="12 N HABOR ST"), make_line(store="closed")]
    location = tables(
        staging_sales=staged(*lines),
        store_dim=[make_store_version(1, address="12 N HARBOR ST")],
    )
    result_df = standardize_store_addresses(spark, location)
    assert values(
        result_df, "store_id", "address", "standard_address", "respells_active"
    ) == sorted(
        [(1, address, "12 N HARBOR ST", True) for address in variants]
        + [(1, address, address, False) for address in [*non_matches, "12 N HARBOR ST"]]
        + [(2, "12 N HABOR ST", "12 N HABOR ST", False)]
    )


def test_spelling_variants_are_one_edit_from_standard_address(spark, tables):
    # Synthetic data per store: (most frequent address, spelling variants, non-matching addresses).
    long_word = "LLANFAIRPWLLGWYNGYLL" * 50
    stores = [
        (
            "12 MAIN ST",
            ["12 MAIN STRET", "12 MAIN STREEET"],
            ["12 MAIN CT", "21 MAIN ST"],
        ),
        ("5 OAK AVE", ["5 OKA AVENUE", "5 OAK AVNUE", "5 OAK AV"], ["5A OAK AVE"]),
        ("3 N ELM RD", ["3 NORHT ELM RD"], ["3 S ELM RD", "3 NE ELM RD"]),
        (
            "9 PARK ST UNIT A",
            [],
            ["9 PEAR ST UNIT A", "9 PRKA ST UNIT A", "9 PARK ST UNIT B"],
        ),
        ("7 HILL RD", ["7 MILL RD"], ["7 MILE RD"]),
        (
            f"1 {long_word}OG",
            [f"1 {long_word}GO", f"1 {long_word[1:]}OG"],
            [f"1 {long_word}AB"],
        ),
    ]
    expected = [
        (store, address, address if address in non_matches else standard)
        for store, (standard, variants, non_matches) in enumerate(stores)
        for address in [standard, standard, *variants, *non_matches]
    ]
    location = tables(
        staging_sales=staged(
            *(
                make_line(store=str(store), address=address)
                for store, address, _ in expected
            )
        )
    )
    result_df = standardize_store_addresses(spark, location)
    assert values(result_df, "store_id", "address", "standard_address") == sorted(
        set(expected)
    )
