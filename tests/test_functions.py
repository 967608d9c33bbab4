from datetime import date, datetime
from decimal import Decimal

import pyarrow
import pytest
from pyspark.sql import functions as F

from starcellar.functions.csv_text import ends_inside_quotes, field_count
from starcellar.functions.dates import date_attributes, timestamp_ntz_literal
from starcellar.functions.events import notification_field, parse_notification
from starcellar.functions.measures import stored_measures
from starcellar.functions.money import (
    clamp_margin,
    exceeds_money_limit,
    round_cents,
    to_money,
)
from starcellar.functions.parsing import (
    parse_date,
    extract_invoice_no,
    is_plain_id,
    is_plain_price,
    number,
    store_id,
    normalise_id,
)
from starcellar.plans.transform import transform
from starcellar.schemas import MEASURES, STAGING_SALES
from tests.support.tables import make_dataframe, make_line, staged


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, session_with):
    """Return a helper that asserts the result of an expression over column ``x`` for each input and for null."""
    session = session_with({"spark.sql.ansi.enabled": request.param})

    def check_cases(expression, cases, for_null=None):
        cases = cases | {None: for_null}
        input_df = session.createDataFrame(pyarrow.table({"x": list(cases)}))
        assert dict(input_df.select("x", expression).collect()) == cases

    return check_cases


def test_parses_numbers(check):
    valid = {
        "12": 12.0,
        " -3.5 ": -3.5,
        "5.": 5.0,
        "+.5": 0.5,
        "1.2e1": 12.0,
        "1E-2": 0.01,
        "0" * 400 + "7": 7.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "1 2",
        "NaN",
        "inf",
        "7d",
        "0x1p3",
        "1e999",
        "9" * 400,
        "$9",
        "1,2",
        "１２",
        "1\n",
        "\t1",
    ]
    check(number("x"), valid | dict.fromkeys(invalid))


def test_store_ids_are_truncated_and_must_fit_64_bits(check):
    cases = {
        "7012.0": 7012,
        " 7012": 7012,
        "-1.9": -1,
        "S-7012": None,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    check(store_id("x"), cases | {"1e19": None, "-1e19": None})


def test_parses_dates(check):
    valid = [
        "2/29/2024",
        "02/29/2024",
        " 2024-02-29 ",
        "2024-02-29T23:59:59Z",
        "2024-02-29 any\ntext",
    ]
    invalid = ["", "2024", "2/29/24", "2024-2-29", "2024-02-29x", "2/29/2024 10:00"]
    invalid += ["2/29/2023", "29/2/2024", "0000-01-01"]
    check(
        parse_date("x"),
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_normalise_id_strips_spaces_and_one_dot_zero_suffix(check):
    check(
        normalise_id("x"),
        {
            " 412.0 ": "412",
            "412.0.0": "412.0",
            "412.00": "412.00",
            "410": "410",
            "4.0\n": "4.0\n",
        },
    )


def test_extract_invoice_no_drops_last_three_characters(check):
    check(extract_invoice_no("x"), {"INV-77001": "INV-77", "001": "", "1": ""})


def test_validates_price_and_id_formats(check):
    prices = dict.fromkeys(["9", "-9.50", "9-.5", ".9-"], True)
    prices |= dict.fromkeys(["", "-.", "1.2.3", "--1", " 9", "１"], False)
    check(is_plain_price(F.col("x")), prices, for_null=False)
    ids = dict.fromkeys(["12", "12-3", "--1-"], True) | dict.fromkeys(
        ["", "-", "12.0", " 12", "12\n"], False
    )
    check(is_plain_id(F.col("x")), ids, for_null=False)


def test_cents_round_half_to_even_on_the_binary_value(check):
    check(
        round_cents(F.col("x")), {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12}
    )


def test_money_limits(check):
    check(
        exceeds_money_limit(F.col("x")),
        {99_999_999.994: False, 99_999_999.996: True, -1e8: True},
    )
    check(
        to_money(F.col("x")),
        {99_999_999.994: Decimal("99999999.99"), 1e8: None},
        for_null=Decimal(-1),
    )


def test_margin_is_clamped_and_null_becomes_placeholder(check):
    cases = {
        1e9: Decimal("999.99"),
        -1000.0: Decimal("-999.99"),
        33.33: Decimal("33.33"),
    }
    check(clamp_margin(F.col("x")), cases, for_null=Decimal(-1))
    check(clamp_margin(F.col("x"), placeholder=None), cases)


def test_field_count_ignores_quoted_separators(check):
    check(
        field_count(F.col("x")),
        {"": 1, ",": 2, '"a,b",c': 2, '"a"",\n,b",",",': 3, '12" BOX,7" LID': 2},
    )


def test_detects_unclosed_quotes_at_end_of_line(check):
    unquoted_cases = {
        "a,b": False,
        'a,"b': True,
        'a,"b"""': False,
        'a,"b""': True,
        '12" BOX,b': False,
        'b",c': False,
    }
    check(
        ends_inside_quotes(F.col("x"), starts_inside=False),
        unquoted_cases,
        for_null=False,
    )
    quoted_cases = {"a,b": True, 'b",c': False, 'b"",c': True, 'b","c': True}
    check(
        ends_inside_quotes(F.col("x"), starts_inside=True), quoted_cases, for_null=True
    )


def test_notification_field_reads_only_strings_from_valid_json(check):
    valid = '{"data": {"name": "caf\\u00e9.csv"}}'
    # Synthetic, intentionally malformed payloads.
    malformed = [
        valid[:-1],
        valid + "}",
        valid + " x",
        valid + ', "x": 1',
        valid.replace('"', "'"),
        f"[{valid}]",
        "",
    ]
    cases = {
        valid: "café.csv",
        '{"data": {"name": 5}}': None,
        '{"x": 1, "x": 2, "data": {"name": ""}}': "",
    }
    check(
        notification_field(parse_notification(F.col("x")), "name"),
        cases | dict.fromkeys(malformed),
    )


def test_date_attributes(spark):
    row = (
        spark.range(1)
        .withColumns(date_attributes(F.lit(date(2018, 11, 2))))
        .drop("id")
        .first()
    )
    assert row.asDict() == dict(
        date_key=20181102, year=2018, month=11, day=2, quarter=4, weekday="Friday"
    )


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(session_with):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    session = session_with({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert (
        session.range(1).select(timestamp_ntz_literal(timestamp)).first()[0]
        == timestamp
    )


def test_stored_measures(spark):
    # (bottle cost, bottles, dollars, liters) at a retail price of 15 -> expected measures in fact table column order.
    cases = {
        ("10", "12", "180", "9"): "180 60 120 12 9 33.33 15 0.75",
        ("10", "0", "0", "0"): "0 0 0 0 0 0 0 0",
        ("10", "-2.9", "-30", "-1.5"): "-30 -14.5 -29 -2 -1.5 0 0 0",
        ("10", "12", "bad", "9"): "-1 60 120 12 9 0 -1 0.75",
        ("bad", "12", "180", "9"): "180 -1 -1 12 9 -1 15 0.75",
        ("10", "bad", "180", "9"): "180 -1 -1 -1 9 -1 0 0",
        ("10", "12", "0.01", "9"): "0.01 60 120 12 9 999.99 0 0.75",
        ("10", "8", "120", "1"): "120 40 80 8 1 33.33 15 0.12",
    }
    lines = (
        make_line(
            f"INV-{index}",
            state_bottle_cost=cost,
            sale_bottles=bottles,
            sale_dollars=dollars,
            sale_liters=liters,
        )
        for index, (cost, bottles, dollars, liters) in enumerate(cases)
    )
    sales_df = transform(make_dataframe(spark, STAGING_SALES, staged(*lines)))
    actual = (
        sales_df.withColumns(stored_measures())
        .orderBy("source_row")
        .select(*MEASURES)
        .collect()
    )
    assert actual == [
        tuple(map(Decimal, measures.split())) for measures in cases.values()
    ]
