"""Test column expressions on handwritten inputs. The malformed values are synthetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import day, make_df
from tilth.functions import numeric, parsing, text
from tilth.functions.columns import map_values
from tilth.model import rules
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import MONEY


def assert_expression_cases(spark, data_type, expression, cases):
    """Assert that the expression over column ``x`` maps each input key in ``cases`` to its expected value."""
    rows = (
        make_df(spark, f"x {data_type}", [(value,) for value in cases])
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (result for (result,) in rows))) == cases


@pytest.mark.parametrize("half_even", [False, True])
@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_matches_decimal_arithmetic(spark, places, half_even):
    pairs = [
        (numerator, denominator)
        for numerator in range(-45, 46)
        for denominator in (-8, 2, 3, 40, 200)
    ]
    pairs += [(5 * 10**14 - 1, 10**15), (5 * 10**14 + 1, 10**15)]
    rounding_mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
    result_df = make_df(spark, "a long, b long", pairs).select(
        numeric.rounded_ratio("a", "b", places, half_even=half_even)
    )
    expected = [
        (Decimal(numerator) / denominator).quantize(
            Decimal(1).scaleb(-places), rounding_mode
        )
        for numerator, denominator in pairs
    ]
    assert [value for (value,) in result_df.collect()] == expected


def test_ratios_are_null_for_a_zero_or_null_denominator(spark):
    assert_expression_cases(
        spark, "long", numeric.rounded_ratio(F.lit(1), "x"), {0: None, None: None, 1: 1}
    )
    assert_expression_cases(
        spark, "long", numeric.percent(F.lit(1), "x"), {0: None, None: None, 4: 25.0}
    )


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-100, 100), rng.choice([0, 1, 2, 5, 11])) for _ in range(5000)
    ]
    df = make_df(spark, "x double", [(value,) for value in [*values, None, math.nan]])
    for num_partitions in (1, 7):
        [total] = df.repartition(num_partitions).agg(numeric.exact_sum("x")).first()
        assert total == sum(Decimal(str(value)) for value in values)


def test_rounded_mean_breaks_ties_using_the_exact_value(spark):
    df = make_df(spark, "x double", [(1.0,), (1.01,), (math.nan,)])
    assert df.agg(
        numeric.rounded_mean("x", 2), numeric.rounded_mean("x", 2, half_even=True)
    ).first() == (1.01, 1.0)


@pytest.mark.parametrize("stuck", [9.9e16, 3.4e38, math.inf])
def test_rounded_mean_handles_extreme_values(spark, stuck):
    assert make_df(spark, "x double", [(stuck,)]).agg(
        numeric.rounded_mean("x", 2)
    ).first()[0] == pytest.approx(stuck)


def test_clip_returns_null_for_null_and_nan(spark):
    assert_expression_cases(
        spark,
        "double",
        numeric.clip("x", 5.0, 95.0),
        {0.0: 5.0, 5.0: 5.0, 99.0: 95.0, None: None, math.nan: None},
    )


def test_normalize_spelling_prefers_canonical_values(spark):
    cases = {
        " youtube  ": "YouTube",
        f"{chr(0xA0)}co-op/ngo link\t": "Co-op/NGO Link",
        "MILLER'S FORD ": "Miller's Ford",
        "STRASSE": "Straße",
        " écho  RURAL/east ": "Écho  Rural/east",
        "": "",
        None: None,
    }
    assert_expression_cases(
        spark,
        "string",
        text.normalize_spelling(
            "x", ["YouTube", "Co-op/NGO Link", "Miller's Ford", "Straße"]
        ),
        cases,
    )


def test_map_values_can_keep_unmapped_values(spark):
    assert_expression_cases(
        spark,
        "string",
        map_values("x", {"Sms": "SMS"}, F.col("x")),
        {"Sms": "SMS", "Sms x": "Sms x", None: None},
    )


def test_split_list_format_id_and_format_amount(spark):
    assert_expression_cases(
        spark,
        "string",
        text.split_list("x"),
        {" a,b , ,a,": ["a", "b", "a"], "": [], None: None},
    )
    assert_expression_cases(
        spark,
        "long",
        text.format_id("ORD", "x", 5),
        {7: "ORD00007", 123456: "ORD123456", None: None},
    )
    amount_cases = {
        "1234567.50": "BDT 1,234,568",
        "2.50": "BDT 2",
        "-1000.00": "BDT -1,000",
        "-0.40": "BDT 0",
        None: None,
    }
    assert_expression_cases(
        spark, "decimal(18,2)", text.format_amount("x"), amount_cases
    )
    assert_expression_cases(
        spark,
        "decimal(18,2)",
        text.format_amount("x", in_millions=True),
        {"1250000": "BDT 1.2M"},
    )


def test_number_parsing_accepts_only_plain_decimal_notation(spark):
    invalid_cases = dict.fromkeys(
        [
            "",
            "N/A",
            "NaN",
            "1e3",
            "2d",
            "2,5",
            ".5",
            "5.",
            "3 acres",
            "9" * 400,
            "1\n2",
            None,
        ]
    )
    assert_expression_cases(
        spark,
        "string",
        parsing.parse_number("x"),
        {" -2.50 ": -2.5, "+7": 7.0, **invalid_cases},
    )
    integer_cases = {
        "3.0": 3,
        "\t-4": -4,
        "3.5": None,
        "9007199254740993": 9007199254740993,
        "9" * 19: None,
    }
    assert_expression_cases(
        spark, "string", parsing.parse_whole("x"), {**integer_cases, **invalid_cases}
    )
    decimal_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "9" * 17: None,
    }
    assert_expression_cases(
        spark,
        "string",
        parsing.parse_decimal("x", MONEY),
        {**decimal_cases, **invalid_cases},
    )


def test_date_parsing_is_strict_and_day_first(spark):
    expected_date = date(2025, 3, 4)
    invalid_cases = dict.fromkeys(
        ["2025-02-30", "0000-00-00", "0000-01-01", "2025", "2025-03", "tbc", "", None]
    )
    assert_expression_cases(
        spark,
        "string",
        parsing.parse_date("x"),
        {" 2025-03-04": expected_date, "2025-3-4": None, **invalid_cases},
    )
    valid_inputs = [
        "2025-03-04",
        "2025-3-4 ",
        "2025-03-04T10:00",
        "2025-03-04 at 1/2/2020",
        "04/03/2025",
        "4/3/2025",
    ]
    invalid_mixed_cases = dict.fromkeys(
        ["31/02/2025", "07/23/2025", "4/3/25", "4/3/2025 10:00", "2025-03-04x"]
    )
    assert_expression_cases(
        spark,
        "string",
        parsing.parse_mixed_date("x"),
        {
            **dict.fromkeys(valid_inputs, expected_date),
            **invalid_mixed_cases,
            **invalid_cases,
        },
    )


def test_medium_farm_segment_bounds_are_inclusive(spark):
    cases = {
        1.99: rules.SMALLHOLDER,
        2.0: rules.MEDIUM_FARM,
        5.0: rules.MEDIUM_FARM,
        5.01: rules.LARGE_FARM,
    }
    assert_expression_cases(
        spark, "double", rules.farm_segment("x"), {**cases, None: None, math.nan: None}
    )


def test_net_amount_is_exact(spark):
    cases = {
        5: Decimal("13680.00"),
        100: Decimal(0),
        -1: Decimal("14544.00"),
        None: None,
    }
    assert_expression_cases(
        spark, "long", rules.net_amount(F.lit(3), F.lit(4800), "x"), cases
    )


def test_alert_type_uses_the_first_matching_rule(spark):
    cases = {
        (14.0, 5.0, 10.0): "Low Battery",
        (15.0, 5.1, 10.0): "Soil pH Out of Range",
        (15.0, 5.2, 86.0): "Moisture Stress",
        (15.0, 7.8, 85.0): "None",
        (None, math.nan, math.nan): "None",
    }
    readings_df = make_df(
        spark,
        "battery_pct double, soil_ph double, soil_moisture_pct double",
        list(cases),
    )
    assert [
        alert_type for (alert_type,) in readings_df.select(rules.alert_type()).collect()
    ] == list(cases.values())


def test_default_calendar_dimension(spark):
    rows_by_date = {row.date: row for row in CALENDAR.dimension(spark).collect()}
    assert len(rows_by_date) == 485
    assert (
        sum(row.period_flag == "Pre-UX Overhaul" for row in rows_by_date.values())
        == 334
    )
    assert sum(row.is_weekend for row in rows_by_date.values()) == 138
    assert (
        rows_by_date[day("2025-12-29")].year,
        rows_by_date[day("2025-12-29")].week,
    ) == (2025, 1)


def test_calendar_is_configurable(spark):
    leap_calendar = Calendar(
        day("2024-02-28"), day("2024-03-03"), day("2024-03-01"), weekend=("Sunday",)
    )
    assert [row.is_weekend for row in leap_calendar.dimension(spark).collect()] == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert_expression_cases(
        spark,
        "date",
        leap_calendar.period(("a", "b"), "x"),
        {"2024-02-29": "a", "2024-03-01": "b", None: None},
    )
    with pytest.raises(ValueError, match="before it starts"):
        Calendar(day("2024-02-28"), day("2024-02-27"))
