"""Example-based and property tests for export cleaning. The dirty values are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, make_source_tables
from tilth.cleaning import exports
from tilth.cleaning.profiling import profile_nulls
from tilth.operators import quantiles
from tilth.sources.tables import read_star_tables


def test_missing_conversions_are_derived_exactly_with_half_even_rounding(spark):
    rows = [
        ("100", "2.5", "N/A"),
        ("100", "3.5", "N/A"),
        ("1500", "4.1", ""),
        ("9", "9", "3.0"),
        (None, "2", "-"),
    ]
    source = make_source_tables(
        spark, web_traffic_export=("sessions conversion_rate_pct conversions", rows)
    )
    cleaned_df = exports.clean_traffic_export(spark, source).select(
        "conversion_rate_pct", "conversions"
    )
    assert_rows_equal(
        cleaned_df, [(2.5, 2), (3.5, 4), (4.1, 62), (9.0, 3), (2.0, None)]
    )


def test_spelling_variants_are_deduplicated_before_median_imputation(spark):
    rows = [
        ("1", channel, "90")
        for channel in ("SMS Campaign", " sms campaign\t", "text blast")
    ]
    rows += [("2", None, "10"), ("3", None, "NaN")]
    source = make_source_tables(
        spark, web_traffic_export=("traffic_id channel bounce_rate_pct", rows)
    )
    raw_df = source["web_traffic_export"].withColumn("division_name", F.lit("North"))
    cleaned_df = exports.repair_traffic(raw_df, aliases={"Text Blast": "SMS Campaign"})
    assert_rows_equal(
        cleaned_df.select(
            "traffic_id", "channel", "bounce_rate_pct", "defects.duplicate_rows_removed"
        ),
        [(1, "SMS Campaign", 90.0, 2), (2, None, 10.0, 0), (3, None, 50.0, 0)],
    )


def test_only_negative_and_missing_quantities_are_imputed_with_median(spark):
    source = make_source_tables(
        spark,
        sales_export=(
            "order_id quantity",
            [("a", "-1"), ("b", "0"), ("c", "3"), ("d", "two")],
        ),
    )
    cleaned_df = exports.clean_sales_export(spark, source).select(
        "order_id", "quantity"
    )
    assert_rows_equal(cleaned_df, [("a", 1.5), ("b", 0.0), ("c", 3.0), ("d", 1.5)])


def test_missing_division_is_filled_only_when_district_is_unambiguous(spark):
    signups = [
        ("MCMILL ", None),
        ("mcmill", "South"),
        ("ash", None),
        (" new TOWN", None),
        (None, None),
    ]
    source = make_source_tables(
        spark,
        dim_district=(
            "district_name division_name",
            [("McMill", "North"), ("Ash", "North"), ("Ash", "South")],
        ),
        customers_export=("district_name division_name", signups),
    )
    cleaned_df = exports.clean_customers_export(spark, source).select(
        "district_name", "division_name"
    )
    assert_rows_equal(
        cleaned_df,
        [
            ("McMill", "North"),
            ("McMill", "South"),
            ("Ash", None),
            ("New Town", None),
            (None, None),
        ],
    )


@pytest.mark.parametrize(
    ("export", "clean"),
    [
        ("web_traffic_export", exports.clean_traffic_export),
        ("sales_export", exports.clean_sales_export),
        ("customers_export", exports.clean_customers_export),
    ],
)
def test_cleaning_is_idempotent(spark, small, export, clean):
    cleaned_df = clean(spark, small)
    string_df = cleaned_df.select(
        [F.col(name).cast("string") for name in cleaned_df.columns]
    ).repartition(3)
    assert_rows_equal(
        clean(
            spark,
            {export: string_df, **read_star_tables(spark, small, ["dim_district"])},
        ),
        cleaned_df,
    )


def test_profile_casts_only_min_and_max_of_numeric_columns(spark):
    rows = [
        (9, -math.inf, None, "7", True),
        (10, 0.1, None, "x", None),
        (10, 0.1, None, "x", None),
        [None] * 5,
    ]
    df = make_df(
        spark, "n long, x double, unset double, note string, flag boolean", rows
    )
    profile_df = profile_nulls({"plots": df}, extremes=True).select(
        "column_name", "min_number", "max_number"
    )
    null_min_max_rows = [(name, None, None) for name in ("unset", "note", "flag")]
    assert_rows_equal(
        profile_df, [("n", 9.0, 10.0), ("x", -math.inf, 0.1), *null_min_max_rows]
    )
    assert (
        "partial_min(x#" in profile_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(
        profile_nulls({"plots": df.limit(0)}, extremes=True).select("min_number"),
        [(None,)] * 5,
    )


def test_fill_with_median_imputes_per_group_and_reuses_exchange(spark, monkeypatch):
    rows = [
        ("a", 1.0, None),
        ("a", 1.0, 4.0),
        ("a", 7.0, 5.0),
        ("a", math.nan, None),
        ("b", None, 2.0),
    ]
    null_key_rows = [(None, 3.0, None), (None, None, 6.0)]
    df = make_df(spark, "key string, x double, y double", rows + null_key_rows)
    imputed_rows = [
        ("a", 1.0, 4.5),
        ("a", 1.0, 4.0),
        ("a", 7.0, 5.0),
        ("a", 1.0, 4.5),
        ("b", None, 2.0),
    ]
    assert_rows_equal(
        quantiles.fill_with_median(df, ["x", "y"], ["key"]),
        imputed_rows + null_key_rows,
    )
    assert_rows_equal(quantiles.fill_with_median(df.limit(0), ["x", "y"], ["key"]), [])

    monkeypatch.setattr(quantiles, "fill_from", lambda df, medians_df, *_: medians_df)
    medians_df = quantiles.fill_with_median(df, ["x", "y"], ["key"])
    medians_df.collect()
    assert (
        "ReusedExchange" in medians_df._jdf.queryExecution().executedPlan().toString()
    )
