"""Test generic operators against brute-force results, with thresholds lowered to cover their large-scale code paths."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, make_df
from tilth.operators import joins, raking, rows, sampling
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.kmeans import k_means
from tilth.operators.numbering import add_row_numbers, with_next_row
from tilth.operators.quantiles import exact_quantile, fill_with_median
from tilth.operators.regression import fit_least_squares
from tilth.operators.windows import assign_run_numbers


def test_salted_lookup_join_spreads_hot_keys_and_matches_left_join(
    spark, as_on_a_cluster
):
    skewed_key = F.when(F.col("id") < 2000, 0).when(F.col("id") > 3000, F.col("id"))
    facts_df = spark.range(4000).select("id", skewed_key.alias("key"))
    lookup_df = spark.range(3500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = joins.salted_lookup_join(
        facts_df, lookup_df, ["key"], ["id"], rows_per_task=50
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()

    assert_rows_equal(
        [row[:3] for row in actual],
        facts_df.join(lookup_df, "key", "left").select(joined_df.columns),
    )
    for hot_key, row_count in ((0, 2000), (None, 1001)):
        assert (
            max(Counter(row.task for row in actual if row.key == hot_key).values())
            < row_count / 2
        )


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_computed_table_is_broadcast_only_below_size_limit(
    spark, as_on_a_cluster, limit, broadcast
):
    lookup_df = joins.broadcast_if_small(
        spark.range(2).withColumn("note", F.lit("x" * 500)), limit
    )
    joined_df = spark.range(10).join(lookup_df, "id")
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().sparkPlan().toString()
    ) == broadcast
    assert joined_df.count() == 2


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lookup_join_returns_same_rows_when_broadcast_or_salted(
    spark, as_on_a_cluster, limit
):
    facts_df = make_df(
        spark, "n long, k string", [(1, "a"), (1, "a"), (2, None), (3, "z")]
    )
    lookup_df = make_df(spark, "k string, v long", [("a", 10), ("b", 20), (None, 30)])
    expected = [(1, "a", 10), (1, "a", 10), (2, None, None), (3, "z", None)]
    assert_rows_equal(joins.lookup_join(facts_df, lookup_df, ["k"], limit), expected)


@pytest.mark.parametrize("length", [0, 3, 500])
def test_cross_join_members_handles_any_member_count(spark, as_on_a_cluster, length):
    members_df = spark.range(length).select(F.nullif("id", F.lit(1)).alias("member"))
    expected = [
        (row_id, None if member == 1 else member)
        for row_id in range(2)
        for member in range(length)
    ]
    assert_rows_equal(
        joins.cross_join_members(spark.range(2), members_df, per_block=20), expected
    )


@pytest.mark.parametrize("limit", [0, 2**20])
@pytest.mark.parametrize("times", [[1], [1] * 30 + [2], [1] * 30 + [2, 3, 4, 101]])
def test_drop_duplicate_rows_handles_any_duplicate_count(spark, limit, times):
    rng = random.Random(2)
    ids = [*range(-300, 900), -(2**63), 2**63 - 1]
    input_rows = [
        (n, str(n) if n % 5 else None) for n in ids for _ in range(rng.choice(times))
    ]
    rng.shuffle(input_rows)
    assert_rows_equal(
        drop_duplicate_rows(
            make_df(spark, "id long, note string", input_rows), "id", limit
        ),
        set(input_rows),
    )


def test_drill_across_keeps_only_spine_keys_including_null(spark):
    spine_df = make_df(spark, "k string", [("a",), ("b",), (None,)])
    left_df = make_df(spark, "k string, x long", [("a", 1), (None, 2), ("z", 3)])
    right_df = make_df(spark, "k string, y double", [("a", -0.5)])
    assert_rows_equal(
        joins.drill_across(spine_df, [left_df, right_df], ["k"]),
        [("a", 1, -0.5), ("b", None, None), (None, 2, None)],
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)

    def generate_rows(count):
        dates = [day(f"2025-01-{day_of_month:02d}") for day_of_month in range(1, 28)]
        return [
            (n, rng.choice(["hot", "hot", "b", "c", None]), rng.choice([*dates, None]))
            for n in range(count)
        ]

    query_rows = generate_rows(150)
    history_rows = generate_rows(80)
    joined_df = joins.as_of_join(
        make_df(spark, "q long, k string, d date", query_rows),
        make_df(spark, "h long, k string, d date", history_rows + history_rows[:20]),
        *("k", "d", "h", "q"),
    )

    def find_latest_id(key, as_of_date):
        candidates = [
            (d, h)
            for h, k, d in history_rows
            if key and as_of_date and d and k == key and d <= as_of_date
        ]
        return max(candidates, default=(None, None))[1]

    assert_rows_equal(
        joined_df.select("q", "latest.h"),
        [(q, find_latest_id(key, as_of_date)) for q, key, as_of_date in query_rows],
    )


def test_add_row_numbers_is_consecutive_across_partitions(spark, as_on_a_cluster):
    df = (
        spark.range(5000)
        .select(F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("group"), "id")
        .repartition(5)
    )
    numbered_rows = add_row_numbers(
        df, [F.asc_nulls_last("group"), F.desc("id")], "n"
    ).collect()
    sorted_rows = sorted(
        numbered_rows, key=lambda row: (row.group is None, row.group, -row.id)
    )
    assert [row.n for row in sorted_rows] == list(range(1, 5001))


@pytest.mark.parametrize("rows_per_task", [100, 1000, 10_000])
def test_with_next_row_crosses_partitions_but_not_keys(
    spark, as_on_a_cluster, rows_per_task
):
    df = spark.range(3000).select(
        F.when(F.col("id") < 2500, "hot").otherwise("cold").alias("key"), "id"
    )
    result_df = with_next_row(df, "key", ["id"], ["id"], rows_per_task).select(
        "id", "following.id"
    )
    assert_rows_equal(
        result_df, [(n, None if n in (2499, 2999) else n + 1) for n in range(3000)]
    )


@pytest.mark.parametrize("q", [0.0, 0.5, 0.9, 1.0])
def test_exact_quantile_matches_full_sort(spark, q):
    def interpolate_quantile(values):
        sorted_values = sorted(map(Fraction, values))
        position = Fraction(q * (len(values) - 1))
        low = sorted_values[math.floor(position)]
        high = sorted_values[math.ceil(position)]
        return float(low + (high - low) * (position % 1))

    rng = random.Random(5)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-30, 30) for _ in range(400)],
        "narrow": [1000 + rng.random() * 1e-6 for _ in range(301)],
        "ties": [float(rng.randint(-1, 2)) for _ in range(200)],
        "far apart": [-1e9, 5e-324, -0.0, 7e12],
        "single": [4.2],
        None: [1.0, 2.0],
    }
    input_rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    result_df = exact_quantile(
        make_df(spark, "g string, x double", [*input_rows, ("blank", None)]),
        "x",
        ["g"],
        q,
    )
    expected = {
        name: (pytest.approx(interpolate_quantile(xs), rel=1e-13, abs=0), len(xs))
        for name, xs in groups.items()
    }
    assert {
        row.g: (row.quantile, row.value_count) for row in result_df.collect()
    } == expected


def test_fill_with_median_skips_null_keys_and_all_null_groups(spark):
    input_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", None),
        ("b", None),
        (None, 7.0),
        (None, None),
    ]
    filled_df = fill_with_median(
        make_df(spark, "g string, x double", input_rows), ["x"], ["g"]
    )
    assert_rows_equal(
        filled_df,
        [("a", 1.0), ("a", 2.0), ("a", 1.5), ("b", None), (None, 7.0), (None, None)],
    )


@pytest.mark.parametrize("size", [0, 1, 777, 19_999, 20_000])
def test_exact_sample_has_requested_size_regardless_of_pass_count(spark, size):
    df = spark.range(20_000)
    size_fns = {"s": lambda total: size}
    default_sample = df.filter(
        sampling.exact_sample_conditions(df, "id", size_fns, 1)["s"]
    ).collect()
    multi_pass_sample = df.filter(
        sampling.exact_sample_conditions(
            df.repartition(3), "id", size_fns, 1, max_sorted_rows=1
        )["s"]
    ).collect()
    assert len(default_sample) == size and set(default_sample) == set(multi_pass_sample)


def test_sample_sizes_round_half_to_even(spark):
    sizes = [
        sampling.sample_rows(spark.range(total), "id", 0.01, 2).count()
        for total in (0, 50, 150, 250)
    ]
    assert sizes == [0, 0, 2, 2]
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(spark.range(5), "id", 1.5, 2)


def test_weighted_assign_is_proportional_to_positive_weights(spark):
    weights = [
        ("a", 3.0),
        ("b", 0.995),
        ("c", 0.005),
        ("zero", 0.0),
        ("negative", -1.0),
        ("nan", math.nan),
    ]
    choices_df = make_df(spark, "choice string, weight double", weights)
    assignments = dict(
        sampling.weighted_assign(
            spark.range(40_000), "id", choices_df, "choice", "weight", 1
        ).collect()
    )
    counts = Counter(assignments.values())
    assert len(assignments) == 40_000 and set(counts) == {"a", "b", "c"}
    assert all(
        abs(counts[name] - 10_000 * weight) <= 5 * math.sqrt(10_000 * weight)
        for name, weight in weights[:3]
    )

    subset_df = sampling.weighted_assign(
        spark.range(50), "id", choices_df.orderBy("weight"), "choice", "weight", 1
    )
    assert all(assignments[key] == choice for key, choice in subset_df.collect())
    unassigned_df = sampling.weighted_assign(
        spark.range(2), "id", choices_df.filter("weight <= 0"), "choice", "weight", 1
    )
    assert_rows_equal(unassigned_df, [(0, None), (1, None)])


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) + [0, 1000, 0]
    y = x @ [2.0, -0.5, 0.0] + 3 + rng.normal(size=200)
    df = make_df(
        spark,
        "a double, b double, c double, y double",
        np.column_stack([x, y]).tolist(),
    ).repartition(4)
    coefficients, [residual_ss], *_ = np.linalg.lstsq(
        np.column_stack([np.ones(200), x]), y
    )
    fit_df = fit_least_squares(df, ["y"], ["a", "b", "c"]).select(
        "observations", "y_fit.*"
    )
    assert tuple(fit_df.first()) == pytest.approx(
        (200, *coefficients, 1 - residual_ss / (200 * y.var()), y.mean()), rel=1e-8
    )


def test_least_squares_drops_collinear_and_constant_features(spark):
    points = [
        (group, n, 2 * n, 0.1, 1 + slope * n)
        for group, slope in (("line", 3), ("flat", 0))
        for n in range(9)
    ]
    df = make_df(
        spark, "g string, x long, twice long, same double, y long", points
    ).repartition(3)
    fits_df = fit_least_squares(df, ["y"], ["x", "twice", "same"], ["g"]).select(
        "g", "observations", "y_fit.*"
    )
    assert_rows_equal(
        fits_df,
        [
            ("line", 9, 1.0, 3.0, 0.0, 0.0, 1.0, 13.0),
            ("flat", 9, 1.0, 0.0, 0.0, 0.0, None, 1.0),
        ],
    )


def test_fit_margins_matches_marginal_totals_with_one_factor_per_level(
    spark, as_on_a_cluster
):
    input_rows = [
        ("a", "x", 100, 3),
        ("a", "y", 90, 9),
        ("b", "x", 80, 5),
        ("b", "y", 100, 4),
        ("c", "y", 10, 0),
    ]
    cells_df = make_df(
        spark, "row string, col string, exposure long, observed long", input_rows
    )
    fitted_df = raking.fit_margins(cells_df, ["row", "col"]).cells
    assert_rows_equal(
        fitted_df.groupBy("row").sum("fitted"), [("a", 12.0), ("b", 9.0), ("c", 0.0)]
    )
    assert_rows_equal(fitted_df.groupBy("col").sum("fitted"), [("x", 8.0), ("y", 13.0)])
    assert_rows_equal(
        fitted_df.select("fitted"),
        fitted_df.selectExpr("exposure * row_factor * col_factor"),
    )
    with pytest.raises(raking.ConvergenceError):
        raking.fit_margins(cells_df, ["row", "col"], max_iterations=1)


def test_fit_margins_fails_fast_without_finite_solution(spark):
    input_rows = [("a", "x", 100, 5), ("a", "y", 100, 0), ("b", "y", 100, 7)]
    with pytest.raises(raking.ConvergenceError, match=r"after [12]?\d iterations"):
        raking.fit_margins(
            make_df(
                spark,
                "row string, col string, exposure long, observed long",
                input_rows,
            ),
            ["row", "col"],
        )


@pytest.mark.parametrize(
    "spacing", [1.0, 0.01, 50.0], ids=["apart", "in one cell", "beyond the histogram"]
)
def test_k_means_recovers_synthetic_clusters_at_any_spacing(spark, spacing):
    rng = random.Random(4)
    labeled_points = [
        (label, spacing * (label + rng.uniform(-0.05, 0.05)))
        for label in range(4)
        for _ in range(40)
    ]
    points_df = make_df(spark, "planted long, x double", labeled_points)
    model = k_means(points_df, ["x"], 4, tries=5, seed=1)
    pairs = points_df.select("planted", model.cluster).distinct().collect()
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 4
    for label, cluster in pairs:
        assert model.centres[cluster] == [
            pytest.approx(
                np.mean(
                    [x for point_label, x in labeled_points if point_label == label]
                )
            )
        ]


def test_expand_schedule_emits_one_row_per_full_week_and_at_least_one(spark):
    intervals_df = make_df(spark, "days int", [(-1,), (0,), (13,), (14,)]).withColumn(
        "start", F.lit(day("2025-01-01"))
    )
    schedule_df = rows.expand_schedule(
        intervals_df, "start", F.date_add("start", "days"), 7
    ).select("days", "due_date")
    first_due = day("2025-01-01")
    second_due = day("2025-01-08")
    assert_rows_equal(
        schedule_df,
        [(0, first_due), (13, first_due), (14, first_due), (14, second_due)],
    )


def test_first_per_key_takes_all_columns_from_same_row(spark):
    orders_df = make_df(
        spark,
        "note string, k long, a long, b long",
        [(None, 1, 1, 1), ("x", 1, 1, 2), ("y", 2, 5, 0)],
    )
    assert_rows_equal(
        rows.first_per_key(orders_df, "k", ["a", "b"]),
        [(None, 1, 1, 1), ("y", 2, 5, 0)],
    )


def test_assign_run_numbers_extends_run_past_nested_intervals(spark):
    intervals = [
        ("01-01", "01-20"),
        ("01-02", "01-03"),
        ("01-27", "01-27"),
        ("02-04", "02-04"),
    ]
    df = make_df(
        spark,
        "k int, a date, b date",
        [(1, f"2025-{start}", f"2025-{end}") for start, end in intervals],
    )
    assert [
        row.run_no
        for row in assign_run_numbers(df, ["k"], "a", "b", 7).orderBy("a").collect()
    ] == [1, 1, 1, 2]
