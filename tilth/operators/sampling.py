"""Deterministic random sampling.

Every random draw is a hash of a seed and the row's key. ``rand(seed)`` would change with the file layout, and even
between task retries.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.numeric import zero_if_null, null_if_nan
from tilth.operators.windows import previous_value, running_total

SampleSize = Callable[[int], int]

HISTOGRAM_BITS = 12
MAX_SORTED_ROWS = 100_000
ROULETTE_SLOTS = 1024
_DRAW_BITS = 60


def _hash_draw(key: str, seed: int, salt: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}/{salt}"), key), 64 - _DRAW_BITS
    )


@dataclass(frozen=True)
class _DrawBucket:
    """A bucket of draws sharing the bit ``prefix``. It holds ``rows`` draws, of which the lowest ``wanted`` are sampled."""

    prefix: int
    rows: int
    wanted: int


def _find_cutoff_bucket(histogram: Mapping[int, int], remaining: int) -> _DrawBucket:
    for prefix, row_count in sorted(histogram.items()):
        if remaining <= row_count:
            return _DrawBucket(prefix, row_count, remaining)
        remaining -= row_count
    raise ValueError("the sample is larger than the table")


def _collect_histograms(draws_df: DataFrame, shift: int) -> dict[str, dict[int, int]]:
    histograms: dict[str, dict[int, int]] = {}
    for name, prefix, row_count in (
        draws_df.groupBy("sample", F.shiftright("draw", shift)).count().collect()
    ):
        histograms.setdefault(name, {})[prefix] = row_count
    return histograms


def _lookup_by_sample(values: Mapping[str, int]) -> Column:
    return F.try_element_at(
        F.create_map(*[F.lit(arg) for pair in values.items() for arg in pair]), "sample"
    )


def _filter_to_buckets(
    draws_df: DataFrame, buckets: Mapping[str, _DrawBucket], shift: int
) -> DataFrame:
    prefixes = {name: bucket.prefix for name, bucket in buckets.items()}
    return draws_df.filter(F.shiftright("draw", shift) == _lookup_by_sample(prefixes))


def _find_sample_cutoffs(
    draws_df: DataFrame, size_fns: Mapping[str, SampleSize], max_sorted_rows: int
) -> dict[str, tuple]:
    """Return the draw and key of the last row in each non-empty sample.

    Each pass counts the draws in at most 4,096 buckets and keeps the bucket containing the cutoff, until few enough
    rows remain to sort. One pass is enough for 400 million rows, and two for a trillion.
    """
    shift = _DRAW_BITS - HISTOGRAM_BITS
    histograms = _collect_histograms(draws_df, shift)
    sample_sizes = {
        name: size_fns[name](sum(histogram.values()))
        for name, histogram in histograms.items()
    }
    buckets = {
        name: _find_cutoff_bucket(histograms[name], size)
        for name, size in sample_sizes.items()
        if size > 0
    }
    if not buckets:
        return {}
    while shift > 0 and any(
        bucket.rows > max_sorted_rows for bucket in buckets.values()
    ):
        histograms = _collect_histograms(
            _filter_to_buckets(draws_df, buckets, shift), shift - HISTOGRAM_BITS
        )
        buckets = {
            name: _find_cutoff_bucket(histograms[name], bucket.wanted)
            for name, bucket in buckets.items()
        }
        shift -= HISTOGRAM_BITS
    row_number = F.row_number().over(
        Window.partitionBy("sample").orderBy("draw", "key")
    )
    ranked_df = _filter_to_buckets(draws_df, buckets, shift).withColumn(
        "place", row_number
    )
    cutoffs_df = ranked_df.filter(
        F.col("place")
        == _lookup_by_sample({name: bucket.wanted for name, bucket in buckets.items()})
    )
    return {row.sample: (row.draw, row.key) for row in cutoffs_df.collect()}


def exact_sample_conditions(
    df: DataFrame,
    key: str,
    size_fns: Mapping[str, SampleSize],
    seed: int,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> dict[str, Column]:
    """Return a filter condition per name that selects a uniform sample of exactly ``size_fns[name](row_count)`` rows.

    Samples with different names are independent, and a smaller sample is a subset of a larger one with the same name.
    ``key`` must be unique and non-null. A sample consists of the rows with the lowest draws; finding the cutoff reads
    only the key column, and applying the filter needs no shuffle.
    """
    draws = {name: _hash_draw(key, seed, name) for name in size_fns}
    draws_map = F.create_map(
        *[arg for name, draw in draws.items() for arg in (F.lit(name), draw)]
    )
    draws_df = df.select(
        F.col(key).alias("key"), F.explode(draws_map).alias("sample", "draw")
    )
    conditions = dict.fromkeys(size_fns, F.lit(False))
    for name, (cutoff_draw, cutoff_key) in _find_sample_cutoffs(
        draws_df, size_fns, max_sorted_rows
    ).items():
        conditions[name] = (draws[name] < cutoff_draw) | (
            (draws[name] == cutoff_draw) & (F.col(key) <= cutoff_key)
        )
    return conditions


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement. The sample size is rounded half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    size_fns = {"sample": lambda row_count: round(row_count * Fraction(str(fraction)))}
    return df.filter(exact_sample_conditions(df, key, size_fns, seed)["sample"])


def weighted_assign(
    df: DataFrame,
    key: str,
    choices_df: DataFrame,
    choice_col: str,
    weight_col: str,
    seed: int,
) -> DataFrame:
    """Assign each row a random choice with probability proportional to its weight, or null if no weight is positive.

    Uses roulette wheel selection: each choice with a positive weight covers an interval of the cumulative weights. The
    range is split into equal slots, so that a row finds its interval with an equi-join on the slot instead of being
    compared with every choice.
    """
    eligible_df = choices_df.filter(null_if_nan(weight_col) > 0)
    intervals_df = eligible_df.select(
        choice_col, running_total(weight_col, choice_col).alias("_to")
    )
    intervals_df = intervals_df.withColumn(
        "_to", F.col("_to") / F.max("_to").over(Window.partitionBy()) * ROULETTE_SLOTS
    )
    intervals_df = intervals_df.withColumn(
        "_from", zero_if_null(previous_value("_to", choice_col))
    )
    slots_df = intervals_df.withColumn(
        "_slot", F.explode(F.sequence(F.floor("_from"), F.floor("_to")))
    )

    # A double represents 52 bits of the draw exactly, so the scaled draw never rounds up to ROULETTE_SLOTS.
    draws_df = df.withColumn(
        "_spin",
        F.shiftright(_hash_draw(key, seed, "wheel"), _DRAW_BITS - 52)
        * (ROULETTE_SLOTS / 2**52),
    )
    draw = F.col("_spin")
    join_condition = (
        (F.floor(draw) == F.col("_slot"))
        & (draw >= F.col("_from"))
        & (draw < F.col("_to"))
    )
    return draws_df.join(slots_df, join_condition, "left").select(
        *df.columns, choice_col
    )
