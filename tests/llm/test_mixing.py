"""Tests that source mixing meets its token targets and that blocks contain exactly the planned tokens."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    append_conflicting_values,
    make_edge_case_rows,
    split,
)
from tests.support import assert_rows_equal, load
from tilth.llm.mixing import capped_targets, draw_shard_counts, mix_sources, permute
from tilth.llm.queries import rotating_weights, source_mix


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)), [1, 2, 3] * len(sizes)
        )
    )
    capped = set()
    while True:
        remaining_tokens = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            name: (
                3 * sizes[name]
                if name in capped
                else remaining_tokens * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 3 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def assert_usage_matches_targets(usage, rows):
    assert_rows_equal(
        [(row.doc_id, row.size) for row in usage],
        [(doc_id, len(split(text))) for doc_id, text, _ in rows],
    )
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_tokens[row.source] - row.target) <= 0.5
        epochs = row.target / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= 3 * row.size
        )


def test_capped_targets_redistributes_excess():
    assert capped_targets([10, 90, 900, 0, 50], [1, 1, 1, 5, 0], 750, 3) == [
        30,
        270,
        450,
        0,
        0,
    ]
    assert capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_differs_by_key(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key)).tolist()
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_shard_counts_are_random_and_preserve_totals():
    counts = draw_shard_counts(np.array([6000, 3000, 1000, 0, 3]), 10, seed=1)
    assert counts.sum(axis=0).tolist() == [6000, 3000, 1000, 0, 3]
    assert set(counts.sum(axis=1)) == {1000, 1001}
    assert 0 < counts[:, 0].std() < 60


def test_edge_case_rows_meet_targets_regardless_of_partitioning(odd):
    usage = mix_sources(odd, rotating_weights, block_tokens=64).usage().collect()
    assert_usage_matches_targets(usage, make_edge_case_rows())
    assert_rows_equal(
        mix_sources(
            odd.repartition(7, "text"), rotating_weights, block_tokens=64
        ).usage(),
        usage,
    )


def test_sample_corpus_meets_targets(spark, small):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in load(small, "documents")
    ]
    assert_usage_matches_targets(source_mix(spark, small).collect(), rows)


def test_blocks_and_documents_contain_planned_tokens(spark):
    rows = [
        (
            n,
            " ".join(f"{n}:{offset}" for offset in range(3 + n)),
            "small" if n < 10 else "large",
        )
        for n in range(40)
    ]
    mixture = mix_sources(
        documents(spark, rows), {"small": 1, "large": 4}, block_tokens=8, shards=3
    )
    planned_counts = {
        row.doc_id: row.taken for row in mixture.usage().collect() if row.taken
    }
    blocks = mixture.blocks().orderBy("shard", "slot").collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert (
        Counter(int(token.split(":")[0]) for token in token_counts.elements())
        == planned_counts
    )
    assert (
        Counter(
            word
            for row in mixture.as_documents().collect()
            for word in row.text.split()
        )
        == token_counts
    )
    assert max(token_counts.values()) == 3

    assert sum(len(block.tokens) != 8 for block in blocks) <= 4
    blocks_per_shard = Counter(block.shard for block in blocks)
    assert [block[:2] for block in blocks] == [
        (shard, slot) for shard in range(3) for slot in range(blocks_per_shard[shard])
    ]
    for block in blocks:
        positions = [tuple(map(int, token.split(":"))) for token in block.tokens]
        assert all(
            curr == (prev[0], prev[1] + 1) or curr[1] == 0
            for prev, curr in zip(positions, positions[1:])
        )


def test_whole_documents_are_returned_unchanged_once_per_epoch(odd):
    mixed_df = mix_sources(
        odd, {"a": 1, "b": 1, None: 1, "empty": 1}, share=9, max_epochs=2
    ).as_documents()
    assert mixed_df.dtypes == odd.dtypes
    assert_rows_equal(
        mixed_df,
        2
        * append_conflicting_values(
            [row for row in make_edge_case_rows() if split(row[1]) and row[2] != "c"]
        ),
    )


def test_empty_input(no_documents):
    mixture = mix_sources(no_documents, rotating_weights)
    assert (
        mixture.usage().isEmpty()
        and mixture.blocks().isEmpty()
        and mixture.as_documents().isEmpty()
    )
