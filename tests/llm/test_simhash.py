"""Tests for SimHash fingerprints and connected components against a brute-force pairwise reference."""

import random

import pytest
import xxhash

from tests.llm.samples import (
    documents,
    append_conflicting_values,
    split_lowercase,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, load
from tilth.llm.components import EDGE_SCHEMA, connected_components
from tilth.llm.queries import near_duplicates
from tilth.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = split_lowercase(text)
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def signed(value):
    return value - 2**64 * (value >= 2**63)


def reference_components(fingerprints, distance=4):
    unvisited, components = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other for other in unvisited if (member ^ other).bit_count() <= distance
            }
            component += neighbours
            unvisited -= neighbours
        components.update(dict.fromkeys(component, component))
    return components


def reference_groups(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = reference_components(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        members = [
            other_id
            for other_id, other_value in fingerprints
            if components[other_value] is components[value]
        ]
        yield doc_id, value, min(
            (other_id for other_id in members if other_id is not None), default=None
        ), len(members)


def test_edge_case_rows_match_reference(odd):
    expected = [
        (doc_id, signed(value), *rest)
        for doc_id, value, *rest in reference_groups(make_edge_case_rows())
    ]
    assert_rows_equal(near_duplicate_groups(odd), expected)


def test_keeps_one_row_per_duplicate_group(odd):
    expected = {
        row
        for row in make_edge_case_rows()
        if row[0] not in (41, 42, 44) and row != (None, None, None)
    }
    assert_rows_equal(
        drop_near_duplicates(odd), append_conflicting_values(list(expected))
    )


def test_drops_near_duplicate_and_keeps_distinct_text(spark):
    text = generate_text(3000, 1)
    rows = [(9, text), (4, f"{text} and one more"), (2, generate_text(3000, 2))]
    assert {
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    } == {2, 4}


@pytest.mark.parametrize(("distance", "max_bucket"), [(4, 4096), (4, 64), (2, 16)])
def test_splitting_oversized_buckets_preserves_components(
    spark, as_on_a_cluster, distance, max_bucket
):
    rng = random.Random(5)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([distance] * 9 + [distance + 1])))
    values = {*chain, *(flip_bits(centre, rng.randint(1, 6)) for _ in range(500))}
    fingerprints_df = make_df(
        spark, "fingerprint long", [(signed(value),) for value in values]
    )
    roots = [
        (signed(value), min(map(signed, group)))
        for value, group in reference_components(values, distance).items()
    ]
    assert_rows_equal(
        link_fingerprints(fingerprints_df, distance, max_bucket),
        [pair for pair in roots if pair[0] != pair[1]],
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, as_on_a_cluster
):
    chain = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(500, 999)
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in range(501, 1000)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, EDGE_SCHEMA, edges)), expected
    )


def test_empty_input(no_documents):
    assert (
        near_duplicate_groups(no_documents).isEmpty()
        and drop_near_duplicates(no_documents).isEmpty()
    )


def test_sample_corpus_matches_reference(spark, small):
    groups = reference_groups([tuple(row.values()) for row in load(small, "documents")])
    assert_rows_equal(
        near_duplicates(spark, small),
        [(doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in groups],
    )
