"""Tests for histogram sort: exact counts below each splitter, and complete, sorted, balanced shards."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.samples import append_conflicting_values, make_edge_case_rows
from tests.support import assert_rows_equal, make_df, load
from tilth.llm.queries import balanced_shards
from tilth.llm.sharding import find_ranges, sort_key, write_shards


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_sort_key_preserves_integer_order(spark):
    pairs = [
        (None, None),
        (None, 0),
        (-(2**63), 5),
        (-1, 2**63 - 1),
        (0, -1),
        (0, 0),
        (255, 0),
        (256, None),
    ]
    keyed_df = make_df(spark, "a long, b long", pairs[::-1]).withColumn(
        "key", sort_key("a", "b")
    )
    assert [row[:2] for row in keyed_df.orderBy("key").collect()] == pairs


def test_splitters_meet_tolerance_with_skewed_keys(spark):
    group = F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id"))
    keys_df = spark.range(9000).select(
        sort_key(group, "id").alias("key"), (F.col("id") % 50 + 1).alias("size")
    )
    rows = [(int.from_bytes(key), size) for key, size in keys_df.collect()]
    target_size = sum(size for _, size in rows) / 10
    for i, start in enumerate(find_ranges(keys_df, [0.002] * 9).starts):
        sizes_below = [size for key, size in rows if key < start.key]
        assert (start.size, start.rows) == (sum(sizes_below), len(sizes_below))
        assert abs(start.size - i * target_size) <= 0.002 * target_size


@pytest.mark.parametrize("shards", [1, 3, 64])
def test_all_edge_case_rows_are_written_in_order(odd, out, shards):
    sharded_df = write_shards(
        odd.withColumn("shard", F.lit("stale")),
        out,
        ["doc_id"],
        F.octet_length("text"),
        shards,
    )
    assert_rows_equal(
        sharded_df.drop("shard", "slot"),
        append_conflicting_values(make_edge_case_rows()),
    )
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert_contiguous_slots(rows)
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert len({row.shard for row in rows if row.doc_id == 3}) == 1
    assert {path.name for path in Path(out).glob("shard=*")} == {
        f"shard={row.shard}" for row in rows
    }
    assert rows[-1].shard < shards


def test_empty_input_and_zero_size_rows(spark, no_documents, out):
    assert write_shards(no_documents, out, ["doc_id"], F.lit(1), 4).isEmpty()
    assert_contiguous_slots(
        write_shards(spark.range(5), f"{out}-next", ["id"], F.lit(0), 4).collect()
    )


def test_non_empty_output_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(spark.range(5), str(tmp_path), ["id"], F.lit(1), 2)
    assert [file.read_text() for file in tmp_path.iterdir()] == ["keep"]


def test_sample_corpus_is_balanced_regardless_of_shuffle_partitions(spark, small):
    rows = balanced_shards(spark, small).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert_contiguous_slots(rows)
    expected = {
        row["doc_id"]: len(row["text"].encode()) + 8 for row in load(small, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == expected
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max(expected.values())
        for shard in range(24)
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "60")
    assert_rows_equal(balanced_shards(other_session, small), rows)
