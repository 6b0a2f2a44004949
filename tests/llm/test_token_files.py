"""Tests that token files round-trip exactly the token IDs the tokenizer produces for each full text."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, make_edge_case_rows
from tests.support import assert_rows_equal, load
from tilth.llm.queries import TOKENIZER_FILE, token_output
from tilth.llm.rans import (
    MAX_LANES,
    PRECISION,
    SEGMENT_STEPS,
    RansCoder,
    CorruptBlockError,
    scale_frequencies,
)
from tilth.llm.token_files import read_token_files, write_token_files
from tilth.llm.tokenizing import load_tokenizer, tokenize


def build_coder(ids):
    return RansCoder(scale_frequencies(np.bincount(ids)))


def encode_token_bytes(tokenizer, text, end_id=1):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=40), st.integers(1, 60))
def test_coder_round_trips_arbitrary_ids(values, repeats):
    ids = np.array(values * repeats)
    stream, checkpoints = (coder := build_coder(ids)).encode(ids)
    assert (
        np.concatenate(
            [coder.decode(stream, checkpoint) for checkpoint in checkpoints]
        ).tolist()
        == ids.tolist()
    )


def test_rare_ids_keep_nonzero_frequency():
    frequencies = scale_frequencies(np.array([10**15, 1, 0, 1]))
    assert frequencies.tolist() == [2**PRECISION - 2, 1, 0, 1]


def test_segments_decode_independently_compress_near_entropy_and_detect_corruption():
    segment_size = MAX_LANES * SEGMENT_STEPS
    ids = np.random.default_rng(1).zipf(1.3, 2 * segment_size + 777) % 30_000
    stream, checkpoints = (coder := build_coder(ids)).encode(ids)
    for i in (2, 0, 1):
        assert np.array_equal(
            coder.decode(stream, checkpoints[i]), ids[i * segment_size :][:segment_size]
        )
    assert 8 * len(stream) < 1.01 * -np.log2(np.bincount(ids)[ids] / len(ids)).sum()

    # Deliberately corrupt the stream with a bit flip and with truncation.
    flipped = stream[:99] + bytes([stream[99] ^ 1]) + stream[100:]
    for corrupted in (flipped, stream[:400]):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted, checkpoints[0])
    assert np.array_equal(
        coder.decode(flipped, checkpoints[2]), ids[2 * segment_size :]
    )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(TOKENIZER_FILE, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_order(spark, odd, out, name, by_word, end_id):
    tokenizer = load_tokenizer(name)
    write_token_files(odd, out, tokenizer, end_id, by_word, block_tokens=2000)
    rows = read_token_files(spark, out).orderBy("start").collect()
    expected = [
        (doc_id, encode_token_bytes(tokenizer, text, end_id))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal([(row.doc_id, bytes(row.ids)) for row in rows], expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    files = sorted(Path(out, "blocks").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in rows]
        == sorted(stored_doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    )


def test_word_by_word_tokenization_matches_full_text_for_arbitrary_characters(spark):
    fragments = [
        *map(chr, range(0x180)),
        *"\u0301\u030c\u0338\u2003\u212aΣ漢\U0001f331",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    fragments += ["<|ENDOFTEXT|>", *[" ", " ", "Soil", "J", "É", "'", "\u030c"] * 30]
    rng = random.Random(1)
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(3000)]
    actual = tokenize(
        documents(spark, rows), tokenizer, 1, np.dtype("<u4"), word_by_word=True
    )
    assert_rows_equal(
        actual, [(doc_id, encode_token_bytes(tokenizer, text)) for doc_id, text in rows]
    )


def test_word_by_word_rejects_whitespace_preserving_tokenizer(odd, out):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            odd, out, load_tokenizer("byte_bpe_50k.json"), 1, word_by_word=True
        )


def test_empty_input_writes_dataset_that_is_not_overwritten(
    spark, no_documents, odd, out
):
    write_token_files(no_documents, out, load_tokenizer(TOKENIZER_FILE), 1)
    with pytest.raises(FileExistsError):
        write_token_files(odd, out, load_tokenizer(TOKENIZER_FILE), 1)
    assert read_token_files(spark, out).isEmpty()


def test_sample_corpus_matches_reference(spark, tiny):
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    start = 0
    expected = []
    for row in sorted(load(tiny, "documents"), key=lambda row: row["doc_id"]):
        token_bytes = encode_token_bytes(tokenizer, row["text"])
        expected.append(
            (row["doc_id"], start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        start += len(token_bytes) // 4
    assert_rows_equal(token_output(spark, tiny), expected)
