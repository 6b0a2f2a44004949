"""Convert texts to token ids using a public tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tilth.llm.arrays import (
    slice_batches,
    to_binary_array,
    dictionary_encode_words,
    from_binary_array,
    lengths_to_offsets,
    with_memory_release,
)
from tilth.llm.corpus import empty_if_null

_SLICE_BYTES = 2**22
_WORDS_PER_CALL = 256
_SLICES_PER_WORD_LIST = 16

# Matches a word's leading Latin-1 letters when followed by the end of the word or a non-letter ASCII character.
_STEM_PATTERN = (
    r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[\x00-\x40\x5B-\x60\x7B-\x7F].*|)$"
)

_SAMPLE_TEXT = " It's  ONE\ttest,\n\nof 2b\r\nÉtés... .\x0b\x0cend-é Mix3d "


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        str(Path(directory or os.environ["TOKENIZER_DIR"], name))
    )


def _encode_text(tokenizer: Tokenizer, text: str, id_type: np.dtype) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, id_type)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array, id_type: np.dtype) -> pa.Array:
    return pa.array(
        [_encode_text(tokenizer, text.as_py(), id_type).tobytes() for text in texts],
        pa.binary(),
    )


def _encode_stems(tokenizer: Tokenizer, stems: pa.Array, id_type: np.dtype) -> pa.Array:
    """Encode stems in batches to amortize per-call overhead, then split the ids at end-of-word tokens."""
    word_end_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token.endswith(_end_of_word_suffix(tokenizer))
    ]
    joined_stems = pc.binary_join(
        pa.ListArray.from_arrays(
            [*range(0, len(stems), _WORDS_PER_CALL), len(stems)], stems
        ),
        " ",
    )
    ids = np.frombuffer(
        b"".join(_encode_texts(tokenizer, joined_stems, id_type).to_pylist()), id_type
    )
    end_offsets = np.flatnonzero(np.isin(ids, word_end_ids, kind="table")) + 1
    if len(end_offsets) != len(stems):
        raise ValueError(
            "this tokenizer splits runs of letters, so it can't be applied word by word"
        )
    return to_binary_array(ids, np.append(0, end_offsets) * id_type.itemsize)


def _encode_words(tokenizer: Tokenizer, words: pa.Array, id_type: np.dtype) -> pa.Array:
    """Encode distinct words, tokenizing each stem only once across its case and punctuation variants."""
    stems, suffixes = pc.extract_regex(words, _STEM_PATTERN).flatten()
    stems = pc.utf8_lower(stems).dictionary_encode()
    suffixes = pc.coalesce(suffixes, words).dictionary_encode()
    return pc.binary_join_element_wise(
        _encode_stems(tokenizer, stems.dictionary, id_type)
        .take(stems.indices)
        .fill_null(b""),
        _encode_texts(tokenizer, suffixes.dictionary, id_type).take(suffixes.indices),
        b"",
    )


def _tokenize_by_text(
    tokenizer: Tokenizer, end: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        ids = pc.binary_join_element_wise(
            _encode_texts(tokenizer, batch["text"], end.dtype), end.tobytes(), b""
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _tokenize_by_word(
    tokenizer: Tokenizer, end: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Copy the document ids, since a zero-copy slice would keep the whole batch of texts in memory.
    slices = slice_batches(batches, "text", _SLICE_BYTES)
    indexed_slices = (
        (pa.concat_arrays([batch["doc_id"]]), *dictionary_encode_words(batch["text"]))
        for batch in slices
    )
    while buffered_slices := list(islice(indexed_slices, _SLICES_PER_WORD_LIST)):
        words = pa.chunked_array(
            [slice_words for _, slice_words, _, _ in buffered_slices]
        ).dictionary_encode()
        encoded = _encode_words(tokenizer, words.chunks[-1].dictionary[1:], end.dtype)
        encoded = pa.concat_arrays([pa.array([end.tobytes()]), encoded])
        for (doc_ids, _, indices, lengths), slice_words in zip(
            buffered_slices, words.chunks, strict=True
        ):
            data, offsets = from_binary_array(
                encoded.take(slice_words.indices).take(indices)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": to_binary_array(data, offsets[lengths_to_offsets(lengths)]),
                }
            )


def _end_of_word_suffix(tokenizer: Tokenizer) -> str | None:
    return getattr(tokenizer.model, "end_of_word_suffix", None)


def _supports_word_by_word(tokenizer: Tokenizer, end: np.ndarray) -> bool:
    sample = [pa.record_batch({"doc_id": [0], "text": [_SAMPLE_TEXT]})]
    by_word, by_text = (
        encode(tokenizer, end, sample)
        for encode in (_tokenize_by_word, _tokenize_by_text)
    )
    return bool(_end_of_word_suffix(tokenizer)) and list(by_word) == list(by_text)


def tokenize(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    id_type: np.dtype,
    word_by_word: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, with ``end_id`` appended.

    Null texts are treated as empty.

    ``word_by_word`` tokenizes each distinct word in a task once. This is many times faster and produces the same ids,
    but requires a tokenizer that lowercases, drops whitespace, splits letters from punctuation and marks word ends.
    Raises ``ValueError`` if the tokenizer fails a check of these properties on a sample text.
    """
    end = np.array([end_id], id_type)
    if word_by_word and not _supports_word_by_word(tokenizer, end):
        raise ValueError(
            "this tokenizer's ids depend on case or white space, so it can't be applied word by word"
        )
    tokenizer_json = tokenizer.to_str()

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_tokenize_by_word if word_by_word else _tokenize_by_text)(
            Tokenizer.from_str(tokenizer_json), end, batches
        )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), empty_if_null().alias("text")
    )
    return texts.mapInArrow(
        with_memory_release(tokenize_partition), "doc_id long, ids binary"
    )
