"""NumPy and Arrow helpers for code that runs on executors."""

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowBatchFunc = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_memory_release(func: ArrowBatchFunc) -> ArrowBatchFunc:
    """Wrap ``func`` to release freed memory to the OS. An idle worker would otherwise hold it through later stages."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries so that ``column`` holds about ``target_size`` bytes or list items per slice."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_func(batch[column]).to_numpy())[:-1]
        slice_starts = np.flatnonzero(np.diff(row_offsets // target_size, prepend=-1))
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words, ending each text with an empty-string sentinel.

    Returns the vocabulary (with the sentinel at index 0), the concatenated word indices of all texts, and the number
    of indices per text.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded = pa.concat_arrays(
        [pa.array([""], texts.type), words.flatten()]
    ).dictionary_encode()
    indices = encoded.indices.to_numpy()[1:]
    text_offsets = lengths_to_offsets(indices > 0)[words.offsets.to_numpy()]
    return (
        encoded.dictionary,
        np.insert(indices[indices > 0], text_offsets[1:], 0),
        np.diff(text_offsets) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 using the SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def to_binary_array(data: pa.Buffer | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's bytes and the offsets of its elements. This is the inverse of ``to_binary_array``."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, array.offset + len(array) + 1)[
        array.offset :
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as base-128 varints, in one binary element or one per segment of ``offsets``.

    The cost scales with the number of values rather than segments, so short segments are cheap.
    """
    byte_widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max()).bit_length(), 7):
        byte_widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while values.size:
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | has_continuation * np.uint8(128)
        remaining = np.flatnonzero(has_continuation)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return to_binary_array(data, byte_offsets[[0, -1] if offsets is None else offsets])


def decode_varints(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints``. Return the integers and each element's offsets into them."""
    data, element_offsets = from_binary_array(array)
    byte_offsets = np.append(0, np.flatnonzero(data < 128) + 1)
    first_bytes = data[byte_offsets[:-1]]
    values = (first_bytes & 127).astype(np.int64)
    remaining = np.flatnonzero(first_bytes > 127)
    byte_index = 1
    while remaining.size:
        next_bytes = data[byte_offsets[remaining] + byte_index]
        values[remaining] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        remaining = remaining[next_bytes > 127]
        byte_index = byte_index + 1
    return values, np.searchsorted(byte_offsets, element_offsets)
