"""Elias-Fano encoding of monotone integer sequences (Elias, 1974; Vigna, 2013), searchable without decoding.

Each value's low bits are stored verbatim. Its high bits are unary-coded: every possible high part is written as a zero,
followed by a one for each value with that high part. All queries are vectorized: they take and return arrays.
"""

import numpy as np

from tilth.llm.arrays import lengths_to_offsets

# Lookup table from each byte value to the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    np.unpackbits(~np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    1,
    kind="stable",
)


def encode_sequence(values: np.ndarray) -> bytes:
    """Encode a non-empty array of non-negative, non-decreasing values. The output is padded to a multiple of 8 bytes."""
    low_width = min(56, max(0, (int(values[-1]) // len(values)).bit_length() - 1))
    one_positions = (values >> low_width) + np.arange(1, len(values) + 1)
    high_bits = np.zeros(((one_positions[-1] + 1) // 64 + 1) * 64, np.uint8)
    high_bits[one_positions] = 1
    low_bits = np.unpackbits(
        values.astype("<i8")[:, None].view(np.uint8),
        1,
        count=low_width,
        bitorder="little",
    )
    low_bytes = np.packbits(low_bits, bitorder="little").tobytes()
    header = np.array([low_width, len(high_bits) // 64, values[-1]], "<i8")
    return (
        header.tobytes()
        + np.packbits(high_bits, bitorder="little").tobytes()
        + low_bytes
        + bytes(8 + -len(low_bytes) % 8)
    )


class MonotoneSequence:
    """Zero-copy view of an encoded sequence in any buffer, including a memory map. Only bit counts are allocated."""

    def __init__(self, encoded: np.ndarray) -> None:
        self._width, num_words, self._last = encoded[:24].view("<i8").tolist()
        self._highs = encoded[24 : 24 + 8 * num_words].view("<u8")
        low_bytes = encoded[24 + 8 * num_words :]
        # View overlapping 64-bit words, one per byte offset, so any value's low bits can be fetched in a single read.
        self._lows = np.ndarray(len(low_bytes) - 7, "<i8", low_bytes, strides=(1,))
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(num_words + 1) - self._ones_before

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` in the high bits, for each zero-based rank n."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._highs[word_index] if bit else ~self._highs[word_index]
        remaining = (ranks - prefix_counts[word_index]).astype(np.uint8)
        position = 64 * word_index
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(word & (2**half_width - 1))
            in_upper_half = remaining >= lower_count
            shift = in_upper_half * np.uint8(half_width)
            word = word >> shift
            position = position + shift
            remaining = remaining - lower_count * in_upper_half
        return position + _SET_BIT_POSITIONS[word.astype(np.uint8), remaining]

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._width
        return self._lows[bit_offset >> 3] >> (bit_offset & 7) & (2**self._width - 1)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, 1) - indices - 1) << self._width | self._low(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry greater than or equal to each value, and whether it is an exact match.

        The high part locates the bucket of entries that share it, so only that bucket's low bits are binary-searched.
        """
        high = np.minimum(values, self._last) >> self._width
        low = values - (high << self._width)
        start = self._select(high, 0) - high
        bucket_end = self._select(high + 1, 0) - high - 1
        stop = bucket_end.copy()
        active = np.flatnonzero(start < bucket_end)
        while active.size:
            left, right = start[active], stop[active]
            middle = (left + right) >> 1
            is_smaller = self._low(middle) < low[active]
            start[active] = left = np.where(is_smaller, middle + 1, left)
            stop[active] = right = np.where(is_smaller, right, middle)
            active = active[left < right]
        return start, (start < bucket_end) & (self._low(start) == low)
