"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

Token ids are coded one block at a time, and token ``i`` is assigned to lane ``i mod lanes``. Each lane has a 63-bit
state, and all lanes share one stream of 32-bit words and advance in lockstep, so each step is a few vectorized
operations. Periodic checkpoints store the states, the stream offset and a checksum of the following segment's ids, so
each segment can be decoded and verified independently.
"""

import zlib
from typing import NamedTuple

import numpy as np

from tilth.llm.arrays import lengths_to_offsets

PRECISION = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512

_MIN_STATE = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to its original token ids."""


class Checkpoint(NamedTuple):
    """Decoder state at the start of a segment, with the segment's token count and the CRC-32 of its ids."""

    states: bytes
    word: int
    n_tokens: int
    crc32: int


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies that sum to ``2**PRECISION``. Nonzero counts are never rounded to zero."""
    free_slots = 2**PRECISION - np.count_nonzero(counts)
    if free_slots < 0:
        raise ValueError(f"more than {2**PRECISION} distinct token ids")
    frequencies = (counts > 0) + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies
        self._starts = lengths_to_offsets(frequencies)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a non-empty block of token ids, and return the word stream and its checkpoints."""
        lanes = min(MAX_LANES, -(-len(ids) // SEGMENT_STEPS))
        id_matrix = np.pad(ids, (0, -len(ids) % lanes), "edge").reshape(-1, lanes)
        states = np.full(lanes, _MIN_STATE)
        emitted = []
        saved_states = {}
        # rANS is last-in, first-out, so encode in reverse to let the decoder run forwards.
        for step in reversed(range(len(id_matrix))):
            frequency = self._frequencies.take(id_matrix[step])
            renorm_lanes = np.flatnonzero(states >> (63 - PRECISION) >= frequency)
            emitted.append(states[renorm_lanes].astype("<u4"))
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequency)
            states = (
                (quotient << PRECISION) + remainder + self._starts.take(id_matrix[step])
            )
            if step % SEGMENT_STEPS == 0:
                saved_states[step] = states.astype("<i8").tobytes()

        emitted.reverse()
        word_offsets = lengths_to_offsets([len(words) for words in emitted])
        checkpoints = []
        for step in sorted(saved_states):
            segment = ids[step * lanes : (step + SEGMENT_STEPS) * lanes].astype("<u4")
            checkpoints.append(
                Checkpoint(
                    saved_states[step],
                    int(word_offsets[step]),
                    len(segment),
                    zlib.crc32(segment),
                )
            )
        return np.concatenate(emitted).tobytes(), checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the segment at ``checkpoint``. Raises ``CorruptBlockError`` on truncation or a checksum mismatch."""
        words = np.frombuffer(stream, "<u4")
        states = np.frombuffer(checkpoint.states, "<i8")
        offset = checkpoint.word
        id_matrix = np.empty(
            (-(-checkpoint.n_tokens // len(states)), len(states)), "<u4"
        )
        for step in range(len(id_matrix)):
            slot = states & (2**PRECISION - 1)
            id_matrix[step] = symbols = self._id_of_slot.take(slot).astype(np.int64)
            states = (
                self._frequencies.take(symbols) * (states >> PRECISION)
                + slot
                - self._starts.take(symbols)
            )
            renorm_lanes = np.flatnonzero(states < _MIN_STATE)
            if offset + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the block ends early")
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        ids = id_matrix.ravel()[: checkpoint.n_tokens]
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("the decoded ids don't match their checksum")
        return ids
