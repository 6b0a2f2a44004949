"""Store one shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each level stores the last word of its n-grams, grouped by their context in the parent level. Word ids in each group are
offset by the last value of the previous group, which makes the level one monotone sequence; the group pointers are
already monotone. A lookup is a successor search for the word id plus its context's base offset. Probabilities and
back-off weights are quantized to one byte each.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tilth.llm.arrays import lengths_to_offsets
from tilth.llm.elias_fano import MonotoneSequence, encode_sequence

# Quantization codebook. Resolution is highest near 1 and the range extends to 1e-14; the last code marks a missing n-gram.
_DECADES, ABSENT = 14, 255
PROBABILITIES = np.append(10.0 ** (-_DECADES * np.linspace(0, 1, ABSENT) ** 2), 0.0)

_SECTIONS_PER_LEVEL = 4


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to its nearest one-byte code."""
    neg_log_probs = np.clip(-np.log10(probabilities), 0, _DECADES)
    return np.rint(np.sqrt(neg_log_probs / _DECADES) * (ABSENT - 1)).astype(np.uint8)


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting with a prior ``strength``, as in Teh (2006).

    A word's probability is its discounted probability (``share``) plus the context's ``backoff`` weight times the
    word's probability under the next lower-order context.
    """

    discount: float = 0.9
    strength: float = 10.0

    def __post_init__(self) -> None:
        if not (0 <= self.discount < 1 and self.strength > 0):
            raise ValueError("the discount must be in [0, 1) and the strength above 0")

    def share(self, count: np.ndarray, context_count: np.ndarray | int) -> np.ndarray:
        """Return the discounted probability of a word given its context."""
        return np.maximum(count - self.discount, 0) / (context_count + self.strength)

    def backoff(
        self, n_continuations: np.ndarray | int, context_count: np.ndarray | int
    ) -> np.ndarray:
        """Return the back-off weight: the probability mass left after discounting a context's distinct continuations."""
        return (self.strength + self.discount * n_continuations) / (
            context_count + self.strength
        )


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    corpus_counts: np.ndarray,
    smoothing: Smoothing,
) -> bytes:
    """Serialize sorted, distinct n-grams as a trie. ``ngrams`` holds 1-based word ids, with one row per word position.

    If the prefix ending at a given row also occurs in other shards, that row of ``corpus_counts`` holds the prefix's
    corpus-wide count. All other entries are zero.
    """
    sections = []
    is_node_start = np.arange(len(counts)) == 0
    context_starts = np.zeros(1, np.int64)
    context_counts = None
    for words, prefix_counts in zip(ngrams, corpus_counts):
        is_node_start[1:] |= words[1:] != words[:-1]
        starts = np.flatnonzero(is_node_start)
        pointers = np.append(np.searchsorted(starts, context_starts), len(starts))
        n_children = np.diff(pointers)
        word_ids = words[starts]
        bases = lengths_to_offsets(word_ids[pointers[1:] - 1])[:-1]
        sections += [
            encode_sequence(pointers),
            encode_sequence(np.append(0, np.repeat(bases, n_children) + word_ids)),
        ]
        node_counts = np.maximum(np.add.reduceat(counts, starts), prefix_counts[starts])
        if context_counts is None:
            sections += [b"", b""]
        else:
            backoffs = smoothing.backoff(n_children, context_counts)
            probs = smoothing.share(node_counts, np.repeat(context_counts, n_children))
            sections += [
                quantise(values).tobytes() + bytes(-len(values) % 8)
                for values in (backoffs, probs)
            ]
        context_starts = starts
        context_counts = node_counts
    return np.array([len(sections), *map(len, sections)], "<i8").tobytes() + b"".join(
        sections
    )


def _run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.flatnonzero(np.diff(values, prepend=-1, append=-2))
    return values[bounds[:-1]], np.diff(bounds)


class _TrieLevel:
    def __init__(
        self,
        pointers: np.ndarray,
        words: np.ndarray,
        backoffs: np.ndarray,
        shares: np.ndarray,
    ) -> None:
        self._pointers = MonotoneSequence(pointers)
        self._words = MonotoneSequence(words)
        self.backoffs, self.shares = backoffs, shares

    def find(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's node index under its context, and a match mask. Consecutive duplicates are looked up once."""
        run_contexts, run_lengths = _run_lengths(contexts)
        start = self._pointers[run_contexts]
        end = self._pointers[run_contexts + 1].repeat(run_lengths)
        search_keys, run_lengths = _run_lengths(
            self._words[start].repeat(run_lengths) + words
        )
        position, is_match = (
            result.repeat(run_lengths) for result in self._words.successor(search_keys)
        )
        return position - 1, is_match & (words > 0) & (position <= end)


class Trie:
    """A view over one serialized trie shard."""

    def __init__(self, content: np.ndarray) -> None:
        n_sections = int(content[:8].view("<i8")[0])
        offsets = 8 * (n_sections + 1) + lengths_to_offsets(
            content[8 : 8 * (n_sections + 1)].view("<i8")
        )
        sections = [content[start:end] for start, end in pairwise(offsets)]
        self._levels = [
            _TrieLevel(*sections[i : i + _SECTIONS_PER_LEVEL])
            for i in range(0, n_sections, _SECTIONS_PER_LEVEL)
        ]

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return two rows of codes per order from 2: the context's back-off and the last word's discounted probability.

        An unseen context has a back-off weight of 1, and an unseen n-gram has a discounted probability of 0.
        """
        codes = unseen_codes(*ngrams.shape)
        active = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for depth, (level, words) in enumerate(zip(self._levels, ngrams)):
            children, found = level.find(nodes, words[active])
            if depth:
                codes[depth - 1, 0, active] = level.backoffs[nodes]
                codes[depth - 1, 1, active[found]] = level.shares[children[found]]
            active, nodes = active[found], children[found]
        return codes


def unseen_codes(order: int, n_ngrams: int) -> np.ndarray:
    """Return the codes that ``Trie.look_up`` produces for n-grams whose first word is not in the trie."""
    codes = np.zeros((order - 1, 2, n_ngrams), np.uint8)
    codes[:, 1] = ABSENT
    return codes
