"""Skew handling for n-gram contexts that are too frequent to fit in one shard.

An n-gram is routed to a shard by its shortest prefix that isn't hot. The followers of a very frequent word or phrase
are therefore spread across all shards, and no single shard has that context's total count or number of followers. This
module stores the exact global values instead.
"""

from collections.abc import Sequence

import numpy as np

from tilth.llm.arrays import splitmix64
from tilth.llm.ngram_trie import Smoothing, quantise
from tilth.llm.vocabulary import WordCounts

# A word or phrase is hot if it would fill more than this fraction of a shard. A model therefore has at most 16 hot
# words, and 2 hot phrases of each length, per shard.
WORD_SHARE, PHRASE_SHARE = 1 / 16, 1 / 2

Pairs = Sequence[Sequence[int]]


def _pairs_to_columns(pairs: Pairs) -> np.ndarray:
    return np.array(pairs, np.int64).reshape(-1, 2).T


class HotContexts:
    """Lookup table of hot contexts, with IDs assigned from 1 in key order. All other contexts have ID 0.

    For a word, both the key and the context ID are its word ID. A phrase's key combines the ID of its parent context
    with its last word. ``phrases`` holds (key, count) pairs, and ``followers`` holds (context ID, count) pairs summed
    from ``followers_in``.
    """

    def __init__(
        self,
        words: WordCounts,
        tokens_per_shard: int,
        smoothing: Smoothing,
        phrases: Pairs = (),
        followers: Pairs = (),
    ) -> None:
        self.phrase_limit = tokens_per_shard * PHRASE_SHARE
        self._hot_words = words.words_above(tokens_per_shard * WORD_SHARE)
        self._phrase_words = words.words_above(self.phrase_limit)
        self._base = words.words_above(0) + 1
        word_ids, (phrase_keys, phrase_counts) = np.arange(
            self._hot_words + 1
        ), _pairs_to_columns(phrases)
        self._keys = np.append(word_ids, phrase_keys)
        self.counts = np.append(words[word_ids], phrase_counts)

        parent_ids = phrase_keys // self._base
        self._hot_followers = np.bincount(parent_ids, minlength=len(self._keys))
        follower_counts = self._hot_followers + np.bincount(
            *_pairs_to_columns(followers), minlength=len(self._keys)
        )
        self._backoffs = quantise(smoothing.backoff(follower_counts, self.counts))
        self._shares = np.pad(
            quantise(smoothing.share(phrase_counts, self.counts[parent_ids])),
            (len(word_ids), 0),
        )

    def numbers(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the context ID of each prefix of each n-gram. ``ngrams`` has one row per word position."""
        context_ids = np.zeros(ngrams.shape, np.int32)
        context_ids[0] = np.where(ngrams[0] <= self._hot_words, ngrams[0], 0)
        for depth in range(1, len(ngrams) - 1):
            active = np.flatnonzero((self._hot_followers > 0)[context_ids[depth - 1]])
            lookup_keys = self._key(
                context_ids[depth - 1, active], ngrams[depth, active]
            )
            positions = np.searchsorted(self._keys, lookup_keys, "right") - 1
            context_ids[depth, active] = np.where(
                self._keys[positions] == lookup_keys, positions, 0
            )
        return context_ids

    def _key(self, context_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        return context_ids.astype(np.int64) * self._base + words

    def route(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard key: the hash of its shortest prefix that isn't hot."""
        hashes = splitmix64(ngrams[0])
        for context_ids, words in zip(self.numbers(ngrams), ngrams[1:]):
            hot_indices = np.flatnonzero(context_ids)
            hashes[hot_indices] = splitmix64(
                hashes[hot_indices] ^ words[hot_indices].astype(np.uint64)
            )
        return hashes

    def candidates(
        self, ngrams: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and counts of ``length``-word prefixes whose context and last word both exceed the hot limit."""
        context_ids = self.numbers(ngrams)[length - 2]
        words = ngrams[length - 1]
        is_candidate = (self.counts[context_ids] > self.phrase_limit) & (
            words <= self._phrase_words
        )
        return np.unique(
            self._key(context_ids[is_candidate], words[is_candidate]),
            return_counts=True,
        )

    def followers_in(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hot context IDs and their shard-local follower counts, given a shard's sorted, distinct n-grams."""
        context_ids = self.numbers(ngrams)
        is_new_prefix = np.logical_or.accumulate(np.diff(ngrams, prepend=0) != 0)
        parent_ids = context_ids[:-1]
        child_ids = context_ids[1:]
        return np.unique(
            parent_ids[is_new_prefix[1:] & (parent_ids > 0) & (child_ids == 0)],
            return_counts=True,
        )

    def correct(self, ngrams: np.ndarray, codes: np.ndarray) -> None:
        """Overwrite the shard-local ``codes`` from ``Trie.look_up`` in place with global values for hot contexts."""
        for depth, context_ids in enumerate(self.numbers(ngrams)[:-1]):
            hot_indices = np.flatnonzero(context_ids)
            codes[depth, 0, hot_indices] = self._backoffs[context_ids[hot_indices]]
            if depth:
                codes[depth - 1, 1, hot_indices] = self._shares[
                    context_ids[hot_indices]
                ]
