"""Text quality filters based on word counts, repetition and compression ratio.

The compression ratio of prose depends mostly on its length. Templates, lists and repeated text compress much better,
and encoded or random data much worse. Both the full text and each fixed-size chunk are checked against the accepted
ratio range (band) for their length, since repetitive and incompressible sections would cancel out in the overall ratio.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tilth.llm.corpus import empty_if_null

# (length in bytes, min compressed bytes per character, max compressed bytes per byte) for prose at Zstandard level 3.
# The lower bound is per character so that it also works for multi-byte scripts.
PROSE_BANDS = (
    (64, 0.55, 1.10),
    (128, 0.50, 1.10),
    (256, 0.47, 0.95),
    (512, 0.44, 0.85),
    (1024, 0.42, 0.76),
    (4096, 0.38, 0.68),
    (16384, 0.33, 0.62),
    (65536, 0.28, 0.58),
    (1048576, 0.20, 0.56),
)

# A fitted band extends past the observed ratios by a relative margin of max(_LONE_MARGIN / sample count, _LEAST_MARGIN).
_LONE_MARGIN, _LEAST_MARGIN = 0.2, 0.01

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_FRAME_BYTES = 9

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ASSESSMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "ratio": pa.float64(),
        "outlying_share": pa.float64(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy to pass the quality filter.

    A text needs at least ``min_words`` words, of which at most ``max_repeated_pct`` percent may be in repeated n-grams
    of ``repeat_window`` words. Its compression ratio must be within the band for its length, interpolated from
    ``bands`` on a log scale. At most ``max_outlying_share`` of its bytes may be in outlier chunks: chunks of
    ``chunk_bytes`` that fall outside their own band, which comes from ``chunk_bands`` if set.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeated_pct: int = 20
    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_outlying_share: float = 0.3
    level: int = 3
    chunk_bands: Sequence[tuple[int, float, float]] = ()


DEFAULT_RULES = QualityRules()


def _count(text: bytes, byte_set: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def _count_utf8_chars(text: bytes) -> int:
    return len(text.translate(None, _CONTINUATION_BYTES))


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(ngram_size))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = np.flatnonzero([counts[ngram] > 1 for ngram in ngrams])
    return ngram_size + int(np.minimum(np.diff(starts), ngram_size).sum())


def _band_limits(bands: np.ndarray, size: np.ndarray | float) -> list[np.ndarray]:
    """Interpolate the lower and upper compression ratio bounds for each size in bytes."""
    return [
        np.interp(np.log(size), np.log(bands[:, 0]), limit) for limit in bands.T[1:]
    ]


class _QualityAssessor:
    def __init__(self, rules: QualityRules) -> None:
        self._rules = rules
        self._compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        self._bands = np.array(rules.bands)
        self._chunk_bands = np.array(rules.chunk_bands or rules.bands)

    def _against_bands(self, text: bytes) -> tuple[str | None, float, float]:
        """Return a non-empty text's rejection reason (if any), compression ratio and fraction of bytes in outlier chunks."""
        chunk_size = self._rules.chunk_bytes
        segments = [
            text,
            *(
                text[start : start + chunk_size]
                for start in range(0, len(text), chunk_size)
            ),
        ]
        metrics = [
            (
                len(segment),
                _count_utf8_chars(segment),
                len(self._compressor.compress(segment)),
            )
            for segment in segments
        ]
        size, n_chars, compressed_size = (np.array(metrics) - [0, 0, _FRAME_BYTES]).T
        lower, upper = np.hstack(
            [
                _band_limits(self._bands, size[:1]),
                _band_limits(self._chunk_bands, size[1:]),
            ]
        )
        below = compressed_size < n_chars * lower
        above = compressed_size > size * upper
        outlier_share = size[1:][(below | above)[1:]].sum() / len(text)
        too_many_outliers = outlier_share > self._rules.max_outlying_share
        checks = {
            "repetitive": below[0],
            "incompressible": above[0],
            "outlying_chunks": too_many_outliers,
        }
        return (
            next((name for name, failed in checks.items() if failed), None),
            compressed_size[0] / len(text),
            outlier_share,
        )

    def __call__(self, text: bytes) -> dict[str, Any]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_repeated = _count_repeated_words(words, self._rules.repeat_window)
        too_short = len(words) < self._rules.min_words
        too_repetitive = 100 * n_repeated > self._rules.max_repeated_pct * len(words)
        band_reason, ratio, outlier_share = (
            self._against_bands(text) if text else (None, None, None)
        )
        reason = (
            "too_few_words"
            if too_short
            else "repeated_words" if too_repetitive else band_reason
        )
        return {
            "n_words": len(words),
            "word_chars": _count_utf8_chars(text) - _count(text, _WHITE_SPACE),
            "n_symbols": _count(text, _SYMBOLS),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeated,
            "base_failed": too_short or too_repetitive,
            "kept": reason is None,
            "reason": reason,
            "ratio": ratio,
            "outlying_share": outlier_share,
        }


def _assessment_column(rules: QualityRules) -> Column:
    @F.arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def assess(texts: pa.Array) -> pa.Array:
        assessor = _QualityAssessor(rules)
        return pa.array([assessor(text.as_py()) for text in texts], _ASSESSMENT_TYPE)

    return assess(empty_if_null().cast("binary"))


def assess_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``kept`` flag and rejection ``reason``, without a shuffle.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated n-grams. ``base_failed`` is true if the word count or repetition rule rejects the text.

    The result depends only on the text, which is never truncated. Null ids, ties and duplicate rows have no effect, and
    other columns are ignored. Null and empty texts fail the word count rule and have a null ratio. Empty input produces
    empty output.
    """
    return documents.select(
        "doc_id", _assessment_column(rules).alias("assessment")
    ).select("doc_id", "assessment.*")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return documents.where(_assessment_column(rules)["kept"])


def fit_bands(
    trusted_df: DataFrame, rules: QualityRules = DEFAULT_RULES, tail: float = 0.0
) -> QualityRules:
    """Return ``rules`` with tight lower bounds fitted to all trusted documents that pass the word-level rules.

    Each lower bound is set just below the minimum ratio in its length bucket, with a wider margin for sparse buckets.
    Upper bounds are only raised to admit trusted documents, since a few keys or numbers can push good prose far above
    its usual ratio. For noisy labels, ``tail`` is the fraction trimmed from each end. The original bands are retained
    outside the observed lengths, and for chunks, since a chunk of a good text can compress better than any complete
    document of the same size.
    """
    size = F.octet_length("text")
    assessment = _assessment_column(rules)
    ratio = F.when(~assessment["base_failed"], assessment["ratio"])
    metrics_df = trusted_df.select(
        F.round(2 * F.log2(size)) / 2,
        F.try_divide(ratio * size, F.length("text")),
        ratio,
    )
    # Rounding ratios to three decimals keeps cardinality low, so exact percentiles need only small histograms.
    percentiles = F.percentile(F.floor("floor", 3), tail), F.percentile(
        F.ceil("ceiling", 3), 1 - tail
    )
    buckets = (
        metrics_df.toDF("octave", "floor", "ceiling")
        .groupBy("octave")
        .agg(F.count("floor"), *percentiles)
        .collect()
    )
    fitted = []
    for log2_size, n_docs, min_ratio, max_ratio in sorted(
        row for row in buckets if row[1]
    ):
        margin = max(_LONE_MARGIN / n_docs, _LEAST_MARGIN)
        _, upper = _band_limits(np.array(rules.bands), 2**log2_size)
        fitted.append(
            (
                round(2**log2_size),
                min_ratio * (1 - margin),
                max(float(upper), max_ratio * (1 + margin)),
            )
        )
    retained = [
        band
        for band in rules.bands
        if not fitted or not fitted[0][0] <= band[0] <= fitted[-1][0]
    ]
    return replace(
        rules,
        bands=sorted([*fitted, *retained]),
        chunk_bands=rules.chunk_bands or rules.bands,
    )
