"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, using weights learned from labelled pages. A linear scan then finds
the token span with the highest total. ``tilth.llm.markup`` defines the tokens and their features.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.corpus import empty_if_null
from tilth.llm.markup import Token, tokenize_page, tokens_to_text

Weights = Mapping[str, float]

MAX_LABELLED_PAGES = 2000

# Prior log odds that a token is content: inside the marked article, outside it, and on pages without article markup.
_PRIOR_BY_ZONE = {
    "paragraph word": (1.0, 0.02, 1.0),
    "loose word": (1.0, 0.02, 0.5),
    "link word": (1.0, 0.02, 0.5),
    "bare link word": (0.1, 0.02, 0.02),
    "inline tag": (-0.01, -0.5, -0.02),
    "link tag": (-0.01, -0.5, -0.05),
    "bare link tag": (-0.5, -3.0, -3.0),
    "prose tag": (-0.01, -2.0, -0.05),
    "list tag": (-0.01, -2.0, -0.3),
    "layout tag": (-0.05, -6.0, -6.0),
    "furniture tag": (-0.05, -6.0, -6.0),
}
PRIOR_WEIGHTS: Weights = {
    f"{zone} {kind}": weight
    for kind, weights in _PRIOR_BY_ZONE.items()
    for zone, weight in zip(("article", "beside", "unmarked"), weights)
}

_PRIOR_PSEUDOCOUNT = 50
_WORD_RANGE = (0.02, 1.0)
_TAG_RANGE = (-8.0, -0.005)


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range with the highest sum, the earliest on ties, or an empty range if no score is positive."""
    best_span = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span = range(start, index + 1)
            best_total = total
    return best_span


def extract_page_text(html: str, weights: Weights = PRIOR_WEIGHTS) -> str:
    """Return the text of the highest-scoring span, expanded to whole blocks to keep links at paragraph boundaries."""
    tokens = tokenize_page(html)
    if not (
        span := find_max_subarray(
            weights[token.feature] * token.units for token in tokens
        )
    ):
        return ""
    first_block = tokens[span[0]].block
    last_block = tokens[span[-1]].block
    return tokens_to_text(
        token for token in tokens if first_block <= token.block <= last_block
    )


def label_marked_pages(
    pages_df: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> DataFrame:
    """Derive ``text`` labels for ``fit_weights`` from pages' own article markup, for use without manual labels.

    Samples the ``max_pages`` page IDs with the smallest hashes, so the sample is deterministic.
    """

    @F.arrow_udf("string")
    def extract_article_text(html_batch: pa.Array) -> pa.Array:
        articles = (
            (token for token in tokenize_page(html.as_py()) if token.zone == "article")
            for html in html_batch
        )
        return pa.array(
            [tokens_to_text(article) or None for article in articles], pa.string()
        )

    id_hash = F.xxhash64("page_id")
    max_hash = (
        pages_df.select(id_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    return pages_df.filter(id_hash <= F.lit(max_hash)).select(
        "html", extract_article_text(empty_if_null("html")).alias("text")
    )


def _align_label_span(tokens: list[Token], label: str) -> range:
    """Return the token span that best matches the label, scoring each token by its first word and its word bigrams."""
    label_words = label.split()
    label_ngrams = {*label_words, *pairwise(label_words)}

    def score_token(token: Token) -> float:
        words = token.text.split()
        return (
            sum(
                1 if ngram in label_ngrams else -1
                for ngram in (*words[:1], *pairwise(words))
            )
            if words
            else _TAG_RANGE[1]
        )

    return find_max_subarray(map(score_token, tokens))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for html, label in zip(batch["html"], batch["text"]):
            if html.is_valid and label.is_valid:
                tokens = tokenize_page(html.as_py())
                content_span = _align_label_span(tokens, label.as_py())
                for index, token in enumerate(tokens):
                    for feature in {token.feature, f"unmarked {token.kind}"}:
                        total_counts[feature] += token.units
                        content_counts[feature] += token.units * (index in content_span)
    if total_counts:
        yield pa.record_batch(
            {
                "feature": [*total_counts],
                "inside": [*content_counts.values()],
                "overall": [*total_counts.values()],
            }
        )


def fit_weights(labelled_df: DataFrame) -> Weights:
    """Fit feature weights from pages with ``html`` and their main ``text``.

    A weight is the log odds that a token with that feature is content, smoothed towards ``PRIOR_WEIGHTS`` and clipped
    to stay positive for words and negative for tags. Pages with article markup are also counted as unmarked, so the
    same labels train the weights for pages without it. Rows with a null are skipped. Only one row per feature is
    collected to the driver.
    """
    counts_df = labelled_df.select("html", "text").mapInArrow(
        _count_features, "feature string, inside long, overall long"
    )
    weights = dict(PRIOR_WEIGHTS)
    for feature, content_count, total_count in (
        counts_df.groupBy("feature").sum("inside", "overall").collect()
    ):
        prior_count = _PRIOR_PSEUDOCOUNT / (1 + math.exp(-weights[feature]))
        min_weight, max_weight = _WORD_RANGE if feature.endswith("word") else _TAG_RANGE
        log_odds = math.log(
            (content_count + prior_count)
            / (total_count - content_count + _PRIOR_PSEUDOCOUNT - prior_count)
        )
        weights[feature] = min(max(log_odds, min_weight), max_weight)
    return weights


def extract_main_text(
    pages_df: DataFrame, weights: Weights = PRIOR_WEIGHTS
) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``, without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in page order. Null,
    empty and wordless pages yield an empty string; long and malformed pages are parsed in full. If two spans tie, the
    first is used. All rows, including duplicates, and all other columns are preserved; an existing ``text`` column is
    overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), weights) for html in html_batch),
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text(empty_if_null("html"))).drop("html")
