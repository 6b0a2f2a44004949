"""Find benchmark passages in training documents with a positional inverted index, using only DataFrame operations.

The index stores the document and position of every token. Each window of a benchmark item is looked up by its two
rarest terms: their posting lists are shifted by the terms' distance in the window and intersected. The few remaining
candidates are verified against the document's words, so term and document hash collisions can't cause false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.columns import first_match
from tilth.functions.numeric import zero_if_null
from tilth.llm.corpus import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    empty_if_null,
    select_once,
    without,
)
from tilth.operators.joins import broadcast_if_small, join_null_safe
from tilth.sources.scratch import materialize, workspace

WINDOW_WORDS = 10

# Matches ASCII letters and digits, and all non-ASCII characters.
_TOKEN_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"

# Join postings by position bucket, so a word repeated throughout a long document is only compared with nearby postings.
_POSITION_BUCKET_SIZE = 32

# Verify candidates against passages of this many words, so no candidate row carries a whole document.
_PASSAGE_WORDS = 128


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _lowercase_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _tokenize() -> Column:
    return _words(_lowercase_ascii(empty_if_null()))


def _with_doc_key(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(*build_identity_columns(), "text").withColumn(
        "doc", F.xxhash64(*IDENTITY_COLUMNS)
    )


def build_index(documents_df: DataFrame, path: str) -> DataFrame:
    """Write the postings (``term``, ``doc``, ``position``) of all tokens to ``path``, for reuse with any benchmark.

    The index is partitioned by document and sorted by term within each file. Building it therefore needs no shuffle,
    and the posting list of a very frequent word is spread across all files. ``path`` must not already exist.
    """
    words_df = select_once(
        _with_doc_key(documents_df), "doc", _words(empty_if_null()).alias("words")
    )
    tokens_df = words_df.select("doc", F.posexplode("words").alias("position", "word"))
    postings_df = tokens_df.select(
        F.xxhash64(_lowercase_ascii(F.col("word"))).alias("term"), "doc", "position"
    )
    postings_df.sortWithinPartitions("term").write.parquet(path, compression="zstd")
    return documents_df.sparkSession.read.schema(postings_df.schema).parquet(path)


def _extract_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    items_df = select_once(benchmark_df, "item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items_df.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def _find_rarest_term_pairs(index_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Find each phrase's rarest term (``anchor``, at ``offset``) and second rarest (``partner``, ``distance`` away).

    Phrases containing a term that is not in the index are dropped. In a one-term phrase, the anchor is its own partner.
    """
    exploded_df = (
        windows_df.select("phrase")
        .distinct()
        .select("phrase", F.posexplode(F.split("phrase", " ")))
    )
    terms_df = exploded_df.select(
        "phrase", F.col("pos").alias("offset"), F.xxhash64("col").alias("term")
    )
    query_terms_df = broadcast_if_small(terms_df.select("term").distinct())
    frequencies_df = (
        index_df.groupBy("term").count().join(query_terms_df, "term", "left_semi")
    )
    terms_by_frequency = F.array_sort(
        F.collect_list(F.struct(zero_if_null("count").alias("count"), "term", "offset"))
    )
    ranked_df = (
        terms_df.join(frequencies_df, "term", "left")
        .groupBy("phrase")
        .agg(terms_by_frequency.alias("all"))
    )
    anchor = F.get("all", 0)
    partner = F.coalesce(F.get("all", 1), F.get("all", 0))
    return ranked_df.filter(anchor["count"] > 0).select(
        "phrase",
        anchor["term"].alias("anchor"),
        anchor["offset"].alias("offset"),
        partner["term"].alias("partner"),
        (partner["offset"] - anchor["offset"]).alias("distance"),
    )


def _intersect_postings(
    index_df: DataFrame, term_pairs_df: DataFrame, slop: int
) -> DataFrame:
    """Return the anchor postings whose partner occurs at the expected distance, or up to ``slop`` positions further."""
    # Overlapping windows usually share their rarest terms, so deduplicate to look up each pair once.
    probes_df = broadcast_if_small(
        term_pairs_df.select("anchor", "partner", "distance").distinct()
    )
    expected_position = F.col("position") + F.col("distance")
    signed_slop = F.sign("distance").cast("int") * slop
    low = F.least(expected_position, expected_position + signed_slop)
    high = F.greatest(expected_position, expected_position + signed_slop)
    anchors_df = index_df.withColumnRenamed("term", "anchor").join(probes_df, "anchor")
    anchors_df = anchors_df.withColumn(
        "stretch",
        F.explode(
            F.sequence(
                F.floor(low / _POSITION_BUCKET_SIZE),
                F.floor(high / _POSITION_BUCKET_SIZE),
            )
        ),
    )

    partner_terms_df = broadcast_if_small(
        term_pairs_df.select(F.col("partner").alias("term")).distinct()
    )
    partners_df = index_df.join(partner_terms_df, "term", "left_semi").toDF(
        "term", "its_doc", "its_position"
    )
    same_bucket = (F.col("doc") == F.col("its_doc")) & (
        F.col("stretch") == F.floor(F.col("its_position") / _POSITION_BUCKET_SIZE)
    )
    partner_in_range = (F.col("partner") == F.col("term")) & F.col(
        "its_position"
    ).between(low, high)
    return (
        anchors_df.join(partners_df, same_bucket & partner_in_range, "left_semi")
        .drop("stretch")
        .distinct()
    )


def _extract_candidate_passages(
    documents_df: DataFrame, candidates_df: DataFrame, margin: int
) -> DataFrame:
    """Return the passages containing candidates, padded by ``margin``, as ``words`` arrays starting at ``origin``."""
    passage_keys_df = broadcast_if_small(
        candidates_df.select("doc", "passage").distinct()
    )
    candidate_docs_df = _with_doc_key(documents_df).join(
        passage_keys_df, "doc", "left_semi"
    )

    def build_passage(passage_id: Column) -> Column:
        origin = F.greatest(passage_id * _PASSAGE_WORDS - margin, F.lit(0))
        passage_words = F.slice("all_words", origin + 1, _PASSAGE_WORDS + 2 * margin)
        return F.struct(
            passage_id.alias("passage"),
            origin.alias("origin"),
            passage_words.alias("words"),
        )

    passage_ids = F.sequence(
        F.lit(0), (F.size("all_words") / _PASSAGE_WORDS).cast("int")
    )
    tokenized_df = select_once(
        candidate_docs_df, "doc", *IDENTITY_COLUMNS, _tokenize().alias("all_words")
    )
    passages_df = tokenized_df.select(
        "doc", *IDENTITY_COLUMNS, F.inline(F.transform(passage_ids, build_passage))
    )
    return passages_df.join(passage_keys_df, ["doc", "passage"], "left_semi")


def _find_match_end(
    start: Column, query_words: Column, direction: int, slop: int
) -> Column:
    """Greedily match ``query_words`` in the passage and return the final position, or null if a word is missing."""

    def match_next_word(position: Column, word: Column) -> Column:
        next_positions = [
            position + direction * stride for stride in range(1, slop + 2)
        ]
        return first_match(
            [
                (F.get("words", candidate) == word, candidate)
                for candidate in next_positions
            ]
        )

    return F.aggregate(query_words, start, match_next_word)


def search_index(
    index_df: DataFrame,
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find all occurrences of benchmark windows in the indexed documents. See ``find_matches`` for the output."""
    windows_df = materialize(_extract_benchmark_windows(benchmark_df, window_words))
    term_pairs_df = materialize(_find_rarest_term_pairs(index_df, windows_df))
    postings_df = materialize(_intersect_postings(index_df, term_pairs_df, slop))
    anchors_df = postings_df.withColumn(
        "passage", (F.col("position") / _PASSAGE_WORDS).cast("int")
    )
    with_passages_df = anchors_df.join(
        _extract_candidate_passages(documents_df, anchors_df, window_words + slop),
        ["doc", "passage"],
    )
    candidates_df = with_passages_df.join(
        broadcast_if_small(term_pairs_df), ["anchor", "partner", "distance"]
    )

    terms = F.split("phrase", " ")
    anchor_index = F.col("position") - F.col("origin")
    before = F.reverse(F.slice(terms, 1, F.col("offset")))
    after = F.slice(terms, F.col("offset") + 2, window_words)
    spans_df = select_once(
        candidates_df.filter(F.get("words", anchor_index) == F.get(terms, "offset")),
        *IDENTITY_COLUMNS,
        "phrase",
        (F.col("origin") + _find_match_end(anchor_index, before, -1, slop)).alias(
            "first_word"
        ),
        (F.col("origin") + _find_match_end(anchor_index, after, 1, slop)).alias(
            "last_word"
        ),
    )
    matches_df = spans_df.withColumn(
        "gaps", F.col("last_word") - F.col("first_word") + 1 - F.size(terms)
    )
    return (
        matches_df.filter(F.col("gaps") <= slop)
        .distinct()
        .join(broadcast_if_small(windows_df), "phrase")
    )


def find_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Index the documents and return exact and proximity matches for a benchmark of ``item_id`` and ``text``.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. It matches where its words occur in order with at
    most ``slop`` other words between them, counted in ``gaps`` (0 for an exact match). Each row has the document's
    identity columns, ``item_id``, ``phrase``, and the zero-based ``first_word`` and ``last_word`` of the match.

    Null and empty texts match nothing, and long texts are searched in full. Null IDs are preserved. Duplicate rows in
    either input do not produce duplicate matches, other columns are ignored, and the result is empty if either input
    is empty.
    """
    with workspace(documents_df.sparkSession) as temp_dir:
        index_df = build_index(documents_df, f"{temp_dir}/index")
        return materialize(
            search_index(index_df, documents_df, benchmark_df, window_words, slop)
        )


def build_contamination_report(
    documents_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Report word counts per input row: total (``n_words``), in exact matches (``n_hit``), in any match (``n_near``).

    ``items`` holds the sorted IDs, as strings, of the benchmark items with an exact match. Null IDs are omitted.
    """
    is_exact = F.col("gaps") == 0
    span = F.struct("first_word", "last_word")

    def count_covered_words(spans: Column) -> Column:
        positions = F.transform(
            spans, lambda bounds: F.sequence(bounds["first_word"], bounds["last_word"])
        )
        return F.size(F.array_distinct(F.flatten(positions))).cast("long")

    match_stats_df = matches_df.groupBy(*IDENTITY_COLUMNS).agg(
        count_covered_words(F.collect_set(F.when(is_exact, span))).alias("n_hit"),
        count_covered_words(F.collect_set(span)).alias("n_near"),
        F.array_sort(
            F.collect_set(F.when(is_exact, F.col("item_id").cast("string")))
        ).alias("items"),
    )
    word_counts_df = documents_df.select(
        *build_identity_columns(),
        F.size(_words(empty_if_null())).cast("long").alias("n_words"),
    )
    return join_null_safe(
        word_counts_df, match_stats_df, IDENTITY_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_words",
        zero_if_null("n_hit").alias("n_hit"),
        zero_if_null("n_near").alias("n_near"),
        F.coalesce("items", F.array()).alias("items"),
    )


def remove_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents matched by ``find_matches``, keeping all columns. Duplicate rows are kept or dropped together."""
    return without(
        documents_df, find_matches(documents_df, benchmark_df, window_words, slop)
    )
