"""Detect the licenses of files in directory trees, using only DataFrame operations.

Headers, notices and license files are compared with templates by the cosine similarity of sparse TF-IDF vectors,
computed with a join on terms. A file that declares no license inherits one from the nearest ancestor directory with a
license file, resolved with a join on paths. Identical notices are deduplicated and files are aggregated by directory
beforehand, so neither can cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.columns import first_match
from tilth.llm.corpus import empty_if_null, select_once
from tilth.llm.license_templates import PROPRIETARY, load_default_templates
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.sources.scratch import materialize

MIN_COSINE_SIMILARITY = 0.6
UNKNOWN_LICENSE = "NOASSERTION"

# Every default template contains one of these keywords, so text without any can be skipped.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]|rights reserved|permission|redistribut|released under|public domain|\bcc0\b"

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
_COMMENT_PATTERN = (
    r"(?ms)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#/*;%-]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?])[ \t]+"
_SPDX_TAG = "SPDX-License-Identifier:"
_WORD = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"


def _split_spdx_tags(text: Column) -> Column:
    """Split the text's SPDX expressions, such as ``MIT OR Apache-2.0``, into one tag per operand."""
    expressions = F.regexp_extract_all(text, F.lit(f"{_SPDX_TAG}(.*)"), 1)
    operands = F.flatten(
        F.transform(
            expressions, lambda expression: F.split(expression, " (?:AND|OR|WITH)(?= )")
        )
    )
    return F.transform(operands, lambda operand: F.concat(F.lit(_SPDX_TAG), operand))


def _candidate_passages(is_license_file: Column, keyword_pattern: str) -> Column:
    """Extract the sentences, paragraphs, comment blocks and SPDX tags that contain a keyword, anywhere in the text.

    The full text of a license file is also a candidate.
    """
    text = empty_if_null()
    passages = F.concat(
        F.split(text, _SENTENCE_BREAK),
        F.when(
            text.rlike(_PARAGRAPH_BREAK_PATTERN),
            F.split(text, _PARAGRAPH_BREAK_PATTERN),
        ).otherwise(F.array()),
        F.regexp_extract_all(text, F.lit(_COMMENT_PATTERN), 0),
        _split_spdx_tags(text),
        F.array(F.when(is_license_file, text)),
    )
    return F.when(
        text.rlike(keyword_pattern),
        F.array_distinct(
            F.filter(passages, lambda passage: passage.rlike(keyword_pattern))
        ),
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of every unigram and bigram in each ``text``."""
    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    tokenized_df = select_once(
        texts,
        *keys,
        F.regexp_extract_all(normalized_text, F.lit(_WORD), 0).alias("words"),
    )
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    terms_df = tokenized_df.select(
        *keys, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    )
    return terms_df.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _best_license_matches(
    notices_df: DataFrame, templates: DataFrame, min_cosine: float, keyword_pattern: str
) -> DataFrame:
    """Return the best-matching ``license``, its ``cosine`` and ``all_licenses`` for each distinct ``notice``."""
    templates = materialize(templates.select("license", "text").dropna().distinct())
    template_terms_df = _term_frequencies(
        templates.withColumn("template", F.xxhash64("license", "text")),
        "license",
        "template",
    )
    max_idf = 1 + F.log(F.lit(1 + templates.select("license").distinct().count()))
    idf_df = template_terms_df.groupBy("term").agg(
        (max_idf - F.log(1 + F.count_distinct("license"))).alias("idf")
    )
    idf_df = broadcast_if_small(idf_df)
    weight = (F.col("tf") * F.coalesce("idf", max_idf)).alias("weight")
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")

    template_terms_df = template_terms_df.join(idf_df, "term").select(
        "license", "template", "term", weight
    )
    template_terms_df = template_terms_df.join(
        template_terms_df.groupBy("template").agg(l2_norm), "template"
    )
    unit_vectors_df = broadcast_if_small(
        template_terms_df.select(
            "license", "template", "term", F.expr("weight / length AS unit")
        )
    )

    keys = ["notice", "passage"]
    passages_df = notices_df.select(
        "notice", F.explode("passages").alias("text")
    ).withColumn("passage", F.md5("text"))
    passage_terms_df = materialize(
        _term_frequencies(passages_df, *keys)
        .join(idf_df, "term", "left")
        .select(*keys, "term", weight)
    )
    # Round so that floating-point summation order can't break a tie between two equally good templates.
    aggregations = F.expr("sum(weight * unit) AS dot"), F.expr(
        "round(sum(weight), 9) AS covered"
    )
    cosine = F.round(F.col("dot") / F.col("length"), 9)
    dot_products_df = (
        passage_terms_df.join(unit_vectors_df, "term")
        .groupBy(*keys, "license", "template")
        .agg(*aggregations)
    )
    scored_df = materialize(
        dot_products_df.join(
            passage_terms_df.groupBy(*keys).agg(l2_norm), keys
        ).withColumn("cosine", cosine)
    )
    matched_df = (
        scored_df.filter(F.col("cosine") >= min_cosine)
        .groupBy(*keys)
        .agg(_best_finding("template", "covered"))
    )
    matched_df = matched_df.select(
        *keys, "best.license", "best.cosine", "best.template", "best.covered"
    )
    standalone_df = matched_df.join(
        _notice_fragments(
            matched_df.join(passages_df, keys), scored_df, keyword_pattern
        ),
        keys,
        "left_anti",
    )
    non_proprietary_license = F.when(F.col("license") != PROPRIETARY, F.col("license"))
    best_df = standalone_df.groupBy("notice").agg(
        _best_finding(), F.collect_set(non_proprietary_license).alias("further")
    )
    return best_df.select(
        "notice",
        "best.license",
        "best.cosine",
        _join_license_names(F.concat("further", F.array("best.license"))),
    )


def _notice_fragments(
    matched_df: DataFrame, scored_df: DataFrame, keyword_pattern: str
) -> DataFrame:
    """Return the matched passages that are fragments of a longer notice and may match other licenses in isolation.

    A passage is a fragment if it is contained in a higher-scoring passage, and that passage's template covers at least
    as much of its term weight as its own best template does. A short notice that merely shares a comment or a file
    with a long one doesn't meet the second condition.
    """
    child_hash = F.explode(
        F.transform(
            _candidate_passages(F.lit(False), keyword_pattern),
            lambda passage: F.md5(passage),
        )
    )
    parents_df = matched_df.select(
        "notice",
        "template",
        F.col("cosine").alias("whole_cosine"),
        child_hash.alias("passage"),
    )
    children_df = matched_df.selectExpr(
        "notice", "passage", "cosine AS own_cosine", "covered AS own_covered"
    )
    contained_df = parents_df.join(children_df, ["notice", "passage"]).filter(
        "whole_cosine > own_cosine"
    )
    fragments_df = contained_df.join(
        scored_df, ["notice", "passage", "template"]
    ).filter("covered >= own_covered")
    return fragments_df.select("notice", "passage")


def _join_license_names(licenses: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(licenses)), ",").alias(
        "all_licenses"
    )


def _best_finding(*extra_columns: str) -> Column:
    """Aggregate a group to its match with the highest cosine similarity.

    Any recognized license takes precedence over "All rights reserved", because many headers contain both.
    """
    rank = first_match(
        [
            (F.col("license") == UNKNOWN_LICENSE, 2),
            (F.col("license") == PROPRIETARY, 1),
        ],
        0,
    )
    return F.min(
        F.struct(rank, -F.col("cosine"), "license", "cosine", *extra_columns)
    ).alias("best")


def _inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each ``folder``'s license from the nearest license files in it or its ancestors, if there are any."""
    license_files_df = files.filter("is_license_file").withColumn(
        "named", F.explode(F.split("all_licenses", ","))
    )
    declared_df = license_files_df.groupBy("folder").agg(
        _best_finding("path"), _join_license_names(F.collect_set("named"))
    )
    declared_df = declared_df.selectExpr(
        "folder AS ancestor", "best.license", "best.cosine", "best.path", "all_licenses"
    )
    folders_df = select_once(
        files.select("folder").dropna().distinct(),
        "folder",
        F.split("folder", "/").alias("steps"),
    )
    ancestor_paths = F.transform(
        "steps", lambda _, depth: F.array_join(F.slice("steps", 1, depth + 1), "/")
    )
    ancestors_df = folders_df.select(
        "folder", F.posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    licensed_ancestors_df = lookup_join(ancestors_df, declared_df, ["ancestor"]).filter(
        F.col("license").isNotNull()
    )
    inherited_columns = [
        F.max_by(name, "depth").alias(f"inherited_{name}")
        for name in declared_df.columns[1:]
    ]
    return licensed_ancestors_df.groupBy("folder").agg(*inherited_columns)


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_cosine: float = MIN_COSINE_SIMILARITY,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the license of each file, given its ``doc_id``, ``repository``, ``path`` and ``text``.

    The result keeps the first three columns and adds ``license``, the ``cosine`` similarity of the match, its
    ``origin`` (``own`` or ``inherited``) and the ``license_path`` where it is declared. All four are null if no license
    is found. A license file that matches no template is reported as ``NOASSERTION`` and overrides the licenses of
    ancestor directories. ``templates`` has ``license`` and ``text`` columns, and each text should match
    ``keyword_pattern``.

    A file may contain several licenses, and a directory may have several license files. ``all_licenses`` lists all of
    them, sorted and comma-separated. Filter on this column when any one license is enough to exclude a file. It
    includes the best match of every passage that reaches ``min_cosine`` and isn't a fragment of a higher-scoring
    notice. "All rights reserved" is listed only for files that declare no license.

    The full text of each file is searched. Null and empty texts declare no license. A file without a path inherits
    nothing, and null is treated as a regular repository value. Ties are broken by license, then path, in ascending
    order. IDs may be null or duplicated, duplicate rows are preserved, and other columns are ignored. Empty input
    produces an empty result.
    """
    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    is_license_file = F.coalesce(
        F.try_element_at(path_segments, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
        F.lit(False),
    )
    # Use the repository as the path root, hex-encoded because its name may contain slashes.
    root = F.array(F.coalesce(F.hex(F.col("repository").cast("string")), F.lit("null")))
    folder = F.array_join(
        F.slice(
            F.concat(root, path_segments),
            1,
            F.greatest(F.size(path_segments), F.lit(1)),
        ),
        "/",
    )
    parsed_df = select_once(
        files,
        *("doc_id", "repository", "path"),
        folder.alias("folder"),
        is_license_file.alias("is_license_file"),
        _candidate_passages(is_license_file, keyword_pattern).alias("passages"),
    )
    parsed_df = materialize(
        parsed_df.withColumn("notice", F.md5(F.to_json("passages")))
    )

    notices_df = (
        parsed_df.select("notice", "passages").dropna().dropDuplicates(["notice"])
    )
    templates = (
        load_default_templates(files.sparkSession) if templates is None else templates
    )
    detected_df = lookup_join(
        parsed_df.drop("passages"),
        _best_license_matches(notices_df, templates, min_cosine, keyword_pattern),
        ["notice"],
    )
    fallback_license = F.when(F.col("is_license_file"), UNKNOWN_LICENSE)
    detected_df = materialize(
        detected_df.withColumns(
            {
                name: F.coalesce(name, fallback_license)
                for name in ("license", "all_licenses")
            }
        )
    )

    has_own_license = F.col("license").isNotNull()
    return lookup_join(
        detected_df, _inherited_licenses(detected_df), ["folder"]
    ).select(
        *("doc_id", "repository", "path"),
        F.coalesce("license", "inherited_license").alias("license"),
        F.when(has_own_license, F.col("cosine"))
        .otherwise(F.col("inherited_cosine"))
        .alias("cosine"),
        first_match(
            [
                (has_own_license, "own"),
                (F.col("inherited_license").isNotNull(), "inherited"),
            ]
        ).alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(F.col("inherited_path"))
        .alias("license_path"),
        F.coalesce("all_licenses", "inherited_all_licenses").alias("all_licenses"),
    )
