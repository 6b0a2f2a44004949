"""Tests for license detection and inheritance. All files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tilth.llm.license_templates import PROPRIETARY, TEMPLATES
from tilth.llm.licenses import UNKNOWN_LICENSE, scan_licenses

FILE_SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def detect_text_licenses(spark, texts):
    scanned_df = scan_licenses(
        make_df(
            spark,
            FILE_SCHEMA,
            [(i, "r", f"{i}.txt", text) for i, text in enumerate(texts)],
        )
    )
    return [row.license for row in scanned_df.orderBy("doc_id").collect()]


def test_detects_every_template_in_block_comment(spark):
    assert detect_text_licenses(spark, [f"/* {text} */" for _, text in TEMPLATES]) == [
        name for name, _ in TEMPLATES
    ]


def test_classifies_realistic_headers(spark):
    cases = {
        "# Copyright 2020 Example Farm. All rights reserved.\n#\n# Licensed under the Apache License, Version 2.0\n"
        '# (the "License"); you may not use this file except in compliance\n'
        "# with the License.\nimport os": "Apache-2.0",
        "/* This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU\n"
        " * Lesser General Public License as published by the Free Software Foundation; either\n"
        " * version 2.1 of the License, or (at your option) any later version. */ int x;": "LGPL-2.1",
        "// SPDX-License-Identifier: BSD-3-Clause\nint y;": "BSD-3-Clause",
        f"{generate_text(100_000, 1)}. Licenced under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Notes\nAll rights reserved.": PROPRIETARY,
        "She lost her driving license, and had no permission to leave.": None,
        "Licensed under the Orchard Club License.": None,
    }
    assert detect_text_licenses(spark, cases) == list(cases.values())


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = [("A", "license red red blue"), ("B", "license green blue")]
    text = "license red blue blue new"

    def count_terms(doc):
        words = doc.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(doc):
        idf = {
            term: 1
            + math.log(3 / (1 + sum(term in count_terms(t) for _, t in templates)))
            for term in count_terms(doc)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(doc).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected_cosine = sum(
        weight * compute_tfidf(templates[0][1]).get(term, 0)
        for term, weight in compute_tfidf(text).items()
    )
    templates_df = make_df(
        spark,
        "license string, text string",
        [*templates, templates[0], (None, "x"), ("C", None)],
    )
    [row] = scan_licenses(
        make_df(spark, FILE_SCHEMA, [(1, "r", "a", text)]), templates_df, min_cosine=0.1
    ).collect()
    assert (row.license, row.cosine) == ("A", pytest.approx(expected_cosine))


def test_files_inherit_from_nearest_license_file_in_repository(spark, as_on_a_cluster):
    cases = [
        ("r", "LICENSE", MIT, "MIT", "own", "LICENSE"),
        ("r", "src/deep/down/a.py", "code", "MIT", "inherited", "LICENSE"),
        ("r", "src/license.py", APACHE, "Apache-2.0", "own", "src/license.py"),
        ("r", "lib/COPYING.md", APACHE, "Apache-2.0", "own", "lib/COPYING.md"),
        ("r", "lib/LICENSE-MIT", MIT, "MIT", "own", "lib/LICENSE-MIT"),
        ("r", "./lib//x/b.py", None, "Apache-2.0", "inherited", "lib/COPYING.md"),
        *[("r", "library/c.py", "", "MIT", "inherited", "LICENSE")] * 2,
        (
            "r",
            "vendor/licence.txt",
            "Ask us first.",
            UNKNOWN_LICENSE,
            "own",
            "vendor/licence.txt",
        ),
        (
            "r",
            "vendor/d.py",
            "code",
            UNKNOWN_LICENSE,
            "inherited",
            "vendor/licence.txt",
        ),
        ("r", None, "code", None, None, None),
        ("r", "", "code", "MIT", "inherited", "LICENSE"),
        ("r/lib", "e.py", "code", None, None, None),
        (None, "/LICENSE", APACHE, "Apache-2.0", "own", "/LICENSE"),
        (None, "f.py", None, "Apache-2.0", "inherited", "/LICENSE"),
    ]
    files_df = with_conflicting_columns(
        make_df(spark, FILE_SCHEMA, [(None, *case[:3]) for case in cases])
    )
    expected = [
        (
            *case[:2],
            *case[3:],
            "Apache-2.0,MIT" if case[1] == "./lib//x/b.py" else case[3],
        )
        for case in cases
    ]
    assert_rows_equal(scan_licenses(files_df).drop("doc_id", "cosine"), expected)


def test_detects_multi_paragraph_and_bundled_licenses(spark):
    longest_templates = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    bsd2, bsd3 = (
        re.sub(r"(?<=[.:]) ", "\n\n", longest_templates[f"BSD-{clauses}-Clause"])
        for clauses in (2, 3)
    )
    bsd3 = "Copyright Example Farm.\nAll rights reserved.\n\n" + bsd3.replace(
        "the copyright holder ", "the Farm "
    )
    lgpl_title = "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991"
    cases = [
        (bsd2, "BSD-2-Clause"),
        (bsd3, "BSD-3-Clause"),
        (f"{longest_templates['MIT']}\n\n{lgpl_title}", "LGPL-2.0,MIT"),
    ]
    cases.append(
        (
            "/* SPDX-License-Identifier: (GPL-2.0-only WITH Farm-note) OR MIT */",
            "GPL-2.0,MIT",
        )
    )
    files_df = make_df(
        spark,
        FILE_SCHEMA,
        [(i, f"r{i}", "LICENSE", text) for i, (text, _) in enumerate(cases)],
    )
    assert_rows_equal(
        scan_licenses(files_df).select("doc_id", "all_licenses"),
        list(enumerate(expected for _, expected in cases)),
    )


def test_reworded_notice_is_reported_and_inherited_alongside_best_match(spark):
    reworded_gpl = (
        "This tool is released under the GNU General Public License, version 3 only."
    )
    mit_text = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    texts = [
        reworded_gpl,
        f"{MIT}\n{reworded_gpl}",
        f"{mit_text}\n\n{reworded_gpl}",
        f"/* {mit_text}\n * {reworded_gpl} */",
    ]
    rows = [(i, f"r{i}", "LICENSE", text) for i, text in enumerate(texts)]
    rows += [(i, f"r{i}", "src/a.py", "code") for i in range(len(texts))]
    results = (
        scan_licenses(make_df(spark, FILE_SCHEMA, rows)).orderBy("doc_id").collect()
    )
    assert 0.6 < results[0].cosine < 0.9
    expected = [("GPL-3.0", "GPL-3.0")] * 2 + [("MIT", "GPL-3.0,MIT")] * 6
    assert [(row.license, row.all_licenses) for row in results] == expected


def test_line_wrapping_does_not_cause_false_positives(spark):
    cases = [
        (name, textwrap.fill(text, width))
        for name, text in TEMPLATES
        if len(text) > 99
        for width in (50, 72, 99)
    ]
    files_df = make_df(
        spark,
        FILE_SCHEMA,
        [(i, f"r{i}", "LICENSE", text) for i, (_, text) in enumerate(cases)],
    )
    assert_rows_equal(
        scan_licenses(files_df).select("doc_id", "all_licenses"),
        list(enumerate(name for name, _ in cases)),
    )


def test_handles_empty_input(spark):
    assert scan_licenses(make_df(spark, FILE_SCHEMA, [])).isEmpty()
