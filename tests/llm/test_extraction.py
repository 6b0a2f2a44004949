"""Tests for main text extraction from HTML with and without semantic markup. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    append_conflicting_values,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, load
from tilth.llm.extraction import (
    PRIOR_WEIGHTS,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_marked_pages,
    extract_page_text,
)
from tilth.llm.queries import page_texts

FIRST = generate_text(60, 1)
SECOND = generate_text(45, 2)
CHATTER = generate_text(300, 3)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}<p>End.</p>"
ARTICLE = f"Title {FIRST} {SECOND} End."
NAV_LINKS_HTML = "<ul>" + '<li><a href="/a?b>c">Some other page</a>' * 6 + "</ul>"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{BODY}</article><aside>{CHATTER}</aside>",
        f"<main><article>{BODY}</article><section id=comments><article><p>{CHATTER}</article></section></main>",
        f'<div class="cookieNotice">{CHATTER}</div><div class="post-body has-sidebar">{BODY}</div><div>Imprint</div>',
        f"<div>{NAV_LINKS_HTML}</div><div>{BODY}</div><div>{NAV_LINKS_HTML}</div><div><p>Made by the team.</p></div>",
        f"<form><div role=navigation>{CHATTER[:99]}</div><table><tr><td>{NAV_LINKS_HTML}<td>{BODY}</table></form>",
        f"<article>{BODY}</article><div><p>{CHATTER}</p></div><article><h2>Next</h2><p>{SECOND}</article>",
        f"<article><header><h1>Title</h1>By Someone</header><p>{FIRST}</p><div class='ad-slot'><p>{CHATTER}</div>"
        f"<p>{SECOND}</p><p hidden>No</p><form>Sign up</form><p>End.</p>{NAV_LINKS_HTML}<footer>Tags</footer></article>",
        f'<title>T</title><script>x = "<p>{CHATTER}</p>"</script><style>p {{}}</style><!-- <p>{CHATTER} -->{BODY}',
        f"<form><nav>{NAV_LINKS_HTML}</nav><div class='column-with-sidebar'>{BODY.replace('h1', 'h2')}</div></form>",
        f"{NAV_LINKS_HTML}<article>{BODY.replace('Title', '<a href=/>Title</a>')}</article>",
        f"<div><div><p>{SECOND}</p></div><div>{BODY}</div><div>{f'<div><b>A</b><p>{FIRST}</p></div>' * 9}</div></div>",
    ],
    ids="semantic comments classes unmarked wrapped teasers interrupted invisible form linked_title remarks".split(),
)
def test_extracts_article_across_page_layouts(page):
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            '<pre><code>x = 1 <span class="token comment"># per acre</span></code></pre>',
            "x = 1 # per acre",
        ),
        (
            '<h2 id="related-work">Related work</h2><h2 id=discussion>Discussion</h2>',
            "Related work Discussion",
        ),
        (
            '<h2 class="section-header">Soils</h2><h3 class="comments-title">2 replies</h3>',
            "Soils",
        ),
        (
            '<table><tr class="header"><th>Soil<th>pH</tr><tr><td>Clay<td>6</tr></table>',
            "Soil pH Clay 6",
        ),
    ],
    ids=["listing", "heading_ids", "heading_classes", "table"],
)
def test_keeps_content_with_boilerplate_like_attributes(part, text):
    header = '<div class="entry-header"><h1>Title</h1>By Someone</div>'
    page = f"<nav>{NAV_LINKS_HTML}</nav><article>{header}<p>{FIRST}</p>{part}<p>{SECOND}</p></article>"
    assert extract_page_text(page) == f"Title {FIRST} {text} {SECOND}"


def test_handles_html_entities_whitespace_and_inline_tags():
    page = "<p><a href=x>Soil</a> p<b>H</b> &lt;b&gt;\n\t &amp;amp; 1 < 2 caf&eacute;&#33;<br>next</p>"
    page += "<ul><li>a<li>b</ul>"
    assert extract_page_text(page) == "Soil pH <b> &amp; 1 < 2 café! next a b"


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<div class=ad>", "<!--", "</p>", "<script>", "<article>x"],
)
def test_parses_malformed_html_in_linear_time(piece):
    assert set(extract_page_text(piece * 50_000)) <= set("<x ")


def test_fitted_weights_outperform_prior_on_held_out_pages(spark):
    def make_page(seed):
        rng = random.Random(seed)
        lines = [generate_text(rng.randint(3, 9), 100 * seed + i) for i in range(8)]
        return (
            f"{NAV_LINKS_HTML}<div>{'</div><div>'.join(lines)}</div>{NAV_LINKS_HTML}",
            " ".join(lines),
        )

    weights = fit_weights(
        make_df(
            spark,
            "html string, text string",
            [*map(make_page, range(40)), (None, "a"), ("a", None)],
        )
    )
    assert all(
        (weight > 0) == feature.endswith("word") for feature, weight in weights.items()
    )
    for page_html, text in map(make_page, range(40, 60)):
        assert (
            extract_page_text(page_html, weights)
            == text
            != extract_page_text(page_html)
        )


def test_weights_fitted_on_semantic_markup_generalize_to_plain_pages(spark, tmp_path):
    def make_page(seed, tag):
        rng = random.Random(seed)
        lines = [generate_text(rng.randint(3, 9), 100 * seed + i) for i in range(8)]
        return (
            seed,
            f"{NAV_LINKS_HTML}<{tag}><div>{'</div><div>'.join(lines)}</div></{tag}>{NAV_LINKS_HTML}",
            " ".join(lines),
        )

    cases = [make_page(seed, "article" if seed < 40 else "div") for seed in range(60)]
    pages_df = make_df(
        spark,
        "page_id long, url string, html string",
        [(seed, None, page_html) for seed, page_html, _ in cases],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(
        page_texts(spark, str(tmp_path)).select("page_id", "text"),
        [(seed, text) for seed, _, text in cases],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(50_000, 4)
    cases = [
        (None, f"<article>{BODY}", ARTICLE),
        (1, None, ""),
        (1, "", ""),
        (2, f"<nav>{NAV_LINKS_HTML}</nav>", ""),
    ]
    cases += [
        (3, "<p>" + long_text.replace(" ", "</p><p>"), long_text),
        *[(4, "<div>one</div><div>two</div>", "one")] * 2,
    ]
    rows = [(page_id, page_html, "stale") for page_id, page_html, _ in cases]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string, text string", rows)
    )
    extracted_df = extract_main_text(
        pages_df, fit_weights(label_marked_pages(pages_df))
    )
    assert_rows_equal(
        extracted_df,
        append_conflicting_values([(page_id, text) for page_id, _, text in cases]),
    )
    assert fit_weights(label_marked_pages(pages_df.limit(0))) == PRIOR_WEIGHTS
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, medium):
    expected = []
    for row in load(medium, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, medium), expected)
