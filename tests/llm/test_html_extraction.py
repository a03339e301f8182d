"""Tests for wrapper induction and main-text extraction. All pages are synthetic."""

import html
import json
import random
import re
from functools import reduce

import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.llm import html_extraction, jobs, wrappers
from shutterhouse.llm.html_extraction import extract_main_text, infer_wrappers
from shutterhouse.llm.html_tokens import tokenize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import random_words, with_conflicting_columns

DDL = "page_id bigint, url string, html string"

# Page templates with placeholders for the title, body, menu, comments and other variable text.
LAYOUTS = {
    "semantic": """<header><h1>Daily Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div></article>
        <section id="comments">{comments}</section></main><aside><p>{noise}</p></aside>
        <form><p>Sign up</p></form><footer>{noise}</footer>""",
    "named": """<div id=header>Site</div><div class="page has-sidebar"><div class=menu>{menu}</div>
        <div class=post><h1>{title}</h1>{body}</div><div class=sidebar>{noise}</div>
        <div class=comments>{comments}</div></div><div class=cookie-notice>We use cookies</div>""",
    "opaque": """<div class=a>{menu}</div><div class=b><div class=c><h1>{title}</h1>
        <div class=d>{body}</div><div class=e>Liked this? Tell all of your friends.</div></div>
        <div class=f><h3>Reactions</h3>{comments}</div></div><div class=g>{noise}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{noise}</div>
        <div>All of this site is made up, and has been so on every page since it began.</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>Imprint and contact</table>""",
}


def make_page(rng, layout):
    def make_sentence(num_words):
        return " ".join(random_words(rng, num_words))

    title = make_sentence(4)
    paragraphs = [make_sentence(30) for _ in range(rng.randrange(1, 7))]
    page = layout.format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href='/{w}'>{w}</a>" for w in random_words(rng, 5))
        + "</ul>",
        comments="".join(
            f"<div class=x><div class=y>{make_sentence(1)}</div><p>{make_sentence(60)}</p></div>"
            for _ in range(rng.randrange(5))
        ),
        noise=make_sentence(12),
    )
    return f"<html><body>{page}</body></html>", " ".join([title, *paragraphs])


def induce_wrapper(*pages):
    page_wrappers = (
        wrappers.build_literal_wrapper(
            tokens,
            [wrappers.TextStats(1, 1, 0, ord(t)) for t in texts],
            1,
            numbered=False,
        )
        for tokens, texts, _ in map(tokenize, pages)
    )
    return reduce(wrappers.align, page_wrappers)


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<h1>a</h1><p>c"], "<h1>#fixed</h1><p>#slot</p>"),
        (["<h1>a</h1><p>b", "<p>b"], "(<h1>#fixed</h1>)?<p>#fixed</p>"),
        (
            ["<ul><li>a<li>b</ul>", "<ul><li>c<li>d<li>e</ul>"],
            "<ul>(<li>#slot</li>)+</ul>",
        ),
        (["<dt>a<dd>b", "<dt>a<dd>c<dt>a<dd>d"], "(<dt>#fixed</dt><dd>#slot</dd>)+"),
        (
            [
                "<h2>a</h2><p>b<p>c",
                "<h2>d</h2><p>e<h2>f</h2><p>g<p>h<p>i",
                "<h2>j</h2><p>k",
            ],
            "(<h2>#slot</h2>(<p>#slot</p>)+)+",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, expression):
    wrapper = wrappers.from_json(wrappers.to_json(induce_wrapper(*pages)))
    assert wrappers.expression(wrapper) == expression


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> c<br>d &amp;lt; &#233;\n\te", ["ab c d &lt; é e"]),
        (
            "<script>'</p><p>no'</script><!-- <p>no --><STYLE>p{}</STYLE>1 < 2",
            ["1 < 2"],
        ),
        ("<p title='a>b'>x</span></div><p>y<script>never closed", ["x", "y"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'9' * 5000};", [chr(0xFFFD)]),
    ],
    ids=["inline", "skipped", "unbalanced", "deep", "reference"],
)
def test_tokenizes_malformed_html(page, texts):
    assert tokenize(page).texts == texts


@pytest.mark.parametrize("limits", [{}, {"streams_per_lane": 2}])
def test_extracts_only_article_text_for_each_layout(spark, limits):
    rng = random.Random(0)
    cases = [(host, *make_page(rng, LAYOUTS[host])) for host in [*LAYOUTS] * 25]
    rows = [
        (n, f"https://{host}.test/{n}", page) for n, (host, page, _) in enumerate(cases)
    ]
    pages_df = create_local_df(spark, rows, DDL)
    result_df = extract_main_text(pages_df, infer_wrappers(pages_df, **limits))
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (*_, text) in enumerate(cases)
    ]


def test_handles_multiple_layouts_per_host_and_partial_wrappers(spark):
    rng = random.Random(1)
    cases = [
        make_page(rng, LAYOUTS[name]) for name in ["semantic", "named", "bare"] * 12
    ]
    pages_df = create_local_df(
        spark, [(n, "//one.test", page) for n, (page, _) in enumerate(cases)], DDL
    )
    expected = [(n, text) for n, (_, text) in enumerate(cases)]
    for training_df in (
        pages_df,
        pages_df.filter("page_id = 0"),
        pages_df.selectExpr("url", "'' AS html"),
    ):
        result_df = extract_main_text(pages_df, infer_wrappers(training_df))
        assert collect_sorted_rows(result_df, "page_id", "text") == expected
    assert collect_sorted_rows(
        infer_wrappers(pages_df.coalesce(1))
    ) == collect_sorted_rows(infer_wrappers(pages_df))


def make_unique_name(number):
    return "".join("bcdfghjklm"[int(digit)] for digit in str(number))


@pytest.mark.parametrize("items", [5, 1500])
@pytest.mark.parametrize("item", ["<li><a>item</a>", "<li class={}><a>item</a>"])
def test_menu_size_does_not_affect_extracted_text(spark, item, items):
    menu = "".join(item.format(make_unique_name(n)) for n in range(items))
    rng = random.Random(3)
    layout = LAYOUTS["opaque"].replace("{menu}", f"<ul>{menu}</ul>")
    cases = [make_page(rng, layout) for _ in range(12)]
    pages_df = create_local_df(
        spark, [(n, "//one.test", page) for n, (page, _) in enumerate(cases)], DDL
    )
    result_df = extract_main_text(pages_df)
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(cases)
    ]


def test_long_sibling_sequence_aligns_without_duplication():
    siblings = "".join(f"<li class={make_unique_name(n % 5)}>a" for n in range(300))
    wrapper = induce_wrapper(
        *(f"<li class={first_class}>a{siblings}" for first_class in "xyz")
    )
    assert [term.pages for term in wrapper.parts] == [1] * 3 + [3] * 300


def test_learns_rare_layout_among_many_frequent_terms(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "_LOT_BYTES", 1)
    links = "".join(
        f"<nav class={make_unique_name(n)}><a>item</a></nav>" for n in range(1500)
    )
    sites = [
        *[("//large.test", LAYOUTS["opaque"]), ("//small.test", LAYOUTS["opaque"])] * 8,
        (None, LAYOUTS["semantic"]),
    ]
    rng = random.Random(4)
    cases = [(url, *make_page(rng, layout)) for url, layout in sites]
    cases += [cases[0], ("//large.test", None, ""), *[("//large.test", links, "")] * 12]
    pages_df = create_local_df(spark, cases, "url string, html string, wanted string")
    conflicting_df = with_conflicting_columns(
        pages_df, "host", "wrapper", "page", "lot", "text"
    )
    result_df = extract_main_text(conflicting_df)
    assert result_df.columns == conflicting_df.columns
    assert collect_sorted_rows(result_df, "wanted", "text") == sorted(
        (expected, expected) for *_, expected in cases
    )


@pytest.mark.parametrize(
    ("unclosed", "depth"), [("<div>", 70), ("<main>", 70), ("<div>", 3000)]
)
def test_unclosed_elements_do_not_affect_extracted_text(spark, unclosed, depth):
    rng = random.Random(5)
    cases = [
        (host, *make_page(rng, unclosed * depth + LAYOUTS[host]))
        for host in [*LAYOUTS] * 8
    ]
    rows = [(n, f"//{host}.test", page) for n, (host, page, _) in enumerate(cases)]
    result_df = extract_main_text(create_local_df(spark, rows, DDL))
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (*_, text) in enumerate(cases)
    ]


def test_deeply_nested_wrapper_is_generalized_and_serialized():
    open_tags = "<nav>" * 12_000
    close_tags = "</nav>" * 12_000
    serialized = wrappers.to_json(
        induce_wrapper(f"{open_tags}a{close_tags}", f"{open_tags}b{close_tags}" * 2)
    )
    matches_expected = (
        wrappers.expression(wrappers.from_json(serialized))
        == f"({open_tags}#slot{close_tags})+"
    )
    assert matches_expected


def test_deserializes_wrapper_from_nested_lists():
    wrapper = induce_wrapper("<h1>a</h1><p>b", "<p>c<p>d")
    assert wrappers.to_json(
        wrappers.from_json(json.dumps(wrapper))
    ) == wrappers.to_json(wrapper)


def test_handles_edge_case_pages_duplicate_rows_and_conflicting_columns(spark):
    page, text = make_page(random.Random(2), LAYOUTS["semantic"])
    long_page = "".join(f"<p>{n}</p>" for n in range(20_000))
    cases = [
        *[("http://copies.test/", page, text)] * 5,
        (None, page, text),
        ("no url", "just text", "just text"),
        ("http://a.test", None, ""),
        ("http://a.test", "<nav>menu</nav>", ""),
        ("http://a.test", "<p>short", "short"),
        ("http://a.test", long_page, " ".join(map(str, range(20_000)))),
    ]
    pages_df = create_local_df(spark, cases, "url string, html string, wanted string")
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "host", "wrapper")
    )
    assert collect_sorted_rows(result_df, "wanted", "text") == sorted(
        (expected, expected) for *_, expected in cases
    )
    assert extract_main_text(create_local_df(spark, [], DDL)).isEmpty()


def test_job_returns_article_element_text(spark, sample_dir):
    expected = []
    for page_id, page in collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    report_df = jobs.html_extraction(spark, sample_dir)
    assert collect_sorted_rows(report_df, "page_id", "text", "n_chars") == expected


def test_misleading_class_name_does_not_exclude_article(spark):
    # Synthetic test pages.
    article = "<h1>Title</h1><p>Body text.</p>"
    sidebar = '<div class="sidebar"><p>Elsewhere</p></div>'
    teaser = '<div class="related"><article><h1>Other</h1><p>A longer teaser.</p></article></div>'
    cases = {
        f'<div class="content-sidebar-wrap"><main>{article}</main>{sidebar}</div>': "Title Body text.",
        f'<main><article class="tag-social">{article}{sidebar}</article></main>': "Title Body text.",
        f"<article>{article}</article>{teaser}": "Title Body text.",
        f"<div hidden><article>{article}</article></div>{sidebar}": "",
        '<div class="masthead"><h1>Site</h1><p>Its motto</p></div>': "",
    }
    pages_df = spark.createDataFrame(
        [(None, page) for page in cases], "url string, html string"
    )
    assert dict(extract_main_text(pages_df).select("html", "text").collect()) == cases
