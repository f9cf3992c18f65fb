"""Tests for main-text extraction. All pages defined here, including the malformed ones, are synthetic."""

import html
import random
import re
import time

import numpy as np
import pytest

from docloom.llm import jobs
from docloom.llm.html_extraction import LineBlockExtractor, extract_main_text
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.texts import documents, make_random_text


def main_text(page: str) -> str:
    return " ".join(line.text for line in LineBlockExtractor().main_lines(page))


def extract_expected_article(page: str | None) -> str:
    """Return the plain text of a sample page's ``<article>`` element."""
    article_html = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
    )
    return " ".join(
        html.unescape(re.sub("<[^>]*>", " ", article_html.replace("<b>", ""))).split()
    )


def make_menu_html(seed: int) -> str:
    return (
        "<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in make_random_text(seed, 12).split()
        )
        + "</ul>"
    )


def test_job_extracts_articles_from_sample_data(spark, larger_source):
    expected = [
        {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": text,
            "n_chars": len(text),
        }
        for row in read_table_rows(larger_source, "pages")
        for text in [extract_expected_article(row["html"])]
    ]
    assert_same_rows(jobs.html_extraction(spark, larger_source), expected)


def test_line_block_distribution_finds_articles_without_markup_hints(larger_source):
    pages = [row["html"] for row in read_table_rows(larger_source, "pages")]
    stripped_pages = (
        re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page).replace(
            "h1>", "p>"
        )
        for page in pages
    )
    exact_matches = sum(
        main_text(stripped) == extract_expected_article(page)
        for stripped, page in zip(stripped_pages, pages, strict=True)
    )
    assert exact_matches >= 0.95 * len(pages)


def test_dense_text_spans_match_reference_scan():
    rng = random.Random(1)
    extractor = LineBlockExtractor(window=3, surge=80)
    for _ in range(200):
        lengths = [0] * 3 + rng.choices([0, 0, 0, 0, 5, 30, 200], k=40) + [0] * 3
        block_lengths = [sum(lengths[i : i + 3]) for i in range(len(lengths) - 2)]
        text_mask = "".join("x" if length else " " for length in lengths)
        spans = [match.span() for match in re.finditer("x( {0,2}x)*", text_mask)]
        expected = [
            (start, stop)
            for start, stop in spans
            if max(block_lengths[start - 2 : stop]) >= min(80, max(block_lengths) / 2)
        ]
        assert list(extractor.surges_and_dives(np.array(lengths))) == expected


def test_extracts_article_without_semantic_tags_or_class_names():
    title = make_random_text(1, 5)
    first = make_random_text(2, 60)
    short = "Yes."
    last = make_random_text(3, 40)
    comments = "".join(
        f'<div class="k"><b>reader</b><p>{make_random_text(seed, 45)}</p></div>'
        for seed in range(10, 14)
    )
    page = f"""<div class="a">Our site {make_menu_html(4)}</div><div class="b">{make_random_text(5, 25)} <a href="#">Fine</a></div>
        <div class="c"><div class="d"><h1>{title}</h1><p>{first}<p>{short}</p>
          <div class="e"><div class="f"><img src="x.png"></div></div><ul><li>one<li>two</ul><p>{last}</p><p>End</div>
        <div class="g"><h3>More</h3><p>{make_random_text(6, 30)}</p>{make_menu_html(7)}</div><div class="h">{comments}</div></div>
        <div class="i">{make_random_text(8, 20)}</div>"""
    assert main_text(page) == f"{title} {first} {short} one two {last} End"


def test_article_continues_across_low_density_gaps_and_sections():
    first = make_random_text(1, 50)
    second = make_random_text(2, 30)
    links = make_random_text(3, 12)
    assert (
        main_text(
            f"{make_menu_html(4)}<div><p>{first}</p>{make_menu_html(3)}<p>{second}</p></div>"
        )
        == f"{first} {links} {second}"
    )
    for start, end in (("<section><p>", "</section>"), ("<div>", "</div>")):
        assert (
            main_text(
                f"{make_menu_html(4)}<div>{start}{first}{end}{start}Bye{end}</div><div>Legal</div>"
            )
            == f"{first} Bye"
        )


@pytest.mark.parametrize(
    "furniture",
    [
        "<aside>{}</aside>",
        "<form><label>{}</label><input></form>",
        '<div class="box ad-slot">{}</div>',
        "<section id=readerComments><article><h1>Re</h1>{}</article></section>",
        "<p class='cookie_notice'>{}",
        '<div role="navigation">{}</div>',
        '<div style="display: none">{}</div>',
        "<footer><div>{}</div></footer>",
        '<SCRIPT>if (a < b) write("</p><p>{}")</SCRIPT >',
        "<!-- <p>{}</p> -->",
        '<img alt="a > b {}">',
    ],
)
def test_removes_boilerplate_longer_than_surrounding_article(furniture):
    page = f"<header><h1>Site</h1></header><article><header><h1>Hi</h1></header>{furniture}<p>there</article>"
    assert main_text(page.format(make_random_text(1, 200))) == "Hi there"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>fish &amp; chips&nbsp;&#233;&#x1F9C0; &lt;p&gt; &amp;lt; AT&T",
            "fish & chips é🧀 <p> &lt; AT&T",
        ),
        (
            "<p> un<b>break</b>able\n\t<i>x</i> <br>y</p><p></p><p>1 < 2 <3",
            "unbreakable x y 1 < 2 <3",
        ),
        ("no markup at all", "no markup at all"),
        (
            '<body class="has-sidebar"><form><main><p>inside</p></main><p>Send</form>',
            "inside",
        ),
        (
            '<div class="with-sidebar"><h2 id="comments-on-style">Kept</h2></div>',
            "Kept",
        ),
        ("<p>before<svg/> after</b></div><!-- never closed <p>lost", "before after"),
        ('<p>before <a href="never closed', "before"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER} A"),
        (
            f"<title>Title</title>{make_menu_html(1)}<article></article><footer>Legal</footer>",
            "",
        ),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x</i>", "<", "<a b='", "<!--", "<script ", "<p a= ", "&#1", "<a "],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.perf_counter()
    main_text(piece * 50_000)
    assert time.perf_counter() - start_time < 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = make_random_text(1, 200_000)
    rows = [
        (1, None, "old"),
        (None, "", None),
        *[(2, "<p>twice 🧀", "old")] * 2,
        (3, f"<p>{long_text}", "old"),
    ]
    pages_df = documents(spark, rows, "page_id long, html string, text string")
    actual = extract_main_text(pages_df).collect()
    expected = [
        ("", 0),
        ("", 0),
        ("twice 🧀", 7),
        ("twice 🧀", 7),
        (long_text, len(long_text)),
    ]
    assert sorted((row.text, row.n_chars) for row in actual) == sorted(expected)
    assert {row.content for row in actual} == {"mine"} and extract_main_text(
        pages_df.limit(0)
    ).isEmpty()
