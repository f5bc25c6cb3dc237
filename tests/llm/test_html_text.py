from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.html_text import (
    extract_main_text,
    high_cluster,
    main_text,
    gaussian_smooth,
)
from tests.llm.support import row_multiset, random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"

# Fragments for building synthetic pages.
BLOCKS = [
    "A title",
    random_text(1, 80),
    "Short.",
    random_text(2, 120),
    random_text(3, 60),
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
ARTICLE_TEXT = "\n\n".join(BLOCKS)
LINKS_HTML = "<ul>" + '<li><a href="/">Section name</a>' * 8 + "</ul>"
HEAD_HTML = '<!DOCTYPE html><html><head><title>Tab</title><script>a="</p>"</script><style>p{}</style>'
COMMENTS_HTML = f"<p>{random_text(4, 200)}</p><p>{random_text(5, 200)}</p>"


@pytest.mark.parametrize(
    "body",
    [
        f"<nav>{LINKS_HTML}</nav><div class=ad>Buy</div><article>{ARTICLE_HTML}</article><footer>Us</footer>",
        f"<div>{LINKS_HTML}</div><div>Accept?</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<p>Our firm</p></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}<tr><td>Small print</table>",
        f"{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<div>Our firm</div>",
        f"<main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section></main>",
        f"<div>{ARTICLE_HTML}</div><div id='readerComments'><article>{COMMENTS_HTML}</article></div>",
        f"<form><div class='with-sidebar'>{ARTICLE_HTML}</div><aside>{random_text(6, 50)}</aside></form>",
        "<article>"
        + ARTICLE_HTML.replace("<p>", "<div class='ad-slot'>Buy now</div><p>")
        + LINKS_HTML,
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1>Posted in news</header>"),
        f"<div>{ARTICLE_HTML}<p hidden>No</p><form><p>Sign up<button>Go</button></form><!-- x --></div>",
        f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
        "<div>"
        + ARTICLE_HTML.replace("</h1>", "</h1><div>")
        + f"</div><div><div>Ann<p>{random_text(7, 120)}",
    ],
    ids=(
        "semantic plain table loose replies comments wrapped adverts header unseen unnamed nested"
    ).split(),
)
def test_extracts_article_from_any_layout(body):
    assert main_text(f"{HEAD_HTML}<body>{body}") == ARTICLE_TEXT


def make_sections(sizes, with_headings=True):
    """Return each section's inner HTML and the full text. `sizes` sets the words per paragraph."""
    sections, blocks = [], []
    for i, size in enumerate(sizes):
        heading = [("h2", f"Part {i}")] * with_headings if i else [("h1", "A title")]
        elements = [
            *heading,
            ("p", random_text(2 * i, size)),
            ("p", random_text(2 * i + 1, size)),
        ]
        sections.append("".join(f"<{tag}>{text}</{tag}>" for tag, text in elements))
        blocks += [text for _, text in elements]
    return sections, "\n\n".join(blocks)


@pytest.mark.parametrize(
    "sizes", [[80] * 10, [60, 400, 70, 90], [4, 90, 3, 3, 80]], ids=str
)
@pytest.mark.parametrize("around", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize("tag", ["section", "div"])
def test_keeps_all_sections_without_article_element(tag, around, sizes):
    sections, expected = make_sections(sizes)
    body = around.format("".join(f"<{tag}>{section}</{tag}>" for section in sections))
    assert (
        main_text(
            f"{HEAD_HTML}<div>{LINKS_HTML}</div>{body}<div>{LINKS_HTML}<p>Our firm</p></div>"
        )
        == expected
    )


@pytest.mark.parametrize("headed", [True, False])
@pytest.mark.parametrize("around", ["main", "div"])
def test_keeps_sections_of_any_size_and_depth_after_outer_title(around, headed):
    sections, expected = make_sections([80] * 12, headed)
    title, lead = sections[0].split("</h1>")
    body = (
        f"{title}</h1><div>{lead}{''.join(sections[1:6])}</div><div>{sections[6]}</div>"
    )
    body += f"<div><div>{''.join(sections[7:11])}</div><div><div>{sections[11]}</div></div></div>"
    assert main_text(f"{HEAD_HTML}<{around}>{body}</{around}>{LINKS_HTML}") == expected


def test_keeps_short_last_section_and_drops_menu_with_heading():
    sections, expected = make_sections([200, 200, 2, 2])
    menu = f"<div><h3>More</h3>{LINKS_HTML}<p>Our firm</p></div>"
    assert (
        main_text(
            "".join(f"<section>{section}</section>" for section in sections) + menu
        )
        == expected
    )


def test_handles_entities_whitespace_and_unclosed_tags():
    html = "<article><p><b> a&amp;b\n\t c<i>d</i><br>e&nbsp;&#233;<p>&nbsp;"
    html += "<p>see <a>this</a> &lt;p&gt;"
    assert main_text(html) == "a&b cd e\u00a0é\n\nsee this <p>"


@pytest.mark.parametrize("tag", ["noscript", "button", "template", "video", "object"])
def test_blocks_in_ignored_element_do_not_close_enclosing_block(tag):
    paragraphs = (
        f"<p>{BLOCKS[1]} <{tag}><div>Turn on scripts</div></{tag}>goes on<p>{BLOCKS[3]}"
    )
    list_items = (
        f"<ul><li>{BLOCKS[1]} <{tag}><li>Row</li></{tag}>goes on<li>{BLOCKS[3]}"
    )
    for body in (paragraphs, list_items):
        assert main_text(f"<article>{body}") == f"{BLOCKS[1]} goes on\n\n{BLOCKS[3]}"


def test_smoothing_keeps_short_line_between_long_lines():
    ratios = np.array([2.0, 1, 2, 1, 300, 3, 280, 1, 2, 1])
    in_high_cluster = high_cluster(
        gaussian_smooth(ratios, 1.0), np.ones(len(ratios), np.bool_)
    )
    assert (
        in_high_cluster[4:7].all()
        and not in_high_cluster[:3].any()
        and not in_high_cluster[8:].any()
    )


MARKUP = "<p> </p> <div> </div> <a> <li> <td> <main> <nav> <svg> <![ <!-- < & x <h1> <article>"


@given(
    st.lists(st.sampled_from([*MARKUP.split(), "&#" + "9" * 5000, "<script>"])).map(
        "".join
    )
)
@settings(deadline=None, max_examples=300)
def test_handles_arbitrary_markup(html):
    assert main_text(html) == main_text(html).strip()


def test_extracts_text_for_every_edge_case_row(spark):
    page = f"{HEAD_HTML}<article>{ARTICLE_HTML}😀"
    paragraphs = [random_text(seed, 20) for seed in range(3000)]
    cases = [
        (1, "u", page, f"{ARTICLE_TEXT}\n\n😀"),
        (1, "u", page, f"{ARTICLE_TEXT}\n\n😀"),
        (None, None, None, ""),
        (2, "", "", ""),
        (3, "u", f"<nav>{LINKS_HTML}</nav><footer>Us</footer>", ""),
        (4, "u", "no markup", "no markup"),
        (5, "u", "<div>" * 5000 + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    result_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert row_multiset(result_df, "*") == Counter(
        (i, url, text, len(text)) for i, url, _, text in cases
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
