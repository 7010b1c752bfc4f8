"""Test main text extraction. All pages are synthetic, and some are intentionally malformed."""

import math
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm import html_text
from edgewise.llm.html_text import (
    find_cluster_threshold,
    extract_main_text,
    main_text,
    smoothed,
)
from edgewise.llm.kernels.page_lines import MarkupHint, parse_visible_lines
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import prose

BLOCKS = ["A title", prose(1, 70), "Short.", "A heading", prose(2, 90), "The end."]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
TITLE = f"<h1>{BLOCKS[0]}</h1>"
MENU = "<ul>" + "<li><a href='/'>Some section</a></li>" * 8 + "</ul>"
BOILERPLATE = f"<p>{prose(3, 60)}</p>"
BODY = ARTICLE_HTML.removeprefix(TITLE)
UNTITLED_ARTICLE = ARTICLE_HTML.replace("h1", "h2")
REPLY = f"<b>Ann</b>{BOILERPLATE}"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}</footer>",
    "named": f"<div id='topNav'>{MENU}</div><div class='cookie-notice'>{BOILERPLATE}</div>"
    f"<div class='post'>{ARTICLE_HTML}</div><div id='comments'>{BOILERPLATE * 9}</div>",
    "unnamed": f"<div>{MENU}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>{MENU}</div>"
    "<div><b>Reader</b><p>Nice one.</p></div><div>&copy; Nobody</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><i>Weather:</i> <b>fine</b></table>",
    "wrapped": f"<form><div class='side-layout'>{ARTICLE_HTML}<div class='sidebar'>x</div></div></form>",
    "furniture inside": f"<article>{ARTICLE_HTML}<div class='ad'>{BOILERPLATE}</div><form>Write to us</form>"
    f"{MENU}<p hidden>Unseen</p><section class='comments'><article>{BOILERPLATE}</article></section>",
    "sections": "<div>{6}</div><div><h1>{0}</h1><div><p>{1}<p>{2}</div>"
    "<div><h2>{3}</h2><p>{4}<p>{5}</div></div>".format(*BLOCKS, MENU),
    "unclosed": f"<nav>{MENU}</nav><article>{ARTICLE_HTML.replace('</p>', '<b><br>')}",
    "unnamed comments": f"<main><div>{ARTICLE_HTML}</div>{f'<div><b>Ann</b>{BOILERPLATE}</div>' * 4}</main>",
    "comments as articles": f"<article class='has-comments'>{ARTICLE_HTML}</article>"
    f"<article>{BOILERPLATE}</article>",
    "only divisions": f"<div>{MENU}</div><div><div>{'</div><div>'.join(BLOCKS)}</div></div>",
    "incidental names": f"<div class='post-header'>{TITLE}</div>"
    f"<div class='text no-sidebar tag-search'>{ARTICLE_HTML.removeprefix(TITLE)}</div>",
    "own header": f"<main><header>{TITLE}</header>{ARTICLE_HTML.removeprefix(TITLE)}</main>",
    "only teasers declared": f"<div>{ARTICLE_HTML}</div><article>{BOILERPLATE}</article>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><a href='/'>Next</a> up soon</article>",
    "no container": f"{MENU}{ARTICLE_HTML}{MENU}<div>&copy; 2020 <a href='/'>Site</a></div>",
    "comments after a heading": f"{MENU}{ARTICLE_HTML}<h3>Comments</h3>{f'<div>{REPLY}</div>' * 2}",
    "counted comments": f"<article>{ARTICLE_HTML}<section><h3>3 Comments</h3><div>{REPLY}</div></section>",
    "nested replies": f"<article>{ARTICLE_HTML}{f'<article>{REPLY}</article>' * 3}</article>",
    "nested story": f"<article>{TITLE}<article>{BODY}</article></article>",
    "marks for assistive tools": f"<article>{ARTICLE_HTML}<div aria-hidden='true'>{BOILERPLATE}</div>"
    f"<div aria-label='Advertisement'>{BOILERPLATE}</div><div itemprop='comment'>{BOILERPLATE}</div>",
    "behind a dialog": f"<div aria-hidden='true'>{ARTICLE_HTML}</div><dialog>{BOILERPLATE * 20}</dialog>",
    "menu in a paragraph": f"<div>{ARTICLE_HTML}<p>{' | '.join(['<a href=/>Go</a>'] * 3)}</p></div>",
    "title apart": f"<div><div>{TITLE}</div><div class='share'>Share</div><div>{BODY}</div></div>",
    "header in a division": f"<header>{MENU}</header><div><header>{TITLE}</header>{BODY}</div>",
    "site header beside the story": f"<div><header><h1>Site</h1></header>{ARTICLE_HTML}</div>",
    "wrapped paragraphs": f"{MENU}<div>{TITLE}"
    + "".join(f"<div><div><p>{block}</p></div></div>" for block in BLOCKS[1:]),
    "compound names": f"<div><div class='cookiebar'>{BOILERPLATE}</div>{ARTICLE_HTML}"
    f"<div class='adbox'>{BOILERPLATE}</div><div id='usercomments'>{BOILERPLATE}</div></div>",
    "outweighed by comments": f"<div class='post comments-open'>{ARTICLE_HTML}</div>"
    f"<div class='comments'>{BOILERPLATE * 20}</div>",
    "untitled in a layout": f"<div class='layout sidebar-right'><article>{UNTITLED_ARTICLE}</article>"
    f"<div class='sidebar'>{BOILERPLATE}</div></div>",
    "untitled in a form": f"<form>{MENU}<div>{UNTITLED_ARTICLE}</div></form>",
    "long form beside the story": f"<div>{UNTITLED_ARTICLE}</div><form>{BOILERPLATE * 20}</form>",
    "teasers in a sidebar": f"<article>{ARTICLE_HTML}</article><div class='left sidebar'>"
    f"{f'<article>{BOILERPLATE}</article>' * 20}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>var p = '</p>';</script></head>"
    assert main_text(f"<html>{head}<body>{LAYOUTS[layout]}").split("\n") == BLOCKS


@pytest.mark.parametrize(
    "part", ["<div class='part'>{}</div>", "<div class=a><div>{}</div></div>"]
)
@pytest.mark.parametrize(
    "story", [ARTICLE_HTML, UNTITLED_ARTICLE], ids=["titled", "untitled"]
)
@pytest.mark.parametrize("cut", ["<p>Short.", "<h2>A heading", "<p>The end."])
def test_merges_sections_with_the_same_class(part, story, cut):
    before, _, after = story.partition(cut)
    page = f"{MENU}{part.format(before)}<div class='ad'>{BOILERPLATE}</div>{part.format(cut + after)}"
    assert main_text(f"{page}<div>{REPLY}</div>").split("\n") == BLOCKS


@pytest.mark.parametrize("opening", ["<h1>Start</h1>", "<p>Start</p>"])
@pytest.mark.parametrize("ending", ["<p>End</p>", "<ul><li>End</ul>", "End"])
def test_keeps_short_sections_even_after_second_title(opening, ending):
    parts = [
        opening,
        BODY,
        ending,
        "<h1>Another story</h1><p>Soon.</p>",
        "<p>More of it.</p>",
    ]
    second_article = ["Another story", "Soon.", "More of it."]
    page = "".join(f"<div class='part'>{part}</div>" for part in parts)
    assert main_text(page).split("\n") == ["Start", *BLOCKS[1:], "End", *second_article]


IN_ARTICLE_CASES = {
    **{
        name: (
            f"<section id='{name}'><h2>On it</h2><p>A word.</p></section>",
            ["On it", "A word."],
        )
        for name in (
            "related-work",
            "discussion",
            "side-effects",
            "social-history",
            "cookies",
        )
    },
    "named link": (
        "<p>Use <a href=/ class='search-link'>halving</a> here.",
        ["Use halving here."],
    ),
    "code": (
        "<pre>x = 1 <span class='hljs-comment'># why</span></pre>",
        ["x = 1 # why"],
    ),
    "linked cell": (
        "<table><tr><td><a href=/>France</a><td>67</table>",
        ["France", "67"],
    ),
    "linked items": (
        "<ul><li><a href=/>A long title of a paper</a> (2020)<li><a href=/>Another one</a></ul>",
        ["A long title of a paper (2020)", "Another one"],
    ),
    "long table": (
        "<table>" + "<tr><td><a href=/>France</a><td>67" * 200 + "</table>",
        ["France", "67"] * 200,
    ),
}


@pytest.mark.parametrize("case", IN_ARTICLE_CASES)
def test_keeps_article_content_that_resembles_boilerplate(case):
    part, lines = IN_ARTICLE_CASES[case]
    assert (
        main_text(f"{MENU}<article>{ARTICLE_HTML}{part}</article>").split("\n")
        == BLOCKS + lines
    )
    non_semantic_page = f"{MENU}<div>{ARTICLE_HTML}{part}{BODY}</div>{MENU}"
    assert main_text(non_semantic_page).split("\n") == BLOCKS + lines + BLOCKS[1:]


@pytest.mark.parametrize("paragraphs", [1, 4, 40])
def test_keeps_dense_sections_with_different_classes(paragraphs):
    page = f"{MENU}<div class='lead'>{ARTICLE_HTML}</div><div class='body'>{BOILERPLATE * paragraphs}</div>"
    assert main_text(page + MENU).split("\n") == BLOCKS + [prose(3, 60)] * paragraphs


def test_keeps_dense_text_without_boilerplate_hints():
    page = f"<div class='k1'>{BOILERPLATE}</div><div class='k2'>{ARTICLE_HTML}</div><div>{prose(4, 30)}</div>"
    assert main_text(MENU + page).split("\n") == [prose(3, 60), *BLOCKS, prose(4, 30)]


@pytest.fixture(scope="module")
def sample_pages(data_dir):
    return pq.read_table(data_dir / "sf0.001" / "pages.parquet")["html"].to_pylist()


def test_extraction_depends_on_smoothed_text_density(monkeypatch, sample_pages):
    pages = [LAYOUTS["unnamed"], LAYOUTS["table"], LAYOUTS["semantic"], *sample_pages]
    baseline = list(map(main_text, pages))
    monkeypatch.setattr(
        html_text, "smoothed", lambda values, lines: np.ones(len(lines))
    )
    assert not any(main_text(page) == text for page, text in zip(pages, baseline))
    monkeypatch.setattr(html_text, "smoothed", lambda values, lines: values)
    assert main_text(pages[0]) != baseline[0]


def reference_main_text(html):
    """Compute ``main_text`` by brute force over all line pairs, ancestors and thresholds."""
    lines = parse_visible_lines(html)

    def ancestors(block):
        return {block, *ancestors(block.parent)} if block else set()

    def common_ancestor_depth(left, right):
        return max(
            block.depth for block in ancestors(left.block) & ancestors(right.block)
        )

    def weight(i, j):
        tree_dist = (
            lines[i].depth
            + lines[j].depth
            - 2 * common_ancestor_depth(lines[i], lines[j])
        )
        return (
            math.exp(-(tree_dist**2 + ((i - j) / html_text.SPREAD) ** 2) / 2)
            if i != j
            else 1
        )

    def squared_error(threshold):
        samples = [(value, len(line.text)) for value, line in zip(density, lines)]
        centre = np.average(
            density, weights=[size * (v >= threshold) for v, size in samples]
        )
        return sum(size * (v - centre * (v >= threshold)) ** 2 for v, size in samples)

    ratios = html_text.compute_text_tag_ratios(lines)
    density = []
    for i in range(len(lines)):
        window = [j for j in range(len(lines)) if abs(i - j) <= html_text.REACH]
        density.append(
            np.average(ratios[window], weights=[weight(i, j) for j in window])
        )
    threshold = min(density, key=squared_error)
    selected = [i for i, value in enumerate(density) if value >= threshold]
    for i, j in list(pairwise(selected)):
        if common_ancestor_depth(lines[i], lines[j]) in (
            lines[i].depth,
            lines[j].depth,
        ):
            selected += [
                k for k in range(i + 1, j) if lines[k].mark is not MarkupHint.FURNITURE
            ]
    return "\n".join(lines[i].text for i in sorted(selected))


def test_main_text_matches_reference(sample_pages):
    article_pages = [
        f"{MENU}<div>{ARTICLE_HTML}{part}{BODY}</div>"
        for part, _ in IN_ARTICLE_CASES.values()
    ]
    for page in [*LAYOUTS.values(), *article_pages, *sample_pages]:
        assert main_text(page) == reference_main_text(page)


def test_keeps_article_section_titled_comments():
    text = main_text(
        f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>They start with a hash.</p></article>"
    )
    assert text.split("\n") == [*BLOCKS, "Comments", "They start with a hash."]


@pytest.mark.parametrize(
    "element", ["form", "div class='sidebar'", "div id='comments'"]
)
def test_boilerplate_only_page_returns_empty_text(element):
    assert (
        main_text(f"<nav>{MENU}</nav><{element}><h3>More</h3>{BOILERPLATE * 5}") == ""
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> a&amp;b&nbsp;\n&#233;<b>t</b>é <!-- no --><a href='/'>&lt;link&gt;</a>\t</p>"
    assert main_text(page) == "a&b été <link>"


def test_smoothing_and_clustering():
    assert smoothed(
        np.array([2.0]), parse_visible_lines("one")
    ).tolist() == pytest.approx([2.0])
    peak = smoothed(np.eye(61)[30], parse_visible_lines("<p>line" * 61))
    assert peak[26:35:4] * html_text.SPREAD == pytest.approx(
        [0.242, 0.399, 0.242], rel=0.01
    )
    assert find_cluster_threshold([0.0, 5.0, 1.0, 6.0, 0.5]) == 5.0
    assert find_cluster_threshold([3.0, 3.0]) == 3.0


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <li> <td> <br> <nav> <svg> <script> <a <b> </b> <![x "
            "<!-- <? < > & &#99999999999; text <p/> </body> <h1> <h2> </h2> Comments <header> "
            "<form>".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "bare"),
        (3, "u", "bare"),
        (4, "u", MENU),
    ]
    rows += [(5, "u", "<div>" * 5000 + "deep"), (6, "u", "<p>😀</p>" * 20_000)]
    rows += [(7, "u", f"&#{'9' * 5000};")]
    texts = ["", "", "bare", "bare", "", "deep", "\n".join("😀" * 20_000), "�"]
    pages = create_local_df(spark, rows, "page_id long, url string, html string")
    result = extract_main_text(pages.selectExpr("*", "1 AS text", "'own' AS n_chars"))
    assert_same_rows(
        result, [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    )
