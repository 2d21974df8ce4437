"""Tests for main text extraction. All HTML pages are synthetic."""

import time

import pytest
from hypothesis import given, settings, strategies

from ledgerloom.llm.main_text import (
    _get_content_blocks,
    _Page,
    _score_containers,
    extract_main_text,
    main_text,
)
from tests.llm.support import (
    preserves_clashing_columns,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import values

ONE = prose(1, 40)
TWO = prose(2, 30)
OTHER = prose(3, 90)
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE = f"Title {ONE} Short. {TWO}"
LINKS = "".join(f"<li><a href='/{i}'>{prose(i, 6)}</a></li>" for i in range(30))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>{BODY}</article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main><aside>{OTHER}</aside>
        <footer>{OTHER}</footer>""",
    "named": f"""<div class="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div class="post"><h1>Title</h1>
        <div class="post-body">{BODY}</div></div><div id="sidebar"><p>{OTHER}</p></div></div>""",
    "nameless": f"<div><ul>{LINKS}</ul></div><div><h2>Title</h2>{BODY}</div><div>All rights reserved</div>",
    "long discussion": f"<div><h1>Title</h1>{BODY}</div><div class='k7'>{f'<div><p>{TWO}</p></div>' * 8}</div>",
    "own header": f"<div class='post'><div class='post-header'><h1>Title</h1></div>{BODY}</div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td>Imprint</table>",
    "split": f"<div><h1>Title</h1><div><p>{ONE}<p>Short.</div><div class='ad'>Buy!</div><div><p>{TWO}</div></div>",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{ONE}<span class="ad">Buy <b>now</b></span></p>
        <form><label>Mail</label><input><button>Go</button></form><p hidden>Hidden</p><p>Short.</p><ul>{LINKS}</ul>
        <div style="display: none">Hidden</div><section><p>{TWO}</p></section><footer>Tags</footer></article>""",
    "wrapped in a form": f"<form><div class='menu'>{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>",
    "line breaks": f"<div class='ad'>{OTHER}</div><div>Title<br>{ONE}<br><br>Short.<br/>{TWO}</div>",
    "unclosed": f"<nav><a href=x>Home</nav><article><h1>Title</h1><p><b>{ONE}<br><p>Short.<p>{TWO}<a href='",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = """<!DOCTYPE html><head><title>T</title><style>p {}</style><script>let end = "</p>";</script></head>"""
    assert (
        main_text(f"<html>{head}<body class='menu'><!-- <p>no</p> -->{LAYOUTS[layout]}")
        == ARTICLE
    )


CONTENT_FRAGMENTS = {
    f'<section id="social-impact"><h2>Impact</h2><p>{TWO}</p></section>': f"Impact {TWO}",
    '<h2 id="related-work">Related work</h2>': "Related work",
    '<h2 class="section-header">Method</h2>': "Method",
    '<div class="section-header"><h2>Method</h2></div>': "Method",
    '<p>It closed at <span class="share-price">12.50</span> today.</p>': "It closed at 12.50 today.",
    "<header><h2>Part two</h2><p>The lead.</p></header>": "Part two The lead.",
    '<div class="alert-warning"><p>Unplug the machine before you open it.</p></div>': (
        "Unplug the machine before you open it."
    ),
}
BOILERPLATE_FRAGMENTS = [
    f'<div class="comments-open"><p>{OTHER}</p><p>{OTHER}</p></div>',
    f'<ol class="commentlist"><li>{OTHER}<li>{OTHER}</ol>',
    f'<div id="disqus_thread"><p>{OTHER}</p></div>',
    '<div class="category-menu"><p>Sport</p><p>Travel and leisure</p><a href="/all">All of our categories</a></div>',
    f'<div class="related-posts"><h3>More</h3><p>{TWO}</p></div>',
]


@pytest.mark.parametrize("part", CONTENT_FRAGMENTS)
def test_keeps_content_despite_boilerplate_like_tag_class_or_id(part):
    assert (
        main_text(f"<article><h1>Title</h1>{BODY}{part}</article>")
        == f"{ARTICLE} {CONTENT_FRAGMENTS[part]}"
    )


@pytest.mark.parametrize("part", BOILERPLATE_FRAGMENTS)
def test_removes_comments_and_menus_inside_and_beside_article(part):
    for template in (
        "<article><h1>Title</h1>{}{}</article>",
        "<main><div><h1>Title</h1>{}</div>{}</main>",
    ):
        assert main_text(template.format(BODY, part)) == ARTICLE


def test_filters_siblings_inside_main_element():
    siblings = (
        f"<div><h1>Title</h1></div><div class='story'>{BODY}</div><div>Follow us</div>"
    )
    assert main_text(f"<main>{siblings}</main>") == ARTICLE
    assert (
        main_text(f"<main><div><h1>Title</h1>{BODY}</div><div>Follow us</div></main>")
        == ARTICLE
    )


def test_extracts_article_with_misleading_class_name():
    assert (
        main_text(
            f"<div><ul>{LINKS}</ul></div><div class='widget'><h2>Title</h2>{BODY}</div>"
        )
        == ARTICLE
    )


def reference_scores(page, blocks):
    """Compute each container's score with a recursive top-down traversal."""
    children = {
        element: [child for child in page.elements if child.parent is element]
        for element in page.elements
    }
    container_tags = (
        "body article aside div footer form header main nav section td".split()
    )

    def iter_subtree_blocks(element, depth=0, weight=1.0):
        yield from (
            (block, depth, weight) for block in blocks if block.element is element
        )
        for child in children[element]:
            yield from iter_subtree_blocks(
                child, depth + (child.tag in container_tags), weight * child.trust
            )

    def compute_cumulative_weight(element):
        return (
            element.trust * compute_cumulative_weight(element.parent) if element else 1
        )

    def compute_score(element):
        subtree_blocks = list(iter_subtree_blocks(element))
        raw_score = 0
        has_title = any(
            block.element.tag == "h1" and depth == 0
            for block, depth, _ in subtree_blocks
        )
        for (block_element, text, link_chars), depth, weight in subtree_blocks:
            multiplier = [1, 1 / 2, 1 / 4, 1 / 6, 0][min(depth, 4)] + 3 * (
                has_title and depth == 0 and block_element.tag != "h1"
            )
            block_score = min(len(text) / 25, 1) + text.count(",") + len(text) / 100
            raw_score += (
                multiplier * weight * block_score * (1 - link_chars / len(text))
            )
        link_density = sum(block.link_chars for block, *_ in subtree_blocks) / max(
            sum(len(block.text) for block, *_ in subtree_blocks), 1
        )
        return (
            raw_score
            * (1 - link_density)
            * compute_cumulative_weight(element)
            * (3 if element.is_marked_content else 1)
        )

    return [
        compute_score(element) if element.tag in container_tags else 0
        for element in page.elements
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_scores_match_recursive_reference(layout):
    page = _Page(
        f"<div><div>{''.join([*CONTENT_FRAGMENTS, *BOILERPLATE_FRAGMENTS])}<p>a, b, c</p></div></div>{LAYOUTS[layout]}"
    )
    blocks = _get_content_blocks(page)
    _score_containers(page, blocks)
    assert [element.score for element in page.elements] == pytest.approx(
        reference_scores(page, blocks)
    )


def test_long_page_is_not_truncated():
    paragraphs = [prose(seed, 20) for seed in range(5000)]
    assert main_text(
        f"<nav>{LINKS}</nav><div><p>{'<p>'.join(paragraphs)}</div>"
    ) == " ".join(paragraphs)


def test_handles_html_entities_whitespace_and_inline_markup():
    html = """<article><p title="a>b"> Fish &amp;\n\tchips&nbsp;&#x20AC;5 &lt;p&gt; 1 < 2, un<i>broken</i>
        <a href="/x">link</a>.</p><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre> e\n f </pre></article>"""
    assert main_text(html) == "Fish & chips €5 <p> 1 < 2, unbroken link. a b c d e f"


def test_comma_count_breaks_tie_between_equal_length_containers():
    without_commas = "word " * 40
    with_commas = "one, " * 40
    assert (
        main_text(
            f"<div><div><p>{without_commas}</p></div></div><div><div><p>{with_commas}</p></div></div>"
        )
        == with_commas.strip()
    )


@pytest.mark.parametrize(
    "piece", "<div>x|<ul><li>x|<a |<!--|</p>|<p a='|<svg>|&#1|9|<p>x, y".split("|")
)
def test_pathological_html_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    main_text("&#" + piece * 20_000)
    assert time.process_time() - start_time < 5


HTML_FUZZ_TOKENS = [
    " ",
    *"< > </ / p div body li article h1 svg a script ' = & x".split(),
]


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.sampled_from(HTML_FUZZ_TOKENS)))
def test_malformed_html_yields_whitespace_normalized_text(tokens):
    text = main_text("".join(tokens))
    assert text == " ".join(text.split())


def test_handles_null_empty_and_duplicate_pages_and_clashing_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (4, "é😀"),
        (4, "é😀"),
        (None, LAYOUTS["semantic"]),
    ]
    pages_df = with_clashing_columns(
        table(spark, "page_id long, html string", rows), "text", "n_chars"
    )
    extracted_df = extract_main_text(pages_df)
    assert values(extracted_df, "page_id", "text", "n_chars") == [
        (None, ARTICLE, len(ARTICLE)),
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (4, "é😀", 2),
        (4, "é😀", 2),
    ]
    assert (
        preserves_clashing_columns(extracted_df, pages_df)
        and extract_main_text(pages_df.limit(0)).isEmpty()
    )
