"""Tests for main text extraction on synthetic pages with semantic, non-semantic and malformed HTML."""

import random
import time
from collections import Counter
from html import escape
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.html_blocks import extract_blocks
from ringfence.llm.main_text import (
    BAD,
    GOOD,
    LIKELY,
    SHORT,
    BlockRules,
    extract_main_text,
    classify_blocks,
    resolve_undecided_blocks,
)

SENTENCE = "The miller went to the river, and it was the first of many walks that he took in the spring."
KEYWORDS = " ".join(["cheap flights hotels rentals cruises"] * 8)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)


def long(name):
    return " ".join([name, *[SENTENCE] * 3])


def kept(html):
    blocks = extract_blocks(html)
    return [
        block.text
        for block, keep in zip(
            blocks,
            resolve_undecided_blocks(blocks, classify_blocks(blocks, BlockRules())),
        )
        if keep
    ]


def extract_block_texts(html):
    return [block.text for block in extract_blocks(html)]


ARTICLE = f"""
<h1>The mill</h1><p>A lead.</p><p>{long("One")} See <a href=/x>this</a>.</p>
<h2>Later</h2><ul><li>flour<li>bran</ul><p>{long("Two")}</p><p>The end.</p>
"""
PARAGRAPHS = [
    "The mill",
    "A lead.",
    f"{long('One')} See this.",
    "Later",
    "flour",
    "bran",
    long("Two"),
    "The end.",
]
LAYOUTS = {
    "semantic": f"""
        <header><h1>Site</h1><p>{long("Motto")}</p></header><nav>{MENU}</nav>
        <main><article>{ARTICLE}<aside>{long("Aside")}</aside><footer>Filed under mills</footer></article>
        <section id="comments"><article><h1>Re</h1><p>{long("Comment")}</p></article></section></main>
        <div>{long("Unnamed")}</div><form><label>{SENTENCE}</label><input></form><footer>{long("Footer")}</footer>""",
    "named": f"""
        <div id=topNav>{MENU}</div><div class='box cookie-notice'><p>{long("Cookies")}</p></div>
        <div class="page has-sidebar"><div class="text">{ARTICLE}<div class="ad_slot">{SENTENCE}</div>
        <p><span class="sponsored">Buy now</span></p></div><div class="sidebar"><p>{long("Side")}</p></div></div>
        <div class="comment-list"><p>{long("Comment")}</p></div><div role="contentinfo">{long("Footer")}</div>""",
    "unnamed": f"""
        <div>{MENU}</div><div>{SENTENCE}</div><div>{ARTICLE}</div><div>Buy now</div>
        <div><h3>More</h3>{MENU}<p>{KEYWORDS}</p></div>
        <div><h3>2 Comments</h3><div><p>{long("Comment")}</p></div></div><div>© Mill. {SENTENCE}</div>""",
    "meaningless names": f"""
        <div class=x1>{long("Cookies")}</div><div class=x2><div class=x3>{ARTICLE}</div>
        <div class=x4><b>Ann</b><p>{SENTENCE}</p></div></div>""",
    "prose beside": f"<div class=x1>{ARTICLE}</div><div class=x2><h3>About</h3><p>{long('Side')}</p></div>",
    "prose before": f"<div><p>{long('Notice')}</p></div><div>{ARTICLE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now<tr><td>© Mill</table>",
    "wrapped": f"<form><div class='content-sidebar-wrap'>{MENU}<main>{ARTICLE}</main></div></form>",
    "titled outside": ARTICLE.replace("</h1>", "</h1><article>")
    + f"</article><div>{long('Unnamed')}</div>",
    "titled apart": "<article><header><h1><a href=/>The mill</a></h1></header>"
    + ARTICLE.partition("</h1>")[2],
    "wrapper named after its sidebar": f"""
        <div id=header><h1>Site</h1></div><div class=content-sidebar-wrap><div>{ARTICLE}</div>
        <div class=sidebar><p>{long("Side")}</p></div></div>""",
    "article named after its comments": f"<div>{MENU}</div><article class='post comments-open'>{ARTICLE}</article>",
    "comments that outweigh it": f"<div>{ARTICLE}</div><div id=comments><h2>Your say</h2>{f'<p>{long("Re")}' * 9}",
    "lesser title": f"""
        <header><h1>Site</h1></header><div class='layout sidebar-left'><div class=x1>{ARTICLE.replace("h1", "h2")}</div>
        <div class=x2><p>{long("Side")}</p></div></div>""",
    "header of a post": f"<div class=post><header>{ARTICLE.replace('</h1>', '</h1></header>')}</div>",
    "unnamed comments in main": f"<main><article>{ARTICLE}</article><div><b>Ann</b><p>{long('Re')}</div></main>",
    "headed comments inside": f"<article>{ARTICLE}<section><h2>9 Comments</h2>{f'<p>{long("Re")}' * 9}</section>",
    "nested comments": f"<article>{ARTICLE}<div>{f'<article><p>{long("Re")}</article>' * 9}</div></article>",
    "teasers": f"<article>{ARTICLE}</article><article><h3><a href=/x>Next</a></h3><p>{long('Teaser')}</article>",
    "nested body": f"<article>{ARTICLE.replace('lead.</p>', 'lead.</p><article>')}</article></article>",
    "heading that links to itself": f"<article>{ARTICLE.replace('Later', '<a href=#later>Later</a>')}</article>",
    "labelled advert": f"<article>{ARTICLE.replace('<h2>', '<div>Advertisement</div><h2>')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_keeps_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p {}</style></head><body class='nav-open'>"
    assert kept(head + LAYOUTS[layout]) == PARAGRAPHS


def test_classifies_blocks_by_length_stop_words_and_link_density():
    cases = {
        long("Prose"): GOOD,
        SENTENCE: LIKELY,
        "It is of the mill.": SHORT,
        KEYWORDS[:100]: SHORT,
        KEYWORDS: BAD,
        f"<a href=/>{long('Linked')}</a> {SENTENCE}": BAD,
        f"<a name=top>{long('Anchored')}</a>": GOOD,
    }
    assert classify_blocks(
        extract_blocks("".join(f"<p>{case}" for case in cases)), BlockRules()
    ) == list(cases.values())
    custom_rules = BlockRules(stop_words=frozenset(["cheap", "hotels"]))
    assert classify_blocks(
        extract_blocks(f"<p>{KEYWORDS}<p>{long('Prose')}"), custom_rules
    ) == [GOOD, BAD]


def test_short_sibling_blocks_inherit_labels_from_adjacent_blocks():
    link = "<a href=/>Link</a>"
    lines = [
        link,
        "lost",
        SENTENCE,
        long("One"),
        "between",
        long("Two"),
        "dropped",
        link,
        f"Alone: {SENTENCE}",
        link,
    ]
    assert kept("".join(f"<p>{line}" for line in lines)) == lines[2:6]


def test_keeps_short_article_and_extracts_nothing_from_boilerplate_page():
    assert kept(
        f"<div>{MENU}</div><div><h1>Rain</h1><p>It fell.</div><div>Buy now</div>"
    ) == ["Rain", "It fell."]
    assert (
        kept(f"<nav>{MENU}</nav><div>Not found</div><footer>{long('Footer')}</footer>")
        == []
    )


def test_untagged_article_can_extend_beyond_title_container():
    extra_section = f"<section><h2>More</h2><p>{long('Three')}</p></section>"
    sections = f"<section>{ARTICLE}</section><div>{MENU}</div>{extra_section}"
    assert kept(sections) == [*PARAGRAPHS, "More", long("Three")]
    head = f"<h1>The mill</h1><p>{long('Lead')}"
    body = f"<p>{long('One')}<p>{long('Two')}"
    split_page = f"<div class=x1><div class=x2>{head}</div><div class=x3>{body}</div></div><div>{long('Side')}</div>"
    assert kept(split_page) == ["The mill", *map(long, ("Lead", "One", "Two"))]


def test_untagged_article_keeps_code_and_drops_adjacent_keywords():
    page = f"<div>{MENU}</div><div class=x1>{ARTICLE}<pre>{KEYWORDS}</pre></div><div><p>{KEYWORDS}</p></div>"
    assert kept(page) == [*PARAGRAPHS, KEYWORDS]


def test_tagged_article_keeps_code_and_duplicate_blocks():
    assert kept(f"<article><p>Same<p>Same<pre>{KEYWORDS}</pre></article>") == [
        "Same",
        "Same",
        KEYWORDS,
    ]


def test_article_keeps_highlighted_code_and_responses_section():
    code = "<pre><span class='token comment'># grind the flour</span> go()</pre>"
    page = f"<article>{ARTICLE}{code}<h2>Responses</h2><p>None came.</article>"
    assert kept(page) == [
        *PARAGRAPHS,
        "# grind the flour go()",
        "Responses",
        "None came.",
    ]


def test_non_english_page_with_title_is_classified_without_stop_words():
    paragraphs = [
        "春天河水很高，镇上的人们搬到山上。" * 15,
        "他们在那里住了一个星期。" * 20,
        "完。",
    ]
    article = "<h1>河</h1>" + "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    assert kept(
        f"<div>{MENU}</div><div class=x1>{article}</div><div>{SENTENCE}</div>"
    ) == ["河", *paragraphs]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\tb&nbsp;&amp;lt; &#x1F600;&eacute;&copy &bogus; </p>",
            ["a b &lt; 😀é© &bogus;"],
        ),
        (
            "un<b>bro</B>ken<br>line<br/> <BR>next<hr>last",
            ["unbroken line", "next", "last"],
        ),
        (
            'a<script>x = "</p><p>"</script >b<!-- <p> -->c<a title="x>y" href=/a/>d</a>',
            ["abcd"],
        ),
        ("<p><b>open<br><p>next</i></div> 1 < 2", ["open", "next 1 < 2"]),
        (
            "a<span hidden>b<span>c</span>d</span>e<div style='display: none'><p>f</div><svg/>g",
            ["ae", "g"],
        ),
        ("<p hidden><b>a<p>b<select><option>c</select>", ["b"]),
        ("\N{BYTE ORDER MARK}a<?php b ?><![CDATA[c]]><style>never closed", ["a"]),
        (
            f"&#{'0' * 5000}65;&#{'9' * 5000};<p class='never closed",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=range(8),
)
def test_strips_markup_and_normalises_text(html, expected):
    assert extract_block_texts(html) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="\N{BYTE ORDER MARK}"))
    )
)
def test_escaped_paragraphs_round_trip(paragraphs):
    expected = [
        " ".join(paragraph.split()) for paragraph in paragraphs if paragraph.split()
    ]
    assert (
        kept(
            "<article>"
            + "".join(f"<p>{escape(paragraph)}</p>" for paragraph in paragraphs)
        )
        == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_undecided_block_resolution_matches_brute_force(seed):
    rng, paths = random.Random(seed), []

    def build_random_html(path):
        if len(path) > 4 or (path and rng.random() < 0.4):
            tag = rng.choice(["p", "pre"])
            paths.append((path[:-1], tag))
            return f"<{tag}>text</{tag}>"
        return (
            "<div>"
            + "".join(
                build_random_html([*path, child]) for child in range(rng.randint(1, 4))
            )
            + "</div>"
        )

    def max_path_similarity(i, candidates):
        similarities = (
            (len(commonprefix([paths[i][0], paths[j][0]])), paths[j] == paths[i])
            for j in candidates
        )
        return max(similarities, default=())

    def is_kept(i):
        if labels[i] != SHORT:
            return labels[i] == GOOD
        nearest_per_side = [
            [j for j in side if labels[j] != SHORT][:1]
            for side in (range(i, -1, -1), range(i, len(paths)))
        ]
        good_indices = [j for j, label in enumerate(labels) if label == GOOD]
        neighbours = sum(nearest_per_side, [])
        in_good_parent = any(
            commonprefix([paths[i][0], paths[j][0]]) == paths[j][0]
            for j in good_indices
        )
        is_closer_to_good = max_path_similarity(i, good_indices) > max_path_similarity(
            i, set(neighbours) - set(good_indices)
        )
        return len(set(neighbours) & set(good_indices)) == 2 or (
            in_good_parent and is_closer_to_good
        )

    blocks = extract_blocks(build_random_html([]))
    labels = rng.choices([GOOD, BAD, SHORT], [1, 1, 3], k=len(paths))
    assert resolve_undecided_blocks(blocks, labels) == [
        is_kept(i) for i in range(len(paths))
    ]


def test_pathological_html_takes_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<div>a",
        "<b>",
        "</b>",
        "<",
        "<a b='",
        "<!--",
        "<td>a",
        "&",
        "<p a a",
        "<script/>",
        "<p class=AAAA",
    ):
        kept(fragment * 30_000)
    kept(f"<div>{ARTICLE}</div>" + "<div>a" * 30_000)
    assert time.process_time() - start_time < 20


def test_returns_one_row_per_page(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p></p>"),
        (None, "<p>😀 " + long("One")),
        (5, f"<p>{long('Two')}" * 5_000),
    ]
    rows += [(6, LAYOUTS["unnamed"])] * 2
    conflicting_columns = {
        name: lit("junk") for name in ("text", "n_chars", "blocks", "fields")
    }
    pages = create_local_dataframe(
        spark, rows, "page_id long, html string"
    ).withColumns(conflicting_columns)
    expected = [
        "",
        "",
        "",
        f"😀 {long('One')}",
        "\n\n".join([long("Two")] * 5_000),
        *["\n\n".join(PARAGRAPHS)] * 2,
    ]
    result = (
        extract_main_text(pages)
        .select("page_id", "text", "n_chars", "fields")
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        (row[0], text, len(text), "junk") for row, text in zip(rows, expected)
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
