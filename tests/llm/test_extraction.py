"""Tests for main text extraction from synthetic sites and malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.html_outline import Outline
from tallyhouse.session import create_small_dataframe
from tests.comparing import values
from tests.llm.corpora import generate_words, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic site templates. {title}, {first} and {second} form the article; {noise} and {chatter} vary per page.
TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">{noise}</div>
        <main><article><header><h1>{title}</h1></header><p>{first}<div class="ad">{noise}</div><p>{second}
        <footer>{noise}</footer></article><section id=comments><article>{chatter}</article></section></main>
        <aside>{chatter}</aside><form><label>Mail</label><button>Go</button></form><footer>{noise}</footer>""",
    "opaque": """<div class=a1><a href=/1>{noise}</a></div><div class=b2><div class=c3><h1>{title}</h1><p>{first}</p>
        <div class=k9>Sign up today and never miss another story from our desk</div><p>{second}</p></div>
        <div class=d4><p>{noise}</div></div><div class=e5>Copyright The Site, all pages alike</div>""",
    "nameless": """<div><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div><div><h1>{title}</h1>
        <div><p>{first}</p><ul><li>{second}</ul></div></div><div><div>{chatter}</div></div><div>Imprint</div>""",
    "tables": """<table><tr><td><a href=/>{noise}</a><td><h2>{title}</h2>{first}<br>{second}<td>{noise}
        <tr><td>The same line under every page</table>""",
    "wrapped": """<form><div class="sidebar-layout has-comments"><div class=post><h1>{title}</h1>
        <section>{first}</section><section>{second}</section></div><div class=sidebar>{noise}</div></div></form>""",
    "manual": """<div class=site-header>{noise}</div><main><h2 id="related-work">{title}</h2><p>{first}
        <pre><span class=comment>{second}</span></pre></main>""",
    "boilerplate": """<div>{legal}</div><div><h2>{title}</h2><p>{first}<p>{second}</div>""",
    "teasers": """<div><h1>{title}</h1><p>{first}<p>{second}</div>
        <div><article><a href=/>{noise}</a></article></div>""",
    "logo": """<div><h1>The Site</h1></div><div>{noise}</div>
        <article><h2>{title}</h2><p>{first}<p>{second}</article>""",
    "camel": """<article><h1>{title}</h1><p>{first}<div class=adBox>{noise}</div><div class=kXAdQz>{second}</div>
        <label>{noise}</label><DIV ID=CommentList>{chatter}</DIV></article>""",
    "permalink": """<article><header><h1><a href=/self>{title}</a></h1></header><p>{first}<p>{second}</article>""",
    "anchors": """<article><h1>{title}</h1><section id=binary-search>{first}</section>
        <section id=related-work>{second}</section><section id=reader-comments>{chatter}</section></article>""",
}


def make_page(site: str, page_id: int) -> tuple[str, str]:
    lengths = {"title": 5, "first": 60, "second": 15, "noise": 8, "chatter": 90}
    parts = {
        name: " ".join(generate_words(10 * page_id + i, length))
        for i, (name, length) in enumerate(lengths.items())
    }
    page = TEMPLATES[site].format(**parts, legal=" ".join(generate_words(-1, 300)))
    return page, "{title} {first} {second}".format(**parts)


@pytest.fixture(scope="module")
def extracted_sites(spark) -> dict[tuple[int, str], str]:
    pages = [
        (page_id, f"https://{site}.example/", make_page(site, page_id)[0])
        for site in TEMPLATES
        for page_id in range(6)
    ]
    return {
        (page_id, url): text
        for page_id, url, text in extract_main_text(
            create_small_dataframe(spark, pages, PAGE_SCHEMA)
        ).collect()
    }


@pytest.mark.parametrize("site", TEMPLATES)
def test_extracts_only_article_text(extracted_sites, site):
    for page_id in range(6):
        assert (
            extracted_sites[page_id, f"https://{site}.example/"]
            == make_page(site, page_id)[1]
        )


def test_edge_case_rows(spark):
    words = generate_words(1, 100_000)
    pages = [
        *[
            (1, "https://a.example", None),
            (2, "https://a.example", ""),
            (3, None, "bare text"),
        ],
        *[(4, "no host", "<nav>Home</nav><footer>End</footer>")],
        *[(5, "https://b.example", "<p>twice"), (5, "https://b.example", "<p>twice")],
        *[
            (6, "https://c.example", "<p>".join(words)),
            (7, "https://d.example", "<div>" * 3_000 + "deep"),
        ],
        *[(None, None, "<p>no id")],
    ]
    result_df = extract_main_text(
        add_conflicting_columns(
            create_small_dataframe(spark, pages, PAGE_SCHEMA), "text", "layout", "site"
        )
    )
    expected = [
        "",
        "",
        "bare text",
        "",
        "twice",
        "twice",
        " ".join(words),
        "deep",
        "no id",
    ]
    assert [text for *_, text in values(result_df)] == expected
    assert extract_main_text(create_small_dataframe(spark, [], PAGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("soup", "blocks"),
    [
        ("<p>un<b>bro</b>ken \n and<br>apart<P>next", ["unbroken and apart", "next"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642; &bogus; 1 < 2",
            ["<p> &amp; é🙂 &bogus; 1 < 2"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        ("<p title='a > b' data-x=\"<p>\">text<img alt=it's>", ["text"]),
        ("<div><b>one<p>two</b> three</div>four", ["one", "two three", "four"]),
        ("kept<script>never closed", ["kept"]),
        ("kept<a href='never closed", ["kept"]),
    ],
)
def test_parses_malformed_html(soup, blocks):
    assert [text for _, text, _ in Outline(soup).blocks] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("p div li ul td tr table a b nav button br".split()).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} class=ad>", f"<{tag}/>"]
            )
        )
    )
)
def test_preserves_text_for_any_tag_sequence(tags):
    markup = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert " ".join(text for _, text, _ in Outline(markup).blocks) == " ".join(
        f"w{i}" for i in range(len(tags))
    )
