"""Tests for article extraction from HTML. All pages are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beanmart.llm.html_extraction import extract_article
from tests.llm.corpora import prose

ONE = prose(1, 60)
TWO = prose(2, 50)
OTHER = prose(3, 200)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f'<li><a href="/{i}">{prose(i, 9)}</a></li>' for i in range(20))
COMMENT_WITH_AUTHOR = (
    f"<li><div><b>Reader Seven</b> says:</div><div><p>{OTHER}</p></div></li>"
)
COMMENT_WITH_REPLY_LINK = f'<div class="x7"><p>{OTHER}</p><a href="#">Reply</a></div>'
NOTICE = prose(4, 35)

# In every layout, the expected article is the two paragraphs ONE and TWO.
LAYOUTS = {
    "semantic tags": f"<header>{OTHER}</header><article>{BODY}</article><aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "classes": f'<div class="cookieNotice">{OTHER}</div><div>{BODY}</div><div id="right-sidebar"><p>{OTHER}</p></div>',
    "no hints at all": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><p>Imprint</p></div>",
    "longer comments": f'<main><article>{BODY}</article><div id="comments"><article>{OTHER}</article></div></main>',
    "comments known by their heading": f"<div>{BODY}</div><div><h3>12 Comments</h3><p>{OTHER}</p></div>",
    "comments known by their bylines": f"<div>{BODY}</div><div><ol>{COMMENT_WITH_AUTHOR * 3}</ol></div>",
    "comments known by their links": f"<article>{BODY}{COMMENT_WITH_REPLY_LINK * 2}</article>",
    "notice known by its button": f"<div><p>{NOTICE}</p><button>Accept</button></div><div>{BODY}</div>",
    "invitation beside a form": f"<div>{BODY}</div><div><p>{NOTICE}</p><form><input></form></div>",
    "footer known by its sign": f"<div>{BODY}</div><div><p>&copy; 2020 {NOTICE}</p></div>",
    "content in a layout class": f'<div class="page sidebar-left"><div id="content">{BODY}</div></div><p>Imprint</p>',
    "content in a form": f'<form><div class="story">{BODY}</div><div class="sidebar">{OTHER}</div></form>',
    "content class in a sidebar": f'<div>{BODY}</div><div id="left-sidebar"><div class="content">{ONE}</div></div>',
    "teaser in a sidebar": f'<div id="left-sidebar"><article>{OTHER * 9}</article></div><div id="post">{BODY}</div>',
    "headline in the header of main": f"<main><header><h1>{ONE}</h1><p>By Nobody</p></header><p>{TWO}</p></main>",
    "headline in a header": f"<article><header><h1>{ONE}</h1><p>By Nobody</p></header><p>{TWO}</p></article>",
    "clutter within": f'<article><p>{ONE}</p><div class="ad">Buy</div><form>Mail</form><ul>{LINKS}</ul><p>{TWO}',
    "hidden text": f'<div>{BODY}<p hidden>{OTHER}</p><span style="display: none">{OTHER}</span></div>',
    "scripts": f'<title>T</title><div>{BODY}<script>"</p>{OTHER}"</script><style>p {{}}</style><!-- x --></div>',
    "siblings": f"<div><div><p>{ONE}</p></div><div><ul>{LINKS}</ul></div><div><p>{TWO}</p></div></div><p>Bye</p>",
    "sections": f"<article><section><div><p>{ONE}</p></div></section><section><p>{TWO}</p></section></article>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br>{TWO}</table>",
    "wrapper named after the layout": f'<div class="sidebar-layout"><main>{BODY}</main><nav>{OTHER}</nav></div>',
    "topics as classes": f'<article class="post tag-social has-comments">{BODY}</article>',
    "unclosed and stray tags": f"<nav><ul><li>Home<li>News</nav></span><div><p><b>{ONE}<p>{TWO}</b></i>",
    "deep nesting": "<div>" * 5000 + BODY,
    "no markup": f"{ONE}\n\n{TWO}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]) == f"{ONE} {TWO}"


def test_handles_entities_whitespace_and_short_blocks():
    html = """<form><article><h1> Caf&eacute; &amp;amp; more </h1><p>un<i>bro</i>ken&nbsp;&#x1F600;\n\t&lt;b&gt;</p>
        <ul><li>one<li><a href="/">two</a></ul>loose<hr>end</article></form>"""
    assert extract_article(html) == "Café &amp; more unbroken 😀 <b> one two loose end"


def test_keeps_headings_and_code_between_article_sections():
    middle = '<h2 id="related-work">Related work</h2><div>Buy</div><pre>x <span class="comment"># one</span></pre>'
    html = f"<p>Hello</p><div>{BODY}</div>{middle}<div><p>{TWO}</p></div><h2>Elsewhere</h2>"
    assert extract_article(html) == f"{ONE} {TWO} Related work x # one {TWO}"


def test_attributed_quotes_are_not_treated_as_comments():
    quotes = f"<blockquote><p>Ana wrote:</p><p>{ONE}</p></blockquote><p>Li says:</p><p>{TWO}</p>"
    assert extract_article(f"<div>{quotes * 2}</div>") == " ".join(
        [f"Ana wrote: {ONE} Li says: {TWO}"] * 2
    )


def test_handles_very_long_numeric_character_references():
    assert (
        extract_article(f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#0;")
        == "A \ufffd \ufffd"
    )


def test_long_article_is_not_truncated():
    paragraphs = [prose(seed, 40) for seed in range(3000)]
    assert extract_article("<article><p>" + "<p>".join(paragraphs)) == " ".join(
        paragraphs
    )


@pytest.mark.parametrize(
    "html",
    [
        "",
        "<html></html>",
        f"<nav>{ONE}</nav><footer>{TWO}</footer>",
        f"<ul>{LINKS}</ul>",
    ],
)
def test_page_without_article_returns_empty_string(html):
    assert extract_article(html) == ""


TAGS = [
    "p",
    "div",
    "a href=x",
    "b",
    "li",
    "td",
    "tr",
    "nav",
    "main",
    "article",
    "h1",
    "script",
    "span class=ad",
]
HTML_FRAGMENTS = [
    "word",
    " ",
    "<",
    "<![x[",
    "<!--",
    "&#",
    "&#x110000;",
    "<?",
    ">",
    "<br/>",
    "<p/>",
]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
            ]
        ),
        max_size=40,
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_article("".join(fragments))
    assert text == " ".join(text.split())
