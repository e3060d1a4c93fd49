"""Tests for main-text extraction from synthetic HTML pages."""

import pytest

from curbside.llm.extraction import main_text
from tests.llm.support import apply_to_texts

FIRST_PARAGRAPH = "The ferry left at dawn, as it always did, and the harbour was quiet again until the gulls came back."
SECOND_PARAGRAPH = "By noon the wind had turned, the nets were dry, and nobody on the pier could remember who had won the argument."
COMMENT_TEXT = (
    "Well, I was there, and honestly, truly, it was not like that at all, whatever they say, so there. "
    * 4
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">A story, with a long, long title, number {n}</a>'
    for n in range(9)
)

PAGES = {
    "furniture by tag": (
        f"<head><title>t</title><style>p{{}}</style><script>x='</p>'</script></head><header><p>{COMMENT_TEXT}</header>"
        f"<nav>{COMMENT_TEXT}</nav><article><h1>Ferry</h1>{BODY}<aside>{COMMENT_TEXT}</aside><form><p>{COMMENT_TEXT}</form></article>"
        f"<footer>{COMMENT_TEXT}</footer>",
        ["Ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "furniture by name": (
        f'<div class="cookieBanner">{COMMENT_TEXT}</div><div class="post has-sidebar">{BODY}<div class="ad">{COMMENT_TEXT}</div>'
        f'<p hidden>{COMMENT_TEXT}</p></div><section id="comments"><article><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</article></section>',
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "no names at all": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}<p>End.</p></div><div>© 2022</div>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, "End."],
    ),
    "an article in siblings": (
        f'<div><h2>Ferry</h2><div class="x">{BODY}</div><div><ul>{LINKS}</ul></div><div class="x"><p>End.</div></div>',
        ["Ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "End."],
    ),
    "meaningless names": (
        f'<div class="c1"><p>We use cookies.</div><div class="c2">{BODY}</div><div class="c3"><p>Nice, thanks.</div>',
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "divisions as paragraphs": (
        f"<div><div>{FIRST_PARAGRAPH}</div><div>End.</div></div><div>© 2022</div>",
        [FIRST_PARAGRAPH, "End."],
    ),
    "double line breaks": (
        f"<div>{FIRST_PARAGRAPH}<br>\n<br/>{SECOND_PARAGRAPH}</div>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "sections, lists and quotations": (
        f"<article><section><h2>A</h2>{BODY}</section><section><ul><li>b<li>c</ul><blockquote>d</blockquote></section>"
        f"<ul>{LINKS}</ul></article>",
        ["A", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "b", "c", "d"],
    ),
    "a table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Weather: fine<tr><td>© 2022</table>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a form around the whole page": (
        f"<form><h1>Ferry</h1>{BODY}<button>Go</button></form>",
        ["Ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "inline markup and references": (
        "<article><p><b>Fish &amp;\n\t chi</b>ps<br>&#233;&lt;p&gt; <!-- no -->"
        "<a href=x>on</a> the quay<p><i>open</article>",
        ["Fish & chips é<p> on the quay", "open"],
    ),
    "broken markup": (
        f"</div></p><![odd[ x ]]><div>{BODY}</span></body><p",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "the first of equals": (
        "<section><div><p>a</div>b</section><center><div><p>c</div>d</center>",
        ["a", "b"],
    ),
    "very deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, [FIRST_PARAGRAPH]),
    "very deep lists": ("<ul><li>x" * 20_000, ["x"] * 20_000),
    "very long references": (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"]),
    "very long": (
        f"<article>{BODY * 10_000}</article>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000,
    ),
    "plain text": ("just words", ["just words"]),
    "only a menu": (f"<ul>{LINKS}</ul>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    return dict(
        zip(
            PAGES,
            apply_to_texts(spark, main_text, [html for html, _ in PAGES.values()]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == "\n".join(PAGES[name][1])


def test_empty_input_returns_no_rows(spark):
    assert apply_to_texts(spark, main_text, []) == []
