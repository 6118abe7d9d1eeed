"""Test main-text extraction on synthetic pages with known article text."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.html_pages import Page
from driftline.llm.queries import page_texts
from driftline.llm.site_templates import MAX_BROADCAST_TEMPLATES, extract_main_text
from tests.llm.support import prose, read_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def build_page_without_markers(page_id, *paragraphs):
    """Build a page whose boilerplate can only be identified by its repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"""<div class="a"><div>The Daily Example</div><div>Offer {page_id % 3}: {prose(page_id % 3, 10)}</div></div>
        <div class="b">{body}<p>Thanks for reading.</p></div><div class="c">All rights reserved.</div>"""


def test_job_extracts_article_text(spark, corpus):
    def extract_article(html):
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("<article>(.*)</article>", html, re.S)[1]
                )
            ).split()
        )

    texts = {
        (row["page_id"], row["url"]): extract_article(row["html"])
        for row in read_rows(corpus, "pages")
    }
    expected = [
        (*page_key, text, len(text)) for page_key, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            page_texts(spark, corpus), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_templates", [MAX_BROADCAST_TEMPLATES, 0])
@pytest.mark.usefixtures("nothing_is_small")
def test_removes_site_boilerplate_but_keeps_duplicated_and_quoted_articles(
    spark, broadcast_templates
):
    articles = [[prose(n)] for n in range(12)]
    articles += [[prose("quoted"), prose(-n)] for n in range(1, 7)] + [
        [prose("copied")]
    ] * 200
    rows = [
        (n, f"https://Site.test/{n}", build_page_without_markers(n, *article))
        for n, article in enumerate(articles)
    ]
    other_site_rows = [
        (-1, "https://other.test/", "<div>All rights reserved.</div>"),
        (-2, None, "<div>No host.</div>"),
    ]
    edge_case_rows = [(None, "https://site.test/empty", None), rows[0]]

    texts_df = extract_main_text(
        pages(spark, rows + other_site_rows + edge_case_rows),
        broadcast_templates=broadcast_templates,
    )
    expected = [(n, " ".join(article), 4) for n, article in enumerate(articles)]
    assert collect_sorted_rows(texts_df, "page_id", "text", "n_template_blocks") == [
        (None, "", 0),
        (-2, "No host.", 0),
        (-1, "All rights reserved.", 0),
        expected[0],
        *expected,
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        (
            "no  markup,\n1 < 2 &amp; caf&eacute;&#33; &lt;b&gt; &am",
            "no markup, 1 < 2 & café! <b> &am",
        ),
        ("<P>un<b>broken<P>one<BR>two</p></p></div>three", "unbroken one two three"),
        (
            '<title>T</title><script>"</p>"</script><!-- <p>x --><p title="a>b">kept<style>p{}',
            "kept",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>kept</p><aside>s</aside><form>f</form><footer>f",
            "kept",
        ),
        (
            '<p>a <span class="ad">buy</span> b<div id="cookieNotice">c</div><p hidden>d</p><p class="head">e',
            "a b e",
        ),
        (
            '<main><p>kept</p><div class="comments"><article>first!</article></div></main><p>beside',
            "kept",
        ),
        (
            "<p>beside<article><header><h1>Title</h1>by me</header><p>body</article>",
            "Title body",
        ),
        (
            '<form><div class="sidebar-layout"><h1>Title</h1><p>body</p></div></form>',
            "Title body",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/x">News</a></div><div><p>see <a href="/">this</a>',
            "see this",
        ),
        (
            "<div><p>text<ul><li>one<li><a href=x>two</a></ul><table><tr><td>a<td>b</table>",
            "text one two a b",
        ),
        ("<nav><a href=x>unclosed<main><p>kept", "kept"),
        ("<p>cut <a href=", "cut"),
        (
            "<article><h1>Title</h1><p>body<ul><li><a href=x>more</a><li><a href=y>news</a></ul></article>",
            "Title body",
        ),
        (
            "<div><h1>Title</h1><p>the longer body</div><div><p>a comment</div>",
            "Title the longer body",
        ),
        (
            "<div><h1>A very long title</h1><p>lead</div><div><p>the body</div>",
            "A very long title lead the body",
        ),
        (
            "<section><h1>Title</h1><p>first part</section><section><p>end</section>",
            "Title first part end",
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).main_text()[0] == text


def test_removes_unmarked_comments_longer_than_article():
    body, comments = (
        [prose((kind, n), n_words) for n in range(3)]
        for kind, n_words in (("body", 30), ("comment", 300))
    )
    html = f"<div><h1>Title</h1><p>{'<p>'.join(body)}</div><div><p>{'<p>'.join(comments)}</div>"
    assert Page(html).main_text()[0] == " ".join(["Title", *body])


def test_removes_container_with_boilerplate_heading():
    page = Page(
        "<div><p>the article itself</div><div><h3>Your replies</h3><p>first!</div>"
    )
    headings = [element for element, _ in page.subtrees() if element.tag == "h3"]
    assert page.main_text(headings) == ("the article itself", 2)


@pytest.mark.parametrize(
    "piece", ["<div>w ", "<p>w</p>", "</i></div>w ", "< w", "<span class=x>w "]
)
def test_parses_long_and_deeply_nested_pages_without_truncation(piece):
    assert Page(piece * 50_000).main_text()[0].count("w") == 50_000


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"& !-",
                "p",
                "a",
                "li",
                "nav",
                "main",
                "svg",
                "script",
                "&#",
                "9" * 5_000,
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_parses_arbitrary_strings(fragments):
    text, _ = Page("".join(fragments)).main_text()
    assert text == " ".join(text.split())
