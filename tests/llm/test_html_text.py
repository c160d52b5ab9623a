"""All pages and sites in these tests are synthetic."""

import html
import re

import pytest

from changeloom.llm.html_outline import Outline
from changeloom.llm.html_text import extract_main_text, extract_page_text
from changeloom.llm.queries import extract_page_texts
from tests.builders import collect_multiset, make_df
from tests.llm.corpora import with_conflicting_columns, stored

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a  <b>b</b>\n c<p>d&amp;&#233;&lt;p&gt;<br>e", "a b c\nd&é<p>\ne"),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><STYLE>p{}</STYLE>a < b',
            "a < b",
        ),
        (
            '<p title="a>b">in<span>line</span> <button>Buy</button></p></div>after',
            "inline\nafter",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            '<div class="ad">x</div><div id="cookie-notice">x</div><p class="has-ads">a',
            "a",
        ),
        (
            "<p>teaser<main><p>x<article><header><h1>T</h1><p>by</header><p>a</article>",
            "T\na",
        ),
        (
            '<article>a<div class="comments"><article>rude</article></div></article>',
            "a",
        ),
        ('<p>a</p><section id="comments"><article>rude</article></section>', "a"),
        ("<form><nav>n</nav><main><p>a<footer>f</footer></main></form>", "a"),
        ("<ul><li><a>Home</a> |<li><a>About</a></ul><p>see <a>this</a>", "see this"),
        (
            '<ul><li class="promo">x<li>a</ul><p hidden>x<p>b<p style="display: none">x',
            "a\nb",
        ),
        ("<p>a<script>never closed", "a"),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_page_text(Outline(page)) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<!--", '<a b="', "<", "<script "]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert extract_page_text(Outline("<p>a</p>" + piece * 100_000)).startswith("a")


def test_decodes_very_long_numeric_character_references():
    page = f"<p>&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000};&#x{'f' * 5000};"
    assert extract_page_text(Outline(page)) == "\ufffdA\ufffd\ufffd"


def test_removes_boilerplate_subtrees_per_host(spark, either_join):
    def make_page(page_id):
        header = f'<div class="x{page_id}"><p>Welcome</p><p>Since 1999</p></div>'
        return f"{header}<div><p>Story <b>of</b> {page_id}</p></div><p>Imprint</p>"

    rows = [
        (page_id, f"https://A.example:80/{page_id}", make_page(page_id))
        for page_id in range(5)
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [*rows, (5, "https://b.example/", make_page(5))]
    )
    assert collect_multiset(
        extract_main_text(pages_df), "page_id", "text"
    ) == collect_multiset(
        [(page_id, f"Story of {page_id}") for page_id in range(5)]
        + [(5, "Welcome\nSince 1999\nStory of 5\nImprint")]
    )


def test_removes_section_boilerplate_outside_articles_on_large_host(spark, either_join):
    sections = [
        (100, "<div>Sports desk</div><p>Match {}", "Match {}"),
        (99, "<div>Weather desk</div><p>Day {}", "Weather desk\nDay {}"),
        (150, "<article><p>Sermon {}<p>Amen", "Sermon {}\nAmen"),
    ]
    cases = [
        (f"http://a.example/{i}", page.format(i), text.format(i))
        for count, page, text in sections
        for i in range(count)
    ]
    cases += [("http://b.example/", cases[0][1], "Sports desk\nMatch 0")] * 100
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(i, url, page) for i, (url, page, _) in enumerate(cases)]
    )
    expected = collect_multiset(enumerate(text for _, _, text in cases))
    assert collect_multiset(extract_main_text(pages_df), "page_id", "text") == expected


def test_removes_article_boilerplate_but_keeps_shared_lines_and_duplicate_pages(spark):
    def make_page(host, *lines):
        return f"http://{host}/", "<article>" + "".join(f"<p>{line}" for line in lines)

    stories = [[f"Story {i}", *["Amen"] * (i < 7)] for i in range(10)]
    rows = [make_page("a.example", *story, "Follow us") for story in stories]
    rows += [make_page("b.example", "Copied")] * 10
    result_df = extract_main_text(
        make_df(spark, PAGE_SCHEMA, [(i, *row) for i, row in enumerate(rows)])
    )
    assert collect_multiset(result_df, "text") == collect_multiset(
        zip([*map("\n".join, stories), *["Copied"] * 10])
    )


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (None, "nonsense", "a"),
        (None, "nonsense", "a"),
        (2, "", ""),
    ]
    rows.append((3, "http://a.example", "<p>line" * 50_000))
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows), "text host template page"
    )
    assert collect_multiset(
        extract_main_text(pages_df), "page_id", "text"
    ) == collect_multiset(
        [(1, ""), (None, "a"), (None, "a"), (2, ""), (3, "\n".join(["line"] * 50_000))]
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, lines))

    assert collect_multiset(extract_page_texts(spark, sample)) == collect_multiset(
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in stored(sample, "pages")
    )
