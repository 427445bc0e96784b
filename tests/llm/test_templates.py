import html
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.markup import ParsedPage
from martwright.llm.templates import extract_articles, page_articles
from tests.llm.support import generate_text, table
from tests.support import collect_rows

COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        text
        for _, text in collect_rows(
            extract_articles(table(spark, COLUMNS, rows)), "page_id", "text"
        )
    ]


def make_unmarked_page(*paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div><div>Welcome to our site</div><div>{body}<div>Tell a friend</div></div><div><p>{generate_text(90, 'legal')}"


def test_removes_subtrees_only_when_repeated_on_same_host(spark, as_if_large):
    pages = [
        (
            f"http://{'Big' if n % 2 else 'big'}.test:80/{n}",
            make_unmarked_page(generate_text(30, n)),
        )
        for n in range(4)
    ]
    *same_host_texts, other_host_text, null_url_text = extract_texts(
        spark, [*pages, ("http://small.test/", pages[0][1]), (None, pages[0][1])]
    )
    assert same_host_texts == [generate_text(30, n) for n in range(4)]
    assert (
        other_host_text
        == null_url_text
        == "\n".join(
            [
                "Welcome to our site",
                generate_text(30, 0),
                "Tell a friend",
                generate_text(90, "legal"),
            ]
        )
    )


def test_keeps_duplicate_articles_and_common_paragraphs_but_removes_sitewide_boilerplate(
    spark,
):
    articles = [
        [generate_text(30, n), *["A popular quotation"] * (n % 2)] for n in range(12)
    ]
    articles += [articles[0]] * 30
    pages = [
        (f"https://a.test/{n}", make_unmarked_page(*article, "Thanks for reading"))
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]


def test_handles_boilerplate_markup_and_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<p>A&amp;B &#233;&#x1F600;&nbsp;&lt;p&gt;": "A&B é😀 <p>",
        "<p><b>bo</b>ld\n\t text<br>on<p> two </P>": "bold text on\ntwo",
        '<title>T</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept': "kept",
        "<header>h</header><nav>n</nav><p>kept</p><aside>a</aside><form>f</form><footer>f</footer>": "kept",
        '<div class="cookie-notice">c</div><p id=lead>kept <span class=ad>buy</span>too</p><p hidden>h': "kept too",
        '<p>out<article><header><h1>Title</h1></header><p>in<div id="commentList"><article>long comment': "Title\nin",
        '<body class="has-sidebar"><form><h1>Title</h1><p>in a form<button>Go</button>': "Title\nin a form",
        "<main><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></main>": "one\ntwo\na\nb\nc",
        '<div><a href="/">Home</a></div><p>text with <a href="/">a link</a> in it': "text with a link in it",
        "<article>first</article><article>other</article>": "first",
        '<div class="post has-comments">kept</div><div class="css-1ad7">too</div>': "kept\ntoo",
        "<p>cut off<a href=": "cut off",
        "<div>" * 20_000 + "deep": "deep",
        "<p>many" * 50_000: "\n".join(["many"] * 50_000),
    }
    assert extract_texts(
        spark, [(f"http://host{n}.test", page) for n, page in enumerate(cases)]
    ) == list(cases.values())


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <svg> </svg> <!-- --> < > " = &# 9 a <script>'.split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in ParsedPage("".join(fragments)).blocks
    )


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(spark):
    rows = [
        (None, "http://a.test", "<p>x"),
        *[(1, "http://a.test", "<div>y</div>")] * 5,
    ]
    assert collect_rows(
        extract_articles(table(spark, COLUMNS, rows)), "page_id", "text"
    ) == [(None, "x"), *[(1, "y")] * 5]
    assert extract_texts(spark, []) == []


def test_query_extracts_article_from_every_page(spark, data_root):
    def extract_expected_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    data_dir = f"{data_root}/sf0.1"
    pages = collect_rows(spark.read.parquet(f"{data_dir}/pages.parquet"))
    expected = [
        (
            page_id,
            url,
            extract_expected_article(page),
            len(extract_expected_article(page)),
        )
        for page_id, url, page in pages
    ]
    assert (
        collect_rows(
            page_articles(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
