"""Tests for main text extraction. The pages and their markup errors are synthetic."""

import html
import random
import re

import pytest

from airside.llm import queries
from airside.llm.extraction import extract_main_text
from airside.llm.html_tree import parse
from airside.llm.wrappers import Shape, extract_site_texts, simple_tree_matching
from tests.builders import make_dataframe
from tests.compare import values
from tests.llm.corpus import (
    generate_random_words,
    read_sample_rows,
    with_clashing_columns,
)

SCHEMA = "page_id bigint, url string, html string"


def unmarked_page(number: int, site: str = "a") -> tuple[str, str]:
    """Return the HTML and article text of a page without semantic containers or class names.

    Its template can only be detected by comparing it with other pages from the same site.
    """
    page_rng = random.Random(number)
    site_rng = random.Random(site)

    def generate_line(rng, n_words):
        return " ".join(generate_random_words(rng, n_words))

    title, *paragraphs = (
        generate_line(page_rng, 20) for _ in range(page_rng.randint(3, 7))
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    header, promo, footer, banner = (
        f"<div><p>{generate_line(site_rng, n)}</p></div>" for n in (9, 12, 400, 8)
    )
    page = (
        f"{header}{banner * (number % 2)}<div><div><h1>{title}</h1>{body}{promo}</div>"
        f"<div><p>{generate_line(page_rng, 6)}</p></div></div>{footer}"
    )
    return page, "\n".join([title, *paragraphs])


def extract_texts(*pages: str) -> list[str]:
    return extract_site_texts([parse(page) for page in pages])


def test_tree_matching_preserves_order_and_hierarchy_and_prefers_equal_names():
    first, second = (
        Shape.of([parse(page)])
        for page in (
            "<div class=x>1</div><div class=y>2</div><section>3</section>",
            "<h2>0</h2><div class=y>4</div><section><div>5</div></section>",
        )
    )

    pairs = simple_tree_matching(first, second).pairs

    assert [(i, j, len(child_match.pairs)) for i, j, child_match in pairs] == [
        (1, 1, 1),
        (2, 2, 0),
    ]


@pytest.mark.parametrize("count", [2, 3, 30])
def test_removes_shared_template_and_keeps_main_content(count):
    pages, articles = zip(*map(unmarked_page, range(count)))

    assert extract_texts(*pages) == list(articles)
    assert extract_texts(pages[0]) != [articles[0]]


def test_article_sentence_on_every_page_is_removed_only_with_enough_pages():
    pages = [
        f"<article><p>{'Story ' * 9}{n}</p><p>Do subscribe.</p></article>"
        for n in range(8)
    ]

    assert not any("subscribe" in text for text in extract_texts(*pages))
    assert all("subscribe" in text for text in extract_texts(*pages[:3]))


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template():
    body = "<p>The same long paragraph stands in every one of these pages.</p>"
    near_duplicates = [
        f"<article>{body}<p>Edit {number}</p></article>" for number in range(9)
    ]

    assert all(text.startswith("The same") for text in extract_texts(*near_duplicates))
    assert all(text.startswith("The same") for text in extract_texts(*[body] * 9))


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;&euro; </p>x<br>y",
            "a bc &lt; é €\nx\ny",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        (
            "<p><b>a<br><p>b<ul><li>c<li>d</ul><table><tr><td>e<td>f<tr><td>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<nav>n</nav><header>h</header><p>a</p><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<p>a <span class=ad>x</span>b</p><p hidden>h</p><div id=cookieBar>c</div>",
            "a b",
        ),
        ("<p>a</p><form><label>Name</label><button>Send</button></form>", "a"),
        ("<form><div class=with-sidebar><h1>T</h1><p>a</p></div></form>", "T\na"),
        ("<article><header><h1>T</h1>by me</header><p>a</p></article><p>b</p>", "T\na"),
        ("<div class=post-header><h1>T</h1></div><div><p>a story</div>", "T\na story"),
        (
            "<h1>T</h1><p>a</p><div class=comments><article>a long remark</article></div>",
            "T\na",
        ),
        (
            "<h1>T</h1><p>a</p><div><h3>2 Comments</h3><p>first</p><p>second</p></div>",
            "T\na",
        ),
        (
            "<p>a</p><div><div><b>Ann</b><p>first</div><div><b>Bo</b><p>ok</div></div>",
            "a",
        ),
        (
            "<p>See <a>this page</a></p><ul><li><a>Home</a><li><a>Shop</a></ul>",
            "See this page",
        ),
        ("<div class='post no-ads'><p>a</p></div>", "a"),
        ("<div><div>a long paragraph</div><div>b</div></div>", "a long paragraph\nb"),
        (
            "<h1>T</h1><section><p>a long one</section><section><p>b</section>",
            "T\na long one\nb",
        ),
        (
            "<div><h1>T</h1><div><p>a story</div></div><div><p>a longer remark</div>",
            "T\na story",
        ),
        ("<pre><span class=comment># note</span> x = 1</pre>", "# note x = 1"),
        (f"</div></p><![odd]>a&#{'1' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 5000 + "deep", "deep"),
        ("no markup < at all", "no markup < at all"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_texts(page) == [text]


def test_extracts_text_for_every_row_with_skewed_or_unusual_hosts(spark):
    pages = [(f"https://hot.example/{n}", *unmarked_page(n)) for n in range(200)]
    pages += [
        (f"HTTP://me@Small.example:{n}/", *unmarked_page(n, "b")) for n in range(3)
    ]
    pages += [(None, "<p>no \U0001f6eb address</p>", "no \U0001f6eb address")]
    pages += [("https://hot.example/", None, ""), ("", "", "")]
    lines = [f"line {n}" for n in range(20_000)]
    pages += [("https://long.example/", "<h2>".join(lines), "\n".join(lines))]
    rows = [(n, *page) for n, page in enumerate(pages)]
    rows += [rows[201], (None, *pages[5])]

    pages_df = with_clashing_columns(
        make_dataframe(spark, [row[:3] for row in rows], SCHEMA)
    )

    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert sorted(values(extract_main_text(pages_df)), key=repr) == sorted(
        expected, key=repr
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_blocks_from_sample_pages(spark, medium_data):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sample_rows(medium_data, "pages", "page_id", "html")

    actual = values(queries.extract_page_texts(spark, medium_data), "page_id", "text")

    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]
