"""Tests for main text extraction. All sites and pages are synthetic."""

import random

from smeltery.llm.markup import Page
from smeltery.llm.style_tree import extract_main_text, detect_site_templates
from smeltery.operators.rows import create_small_df
from smeltery.warehouse.table import BIGINT, TEXT
from tests.llm.corpus import add_conflicting_columns, generate_words
from tests.support import assert_same_rows

SEMANTIC_MARKUP_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p { content: "<p>" }</style>
<body class="has-sidebar"><form action="/all">
<header><h1>Site</h1><nav><a href=/>Home</a></nav></header>
<div id="cookieBanner">We use cookies</div><script>let end = "</p></div>"</script>
<main><article><header><h1>Tea &amp; toast</h1><span>by Ann</span></header>
<p>It<b>'s</b>   a <a title="a > b" href="x">good</a>
   start<br>to the day.<p>1 < 2 &#x1F600; <span class="ad-slot">Buy!</span>&lt;p&gt;
<ul><li>One<li>Two</ul><!-- <p>old</p> --><div hidden>Unseen</div>
<section class="comments"><article><p>First! I read it all and have much to say.</article></section>
</article><div>More from us</div></main><aside>Weather</aside><footer>&copy; Site</footer></form>"""
SEMANTIC_MARKUP_TEXT = "Tea & toast It's a good start to the day. 1 < 2 😀 <p> One Two"


def generate_sentence(seed: int, num_words: int = 30) -> str:
    return " ".join(generate_words(num_words, seed))


def unmarked_page(number: int) -> tuple[str, str]:
    """Return the HTML and article text of a page without semantic markup.

    Its template can only be detected by comparing it with other pages of the same site.
    """
    paragraphs = [
        generate_sentence(100 * number + n) for n in range(1, 2 + number % 4)
    ] + ["Thanks."]
    article = "".join(f"<p>{text}</p>" for text in paragraphs)
    promo = f"<div><span>{generate_sentence(-1 - number % 2, 8)}</span></div>"
    html = (
        f"<div><p>Welcome<p>{generate_sentence(7777)}</div>{promo}<div>{article}</div>"
    )
    return f"{html}<div>Fine print</div>", " ".join(paragraphs)


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, {"page_id": BIGINT, "url": TEXT, "html": TEXT}, rows)
    )


def run_extraction(spark, rows, **options):
    return extract_main_text(create_pages_df(spark, rows), **options).select(
        "page_id", "text"
    )


def assert_extracted_texts_on_large_host(
    spark, pages: list[tuple[str, str]], num_filler_pages: int
):
    pages = pages + [
        (f"<p>{generate_sentence(-n)}", generate_sentence(-n))
        for n in range(10_000, 10_000 + num_filler_pages)
    ]
    rows = [(n, f"http://large.test/{n}", html) for n, (html, _) in enumerate(pages)]
    expected = [(n, text) for n, (_, text) in enumerate(pages)]
    assert_same_rows(run_extraction(spark, rows, trust_markup=False), expected)


def test_detects_template_per_host_from_entropy_alone(shuffling):
    rows = [(n, f"https://Shop.test:80/{n}", unmarked_page(n)[0]) for n in range(30)]
    expected = [(n, unmarked_page(n)[1]) for n in range(30)]
    other_host_page = Page(unmarked_page(1)[0])
    rows.append((99, "https://other.test/", unmarked_page(1)[0]))
    expected.append((99, other_host_page.text_of(set(other_host_page.nodes))))
    assert_same_rows(run_extraction(shuffling, rows, trust_markup=False), expected)


def test_removes_template_from_small_section_of_large_host(shuffling):
    duplicate_pages = [(f"<pre>{generate_sentence(5)}</pre>", generate_sentence(5))] * 3
    assert_extracted_texts_on_large_host(
        shuffling, [*map(unmarked_page, range(30)), *duplicate_pages], 7000
    )


def test_removes_deeply_nested_template_shared_by_only_two_pages(spark):
    page_template = "<div>" * 300 + "<p>{}</p><div>Fine print</div>"
    pages = [
        (page_template.format(generate_sentence(n)), generate_sentence(n))
        for n in range(2)
    ]
    assert_extracted_texts_on_large_host(spark, pages, 500)


def test_tiered_template_detection_matches_whole_tree_result(spark):
    rng = random.Random(1)

    def generate_div(depth: int) -> str:
        css_class = rng.choices("abc", [9, 3, 1])[0]
        text = (
            generate_sentence(rng.randrange(10**6), 9)
            if rng.random() < 0.1
            else "Read on"
        )
        inner_html = "".join(
            generate_div(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        )
        return f"<div class={css_class}>{text}{inner_html}</div>"

    pages_df = create_pages_df(
        spark, [(n, f"http://{n % 2}.test/", generate_div(5)) for n in range(300)]
    )
    whole_tree_df = detect_site_templates(pages_df, tier_ratio=1000)
    assert {row.whole_branch for row in whole_tree_df.collect()} == {False, True}
    assert_same_rows(detect_site_templates(pages_df, tier_ratio=5), whole_tree_df)


def test_duplicate_pages_keep_article_text(spark):
    page_ids = [1] * 80 + list(range(2, 22))
    rows = [(n, "http://mirror.test/", unmarked_page(n)[0]) for n in page_ids]
    rows += [(0, "http://same.test/", SEMANTIC_MARKUP_PAGE)] * 40
    result_rows = run_extraction(spark, rows).collect()
    assert len(result_rows) == len(rows)
    assert all(
        unmarked_page(n)[1] in text if n else text == SEMANTIC_MARKUP_TEXT
        for n, text in result_rows
    )


def test_removes_boilerplate_inside_articles_but_keeps_repeated_paragraph(spark):
    page_template = (
        "<article><p>{}<p>Thanks.</p><div class=box>Tell your friends</div></article>"
    )
    rows = [
        (n, f"http://blog.test/{n}", page_template.format(generate_sentence(n)))
        for n in range(40)
    ]
    assert_same_rows(
        run_extraction(spark, rows),
        [(n, f"{generate_sentence(n)} Thanks.") for n in range(40)],
    )


def test_keeps_title_shared_by_most_pages(spark):
    articles = [("News", "Soon.")] * 60 + [
        (generate_sentence(-n, 3), generate_sentence(n, 200)) for n in range(1, 6)
    ]
    page_template = "<article><h1>{}</h1><p>{}</article>"
    rows = [
        (n, "http://blog.test/", page_template.format(*article))
        for n, article in enumerate(articles)
    ]
    assert_same_rows(run_extraction(spark, rows), enumerate(map(" ".join, articles)))


def test_handles_edge_cases_and_malformed_html(spark):
    long_text = generate_sentence(1, 200_000)
    expected_by_html = {
        None: "",
        "": "",
        "plain  text": "plain text",
        SEMANTIC_MARKUP_PAGE: SEMANTIC_MARKUP_TEXT,
        "<nav>Only a menu</nav>": "",
        "<div class=cookies><p>Only a notice</div>": "",
        "<div class=sidebar-left><nav>Menu</nav><p>Wrapped up</div>": "Wrapped up",
        "<article class=comments-open><h1>A</h1><p>B</article><aside>Much more</aside>": "A B",
        "<p>In<x-y>line</x-y><select><option>Pick</select><svg><text>Icon</text></svg>": "Inline",
        "<p>kept<script>never closed": "kept",
        "</p></b>kept<!-- never closed": "kept",
        f"&#{'9' * 5000}; &#0;": "� �",
        "<div>" * 20_000 + "deep": "deep",
        "kept" + "<a x='" * 20_000: "kept",
        f"<article>{long_text}</article>": long_text,
    }
    urls = [None, "no url", "http://one.test"]
    rows = [(n or None, urls[n % 3], html) for n, html in enumerate(expected_by_html)]
    assert_same_rows(
        run_extraction(spark, rows),
        [(n, expected_by_html[html]) for n, _, html in rows],
    )
    assert run_extraction(spark, []).isEmpty()
