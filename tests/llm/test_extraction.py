import html
import random
import re

import pytest

from millrace.llm import queries
from millrace.llm.dom import Node, parse
from millrace.llm.tree_matching import align, match, merge, truncate_shape
from millrace.llm.wrappers import WrapperInduction
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_pages, sample, random_words

# Standalone pages, from which no template can be learned, mapped to their expected main text.
HTML_TO_TEXT_CASES = {
    None: "",
    "": "",
    "just  text &amp; no\ntags &#x1F600;": "just text & no tags \U0001f600",
    "<nav><a href=/>Home</a></nav><footer>Imprint</footer>": "",
    """<title>T</title><header><h1>Site</h1></header><div class="cookie-notice">Accept</div>
    <div class="sidebar-left"><main><article><header><h1><a href=/>Head</a></h1></header>
    <p>One <b>bo</b>ld<script>x = "</p>"</script>.<span class="ad">Buy</span><p><a href=/>Two</a>
    <form><label>Mail</label><button>Send</button></form><ul><li>Three<li>four</ul>
    <ul><li><a href=/>Older story</a></ul><section id="comments"><article>First!</article></section>
    </article></main><aside><article>Teaser</article></aside>
    </div>""": "Head One bold. Two Three four",
    '<div class="post tag-social has-comments"><p>Kept</div><div id="ad_3">Not</div>': "Kept",
    "<form><h1>All</h1><table><tr><td>in<td>a<tr><td>form</table></form>": "All in a form",
    "<div>deep " * 3000: " ".join(["deep"] * 3000),
    "<article>"
    + "<h2>part</h2><p>long text" * 20_000: " ".join(["part long text"] * 20_000),
}


def collect_texts(node: Node) -> list[str]:
    return node.texts + [
        text for child in node.children for text in collect_texts(child)
    ]


def tree(label: str, *children: tuple) -> tuple:
    return label, children


@pytest.mark.parametrize(
    ("broken", "blocks"),
    [
        (
            "<p><b>one<br>two<p>three</b></p></p></div>four",
            ["one two", "three", "four"],
        ),
        ("a < b <!-- <p>not this --> <![if x]>c<![unknown[ d ]]>", ["a < b c"]),
        ("<head><title>no</title><body><style>p{}</style>yes", ["yes"]),
        ("<b><div>in</b>side</div>", ["inside"]),
        ("<noscript><p>no</noscript>&lt;p&gt; &amp;amp;", ["<p> &amp;"]),
    ],
)
def test_parses_malformed_html_like_a_browser(broken, blocks):
    assert collect_texts(parse(broken)) == blocks


def test_tree_matching_uses_structure_and_preserves_order():
    menu = tree("div", tree("ul", tree("li")))
    article = tree("div", tree("h1"), tree("p"))
    template = tree("body", menu, article)
    page = tree("body", article, tree("form"))
    assert match(page, template) == (4, {0: (1, {0: (0, {}), 1: (1, {})})})
    assert match(tree("body", article, menu), template)[0] == 4
    merged = merge(page, template, align(page, template))
    assert merged == tree("body", menu, article, tree("form"))
    assert truncate_shape(merged, 5) == tree(
        "body", tree("div", tree("ul")), tree("div"), tree("form")
    )


def test_induces_template_from_repetition_alone(spark, like_a_cluster):
    rng, rows, expected = random.Random(6), [], []
    for page_id in range(60):
        # Every third page has the same article, and about half of the articles share a sentence.
        article_rng = random.Random(page_id % 3 and page_id)
        article = [
            " ".join(random_words(article_rng, 12))
            for _ in range(article_rng.randrange(3, 8))
        ]
        article[2:2] = ["A sentence that many stories share."] * article_rng.randrange(
            2
        )
        paragraphs = "".join(
            f"<p>{text}</p>" for text in [*article[1:], "Tell your friends."]
        )
        banner = "<div><ul><li>Only today</li></ul></div>" * rng.randrange(2)
        markup = f"""{banner}<div>Welcome to the site</div><div>Slogan {rng.randrange(4)}</div>
            <div><h1>{article[0]}</h1>{paragraphs}</div><div>All rights reserved</div>"""
        rows.append((page_id, f"http://site{page_id % 2}.example/{page_id}", markup))
        expected.append((page_id, " ".join(article)))
    result_df = WrapperInduction(use_markup=False).extract(make_pages(spark, rows))
    assert_rows_equal(result_df.select("page_id", "text"), expected)


def test_extracts_articles_from_all_rare_layouts_of_a_host(spark, like_a_cluster):
    rng, rows, expected = random.Random(7), [], []
    for page_id in range(480):
        article = " ".join(random_words(rng, 12))
        body = f"<div>Slogan</div><div>{article}</div><div>Imprint</div>"
        rows.append(
            (
                page_id,
                "http://site.example/",
                f"<div class=l{page_id % 80}>{body}</div>",
            )
        )
        expected.append((page_id, article))
    assert_rows_equal(
        WrapperInduction().extract(make_pages(spark, rows)).select("page_id", "text"),
        expected,
    )


def test_article_after_large_template_gets_separate_slot(spark):
    rng, rows, expected = random.Random(8), [], []
    template = "".join(f"<div>Offer {n}</div>" for n in range(400))
    for page_id in range(12):
        article = " ".join(random_words(rng, 12))
        banner = "<h3>Sale</h3>" * (page_id % 2)
        markup = (
            f"{banner}{template}<div>Slogan {page_id % 3}</div><div>{article}</div>"
        )
        rows.append((page_id, "http://site.example/", markup))
        expected.append((page_id, article))
    assert_rows_equal(
        WrapperInduction().extract(make_pages(spark, rows)).select("page_id", "text"),
        expected,
    )


def test_handles_standalone_pages_near_duplicates_and_edge_cases(spark):
    rows = [
        (n, f"http://host{n}.example/", markup)
        for n, markup in enumerate(HTML_TO_TEXT_CASES)
    ]
    expected = [
        (*row[:2], text) for row, text in zip(rows, HTML_TO_TEXT_CASES.values())
    ]
    rows += [(None, None, "<p>no address</p>")] * 2
    expected += [(None, None, "no address")] * 2
    for n in range(100, 112):
        rows.append(
            (
                n,
                "http://copies.example/",
                f"<h1>One</h1><p>The only story here.<p>Day {n}",
            )
        )
        expected.append(
            (n, "http://copies.example/", f"One The only story here. Day {n}")
        )
    result_df = WrapperInduction().extract(make_pages(spark, rows))
    assert_rows_equal(result_df, [(*row, len(row[2])) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert WrapperInduction().extract(make_pages(spark, [])).isEmpty()


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in sample(sample_dir, "pages")
    ]
    assert_rows_equal(
        queries.main_texts(spark, sample_dir).select("page_id", "text"), expected
    )
