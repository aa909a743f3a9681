"""Tests for separating articles from site templates by wrapper induction. All pages are synthetic."""

import html
import random
import re
from functools import cache

import pytest

from fieldlore.llm import jobs, main_text
from fieldlore.llm.tree_matching import match_trees
from tests.llm.support import to_multiset, random_text, sample, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def extract_single_page(markup):
    (row,) = main_text._extract_page_texts([{"html": markup, "template": None}])
    return row["text"]


def extract_page_texts(spark, pages):
    rows = [(n, url, markup) for n, (url, markup, _) in enumerate(pages)]
    result = main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA))
    return [row.text for row in result.orderBy("page_id").collect()]


@pytest.mark.parametrize("seed", range(30))
def test_tree_matching_size_equals_recursive_reference(seed):
    rng = random.Random(seed)
    a, b = (
        [(-1, ""), *((rng.randrange(n), rng.choice("xy")) for n in range(1, 16))]
        for _ in "ab"
    )

    def children(tree, node):
        return tuple(n for n, (parent, _) in enumerate(tree) if parent == node)

    @cache
    def max_matches(left, right):
        if not left or not right:
            return 0
        same_label = a[left[0]][1] == b[right[0]][1]
        subtree_matches = same_label and 1 + max_matches(
            children(a, left[0]), children(b, right[0])
        )
        return max(
            subtree_matches + max_matches(left[1:], right[1:]),
            max_matches(left[1:], right),
            max_matches(left, right[1:]),
        )

    pairs = match_trees(a, b)
    assert len(pairs) == max_matches((0,), (0,))
    assert all(b[j] == (pairs[a[i][0]], a[i][1]) for i, j in pairs.items() if i)


@pytest.mark.parametrize("shift", [1, 64, 150])
def test_matches_long_sibling_lists_at_any_offset(shift):
    shared = [(0, f"item{n}") for n in range(130)]
    left_tree = [(-1, ""), *[(0, "extra")] * shift, *shared, (0, "our end")]
    right_tree = [(-1, ""), *shared, (0, "their end")]
    assert match_trees(left_tree, right_tree) == {0: 0} | {
        n + shift: n for n in range(1, 131)
    }


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just  text\n", "just text"),
        (
            "<p>a&amp;lt;b &#233;&nbsp;&euro; 1 < 2<P>un<i>br</i>oken<br>line",
            "a&lt;b é € 1 < 2 unbroken line",
        ),
        (
            '<title>t</title><script>"</p>"</script><p title="a>b">x<!-- <p>y -->z<style>',
            "xz",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></div></b>",
            "a b c d e",
        ),
        ("<header><h1>Site</h1></header><nav>menu</nav><footer>legal</footer>", ""),
        (
            "<form><h1>Title</h1><p>Body</p><div class='cookieNotice'>Hi</div></form>",
            "Title Body",
        ),
        (
            "<main><article><header><h1>Title</h1></header><p>See <a href=x>this</a>.<aside>a"
            "</aside><div class='ad-slot'>b</div><p hidden>c</p><ul><li><a href=y>d</a></ul>"
            "<form>e</form></article><section id=comments><article>a long comment</article>",
            "Title See this.",
        ),
        (
            "<div><p>short</p></div><div><p>the long body</p><p>goes on</p></div>",
            "the long body goes on",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\N{REPLACEMENT CHARACTER}"),
        (
            "<article><p>brief</article><div><p>a much longer text beside it</div>",
            "brief",
        ),
    ],
    ids=range(11),
)
def test_extracts_single_page_without_template(markup, text):
    assert extract_single_page(markup) == text


def test_induces_templates_per_host_without_semantic_markup(spark):
    pages = []
    for host, size in (("big", 40), ("small", 2)):
        for n in range(size):
            title = random_text(5, f"{host} title {n}")
            body = [random_text(20, f"{host} {n} {k}") for k in "ab"]
            optional_block = (
                f"<div>{random_text(9, 'optional')}</div>"
                if host == "big" and n % 4 == 0
                else ""
            )
            boilerplate = f"<p>{random_text(12, 'plea')}" if host == "big" else ""
            markup = (
                f"{optional_block}<div>{random_text(8, host)}</div><div><h1>{title}</h1><p>{body[0]}"
                f"<div class=x{n}>{random_text(15, f'rotating {n // 2 % 5}')}</div>"
                f"<p>{body[1]}{boilerplate}</div><div><p>{random_text(300, 'legal')}</div>"
            )
            pages.append(
                (f"https://{host}.example.org/{n}", markup, " ".join([title, *body]))
            )
    assert all(extract_single_page(markup) != text for _, markup, text in pages)
    assert extract_page_texts(spark, pages) == [text for *_, text in pages]


def test_removes_infrequent_notice_on_large_host(spark):
    pages = []
    for n in range(300):
        title = random_text(5, f"title {n}")
        body = random_text(40, n)
        notice = random_text(12, f"notice {n // 2}")
        markup = f"<div><h1>{title}</h1><div>{notice}</div><p>{body}</div>"
        pages.append((f"https://large.example.org/{n}", markup, f"{title} {body}"))
    assert extract_page_texts(spark, pages) == [text for *_, text in pages]
    pages_df = spark.createDataFrame(
        [(n, *page[:2]) for n, page in enumerate(pages)], SCHEMA
    )
    result = main_text.extract_main_text(
        pages_df.where("page_id = 7"), main_text.induce_wrappers(pages_df)
    )
    assert result.first().text == pages[7][2]


def test_duplicate_articles_are_not_treated_as_template(spark):
    pages = []
    for n in range(12):
        for host, suffix in (("exact", ""), ("near", f" Edit {n}.")):
            parts = [random_text(30, 1), random_text(30, 2), random_text(9, 3) + suffix]
            markup = f"<div>{random_text(6, n)}</div><article><h1>Same</h1><p>{'<p>'.join(parts)}"
            pages.append(
                (f"http://{host}.example.org/{n}", markup, " ".join(["Same", *parts]))
            )
    assert extract_page_texts(spark, pages) == [text for *_, text in pages]


def test_job_extracts_sample_articles(spark, larger_dir):
    def build_expected_row(row):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return row["page_id"], row["url"], text, len(text)

    result = jobs.page_texts(spark, larger_dir)
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    assert to_multiset(result) == to_multiset(
        map(build_expected_row, sample(larger_dir, "pages"))
    )


def test_handles_edge_cases_and_empty_input(spark):
    lines = [random_text(10, n) for n in range(8_000)]
    rows = [
        (1, "http://a/1", None, ""),
        (2, "http://a/2", "", ""),
        *[(3, "http://b/3", "<p>twice", "twice")] * 2,
        (None, None, "<p>no host", "no host"),
        (4, "not a url", "<p>bad url<a href='", "bad url"),
        (
            5,
            "http://c/",
            "".join(f"<div>{line}</div>" for line in lines),
            " ".join(lines),
        ),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, f"{SCHEMA}, text string")
    )
    assert to_multiset(main_text.extract_main_text(pages)) == to_multiset(
        (n, url, text) for n, url, _, text in rows
    )
    assert main_text.extract_main_text(pages.limit(0)).collect() == []
