"""All pages here are made up for the tests, some with deliberately broken markup."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq

from gridlake.llm.jobs import main_texts
from gridlake.llm.style_tree import extract_main_text
from tests.llm.corpus import make_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, rows, **options) -> dict:
    extracted_rows = extract_main_text(
        table(spark, rows, PAGES_SCHEMA), **options
    ).collect()
    return {row.page_id: row.text for row in extracted_rows}


def unlabelled_page(page_id: int, article: str) -> str:
    return (
        "<div><div>Welcome to our site</div><div>Home | News | About</div></div>"
        f"<div><div>{article}</div><div>Tell your friends about this story.</div></div>"
        f"<div><div>{make_text(0, 80)}. You are visitor {page_id}.</div><div>{make_text(page_id + 900, 1)}x</div></div>"
    )


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    actual = {row.page_id: row for row in main_texts(spark, medium_dir).collect()}
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(actual[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_entropy_detects_template_without_semantic_markup(spark, as_if_large):
    rows, expected = [], {}
    for host, page_ids in {
        "big.test": range(1, 60),
        "small.test": range(60, 62),
    }.items():
        for n in page_ids:
            blocks = [
                make_text(n, 4),
                "A line that all articles share.",
                make_text(n + 100, 30) + ".",
            ]
            blocks += [make_text(1000 * n + i, 9) + "." for i in range(2 + n % 3)]
            article = f"<h1>{blocks[0]}</h1>" + "".join(
                f"<p>{block}" for block in blocks[1:]
            )
            rows.append((n, f"http://{host}/{n}", unlabelled_page(n, article)))
            expected[n] = " ".join(blocks)
    assert extract_page_texts(spark, rows, use_markup=False) == expected


def test_duplicate_pages_keep_article_and_hosts_are_not_merged(spark):
    page = "<nav>Menu</nav><article><div><h1>Title</h1></div><div>Same story.</div></article>"
    rows = [(n, f"http://copies.test/{n}", page) for n in range(8)]
    template = "<div>Shared words</div><div>{}</div>"
    rows += [
        (n, f"http://host{n}.test/", template.format(make_text(n, 5)))
        for n in range(10, 14)
    ]
    rows += [(n, None, template.format(make_text(n, 5))) for n in range(14, 18)]
    assert extract_page_texts(spark, rows) == {
        **dict.fromkeys(range(8), "Title Same story."),
        **{n: f"Shared words {make_text(n, 5)}" for n in range(10, 18)},
    }


def test_extraction_handles_boilerplate_malformed_html_and_edge_case_rows(spark):
    long_text = make_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav><script>x = '<p>no</p>'</script>", ""),
        ("plain &lt;b&gt; &amp text&#33;\n\t 🙂 1 < 2", "plain <b> & text! 🙂 1 < 2"),
        (
            "<p>in<b>line</b><br>next<p>block<ul><li>a<li>b</ul></i></div>",
            "inline next block a b",
        ),
        (
            "<title>T</title><![oops><!-- no --><p hidden>no<p>yes<span hidden>no</span>",
            "yes",
        ),
        ("<div><a href=/>Home</a> <a href=/a>About</a></div><div>Story</div>", "Story"),
        (
            "<header>Site</header><div class='a has-sidebar'>Story</div><form>Mail</form>",
            "Story",
        ),
        (
            "<div>Story</div><div id=comments><p>First!</div><div class=cookieBar>OK?</div>",
            "Story",
        ),
        (
            "<form><div>Sale!</div><article><header><h1>Head</h1></header><p>Body"
            "<aside>More</aside><div class='ad-slot'>Buy</div><p>End</article></form>",
            "Head Body End",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep \ufffd"),
        (f"<article>{long_text}", long_text),
    ]
    rows = [(n, f"http://host{n}.test/", markup) for n, (markup, _) in enumerate(cases)]
    pages = with_conflicting_columns(
        table(spark, [*rows, rows[3], (None, "", "x")], PAGES_SCHEMA), "text", "host"
    )
    actual = extract_main_text(pages).collect()
    assert len(actual) == len(cases) + 2 and all(
        row.n_chars == len(row.text) for row in actual
    )
    expected = {n: text for n, (_, text) in enumerate(cases)}
    assert {row.page_id: row.text for row in actual} == expected | {None: "x"}
    assert extract_main_text(pages.limit(0)).isEmpty()
