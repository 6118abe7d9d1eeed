"""Tests for URL rules against a Python reference, and for template trees on sites with known bad sections."""

import re

import pytest

from driftline.llm.queries import URL_RULES, url_verdicts
from driftline.llm.url_filter import TreeSettings, classify_urls, looks_like_junk
from driftline.llm.urls import Rule
from tests.llm.support import (
    get_physical_plan,
    prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import create_df, collect_sorted_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "https://example.com",
    "https://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/A#b?c",
    "https://m.www.example.com/en/",
    "https://notexample.com/en/",
    "https://example.com:80/en/",
    "https://internet/es/",
    "https://net/es/",
    "https://ÉCOLE.net/fr/a\nb",
    "a/b?c://example.net/es/://example.com/",
    f"https://example.org/{'x' * 100_000}",
]


def pages(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return with_conflicting_columns(
        create_df(spark, rows_with_ids, "page_id bigint, url string, is_bad boolean")
    )


def make_slug(seed):
    return prose(seed, 4).replace(" ", "-")


def apply_reference_rules(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def test_url_verdicts_match_reference_without_python_udfs(spark, corpus, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(corpus, "pages")] + [
        (None, url, None) for url in EDGE_CASE_URLS * 2
    ]
    verdicts_df = url_verdicts(spark, write_tables(tmp_path, pages=rows))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(verdicts_df))
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert sorted(actual, key=repr) == sorted(
        ((page_id, *apply_reference_rules(url)) for page_id, url, _ in rows), key=repr
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_merges_similar_branches_and_blocks_unlabelled_urls_in_bad_templates(spark):
    def make_section(host, name, is_bad, size=30):
        return [
            (
                f"https://{host}/{name}/{make_slug(n)}/p{n}.html",
                is_bad if n % 2 else None,
            )
            for n in range(size)
        ]

    mixed = [
        *make_section("a.test", "news", False),
        *make_section("a.test", "sport", False),
        *make_section("a.test", "deals", True),
    ]
    # Each branch has only three labels, too few to block it unless the branches are merged.
    pooled = [
        row
        for name in ("win", "bet", "spin", "cash")
        for row in make_section("b.test", name, True, 6)
    ]
    others = [
        *make_section("b.test", "about", None),
        *make_section("c.test", "deals", False, 99),
        ("http://d.test/x", True),
    ]
    allowlisted = [("https://a.test/deals/ours/p1.html", None)]
    verdicts_df = classify_urls(
        pages(spark, mixed + pooled + others + allowlisted),
        [Rule("allow", "a.test", "/deals/ours/")],
    )

    assert collect_sorted_rows(
        verdicts_df.groupBy("host", "template", "verdict").count()
    ) == [
        ("a.test", "/deals/*/p#.html", "allow", 1),
        ("a.test", "/deals/*/p#.html", "block", 30),
        ("a.test", "/news/*/p#.html", "allow", 30),
        ("a.test", "/sport/*/p#.html", "allow", 30),
        ("b.test", "/*/*/p#.html", "block", 24),
        ("b.test", "/about/*/p#.html", "allow", 30),
        ("c.test", "/deals/*/p#.html", "allow", 99),
        ("d.test", "/*", "allow", 1),
    ]


def test_last_level_holds_remaining_path_and_purity_is_smoothed(spark):
    rows = [
        (f"http://a.test/x/{'y/' * 500}{segment}/{n:032x}", segment == "ad")
        for n in range(20)
        for segment in ("ad", "ok")
    ]
    verdicts_df = classify_urls(pages(spark, rows), settings=TreeSettings(max_levels=2))
    assert collect_sorted_rows(
        verdicts_df.selectExpr("right(template, 9)", "verdict", "purity").distinct()
    ) == [
        ("/y/ad/#id", "block", 22 / 24),
        ("/y/ok/#id", "allow", 2 / 24),
    ]


def test_junk_heuristic_labels_html(spark):
    html = [
        None,
        "",
        "<script>if (a) b()</script>",
        "<p>WIN!! BIG!!",
        "<style>* {}</style><p>Plain words, and more!",
    ]
    labels_df = create_df(spark, enumerate(html), "n int, html string").select(
        "n", looks_like_junk("html")
    )
    assert [label for _, label in collect_sorted_rows(labels_df)] == [
        None,
        True,
        True,
        True,
        False,
    ]
