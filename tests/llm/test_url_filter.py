"""Test URL rules against a plain Python reference, and template learning on synthetic sites."""

import re

import pytest

from crashmart.llm import queries
from crashmart.llm.url_filter import Rule, classify_urls, label_junk_pages
from crashmart.sources.inline import inline_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    ascii_lower,
    generate_prose,
    read_table_rows,
    with_colliding_columns,
)
from tests.support.compare import sort_nulls_last, physical_plan, rows

VERDICTS = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def parse_and_match_url(url):
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host = ascii_lower(host)
    path = slash + rest
    matching_rules = []
    for rule in VERDICTS:
        domain, _, prefix = rule.partition("/")
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(
            f"/{prefix}"
        ):
            matching_rules.append(rule)
    return host, path, max(matching_rules, key=len, default=None)


def test_parses_urls_and_applies_longest_matching_rule(spark, corpus_dir):
    actual = rows(queries.url_verdicts(spark, corpus_dir))
    expected = [
        (page_id, *parse_and_match_url(url))
        for page_id, url, _ in read_table_rows(corpus_dir, "pages")
    ]
    assert sort_nulls_last(row[:4] for row in actual) == sort_nulls_last(expected)
    assert all(row[4] == VERDICTS[row[3]] for row in actual if row[3])
    assert {row[4] for row in actual} <= {"allow", "block"}


NAMES = [a + b + c for a in "pqrs" for b in "uvw" for c in "xyz"]
LABELS = [
    *((f"http://shop.org/tag/{n}", n % 10 > 0) for n in range(40)),
    *(
        (f"http://shop.org/{section}/{n}", n == 0)
        for n in range(30)
        for section in ("news", "blog")
    ),
    *((f"http://club.org/user/{name}/likes", True) for name in NAMES),
    *((f"http://club.org/user/{name}/posts", False) for name in NAMES),
    *((f"http://farm.org/{name}", True) for name in NAMES),
    *((f"http://wiki.org/tag/{n}", False) for n in range(400)),
    *[("http://tiny.org/only", True)] * 50,
]
UNSEEN_URL_CASES = {
    "http://shop.org/tag/777?x=1": ("block", "/tag/{n}"),
    "http://shop.org/tag/5555": ("allow", "/tag/{n}"),
    "http://shop.org/news/777": ("allow", "/news/{n}"),
    "http://wiki.org/tag/777": ("allow", "/tag/{n}"),
    "http://club.org/user/newcomer/likes": ("block", "/user/*/likes"),
    "http://club.org/user/newcomer/posts/": ("allow", "/user/*/posts"),
    "http://farm.org/": ("block", "/"),
    "http://tiny.org/only": ("allow", "/*"),
    "http://unknown.org/a/b": ("allow", "/*/*"),
}


@pytest.fixture(scope="module")
def judged(spark):
    pages = with_colliding_columns(
        inline_table(spark, [(url,) for url in UNSEEN_URL_CASES], "url STRING")
    )
    labels = inline_table(spark, LABELS, "url STRING, bad BOOLEAN")
    return classify_urls(pages, labels, [Rule("allow", "shop.org", "/tag/5555")])


def test_templates_classify_unlabelled_urls(judged):
    assert {
        row[0]: row[1:] for row in rows(judged, "url", "verdict", "template")
    } == UNSEEN_URL_CASES


def test_distinguishes_paths_at_any_depth(spark):
    expected = {"http://lone.org" + "/x" * 9: ("allow", "/*" * 9)}
    labels = []
    for host, prefix in (("deep.org", "/a/b/c/d/e"), ("deeper.org", "/on" * 500)):
        for section, verdict in (("spam", "block"), ("news", "allow")):
            labels += [
                (f"http://{host}{prefix}/{section}/{n}", section == "spam")
                for n in range(20)
            ]
            expected[f"http://{host}{prefix}/{section}/777"] = (
                verdict,
                f"{prefix}/{section}/{{n}}",
            )
    expected["http://deep.org/a/b"] = "allow", "/a/b"
    pages = inline_table(spark, [(url,) for url in expected], "url STRING")
    classified_df = classify_urls(
        pages, inline_table(spark, labels, "url STRING, bad BOOLEAN")
    )
    assert {
        row[0]: row[1:] for row in rows(classified_df, "url", "verdict", "template")
    } == expected


def test_preserves_other_columns_and_avoids_python_udfs(judged):
    assert_colliding_columns_preserved(judged, replaced=["host", "verdict"])
    assert not re.search("Python|Arrow|Pandas|NestedLoop", physical_plan(judged))


def test_labels_pages_by_visible_text(spark):
    text = generate_prose(0, 30)
    bodies = [
        f"<style>{'#a{}' * 99}</style><p>{text}",
        text.replace(" ", " | "),
        "<p> </p>",
        None,
    ]
    pages = inline_table(
        spark, [("u", body) for body in bodies], "url STRING, html STRING"
    )
    assert rows(label_junk_pages(pages), "bad") == [(False,), (True,), (True,), (None,)]
