"""Tests for URL filtering rules and path templates. All hosts are fictitious."""

import random
import re

from drillframe.llm import queries
from drillframe.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    TreeSettings,
    classify_urls,
    learn_templates,
)
from drillframe.sources.inline import create_dataframe
from tests.helpers import read_stored_rows
from tests.llm.corpus import with_placeholder_columns


def classify_pages(spark, labelled, rules=(), settings=TreeSettings()):
    rows = [(page_id, *page) for page_id, page in enumerate(labelled)]
    pages_df = create_dataframe(
        spark, rows, "page_id bigint, url string, is_bad boolean"
    )
    pages_df = with_placeholder_columns(pages_df, "host", "shape", "fit", "verdict")
    return sorted(
        classify_urls(pages_df, learn_templates(pages_df, settings), rules).collect()
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "HTTP://Ä.Example.ORG/es/A?x#y": (
            "Ä.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/en/12\n": (
            "example.org",
            "/en/12\n",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org?u=ftp://a.com/de/": ("example.org", "", None, ALLOW),
        "http://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
        "http://a.com/DE/": ("a.com", "/DE/", None, ALLOW),
        "http://tie.test/"
        + "x" * 100_000: ("tie.test", "/" + "x" * 100_000, "tie.test/", BLOCK),
    }
    rules = [*queries.URL_RULES, Rule(BLOCK, "tie.test"), Rule(ALLOW, "tie.test")]
    actual = classify_pages(spark, [(url, None) for url in cases], rules)
    assert [tuple(row[1:5]) for row in actual] == list(cases.values())


def test_merges_similar_branches_and_blocks_bad_templates(spark):
    rng = random.Random(6)

    def make_pages(pattern, count, bad_share):
        params = [{"n": n, "id": f"{rng.getrandbits(96):x}a1"} for n in range(count)]
        return [
            (f"http://{pattern}".format(**p), p["n"] < bad_share * count)
            for p in params
        ]

    labelled = [
        *make_pages("a.test/news/{n}", 60, 0.1),
        *make_pages("a.test/blog/{n}", 60, 0.15),
        *make_pages("a.test/ads/{id}", 40, 0.95),
        *make_pages("a.test/rare/{n}", 1, 1),
        *make_pages("b.test/ads/{id}", 40, 0),
        *make_pages("d.test/1/2/3/4/{n}", 6, 0),
    ]
    # Each user has too few labels to classify; only the merged branch has enough.
    for user in "abcdefghijklmnopqrst":
        labelled += [
            (f"http://c.test/{user}/shop", True),
            (f"http://c.test/{user}/diary", False),
        ]
    cases = {
        "http://a.test/news/99999": ("/*/{n}", ALLOW),
        "http://a.test/blog/7/": ("/*/{n}", ALLOW),
        "http://a.test/rare/2": ("/*/{n}", ALLOW),
        "http://a.test/ads/0123456789abcdef": ("/ads/{id}", BLOCK),
        "http://a.test/ads/fedcba9876543210": ("/ads/{id}", ALLOW),
        "http://b.test/ads/0123456789abcdef": ("/ads/{id}", ALLOW),
        "http://c.test/newcomer/shop": ("/*/shop", BLOCK),
        "http://c.test/newcomer/diary": ("/*/*", ALLOW),
        "http://d.test/5/6/7/8/9/deep": ("/{n}/{n}/**", ALLOW),
    }
    override_rule = Rule(ALLOW, "a.test", "/ads/fedcba")
    unlabelled = [(url, None) for url in cases]
    actual = classify_pages(
        spark, unlabelled + labelled, [override_rule], TreeSettings(max_depth=2)
    )
    assert len(actual) == len(cases) + len(labelled)
    assert [(row.template, row.verdict) for row in actual[: len(cases)]] == list(
        cases.values()
    )


def test_distinguishes_branches_at_any_depth(spark):
    short_path, long_path = "/a/b/c/d/e/f", "/x" * 300
    cases = [
        (f"a.test{short_path}/spam/1", True, 20, f"{short_path}/spam/**", BLOCK),
        (f"a.test{short_path}/news/1", False, 20, f"{short_path}/*/**", ALLOW),
        (f"b.test{long_path}/spam", True, 20, f"{long_path}/spam", BLOCK),
        (f"b.test{long_path}/news", False, 20, f"{long_path}/*", ALLOW),
        (f"b.test{long_path}", False, 3, long_path, ALLOW),
        (f"c.test{long_path}", None, 5, "/x" * 6 + "/**", ALLOW),
        (f"d.test{short_path}/one", True, 2, "/*" * 7, BLOCK),
        (f"d.test{short_path}/one/two", False, 2, "/*" * 8, ALLOW),
    ]
    pages = [case for case in cases for _ in range(case[2])]
    actual = classify_pages(
        spark, [(f"http://{url}", is_bad) for url, is_bad, *_ in pages]
    )
    assert [row.verdict for row in actual] == [verdict for *_, verdict in pages]
    assert [row.template for row in actual] == [template for *_, template, _ in pages]


def test_classification_handles_duplicate_urls_and_empty_input(spark):
    assert [
        row.verdict for row in classify_pages(spark, [("http://a.test", True)] * 3)
    ] == [BLOCK] * 3
    assert classify_pages(spark, [], queries.URL_RULES) == []


def test_page_verdicts_query_applies_url_rules(spark, data_dir):
    rows_by_id = {
        row.page_id: row for row in queries.page_verdicts(spark, data_dir).collect()
    }
    for page in read_stored_rows(data_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        row = rows_by_id.pop(page["page_id"])
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row.verdict == matching_rules.get(
            row.rule, BLOCK if row.bad_share >= 0.5 else ALLOW
        )
    assert not rows_by_id
