"""Tests for URL rules and their propagation to aliases, using synthetic pages."""

import random
import re

import pytest

from peerlake.llm import queries
from peerlake.llm.urls import classify_urls, extract_page_links, create_rule_table

RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("allow", "Good.test", "/"),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", "www.only.test", "/"),
]


def canonical(target):
    return f'<head><LINK href="{target}" rel="canonical"/></head>'


def meta_refresh_tag(target):
    return f"<meta http-equiv='refresh' content='0; URL={target}'>"


PAGES = {
    "http://x.bad.test/page": (None, "block", "bad.test/", None),
    "http://bad.test/fine/1": (None, "allow", "bad.test/fine", None),
    "http://notbad.test/": (None, "allow", None, None),
    "http://tie.test/": (None, "allow", "tie.test/", None),
    "http://mirror.test/a": (
        canonical("https://bad.test/uncrawled"),
        "block",
        None,
        "bad.test/",
    ),
    "http://mirror.test/x/b": (
        meta_refresh_tag("../a?utm_source=z"),
        "block",
        None,
        "bad.test/",
    ),
    "http://hop.test/0": ("", "block", None, "bad.test/"),
    "http://bad.test/2": (canonical("//shared.test/"), "block", "bad.test/", None),
    "http://good.test/2": (
        canonical("//shared.test/index.html"),
        "allow",
        "good.test/",
        None,
    ),
    "http://shared.test": (None, "allow", None, "good.test/"),
    "http://www.only.test/p": (None, "block", "www.only.test/", None),
    "https://only.test/p/#top": (None, "block", None, "www.only.test/"),
    "https://only.test/p?page=2": (None, "allow", None, None),
    "http://quoted.test/": (
        f"<!-- {canonical('http://bad.test/')} -->",
        "allow",
        None,
        None,
    ),
    "http://loop.test/": (canonical("/"), "allow", None, None),
}


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame(
        [(url, page[0]) for url, page in PAGES.items()], ["url", "html"]
    )
    chain = [f"http://hop.test/{n}" for n in range(20)] + ["http://bad.test/end"]
    redirects = spark.createDataFrame(
        [*zip(chain, chain[1:]), (None, "x")], ["source", "target"]
    )
    return {
        row.url: row
        for row in classify_urls(
            pages, create_rule_table(spark, RULES), redirects
        ).collect()
    }


@pytest.mark.parametrize("url", PAGES)
def test_rule_precedence_is_direct_then_alias_allow_then_alias_block(judged, url):
    assert (judged[url].verdict, judged[url].rule, judged[url].alias_rule) == PAGES[
        url
    ][1:]


def test_relative_links_are_resolved_against_page_url(spark):
    targets = {
        "c": "https://h.test/a/c",
        "./../../c?x=1&amp;y=2": "https://h.test/c?x=1&y=2",
        "/c/": "https://h.test/c/",
        "?p=2": "https://h.test/a/b?p=2",
        "//o.test/": "https://o.test/",
    }
    html = "".join(map(canonical, [*targets, "#top", ""]))
    pages = spark.createDataFrame([("https://h.test/a/b?q", html)], ["url", "html"])
    assert [row.target for row in extract_page_links(pages).collect()] == list(
        targets.values()
    )


def test_empty_rule_table_allows_all_urls(spark):
    pages = spark.createDataFrame([("http://bad.test/", "")], ["url", "html"])
    assert classify_urls(pages, create_rule_table(spark, [])).first().verdict == "allow"


def test_verdicts_match_union_find_reference(spark):
    rng = random.Random(2)
    hosts = rng.choices(["plain", "bad", "good"], [30, 3, 1], k=900)
    hosts[:400] = ["plain"] * 399 + ["bad"]
    urls = [f"http://{host}.test/{i}" for i, host in enumerate(hosts)]
    chain_edges = [(n, n + 1) for n in range(399)]
    star_edges = [(n, 400) for n in range(401, 550)]
    links = dict(
        [
            *chain_edges,
            *star_edges,
            *((n, rng.randrange(550, 900)) for n in range(550, 800)),
        ]
    )

    parents = list(range(len(urls)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for source, target in links.items():
        parents[find_root(source)] = find_root(target)
    root_hosts = {(find_root(node), host) for node, host in enumerate(hosts)}
    blocked_roots = {
        root
        for root, host in root_hosts
        if host == "bad" and (root, "good") not in root_hosts
    }
    expected_blocked = {
        url
        for node, (url, host) in enumerate(zip(urls, hosts))
        if host == "bad" or host == "plain" and find_root(node) in blocked_roots
    }
    pages = [
        (url, canonical(urls[links[n]]) if n in links else "")
        for n, url in enumerate(urls)
    ]
    result = classify_urls(
        spark.createDataFrame(pages, ["url", "html"]), create_rule_table(spark, RULES)
    )
    assert {
        row.url for row in result.collect() if row.verdict == "block"
    } == expected_blocked


def test_html_column_is_pruned_from_final_plan(spark, small_dir, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    queries.url_verdicts(spark, small_dir).explain("formatted")
    assert not re.search(r"html[#:]", capsys.readouterr().out)
