"""Test the URL rule trie against a linear scan of all rules. The URLs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.url_filter import ALLOW, BLOCK, UrlRule, RuleTrie, classify_urls
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import add_conflicting_columns

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "Example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/ad"),
]
HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/".__add__)


@given(
    st.lists(st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    matching_rules.sort(
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    assert RuleTrie(rules).match(host, path) == (
        matching_rules[-1] if matching_rules else None
    )


def test_classifies_edge_case_urls(spark):
    long_path = "/en" * 50_000
    cases = [
        (
            "https://A.Example.NET/en/X?q=/de#f",
            "a.example.net",
            "/en/X",
            "Example.net/en/",
            ALLOW,
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
        ("http://example.net?to=://b.net/", "example.net", "", None, ALLOW),
        (
            "http://Ä.example.com/adverts",
            "Ä.example.com",
            "/adverts",
            "example.com/ad",
            BLOCK,
        ),
        (
            f"ftp://example.net{long_path}",
            "example.net",
            long_path,
            "Example.net/en/",
            ALLOW,
        ),
        *[
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "example.net/", "://")
        ],
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    classified_df = classify_urls(pages_df, RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert "Exchange" not in get_physical_plan(classified_df)
    assert classify_urls(pages_df.limit(0), RULES).isEmpty()
    assert_same_rows(
        classify_urls(pages_df, [], default=BLOCK).select("verdict").distinct(),
        [(BLOCK,)],
    )


def test_rejects_rules_exceeding_broadcast_limit(spark, as_if_huge):
    with pytest.raises(ValueError, match="broadcastBytes"):
        classify_urls(spark.createDataFrame([], "url string"), RULES)
