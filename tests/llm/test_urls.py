"""Tests for URL filtering rules. All URLs are synthetic."""

import hashlib
import re
from itertools import count

import pytest

from orderloom.llm import queries, recipe
from orderloom.llm.urls import apply_url_rules, create_rule_table
from tests.llm.support import assert_matches_sql, table, with_clashing_columns
from tests.support import assert_same_rows

LONG_PATH = "/es/" + "x" * 100_000
CASES = [
    (
        "https://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://x.com/de", "x.com", "/de", None, "allow"),
    ("http://É.com/fr/\n#http://org/", "É.com", "/fr/\n", "com/fr/", "allow"),
    ("http://example.org.net/es/", "example.org.net", "/es/", None, "allow"),
    (
        f"://{'a.' * 500}example.org{LONG_PATH}",
        f"{'a.' * 500}example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def classify_urls(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        table(spark, [(url,) for url in urls], "url string")
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, rules), **options)
    assert sorted(result_df.columns) == sorted(pages_df.columns)
    return result_df.select("url", "host", "path", "rule", "verdict")


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_parses_host_and_path_and_applies_longest_matching_rule(request, session):
    assert_same_rows(
        classify_urls(
            request.getfixturevalue(session),
            [case[0] for case in CASES],
            recipe.URL_RULES,
        ),
        CASES,
    )


def test_tie_break_prefers_longer_host_then_block_rule(spark):
    rules = [
        ("block", "b", "/xy"),
        ("allow", "A.b", "/"),
        ("allow", "c", None),
        ("block", "c", ""),
        ("block", "c", ""),
    ]
    result_df = classify_urls(spark, ["http://a.b/xy", "http://c"], rules)
    assert_same_rows(
        result_df.select("rule", "verdict"), [("a.b/", "allow"), ("c", "block")]
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_prefix = {}
    for number in count():
        host = f"h{number}"
        if (
            colliding_host := host_by_prefix.setdefault(
                hashlib.sha256(f"{host}?/".encode()).digest()[:4], host
            )
        ) != host:
            break
    result_df = classify_urls(
        spark, [f"http://{host}/", f"http://{colliding_host}/"], [("block", host, "/")]
    )
    assert_same_rows(
        result_df.select("host", "verdict"),
        [(host, "block"), (colliding_host, "allow")],
    )


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert classify_urls(spark, [], recipe.URL_RULES).collect() == []
    assert_same_rows(
        classify_urls(spark, ["http://a/"], [], default="block"),
        [("http://a/", "a", "/", None, "block")],
    )
    with pytest.raises(ValueError, match="2 rules"):
        classify_urls(spark, [], [("deny", "a", "/"), ("block", None, "/")])


def test_sample_matches_sql_without_python_udfs_or_html_scan(spark, sample, capsys):
    result_df = queries.url_verdicts(spark, sample)
    assert_matches_sql(result_df, "url_verdicts", sample)
    result_df.explain()
    assert not re.search("Python|Arrow|html|NestedLoop", capsys.readouterr().out)
