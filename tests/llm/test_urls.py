"""Test the Bloom filter cascade and compare URL rule matching with a linear search.

All URLs are synthetic.
"""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from pickmetrics.llm.bloom import build_cascade
from pickmetrics.llm.queries import URL_RULES
from pickmetrics.llm.urls import apply_url_rules
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    get_executed_plan,
    with_colliding_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"


def reference_apply_url_rules(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + prefix), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_cascade_is_compact_and_exact_over_key_universe(spark):
    universe = spark.range(40_000).select(col("id").cast("string").alias("key"))
    members = universe.filter("key LIKE '%7'")
    cascade = build_cascade(members.union(members), universe)

    assert len(cascade.levels) > 3
    assert 8 * sum(len(level.words) for level in cascade.levels) < 3 * 4_000
    assert universe.filter(
        cascade.contains(col("key")) != col("key").endswith("7")
    ).isEmpty()
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(members, universe, max_bytes=100)


def test_verdicts_match_linear_search_without_joins_or_python_udfs(spark):
    rules = [*URL_RULES, *URL_RULES, ("a.org", "/f", "block"), ("org", "/fr/", "block")]
    rules.append(("b.example.com", "", "block"))
    hosts = [
        "net",
        "Example.NET",
        "a.b.example.net",
        "badexample.net",
        "example.net:80",
        "a.org",
    ]
    hosts += [
        "b.example.com",
        "example.com",
        "example.com.evil.org",
        "É.org",
        "",
        "a." * 5_000 + "net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/de/x?y=/en/",
        "?q=/fr/",
        "#/de/",
        "/fr/\n" + "x" * 9_000,
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "example.net/en/", "a?b=://net/", "x://y://net/", urls[1]]
    pages = with_colliding_columns(
        spark.createDataFrame(zip(urls), "url string"), "host", "rule", "verdict"
    )
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/", None)]

    verdicts_df = apply_url_rules(
        pages, spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA)
    )
    rows = verdicts_df.collect()
    assert [row.url for row in rows] == urls
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == reference_apply_url_rules(
            row.url, rules
        )
    assert_colliding_columns_preserved(rows)
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(verdicts_df))


def test_empty_rules_use_default_and_empty_pages_return_no_rows(spark):
    pages = spark.createDataFrame([("http://net/",)], "url string")
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    (row,) = apply_url_rules(pages, rules.limit(0), default="block").collect()
    assert (row.rule, row.verdict) == (None, "block")
    assert apply_url_rules(pages.limit(0), rules).collect() == []
