"""Test URL verdicts against SQL and explicit cases, and the Bloom cascade against an exact set."""

import pytest
from pyspark.sql.functions import col

from pitchlake.llm import queries
from pitchlake.llm.bloom import MAX_CASCADE_BYTES, BloomCascade
from pitchlake.llm.url_filter import apply_url_rules
from pitchlake.specifications import load_specification
from tests.llm.corpus import collect_and_check_passthrough, table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    sample_folder,
)

RULE_SCHEMA = "verdict string, host string, path string"


def test_url_verdicts_query_matches_reference_sql_without_join_shuffle_or_udf(spark):
    folder = sample_folder("sf0.01")
    result_df = queries.url_verdicts(spark, folder)
    assert not [
        name
        for name in ("Join", "Exchange", "Python")
        if name in physical_plan(result_df)
    ]
    assert_matches_sql(result_df, folder, load_specification("llm/url_verdicts"))


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(30_000).selectExpr("nullif(string(id), '7') AS key")
    members_df = spark.range(0, 40_000, 200).selectExpr("string(id) AS key")
    cascade = BloomCascade.of(members_df, universe_df)
    key = col("key")
    assert universe_df.filter(cascade.levels[0].accepts(key)).count() > 160
    assert_same_rows(
        universe_df.union(members_df).distinct().filter(cascade.contains(key)),
        members_df,
    )
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.of(members_df, universe_df, max_bytes=10)


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0], ids=["cascade", "join"])
def test_apply_url_rules_handles_edge_cases(spark, max_bytes):
    rules = [tuple(rule.values()) for rule in queries.URL_RULES] * 2
    rules += [
        ("allow", "Tie.test", None),
        ("block", "tie.test", ""),
        ("allow", "bad.test", "/ok"),
    ]
    rules += [
        ("maybe", "org", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        (None, "com", "/"),
    ]
    subdomains = "a." * 20_000
    cases = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/": ("a.net", "", None, "allow"),
        "HTTP://É.Example.NET/en/x#y": (
            "É.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "://internet/?u=http://a.net/": ("internet", "/", None, "allow"),
        "http://a.net:80/\nx": ("a.net:80", "/\nx", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test", "block"),
        "http://www.bad.test": ("www.bad.test", "", None, "block"),
        "http://bad.test/okay": ("bad.test", "/okay", "bad.test/ok", "allow"),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        f"x://{subdomains}org/fr/": (f"{subdomains}org", "/fr/", "org/fr/", "allow"),
    }
    pages_df = table(
        spark, [(url, "old") for url in cases] * 2, "url string, verdict string"
    )
    blocklist_df = table(spark, [("BAD.test",), (None,), ("",)], "domain string")
    result_df = apply_url_rules(
        pages_df, table(spark, rules, RULE_SCHEMA), blocklist_df, max_bytes=max_bytes
    )
    assert ("Join" in physical_plan(result_df)) == (max_bytes == 0)
    actual = collect_and_check_passthrough(result_df)
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        [(url, *expected) for url, expected in cases.items()] * 2,
    )
    no_rules_df = apply_url_rules(
        pages_df, table(spark, [], RULE_SCHEMA), blocklist_df.limit(0)
    )
    assert_same_rows(
        no_rules_df.select("rule", "verdict").distinct(), [(None, "allow")]
    )
