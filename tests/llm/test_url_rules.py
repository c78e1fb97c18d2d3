"""Tests for URL rule matching, against a reference that checks every rule for every URL."""

import random
import re

from roomledger.definitions import render_definition
from roomledger.llm import queries, settings
from roomledger.llm.url_rules import classify_urls, create_rules_table
from tests.comparing import assert_matches_sql, get_physical_plan, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tests.scaling import as_if_large


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")


def get_expected_decision(host, path, rules):
    matches = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict


def test_url_verdicts_match_reference_sql_without_python_udfs(spark, small_dir):
    result = queries.url_verdicts(spark, small_dir)
    assert_matches_sql(result, render_definition("url_verdicts"), small_dir)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))


def test_classifies_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?to=/x": ("a.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "HTTP://É.Example.NET/en/A#/b": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/\n\U0010ffff?y://org/fr/": (
            "example.com",
            "/de/\n\U0010ffff",
            "example.com/de/",
            "block",
        ),
        "://"
        + "a." * 20_000
        + "org/fr/": ("a." * 20_000 + "org", "/fr/", "org/fr/", "allow"),
    }
    pages = with_conflicting_columns(make_pages(spark, expected))
    classified_df = classify_urls(
        pages.union(pages), create_rules_table(spark, settings.URL_RULES)
    )
    assert sorted(classified_df.columns) == sorted(pages.columns)
    results = collect_rows(
        classified_df, "page_id", "key", "host", "path", "rule", "verdict"
    )
    assert (
        results[::2]
        == results[1::2]
        == [(page_id, "theirs", *row) for page_id, row in enumerate(expected.values())]
    )


def test_overlapping_rules_and_skewed_host_match_brute_force(spark):
    rng = random.Random(1)

    def generate_address(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", ""], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_address(3, 3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    addresses = [generate_address(4, 5) for _ in range(1000)] + [
        ("a.b", generate_address(1, 7)[1]) for _ in range(500)
    ]
    pages = make_pages(spark, [f"http://{host}{path}" for host, path in addresses])
    rules_df = spark.createDataFrame(
        [*rules, (None, "/", "block")], "host STRING, path STRING, verdict STRING"
    )
    with as_if_large(spark):
        actual = collect_rows(classify_urls(pages, rules_df).drop("url"))
    assert actual == [
        (page_id, *get_expected_decision(*address, rules))
        for page_id, address in enumerate(addresses)
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    assert classify_urls(
        make_pages(spark, []), create_rules_table(spark, settings.URL_RULES)
    ).isEmpty()
    unmatched_df = classify_urls(
        make_pages(spark, ["http://a.net/"]),
        create_rules_table(spark, []),
        default="block",
    )
    assert collect_rows(unmatched_df, "rule", "verdict") == [(None, "block")]
