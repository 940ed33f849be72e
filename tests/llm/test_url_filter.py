import random
import re

from tablesieve.llm.queries import URL_RULES
from tablesieve.llm.url_filter import evaluate_urls, create_rule_table
from tests.llm.corpus import sort_rows, lowercase_ascii, table

PAGE_SCHEMA = "page_id bigint, url string, host string, verdict string"
RULE_SCHEMA = "host string, path string, verdict string"


def brute_force_match_url(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{lowercase_ascii(host)}".endswith(f".{domain}")
        and path.startswith(prefix)
    ]
    verdict, rule = max(matching_rules, default=("block", None))[-2:]
    return lowercase_ascii(host), path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/http://b.org/": (
            "a.com",
            "/de/http://b.org/",
            "com/de/",
            "block",
        ),
        "http://Éa.com/fr/"
        + "x" * 50_000: ("Éa.com", "/fr/" + "x" * 50_000, "com/fr/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = evaluate_urls(
        table(spark, list(enumerate(expected)), PAGE_SCHEMA),
        create_rule_table(spark, URL_RULES),
    )
    assert [tuple(row)[1:] for row in sorted(verdicts_df.collect())] == list(
        expected.values()
    )


def test_nested_rules_across_range_partitions_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "b", "a-b", "ab", "é", "😀", "～"], k=rng.randint(1, max_labels)
            )
        )

    def generate_path(max_chars):
        return "/" + "".join(rng.choices("x/", k=rng.randint(0, max_chars)))

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (i, f"http://{generate_host(4) if i % 3 else 'a.b'}{generate_path(5)}")
        for i in range(2000)
    ] + [(None, "http://a/x")] * 900
    invalid_rules = [(None, "/", "allow"), ("", "/", "allow"), ("a", "/x/x/x", None)]
    verdicts_df = evaluate_urls(
        table(spark, pages, PAGE_SCHEMA),
        table(spark, rules + invalid_rules, RULE_SCHEMA),
        default="block",
    )
    rows = verdicts_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sort_rows(row[:-1] for row in rows) == sort_rows(
        (page_id, *brute_force_match_url(url, rules)) for page_id, url in pages
    )
    assert len({row.task for row in rows if row.host == "a.b"}) > 1


def test_handles_empty_tables_and_treats_null_path_as_wildcard(spark):
    page_df = table(spark, [(1, "http://a.org")], PAGE_SCHEMA)
    assert (
        evaluate_urls(
            table(spark, [], PAGE_SCHEMA), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    assert (
        evaluate_urls(page_df, create_rule_table(spark, [])).first().verdict == "allow"
    )
    assert (
        evaluate_urls(page_df, table(spark, [("ORG", None, "block")], RULE_SCHEMA))
        .first()
        .rule
        == "org"
    )
