import hashlib
from collections import Counter
from itertools import count

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import table
from tillwatch.llm import queries
from tillwatch.llm.url_filter import RULE_SCHEMA, classify_urls

RULES = [
    *queries.URL_RULES,
    ("allow", "Shop.Example.ORG", "/es/"),
    ("allow", "tie.net", "/"),
    ("block", "net", "/same"),
    ("allow", "both.net", None),
    ("block", "both.net", ""),
    ("block", None, "/"),
    (None, "org", "/"),
]

EXPECTED_VERDICTS = {
    "https://WWW.Example.org/es/1?q=/de/#x": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://a.shop.example.org/es/": (
        "a.shop.example.org",
        "/es/",
        "shop.example.org/es/",
        "allow",
    ),
    "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
    "://É.com/de/" + "x" * 50_000: ("É.com", "/de/" + "x" * 50_000, "com/de/", "block"),
    "http://tie.net/same": ("tie.net", "/same", "net/same", "block"),
    "http://both.net": ("both.net", "", "both.net", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_applies_to_edge_case_and_duplicate_urls(spark):
    pages_df = table(spark, [(url,) for url in EXPECTED_VERDICTS] * 2, "url string")
    pages_df = pages_df.withColumns(
        {name: lit(7) for name in ("host", "verdict", "digest")}
    )
    verdicts_df = classify_urls(pages_df, table(spark, RULES, RULE_SCHEMA))
    actual = Counter(
        map(
            tuple,
            verdicts_df.select(
                "digest", "url", "host", "path", "rule", "verdict"
            ).collect(),
        )
    )
    assert actual == {
        (7, url, *verdict): 2 for url, verdict in EXPECTED_VERDICTS.items()
    }


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_prefix: dict[bytes, str] = {}
    for host in map("site{}".format, count()):
        blocked_host = host_by_prefix.setdefault(
            hashlib.sha256(f"{host}?/".encode()).digest()[:4], host
        )
        if blocked_host != host:
            break
    pages_df = table(
        spark, [(f"http://{host}/",), (f"http://{blocked_host}/",)], "url string"
    )
    verdicts_df = classify_urls(
        pages_df, table(spark, [("block", blocked_host, "/")], RULE_SCHEMA)
    )
    assert dict(verdicts_df.select("host", "verdict").collect()) == {
        host: "allow",
        blocked_host: "block",
    }


def test_url_verdicts_match_reference_sql_on_sample_pages(spark, small_shop):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_shop}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert sorted(queries.url_verdicts(spark, small_shop).collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("urls", "rules"), [([], RULES), ([("http://example.org/",)], [])]
)
def test_empty_pages_or_rules(spark, urls, rules):
    verdicts_df = classify_urls(
        table(spark, urls, "url string"),
        table(spark, rules, RULE_SCHEMA),
        default="block",
    )
    assert verdicts_df.select("rule", "verdict").collect() == [(None, "block")] * len(
        urls
    )
