"""URL allowlist/blocklist filtering by host and path, using one equi-join for any number of rules.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. The join key
is the first four bytes of their SHA-256 digest, and the full digest verifies each match.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tillwatch.llm.frames import left_join_null_safe

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column | str, path: Column | str) -> Column:
    # A URL's host and path cannot contain "?", so it is an unambiguous delimiter.
    return unhex(sha2(concat_ws("?", host, path), 256))


def _prefix(digest_column: str) -> Column:
    return substring(digest_column, 1, _PREFIX_BYTES)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path; block takes precedence over allow."""
    return (
        rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
        .groupBy(
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(bool_or(col("action") == BLOCK).alias("blocks"))
    )


def _build_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build each URL's lookup digests, only for the host depths and path lengths in ``rules``."""
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(length("path"))
    ).first()
    host_suffixes = transform(
        lit(host_depths).cast("array<int>"),
        lambda depth: call_function("substring_index", "host", lit("."), -depth),
    )
    path_prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda n: left("path", n)
    )
    return (
        urls.withColumn("host_suffix", explode(array_distinct(host_suffixes)))
        .withColumn("path_prefix", explode(array_distinct(path_prefixes)))
        .select("host", "path", _digest("host_suffix", "path_prefix").alias("digest"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` follows :data:`RULE_SCHEMA`. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest match takes precedence, and block rules break ties.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    Host and path are empty if the URL is null or has no ``://``. A null rule path is treated as
    empty, and rules with no host or an unknown action are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    url = coalesce(url_column, lit(""))
    url_parts = {
        "host": _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }
    pages = pages.withColumns(url_parts)
    rules = _deduplicate_rules(rules)

    rule_name = concat("host", "path")
    hashed_rules = rules.select(
        _digest("host", "path").alias("rule_digest"),
        struct(length(rule_name), "blocks", rule_name.alias("rule")).alias(
            "precedence"
        ),
    )
    best_matches = (
        _build_lookup_digests(pages.select("host", "path").distinct(), rules)
        .join(hashed_rules, _prefix("digest") == _prefix("rule_digest"))
        .groupBy("host", "path")
        .agg(expr("max(precedence) filter (where digest = rule_digest)").alias("best"))
        .filter("best is not null")
        .select(
            "host",
            "path",
            "best.rule",
            when(col("best.blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        )
    )
    classified = left_join_null_safe(
        pages, {name: col(name) for name in url_parts}, best_matches
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))
