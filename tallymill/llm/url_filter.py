"""Allow or block pages by URL, using only built-in expressions and no joins.

A small set of manual rules takes precedence. All other pages are checked against a blocklist of arbitrary size, which
is compiled into Bloom filter cascades over the input pages' own keys, so the lookup is exact. A blocklist that fits in
one cascade is probed without repartitioning the pages. A larger one is hash-partitioned into shards together with the
pages, and each cascade reads only the pages in its shard.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import first_match, literal_struct_array, alias_columns
from tallymill.llm.bloom_cascade import build_cascade
from tallymill.llm.frames import let, coalesce_empty
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Matches scripts, styles, tags and whitespace. Unclosed ones match to the end of input, so no text is scanned twice.
_NON_VISIBLE_HTML = (
    r"(?is)<script.*?(</script>|\z)|<style.*?(</style>|\z)|<[^>]*+(>|\z)|[ \t\n\r]++"
)
# A domain key's kind is its label count. A page has at most one key of each kind.
_PAGE_KIND = 0
_MAX_CASCADES_PER_PASS = 4


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule for paths that start with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {self.verdict!r}")


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    keys_per_cascade: int = 1_000_000,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each row of ``pages`` (``page_id``, ``url``).

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked when it is
    ``listed``. A blocklist ``key`` is either a domain, which also matches its subdomains, or a host and path, which
    matches a single page. Blocklist lookups ignore a URL's user info, port and trailing dot.

    ``keys_per_cascade`` limits the size of the cascade embedded in a query plan. For a larger blocklist, the pages are
    sharded once per high-volume key kind (pages, two-label domains, three-label domains and so on), regardless of the
    number of keys.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null, empty and duplicate keys are
    ignored. Rows are classified independently, so null and duplicate IDs are preserved. Long URLs are not truncated,
    and empty input returns no rows.
    """
    if keys_per_cascade < 1:
        raise ValueError("keys_per_cascade must be at least 1")
    trimmed = F.trim("key")
    key = F.concat(
        _ascii_lower(F.substring_index(trimmed, "/", 1)),
        F.regexp_extract(trimmed, "(?s)/.*", 0),
    )
    kind = F.when(F.col("key").contains("/"), _PAGE_KIND).otherwise(
        _count_labels(F.col("key"))
    )
    entries = materialize(
        blocklist.select(key.alias("key"))
        .filter("key != ''")
        .distinct()
        .withColumn("kind", kind)
    )
    key_counts = dict(entries.groupBy("kind").count().collect())

    rows = parse_urls(pages).withColumn("listed", F.lit(False))
    while sum(key_counts.values()) > keys_per_cascade:
        top_kind = max(key_counts, key=key_counts.get)
        rows = _flag_listed_by_shard(
            rows,
            entries,
            top_kind,
            math.ceil(key_counts.pop(top_kind) / keys_per_cascade),
        )
    if key_counts:
        rows = _flag_listed(rows, entries, sorted(key_counts))

    return rows.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        *alias_columns(
            rule="rule.host || rule.path",
            verdict="coalesce(rule.verdict, if(listed, 'block', 'allow'))",
        ),
        "listed",
    )


def parse_urls(pages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``page_id``, the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` that follows it."""
    host, path = (
        F.regexp_extract(coalesce_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), *extra_cols
    )


def find_domains_by_keyword(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """Build a blocklist of host suffixes, each starting at the first label with a hyphen-delimited keyword match."""
    labels = (
        parse_urls(pages)
        .select(F.split(_extract_domain(), r"\.").alias("labels"))
        .distinct()
    )
    keywords = F.lit(list(words)).cast("array<string>")
    start = F.array_position(
        F.transform(
            "labels", lambda label: F.arrays_overlap(F.split(label, "-"), keywords)
        ),
        True,
    )
    domain = F.array_join(F.slice("labels", F.nullifzero(start), F.size("labels")), ".")
    return labels.select(domain.alias("key")).dropna()


def find_thin_pages(pages: DataFrame, min_chars: int) -> DataFrame:
    """Build a blocklist of URLs where every capture's ``html`` has fewer than ``min_chars`` visible characters.

    These are stubs, error pages and navigation-only pages. Captures without a host or with null HTML are ignored.
    """
    visible_chars = F.length(F.regexp_replace("html", _NON_VISIBLE_HTML, "")).alias(
        "visible"
    )
    captures = parse_urls(pages, visible_chars).filter("host != ''")
    url_stats = captures.groupBy(_page_key(_extract_domain()).alias("key")).agg(
        F.max("visible").alias("visible")
    )
    return url_stats.filter(F.col("visible") < min_chars).select("key")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_domain() -> Column:
    return F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _count_labels(domain: Column) -> Column:
    return F.size(F.split(domain, r"\."))


def _page_key(domain: Column) -> Column:
    return F.concat(domain, F.expr("if(path = '', '/', path)"))


def _blocklist_keys(kinds: Sequence[int]) -> Column:
    """Return a page's blocklist lookup key for each of ``kinds``. A domain with too few labels is used as is."""

    def build_key(domain: Column, kind: int) -> Column:
        return (
            _page_key(domain)
            if kind == _PAGE_KIND
            else F.substring_index(domain, ".", -kind)
        )

    return let(
        _extract_domain(),
        lambda domain: F.array(*(build_key(domain, kind) for kind in kinds)),
    )


def _flag_listed(
    rows: DataFrame, entries: DataFrame, kinds: Sequence[int]
) -> DataFrame:
    """Flag rows with a blocklisted key of any of the given kinds, using a single cascade."""
    keys = _blocklist_keys(kinds)
    cascade = build_cascade(
        entries.filter(F.col("kind").isin(*kinds)),
        rows.select(F.explode(keys).alias("key")),
    )
    return rows.withColumn("listed", F.col("listed") | F.exists(keys, cascade.contains))


def _flag_listed_by_shard(
    rows: DataFrame, entries: DataFrame, kind: int, n_shards: int
) -> DataFrame:
    """Flag rows with a blocklisted key of the given kind, using one cascade per shard of keys.

    Each shard is a partition directory that many tasks can write and read, so skew is not a problem even if one host
    has a third of all pages. Each result is materialized so that no query plan embeds more than one cascade.
    """

    def shard_by(df: DataFrame, key: Column) -> DataFrame:
        return materialize(
            df.withColumn("shard", F.pmod(F.xxhash64(key), n_shards)),
            partition_by="shard",
        )

    pages = shard_by(rows, _blocklist_keys([kind])[0])
    keys = shard_by(entries.filter(F.col("kind") == kind), F.col("key"))

    def flag_shard(shard: int) -> DataFrame:
        in_shard = F.col("shard") == shard
        return materialize(
            _flag_listed(pages.filter(in_shard), keys.filter(in_shard), [kind]).drop(
                "shard"
            )
        )

    batches = batched(
        (partial(flag_shard, shard) for shard in range(n_shards)),
        _MAX_CASCADES_PER_PASS,
    )
    return reduce(
        DataFrame.union,
        (df for batch in batches for df in run_concurrently(rows.sparkSession, *batch)),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rows = [(rule.verdict, rule.host.lower(), rule.path) for rule in sorted_rules]
    rule_array = literal_struct_array(
        rows, verdict="string", host="string", path="string"
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.endswith(
            F.concat(F.lit("."), "host"), F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.startswith("path", rule["path"])

    return first_match(rule_array, matches_url)
