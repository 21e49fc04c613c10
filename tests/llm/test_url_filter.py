"""URL filter tests. All URLs are synthetic test data."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tallymill.crosscheck import build_query
from tallymill.llm import url_filter
from tallymill.llm.bloom_cascade import build_cascade
from tallymill.llm.queries import URL_RULES, url_verdicts
from tallymill.llm.url_filter import Rule, classify_urls, find_thin_pages
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, values

PAGE_SCHEMA = "page_id long, url string"


def make_blocklist(spark, *keys):
    return table(spark, [(key,) for key in keys], "key string")


@pytest.fixture
def cascades(monkeypatch) -> list:
    """Record each Bloom filter cascade the URL filter builds, along with the key count of its universe."""
    recorded = []

    def build_and_record(blocklist, universe):
        recorded.append(
            (cascade := build_cascade(blocklist, universe), universe.count())
        )
        return cascade

    monkeypatch.setattr(url_filter, "build_cascade", build_and_record)
    return recorded


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(60_000).selectExpr("string(id % 50000) AS key")
    blocklist = spark.range(0, 70_000, 7).selectExpr("string(id) AS key")
    cascade = build_cascade(blocklist, universe, min_hashes=3)
    key = F.col("key")
    is_blocklisted = key.cast("long") % 7 == 0
    assert (
        universe.filter(cascade.levels[0].may_contain(key) != is_blocklisted).count()
        > 100
    )
    assert universe.filter(cascade.contains(key) != is_blocklisted).count() == 0
    assert (
        len(cascade.levels) > 3
        and 8 * sum(len(level.words) for level in cascade.levels)
        < 2 * blocklist.count()
    )


def test_longest_matching_rule_applies_with_fallback_to_blocklist(spark):
    cases = {
        "http://A.Example.NET/en/x?y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://bad.org/fr/#a": ("bad.org", "/fr/", "org/fr/", "allow"),
        "https://me@www.BAD.org.:8080/a": ("me@www.bad.org.:8080", "/a", None, "block"),
        "https://notbad.org/?from=http://bad.org/": ("notbad.org", "/", None, "allow"),
        "https://bad.org.example/": ("bad.org.example", "/", None, "allow"),
        "ftp://files.example/Spam#top": ("files.example", "/Spam", None, "block"),
        "ftp://files.example/spam": ("files.example", "/spam", None, "allow"),
        "http://É.example/\n": ("É.example", "/\n", None, "allow"),
        f"http://{'a.' * 50_000}bad.org": (
            f"{'a.' * 50_000}bad.org",
            "",
            None,
            "block",
        ),
        "bad.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(table(spark, enumerate(cases), PAGE_SCHEMA))
    classified_df = classify_urls(
        pages,
        make_blocklist(spark, " Bad.org", "bad.org", "FILES.example/Spam", "", None),
        URL_RULES,
    )
    assert collect_by_key(classified_df, "page_id", "host path rule verdict") == dict(
        enumerate(cases.values())
    )


def test_blocklist_split_across_cascades_gives_same_results(spark):
    pages = spark.range(3000).selectExpr(
        "id AS page_id", "concat('http://www.site', id, '.example/') AS url"
    )
    blocklist = spark.range(0, 3000, 10).selectExpr(
        "concat('site', id, '.example') AS key"
    )
    listed_by_page = collect_by_key(
        classify_urls(pages, blocklist, keys_per_cascade=150), "page_id", "listed"
    )
    assert listed_by_page == {key: key % 10 == 0 for key in range(3000)}


@pytest.mark.parametrize(("keys_per_cascade", "n_cascades"), [(250, 5), (100, 8)])
def test_total_keys_scanned_is_independent_of_cascade_count(
    spark, cascades, keys_per_cascade, n_cascades
):
    site_expr = "if(id % 3 = 0, 'hot.example', concat('site', id, '.example'))"
    pages = spark.range(3000).selectExpr(
        "id AS page_id", f"concat('http://w', id % 2, '.', {site_expr}, '/', id) AS url"
    )
    domains = spark.range(0, 3000, 10).selectExpr(
        "concat('site', id, '.example') AS key"
    )
    urls = spark.range(0, 3000, 9).selectExpr("concat('w0.hot.example/', id) AS key")
    blocklist = domains.union(urls).union(
        make_blocklist(spark, "w1.site1.example", "w1.site2.example", "test")
    )
    listed_by_page = collect_by_key(
        classify_urls(pages, blocklist, keys_per_cascade=keys_per_cascade),
        "page_id",
        "listed",
    )
    assert listed_by_page == {
        key: key % 18 == 0 if key % 3 == 0 else key % 10 == 0 or key == 1
        for key in range(3000)
    }
    assert (
        len(cascades) == n_cascades
        and sum(n_keys for _, n_keys in cascades) == 4 * 3000
    )


def test_url_is_thin_when_no_capture_has_enough_visible_text(spark):
    captures = [
        (
            "http://a.example/stub?x",
            "<SCRIPT>var long = '</p>';</script><style>p {}</style><p>a b\nc d</p>",
        ),
        ("http://a.example/mended", ""),
        ("https://A.example:443/mended#top", "<p>abcde</p>"),
        ("http://open.example", "ab" + "<script <" * 100_000),
        ("http://a.example/unfetched", None),
        (None, ""),
    ]
    pages = table(
        spark, [(1, *capture) for capture in captures], f"{PAGE_SCHEMA}, html string"
    )
    assert values(find_thin_pages(pages, 5), "key") == [
        ("a.example/stub",),
        ("open.example/",),
    ]


def test_handles_empty_tables_and_null_or_duplicate_ids(spark):
    pages = table(
        spark,
        [(None, "http://a.example/"), *[(1, "http://a.example/")] * 2],
        PAGE_SCHEMA,
    )
    assert values(classify_urls(pages, make_blocklist(spark)), "page_id verdict") == [
        (None, "allow"),
        *[(1, "allow")] * 2,
    ]
    assert classify_urls(pages.limit(0), make_blocklist(spark, "a.example")).isEmpty()
    assert classify_urls(
        pages.limit(0),
        make_blocklist(spark, "a.example", "b.example"),
        keys_per_cascade=1,
    ).isEmpty()


def test_sample_verdicts_match_reference_sql_without_join_or_shuffle(
    spark, sample_data, cascades
):
    verdicts_df = url_verdicts(spark, str(sample_data / "sf0.1"))
    ((cascade, _),) = cascades
    assert len(cascade.levels) > 1
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(sample_data / "sf0.1" / "pages.parquet")
        ).create_view("pages")
        assert_same_rows(
            verdicts_df.toArrow(),
            connection.sql(build_query("url_verdicts")).to_arrow_table(),
        )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert not verdicts_df.filter("rule IS NULL AND verdict = 'block'").isEmpty()


def test_rule_order_breaks_ties_between_equal_length_rules(spark):
    pages = table(spark, [(1, "https://a.example/x/y")], "page_id long, url string")
    rules = [Rule("allow", "a.example", "/x"), Rule("block", "example", "/x/y")]
    for ordered_rules in rules, rules[::-1]:
        assert (
            classify_urls(pages, table(spark, [], "key string"), ordered_rules)
            .first()
            .verdict
            == ordered_rules[0].verdict
        )
