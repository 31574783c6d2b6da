"""Test URL filtering against hand-written verdicts and a brute-force rule scan. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat, format_string, lit, xxhash64

from strongroom.llm import UrlFilter, jobs, jobs_sql
from tests.llm.support import assert_equals_sql
from tests.support import to_multiset, get_physical_plan

RULES_SCHEMA = "verdict string, host string, path string"


def test_longest_matching_rule_takes_precedence(frame):
    long_host = "a." * 100_000 + "net"
    long_path = "/es/" + "x" * 1_000_000
    cases = [
        (
            "https://WWW.Example.com/en/1?x=/#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "unknown"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "unknown"),
        ("x://É.net/fr/\né://b.com/", "É.net", "/fr/\né://b.com/", "net/fr/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/es/", "block"),
        *[
            (url, "", "", None, "unknown")
            for url in ("example.com/en/", "://", "", None, None)
        ],
    ]
    pages_df = frame("url string, host int", *[(case[0], 1) for case in cases])
    verdicts_df = UrlFilter.build(frame(RULES_SCHEMA, *jobs.URL_RULES)).judge(
        pages_df, default="unknown"
    )
    assert to_multiset(verdicts_df) == to_multiset(cases)
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_hash_collisions_with_multiple_files_do_not_affect_verdicts(frame):
    rng = Random(1)

    def generate_host_and_path():
        return ".".join(
            rng.choices("abcd", k=rng.randint(2, 4))
        ), "/" + "x" * rng.randrange(3)

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)
    }
    urls = [generate_host_and_path() for _ in range(300)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for (domain, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((host, path, rule, verdict))
    rules_df = frame(
        RULES_SCHEMA, *[(verdict, *rule) for rule, verdict in rules.items()]
    )
    url_filter = UrlFilter.build(
        rules_df, file_bytes=400, digest=lambda key: xxhash64(key) % 4
    )
    assert len(url_filter.entries.file_names) > 1
    pages_df = frame("url string", *[(f"http://{host}{path}",) for host, path in urls])
    assert to_multiset(url_filter.judge(pages_df).drop("url")) == to_multiset(expected)


def test_large_multi_file_blocklist_blocks_exactly_the_listed_hosts(spark):
    host = format_string("site%d.example", "id")
    rules_df = (
        spark.range(0, 600_000, 2)
        .select(lit("block"), host, lit("/"))
        .toDF("verdict", "host", "path")
    )
    url_filter = UrlFilter.build(rules_df, file_bytes=1 << 20)
    pages_df = spark.range(0, 700_000, 7).select(
        "id", concat(lit("http://www."), host, lit("/a")).alias("url")
    )
    blocked_df = (
        url_filter.judge(pages_df).where(col("verdict") == "block").select("id")
    )
    assert len(url_filter.entries.file_names) >= 9
    assert to_multiset(blocked_df) == to_multiset(
        (site_id,) for site_id in range(0, 600_000, 14)
    )


def test_handles_conflicting_and_malformed_rules_and_enforces_size_limit(frame):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", None, "/"),
        (None, "b.org", "/"),
    ]
    pages_df = frame("url string", ("http://a.org",), ("http://b.org/",))
    verdicts_df = UrlFilter.build(
        frame(RULES_SCHEMA, *rules, ("block", "b.or", "g/"))
    ).judge(pages_df)
    assert to_multiset(verdicts_df.select("rule", "verdict")) == to_multiset(
        [("a.org", "block"), (None, "allow")]
    )
    with pytest.raises(ValueError):
        UrlFilter.build(frame(RULES_SCHEMA, *rules), max_bytes=10)


def test_empty_tables(frame):
    empty_filter = UrlFilter.build(frame(RULES_SCHEMA))
    assert (
        empty_filter.judge(frame("url string", ("http://a.org/",))).first().verdict
        == "allow"
    )
    assert empty_filter.judge(frame("url string")).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir / "sf0.1"
    assert_equals_sql(
        jobs.url_verdicts(spark, str(data_dir)),
        data_dir,
        "pages",
        jobs_sql.URL_VERDICTS,
    )
