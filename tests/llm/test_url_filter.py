"""The URLs and rules in these tests are synthetic."""

import re
from itertools import product
from random import Random

import duckdb
import pytest
from pyspark.errors import PySparkException

from tallyworks.llm import jobs, plain_sql
from tallyworks.llm.url_filter import apply_url_rules
from tests.llm.corpus import sort_rows
from tests.support import assert_same_result

RULES_SCHEMA = "verdict string, host string, path string"


def make_pages_df(spark, rows):
    conflicting_columns = "1 AS host", "2 AS row_no", "3 AS key"
    return spark.createDataFrame(rows, "page_id bigint, url string").selectExpr(
        "*", *conflicting_columns
    )


def test_host_and_path_matching_and_rule_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "ftp://É.net/fr/\n"
        + "x" * 50_000: ("É.net", "/fr/\n" + "x" * 50_000, "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    result_df = apply_url_rules(
        make_pages_df(spark, rows), spark.createDataFrame(jobs.URL_RULES, RULES_SCHEMA)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_nested_rules_across_many_ranges_match_brute_force(strict_spark):
    rng = Random(1)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ab", "b-", "😀"], repeat=depth)
    ]
    paths = [
        "/" + "".join(parts)
        for depth in range(4)
        for parts in product("x/\U0010ffff", repeat=depth)
    ]
    rules = [
        tuple(map(rng.choice, (["allow", "block"], hosts[:40], paths[:20])))
        for _ in range(200)
    ]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)] + [
        "http://a.a.a/xx"
    ] * 300

    def brute_force_match(url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    invalid_rules = [(None, "a", "/"), ("allow", None, "/")]
    rules_df = strict_spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA)
    result_df = apply_url_rules(
        make_pages_df(strict_spark, list(enumerate(urls))), rules_df, default="block"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (page_id, *brute_force_match(url)) for page_id, url in enumerate(urls)
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    single_page_df = make_pages_df(spark, [(1, "http://a/")])
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert apply_url_rules(make_pages_df(spark, []), empty_rules_df).count() == 0
    assert sort_rows(apply_url_rules(single_page_df, empty_rules_df).collect()) == [
        (1, "a", "/", None, "allow")
    ]
    with pytest.raises(PySparkException, match="not deny"):
        apply_url_rules(
            single_page_df, spark.createDataFrame([("deny", "a", None)], RULES_SCHEMA)
        )


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS SELECT * FROM '{sample_dir}/pages.parquet'")
        assert_same_result(
            jobs.url_verdicts(spark, sample_dir),
            conn.sql(plain_sql.URL_VERDICTS).to_arrow_table(),
        )
