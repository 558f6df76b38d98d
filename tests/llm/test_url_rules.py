from __future__ import annotations

import random

import duckdb
import pytest

from gridlake.definitions import get_job_sql
from gridlake.llm.jobs import URL_RULES, url_verdicts
from gridlake.llm.url_rules import apply_url_rules
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_table, physical_plan

RULES_SCHEMA = "host string, path string, verdict string"


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir):
    verdicts_df = url_verdicts(spark, medium_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        assert_same_table(
            verdicts_df, connection.sql(get_job_sql(url_verdicts)).to_arrow_table()
        )
    assert not any(
        node in physical_plan(verdicts_df) for node in ("Python", "Arrow", "NestedLoop")
    )


def test_handles_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://EXAMPLE.com/en/a?b/c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/#": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://Éexample.com/en/": ("Éexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?x=y://net/es/": ("example.com", "", None, "allow"),
        "x://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://a.net/es": ("a.net", "/es", None, "allow"),
        "://.net/es/\n": (".net", "/es/\n", "net/es/", "block"),
        f"x://{long_host}{'/fr' * 20_000}": (
            long_host,
            "/fr" * 20_000,
            "net/fr/",
            "block",
        ),
    }
    urls_df = table(spark, [(url,) for url in expected] * 2, "url string")
    pages_df = with_conflicting_columns(urls_df, "host", "Verdict", "prefix")
    rules_df = table(spark, URL_RULES, RULES_SCHEMA)
    rows = apply_url_rules(pages_df, rules_df).collect()
    assert len(rows) == 2 * len(expected) and {row.prefix for row in rows} == {"extra"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert (
        apply_url_rules(pages_df, rules_df.limit(0), default="block")
        .filter("verdict != 'block'")
        .isEmpty()
    )


def test_prefix_collisions_and_tied_rules_match_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    pages_df = table(
        spark,
        [("http://" + "".join(random_host_and_path()),) for _ in range(500)],
        "url string",
    )
    for row in apply_url_rules(
        pages_df, table(spark, rules, RULES_SCHEMA), prefix_bytes=1
    ).collect():
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("a", "x", "block"), ("a", "/", "maybe")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="malformed"):
        apply_url_rules(
            table(spark, [], "url string"), table(spark, [rule], RULES_SCHEMA)
        )
