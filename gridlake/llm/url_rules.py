"""URL allowlists and blocklists, using only DataFrame functions.

Each URL is expanded into its host-suffix and path-prefix expressions. These are joined to the
rules on a short SHA-256 prefix, and matches are verified against the full digest. The cost per URL
therefore does not grow with the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    when,
)

from gridlake.functions.expressions import aliased_exprs
from gridlake.llm.tables import PassthroughTable
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace each row's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` has a ``host``, a ``path`` (empty, or starting with a slash) and a ``verdict``. A rule
    matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    rule takes precedence; ties go to the longer host, then to block. If no rule matches, ``rule``
    is null and the verdict is ``default``. A null rule path is treated as empty; any other
    malformed rule raises ``ValueError``.

    A URL that is null or lacks ``://`` has an empty host and path. Ports, usernames and
    percent-encoding are not normalized. All rows are preserved, including duplicates.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rules = rules.select(
        *aliased_exprs(
            host=_ascii_lower(col("host")), path="coalesce(path, '')", verdict="verdict"
        )
    )
    label_counts, path_lengths = _get_rule_lengths(rules)

    def with_hash_columns(
        df: DataFrame, expression: str, digest_column: str
    ) -> DataFrame:
        hashed_df = derive(df, **{digest_column: f"unhex(sha2({expression}, 256))"})
        return derive(
            hashed_df, prefix=f"substring({digest_column}, 1, {prefix_bytes:d})"
        )

    passthrough = PassthroughTable(pages)
    url = col(passthrough[url_column]).cast("string")
    parsed_df = passthrough.table.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    candidates = (
        parsed_df.select("host", "path", explode(label_counts).alias("n_labels"))
        .filter("n_labels <= size(split(host, '[.]'))")
        .withColumn("lengths", F.filter(path_lengths, lambda n: n <= length("path")))
        .withColumn("path_length", explode("lengths"))
    )
    hashed_candidates = with_hash_columns(
        candidates,
        "substring_index(host, '.', -n_labels) || left(path, path_length)",
        "digest",
    )
    hashed_rules = with_hash_columns(rules, "host || path", "rule_digest").selectExpr(
        "prefix",
        "rule_digest",
        "struct(length(host || path), length(host), verdict, host || path AS rule) AS ranked",
    )
    best_matches = (
        hashed_candidates.join(hashed_rules, "prefix")
        .groupBy("host", "path")
        .agg(*aliased_exprs(winner="max(ranked) FILTER (WHERE digest = rule_digest)"))
    )
    return passthrough.restore(
        keyed_join(parsed_df, best_matches, ["host", "path"], "left"),
        host="host",
        path="path",
        rule="winner.rule",
        verdict=f"coalesce(winner.verdict, '{default}')",
    )


def _get_rule_lengths(rules: DataFrame) -> tuple[Column, Column]:
    """Validate the rules and return their distinct host label counts and path lengths as arrays.

    Only candidates of these lengths can match, so the longest rule bounds the number of candidates,
    even for a very long URL.
    """
    is_valid = expr("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
    is_valid &= col("verdict").isin(*VERDICTS)
    label_counts, path_lengths, malformed_rule = rules.agg(
        collect_set(size(split("host", "[.]"))),
        collect_set(length("path")),
        F.max(when(~is_valid.eqNullSafe(True), struct("host", "path", "verdict"))),
    ).first()
    if malformed_rule:
        raise ValueError(f"malformed URL rule {tuple(malformed_rule)}")
    return lit(sorted(label_counts)).cast("array<int>"), lit(sorted(path_lengths)).cast(
        "array<int>"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
