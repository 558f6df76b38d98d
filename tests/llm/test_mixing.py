from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from gridlake.llm.mixing import compute_sampling_rates, replicate
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import largest_partition_share

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_mixture_matches_source_weights_with_poisson_counts(spark, many_partitions):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 6 = 0, 'rare', 'common') AS source", "'text' AS text"
    )
    mixture_df = replicate(
        docs, compute_sampling_rates(docs, {"rare": 1, "common": 1, "absent": 5})
    )
    rows = mixture_df.toPandas()
    assert len(rows) == pytest.approx(30_000, rel=0.02)
    assert rows.shuffle_key.is_monotonic_increasing
    for chunk in np.array_split((rows.source == "rare").to_numpy(), 5):
        assert chunk.mean() == pytest.approx(0.5, abs=0.03)
    histogram = Counter(Counter(rows.doc_id[rows.source == "rare"]).values())
    for n in range(1, 7):
        assert histogram[n] / 5000 == pytest.approx(
            3**n / math.factorial(n) / math.e**3, abs=0.02
        )
    assert largest_partition_share(mixture_df) < 0.25


def test_sampling_is_deterministic_per_seed_and_supports_large_rates(spark):
    docs = table(spark, [(n, "x", "a") for n in range(20)], DOCUMENTS_SCHEMA)
    rates_df = table(spark, [("a", 2500.0)], "source string, rate double")

    def sample_copy_counts(df, seed):
        return dict(
            replicate(df, rates_df, seed=seed).groupBy("doc_id").count().collect()
        )

    counts = sample_copy_counts(docs, 1)
    assert (
        counts
        == sample_copy_counts(docs.repartition(5), 1)
        != sample_copy_counts(docs, 2)
    )
    assert np.mean(list(counts.values())) == pytest.approx(2500, abs=40)
    assert 25 < np.std(list(counts.values())) < 80


def test_mixing_handles_edge_case_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (2, "", "a"), (None, "x" * 7, "b")]
    rows.append((3, "x" * 10**6, "c"))
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "rate", "uniform", "COPY_NO"
    )
    rates_df = compute_sampling_rates(
        docs, {None: 1, "a": 2, "b": 8}, epochs=220 / 1_000_012
    )
    assert dict(rates_df.collect()) == pytest.approx(
        {None: 20, "a": 20, "b": 20, "c": 0}
    )
    mixture = replicate(docs, rates_df).collect()
    assert {row.doc_id for row in mixture} == {1, 2, None}
    assert {(row.rate, row.uniform, row["a.b"]) for row in mixture} == {("extra",) * 3}
    assert set(Counter(row.copy_no for row in mixture if row.doc_id == 2).values()) == {
        2
    }
    assert replicate(docs.limit(0), compute_sampling_rates(docs.limit(0))).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs, {"a": -1})
