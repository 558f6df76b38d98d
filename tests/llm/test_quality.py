from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from gridlake.llm.quality import (
    EXAMPLE_NGRAMS,
    UNIFORM_SHARE,
    ImportanceModel,
    fit_importance_model,
    keep_resampled,
    resample,
)
from gridlake.llm.tables import read_table
from tests.llm.corpus import documents, make_text, table, with_conflicting_columns
from tests.support import physical_plan


def ngrams(text: str) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    tokens = [
        None if token == prev else token for prev, token in zip(["", *tokens], tokens)
    ]
    return [*tokens, *zip(tokens, tokens[1:])]


def test_log_weights_match_unhashed_reference(spark):
    texts = ["a b c, a b", "b c d.", "x!! x!! y y y", "a d"]
    n_buckets = 1 << 18
    docs = documents(spark, texts)
    model = fit_importance_model(docs, docs.filter("doc_id < 2"), n_buckets=n_buckets)

    def log_probability(ngram, corpus):
        counts = Counter(gram for text in corpus for gram in ngrams(text))
        frequency = counts[ngram] / counts.total()
        return math.log((1 - UNIFORM_SHARE) * frequency + UNIFORM_SHARE / n_buckets)

    for row in resample(docs, model).collect():
        doc_ngrams = ngrams(texts[row.doc_id])
        log_ratios = [
            log_probability(g, texts[:2]) - log_probability(g, texts)
            for g in doc_ngrams
        ]
        assert row.log_weight == pytest.approx(EXAMPLE_NGRAMS * np.mean(log_ratios))


def test_predicts_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_importance_model(docs, labels.filter("quality = 1 AND doc_id % 3 > 0"))
    holdout_df = resample(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        holdout_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_top_k_sampling_is_proportional_to_weights(spark):
    docs = documents(spark, ["good", "poor"] * 10_000)
    fitted_model = fit_importance_model(docs, docs.filter("text = 'good'"))
    model = ImportanceModel(
        (fitted_model.log_ratios > 0) * math.log(3) / EXAMPLE_NGRAMS
    )
    sample_counts = Counter(
        row.text for row in keep_resampled(docs, model, k=1000).collect()
    )
    assert sample_counts.total() == 1000 and 700 < sample_counts["good"] < 790


def test_resampling_handles_edge_case_rows(spark):
    text = make_text(1, 50)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, text * 9000),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "log_weight", "is_target"
    )
    model = fit_importance_model(docs, docs)
    scores = resample(docs, model).collect()
    assert Counter(row.doc_id for row in scores if row.kept) == {1: 2, None: 1, 5: 1}
    assert {row.doc_id for row in scores if row.log_weight is None} == {2, 3, 4}
    sampled_df = keep_resampled(docs, model)
    assert sampled_df.columns == docs.columns and sampled_df.count() == 4
    assert "Exchange" not in physical_plan(sampled_df)


def test_resampling_handles_empty_targets_or_documents(spark):
    docs = documents(spark, ["a b", "c"])
    assert keep_resampled(docs, fit_importance_model(docs, docs.limit(0))).count() == 2
    assert resample(docs.limit(0), fit_importance_model(docs.limit(0), docs)).isEmpty()
