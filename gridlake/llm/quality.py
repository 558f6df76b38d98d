"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on known high-quality
target documents and one on the whole raw corpus. A document's importance weight is its likelihood
ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights. The text column is never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    ln,
    shiftrightunsigned,
    xxhash64,
)

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    mix64,
    bounds_to_row_indices,
    text_slices,
)
from gridlake.llm.tables import stored
from gridlake.operators.ordering import with_global_row_number

# Whitespace separates tokens; a token is a run of punctuation (1) or of any other bytes (2).
TOKEN_BYTE_CLASSES = np.full(256, 2, np.uint8)
TOKEN_BYTE_CLASSES[list(string.punctuation.encode())] = 1
TOKEN_BYTE_CLASSES[list(string.whitespace.encode())] = 0

# Replaces any token equal to the previous one, so keyword stuffing is detected even for rare words.
REPEATED_TOKEN_HASH = np.uint64(0)

# Both models are smoothed with a uniform distribution to dampen noisy ratios in sparse buckets.
UNIFORM_SHARE = 0.5

# Weights are normalized to this many n-grams. Otherwise document length would outweigh quality.
EXAMPLE_NGRAMS = 512

# A text is plausible if the geometric mean of its n-grams' target-to-raw ratios exceeds this.
PLAUSIBLE_RATIO = 0.8


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each n-gram bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight over all of a text's n-grams, or null if it has none."""
        log_ratios, hasher = self.log_ratios, SpanHasher()

        @arrow_udf("double")
        def compute_log_weights(texts: pa.Array) -> pa.Array:
            weights = np.full(len(texts), np.nan)
            for row_slice in text_slices(texts):
                rows, buckets = _hash_ngrams(texts[row_slice], hasher, len(log_ratios))
                sums = np.bincount(rows, log_ratios[buckets])
                counts = np.bincount(rows)
                nonempty = np.flatnonzero(counts)
                weights[row_slice][nonempty] = (
                    EXAMPLE_NGRAMS * sums[nonempty] / counts[nonempty]
                )
            return pa.array(weights, from_pandas=True)

        return compute_log_weights(text.cast("string"))


def fit_importance_model(
    docs: DataFrame,
    targets: DataFrame,
    *,
    n_buckets: int = 10_000,
    max_targets: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ImportanceModel:
    """Fit n-gram models on all documents and on those whose ids are in ``targets``, in one pass.

    At most ``max_targets`` ids are sampled by hash, which keeps them small enough to broadcast.
    Duplicate target ids count once and null ids are ignored. If there is no target text, the two
    models are identical and every document has weight 1.
    """
    target_ids = (
        targets.select(*aliased_exprs(id=quoted(id_column), is_target="true"))
        .distinct()
        .orderBy(xxhash64("id"))
        .limit(max_targets)
    )
    texts = docs.select(
        *aliased_exprs(id=quoted(id_column), text=f"string({quoted(text_column)})")
    )
    labeled_texts = texts.join(broadcast(target_ids), "id", "left").select(
        "text", "is_target"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (raw, target) = SpanHasher(), np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
            for row_slice in text_slices(batch["text"]):
                rows, buckets = _hash_ngrams(
                    batch["text"][row_slice], hasher, n_buckets
                )
                raw += np.bincount(buckets, minlength=n_buckets)
                target += np.bincount(
                    buckets[is_target[row_slice][rows]], minlength=n_buckets
                )
        nonempty = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonempty, "raw": raw[nonempty], "target": target[nonempty]}
        )

    totals = (
        labeled_texts.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(*aliased_exprs(raw="sum(raw)", target="sum(target)"))
        .toArrow()
    )
    counts = np.zeros((2, n_buckets))
    counts[:, totals["bucket"].to_numpy()] = (
        totals["raw"].to_numpy(),
        totals["target"].to_numpy(),
    )
    if not counts[1].any():
        return ImportanceModel(np.zeros(n_buckets))
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    raw, target = np.log(
        (1 - UNIFORM_SHARE) * probabilities + UNIFORM_SHARE / n_buckets
    )
    return ImportanceModel(target - raw)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``log_weight``, ``gumbel_key`` and a ``kept`` flag for the top k.

    By default k is the number of documents that are plausible under the target model, so the sample
    is as large as the high-quality part of the corpus. Null, empty or blank texts have a null weight
    and are never kept. The noise is a hash of id and seed, so duplicate rows tie, and all rows tied
    with the k-th are kept. Null ids are treated like any other id. Other columns are ignored.
    """
    scores = _score_documents(docs, model, seed, id_column, text_column)
    in_top_k = coalesce(col("gumbel_key") >= _kth_largest_key(scores, k), lit(False))
    return scores.withColumn("kept", in_top_k).withColumnRenamed("id", id_column)


def keep_resampled(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows selected by :func:`resample`, preserving all columns.

    Gumbel keys are recomputed in the filter to avoid a join that would shuffle the text column.
    """
    cutoff = _kth_largest_key(
        _score_documents(docs, model, seed, id_column, text_column), k
    )
    weight = model.log_weight(col(quoted(text_column)))
    return docs.where(weight + _gumbel_noise(col(quoted(id_column)), seed) >= cutoff)


def _score_documents(
    docs: DataFrame, model: ImportanceModel, seed: int, id_column: str, text_column: str
) -> DataFrame:
    weight = model.log_weight(col(quoted(text_column)))
    weights = stored(
        docs.select(*aliased_exprs(id=quoted(id_column), log_weight=weight))
    )
    return weights.withColumn(
        "gumbel_key", col("log_weight") + _gumbel_noise(col("id"), seed)
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(f"gumbel {seed}"), doc_id), 12)
    return -ln(-ln((bits + 0.5) / 2.0**52))


def _kth_largest_key(scores: DataFrame, k: int | None) -> float:
    """Return the k-th largest key using a distributed sort, or the smallest if there are fewer than k."""
    if k is None:
        k = scores.where(
            col("log_weight") > EXAMPLE_NGRAMS * math.log(PLAUSIBLE_RATIO)
        ).count()
    ranked = with_global_row_number(
        scores.select("gumbel_key").dropna().orderBy(desc("gumbel_key"))
    )
    (key,) = ranked.where(col("place") <= k).agg(F.min("gumbel_key")).first()
    return math.inf if key is None else key


def _hash_ngrams(
    texts: pa.Array, hasher: SpanHasher, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens, bounds = hasher.tokens(texts, TOKEN_BYTE_CLASSES)
    rows = bounds_to_row_indices(bounds)
    same_row = rows[1:] == rows[:-1]
    tokens[1:][same_row & (tokens[1:] == tokens[:-1])] = REPEATED_TOKEN_HASH
    hashes = np.concatenate(
        [tokens, mix64(tokens[:-1] * GOLDEN_GAMMA + tokens[1:])[same_row]]
    )
    buckets = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return np.concatenate([rows, rows[1:][same_row]]), buckets.view(np.int64)
