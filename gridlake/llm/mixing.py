"""Mix data sources to target weights using Poisson resampling.

A source's sampling rate is its target text size divided by its actual text size. Each document's
copy count is Poisson-distributed with that mean, and is drawn by inverse transform sampling from a
hash of its id. Sampling therefore needs no coordination and is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.llm.tables import PassthroughTable, stored
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join

# Counts further than this from the mean are too unlikely to sample with a 52-bit uniform value.
POISSON_TAIL_WIDTH = "(10 * sqrt(rate) + 20)"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the sampling ``rate`` per ``source`` for a mixture ``epochs`` times the corpus size.

    Target proportions follow ``weights``, normalized over the sources present; unlisted sources get
    zero weight. Without weights, each source is weighted by ``size ** (1 / temperature)``. Size is
    the character count plus one terminator per document, so null and empty texts also count. A
    null source is treated as a regular source.
    """
    if not all(
        0 <= weight < math.inf for weight in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes_df = stored(
        docs.groupBy(*aliased_exprs(source=f"string({quoted(source_column)})")).agg(
            *aliased_exprs(size=f"sum(coalesce(length({quoted(text_column)}), 0) + 1)")
        )
    )
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [
            (source, float(weight)) for source, weight in weights.items() if weight
        ]
        targets_df = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weighted_df = keyed_join(sizes_df, targets_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    (size_per_weight,) = weighted_df.agg(
        expr("try_divide(sum(size), sum(weight))")
    ).first()
    rate = col("weight") / col("size") * (epochs * (size_per_weight or 0.0))
    return weighted_df.select("source", rate.alias("rate"))


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row at its source's sampling rate and globally shuffle the result.

    Adds ``n_copies``, ``copy_no`` (1-based) and the sort key ``shuffle_key``, overwriting existing
    columns with those names. Rows with a sampled count of 0 or no rate for their source are
    dropped. Rows with the same id, including null, draw the same uniform value. Skewed sources stay
    distributed: Spark broadcasts the rates if their materialized size allows it, and otherwise
    splits the skewed join.
    """
    passthrough = PassthroughTable(docs)
    id_alias = passthrough[id_column]
    uniform_df = derive(
        passthrough.table,
        source=f"string({passthrough[source_column]})",
        uniform=f"shiftrightunsigned(xxhash64('copies {seed:d}', {id_alias}), 12) / {2**52}D",
    )
    counts_df = derive(
        keyed_join(uniform_df, stored(_build_poisson_cdfs(rates)), ["source"]),
        n_copies="fewest + size(filter(cumulative, share -> share <= uniform))",
    )
    copies_df = counts_df.filter("n_copies > 0").selectExpr(
        "*", "explode(sequence(1L, n_copies)) AS copy_no"
    )
    mixture_df = passthrough.restore(
        copies_df,
        n_copies="n_copies",
        copy_no="copy_no",
        shuffle_key=f"xxhash64('order {seed:d}', {id_alias}, copy_no)",
    )
    return mixture_df.orderBy("shuffle_key", quoted(id_column), "copy_no")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a ``cumulative`` array starting at count ``fewest``.

    Probability masses are relative to that of the minimum count, to stay stable at large rates.
    """
    running_window = "OVER (PARTITION BY source ORDER BY count)"
    counts_df = derive(
        rates.select("source", "rate").filter("rate > 0"),
        fewest=f"greatest(0L, floor(rate - {POISSON_TAIL_WIDTH}))",
    ).selectExpr(
        "*", f"explode(sequence(fewest, ceil(rate + {POISSON_TAIL_WIDTH}))) AS count"
    )
    pmf_df = derive(
        counts_df,
        mass=f"exp(sum(if(count = fewest, 0, ln(rate / count))) {running_window})",
    )
    cdf_df = derive(
        pmf_df,
        share=f"sum(mass) {running_window} / sum(mass) OVER (PARTITION BY source)",
    )
    return cdf_df.groupBy("source", "fewest").agg(
        *aliased_exprs(cumulative="sort_array(collect_list(share))")
    )
