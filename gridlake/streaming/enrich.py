"""Streaming jobs that enrich rows and append them to a Parquet table exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from gridlake.functions.expressions import aliased_exprs
from gridlake.models.podium import fit_podium_model, with_podium_probability
from gridlake.models.training import (
    HELD_OUT_SEASON,
    QUALIFYING_INPUTS,
    save_and_reload_model,
)
from gridlake.operators.columns import derive
from gridlake.operators.joins import build_range_filter, salted_join
from gridlake.operators.skew import HotKeys, find_hot_keys
from gridlake.plans.master import LABEL, filter_classified, with_label
from gridlake.plans.racing import ENTRY_KEY, SEASON, load_results_with_qualifying
from gridlake.sources import files
from gridlake.sources.catalog import load_table
from gridlake.sources.keyed_table import Batch
from gridlake.streaming.copies import deduplicate_stream
from gridlake.streaming.replay import replay
from gridlake.workspace import output_folder

# Maximum time from the publication of a qualifying version to that of a matching result.
JOIN_WINDOW_HOURS = 72

# Spark expires state by event time, which is in the session's time zone and so needs some slack.
SLACK_HOURS = 2

# Common schema of the result and qualifying columns needed for the join.
VERSIONS_SCHEMA = """
    race_id bigint, driver_name string, published_at timestamp_ntz, place bigint, is_result boolean
"""


def append_to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet sink, whose metadata log hides uncommitted files."""
    return df.writeStream.format("parquet").option("path", path)


def enriched_results(
    results_df: DataFrame,
    circuits_df: DataFrame,
    careers_df: DataFrame,
    hot_drivers: HotKeys,
    max_delay: str | None = None,
) -> DataFrame:
    """Deduplicate and label classified results, then join their circuit and all matching careers.

    Stateful streams run without adaptive query execution, so skewed driver names must be known in
    advance. Compute them with ``find_hot_keys`` on the stored results.
    """
    circuit_dim_df = circuits_df.selectExpr(
        "circuit_name AS circuit", "circuit_type", "circuit_length_km"
    )
    career_dim_df = careers_df.select("driver_name", "debut_year", "race_wins")
    versions_df = filter_classified(results_df).select(
        *ENTRY_KEY, "published_at", "position", "circuit"
    )
    with_circuit_df = with_label(deduplicate_stream(versions_df, max_delay)).join(
        circuit_dim_df, "circuit", "left"
    )
    return salted_join(
        with_circuit_df, career_dim_df, "driver_name", hot_drivers, "left"
    ).select(
        *ENTRY_KEY,
        "published_at",
        "position",
        LABEL,
        *circuit_dim_df.columns[1:],
        *career_dim_df.columns[1:],
    )


def grid_and_finish_pairs(
    results_df: DataFrame, qualifying_df: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Join each result version to the entry's qualifying versions from the preceding 72 hours.

    ``max_delay`` sets a watermark so the join can evict rows that can no longer match.
    """

    def select_distinct_versions(df: DataFrame, position_col: str) -> DataFrame:
        valid_df = df.filter("driver_name IS NOT NULL")
        return deduplicate_stream(
            valid_df.select(*ENTRY_KEY, "published_at", position_col), max_delay
        )

    join_condition = f"""
        grid.race_id = finish.race_id AND grid.driver_name = finish.driver_name
        AND finish.published_at >= grid.published_at
        AND finish.published_at <= grid.published_at + INTERVAL {JOIN_WINDOW_HOURS} HOURS
        AND finish.event_time >= grid.event_time - INTERVAL {SLACK_HOURS} HOURS
        AND finish.event_time <= grid.event_time + INTERVAL {JOIN_WINDOW_HOURS + SLACK_HOURS} HOURS
    """
    grid_df = select_distinct_versions(qualifying_df, "qualifying_position").alias(
        "grid"
    )
    return grid_df.join(
        select_distinct_versions(results_df, "position").alias("finish"),
        expr(join_condition),
    ).selectExpr(
        "grid.race_id",
        "grid.driver_name",
        "grid.published_at AS qualifying_at",
        "finish.published_at AS result_at",
        "qualifying_position",
        "position",
        "qualifying_position - position AS grid_to_finish_delta",
    )


@dataclass(frozen=True)
class IncrementalPairJoin:
    """Computes :func:`grid_and_finish_pairs` over two streams without dropping late rows.

    A stream-stream join would read and write the state store several times per row. This class
    instead stores versions as Parquet and joins each batch in bulk to those of the same races. One
    rename commits a batch's versions and new pairs together, so each pair is written exactly once.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def follow(
        self, results_df: DataFrame, qualifying_df: DataFrame
    ) -> DataStreamWriter:
        """Join the two streams, appending each pair as soon as both sides have arrived."""
        finishes_df = results_df.selectExpr(
            *ENTRY_KEY, "published_at", "position AS place", "true AS is_result"
        )
        grid_df = qualifying_df.selectExpr(
            *ENTRY_KEY, "published_at", "qualifying_position", "false"
        )
        return finishes_df.union(grid_df).writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Read the pairs from all committed batches."""
        empty_df = derive(
            self.spark.read.schema(VERSIONS_SCHEMA).parquet(), is_new="true"
        )
        return self.spark.read.schema(_new_pairs(empty_df).schema).parquet(
            *self._paths("pairs")
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = Batch.of_stream(batch_df, batch_id)
        committed_dir = f"{self.folder}/batches/{batch.writer}-{batch.number}"
        if files.exists(spark, committed_dir):
            return
        staging_dir = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        batch_df.filter("driver_name IS NOT NULL").write.parquet(
            f"{staging_dir}/versions"
        )
        new_df = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{staging_dir}/versions")
        existing_df = spark.read.schema(VERSIONS_SCHEMA).parquet(
            *self._paths("versions")
        )
        existing_df = existing_df.filter(
            build_range_filter(new_df, "race_id")("race_id")
        )
        versions_df = (
            derive(new_df, is_new="true")
            .union(derive(existing_df, is_new="false"))
            .repartition(*ENTRY_KEY)
            .groupBy(*new_df.columns)
            .agg(*aliased_exprs(is_new="every(is_new)"))
        )
        _new_pairs(versions_df).write.parquet(f"{staging_dir}/pairs")
        files.make_folder(spark, f"{self.folder}/batches")
        files.rename(spark, staging_dir, committed_dir)

    def _paths(self, table_name: str) -> list[str]:
        batches_dir = f"{self.folder}/batches"
        return [
            f"{batches_dir}/{name}/{table_name}"
            for name in files.list_names(self.spark, batches_dir)
        ]


def _new_pairs(versions_df: DataFrame) -> DataFrame:
    """Return the pairs in which at least one side is flagged ``is_new``."""
    results_df = versions_df.filter("is_result").withColumnRenamed("place", "position")
    grid_df = versions_df.filter("NOT is_result").withColumnRenamed(
        "place", "qualifying_position"
    )
    return grid_and_finish_pairs(results_df.filter("is_new"), grid_df).union(
        grid_and_finish_pairs(results_df.filter("NOT is_new"), grid_df.filter("is_new"))
    )


def score_podium_probability(
    qualifying_df: DataFrame, model: PipelineModel, max_delay: str | None = None
) -> DataFrame:
    """Score each distinct qualifying row with a model that uses only that row's features."""
    versions_df = qualifying_df.filter("driver_name IS NOT NULL").select(
        *ENTRY_KEY, "published_at", *QUALIFYING_INPUTS
    )
    scored_df = with_podium_probability(
        deduplicate_stream(versions_df, max_delay), model
    )
    return scored_df.select(*ENTRY_KEY, "published_at", "podium_probability")


def stream_gold_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream results enriched with label, circuit and career into a gold table and return it."""
    circuits_df = load_table(spark, data_dir, "circuits_metadata")
    careers_df = load_table(spark, data_dir, "historical_drivers")
    race_results_df = load_table(spark, data_dir, "race_results")
    (hot_drivers,) = find_hot_keys(race_results_df, ["driver_name"])
    return _backfill(
        output_folder(spark, "enriched-results"),
        lambda results_df: enriched_results(
            results_df, circuits_df, careers_df, hot_drivers
        ),
        race_results_df,
    )


def stream_qualifying_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the results stream to the qualifying stream and return the stored pairs."""
    pair_join = IncrementalPairJoin(spark, output_folder(spark, "grid-and-finish"))
    replay(
        pair_join.follow,
        load_table(spark, data_dir, "race_results"),
        load_table(spark, data_dir, "qualifying_results"),
    )
    return pair_join.read()


def stream_podium_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the seasons before 2024, then score the qualifying stream from 2024 on."""
    output_dir = output_folder(spark, "podium-scoring")
    results_df = derive(
        filter_classified(load_results_with_qualifying(spark, data_dir)), season=SEASON
    )
    training_df = with_label(results_df.filter(f"season < {HELD_OUT_SEASON}"))
    fitted_model = fit_podium_model(training_df, QUALIFYING_INPUTS)
    model = save_and_reload_model(fitted_model, f"{output_dir}/model")
    is_held_out = f"year(published_at) >= {HELD_OUT_SEASON}"
    return _backfill(
        f"{output_dir}/scores",
        lambda qualifying_df: score_podium_probability(
            qualifying_df.filter(is_held_out), model
        ),
        load_table(spark, data_dir, "qualifying_results"),
    )


def _backfill(
    path: str, transform: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    replay(lambda *streams: append_to_parquet(transform(*streams), path), *tables)
    return tables[0].sparkSession.read.schema(transform(*tables).schema).parquet(path)
