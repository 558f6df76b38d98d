"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.graphs import connected_components
from gridlake.operators.joins import with_group_aggregates
from gridlake.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings
from gridlake.sources.layer import Layer
from gridlake.workspace import discarding_scratch, scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory without enforcing a schema."""
    return Layer(spark, data_dir, foreign=True).load(name)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, so it survives executor loss, and read it back.

    Its shuffle files are cleaned up immediately, so only one step's shuffle data is on disk at a time.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "corpus"))


def materialize_step(
    step: Callable[..., DataFrame], df: DataFrame, /, *args
) -> DataFrame:
    """Materialize ``step(df, *args)`` and delete the intermediate tables it created."""
    path = scratch_folder(df.sparkSession, "corpus")
    with discarding_scratch(df.sparkSession):
        return _write_and_reload(step(df, *args), path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` with an edge to its connected ``component``, labeled by an arbitrary member id."""
    return materialize_step(connected_components, edges).toDF("id", "component")


def relabel_by_min_id(components: DataFrame) -> DataFrame:
    """Relabel each ``component`` with its minimum ``id``."""
    with_min_id = with_group_aggregates(components, ["component"], least="min(id)")
    return with_min_id.selectExpr("id", "least AS component")


class PassthroughTable:
    """An input DataFrame with columns aliased by position to avoid collisions with internal columns."""

    def __init__(self, df: DataFrame) -> None:
        self._aliases = {name: f"_{i}" for i, name in enumerate(df.columns)}
        self.table = df.toDF(*(f"_{i}" for i in range(len(df.columns))))

    def __getitem__(self, name: str) -> str:
        return self._aliases[name]

    def restore(self, df: DataFrame, /, **new_columns: str | Column) -> DataFrame:
        """Restore the original column names and add ``new_columns``, replacing same-named columns."""
        new_names = {name.lower(): name for name in new_columns}
        input_columns = {
            new_names.get(name.lower(), name): alias
            for name, alias in self._aliases.items()
        }
        return df.select(*aliased_exprs(**input_columns | new_columns))
