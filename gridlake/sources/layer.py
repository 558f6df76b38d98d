"""A folder of named tables, each stored as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlake.sources import files
from gridlake.sources.csv_files import (
    read_csv,
    read_written_csv,
    tokens_to_null,
    write_csv,
)
from gridlake.workspace import run_concurrently

# In order of preference.
FORMATS = ("parquet", "csv")

# Written to a table's folder after all of its data. Contains the schema and the run ID.
COMMIT_FILE = "_receipt.json"


class MissingTableError(FileNotFoundError):
    """The requested table does not exist in the layer."""


class IncompleteTableError(OSError):
    """A table's folder exists, but its write never finished."""


@dataclass(frozen=True)
class Layer:
    """Saves and loads tables by name.

    Only tables with a commit file are loaded, so a partial write is never read as a complete
    table. Set ``foreign`` for a folder written by external tools, which has no commit files.
    ``run_id`` is recorded in every commit so a restarted run can find the tables it already wrote.
    With ``gzip_csv``, CSV tables are saved as ``.csv.gz`` files. Both plain and gzipped CSV load.
    """

    spark: SparkSession
    folder: str
    run_id: str | None = None
    foreign: bool = False
    gzip_csv: bool = False

    def path(self, name: str, file_format: str = "parquet") -> str:
        """Return a table's path. Names may come from data, so are escaped to prevent traversal."""
        if file_format not in FORMATS:
            raise ValueError(f"unknown format {file_format!r}; choose from {FORMATS}")
        return f"{self.folder}/{quote(name, safe='')}.{file_format}"

    def save(self, name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the saved data."""
        path = self.path(name, file_format)
        if file_format == "parquet":
            df.write.mode("overwrite").parquet(path, compression="zstd")
        elif files.exists(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} would be loaded instead of the new CSV table"
            )
        else:
            write_csv(df, path, gzipped=self.gzip_csv)
        commit = {"run_id": self.run_id, "schema": df.schema.jsonValue()}
        files.write_text(self.spark, f"{path}/{COMMIT_FILE}", json.dumps(commit))
        return self._read_saved(path, file_format, df.schema)

    def save_all(
        self, tables: Mapping[str, DataFrame], formats: Mapping[str, str] | None = None
    ) -> dict[str, DataFrame]:
        """Save tables concurrently, as Parquet unless overridden in ``formats``."""

        def save_table(name: str) -> DataFrame:
            return self.save(name, tables[name], (formats or {}).get(name, "parquet"))

        return dict(zip(tables, run_concurrently(self.spark, save_table, tables)))

    def load(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Load a table from Parquet, or from CSV if there is no Parquet table.

        An unreadable Parquet table raises an error instead of falling back to CSV.
        An external table without a commit file uses ``schema`` if given, or else schema inference.
        """
        for file_format in FORMATS:
            path = self.path(name, file_format)
            if not files.exists(self.spark, path):
                continue
            if commit := self._receipt(path):
                return self._read_saved(
                    path, file_format, StructType.fromJson(commit["schema"])
                )
            if self.foreign:
                return self._read(path, file_format, schema)
            raise IncompleteTableError(f"the write of {path} did not finish")
        raise MissingTableError(f"no table {name} in {self.folder}")

    def has(self, name: str) -> bool:
        """Return whether the table exists, committed or not."""
        return any(
            files.exists(self.spark, self.path(name, file_format))
            for file_format in FORMATS
        )

    def holds(self, name: str) -> bool:
        """Return whether the table was committed with this layer's ``run_id``."""
        commits = (
            self._receipt(self.path(name, file_format)) for file_format in FORMATS
        )
        return any(commit and commit["run_id"] == self.run_id for commit in commits)

    def _receipt(self, path: str) -> dict | None:
        commit_path = f"{path}/{COMMIT_FILE}"
        if not files.exists(self.spark, commit_path):
            return None
        return json.loads(files.read_text(self.spark, commit_path))

    def _read_saved(self, path: str, file_format: str, schema: StructType) -> DataFrame:
        if file_format == "csv":
            return tokens_to_null(read_written_csv(self.spark, path, schema))
        return self._read(path, file_format, schema)

    def _read(
        self, path: str, file_format: str, schema: StructType | None
    ) -> DataFrame:
        if file_format == "csv":
            return read_csv(self.spark, path, schema)
        reader = self.spark.read
        return (reader if schema is None else reader.schema(schema)).parquet(path)
