"""Schemas, keys and loaders for the racing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridlake.operators.columns import conform_to_schema
from gridlake.sources.layer import Layer

WHOLE = LongType()
REAL = DoubleType()
TEXT = StringType()
DAY, MOMENT = DateType(), TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "race_results": _schema(
        race_id=WHOLE,
        championship_id=WHOLE,
        series=TEXT,
        race_date=DAY,
        circuit=TEXT,
        country=TEXT,
        driver_name=TEXT,
        team=TEXT,
        car_number=WHOLE,
        position=WHOLE,
        points=WHOLE,
        laps_completed=WHOLE,
        finish_status=TEXT,
        fastest_lap_time=TEXT,
        steward_notes=TEXT,
        published_at=MOMENT,
    ),
    "qualifying_results": _schema(
        race_id=WHOLE,
        session_date=DAY,
        circuit=TEXT,
        driver_name=TEXT,
        team=TEXT,
        car_number=WHOLE,
        qualifying_position=WHOLE,
        q1_time=TEXT,
        q2_time=TEXT,
        q3_time=TEXT,
        best_time=TEXT,
        gap_to_pole=REAL,
        track_condition=TEXT,
        published_at=MOMENT,
    ),
    "driver_standings": _schema(
        race_round=WHOLE,
        position=WHOLE,
        driver_name=TEXT,
        team=TEXT,
        nationality=TEXT,
        total_points=WHOLE,
        wins=WHOLE,
        podiums=WHOLE,
        pole_positions=WHOLE,
        fastest_laps=WHOLE,
        dnfs=WHOLE,
        races_completed=WHOLE,
        points_per_race=REAL,
    ),
    "constructor_standings": _schema(
        race_round=WHOLE,
        position=WHOLE,
        constructor=TEXT,
        engine=TEXT,
        team_principal=TEXT,
        driver_lineup=TEXT,
        total_points=WHOLE,
        wins=WHOLE,
        podiums=WHOLE,
        pole_positions=WHOLE,
        fastest_laps=WHOLE,
        dnfs=WHOLE,
        races_entered=WHOLE,
    ),
    "circuits_metadata": _schema(
        circuit_name=TEXT,
        city=TEXT,
        country=TEXT,
        circuit_length_km=REAL,
        total_laps=WHOLE,
        number_of_turns=WHOLE,
        lap_record=TEXT,
        lap_record_holder=TEXT,
        lap_record_year=WHOLE,
        drs_zones=WHOLE,
        first_f1_race=WHOLE,
        circuit_type=TEXT,
        elevation_change_m=WHOLE,
        race_distance_km=REAL,
    ),
    "historical_drivers": _schema(
        driver_name=TEXT,
        nationality=TEXT,
        last_team=TEXT,
        birth_year=WHOLE,
        debut_year=WHOLE,
        last_active_year=WHOLE,
        career_length_years=WHOLE,
        race_wins=WHOLE,
        pole_positions=WHOLE,
        podiums=WHOLE,
        fastest_laps=WHOLE,
        championships=WHOLE,
        estimated_race_starts=WHOLE,
        win_rate_percent=REAL,
        podium_rate_percent=REAL,
        career_status=TEXT,
    ),
    "result_amendments": _schema(
        amendment_id=WHOLE,
        race_id=WHOLE,
        driver_name=TEXT,
        change_kind=TEXT,
        position=WHOLE,
        points=WHOLE,
        finish_status=TEXT,
        reason=TEXT,
        decided_at=MOMENT,
        received_at=MOMENT,
    ),
    "raw_files": _schema(
        file_id=WHOLE,
        dataset=TEXT,
        file_name=TEXT,
        received_at=MOMENT,
        csv_text=TEXT,
    ),
}

# Expected keys of the master table's six source datasets.
DATASET_KEYS = {
    "race_results": ("race_id", "driver_name"),
    "qualifying_results": ("race_id", "driver_name"),
    "driver_standings": ("race_round", "driver_name"),
    "constructor_standings": ("race_round", "constructor"),
    "circuits_metadata": ("circuit_name",),
    "historical_drivers": ("driver_name",),
}
DATASETS = tuple(DATASET_KEYS)
DATASET_SCHEMAS = {name: SCHEMAS[name] for name in DATASETS}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir`` and conform it to its declared schema."""
    schema = SCHEMAS[name]
    return conform_to_schema(
        Layer(spark, data_dir, foreign=True).load(name, schema), schema
    )


def load_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the six source datasets from ``data_dir``, keyed by name."""
    return {name: load_table(spark, data_dir, name) for name in DATASETS}
