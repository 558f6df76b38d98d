"""Small racing tables covering edge cases and data quality issues. All data is synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timedelta
from random import Random

from gridlake.sources.catalog import DATASET_SCHEMAS

# The last two names sort differently by code point than by UTF-16 code unit.
DRIVERS = [
    "Ana Ruiz",
    "ana ruiz",
    " Ana  Ruiz",
    "Bo Lind",
    "Cé Noël",
    "Ce\N{COMBINING ACUTE ACCENT} Noe\N{COMBINING DIAERESIS}l",
    'Dee "Dash" Oka',
    "Eli Moss, Jr.",
    "Fay Wu",
    "GUEST  driver",
    "None",
    "",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}ed",
    "\N{RACING CAR} Zed",
]
HOT_DRIVER = "Hot Shot"
CAREER_NAMES = [
    "Ana Ruiz",
    "Ana Ruiz",
    "Bo Lund",
    "BO LIND JR.",
    "Ce Noel",
    "Fay Wuu",
    HOT_DRIVER,
]
TEAMS = [
    "Privateer",
    "Privateer",
    "Red, Sons & Co.",
    "Écurie Bleu",
    "écurie bleu",
    None,
]
CIRCUITS = ["Big Ring", "Big Ring", "Harbour", "Old Park", "Unlisted", None]
LAP_RECORDS = {"Big Ring": "1:21.000", "Harbour": "tbc", "Old Park": None, "Idle": ""}
EDGE_CASE_TIMES = [
    "",
    "no time",
    "0:00.000",
    "1:60.000",
    " 1:30.000",
    "1:30.000\n",
    "100:00.000",
    None,
]
NOTES = [
    'line\r\nbreak "quoted" \\',
    " padded ",
    "",
    "N/A",
    "#1,\n",
    "x" * 20_000,
    *[None] * 20,
]
STATUSES = ["Finished", "Finished", "DNF", " dnf ", "DSQ", "DNS", "dns", "", None]

EDGE_CASE_LINES = [
    '1,"never closed',
    '1,"closed"early',
    '1,in"side',
    ",".join(["1"] * 30),
    "",
    "7",
    "12.5,one",
    "9223372036854775808",
    " 7",
    '"NA","",N/A',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keeping the real data's unique and non-null key constraints."""
    rng = Random(seed)
    tables = {name: [] for name in DATASET_SCHEMAS}
    race_id = 5_000_000_000
    for year in (2022, 2023, 2024):
        for race_index in range(14):
            race_id += rng.randint(1, 10_000_000)
            race_date = date(year, 3, 1) + timedelta(
                days=15 * race_index + rng.randint(0, 1)
            )
            _add_race(
                rng, tables, race_id, 10 * year + (race_index % 5 == 0), race_date
            )
    orphan_standing = _make_row(rng, "driver_standings", race_round=1, driver_name="X")
    tables["driver_standings"].append(orphan_standing)
    tables["circuits_metadata"] = [
        _make_row(rng, "circuits_metadata", circuit_name=name, lap_record=lap_record)
        for name, lap_record in LAP_RECORDS.items()
    ]
    tables["historical_drivers"] = [
        _make_row(rng, "historical_drivers", driver_name=name)
        for name in [*CAREER_NAMES, " ", "NA"]
    ]
    for name, rows in tables.items():
        if name != "circuits_metadata":
            rows += rng.choices(rows, k=1 + len(rows) // 15)
        rng.shuffle(rows)
    tables["race_results"] += [tables["race_results"][0]] * 40
    return {
        **tables,
        "result_amendments": _make_amendments(rng, tables["race_results"]),
        "raw_files": _make_deliveries(rng, tables),
    }


def _make_row(rng: Random, table_name: str, **overrides: object) -> dict:
    """Build a row from ``overrides``, filling the other columns with random or missing values."""
    values_by_type = {
        "bigint": [None, *range(8)],
        "double": [None, math.nan, 0.0, -0.0, 0.1, 0.2, 0.3, 2.5, 25.0],
        "string": [None, "", "a", "A", "NULL", "b "],
    }
    fields = (
        field for field in DATASET_SCHEMAS[table_name] if field.name not in overrides
    )
    return {
        f.name: rng.choice(values_by_type[f.dataType.simpleString()]) for f in fields
    } | overrides


def _random_lap_time(rng: Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TIMES)
    minutes = rng.choice(["1", "01", "10"])
    return f"{minutes}:{rng.randint(15, 29)}.{rng.choice([0, 500]):03d}"


def _add_race(
    rng: Random, tables: dict, race_id: int, championship_id: int, race_date: date
) -> None:
    circuit = rng.choice(CIRCUITS)
    noon = datetime(race_date.year, race_date.month, race_date.day, 12)
    drivers = [HOT_DRIVER, *rng.sample([*DRIVERS, None], 7)]
    rng.shuffle(drivers)
    for position, driver in enumerate(drivers, 1):
        entry = {"race_id": race_id, "driver_name": driver, "team": rng.choice(TEAMS)}
        for hours in rng.sample([0, 48, 49, 3000], rng.choice([1, 1, 1, 2])):
            result = {
                "championship_id": championship_id + (rng.random() < 0.04),
                "race_date": race_date if rng.random() < 0.93 else None,
                "position": rng.choice([*[position] * 12, None, 1, 0, 21, -1]),
                "points": rng.choice([*[max(0, 26 - 5 * position)] * 9, None, 27, -5]),
                "finish_status": rng.choice(STATUSES),
                "fastest_lap_time": _random_lap_time(rng),
                "steward_notes": rng.choice(NOTES),
                "published_at": noon
                + timedelta(hours=hours, microseconds=rng.randint(0, 1)),
            }
            tables["race_results"].append(
                _make_row(rng, "race_results", **entry, circuit=circuit, **result)
            )
        for hours in rng.sample([-24, 0, 2500], rng.choice([0, 1, 1, 1, 1, 2])):
            qualifying = {
                "session_date": race_date - timedelta(days=1),
                "qualifying_position": rng.choice(
                    [*range(1, 9), position, position, None, 99]
                ),
                "published_at": noon + timedelta(hours=hours),
                **{
                    name: _random_lap_time(rng)
                    for name in ("q1_time", "q2_time", "q3_time")
                },
            }
            tables["qualifying_results"].append(
                _make_row(rng, "qualifying_results", **entry, **qualifying)
            )
        if driver is not None and rng.random() < 0.8:
            standing = {
                "race_round": race_id,
                "driver_name": driver,
                "team": entry["team"],
            }
            tables["driver_standings"].append(
                _make_row(rng, "driver_standings", **standing)
            )
    for team in rng.sample(sorted(set(TEAMS) - {None}), 3):
        names = rng.sample(DRIVERS, rng.randint(0, 3))
        lineup = rng.choice([" / ".join(names), "/".join(names) + "/", None])
        standing = {"race_round": race_id, "constructor": team, "driver_lineup": lineup}
        tables["constructor_standings"].append(
            _make_row(rng, "constructor_standings", **standing)
        )


def _make_amendments(rng: Random, results: list[dict]) -> list[dict]:
    start, amendments = datetime(2024, 1, 1), []
    for amendment_id in range(60):
        result = rng.choice(results[:20])
        amendments.append(
            {
                "amendment_id": amendment_id,
                "race_id": result["race_id"],
                "driver_name": result["driver_name"] or "Late Entry",
                "change_kind": rng.choice(["set", "set", "remove", "SET", "note"]),
                "position": rng.choice([1, 2, None]),
                "points": rng.choice([0, 25, None]),
                "finish_status": rng.choice(["Finished", "DSQ", None]),
                "decided_at": start + timedelta(days=rng.randint(0, 2)),
                "received_at": start + timedelta(days=rng.randint(0, 90)),
            }
        )
    return amendments + amendments[:5]


def _make_deliveries(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    files = [
        ("pit_stops", "Lap,Stop.Time,Spare\n1,2.5,\n2,3,NA\n"),
        ("race_results", ""),
    ]
    for dataset, rows in tables.items():
        columns = DATASET_SCHEMAS[dataset].names
        shuffled_columns = rng.sample(columns, len(columns) - 1)
        uppercase_header = [
            f" {name.upper().replace('_', ' ')} " for name in shuffled_columns
        ]
        files += [
            (
                dataset,
                _csv_text(columns, columns, rows[::2], "\n")
                + "\n".join(EDGE_CASE_LINES),
            ),
            (
                dataset,
                "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join([*columns, "Extra  Column"]),
            ),
            (
                dataset,
                _csv_text(uppercase_header, shuffled_columns, rows[1::2], "\r\n"),
            ),
        ]
    metadata = {"file_name": "made-up.csv", "received_at": datetime(2024, 12, 1)}
    return [
        {
            "file_id": 40_000_000_000 + index,
            "dataset": dataset,
            "csv_text": text,
            **metadata,
        }
        for index, (dataset, text) in enumerate(files)
    ]


def _csv_text(
    header: list[str], columns: list[str], rows: list[dict], line_terminator: str
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(header)
    writer.writerows(
        [" ".join(str(row[name]).splitlines()) for name in columns] for row in rows
    )
    return buffer.getvalue()
