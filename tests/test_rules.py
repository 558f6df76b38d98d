"""Edge-case tests for each job's rules, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import nan, sqrt

import pytest

from gridlake.registry import jobs
from tests.support import write_tables

NOON = datetime(2024, 5, 1, 12)
ONE_HOUR_LATER = NOON + timedelta(hours=1)
RACE_DATE = date(2024, 5, 1)
PREVIOUS_YEAR_END = date(2023, 12, 31)

# Default column values, which individual test cases can override.
COLUMN_DEFAULTS = {
    "race_id": 1,
    "race_round": 1,
    "championship_id": 1,
    "race_date": RACE_DATE,
}
COLUMN_DEFAULTS |= {
    "driver_name": "a",
    "team": "t",
    "constructor": "t",
    "circuit": "c",
    "published_at": NOON,
}
COLUMN_DEFAULTS |= {
    "file_id": 1,
    "dataset": "race_results",
    "decided_at": NOON,
    "received_at": NOON,
}


def rows(columns: str, *values) -> list[dict]:
    names = columns.split()
    return [
        COLUMN_DEFAULTS | dict(zip(names, row if len(names) > 1 else [row]))
        for row in values
    ]


def make_case(
    columns: str, expected: list[tuple], where: str = "true", **tables
) -> tuple:
    return tables, where, columns.split(), expected


RAW_CSV_ROWS = rows(
    "csv_text",
    "\ufeff Points ,Race Date,Driver Name\r\n"
    '1,2024-02-29,"B, ""Jr."""\n\nNA\n1.0,2023-02-29\n2,2023-02-29\n1,2,3,4\nx,"open\n',
)

CASES = {
    "csv_results_scan": make_case(
        "line_no points race_date driver_name team",
        [(2, 1, date(2024, 2, 29), 'B, "Jr."', None), (4, None, None, None, None)],
        raw_files=RAW_CSV_ROWS,
    ),
    "csv_reject_report": make_case(
        "line_no reason column_name cell",
        [
            (5, "bad_value", "points", "1.0"),
            (6, "bad_value", "race_date", "2023-02-29"),
            (7, "surplus_fields", None, None),
            (8, "broken_quoting", None, None),
        ],
        raw_files=RAW_CSV_ROWS,
    ),
    "csv_header_audit": make_case(
        "ordinal raw_name column_name status",
        [
            (1, " Race ID ", "race_id", "declared"),
            (2, "Race  Date", "race__date", "unknown"),
            (None, None, "race_date", "lacking"),
        ],
        "column_name LIKE 'race%'",
        raw_files=rows("csv_text", "\ufeff Race ID ,Race  Date\r\n1,2"),
    ),
    "csv_strict_load": make_case(
        "file_id status n_rows n_columns n_null_cells n_numeric_columns",
        [
            (0, "empty", None, None, None, None),
            (1, "broken_quoting", None, None, None, None),
            (2, "broken_quoting", None, None, None, None),
            (3, "surplus_fields", None, None, None, None),
            (4, "loaded", 0, 2, 0, 0),
            (5, "loaded", 4, 4, 10, 1),
        ],
        raw_files=rows(
            "file_id csv_text",
            *enumerate(["\ufeff\r\n\n", 'a\n1,2\n"x', '"a"b', "a\n1,", "a,a"]),
            (5, '\na,b,c,d\r\n+1.,"x\n\n,y"," 1",#N/A\n".5e3",13" rim,2\n""\n"-nan"'),
        ),
    ),
    "driver_standings_reconcile": make_case(
        "race_round measure published recounted",
        [(2, "total_points", 26, 25), (2, "wins", None, 1)],
        race_results=rows(
            "race_id position points", (1, 1, 25), (2, None, None), (3, 1, 25)
        ),
        driver_standings=rows(
            "race_round total_points wins podiums races_completed",
            *[(2, 26, None, 1, 2)] * 2,
            (9, 1, 1, 1, 1),
        ),
    ),
    "constructor_standings_reconcile": make_case(
        "constructor measure published drivers_sum n_drivers",
        [("t", "total_points", 9, 7, 2)],
        driver_standings=rows(
            "driver_name total_points wins", *[("a", 3, 1)] * 2, ("b", 4, None)
        ),
        constructor_standings=rows(
            "constructor total_points wins", ("t", 9, 5), ("T", 1, 1)
        ),
    ),
    "standings_leakage_audit": make_case(
        "feature n_rows corr_same corr_previous corr_change",
        [("podiums", 2, 1.0, None, 1.0), ("wins", 0, None, None, None)],
        "feature IN ('podiums', 'wins')",
        race_results=rows(
            "race_id driver_name position", (1, "a", 5), (2, "a", 3), (2, "b", 4)
        ),
        driver_standings=rows(
            "race_round driver_name podiums",
            (1, "a", 0),
            (1, "b", 0),
            (2, "a", 1),
            (2, "b", 0),
        ),
    ),
    "career_plausibility_audit": make_case(
        "driver_name rule n_rows",
        [("b", "wrong_win_rate", 2), ("c", "wins_over_podiums", 1)],
        historical_drivers=rows(
            "driver_name race_wins podiums estimated_race_starts win_rate_percent",
            ("a", 1, 1, 3, 33.33),
            *[("b", 1, 3, 3, 33.34)] * 2,
            ("c", 1, 0, 0, 5.0),
            ("d", 1, None, 3, nan),
        ),
    ),
    "race_classification_audit": make_case(
        "race_id n_entries n_classified n_shared n_gaps ok",
        [(1, 4, 3, 1, 1, False), (2, 1, 1, 0, 0, True), (3, 1, 0, 0, 0, False)],
        race_results=rows(
            "race_id driver_name position",
            *[
                (1, "a", 1),
                (1, "b", 1),
                (1, "c", 3),
                (1, "d", None),
                (2, "a", 1),
                (3, "a", None),
            ],
        ),
    ),
    "lineup_mismatches": make_case(
        "driver_name side",
        [("B", "listed_only"), ("b", "raced_only")],
        race_results=rows("driver_name", " a", "b"),
        constructor_standings=rows(
            "constructor driver_lineup", ("t", "a/ B //a"), ("u", "x")
        ),
    ),
    "driver_consistency": make_case(
        "n_results n_classified std_finish median_finish iqr_finish longest_points_streak",
        [(5, 4, sqrt(50 / 3), 2.5, 3.0, 3)],
        race_results=rows(
            "race_id position points",
            (1, 1, 9),
            (2, None, None),
            (3, 2, 9),
            (7, 3, 9),
            (9, 10, 1),
        ),
    ),
    "driver_win_rates": make_case(
        "season entries wins podium_rate career_entries career_win_rate",
        [(2023, 1, 1, 1.0, 1, 1.0), (2024, 2, 0, 0.5, 3, 1 / 3)],
        race_results=rows(
            "race_id race_date position published_at",
            (1, PREVIOUS_YEAR_END, 1, None),
            *[
                (2, RACE_DATE, 1, None),
                (2, RACE_DATE, None, NOON),
                (3, RACE_DATE, 3, NOON),
            ],
            *[(4, RACE_DATE, 1, NOON), (4, None, 1, ONE_HOUR_LATER)],
        ),
    ),
    "dnf_ratios": make_case(
        "level name starts dnfs avg_laps_at_dnf",
        [("all", "all", 3, 2, 10.0), ("team", "t", 2, 1, 10.0)],
        "level IN ('all', 'team')",
        race_results=rows(
            "race_id finish_status laps_completed team",
            *[(1, " dnf ", 10, "t"), (2, "DNF", None, None), (3, "DSQ", 50, "t")],
            *[(4, None, 1, "t"), (5, "dns", 0, "u")],
        ),
    ),
    "teammate_head_to_head": make_case(
        "driver_a driver_b n_races a_finished_ahead b_finished_ahead b_qualified_ahead",
        [("B", "a", 1, 0, 1, 1), ("B", "c", 1, 0, 0, 0), ("a", "c", 1, 1, 0, 0)],
        race_results=rows(
            "driver_name position team",
            ("a", 1, "t"),
            ("B", 2, "t"),
            ("c", 2, "t"),
            ("d", 3, None),
        ),
        qualifying_results=rows("driver_name qualifying_position", ("a", 1), ("B", 2)),
    ),
    "qualifying_vs_finish": make_case(
        "position n_results share share_or_better",
        [(1, 2, 2 / 3, 2 / 3), (20, 1, 1 / 3, 1.0)],
        race_results=rows("race_id position", (1, 1), (2, 1), (3, 20), (4, 21), (5, 1)),
        qualifying_results=rows(
            "race_id qualifying_position", *enumerate([2, 2, 2, 2, 0], 1)
        ),
    ),
    "circuit_difficulty": make_case(
        "circuit_type n_races n_pairs avg_swing grid_finish_corr pole_win_rate",
        [(None, 3, 2, 1.5, None, 0.5)],
        race_results=rows("race_id position", (1, 1), (2, 4), (3, 21)),
        qualifying_results=rows("race_id qualifying_position", (1, 1), (2, 1), (3, 1)),
    ),
    "lap_record_progression": make_case(
        "race_id driver_name lap_ms previous_ms",
        [(2, "B", 599_999, 600_000), (4, "a", 60_000, 599_999)],
        race_results=rows(
            "race_id driver_name fastest_lap_time",
            *[(1, "a", "10:00.000"), (2, "a", "9:59.999"), (2, "B", "09:59.999")],
            *[(3, "a", "0:00.000"), (3, "B", "1:60.000"), (3, "c", "9:59.999")],
            (4, "a", "1:00.000"),
        ),
        circuits_metadata=rows("circuit_name lap_record", ("c", "10:00.000")),
    ),
    "standings_momentum": make_case(
        "race_round driver_name gap_to_leader previous_round points_gained places_gained",
        [
            (1, "a", 0, None, None, None),
            (2, "a", 0, None, None, None),
            (3, "a", 2, 1, 8, -1),
            (3, "b", 0, None, None, None),
        ],
        race_results=rows("race_id championship_id", (1, 1), (2, 2), (3, 1), (3, 2)),
        driver_standings=rows(
            "race_round driver_name total_points position",
            *[
                (1, "a", 10, 1),
                (2, "a", 5, 1),
                (3, "a", 18, 2),
                (3, "b", 20, 1),
                (4, "a", 1, 1),
            ],
        ),
    ),
    "pre_race_standings": make_case(
        "race_id driver_round driver_points team_round",
        [(1, None, None, None), (2, 1, 10, 1), (3, None, None, None), (4, 2, None, 1)],
        race_results=rows("race_id championship_id", (1, 1), (2, 1), (3, 2), (4, 1)),
        driver_standings=rows(
            "race_round total_points", (1, 10), (2, None), (3, 7), (4, 30)
        ),
        constructor_standings=rows("race_round", 1, 1, 4),
    ),
    "driver_rolling_form": make_case(
        "race_id n_previous form_finish",
        [(1, 0, None), (3, 2, 20.0), (6, 5, 6.5), (7, 5, 2.5)],
        "race_id IN (1, 3, 6, 7)",
        race_results=rows("race_id position", *enumerate([20, None, 1, 2, 3, 4, 9], 1)),
    ),
    "qualifying_delta_features": make_case(
        "driver_name last_session gain_ms gap_pct teammate_gap_ms",
        [
            ("a", 3, 10_000, 0.0, -1000),
            ("b", 2, None, 1.0, 1000),
            ("c", 0, None, None, None),
        ],
        qualifying_results=rows(
            "driver_name q1_time q2_time q3_time",
            ("a", "1:50.000", None, "1:40.000"),
            ("b", " 1:00.000", "1:41.000", "00:00.000"),
            ("c", "", None, None),
        ),
    ),
    "team_recent_form": make_case(
        "n_results n_podiums n_drivers avg_finish",
        [(2, 1, 1, 3.5)],
        f"race_date = '{RACE_DATE}'",
        race_results=rows(
            "race_id race_date position",
            *(
                (days, RACE_DATE - timedelta(days), pos)
                for days, pos in [(91, 1), (90, 3), (1, 4), (0, 1)]
            ),
        ),
    ),
    "circuit_history_features": make_case(
        "race_id driver_name circuit_results circuit_avg_swing driver_visits driver_avg_finish",
        [
            (1, "a", 0, None, 0, None),
            (1, "b", 0, None, 0, None),
            (3, "a", 2, 24.0, 1, 25.0),
        ],
        race_results=rows(
            "race_id driver_name circuit position",
            *[(1, "a", "c", 25), (1, "b", "c", 2), (2, "a", None, 1), (3, "a", "c", 1)],
        ),
        qualifying_results=rows("qualifying_position", 1),
    ),
    "domain_range_check": make_case(
        "season column_name min_value max_value n_below n_above n_null ok",
        [
            (0, "points", 0, 26, 0, 0, 2, True),
            (0, "position", 0, 21, 2, 2, 0, False),
            (0, "qualifying_position", None, None, 0, 0, 6, True),
        ],
        race_results=rows(
            "race_date position points",
            (None, 0, 0),
            (None, 20, 26),
            (None, 21),
            (RACE_DATE, None, 99),
        ),
        historical_drivers=rows("driver_name", "a", "a"),
    ),
    "join_fanout_keys": make_case(
        "table_name race_id key_name n_matches n_results extra_rows",
        [
            ("historical_drivers", None, "a", 2, 1, 1),
            ("qualifying_results", 1, None, 3, 2, 4),
        ],
        race_results=rows("driver_name", None, None, "a"),
        qualifying_results=rows("driver_name", None, None, None, "a", "b", "b"),
        historical_drivers=rows("driver_name", "a", "a"),
    ),
    "stream_driver_form": make_case(
        "n_races first_race_id last_race_id form_finish",
        [(5, 2, 6, 3.5)],
        race_results=rows(
            "race_id position published_at",
            *((n, n, NOON) for n in range(1, 7)),
            (6, None, ONE_HOUR_LATER),
        ),
    ),
    "stream_gold_enrich": make_case(
        "driver_name position is_podium debut_year",
        [*(("a", pos, int(pos < 4), 2000) for pos in (3, 3, 4, 4)), (None, 1, 1, None)],
        race_results=rows(
            "driver_name position published_at",
            *[
                ("a", 3, NOON),
                ("a", 3, NOON),
                ("a", 4, ONE_HOUR_LATER),
                ("b", None, NOON),
                (None, 1, NOON),
            ],
        ),
        historical_drivers=rows("debut_year", 2000, 2000),
    ),
    "amended_championship_tables": make_case(
        "kind name points_before wins_before place_before points_after wins_after place_after",
        [
            ("driver", "a", 25, 1, 1, None, None, None),
            ("driver", "b", 18, 0, 2, 25, 1, 1),
            ("driver", "c", 18, 0, 2, 18, 0, 3),
            ("driver", "d", None, None, None, 25, 0, 2),
            ("team", "t", 61, 1, 1, 43, 1, 1),
        ],
        race_results=rows(
            "driver_name position points", ("a", 1, 25), ("b", 2, 18), ("c", 2, 18)
        ),
        result_amendments=rows(
            "amendment_id race_id driver_name change_kind position points",
            *[(1, 1, "a", "remove"), (2, 1, "b", "remove"), (3, 1, "b", "set", 1, 25)],
            *[(4, 1, "d", "set", 2, 25), (5, 9, "e", "set", 1, 25)],
        ),
    ),
    "feature_drift_report": make_case(
        "column_name kind n_train n_test missing_train missing_test n_unseen distance",
        [
            ("points", "numeric", 0, 0, 1.0, 1.0, 0, None),
            ("position", "numeric", 2, 3, 0.0, 0.0, 1, 0.5),
            ("race_id", "numeric", 2, 3, 0.0, 0.0, 3, 1.0),
            ("team", "text", 2, 2, 0.0, 1 / 3, 1, 0.5),
        ],
        "column_name IN ('points', 'position', 'race_id', 'team')",
        race_results=rows(
            "race_id race_date position team",
            *[
                (2**62, PREVIOUS_YEAR_END, 1, "t"),
                (2**62, PREVIOUS_YEAR_END, 2, "t"),
                (1, None, 9, "x"),
            ],
            *[
                (2**62 + 1, RACE_DATE, 2, "t"),
                (2**62 + 1, RACE_DATE, 2, ""),
                (2**62 + 1, RACE_DATE, 3, None),
            ],
        ),
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the jobs concurrently, since a single job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("rules")
    jobs_by_name = jobs()

    def run_case(name):
        tables, where, columns, _ = CASES[name]
        result = jobs_by_name[name](spark, write_tables(base_dir / name, **tables))
        return result.filter(where).select(*columns).collect()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    actual = map(tuple, outcomes[name].result())
    expected = sorted(CASES[name][-1], key=str)
    assert sorted(actual, key=str) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
