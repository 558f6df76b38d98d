"""Tests for fuzzy name matching and driver identity resolution. All names are fictional."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

from gridlake.operators.matching import within_one_edit
from gridlake.plans import identity
from gridlake.plans.identity import MENTION_KEY, driver_identity_resolution
from tests.support import run_duckdb, physical_plan, sorted_rows, write_tables


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, 1 + edit_distance(a[1:], b), 1 + edit_distance(a, b[1:])
    )


def test_every_pair_within_one_edit_is_found(spark):
    alphabet = "a\N{RACING CAR} "
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    left, right = (
        spark.createDataFrame([(text,) for text in texts * 2], [name]) for name in "xy"
    )
    distances = [(a, b, edit_distance(a, b)) for a in texts for b in texts]
    assert sorted_rows(within_one_edit(left, right)) == sorted(
        d for d in distances if d[2] <= 1
    )


def test_merges_name_variants_and_separates_drivers_with_same_name(spark, tmp_path):
    def make_result(race, name):
        dates = {"race_date": date(2023, 5, 1), "published_at": datetime(2023, 5, 1)}
        return {
            "race_id": race,
            "championship_id": race // 10,
            "driver_name": name,
            **dates,
        }

    def make_standing(race, name, nationality):
        return {"race_round": race, "driver_name": name, "nationality": nationality}

    def make_career(name, nationality, birth_year, last_year):
        years = {
            "birth_year": birth_year,
            "debut_year": birth_year + 20,
            "last_active_year": last_year,
        }
        return {"driver_name": name, "nationality": nationality, **years}

    data_dir = write_tables(
        tmp_path,
        race_results=[
            make_result(10, "Léa Roux"),
            make_result(11, " LEA  ROUX"),
            make_result(30, "Léa Roux"),
            make_result(10, "Kim Park"),
            make_result(20, "Kim Park"),
            make_result(10, "guest  driver"),
            make_result(10, None),
        ],
        qualifying_results=[
            make_result(10, "lea roux"),
            make_result(99, "Only Qualified"),
        ],
        driver_standings=[
            make_standing(10, "Léa Roux", "FRA"),
            make_standing(10, "Kim Park", "KOR"),
            make_standing(20, "Kim Park", "USA"),
        ],
        historical_drivers=[
            make_career("Lea Rouxx", "FRA", 2000, 2024),
            make_career("Léa Roux", "FRA", 1940, 1970),
            make_career("Kim Park Jr.", "USA", 1999, 2024),
            make_career("Kim Bark", "SWE", 1999, 2024),
        ],
    )
    clusters = {}
    for row in driver_identity_resolution(spark, data_dir).collect():
        mention = (row.driver_name, row.championship_id or row.birth_year)
        clusters.setdefault((row.driver_id, row.usual_name), set()).add(mention)

    assert clusters.pop((None, None)) == {("guest  driver", 1)}
    expected = [
        {
            ("Léa Roux", 1),
            ("Léa Roux", 3),
            (" LEA  ROUX", 1),
            ("lea roux", 1),
            ("Lea Rouxx", 2000),
        },
        {("Léa Roux", 1940)},
        {("Kim Park", 1)},
        {("Kim Park", 2), ("Kim Park Jr.", 1999)},
        {("Kim Bark", 1999)},
        {("Only Qualified", None)},
    ]
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, expected))
    assert [
        name for (_, name), mentions in clusters.items() if mentions == expected[0]
    ] == ["Léa Roux"]


def test_separates_generations_merges_typos_and_never_links_pre_debut_results(
    spark, tmp_path
):
    def make_entry(year, name, car):
        race = {"race_id": year, "championship_id": year, "race_date": date(year, 5, 1)}
        return {**race, "driver_name": name, "team": "t", "car_number": car}

    def make_career(name, debut_year, last_year):
        years = {
            "birth_year": debut_year - 20,
            "debut_year": debut_year,
            "last_active_year": last_year,
        }
        return {"driver_name": name, "nationality": "GBR", **years}

    names = {2019: ["Tom Hill", "Max Orr", "Eve Late"]}
    names[2024] = ["Tom Hill Jr.", "Max Orr", "Eve Late"]
    results = [
        make_entry(year, name, car)
        for year in names
        for car, name in enumerate(names[year])
    ]
    data_dir = write_tables(
        tmp_path,
        race_results=[
            *results,
            make_entry(2024, "Anna Berg", 7),
            make_entry(2024, "Anna Borg", 8),
        ],
        qualifying_results=[make_entry(2024, "Anna Bergg", 7)],
        driver_standings=[
            r | {"race_round": r["race_id"], "nationality": "GBR"} for r in results
        ],
        historical_drivers=[
            *(make_career(name, 1995, 2019) for name in ("Tom Hill", "Max Orr")),
            *(make_career(name, 2024, 2024) for name in names[2024]),
        ],
    )
    clusters = {}
    for row in driver_identity_resolution(spark, data_dir).collect():
        mention = (row.driver_name, row.championship_id or row.birth_year)
        clusters.setdefault(row.driver_id, set()).add(mention)
    assert sorted(map(sorted, clusters.values())) == [
        [("Anna Berg", 2024), ("Anna Bergg", 2024)],
        [("Anna Borg", 2024)],
        [("Eve Late", 2004)],
        [("Eve Late", 2019), ("Eve Late", 2024)],
        [("Max Orr", 1975), ("Max Orr", 2019)],
        [("Max Orr", 2004), ("Max Orr", 2024)],
        [("Tom Hill", 1975), ("Tom Hill", 2019)],
        [("Tom Hill Jr.", 2004), ("Tom Hill Jr.", 2024)],
    ]


def test_every_row_with_driver_name_is_resolved_once(spark, odd_dir):
    resolved = driver_identity_resolution(spark, odd_dir).toPandas()
    assert not resolved.duplicated(MENTION_KEY).any()
    counts = resolved.groupby("table_name").n_rows.sum()
    assert len(counts) == 4
    for table, n_rows in counts.items():
        assert sorted_rows(
            run_duckdb(odd_dir, f"SELECT count(driver_name) FROM {table}")
        ) == [(n_rows,)]


def test_match_patterns_are_not_broadcast_even_for_small_inputs(spark):
    left, right = (spark.range(50).selectExpr(f"string(id) AS {name}") for name in "xy")
    assert "Broadcast" not in physical_plan(within_one_edit(left, right))


def test_typo_matching_only_compares_names_sharing_a_car(spark, tmp_path, monkeypatch):
    def make_entry(car_number, name):
        return {
            "race_id": 1,
            "team": "Owls",
            "car_number": car_number,
            "driver_name": name,
        }

    compared_names = []

    def spy_within_one_edit(left, right):
        compared_names.append({name for (name,) in sorted_rows(left)})
        return within_one_edit(left, right)

    monkeypatch.setattr(identity, "within_one_edit", spy_within_one_edit)
    data_dir = write_tables(
        tmp_path,
        race_results=[make_entry(1, "Ann Lee"), make_entry(2, "Bo Chan")],
        qualifying_results=[make_entry(1, "Ann Lea"), make_entry(2, "Bo Chan")],
    )
    resolved = driver_identity_resolution(spark, data_dir)
    ids = dict(sorted_rows(resolved.select("driver_name", "driver_id")))
    assert ids["Ann Lee"] == ids["Ann Lea"] != ids["Bo Chan"]
    assert compared_names[0] == {"ann lee", "ann lea"}
