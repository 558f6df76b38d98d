-- uses: master
SELECT race_id, championship_id, car_number, position, points, laps_completed, car_number_qual,
    qualifying_position, gap_to_pole, circuit_length_km, total_laps, number_of_turns,
    lap_record_year, drs_zones, first_f1_race, elevation_change_m, race_distance_km, race_round,
    position_driver_standings, total_points, wins, podiums, pole_positions, fastest_laps, dnfs,
    races_completed, points_per_race, position_constructor, total_points_constructor,
    wins_constructor, podiums_constructor, pole_positions_constructor, fastest_laps_constructor,
    dnfs_constructor, races_entered, birth_year, debut_year, last_active_year, career_length_years,
    race_wins, pole_positions_career, podiums_career, fastest_laps_career, championships,
    estimated_race_starts, win_rate_percent, podium_rate_percent, is_podium,
    qualifying_position - position AS grid_to_finish_delta
FROM master
