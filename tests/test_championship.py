from __future__ import annotations

import numpy as np

from gridlake.models.championship import championship_forecast
from tests.conftest import sample_data_dir
from tests.support import run_duckdb


def test_forecast_outperforms_midseason_extrapolation(spark):
    data_dir = str(sample_data_dir("sf0.1"))
    race_counts_sql = """SELECT championship_id, count(DISTINCT race_id) AS n, max(year(race_date)) AS ends
        FROM race_results GROUP BY ALL"""
    pdf = championship_forecast(spark, data_dir).toPandas()
    pdf = pdf.merge(run_duckdb(data_dir, race_counts_sql).to_pandas())
    by_championship = pdf.groupby("championship_id")

    def get_title_shares(points_col):
        is_leader = pdf[points_col] == by_championship[points_col].transform("max")
        return is_leader / is_leader.groupby(pdf.championship_id).transform("sum")

    def mse(predicted, actual):
        return ((predicted - actual) ** 2).mean()

    baseline_points = pdf.points_so_far * pdf.n / (pdf.n // 2)
    title_shares = get_title_shares("final_points")
    assert len(pdf) > 1000 and (pdf.predicted_points >= pdf.points_so_far).all()
    assert set(pdf.ends) == {2024}
    assert np.allclose(by_championship.title_probability.sum(), 1)
    assert mse(pdf.predicted_points, pdf.final_points) < 0.95 * mse(
        baseline_points, pdf.final_points
    )
    assert mse(pdf.title_probability, title_shares) < 0.85 * mse(
        get_title_shares("points_so_far"), title_shares
    )
