"""Cluster drivers into elite, midfield and backmarker tiers with k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import literal, literal_list
from gridlake.operators.columns import derive
from gridlake.operators.summaries import summarize
from gridlake.plans.racing import ON_PODIUM, in_range, load_current_results
from gridlake.workspace import checkpointed

# Ordered by ascending average finishing position.
TIERS = ("elite", "midfield", "backmarker")
MIN_RESULTS = 5

TIER_METRICS = {
    "avg_finish": "avg(position)",
    "podium_rate": f"avg(int({ON_PODIUM}))",
    "avg_points": "avg(coalesce(points, 0))",
}


def assign_tiers(drivers: DataFrame) -> DataFrame:
    """Add a ``tier`` column by running k-means on the standardized :data:`TIER_METRICS`."""
    drivers = checkpointed(drivers)
    n_tiers = len(drivers.select(*TIER_METRICS).distinct().take(len(TIERS)))
    if n_tiers < 2:
        return derive(drivers, tier=literal(TIERS[0]))
    stages = [
        VectorAssembler(inputCols=list(TIER_METRICS), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(k=n_tiers, seed=1, maxIter=100, tol=1e-3),
    ]
    model = Pipeline(stages=stages).fit(drivers)
    centroids = [tuple(centroid) for centroid in model.stages[-1].clusterCenters()]
    tier_names = literal_list(
        TIERS[sorted(centroids).index(centroid)] for centroid in centroids
    )
    clustered = model.transform(drivers)
    return clustered.selectExpr(
        *drivers.columns, f"array({tier_names})[prediction] AS tier"
    )


def driver_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the drivers with at least five valid finishes into three tiers."""
    results = load_current_results(spark, data_dir).filter(in_range("position"))
    drivers = summarize(results, ["driver_name"], n_results="count(*)", **TIER_METRICS)
    return assign_tiers(drivers.filter(f"n_results >= {MIN_RESULTS}").drop("n_results"))
