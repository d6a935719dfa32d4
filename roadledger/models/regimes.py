"""Weather regimes: k-means clusters of weather readings, independent of the source's weather labels."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.schema import MEASURES
from roadledger.scratch import checkpoint_df, checkpoint_with_metrics
from roadledger.session import run_concurrently, create_small_dataframe
from roadledger.sources.tables import read_parquet

# Resolution of the grid used to find the initial centroids.
CELLS_PER_STDDEV = 2
# k-means can converge to a poor local optimum, so run it this many times and keep the lowest-cost model.
NUM_INITIALIZATIONS = 4
# Convergence threshold: the maximum centroid shift, in standard deviations, in one pass over all reports.
TOLERANCE = 0.02


@dataclass(frozen=True)
class Regimes:
    """Standardization parameters for the six measures, and the centroids in standardized space.

    Each measure is standardized as ``(value - mean) * gain``. The gain is 0 for a constant measure.
    """

    means: Sequence[float]
    gains: Sequence[float]
    centres: Sequence[Sequence[float]]

    def scaled(self) -> list[str]:
        """Return a SQL expression for the standardized value of each measure."""
        return [
            f"({name} - {mean}d) * {gain}d"
            for name, mean, gain in zip(MEASURES, self.means, self.gains)
        ]

    def squared_distances(self) -> Column:
        """Return an array column of the squared distances from a report to each centroid."""
        distance_exprs = [
            " + ".join(
                f"power({value} - {coordinate}d, 2)"
                for value, coordinate in zip(self.scaled(), centroid)
            )
            for centroid in self.centres
        ]
        return F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")

    def assign(self, reports: DataFrame) -> DataFrame:
        """Add ``regime``, the index of the nearest centroid, to reports with complete readings."""
        nearest_index = F.expr(
            "int(array_position(_distances, array_min(_distances)) - 1)"
        )
        distances_df = reports.withColumn("_distances", self.squared_distances())
        return distances_df.withColumn("regime", nearest_index).drop("_distances")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single row to a new Parquet directory."""
        schema = (
            "means array<double>, gains array<double>, centres array<array<double>>"
        )
        create_small_dataframe(
            spark, [(self.means, self.gains, self.centres)], schema
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Regimes":
        """Load a model written by ``save``."""
        return cls(*read_parquet(spark, path).first())


def filter_complete_readings(reports: DataFrame) -> DataFrame:
    """Return the reports in which all six measures are finite."""
    return reports.filter(
        " AND ".join(f"abs({name}) < double('Infinity')" for name in MEASURES)
    )


def _mean_and_scale(name: str) -> Column:
    # Squaring an extreme reading overflows, so in that case compute the moments on scaled-down values.
    def build_moments_sql(divisor: float) -> str:
        value = f"{name} / {divisor}d"
        gain = f"CASE WHEN min({name}) < max({name}) THEN try_divide(1 / {divisor}d, stddev_pop({value})) END"
        return f"struct(zeroifnull(avg({value}) * {divisor}d) AS mean, zeroifnull({gain}) AS gain)"

    return F.expr(
        f"CASE WHEN max(abs({name})) > 1e140d THEN {build_moments_sql(1e170)} ELSE {build_moments_sql(1)} END"
    )


def train_regimes(
    readings_df: DataFrame, num_clusters: int = 6, seed: int = 1
) -> Regimes:
    """Standardize the measures and fit k-means centroids to reports with complete readings.

    Several initializations are fitted to grid cell means, weighted by row count. The best is refined on all reports.
    """
    readings_df = checkpoint_df(readings_df.select(*MEASURES))
    means, gains = zip(*readings_df.select(*map(_mean_and_scale, MEASURES)).first())
    regimes = Regimes(means, gains, centres=[])
    cells = readings_df.groupBy(
        *[F.expr(f"floor({value} * {CELLS_PER_STDDEV})") for value in regimes.scaled()]
    )
    cell_mean = array_to_vector(
        F.array(*[F.expr(f"avg({value})") for value in regimes.scaled()])
    )
    grid_df, totals = checkpoint_with_metrics(
        cells.agg(cell_mean.alias("features"), F.expr("count(*) AS reports"))
    )
    if totals["rows"] == 0:
        return regimes

    def fit_kmeans(run_index: int) -> KMeansModel:
        # Spark would choose the block solver, which fails when there are fewer cells than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + run_index,
            maxIter=30,
            tol=TOLERANCE,
            solver="row",
            weightCol="reports",
        )
        return kmeans.fit(grid_df)

    best_model = min(
        run_concurrently(grid_df.sparkSession, fit_kmeans, range(NUM_INITIALIZATIONS)),
        key=lambda model: model.summary.trainingCost,
    )
    return _refine_centroids(
        replace(regimes, centres=[c.tolist() for c in best_model.clusterCenters()]),
        readings_df,
        num_clusters,
    )


def _refine_centroids(
    regimes: Regimes, readings_df: DataFrame, num_clusters: int
) -> Regimes:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the point farthest from its centroid."""
    mean = F.array(*[F.expr(f"avg({value})") for value in regimes.scaled()]).alias(
        "mean"
    )
    has_variance = F.expr(
        " OR ".join(f"min({value}) < max({value})" for value in regimes.scaled())
    ).alias("is_varied")
    while True:
        clusters = sorted(
            regimes.assign(readings_df)
            .groupBy("regime")
            .agg(mean, has_variance)
            .collect()
        )
        centroids, means = [regimes.centres[row.regime] for row in clusters], [
            row.mean for row in clusters
        ]
        splittable_ids = [row.regime for row in clusters if row.is_varied]
        if len(clusters) < num_clusters and (
            outlier := _find_farthest_point(regimes, readings_df, splittable_ids)
        ):
            regimes = replace(regimes, centres=[*centroids, outlier])
        elif any(shift > TOLERANCE for shift in map(math.dist, centroids, means)):
            regimes = replace(regimes, centres=means)
        else:
            return replace(regimes, centres=centroids)


def _find_farthest_point(
    regimes: Regimes, readings_df: DataFrame, regime_ids: list[int]
) -> list[float] | None:
    """Return the point farthest from its centroid within the given regimes, or None if all distances are zero."""
    distance = F.array_min(regimes.squared_distances())
    position = F.expr(f"array({', '.join(regimes.scaled())}) AS position")
    candidates_df = regimes.assign(readings_df).filter(
        F.col("regime").isin(regime_ids) & (distance > 0)
    )
    return candidates_df.agg(F.max(F.struct(distance, position))["position"]).first()[0]
