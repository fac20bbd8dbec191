"""K-means segmentation of coins by market cap, turnover and volatility."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import is_finite, is_positive, varies
from coinmill.operators.history import get_daily_closes
from coinmill.operators.python_rows import create_small_df
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

FEATURES = ("log_cap", "log_turnover", "swing")
MIN_CLOSES = 5
SEEDS = range(5)
# Features are clipped to this value so that bad feed data cannot overflow the variance.
MAX_FEATURE_VALUE = 1e100


def _clip_feature(name: str) -> Column:
    return F.least(name, F.lit(MAX_FEATURE_VALUE))


@dataclass(frozen=True)
class Segmentation:
    """Standardization parameters for `FEATURES` and the cluster centroids in standardized space."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    def scaled(self) -> list[Column]:
        """Standardize the features to mean 0 and variance 1; constant features become 0."""
        scaling = zip(FEATURES, self.means, self.factors, strict=True)
        return [(_clip_feature(name) - mean) * factor for name, mean, factor in scaling]

    def segment(self) -> Column:
        """Return the index of the nearest centroid. Also works for coins not seen in training."""
        point = self.scaled()
        distances = [
            sum(
                F.pow(value - coord, 2)
                for value, coord in zip(point, centroid, strict=True)
            )
            for centroid in self.centres
        ]
        candidates = [
            F.struct(distance.alias("distance"), F.lit(index).alias("segment"))
            for index, distance in enumerate(distances)
        ]
        return F.array_min(F.array(*candidates))["segment"]

    def save(self, table: Table) -> None:
        """Save the standardization parameters and centroids as a single row."""
        schema = (
            "means array<double>, factors array<double>, centres array<array<double>>"
        )
        table.replace(create_small_df(table.spark, [asdict(self)], schema))

    @classmethod
    def load(cls, table: Table) -> "Segmentation":
        """Load a segmentation written by `save`."""
        return cls(**table.read().first().asDict())


def build_coin_profiles(history: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each coin with at least `MIN_CLOSES` valid daily closes."""
    change_col = "price_change_percentage_24h"
    closes = get_daily_closes(history, "market_cap", "total_volume", change_col)
    return (
        closes.filter(
            is_positive("market_cap")
            & is_positive("total_volume")
            & is_finite(change_col)
        )
        .groupBy("gecko_id")
        .agg(
            F.avg(F.log10("market_cap")).alias("log_cap"),
            F.avg(F.log10("total_volume") - F.log10("market_cap")).alias(
                "log_turnover"
            ),
            F.avg(F.abs(change_col)).alias("swing"),
            F.count("*").alias("closes"),
        )
        .filter(F.col("closes") >= MIN_CLOSES)
        .drop("closes")
    )


def fit_segments(profiles: DataFrame, count: int = 6) -> Segmentation:
    """Fit k-means with ``count`` clusters, retrying with the next seed if any cluster is empty."""
    features = list(map(_clip_feature, FEATURES))
    mean_exprs = [F.zeroifnull(F.avg(col)) for col in features]
    factor_exprs = [
        F.when(varies(col), 1 / F.stddev_pop(col)).otherwise(0.0) for col in features
    ]
    summary = profiles.agg(F.count("*"), F.array(*mean_exprs), F.array(*factor_exprs))
    n_coins, means, factors = summary.first()
    single_cluster = Segmentation(means, factors, centres=[[0.0] * len(FEATURES)])
    if not any(factors):
        return single_cluster

    vectors = profiles.select(
        array_to_vector(F.array(*single_cluster.scaled())).alias("features")
    )
    for seed in SEEDS:
        model = KMeans(k=count, seed=seed, maxIter=100, tol=0.005).fit(vectors)
        if sum(map(bool, model.summary.clusterSizes)) == min(count, n_coins):
            break
    return Segmentation(
        means, factors, [centroid.tolist() for centroid in model.clusterCenters()]
    )


@job
def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into six segments by market cap, turnover and volatility."""
    profiles = materialize(
        build_coin_profiles(read_input(spark, data_dir, "market_history"))
    )
    segmentation = fit_segments(profiles)
    segmentation.save(Table.scratch(spark, "segment-model"))
    return profiles.withColumn("segment", segmentation.segment())
