"""Common factors in daily returns: the leading singular vectors of the coin-by-day matrix."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.history import build_return_vectors
from coinmill.operators.joins import Lookup
from coinmill.operators.python_rows import create_small_df
from coinmill.operators.vectors import gram_matrix
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

MIN_RETURNS = 10
# Factors below this explained variance ratio are floating-point noise and do not count toward rank.
MIN_EXPLAINED_VARIANCE = 1e-12

_EPOCH = date(1970, 1, 1)
_FACTOR_SCHEMA = (
    "factor_no int, utc_day date, factor_value double, explained_share double"
)


def compute_common_factors(returns: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute the top ``n_factors`` unit-norm daily factors from `build_return_vectors` output.

    Fewer factors are returned if the matrix has lower rank. Executors aggregate all coins into a
    day-by-day Gram matrix. Only that matrix, whose size is bounded by the number of days, is
    collected to the driver for eigendecomposition.
    """
    gram_entries = gram_matrix(returns).toArrow()
    days = np.unique(gram_entries["low"].to_numpy())
    row_indices, col_indices = (
        np.searchsorted(days, gram_entries[name].to_numpy()) for name in ("low", "high")
    )
    gram = np.zeros((len(days), len(days)))
    gram[row_indices, col_indices] = gram_entries["product"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="U")
    total_variance = gram.trace()
    top_indices = np.flatnonzero(eigenvalues > MIN_EXPLAINED_VARIANCE * total_variance)[
        ::-1
    ][:n_factors]

    rows = []
    for factor_no, index in enumerate(top_indices, start=1):
        eigenvector = eigenvectors[:, index]
        sign = np.sign(eigenvector[abs(eigenvector).argmax()])
        factor = {
            "factor_no": factor_no,
            "explained_share": eigenvalues[index] / total_variance,
        }
        rows += [
            factor
            | {
                "utc_day": _EPOCH + timedelta(days=int(day)),
                "factor_value": sign * value,
            }
            for day, value in zip(days, eigenvector, strict=True)
        ]
    return create_small_df(returns.sparkSession, rows, _FACTOR_SCHEMA)


def compute_exposures(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute each coin's ``exposure`` to each factor by projecting its returns onto the factor."""
    daily_returns = returns.select("id", F.inline(F.arrays_zip("indexes", "values")))
    factor_lookup = Lookup(
        factors.withColumn("day_no", F.unix_date("utc_day")), ["day_no"]
    )
    joined = factor_lookup.join_to(
        daily_returns.toDF("gecko_id", "day_no", "log_return"), spread_by=["gecko_id"]
    )
    projection = F.sum(F.col("log_return") * F.col("factor_value"))
    return joined.groupBy("gecko_id", "factor_no").agg(projection.alias("exposure"))


def extract_factors(history: DataFrame, exposure_table: Table) -> DataFrame:
    """Return the three leading factors, and write every coin's exposure to them."""
    returns = materialize(build_return_vectors(history, MIN_RETURNS))
    factors = compute_common_factors(returns)
    exposure_table.replace(compute_exposures(returns, factors))
    return factors


@job
def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three common factors that explain the most variance in daily returns across coins."""
    history = read_input(spark, data_dir, "market_history")
    return extract_factors(history, Table.scratch(spark, "factor-exposures"))
