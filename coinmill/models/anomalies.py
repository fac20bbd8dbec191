"""Anomaly scoring for stored market snapshots.

Each snapshot is described by scale-invariant signals: its price, volume and supply relative to the
coin's rolling median, and consistency checks between its metrics. The centre and spread of each
signal are estimated from quantiles, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from coinmill.functions.numbers import positive_or_null, is_non_negative
from coinmill.operators.history import QUOTE_KEY, has_quote_key
from coinmill.operators.joins import salted_join
from coinmill.operators.latest import last_per_key
from coinmill.operators.series import quote_series, with_bounded_window
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

ANOMALY_THRESHOLD = 8.0
# Cap on each signal's z-score. Invalid values are assigned this maximum.
MAX_DEVIATION = 100.0
# Lower bound on a signal's spread, since rounding alone causes discrepancies of about this size.
MIN_SPREAD = 0.02
# The 5th and 95th percentiles of a normal distribution are this many standard deviations apart.
CENTRAL_WIDTH = 3.29

SIGNALS = (
    "price_jump",
    "volume_jump",
    "supply_jump",
    "cap_mismatch",
    "outside_range",
    "turnover",
)
_JUMP_SOURCE_COLUMNS = {
    "price_jump": "current_price",
    "volume_jump": "total_volume",
    "supply_jump": "circulating_supply",
}
# Rolling window half-width in quotes, and the minimum sample size for a median robust to one outlier.
_REACH, _QUORUM = 3, 3


def _safe_log(column: str) -> Column:
    return F.log(positive_or_null(column))


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Compute the centred rolling median of log price, volume and supply per coin and quote time."""

    def collect_values(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-_REACH, _REACH)
        return {
            name: F.collect_list(_safe_log(column)).over(frame)
            for name, column in _JUMP_SOURCE_COLUMNS.items()
        }

    def array_median(name: str) -> Column:
        count = F.size(name)
        sorted_values = F.sort_array(name)
        lower, upper = (
            F.get(sorted_values, F.shiftright(n, 1)) for n in (count - 1, count)
        )
        return F.when(count >= _QUORUM, (lower + upper) / 2).alias(name)

    quotes = last_per_key(
        history.filter(has_quote_key()),
        QUOTE_KEY,
        ["doc_id"],
        _JUMP_SOURCE_COLUMNS.values(),
    )
    windowed = with_bounded_window(
        quotes, quote_series(history), collect_values, before=_REACH, after=_REACH
    )
    return windowed.select(*QUOTE_KEY, *map(array_median, _JUMP_SOURCE_COLUMNS))


def compute_snapshot_signals(history: DataFrame) -> DataFrame:
    """Compute each snapshot's `SIGNALS` as log ratios, null where an input is missing."""
    log_price = _safe_log("current_price")
    log_cap = _safe_log("market_cap")
    outside_range = F.greatest(
        log_price - _safe_log("high_24h"), _safe_log("low_24h") - log_price, F.lit(0.0)
    )
    amounts = F.array("total_volume", "market_cap", "circulating_supply")
    is_invalid = (
        log_price.isNull()
        | F.exists(amounts, lambda amount: ~is_non_negative(amount))
        | (_safe_log("low_24h") > _safe_log("high_24h"))
    )
    return salted_join(
        history, _compute_baselines(history), QUOTE_KEY, ["doc_id"], "left"
    ).select(
        "doc_id",
        "gecko_id",
        "last_updated",
        *[
            (_safe_log(column) - F.col(name)).alias(name)
            for name, column in _JUMP_SOURCE_COLUMNS.items()
        ],
        (log_cap - log_price - _safe_log("circulating_supply")).alias("cap_mismatch"),
        outside_range.alias("outside_range"),
        (_safe_log("total_volume") - log_cap).alias("turnover"),
        is_invalid.eqNullSafe(True).alias("impossible"),
    )


def fit_signal_stats(signals: DataFrame) -> DataFrame:
    """Return one row per ``signal`` with its median (``centre``) and robust standard deviation (``spread``)."""
    quantiles = signals.agg(
        *[
            F.percentile_approx(name, [0.05, 0.5, 0.95], 1000).alias(name)
            for name in SIGNALS
        ]
    ).unpivot([], list(SIGNALS), "signal", "at")
    p05, median, p95 = (F.col("at")[index] for index in range(3))
    spread = F.greatest((p95 - p05) / CENTRAL_WIDTH, F.lit(MIN_SPREAD))
    return quantiles.select(
        "signal", F.zeroifnull(median).alias("centre"), spread.alias("spread")
    )


def score_signals(signals: DataFrame, signal_stats: DataFrame) -> DataFrame:
    """Score each snapshot by the Euclidean norm of its z-scores; ``main_signal`` names the largest."""
    z_scores = {
        "impossible_figure": F.when(F.col("impossible"), MAX_DEVIATION).otherwise(0.0)
    }
    for name, centre, spread in signal_stats.take(len(SIGNALS)):
        z_score = F.zeroifnull(F.abs(F.col(name) - centre) / spread)
        z_scores[name] = F.least(z_score, F.lit(MAX_DEVIATION))
    score = F.sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    main_signal = F.greatest(
        *[
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    return signals.select(
        "doc_id",
        "gecko_id",
        "last_updated",
        score.alias("anomaly_score"),
        main_signal["name"].alias("main_signal"),
        (score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


@job
def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baseline signal statistics and score each snapshot for manipulation or feed errors."""
    signals = materialize(
        compute_snapshot_signals(read_input(spark, data_dir, "market_history"))
    )
    signal_stats = Table.scratch(spark, "anomaly-model").replace(
        fit_signal_stats(signals)
    )
    return score_signals(signals, signal_stats)
