"""Test models and estimates against exact results where available, otherwise on held-out days."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinmill.models import (
    anomalies,
    comovement,
    dormancy,
    factors,
    forecasts,
    segments,
)
from coinmill.models.linear import LinearModel
from coinmill.operators.python_rows import create_small_df
from coinmill.plans.market import estimates
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    to_records,
    run_sql,
    values,
)

TEST_START = at(days=45)


def to_pandas(result) -> pd.DataFrame:
    return pd.DataFrame(to_records(result))


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def build_return_matrix(data_dir: str, min_count: int) -> pd.DataFrame:
    """Build a coin-by-day matrix of log returns, with NaN for missing returns."""
    query = """-- uses: closes
        SELECT gecko_id, today.utc_day, ln(today.current_price / before.current_price) AS change
        FROM closes AS today JOIN closes AS before USING (gecko_id)
        WHERE today.utc_day = before.utc_day + 1 AND abs(change) <= 1"""
    returns_pdf = to_pandas(run_sql(data_dir, query))
    matrix = returns_pdf.pivot(index="gecko_id", columns="utc_day", values="change")
    return matrix[matrix.count(axis=1) >= min_count].dropna(axis=1, how="all")


@pytest.fixture(scope="module")
def history(spark, large_sample_dir):
    return read_input(spark, large_sample_dir, "market_history")


def perturb_history_from(history_df, start):
    """Scale prices and volumes by synthetic factors from ``start`` onwards."""
    factor = F.when(F.col("last_updated") >= start, F.col("doc_id") % 7 + 1).otherwise(
        1
    )
    return history_df.withColumns(
        {
            "current_price": F.col("current_price") * factor,
            "total_volume": (F.col("total_volume") * factor).cast("float"),
        }
    )


def test_volume_forecasts_beat_previous_day_baseline(spark, history, tmp_path):
    model_table = Table(spark, tmp_path)
    pdf = to_pandas(forecasts.forecast_volumes(history, model_table))
    rmse, baseline_rmse = (
        math.sqrt(((pdf[prediction_col] - pdf.log_volume) ** 2).mean())
        for prediction_col in ("forecast", "previous_log_volume")
    )
    assert np.isfinite(pdf.forecast).all()
    assert rmse < 0.95 * baseline_rmse
    expected_metrics = {"rows": len(pdf), "rmse": rmse, "baseline_rmse": baseline_rmse}
    assert values(model_table.read(), "quality") == [pytest.approx(expected_metrics)]
    assert set(LinearModel.load(model_table).weights) == set(forecasts.VOLUME_FEATURES)


def test_forecast_falls_back_to_previous_day_without_training_data(
    spark, history, tmp_path
):
    holdout_df = history.where(F.col("last_updated") >= TEST_START)
    pdf = to_pandas(forecasts.forecast_volumes(holdout_df, Table(spark, tmp_path)))
    assert (pdf.forecast == pdf.previous_log_volume).all()


def test_large_move_risk_meets_auc_threshold(spark, large_sample_dir):
    pdf = to_pandas(forecasts.large_move_risk(spark, large_sample_dir))
    assert pdf.probability.between(0, 1).all()
    assert roc_area(pdf.probability, pdf.large_move) >= 0.7


@pytest.mark.parametrize(
    ("predict", "prediction"),
    [
        (forecasts.forecast_volumes, "forecast"),
        (forecasts.predict_large_moves, "probability"),
    ],
)
def test_predictions_have_no_same_day_leakage(
    spark, history, tmp_path, predict, prediction
):
    original_df, perturbed_df = (
        predict(df, Table(spark, tmp_path))
        .where(F.col("utc_day") == TEST_START.date())
        .select("gecko_id", prediction)
        for df in (history, perturb_history_from(history, TEST_START))
    )
    assert original_df.count() > 100
    assert_same_rows(perturbed_df, original_df)


def test_predictions_cover_exactly_the_closes_with_a_previous_day_close(
    spark, rough_dir
):
    query = """-- uses: closes
        SELECT gecko_id, today.utc_day, {figures}
        FROM closes AS today JOIN closes AS before USING (gecko_id)
        WHERE today.utc_day = before.utc_day + 1 AND today.utc_day >= '2024-02-15' AND {kept}"""
    large_move_expr = (
        "abs(today.current_price / before.current_price - 1) > 0.05 AS large_move"
    )
    moves_df = forecasts.large_move_risk(spark, rough_dir).where(
        F.col("probability").between(0, 1)
    )
    expected = run_sql(rough_dir, query.format(figures=large_move_expr, kept="true"))
    assert_same_rows(moves_df.drop("probability"), expected)

    log_volume_exprs = """ln(before.total_volume::DOUBLE) AS previous_log_volume,
        ln(today.total_volume::DOUBLE) AS log_volume"""
    volume_filter = """least(before.total_volume, today.total_volume) > 0
        AND isfinite(before.total_volume) AND isfinite(today.total_volume)"""
    volumes_df = forecasts.volume_forecast(spark, rough_dir).where(
        F.abs("forecast") < math.inf
    )
    expected = run_sql(
        rough_dir, query.format(figures=log_volume_exprs, kept=volume_filter)
    )
    assert_same_rows(volumes_df.drop("forecast"), expected)


def test_dormancy_risk_meets_auc_threshold_without_leakage(spark, history, tmp_path):
    scored_df = dormancy.score_dormancy(history, Table(spark, tmp_path))
    pdf = to_pandas(scored_df)
    assert roc_area(pdf.risk, pdf.went_silent) >= 0.8
    pre_cutoff_df = history.where(F.col("last_updated") < TEST_START)
    pre_cutoff_scored_df = dormancy.score_dormancy(
        pre_cutoff_df, Table(spark, tmp_path)
    )
    assert values(pre_cutoff_scored_df, "gecko_id", "risk") == values(
        scored_df, "gecko_id", "risk"
    )


def test_every_active_coin_gets_a_risk_score(spark, rough_dir):
    query = """
        SELECT
            gecko_id,
            count(DISTINCT last_updated) FILTER (last_updated < '2024-02-15') AS recent_quotes,
            max(last_updated) < '2024-02-22' AS went_silent
        FROM market_history
        WHERE gecko_id IS NOT NULL AND last_updated >= '2024-02-01' AND last_updated < '2024-03-01'
        GROUP BY gecko_id HAVING recent_quotes > 0"""
    scored_df = dormancy.dormancy_risk(spark, rough_dir).where(
        F.col("risk").between(0, 1)
    )
    assert_same_rows(scored_df.drop("risk"), run_sql(rough_dir, query))


def test_segments_are_compact_and_non_empty(spark, data_dir):
    query = """-- uses: closes
        SELECT
            gecko_id,
            avg(log10(market_cap)) AS log_cap,
            avg(log10(total_volume::DOUBLE / market_cap)) AS log_turnover,
            avg(abs(price_change_percentage_24h)) AS swing
        FROM closes
        WHERE market_cap > 0 AND total_volume > 0
            AND isfinite(market_cap + total_volume + price_change_percentage_24h)
        GROUP BY gecko_id HAVING count(*) >= 5"""
    segments_df = segments.coin_segments(spark, data_dir)
    assert_same_rows(segments_df.drop("segment"), run_sql(data_dir, query))

    coins_pdf = to_pandas(segments_df)
    features = coins_pdf[list(segments.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(coins_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == coins_pdf.segment).mean() >= 0.95
    assert (
        distances[coins_pdf.index, coins_pdf.segment].sum()
        <= (points.to_numpy() ** 2).sum() / 2
    )


def test_saved_segmentation_assigns_segments_to_new_coins(spark, tmp_path):
    centroids = [[-1.0, 0.0, 0.0], [1.0, 0.0, 0.0]]
    segments.Segmentation([8.0, 0.0, 0.0], [0.5, 1.0, 0.0], centroids).save(
        Table(spark, tmp_path)
    )
    coins = [{"log_cap": cap, "log_turnover": 0.0, "swing": 99.0} for cap in (7.0, 9.0)]
    features_df = create_small_df(
        spark, coins, "log_cap double, log_turnover double, swing double"
    )
    segment_col = segments.Segmentation.load(Table(spark, tmp_path)).segment()
    assert values(features_df.withColumn("segment", segment_col), "segment") == [0, 1]


def test_factors_are_the_leading_singular_vectors(spark, data_dir, tmp_path):
    matrix = build_return_matrix(data_dir, min_count=10).fillna(0)
    _, singular_values, singular_vectors = np.linalg.svd(matrix)
    history_df = read_input(spark, data_dir, "market_history")
    exposures_table = Table(spark, tmp_path)
    pdf = to_pandas(factors.extract_factors(history_df, exposures_table))
    factor_matrix = pdf.pivot(
        index="factor_no", columns="utc_day", values="factor_value"
    )
    assert list(factor_matrix.columns) == list(matrix.columns)
    assert abs(factor_matrix.to_numpy() @ singular_vectors[:3].T) == pytest.approx(
        np.eye(3), abs=1e-9
    )
    explained_shares = pdf.groupby("factor_no").explained_share.max()
    assert list(explained_shares) == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )
    exposure_matrix = to_pandas(exposures_table.read()).pivot(
        index="gecko_id", columns="factor_no"
    )
    assert exposure_matrix.to_numpy() == pytest.approx(
        (matrix @ factor_matrix.T).to_numpy()
    )


def test_rank_one_matrix_has_one_factor(spark):
    rows = [
        {"id": str(n), "indexes": [0, 1, 5], "values": [0.3 * n, 0, -0.4 * n]}
        for n in (1, 3)
    ]
    returns_df = create_small_df(
        spark, rows, "id string, indexes array<int>, values array<double>"
    )
    factors_df = factors.compute_common_factors(returns_df)
    assert values(factors_df, "factor_no", "utc_day") == [
        (1, date(1970, 1, day)) for day in (1, 2, 6)
    ]
    assert values(factors_df, "factor_value") == pytest.approx([-0.6, 0, 0.8])


def test_approx_correlated_pairs_meets_recall_threshold(spark, large_sample_dir):
    matrix = build_return_matrix(large_sample_dir, min_count=30)
    unit_vectors = matrix.fillna(0).div(np.sqrt((matrix**2).sum(axis=1)), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    overlaps = matrix.notna().astype(int) @ matrix.notna().astype(int).T
    pairs = to_records(comovement.approx_correlated_pairs(spark, large_sample_dir))
    for a, b, similarity, shared_days in map(dict.values, pairs):
        assert a < b
        assert 0.75 <= similarity == pytest.approx(cosines[a][b])
        assert shared_days == overlaps[a][b]
    assert len(pairs) >= 0.9 * np.triu(cosines >= 0.75, 1).sum() > 0


def test_injected_errors_are_flagged_with_few_false_positives(history):
    # Inject synthetic errors: multiply the price or market cap by 50 in 1% of rows.
    bucket = F.col("doc_id") % 200
    corrupted_df = history.withColumns(
        {
            column: F.col(column) * F.when(bucket == i, 50).otherwise(1)
            for i, column in enumerate(["current_price", "market_cap"])
        }
    )
    signals_df = anomalies.compute_snapshot_signals(corrupted_df)
    pdf = to_pandas(
        anomalies.score_signals(signals_df, anomalies.fit_signal_stats(signals_df))
    )
    is_corrupted = pdf.doc_id % 200 < 2
    assert pdf.is_anomaly[is_corrupted].mean() > 0.9
    assert pdf.is_anomaly[~is_corrupted].mean() < 0.05


def test_valid_quote_next_to_outlier_is_not_flagged_in_sparse_series(spark, history):
    prices = {0: 100.0, 7: 100.0, 14: 100.0, 15: 1.0, 21: 100.0, 28: 100.0}
    rows = [
        {
            "doc_id": day,
            "gecko_id": "a",
            "last_updated": at(days=day),
            "current_price": price,
        }
        for day, price in prices.items()
    ]
    signals_df = anomalies.compute_snapshot_signals(
        make_input_df(spark, "market_history", rows)
    )
    signal_stats = anomalies.fit_signal_stats(
        anomalies.compute_snapshot_signals(history)
    )
    flagged_df = anomalies.score_signals(signals_df, signal_stats).where("is_anomaly")
    assert [row["doc_id"] for row in to_records(flagged_df)] == [15]


def test_every_snapshot_in_dirty_data_gets_a_finite_score(spark, rough_dir):
    scored_df = anomalies.quote_anomaly_scores(spark, rough_dir)
    finite_df = scored_df.where(F.col("anomaly_score").between(0, 1000)).select(
        "doc_id"
    )
    assert_same_rows(finite_df, run_sql(rough_dir, "SELECT doc_id FROM market_history"))


@pytest.fixture(params=["large_sample_dir", "rough_dir"])
def estimated_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, estimated_dir):
    query = """
        SELECT
            period_kind, date_trunc(period_kind, last_updated)::DATE AS period_start,
            count(*), count(DISTINCT gecko_id), count(DISTINCT (gecko_id, last_updated))
        FROM market_history, (VALUES ('day'), ('week'), ('month')) AS kinds(period_kind)
        WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    approx_df = estimates.approx_active_coins(spark, estimated_dir)
    exact = [tuple(row.values()) for row in to_records(run_sql(estimated_dir, query))]
    for actual, expected in zip(
        values(approx_df, *approx_df.columns), exact, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, estimated_dir):
    query = """
        SELECT
            last_updated::DATE AS utc_day,
            list(total_volume::DOUBLE / current_price / circulating_supply * 100) AS moves
        FROM market_history
        WHERE utc_day IS NOT NULL AND total_volume >= 0 AND current_price > 0
            AND circulating_supply > 0
            AND isfinite(current_price + total_volume + circulating_supply)
        GROUP BY ALL"""
    exact = {
        row["utc_day"]: row["moves"]
        for row in to_records(run_sql(estimated_dir, query))
    }
    daily_quantiles = to_records(
        estimates.approx_turnover_quantiles(spark, estimated_dir)
    )
    assert {row["utc_day"]: row["row_count"] for row in daily_quantiles} == {
        d: len(exact[d]) for d in exact
    }
    for record in daily_quantiles:
        turnovers = sorted(exact[record["utc_day"]])
        count = record["row_count"]
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert turnovers[min_rank - 1] <= record[name] <= turnovers[max_rank - 1]


def test_frequent_coin_counts_include_redeliveries(spark, estimated_dir):
    query = "-- uses: markets_etl\nSELECT gecko_id FROM markets_etl WHERE gecko_id IS NOT NULL"
    counts = Counter(run_sql(estimated_dir, query)["gecko_id"].to_pylist())
    total = counts.total()
    expected = sorted(
        (coin, n, total) for coin, n in counts.items() if n >= 0.0045 * total
    )
    frequent_df = estimates.approx_frequent_coins(spark, estimated_dir)
    assert values(frequent_df, *frequent_df.columns) == expected


def test_finds_frequent_coins_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    coin_id = (
        F.when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 341, -3)
        .otherwise(F.col("id"))
    )
    payload = (
        F.format_string('{"gecko_id": "%d"}', coin_id).cast("binary").alias("msg_value")
    )
    frequent_df = estimates.find_frequent_coins(spark.range(200_000).select(payload))
    counts = dict(values(frequent_df, "gecko_id", "estimated_messages"))
    assert counts == pytest.approx({"-1": 66_600, "-2": 1000}, abs=200)
