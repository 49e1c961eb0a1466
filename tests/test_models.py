"""Tests that check fitted models against brute-force optima, mathematical invariants or holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tapemill.analytics.correlations import (
    correlated_symbol_groups,
    pairwise_correlations,
)
from tapemill.analytics.indicators import hourly_returns
from tapemill.analytics.signal_quality import get_directional_signals
from tapemill.functions.times import utc_midnight
from tapemill.models import clusters, factor, regimes, volatility
from tapemill.operators.candles import build_latest_revision_series
from tapemill.queries import models
from tapemill.queries.inputs_sql import (
    DIRECTIONAL_SIGNALS,
    HOURLY_RETURNS,
    VALID_TICKS,
    kept_candles,
)
from tapemill.schemas import CANDLES, TICKS
from tapemill.sources.tables import read_valid
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.rows import candles, table, ticks

FIVE_MINUTE_CANDLES_CTE = kept_candles("window_size = '5m' and close_price > 0")


def frame(df):
    return df.toArrow().to_pandas()


def candles_from_returns(spark, returns_by_symbol, minutes):
    rows = [
        row
        for symbol, returns in returns_by_symbol.items()
        for row in candles(100 * np.exp(np.cumsum([0, *returns])), symbol, minutes)
    ]
    return table(spark, CANDLES, rows)


def garch_losses(returns, alpha, beta):
    """Compute the GARCH(1,1) mean loss and next variance sequentially, vectorized over ``alpha`` and ``beta``."""
    mean_square = np.mean(np.square(returns))
    variance = np.full(np.shape(alpha), mean_square)
    total_loss = 0
    for log_return in returns:
        total_loss += np.log(variance) + log_return**2 / variance
        variance = (
            (1 - alpha - beta) * mean_square + alpha * log_return**2 + beta * variance
        )
    return total_loss / len(returns), variance


def assert_best_garch_fit(fit, returns):
    grid = np.concatenate([[0, 0.0003, 0.001, 0.003], np.arange(0.01, 0.995, 0.01)])
    alpha, beta = np.array(
        [(a, b) for a in grid for b in [*grid, 0.99 - a] if b >= 0 and a + b <= 0.99]
    ).T
    assert fit.return_count == len(returns)
    assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
    assert (fit.loss, fit.next_variance) == pytest.approx(
        garch_losses(returns, fit.alpha, fit.beta), rel=1e-9, abs=0
    )
    assert fit.loss <= garch_losses(returns, alpha, beta)[0].min() + 1e-4


def test_garch_fits_are_as_good_as_grid_search(spark, any_folder):
    sql = f"""with {FIVE_MINUTE_CANDLES_CTE}
        select symbol, list(close_price order by window_start) from kept_candles group by symbol"""
    returns_by_symbol = {
        symbol: np.diff(np.log(closes))
        for symbol, closes in as_tuples(run_sql(sql, any_folder))
    }
    fits = models.volatility_model_fit(spark, any_folder).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(
        s for s, r in returns_by_symbol.items() if len(r) >= 50 and r.any()
    )
    for fit in fits:
        assert_best_garch_fit(fit, returns_by_symbol[fit.symbol])


def test_garch_recovers_parameters_from_multi_chunk_series(spark, sliced):
    rng = np.random.default_rng(1)
    variance = 1e-6
    returns = []
    for _ in range(20_000):
        returns.append(rng.normal(0, variance**0.5))
        variance = 0.05e-6 + 0.1 * returns[-1] ** 2 + 0.85 * variance
    (fit,) = volatility.fit_garch(
        candles_from_returns(spark, {"LONG": returns, "FLAT": [0] * 60}, 5)
    ).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.1, 0.85), abs=0.02)
    assert_best_garch_fit(fit, returns)


def assert_first_principal_component(result, returns):
    """Assert that ``result`` is the first principal component of ``returns``, a symbol-by-hour matrix."""
    returns = returns[(returns.count(axis=1) >= 15) & (returns.abs().sum(axis=1) > 0)]
    result = result.set_index("symbol").sort_index()
    assert result["return_count"].to_dict() == returns.count(axis=1).to_dict()
    scaled = returns.loc[result.index].fillna(0).to_numpy()
    scaled = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    loadings = result["loading"].to_numpy()
    assert loadings @ loadings == pytest.approx(1) and loadings.sum() >= 0
    explained_share = np.sum((loadings @ scaled) ** 2) / len(scaled)
    assert result["explained_share"].tolist() == pytest.approx(
        [explained_share] * len(scaled), rel=1e-9
    )
    assert explained_share == pytest.approx(
        np.linalg.norm(scaled, 2) ** 2 / len(scaled), rel=1e-6
    )


def test_market_factor_is_first_singular_vector(spark, any_folder):
    returns = run_sql(
        f"with {HOURLY_RETURNS} from hourly_returns", any_folder
    ).to_pandas()
    returns_matrix = returns.pivot(
        index="symbol", columns="window_start", values="log_return"
    )
    assert_first_principal_component(
        frame(models.market_factor(spark, any_folder)), returns_matrix
    )


def test_market_factor_converges_on_pure_noise(spark):
    noise = {
        f"S{index}": row
        for index, row in enumerate(
            np.random.default_rng(2).normal(0, 0.01, (150, 200))
        )
    }
    result_df = factor.market_factor(
        hourly_returns(candles_from_returns(spark, noise, 60))
    )
    assert_first_principal_component(frame(result_df), pd.DataFrame(noise).T)


def test_market_factor_handles_high_cardinality_timestamps(spark):
    row_id = col("id")
    returns_df = spark.range(900_000).select(
        (row_id % 3).cast("string").alias("symbol"),
        timestamp_seconds(when(row_id % 3 == 1, row_id - 1).otherwise(row_id)).alias(
            "window_start"
        ),
        lit(0.01).alias("log_return"),
    )
    actual = as_tuples(
        factor.market_factor(returns_df).select("symbol", "loading", "explained_share")
    )
    assert_same_rows(
        actual, [("0", 0.5**0.5, 2 / 3), ("1", 0.5**0.5, 2 / 3), ("2", 0.0, 2 / 3)]
    )


def test_tiled_correlations_match_full_matrix(spark):
    rng = np.random.default_rng(3)
    matrix = pd.DataFrame(
        rng.normal(0, 1, (30, 14)), columns=[*"ABCDEFGHIJKL", "Ａ", "😀"]
    )
    matrix = matrix.assign(A=0.1, B=[0.3] * 29 + [0.4]).mask(
        rng.random(matrix.shape) < 0.25
    )
    unpivoted_rows = [
        (symbol, hour, float(value))
        for (hour, symbol), value in matrix.stack().dropna().items()
    ]
    returns_df = spark.createDataFrame(
        unpivoted_rows, "symbol string, hour long, log_return double"
    )
    result_df = pairwise_correlations(
        returns_df.withColumn("window_start", timestamp_seconds("hour")),
        symbols_per_tile=3,
    )
    overlaps = {
        (a, b): matrix[[a, b]].dropna() for a in matrix for b in matrix if a < b
    }
    expected = [
        (*pair, len(overlap), overlap.corr().iloc[0, 1])
        for pair, overlap in overlaps.items()
        if overlap.nunique().min() > 1
    ]
    assert_same_rows(
        as_tuples(result_df),
        [(a, b, hours, float(value)) for a, b, hours, value in expected if hours >= 15],
    )


def test_correlated_groups_include_transitively_linked_symbols(spark):
    factor_a, factor_b, independent = np.random.default_rng(4).normal(0, 0.01, (3, 300))
    chain_returns = {
        f"CHAIN{step}": factor_a * np.cos(step / 2) + factor_b * np.sin(step / 2)
        for step in range(4)
    }
    groups_df = correlated_symbol_groups(
        hourly_returns(
            candles_from_returns(spark, {**chain_returns, "ALONE": independent}, 60)
        )
    )
    assert_same_rows(
        as_tuples(groups_df),
        [("ALONE", "ALONE", 1), *((symbol, "CHAIN0", 4) for symbol in chain_returns)],
    )


def test_activity_clusters_converge_and_are_deterministic(spark, any_folder):
    tick_hours = run_sql(
        f"with {VALID_TICKS} select symbol, hour(ts) as hour from valid_ticks",
        any_folder,
    ).to_pandas()
    counts = pd.crosstab(tick_hours["symbol"], tick_hours["hour"])
    counts = counts[counts.sum(axis=1) >= 50]
    result = (
        frame(models.activity_profile_clusters(spark, any_folder))
        .set_index("symbol")
        .sort_index()
    )
    assert result["tick_count"].to_dict() == counts.sum(axis=1).to_dict()
    assert result["cluster_no"].unique().tolist() == [1, 2, 3]

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result["cluster_no"] - 1]
    assert result["center_distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-4).all()

    rerun_df = clusters.activity_profile_clusters(
        read_valid(spark, any_folder, TICKS).repartition(5)
    )
    assert (
        dict(as_tuples(rerun_df.select("symbol", "cluster_no")))
        == result["cluster_no"].to_dict()
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hour_by_symbol = {"A": 1, "B": 0, "C": 1, "D": 0}
    rows = [
        row
        for symbol, hour in hour_by_symbol.items()
        for row in ticks(*[(3_600 * hour, 1, 1)] * 50, symbol=symbol)
    ]
    result_df = clusters.activity_profile_clusters(table(spark, TICKS, rows)).drop(
        "tick_count"
    )
    assert sorted(as_tuples(result_df)) == [
        ("A", 1, 0),
        ("B", 2, 0),
        ("C", 1, 0),
        ("D", 2, 0),
    ]


def roc_auc(scores, labels):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


SIGNAL_OUTCOMES_SQL = f"""with {DIRECTIONAL_SIGNALS}
    select seq, symbol, (lead(execute_price) over series - execute_price) * if(signal_type = 'BUY', 1, -1) > 0 as won,
        abs(sma_short - sma_long) / execute_price as gap, ts >= '2025-03-24' as is_later,
        coalesce(lead(ts) over series < '2025-03-24', false) as is_training
    from directional_signals window series as (partition by symbol, window_size order by ts, seq)"""


def test_every_holdout_signal_is_labelled_and_scored(spark, odd_folder, sliced):
    scored = as_tuples(models.signal_outcome_model(spark, odd_folder))
    expected = run_sql(
        f"select seq, symbol, won from ({SIGNAL_OUTCOMES_SQL}) where is_later",
        odd_folder,
    )
    assert_same_rows([row[:3] for row in scored], as_tuples(expected))
    assert all(0 < row[3] < 1 for row in scored)


def test_signal_scores_beat_baselines_on_holdout(spark, sample_folder):
    outcomes = run_sql(SIGNAL_OUTCOMES_SQL, sample_folder).to_pandas()
    scored = (
        frame(models.signal_outcome_model(spark, sample_folder))
        .dropna()
        .merge(outcomes[["seq", "gap"]])
    )
    labels = scored["won"].astype(bool)
    win_rate = outcomes.loc[outcomes["is_training"], "won"].mean()
    assert roc_auc(scored["win_probability"], labels) > roc_auc(scored["gap"], labels)
    assert log_loss(scored["win_probability"], labels) < log_loss(win_rate, labels)


def test_win_probability_defaults_to_half_without_training_data(spark, odd_folder):
    scored_df = models.signal_outcome_model(spark, odd_folder, cutoff=date(2000, 1, 1))
    assert as_tuples(scored_df.select("win_probability").distinct()) == [(0.5,)]


CANDLE_RANGES_SQL = f"""with {FIVE_MINUTE_CANDLES_CTE}
    select symbol, window_start, abs(high_price - low_price) / close_price as actual_range,
        lag(actual_range) over series as previous, row_number() over series - 1 as earlier
    from kept_candles window series as (partition by symbol order by window_start)"""


def test_every_holdout_candle_with_enough_history_gets_valid_forecast(
    spark, odd_folder, sliced
):
    forecast = as_tuples(models.candle_range_forecast(spark, odd_folder))
    expected = run_sql(
        f"from ({CANDLE_RANGES_SQL}) where earlier >= 12 and window_start >= '2025-03-17'",
        odd_folder,
    )
    assert_same_rows(
        [row[:3] for row in forecast], [row[:3] for row in as_tuples(expected)]
    )
    assert all(0 <= row[3] < np.inf for row in forecast)


def test_range_forecasts_beat_baselines_on_holdout(spark, sample_folder):
    ranges = run_sql(CANDLE_RANGES_SQL, sample_folder).to_pandas()
    holdout = frame(models.candle_range_forecast(spark, sample_folder)).merge(
        ranges.drop(columns="actual_range")
    )
    train_mean = ranges.loc[
        ranges["window_start"] < "2025-03-17", "actual_range"
    ].mean()
    predictions = holdout["forecast_range"], holdout["previous"], train_mean
    model_mse, *baseline_mses = (
        np.mean((holdout["actual_range"] - prediction) ** 2)
        for prediction in predictions
    )
    assert model_mse < 0.9 * min(baseline_mses)


def test_forecast_falls_back_to_previous_range_without_training_data(spark, odd_folder):
    forecast_df = models.candle_range_forecast(
        spark, odd_folder, cutoff=date(2000, 1, 1)
    )
    expected = run_sql(
        f"select * exclude (earlier) from ({CANDLE_RANGES_SQL}) where earlier >= 12",
        odd_folder,
    )
    assert_same_rows(as_tuples(forecast_df), as_tuples(expected))


def test_market_regimes_recover_simulated_regimes(spark, whole_and_sliced):
    rng = np.random.default_rng(5)
    samplers = {
        "sideways": lambda: np.diff(rng.normal(0, 0.0007, 101)),
        "trending": lambda: rng.normal(0.0009, 0.0004, 60),
        "turbulent": lambda: np.diff(rng.normal(0, 0.004, 31)),
    }
    simulated = [
        (name, *step)
        for _ in range(4)
        for name, sample in samplers.items()
        for step in enumerate(sample())
    ]
    series = build_latest_revision_series(
        candles_from_returns(
            spark, {"ACME": [log_return for *_, log_return in simulated]}, 5
        )
    )
    result = frame(regimes.market_regimes(series, date(2024, 1, 3))).sort_values(
        "window_start"
    )
    holdout = simulated[38 * 12 - 1 :]
    assert len(result) == len(holdout)
    for regime in samplers:
        labels = result.loc[
            [name == regime and index >= 20 for name, index, _ in holdout], "regime"
        ].tolist()
        assert labels.count(regime) > 0.9 * len(labels)


def test_market_regimes_have_no_lookahead_bias(spark, sample_folder):
    candles_df = read_valid(spark, sample_folder, CANDLES)
    cutoff = date(2025, 3, 10)
    is_early = col("window_start") < utc_midnight(date(2025, 3, 14))
    full_df, truncated_df = (
        regimes.market_regimes(build_latest_revision_series(df), cutoff)
        for df in (candles_df, candles_df.where(is_early))
    )
    assert_same_rows(as_tuples(full_df.where(is_early)), as_tuples(truncated_df))
    assert set(frame(truncated_df)["regime"]) == {"trending", "sideways", "turbulent"}


def test_hit_rates_are_computed_from_signals_after_cutoff(spark, sample_folder):
    result = frame(models.market_regimes(spark, sample_folder)).sort_values(
        "window_start"
    )
    future_close = result.groupby(["symbol", "window_size"])["close_price"].shift(-20)
    gain = (future_close - result["close_price"]) * result["signal_type"].map(
        {"BUY": 1, "SELL": -1}
    )
    outcomes = (gain.dropna() > 0).groupby(
        [result["window_size"], result["trust_signals"]]
    )
    expected = [
        (size, bool(trusted), len(hits), float(hits.mean()))
        for (size, trusted), hits in outcomes
    ]
    assert_same_rows(as_tuples(models.regime_hit_rates(spark, sample_folder)), expected)


def test_trusted_signals_have_higher_holdout_hit_rate_when_regime_is_predictive(spark):
    rng = np.random.default_rng(6)
    steps = np.arange(3_000)
    # Crossovers on a slow sine wave predict the next move, while those on a flat, noisy series do not.
    returns_by_symbol = {
        "WAVE": 0.001 * np.sin(steps / 35),
        "JITTER": np.diff(rng.normal(0, 0.001, len(steps) + 1)),
    }
    series = build_latest_revision_series(
        candles_from_returns(spark, returns_by_symbol, 5)
    )
    hit_rates = dict(
        as_tuples(
            regimes.regime_hit_rates(series, date(2024, 1, 7)).select(
                "trust_signals", "hit_rate"
            )
        )
    )
    assert hit_rates[True] > 0.9 and hit_rates[False] < 0.6


@pytest.mark.parametrize(
    ("closes", "cutoff", "expected"),
    [
        ({"FLAT": [0.1] * 60}, date(2024, 1, 1), {("FLAT", None)}),
        ({"FLAT": [0.1] * 60}, date(2024, 1, 3), {("FLAT", "sideways")}),
        (
            {"ZIG": [1, 2] * 30, "UP": 2.0 ** np.arange(60)},
            date(2024, 1, 3),
            {("ZIG", "sideways"), ("UP", "trending")},
        ),
    ],
)
def test_regime_count_is_limited_by_training_data(spark, closes, cutoff, expected):
    candles_df = table(
        spark,
        CANDLES,
        [
            row
            for symbol, prices in closes.items()
            for row in candles(prices, symbol, 60)
        ],
    )
    assert (
        set(
            as_tuples(
                regimes.market_regimes(
                    build_latest_revision_series(candles_df), cutoff
                ).select("symbol", "regime")
            )
        )
        == expected
    )


def test_turbulence_is_reported_unclipped(spark):
    series = build_latest_revision_series(
        candles_from_returns(spark, {"ACME": [1e-6, -1e-6] * 200 + [1]}, 60)
    )
    assert (
        frame(regimes.market_regimes(series, date(2024, 1, 3)))["turbulence"].max() > 17
    )
