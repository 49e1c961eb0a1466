"""Market regimes: classify a series as trending, sideways or turbulent, and measure signal hit rates per regime.

Two scale-invariant features describe the lookback window, so one model covers all symbols and window sizes.
``efficiency`` is the absolute net return divided by the sum of absolute returns, from 0 (no net change) to 1
(monotonic). ``turbulence`` is log2(1 + recent volatility / the series' typical volatility so far): 0 for a constant
price, 1 at typical volatility and 2 at three times that. k-means is fitted on a histogram of both features rounded to
two decimals, whose size is bounded by the range of a double.

There is no look-ahead bias. Features use only past candles, and the regimes and their hit rates are fitted on the data
available at a cutoff and then applied to the candles after it.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hypot,
    lag,
    lead,
    lit,
    log,
    log2,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tapemill.functions.times import utc_midnight
from tapemill.operators.averages import SmaPeriods, with_crossovers
from tapemill.operators.candles import CANDLE_KEY, priced
from tapemill.operators.ordered import OrderedGroups, running_count, running_sum
from tapemill.schemas import BUY
from tapemill.session import materialize

TRENDING = "trending"
SIDEWAYS = "sideways"
TURBULENT = "turbulent"

FULL_WARM_UP_PERIODS = SmaPeriods(zero_warm_up=False)

_OUTPUT_COLUMNS = (*CANDLE_KEY, "close_price", "signal_type", "drift")
_FEATURE_COLUMNS = ("efficiency", "turbulence")
_FEATURE_DECIMALS = 2

# Log volatility is quantized to integer bins before averaging, so the result does not depend on summation order.
_BINS_PER_DOUBLING = 10_000


@dataclass(frozen=True)
class RegimeModel:
    """The cluster center of each regime, and the per-feature scale (``spread``) used to normalize distances."""

    centers: dict[str, list[float]]
    spread: list[float]

    def regime(self) -> Column:
        def build_distance_struct(name: str) -> Column:
            dimensions = zip(_FEATURE_COLUMNS, self.centers[name], self.spread)
            distance = hypot(
                *(
                    (col(feature) - center) / scale
                    for feature, center, scale in dimensions
                )
            )
            return struct(distance, lit(name).alias("regime"))

        if not self.centers:
            return lit(None).cast("string")
        return array_min(array(*map(build_distance_struct, self.centers)))["regime"]


def compute_regime_features(
    series: OrderedGroups, lookback: int, periods: SmaPeriods
) -> DataFrame:
    """Compute both features for each candle with ``lookback`` returns, and its signal's outcome as many candles on."""
    close = col("close_price")
    log_return = col("move")
    volatility_bin = col("level")

    def with_rolling_stats(candles_df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - lookback, Window.currentRow)
        gain = (lead(close, lookback).over(window) - close) * when(
            col("signal_type") == BUY, 1
        ).otherwise(-1)
        candle_cols = {
            "move": log(close) - log(lag(close).over(window)),
            "was_right": when(col("signal_type").isNotNull(), gain > 0),
            "outcome_at": lead("window_end", lookback).over(window),
            "is_full": row_number().over(window) > lookback,
        }
        aggs = {
            "drift": F.sum(log_return),
            "path": F.sum(F.abs(log_return)),
            "energy": avg(log_return * log_return),
        }
        return candles_df.withColumns(candle_cols).withColumns(
            {name: agg.over(frame) for name, agg in aggs.items()}
        )

    def with_volatility_bin(candles_df: DataFrame) -> DataFrame:
        return candles_df.filter("is_full").withColumn(
            "level", floor(log2("energy") / 2 * _BINS_PER_DOUBLING)
        )

    enriched_series = (
        with_crossovers(series.transform(priced), periods)
        .with_neighbours(with_rolling_stats, before=lookback, after=lookback)
        .transform(with_volatility_bin)
        .running(
            level_total=running_sum(volatility_bin),
            levels=running_count(volatility_bin.isNotNull()),
        )
    )
    log_vol_ratio = (
        volatility_bin - try_divide("level_total", "levels")
    ) / _BINS_PER_DOUBLING
    return enriched_series.rows.select(
        *_OUTPUT_COLUMNS,
        F.round(
            zeroifnull(try_divide(F.abs("drift"), "path")), _FEATURE_DECIMALS
        ).alias("efficiency"),
        F.round(
            log2(1 + zeroifnull(F.pow(lit(2), log_vol_ratio))), _FEATURE_DECIMALS
        ).alias("turbulence"),
        "window_end",
        "was_right",
        "outcome_at",
    )


def _label_centers(centers: np.ndarray) -> dict[str, np.ndarray]:
    """Map regime labels to cluster centers.

    With three centers, the most volatile is turbulent and the more efficient of the other two is trending. With two,
    one is turbulent only if they differ more in turbulence than in efficiency. A single center is sideways.
    """
    efficiency_range, turbulence_range = np.ptp(centers, axis=0)
    remaining = sorted(centers, key=lambda center: center[1])
    labelled = {}
    if len(centers) > 2 or turbulence_range > efficiency_range:
        labelled[TURBULENT] = remaining.pop()
    return labelled | dict(
        zip((SIDEWAYS, TRENDING), sorted(remaining, key=lambda center: center[0]))
    )


def fit_regime_model(histogram_df: DataFrame) -> RegimeModel:
    """Fit three regimes with weighted k-means, or one per bin if the histogram has fewer than three bins."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("candles")) / F.sum("candles")

    # k-means initialization samples per partition, so sort the small histogram in one partition for reproducibility.
    histogram_df = histogram_df.coalesce(1).sortWithinPartitions(*_FEATURE_COLUMNS)
    variance_exprs = (
        weighted_mean(col(name) ** 2) - weighted_mean(col(name)) ** 2
        for name in _FEATURE_COLUMNS
    )
    bin_count, *variances = histogram_df.agg(count("*"), *variance_exprs).first()
    if bin_count < 2:
        return RegimeModel(
            {
                SIDEWAYS: list(row)
                for row in histogram_df.select(*_FEATURE_COLUMNS).collect()
            },
            [1.0, 1.0],
        )
    scales = (
        np.sqrt(np.maximum(variances, 10.0 ** (-2 * _FEATURE_DECIMALS)))
        .round(6)
        .tolist()
    )
    scaled_features = array(
        *(col(name) / scale for name, scale in zip(_FEATURE_COLUMNS, scales))
    )
    training_df = histogram_df.withColumn("features", array_to_vector(scaled_features))
    kmeans_model = KMeans(
        k=min(bin_count, 3), weightCol="candles", seed=1, tol=1e-2
    ).fit(training_df)
    centers = _label_centers(np.array(kmeans_model.clusterCenters()))
    return RegimeModel(
        {name: (center * scales).tolist() for name, center in centers.items()}, scales
    )


def _score_regimes(
    series: OrderedGroups, cutoff: date, lookback: int, periods: SmaPeriods
) -> DataFrame:
    features_df = materialize(compute_regime_features(series, lookback, periods))
    is_training = col("window_end") <= utc_midnight(cutoff)
    outcome = when(col("outcome_at") <= utc_midnight(cutoff), col("was_right"))
    counts = (
        count("*").alias("candles"),
        count(outcome).alias("signals"),
        count_if(outcome).alias("hits"),
    )
    histogram_df = materialize(
        features_df.filter(is_training).groupBy(*_FEATURE_COLUMNS).agg(*counts)
    )
    model = fit_regime_model(histogram_df)

    regime_rollup = histogram_df.withColumn("regime", model.regime()).rollup("regime")
    hit_rates = dict(
        regime_rollup.agg(try_divide(F.sum("hits"), F.sum("signals"))).collect()
    )
    rate_exprs = (
        when(col("regime") == name, hit_rates.get(name))
        for name in (TRENDING, SIDEWAYS, TURBULENT)
    )
    return (
        features_df.filter(~is_training)
        .withColumn("regime", model.regime())
        .withColumn("regime_hit_rate", coalesce(*rate_exprs).cast("double"))
        .withColumn(
            "trust_signals",
            coalesce(col("regime_hit_rate") > lit(hit_rates.get(None)), lit(False)),
        )
    )


def market_regimes(
    series: OrderedGroups,
    cutoff: date,
    lookback: int = 20,
    periods: SmaPeriods = FULL_WARM_UP_PERIODS,
) -> DataFrame:
    """Return each candle after the cutoff with its ``regime``, its signal if any, and the regime's historical hit rate.

    ``trust_signals`` is true for regimes whose ``regime_hit_rate`` exceeds the overall historical hit rate. If no
    candle precedes the cutoff, ``regime`` is null and ``trust_signals`` is false.
    """
    return _score_regimes(series, cutoff, lookback, periods).drop(
        "window_end", "was_right", "outcome_at"
    )


def regime_hit_rates(
    series: OrderedGroups,
    cutoff: date,
    lookback: int = 20,
    periods: SmaPeriods = FULL_WARM_UP_PERIODS,
) -> DataFrame:
    """Return the out-of-sample hit rates of trusted and untrusted signals after the cutoff, by window size."""
    outcomes_df = _score_regimes(series, cutoff, lookback, periods).filter(
        col("was_right").isNotNull()
    )
    return outcomes_df.groupBy("window_size", "trust_signals").agg(
        count("*").alias("signals"),
        (count_if("was_right") / count("*")).alias("hit_rate"),
    )
