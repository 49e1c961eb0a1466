"""Capacity metrics for the tick log. Ticks are aggregated map-side, so only counts and sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    percentile_approx,
    sequence,
    unix_micros,
    xxhash64,
)

from tapemill.analytics.feed_quality import TRADE_DEDUP_KEY
from tapemill.functions.times import utc_date

# Quantiles have a rank error of at most 1/2000, and distinct counts have a standard error below 1%.
QUANTILE_ACCURACY = 2_000
_DISTINCT_COUNT_RSD = 0.01


def feed_delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute p50, p95, p99 and maximum venue-to-log latency per shard and day."""
    delay_ms = (unix_micros("sent_at") - unix_micros("ts")) / 1_000
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        delay_ms, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        ticks.filter(col("ts").isNotNull())
        .groupBy("shard_no", utc_date("sent_at").alias("sent_date"))
        .agg(
            count("*").alias("tick_count"),
            F.max(delay_ms).alias("max_ms"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def distinct_activity_estimates(ticks: DataFrame) -> DataFrame:
    """Estimate distinct trades per day, and count distinct symbols for that day and its trailing seven-day window.

    The estimate depends only on the set of trades, not on duplicates or on how the ticks are split into files.
    """
    dated_ticks = ticks.withColumn("day", utc_date("ts"))
    trade_counts = dated_ticks.groupBy(col("day").alias("trade_date")).agg(
        count("*").alias("tick_count"),
        approx_count_distinct(xxhash64(*TRADE_DEDUP_KEY), _DISTINCT_COUNT_RSD).alias(
            "distinct_trades"
        ),
    )
    symbol_counts = (
        dated_ticks.select("day", "symbol")
        .distinct()
        .withColumn("trade_date", explode(sequence("day", date_add("day", 6))))
        .groupBy("trade_date")
        .agg(
            count_if(col("day") == col("trade_date")).alias("day_symbols"),
            count_distinct("symbol").alias("week_symbols"),
        )
    )
    return trade_counts.join(symbol_counts, "trade_date")


def hot_symbols_per_shard(ticks: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return the symbols that account for at least ``min_percent`` of their shard's ticks.

    Counts pre-aggregate before the shuffle as efficiently as a sketch would, so ``estimated_ticks`` is actually exact.
    """
    symbol_counts = (
        ticks.filter(col("symbol").isNotNull()).groupBy("shard_no", "symbol").count()
    )
    shard_totals = symbol_counts.groupBy("shard_no").agg(
        F.sum("count").alias("shard_ticks")
    )
    return (
        symbol_counts.join(shard_totals, "shard_no")
        .filter(col("count") * 100 >= col("shard_ticks") * min_percent)
        .select(
            "shard_no", "symbol", "shard_ticks", col("count").alias("estimated_ticks")
        )
    )
