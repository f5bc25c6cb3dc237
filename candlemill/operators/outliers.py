"""Interquartile range (IQR) outlier detection for prices, returns and trades."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    isnull,
    pandas_udf,
    percentile_approx,
    when,
)

from candlemill.functions.statistics import (
    IQR_MULTIPLIER,
    SKETCH_ACCURACY,
    fence_columns,
    outlier_side,
    quartiles,
)
from candlemill.functions.windows import lead_value, row_position
from candlemill.operators.bars import deduplicate_trades, valid_trades
from candlemill.operators.distributions import collect_sorted_returns
from candlemill.operators.indicators import with_returns
from candlemill.schemas import BIGINT, DOUBLE, INT, schema_of
from candlemill.series import DAILY, Series
from candlemill.workspace import materialize

TRIM_STATS_SCHEMA = schema_of(
    n_rounds=INT, n_kept=BIGINT, lower_fence=DOUBLE, upper_fence=DOUBLE, std_kept=DOUBLE
)


def iqr_fences(
    df: DataFrame, column: str = "close", series: Series = DAILY
) -> DataFrame:
    """Compute exact quartiles and IQR fences of `column` per series; null if it has no values."""
    fences = fence_columns(quartiles(column))
    return df.groupBy(*series.keys).agg(
        *(value.alias(name) for name, value in fences.items())
    )


def with_fences(
    df: DataFrame, column: str = "close", series: Series = DAILY
) -> DataFrame:
    """Add the `iqr_fences` columns to every row of each series."""
    with_quartiles = df.withColumn("_quartiles", quartiles(column).over(series.whole))
    return with_quartiles.withColumns(fence_columns(col("_quartiles"))).drop(
        "_quartiles"
    )


def count_outliers(
    df: DataFrame, column: str = "close", series: Series = DAILY
) -> DataFrame:
    """Return the IQR fences, non-null count `n` and outlier count for each series."""
    fence_names = ("q1", "q3", "iqr", "lower_fence", "upper_fence")
    return (
        with_fences(df, column, series)
        .groupBy(*series.keys)
        .agg(
            count(column).alias("n"),
            *(first(name).alias(name) for name in fence_names),
            count(outlier_side(column)).alias("n_outliers"),
        )
    )


def iqr_outliers(
    df: DataFrame, column: str = "close", series: Series = DAILY
) -> DataFrame:
    """Return the rows strictly outside their series' fences, with their `position` and `side`."""
    with_bounds = with_fences(
        df.withColumn("position", row_position(series)), column, series
    )
    flagged = with_bounds.select(
        *series.columns, "position", column, outlier_side(column).alias("side")
    )
    return flagged.where(isnotnull("side"))


def find_one_day_spikes(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Find bars whose current and next returns are outliers in opposite directions."""
    spikes = _with_spike_direction(bars, series).where(isnotnull("direction"))
    return spikes.select(
        *series.columns, "close", "log_ret", "next_log_ret", "direction"
    )


def remove_spikes(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Drop one-day spikes. The bars before and after a spike become adjacent rows."""
    return (
        _with_spike_direction(bars, series)
        .where(isnull("direction"))
        .select(*bars.columns)
    )


def _with_spike_direction(bars: DataFrame, series: Series) -> DataFrame:
    returns = with_returns(bars, series).withColumn(
        "next_log_ret", lead_value("log_ret", series)
    )
    side = outlier_side("log_ret")
    next_side = outlier_side("next_log_ret")
    direction = when(side != next_side, when(side == "high", "up").otherwise("down"))
    return with_fences(returns, "log_ret", series).withColumn("direction", direction)


def trim_return_outliers(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Trim outlier returns until none remain, and report each series' final fences and volatility.

    Each iteration narrows the fences for the next. The loop runs inside the tasks, in parallel
    across series, so a series that converges slowly triggers no extra Spark jobs.
    """

    @pandas_udf(TRIM_STATS_SCHEMA)
    def trim(returns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_trim_outliers(values) for values in returns],
            columns=TRIM_STATS_SCHEMA.names,
        )

    trimmed = collect_sorted_returns(bars, series).withColumn(
        "trimmed", trim("returns")
    )
    return trimmed.select(*series.keys, "n_returns", "trimmed.*")


def _trim_outliers(values: np.ndarray) -> tuple[int, int, float, float, float | None]:
    n_rounds = 0
    while True:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        lower = q1 - IQR_MULTIPLIER * (q3 - q1)
        upper = q3 + IQR_MULTIPLIER * (q3 - q1)
        inliers = values[(values >= lower) & (values <= upper)]
        if len(inliers) == len(values):
            return (
                n_rounds,
                len(inliers),
                lower,
                upper,
                inliers.std(ddof=1) if len(inliers) > 1 else None,
            )
        values, n_rounds = inliers, n_rounds + 1


def find_outlier_trades(trades: DataFrame, fences: DataFrame) -> DataFrame:
    """Return deduplicated valid trades priced outside their symbol's fences, with the `fence` crossed.

    No downstream step requires partitioning by symbol, so Spark can split a skewed symbol
    across tasks when `fences` is too large to broadcast.
    """
    fence = when(col("side") == "low", col("lower_fence")).otherwise(col("upper_fence"))
    return (
        valid_trades(trades)
        .join(fences, "symbol")
        .withColumn("side", outlier_side("price"))
        .where(isnotnull("side"))
        .select(
            "trade_id", "symbol", "traded_at", "price", "side", fence.alias("fence")
        )
        .dropDuplicates(["trade_id"])
    )


def approx_trade_fences(
    trades: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute approximate price fences per symbol and the exact number of trades outside them.

    Quantile sketches merge across tasks, so no task needs all of a symbol's trades. The result
    depends on merge order, so it is materialized to keep the counts consistent with the fences.
    """
    approx_quartiles = percentile_approx("price", [0.25, 0.75], accuracy)
    fences = materialize(
        deduplicate_trades(trades)
        .groupBy("symbol")
        .agg(count("*").alias("n"), approx_quartiles.alias("quartiles"))
        .withColumns(fence_columns(col("quartiles")))
        .drop("quartiles", "iqr")
    )
    counts = (
        find_outlier_trades(trades, fences)
        .groupBy("symbol")
        .agg(count("*").alias("n_outliers"))
    )
    return fences.join(counts, "symbol", "left").fillna(0, "n_outliers")
