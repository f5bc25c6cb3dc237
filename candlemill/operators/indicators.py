"""Technical indicators and the feature table built from them.

Every operator preserves its input columns and expects missing prices to be null.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from candlemill.functions.dates import calendar_fields
from candlemill.functions.numbers import gain_loss, rsi
from candlemill.functions.windows import (
    lag_value,
    log_return,
    percent_change,
    price_delta,
    rolling_volatility,
    sma,
)
from candlemill.operators.cleaning import drop_incomplete, flag_priced, is_usable
from candlemill.operators.smoothing import (
    ExponentialAverage,
    ema,
    smooth,
    wilder_average,
)
from candlemill.schemas import FEATURES
from candlemill.series import DAILY, Series

# Window sizes, in rows, for moving averages, the relative strength index (RSI) and volatility.
AVERAGE_SPANS = (5, 15, 30)
RSI_PERIOD = 14
VOLATILITY_ROWS = 21

RSI_PARTS = ("delta", "gain", "loss", "avg_gain", "avg_loss")


def with_moving_averages(
    bars: DataFrame,
    series: Series = DAILY,
    column: str = "close",
    spans: Iterable[int] = AVERAGE_SPANS,
) -> DataFrame:
    """Add the simple moving average `sma_<n>` for each span."""
    return bars.withColumns(_simple_averages(column, spans, series))


def with_exponential_averages(
    bars: DataFrame,
    series: Series = DAILY,
    column: str = "close",
    spans: Iterable[int] = AVERAGE_SPANS,
) -> DataFrame:
    """Add the exponential moving average `ema_<n>` for each span."""
    return smooth(bars, _exponential_averages(column, spans, series), series)


def with_percent_changes(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the fractional change in close over 1 row, and in volume over 1 and 10 rows."""
    return bars.withColumns(_percent_changes(series))


def price_moves(column: str, series: Series = DAILY) -> dict[str, Column]:
    """Return expressions by name for `delta` (change from the previous row), `gain` and `loss`."""
    delta = price_delta(column, series)
    gain, loss = gain_loss(delta)
    return {"delta": delta, "gain": gain, "loss": loss}


def rsi_averages(period: int = RSI_PERIOD) -> dict[str, ExponentialAverage]:
    """Return the Wilder averages of the `price_moves` gain and loss, keyed by name.

    Both start at 0 because the first row has no price change.
    """
    return {
        "avg_gain": wilder_average("gain", period),
        "avg_loss": wilder_average("loss", period),
    }


def with_rsi(
    bars: DataFrame,
    series: Series = DAILY,
    column: str = "close",
    period: int = RSI_PERIOD,
) -> DataFrame:
    """Add `rsi` and its components: `delta`, `gain`, `loss`, `avg_gain` and `avg_loss`."""
    return with_indicators(
        bars, series, column, sma_spans=(), ema_spans=(), rsi_period=period
    )


def with_indicators(
    bars: DataFrame,
    series: Series = DAILY,
    column: str = "close",
    sma_spans: Iterable[int] = AVERAGE_SPANS,
    ema_spans: Iterable[int] = AVERAGE_SPANS,
    rsi_period: int = RSI_PERIOD,
    **extra_cols: Column,
) -> DataFrame:
    """Add SMAs, EMAs, RSI and any window expressions in `extra_cols`, computed in shared passes."""
    window_cols = {
        **price_moves(column, series),
        **_simple_averages(column, sma_spans, series),
    }
    averages = {
        **rsi_averages(rsi_period),
        **_exponential_averages(column, ema_spans, series),
    }
    rsi_col = rsi(col("avg_gain"), col("avg_loss"))
    return smooth(bars, averages, series, {**window_cols, **extra_cols}).withColumn(
        "rsi", rsi_col
    )


def with_returns(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add `prev_close` and the log return `log_ret`. Nulls are not forward-filled."""
    return bars.withColumns(
        {
            "prev_close": lag_value("close", 1, series),
            "log_ret": log_return("close", series),
        }
    )


def with_volatility(
    bars: DataFrame, series: Series = DAILY, window_size: int = VOLATILITY_ROWS
) -> DataFrame:
    """Add log returns and their rolling standard deviation, `volatility` (not annualised)."""
    volatility = rolling_volatility("log_ret", window_size, series)
    return with_returns(bars, series).withColumn("volatility", volatility)


def with_feature_parts(
    bars: DataFrame, series: Series = DAILY, **extra_cols: Column
) -> DataFrame:
    """Add the same columns as `with_features`, plus the intermediate `RSI_PARTS`."""
    indicators = with_indicators(bars, series, **_percent_changes(series), **extra_cols)
    return indicators.withColumns(calendar_fields(series.order[0]))


def with_features(
    bars: DataFrame, series: Series = DAILY, **extra_cols: Column
) -> DataFrame:
    """Add the 14 model features to every bar, null where they cannot be computed yet."""
    return with_feature_parts(bars, series, **extra_cols).drop(*RSI_PARTS)


def select_features(
    df: DataFrame, series: Series = DAILY, keep: Iterable[str] = ()
) -> DataFrame:
    """Select the row key columns, then `keep`, then the features in their fixed order."""
    return df.select(*series.columns, *keep, *FEATURES)


def feature_table(
    bars: DataFrame, series: Series = DAILY, keep: Iterable[str] = ()
) -> DataFrame:
    """Return feature rows for bars where all 14 features are non-null. Infinite values are kept."""
    return select_features(drop_incomplete(with_features(bars, series)), series, keep)


def usable_features(
    bars: DataFrame, series: Series = DAILY, keep: Iterable[str] = ()
) -> DataFrame:
    """Return model-ready feature rows: all features are finite and the bar has all four prices."""
    usable_df = with_features(flag_priced(bars), series).filter(is_usable())
    return select_features(usable_df, series, keep)


def _simple_averages(
    column: str, spans: Iterable[int], series: Series
) -> dict[str, Column]:
    return {f"sma_{span}": sma(column, span, series) for span in spans}


def _exponential_averages(
    column: str, spans: Iterable[int], series: Series
) -> dict[str, ExponentialAverage]:
    return {f"ema_{span}": ema(column, span, series.dense) for span in spans}


def _percent_changes(series: Series) -> dict[str, Column]:
    return {
        "variation_pct": percent_change("close", 1, series),
        "vol_variation_pct": percent_change("volume", 1, series),
        "vol_variation_pct_10": percent_change("volume", 10, series),
    }
