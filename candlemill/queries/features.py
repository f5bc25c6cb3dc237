"""Queries that compute bars, indicators and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import (
    backfill,
    bars,
    indicators,
    long_series,
    ordering,
    outliers,
)
from candlemill.plans import history
from candlemill.schemas import OHLCV
from candlemill.series import INTRADAY
from candlemill.sources.tables import read_bars, read_table, write_table
from candlemill.workspace import new_folder


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the 14 model features from each symbol's daily bars."""
    features = indicators.feature_table(read_bars(spark, data_dir))
    return write_table(features, new_folder(spark, "features"))


def despiked_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features after removing one-day spikes in the close."""
    return indicators.feature_table(outliers.remove_spikes(read_bars(spark, data_dir)))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 5, 15 and 30 bars."""
    return indicators.with_moving_averages(read_bars(spark, data_dir)).drop(*OHLCV)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs of the close with spans 5, 15 and 30, continuing across gaps."""
    return indicators.with_exponential_averages(read_bars(spark, data_dir)).drop(*OHLCV)


def percent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional change in close over 1 bar and in volume over 1 and 10 bars."""
    return indicators.with_percent_changes(read_bars(spark, data_dir)).drop(*OHLCV)


def rsi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index and its intermediate values."""
    return indicators.with_rsi(read_bars(spark, data_dir)).drop(*OHLCV)


def returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their 21-bar rolling volatility."""
    return indicators.with_volatility(read_bars(spark, data_dir)).drop(*OHLCV)


def price_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export close and volume for charting, sorted by symbol and date."""
    series = ordering.price_volume_series(read_bars(spark, data_dir))
    return write_table(series, new_folder(spark, "price-volume"))


def series_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 30 bars of every symbol."""
    head = ordering.series_head(read_bars(spark, data_dir), 30)
    return head.select("symbol", "position", "date", *OHLCV)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return bars.resample_bars(read_bars(spark, data_dir))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one bar per symbol and day."""
    return bars.daily_bars(read_table(spark, data_dir, "trades"))


def trades_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features on the vendor's history, extended with bars aggregated from trades."""
    trades = read_table(spark, data_dir, "trades")
    extended_bars = bars.extend_with_trades(read_bars(spark, data_dir), trades)
    return indicators.feature_table(extended_bars, keep=["source"])


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features on five-minute bars aggregated from trades."""
    intraday_bars = bars.interval_bars(read_table(spark, data_dir, "trades"))
    return indicators.feature_table(intraday_bars, INTRADAY)


def trade_level_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-trade moving averages and RSI for series of any length."""
    return long_series.trade_indicators(read_table(spark, data_dir, "trades"))


def merge_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table and upsert the vendor's new and corrected bars into it."""
    history_table = history.open_history(
        new_folder(spark, "history"), read_bars(spark, data_dir)
    )
    history.merge_updates(history_table, read_table(spark, data_dir, "bar_updates"))
    return history_table.read().drop("published_at")


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the feature table, then incrementally refresh the symbols that have updates."""
    history_table = history.open_history(
        new_folder(spark, "history"), read_bars(spark, data_dir)
    )
    features = history.open_feature_table(new_folder(spark, "features"), history_table)
    history.refresh_features(
        features, history_table, read_table(spark, data_dir, "bar_updates")
    )
    return features.read()


def indicator_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each symbol's latest indicators using only the data available on each run date."""
    updates = read_table(spark, data_dir, "bar_updates")
    runs = backfill.scheduled_runs(updates)
    return backfill.indicators_as_of(read_bars(spark, data_dir), updates, runs)
