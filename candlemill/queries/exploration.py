"""Queries that profile bars, returns and features."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import tails
from candlemill.operators import correlation, distributions, outliers, peers, profiling
from candlemill.operators.indicators import (
    feature_table,
    usable_features,
    with_returns,
    with_volatility,
)
from candlemill.plans.exploration import explore
from candlemill.sources.landing import uploads_from_log
from candlemill.sources.tables import read_bars, read_table
from candlemill.workspace import new_folder


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's latest landing snapshot, write the chart data and return a summary."""
    uploads = uploads_from_log(read_table(spark, data_dir, "landing_files"))
    return explore(uploads, new_folder(spark, "exploration"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid and missing bars per symbol."""
    return profiling.bar_quality(read_bars(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each engineered column's type and missing and infinite value counts per symbol."""
    return profiling.column_profile(read_bars(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, min, max and exact quartiles of each symbol's engineered columns."""
    return profiling.summary_stats(read_bars(spark, data_dir))


def approx_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature across all symbols, with approximate quartiles."""
    return profiling.market_summary(feature_table(read_bars(spark, data_dir)))


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's returns and volumes by weekday and by month."""
    return profiling.calendar_seasonality(read_bars(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, IQR fences and outlier count of each symbol's close."""
    return outliers.count_outliers(read_bars(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose close is outside their symbol's IQR fences."""
    return outliers.iqr_outliers(read_bars(spark, data_dir))


def one_day_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in the close that revert the next day."""
    return outliers.find_one_day_spikes(read_bars(spark, data_dir))


def trim_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim return outliers until none remain and report each symbol's inlier range."""
    return outliers.trim_return_outliers(read_bars(spark, data_dir))


def approx_trade_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR fences of each symbol's trade prices and count the outliers."""
    return outliers.approx_trade_fences(read_table(spark, data_dir, "trades"))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each symbol's log returns with 50 equal-width bins."""
    return distributions.histogram(with_returns(read_bars(spark, data_dir)))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of each symbol's log returns."""
    return distributions.density(with_returns(read_bars(spark, data_dir)))


def return_tail_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of each symbol's returns."""
    return distributions.return_moments(with_returns(read_bars(spark, data_dir)))


def approx_market_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of returns across all symbols, with a normal fit for comparison."""
    return distributions.market_density(with_returns(read_bars(spark, data_dir)))


def fit_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal and a Student t distribution to each symbol's returns."""
    return tails.fit_return_tails(read_bars(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's correlation matrix of prices, volume, log return and volatility."""
    return correlation.correlation_matrix(with_volatility(read_bars(spark, data_dir)))


def redundant_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol's redundant (highly correlated) price columns."""
    return correlation.redundant_features(read_bars(spark, data_dir))


def price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace prices that are highly correlated with the close by their difference from it."""
    return correlation.price_differences(read_bars(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the next close and with the change in close."""
    return correlation.feature_label_correlation(
        usable_features(read_bars(spark, data_dir))
    )


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by daily return correlation."""
    return peers.peer_correlation(read_bars(spark, data_dir))
