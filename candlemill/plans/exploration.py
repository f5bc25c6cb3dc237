"""Exploratory analysis of landed snapshots, producing chart tables and a summary row per snapshot."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from candlemill.operators.correlation import REDUNDANCY_THRESHOLD, correlation_matrix
from candlemill.operators.distributions import density, histogram, return_moments
from candlemill.operators.indicators import with_volatility
from candlemill.operators.outliers import iqr_outliers, count_outliers
from candlemill.plans.training_set import checked_snapshot
from candlemill.schemas import PRICES
from candlemill.sources.tables import write_table
from candlemill.sources.trusted import TrustedZone
from candlemill.workspace import cached, run_concurrently


def explore(
    uploads: DataFrame, folder: str, zone: TrustedZone | None = None
) -> DataFrame:
    """Profile each symbol's latest snapshot in `uploads` and return the summary.

    Writes `file_status`, `series`, `histogram`, `density`, `correlations`, `outliers` and
    `summary` under `folder`. They all share one shuffle of the bars. Outliers are reported but
    not removed. Files that already have a status in `zone` are not revalidated.
    """
    with cached(with_volatility(checked_snapshot(uploads, folder, zone))) as bars:
        chart_tables = {
            "series": bars.select(
                "symbol", "date", "close", "volume", "log_ret", "volatility"
            ),
            "histogram": histogram(bars),
            "density": density(bars),
            "correlations": correlation_matrix(bars),
            "outliers": iqr_outliers(bars),
        }
        writes = (
            partial(write_table, df, f"{folder}/{name}")
            for name, df in chart_tables.items()
        )
        stored = dict(
            zip(chart_tables, run_concurrently(bars.sparkSession, writes), strict=True)
        )
        return write_table(
            _build_summary(bars, stored["correlations"]), f"{folder}/summary"
        )


def _build_summary(bars: DataFrame, correlations: DataFrame) -> DataFrame:
    snapshot_stats = bars.groupBy("symbol", "snapshot_date").agg(
        count("*").alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        max_by("volatility", "date").alias("last_volatility"),
    )
    a, b = col("col_a"), col("col_b")
    is_price_pair = a.isin(*PRICES) & b.isin(*PRICES) & (a < b)
    is_redundant = is_price_pair & (col("corr") >= REDUNDANCY_THRESHOLD)
    redundant_pair_counts = correlations.groupBy("symbol").agg(
        count_if(is_redundant).cast("int").alias("n_redundant_pairs")
    )
    return (
        snapshot_stats.join(return_moments(bars), "symbol")
        .join(count_outliers(bars), "symbol")
        .join(redundant_pair_counts, "symbol")
        .select(
            *("symbol", "snapshot_date", "n_bars", "first_date", "last_date"),
            *("n_returns", "mean_return", "std_return", "skewness", "excess_kurtosis"),
            *("last_volatility", "n_redundant_pairs"),
            *("q1", "q3", "lower_fence", "upper_fence", "n_outliers"),
        )
    )
