"""Row numbering and top-N selection within a series or group.

Head and tail operations filter on a row number, a limit that Spark applies both before and after
the shuffle. Each task therefore shuffles only a few rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, row_number

from candlemill.functions.dates import calendar_fields
from candlemill.functions.windows import row_position, series_length
from candlemill.series import DAILY, Series


def with_row_position(df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add each row's zero-based `position` and the length of its series, `n_rows`."""
    return df.withColumns(
        {"position": row_position(series), "n_rows": series_length(series)}
    )


def series_head(df: DataFrame, count: int, series: Series = DAILY) -> DataFrame:
    """Return the earliest `count` rows of each series, with their zero-based `position`."""
    ranked = df.withColumn("position", row_number().over(series.ordered))
    rank = col("position")
    return ranked.filter(rank <= count).withColumn("position", rank.cast("bigint") - 1)


def series_tail(df: DataFrame, count: int, series: Series = DAILY) -> DataFrame:
    """Return the latest `count` rows of each series."""
    descending_window = series.whole.orderBy(*(desc(name) for name in series.order))
    ranked = df.withColumn("_rank", row_number().over(descending_window))
    return ranked.filter(col("_rank") <= count).drop("_rank")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row as ordered by `version_columns`."""
    return series_tail(df, 1, Series(tuple(keys), tuple(version_columns)))


def price_volume_series(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return price and volume chart data with row positions, sorted by series and time."""
    # Range partitioning by series key lets the row numbering and global sort share one shuffle.
    return (
        bars.repartitionByRange(*series.keys)
        .select(
            *series.columns, row_position(series).alias("position"), "close", "volume"
        )
        .withColumns(calendar_fields(series.order[0]))
        .sortWithinPartitions(*series.columns)
    )
