"""Window expressions over a time series. Frames are measured in rows, not calendar days.

All expressions over the same series in a query share a single shuffle and sort.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    last,
    lead,
    log,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from candlemill.functions.numbers import relative_change
from candlemill.series import DAILY, Series

SMA_CHUNK_ROWS = 5


def row_position(series: Series = DAILY) -> Column:
    """Return the zero-based index of the row within its series."""
    return row_number().over(series.ordered).cast("bigint") - 1


def series_length(series: Series = DAILY) -> Column:
    """Return the total number of rows in the current row's series."""
    return count("*").over(series.start_to_end)


def lag_value(value: Column | str, offset: int = 1, series: Series = DAILY) -> Column:
    """Return the value `offset` rows before the current row."""
    return lag(value, offset).over(series.ordered)


def lead_value(value: Column | str, series: Series = DAILY) -> Column:
    """Return the value from the next row."""
    return lead(value).over(series.ordered)


def last_non_null(
    value: Column | str, offset: int = 0, series: Series = DAILY
) -> Column:
    """Return the latest non-null value as of `offset` rows before the current row."""
    return last(value, ignorenulls=True).over(series.so_far(offset))


def price_delta(column: str, series: Series = DAILY) -> Column:
    """Compute the difference from the previous row, or null if either value is null."""
    return col(column) - lag_value(column, 1, series)


def percent_change(column: str, periods: int = 1, series: Series = DAILY) -> Column:
    """Compute the fractional change over `periods` rows after forward-filling nulls."""
    filled = last_non_null(column, 0, series)
    window = series.ordered
    return relative_change(
        lag(filled, 0).over(window), lag(filled, periods).over(window)
    )


def log_return(column: str, series: Series = DAILY) -> Column:
    """Compute the log return. Null unless the ratio to the previous row is positive."""
    return log(try_divide(column, lag_value(column, 1, series)))


def sma(column: str, periods: int, series: Series = DAILY) -> Column:
    """Compute the simple moving average over `periods` rows. Null if any value is missing."""
    # Spark recomputes a sliding frame for every row, so build long frames from short partial sums.
    chunk_rows = periods if periods % SMA_CHUNK_ROWS else SMA_CHUNK_ROWS
    chunk_sum = _over_full_frame(F.sum(column), column, chunk_rows, series)
    window = series.ordered
    chunk_sums = (
        lag(chunk_sum, offset).over(window) for offset in range(0, periods, chunk_rows)
    )
    return reduce(add, chunk_sums) / periods


def rolling_volatility(column: str, periods: int, series: Series = DAILY) -> Column:
    """Compute the sample standard deviation over `periods` rows. Null if any value is missing."""
    return _over_full_frame(stddev_samp(column), column, periods, series)


def _over_full_frame(
    aggregate: Column, column: str, periods: int, series: Series
) -> Column:
    frame = series.trailing(periods)
    return when(count(column).over(frame) == periods, aggregate.over(frame))
