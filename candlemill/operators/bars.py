"""Aggregate trades into OHLCV bars and resample daily bars to longer periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from candlemill.functions.numbers import is_finite
from candlemill.functions.windows import percent_change
from candlemill.operators.ordering import get_latest_records
from candlemill.partitioning import repartition_by_key, estimate_task_count
from candlemill.schemas import BIGINT, OHLCV, PRICES, TIMESTAMP, schema_of
from candlemill.series import DAILY, TRADES, Series

TRADE_COLUMNS = ("trade_id", "symbol", "traded_at", "price", "quantity")
TRADE_ORDER = schema_of(traded_at=TIMESTAMP, trade_id=BIGINT)
# Sort keys of a bar's opening and closing trades, which a late-arriving trade may still replace.
BAR_ENDS = schema_of(first_trade=TRADE_ORDER, last_trade=TRADE_ORDER)
PERIODS = ("week", "month")


def valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a finite, positive price and a positive quantity. Does not deduplicate."""
    is_valid = (col("price") > 0) & is_finite("price") & (col("quantity") > 0)
    return trades.filter(is_valid).select(*TRADE_COLUMNS)


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate valid trades. Each task holds a roughly constant number of distinct trades."""
    valid_df = valid_trades(trades)
    return (
        repartition_by_key(valid_df, "trade_id")
        if estimate_task_count(valid_df)
        else valid_df
    ).distinct()


def daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate valid trades into one bar per symbol and day."""
    return combine_bars(trades_to_bars(deduplicate_trades(trades)), "date").drop(
        *BAR_ENDS.names
    )


def interval_bars(trades: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Aggregate valid trades into one bar per symbol and `bar_start`, aligned to `interval`."""
    period = window("traded_at", interval).alias("bar_start")
    bars = combine_bars(trades_to_bars(deduplicate_trades(trades)), period).drop(
        *BAR_ENDS.names
    )
    return bars.withColumn("bar_start", col("bar_start.start"))


def trading_day() -> Column:
    """Return the trade's `date`, derived from `traded_at`."""
    return col("traded_at").cast("date").alias("date")


def trades_to_bars(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade bar for `combine_bars`."""
    return trades.select(
        "symbol",
        "traded_at",
        trading_day(),
        *(col("price").alias(name) for name in PRICES),
        col("quantity").alias("volume"),
        lit(1).cast("bigint").alias("n_trades"),
        *(struct(*TRADES.order).alias(name) for name in BAR_ENDS.names),
    )


def combine_bars(partial_bars: DataFrame, period: Column | str) -> DataFrame:
    """Merge bars built from disjoint trades into one per symbol and `period`, in any order.

    Every aggregate combines map-side before the shuffle, so a high-volume symbol causes no skew.
    """
    return partial_bars.groupBy("symbol", period).agg(
        min_by("open", "first_trade").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "last_trade").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    )


def extend_with_trades(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Fill days missing from the vendor's bars using trades. `source` records each bar's origin."""
    columns = (*DAILY.columns, *OHLCV)
    vendor_bars = bars.select(*columns, lit(True).alias("from_vendor"))
    trade_bars = daily_bars(trades).select(*columns, lit(False).alias("from_vendor"))
    # Each day has at most two candidates, so the shuffle by symbol for windows can be done first.
    candidates = repartition_by_key(vendor_bars.unionByName(trade_bars), "symbol")
    source = when(col("from_vendor"), "vendor").otherwise("trades")
    deduplicated_df = get_latest_records(candidates, DAILY.columns, ["from_vendor"])
    return deduplicated_df.select(*columns, source.alias("source"))


def resample_bars(bars: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Resample bars by week, month, quarter or year, adding the period-over-period close change.

    Null daily values are ignored: the open is the first non-null value and the close is the last.
    """
    period = explode(array(*map(lit, periods)))
    resampled_df = (
        bars.withColumn("period", period)
        .groupBy("symbol", "period", expr("trunc(date, period)").alias("period_start"))
        .agg(
            min_by("open", when(isnotnull("open"), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", when(isnotnull("close"), col("date"))).alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_bars"),
        )
    )
    period_series = Series(("symbol", "period"), ("period_start",))
    return resampled_df.withColumn(
        "variation_pct", percent_change("close", 1, period_series)
    )
