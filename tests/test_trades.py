"""Tests for bars, row positions and indicators computed from individual trades."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import spark_partition_id

from candlemill.operators.bars import daily_bars, interval_bars
from candlemill.operators.long_series import (
    assign_overlapping_chunks,
    trade_indicators,
    with_positions,
)
from candlemill.series import TRADES
from candlemill.workspace import setting
from tests.support import column, day, parse_timestamp, random_walk, table, trade_row


def test_daily_bars_deduplicate_valid_trades_and_break_ties_by_id(spark):
    rows = [
        trade_row(5, "AAA", "2024-10-01T13:00", 11.0),
        trade_row(4, "AAA", "2024-10-01T13:00", 12.0),
        trade_row(4, "AAA", "2024-10-01T13:00", 12.0),
        trade_row(1, "AAA", "2024-10-01T19:00", 9.0),
        trade_row(7, "AAA", "2024-10-01T19:30", math.nan),
        trade_row(8, "AAA", "2024-10-02T13:00", 10.0, quantity=0),
    ]
    bars = daily_bars(table(spark, "trades", rows)).collect()
    assert bars == [("AAA", day("2024-10-01"), 12.0, 12.0, 9.0, 9.0, 300, 3)]


def test_intervals_are_end_exclusive_and_ignore_daylight_saving(spark):
    # In the session time zone, daylight saving time skips 02:00-03:00 on this date.
    times = ["2024-09-29T02:04:59.999999", "2024-09-29T02:05:00", "2024-09-29T02:09:00"]
    trades_df = table(
        spark, "trades", [trade_row(i, "AAA", ts, 1.0) for i, ts in enumerate(times)]
    )
    assert dict(interval_bars(trades_df).select("bar_start", "n_trades").collect()) == {
        parse_timestamp("2024-09-29T02:00"): 1,
        parse_timestamp("2024-09-29T02:05"): 2,
    }


def test_positions_are_consecutive_across_partitions_with_tied_timestamps(spark):
    rows = [
        trade_row(i, "HOT" if i % 3 else "COLD", "2024-10-01T13:00", 1.0)
        for i in range(3000)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = with_positions(table(spark, "trades", rows[::-1]), TRADES)
        hot_key_pdf = (
            numbered_df.withColumn("task", spark_partition_id())
            .where("symbol = 'HOT'")
            .toPandas()
        )
    assert list(hot_key_pdf.sort_values("trade_id").position) == list(range(2000))
    assert set(hot_key_pdf.series_rows) == {2000}
    assert hot_key_pdf.task.nunique() > 1


def test_overlap_can_span_multiple_chunks(spark):
    df = spark.range(10).withColumnRenamed("id", "position")
    third_chunk_df = assign_overlapping_chunks(df, chunk_rows=3, lead_in=4).where(
        "chunk = 2"
    )
    assert column(third_chunk_df, "position", order="position") == [2, 3, 4, 5, 6, 7, 8]
    assert (
        column(third_chunk_df, "is_lead_in", order="position")
        == [True] * 4 + [False] * 3
    )


def test_chunked_indicators_match_single_pass_results(spark):
    # The price is constant across the start of the third chunk, for more rows than any block holds.
    prices = random_walk(27_000, 1) + [40.0] * 5_000 + random_walk(8_000, 2)
    start = parse_timestamp("2024-10-01T13:00")
    rows = [
        trade_row(i, "HOT", start + dt.timedelta(seconds=i // 50), price)
        for i, price in enumerate(prices)
    ]
    result_df = trade_indicators(
        table(spark, "trades", rows + rows[:99]), chunk_rows=15_000
    )
    actual = result_df.toArrow().to_pandas().sort_values("trade_id", ignore_index=True)

    price = pd.Series(prices)
    delta = price.diff().fillna(0)
    avg_gain, avg_abs_delta = (
        x.ewm(alpha=1 / 14, adjust=False).mean() for x in (delta.clip(0), delta.abs())
    )
    assert list(actual.position) == list(range(len(prices)))
    np.testing.assert_allclose(actual.sma_30, price.rolling(30).mean(), rtol=1e-9)
    np.testing.assert_allclose(
        actual.ema_30, price.ewm(span=30, adjust=False).mean(), rtol=1e-12
    )
    np.testing.assert_allclose(actual.rsi, 100 * avg_gain / avg_abs_delta, rtol=1e-10)


def test_rsi_is_stable_over_long_runs_of_constant_prices(spark):
    prices = [10.0, 10.0, 13.0] + [8.0] * 40_000
    rows = [
        trade_row(i, "FLAT", "2024-10-01T13:00", price)
        for i, price in enumerate(prices)
    ]
    result_df = trade_indicators(table(spark, "trades", rows), chunk_rows=12_000)
    rsi = column(result_df, "rsi", order="position")
    assert rsi[:3] == [None, None, 100.0]
    np.testing.assert_allclose(rsi[3:], 100 * 39 / 109, rtol=1e-12)


def test_rsi_propagates_to_last_chunk_for_any_series_length(spark):
    rows = [
        trade_row(100 * length + i, f"S{length}", "2024-10-01T13:00", price)
        for length in (4, 5, 6, 10, 11)
        for i, price in enumerate([10.0, 10.0, 13.0] + [8.0] * (length - 3))
    ]
    result_df = trade_indicators(table(spark, "trades", rows), chunk_rows=5)
    rsi = column(result_df.where("position >= 3"), "rsi", order="trade_id")
    np.testing.assert_allclose(rsi, [100 * 39 / 109] * 21, rtol=1e-12)
