"""Test indicators and the feature table against hand-computed values and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pytest import approx

from candlemill.operators import indicators
from candlemill.operators.smoothing import ExponentialAverage, ema, smooth
from candlemill.schemas import FEATURES
from candlemill.series import Series
from tests.support import (
    assert_same_rows,
    bar_rows,
    make_bars_df,
    column,
    day,
    random_walk,
)

RAMP = [100 + i for i in range(60)]


def make_series_df(spark, closes, volumes=None):
    return make_bars_df(spark, bar_rows("AAA", closes, volumes))


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("date", ignore_index=True)


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, np.array(expected, float), rtol=1e-9, atol=1e-6)


def test_indicators_match_hand_computed_values(spark):
    bars_df = make_series_df(spark, [10, 13, 8, 16, 18, 14])
    pdf = to_sorted_pandas(indicators.with_returns(indicators.with_features(bars_df)))
    assert_close(pdf.variation_pct, [None, 0.3, -0.384615, 1, 0.125, -0.222222])
    assert_close(
        pdf.log_ret, [None, 0.262364, -0.485508, 0.693147, 0.117783, -0.251314]
    )
    assert_close(pdf.sma_5, [None, None, None, None, 13, 13.8])
    assert_close(pdf.ema_5, [10, 11, 10, 12, 14, 14])
    assert_close(pdf.rsi, [None, 100, 35.779817, 69.514238, 73.291491, 57.852587])


def test_first_feature_row_for_linearly_increasing_prices(spark):
    pdf = to_sorted_pandas(indicators.feature_table(make_series_df(spark, RAMP)))
    assert list(pdf.columns) == ["symbol", "date", *FEATURES]
    assert (len(pdf), pdf.date[0]) == (31, day("2024-02-09"))
    averages = [127, 122, 114.5, 127.000016, 122.145657, 116.596143]
    expected = [129, 0.0078125, *averages, 100, 1290, 0.0078125, 0.084034, 4, 2]
    assert_close(pdf.loc[0, list(FEATURES)].astype(float), expected)


def test_null_close_decays_ema_weight_and_is_forward_filled_only_for_percent_changes(
    spark,
):
    bars_df = make_series_df(spark, [None, 10, None, 16])
    pdf = to_sorted_pandas(
        indicators.with_percent_changes(indicators.with_indicators(bars_df))
    )
    assert_close(pdf.ema_5, [None, 10, 10, 12.571429])
    assert_close(pdf.variation_pct, [None, None, 0, 0.6])
    assert pdf.delta.isna().all()
    assert list(pdf.gain) == list(pdf.loss) == [0, 0, 0, 0]


def test_percent_change_from_zero_is_infinite_and_kept_in_feature_table(spark):
    changes_df = indicators.with_percent_changes(
        make_series_df(spark, [1] * 6, [100, 0, 0, 50, 0, -5])
    )
    assert column(changes_df, "vol_variation_pct") == [
        None,
        -1,
        None,
        math.inf,
        -1,
        -math.inf,
    ]

    zero_volume_df = make_series_df(
        spark, RAMP, [0 if i == 40 else 1000 + i for i in range(60)]
    )
    assert indicators.feature_table(zero_volume_df).count() == 31
    assert indicators.usable_features(zero_volume_df).count() == 29


def test_feature_table_excludes_constant_and_short_series(spark):
    closes = {
        "flat": [7] * 40,
        "falling": RAMP[:19:-1],
        "29": RAMP[:29],
        "30": RAMP[:30],
    }
    bars_df = make_bars_df(
        spark, [row for symbol in closes for row in bar_rows(symbol, closes[symbol])]
    )
    summary_df = (
        indicators.feature_table(bars_df)
        .groupBy("symbol")
        .agg(F.count("*"), F.max("rsi"))
    )
    assert set(map(tuple, summary_df.collect())) == {
        ("falling", 11, 0.0),
        ("30", 1, 100.0),
    }


def test_rsi_is_stable_over_years_of_constant_prices(spark):
    rsi = column(
        indicators.with_rsi(make_series_df(spark, [10, 13] + [8] * 7000)), "rsi"
    )
    assert rsi[2:] == approx([35.779817] * 7000)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    runs=st.lists(
        st.tuples(st.integers(0, 1500), st.integers(1, 700)), min_size=2, max_size=5
    ),
    spans=st.sets(st.sampled_from([2, 5, 30, 200]), min_size=2, max_size=2),
)
def test_ema_matches_pandas_across_null_gaps_and_blocks(spark, runs, spans):
    closes = [
        close for gap, count in runs for close in [None] * gap + random_walk(count, gap)
    ]
    averages = {f"ema_{span}": ema("close", span) for span in spans}
    pdf = to_sorted_pandas(smooth(make_series_df(spark, closes), averages))
    for span in spans:
        expected = pd.Series(closes, dtype=float).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(pdf[f"ema_{span}"], expected, rtol=1e-12)


def test_sma_matches_pandas_for_custom_spans(spark):
    closes = [
        None if i % 90 == 50 else close for i, close in enumerate(random_walk(300, 1))
    ]
    spans = (1, 5, 7, 50)
    pdf = to_sorted_pandas(
        indicators.with_moving_averages(make_series_df(spark, closes), spans=spans)
    )
    for span in spans:
        expected = pd.Series(closes, dtype=float).rolling(span).mean()
        np.testing.assert_allclose(pdf[f"sma_{span}"], expected, rtol=1e-12)


def test_features_are_independent_of_future_bars_other_series_and_row_order(spark):
    rows = bar_rows("AAA", random_walk(1300, 2))
    expected_df = indicators.feature_table(make_bars_df(spark, rows[:1100]))
    mixed_df = make_bars_df(
        spark, rows[::-1] + bar_rows("aaa", random_walk(500, 3))
    ).repartition(7)
    in_range = (col("symbol") == "AAA") & (col("date") <= rows[1099][1])
    assert_same_rows(
        indicators.feature_table(mixed_df).where(in_range), expected_df, tolerance=0
    )


def test_snapshots_of_same_symbol_are_separate_series(spark):
    df = make_series_df(spark, RAMP)
    snapshots_df = df.withColumn("run", lit(1)).union(
        df.limit(35).withColumn("run", lit(2))
    )
    features_df = indicators.feature_table(snapshots_df, Series(("symbol", "run")))
    assert dict(features_df.groupBy("run").count().collect()) == {1: 31, 2: 6}


@pytest.mark.parametrize("alpha", [0, 1, -0.1])
def test_exponential_average_rejects_invalid_alpha(alpha):
    with pytest.raises(ValueError, match="alpha"):
        ExponentialAverage("close", alpha)
