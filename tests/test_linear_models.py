"""Test linear models against brute-force results and the forecaster on held-out samples."""

import subprocess
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pytest import approx

from candlemill.models.market import StepRegression
from candlemill.operators.indicators import usable_features
from candlemill.plans.history import open_history
from candlemill.plans.market_forecast import (
    forecast_with_market_model,
    train_market_forecaster,
)
from candlemill.plans.symbol_forecasts import (
    forecast_table,
    predict_next_close,
    train_symbol_models,
)
from candlemill.workspace import materialize
from tests.brute_force import ridge, rmse
from tests.support import (
    bar_rows,
    make_bars_df,
    day,
    random_walk,
    periodic_closes,
)


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['candlemill'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(StepRegression.predict)
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )


def test_scoring_keeps_one_forecast_per_symbol_and_date(spark, tmp_path):
    features_df = materialize(
        usable_features(make_bars_df(spark, bar_rows("AAA", random_walk(120, 1))))
    )
    train_df = features_df.where("date < '2024-06-10'")
    model_path = f"{tmp_path}/m"
    forecast_path = f"{tmp_path}/f"
    train_symbol_models(train_df, model_path)
    for df in (train_df, features_df, features_df):
        predict_next_close(df, model_path, forecast_path)
    assert forecast_table(spark, forecast_path).read().count() == 2


def test_forecaster_learns_periodic_pattern_and_writes_error_metrics(spark, tmp_path):
    features_df = materialize(
        usable_features(
            make_bars_df(spark, bar_rows("WAVE", periodic_closes(901)[:-1]))
        )
    )
    train_market_forecaster(features_df, str(tmp_path))

    metrics = spark.read.parquet(f"{tmp_path}/errors").collect()
    assert sorted(row.split for row in metrics) == ["test", "train"]
    assert all(row.rmse < 0.3 * row.baseline_rmse for row in metrics)
    (forecast,) = forecast_with_market_model(features_df, str(tmp_path)).collect()
    assert forecast.predicted_close == approx(periodic_closes(901)[-1], abs=0.3)
