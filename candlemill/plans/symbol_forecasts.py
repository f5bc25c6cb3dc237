"""Train, persist and apply one linear model per symbol.

A model folder contains the `coefficients`, the scaling `bounds` and the `test_forecasts`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from candlemill.functions.statistics import root_mean_square
from candlemill.models.least_squares import DEFAULT_PENALTY
from candlemill.models.symbol_ridge import COEFFICIENTS, SymbolModels, fit_symbol_models
from candlemill.operators.indicators import usable_features
from candlemill.operators.scaling import scale_with_bounds
from candlemill.operators.sequences import DEFAULT_SAMPLING, Sampling
from candlemill.plans.training_set import load_bounds, store_bounds
from candlemill.schemas import BIGINT, DOUBLE, FORECAST_SCHEMA, STRING, schema_of
from candlemill.series import DAILY
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.tables import write_table
from candlemill.workspace import cached

TEST_FORECASTS_SCHEMA = schema_of(
    symbol=STRING, actual_close=DOUBLE, predicted_close=DOUBLE
)
FORECASTS_WITH_METRICS_SCHEMA = schema_of(
    FORECAST_SCHEMA, n_test=BIGINT, test_rmse=DOUBLE
)


def train_symbol_models(
    features: DataFrame,
    model_folder: str,
    sampling: Sampling = DEFAULT_SAMPLING,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save the per-symbol models, then return their test set forecasts."""
    with cached(features):
        bounds = store_bounds(features, model_folder)
        coefficients = fit_symbol_models(
            scale_with_bounds(features, bounds), sampling, penalty
        )
        models = SymbolModels(
            write_table(coefficients, f"{model_folder}/coefficients"), bounds
        )
        test_forecasts = models.forecast_test_samples(features, sampling)
        return write_table(test_forecasts, f"{model_folder}/test_forecasts")


def load_symbol_models(spark: SparkSession, model_folder: str) -> SymbolModels:
    """Load the models that `train_symbol_models` saved in `model_folder`."""
    coefficients = spark.read.schema(COEFFICIENTS).parquet(
        f"{model_folder}/coefficients"
    )
    return SymbolModels(coefficients, load_bounds(spark, model_folder))


def forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the forecast history table, keyed by symbol and the date of the last input bar."""
    return KeyedTable(spark, path, FORECASTS_WITH_METRICS_SCHEMA, DAILY.columns)


def predict_next_close(
    features: DataFrame, model_folder: str, output_path: str
) -> DataFrame:
    """Forecast each symbol's next close with its saved model and attach the model's test metrics.

    The forecasts are upserted into `forecast_table` by symbol and date, and returned.
    """
    spark = features.sparkSession
    forecasts = load_symbol_models(spark, model_folder).forecast_latest(features)
    with_metrics = forecasts.join(_compute_test_metrics(spark, model_folder), "symbol")
    return forecast_table(spark, output_path).upsert(with_metrics)


def monitor_forecasts(
    bars: DataFrame, training_bars: DataFrame, model_folder: str, output_path: str
) -> DataFrame:
    """Evaluate each saved model on the `bars` dated after its `training_bars`.

    A `live_rmse` well above `test_rmse` or `baseline_rmse` means the model needs retraining, and
    closes outside the saved scaling bounds mean the bounds need refitting. Symbols with no live
    rows get zero counts and null live errors. This function does not refit anything. It overwrites
    the report at `output_path` and returns it.
    """
    spark = bars.sparkSession
    models = load_symbol_models(spark, model_folder)
    cutoff_dates = training_bars.groupBy("symbol").agg(
        F.max("date").alias("trained_until")
    )
    live_metrics = models.live_errors(usable_features(bars), cutoff_dates)
    report = _compute_test_metrics(spark, model_folder).join(
        live_metrics, "symbol", "left"
    )
    filled_report = report.fillna(0, ["n_live", "n_outside"])
    return write_table(
        filled_report.select(*live_metrics.columns, "test_rmse"), output_path
    )


def _compute_test_metrics(spark: SparkSession, model_folder: str) -> DataFrame:
    error = col("predicted_close") - col("actual_close")
    return (
        spark.read.schema(TEST_FORECASTS_SCHEMA)
        .parquet(f"{model_folder}/test_forecasts")
        .groupBy("symbol")
        .agg(count("*").alias("n_test"), root_mean_square(error).alias("test_rmse"))
    )
