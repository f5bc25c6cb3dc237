"""Naive and moving-average baseline forecasts for benchmarking models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide

from candlemill.functions.reshaping import stack_columns
from candlemill.operators.sequences import (
    DEFAULT_SAMPLING,
    TEST,
    Sampling,
    next_step_label,
)

METHODS = ("close", "sma_5", "sma_15", "sma_30", "ema_5", "ema_15", "ema_30")


def forecast_baselines(
    features: DataFrame, sampling: Sampling = DEFAULT_SAMPLING
) -> DataFrame:
    """Compute per-symbol test error metrics for each baseline forecast of the next close."""
    error = col("forecast") - col("next_close")
    return (
        next_step_label(features, sampling=sampling)
        .filter(col("split") == TEST)
        .select("symbol", "next_close", stack_columns(METHODS, "method", "forecast"))
        .groupBy("symbol", "method")
        .agg(
            count("*").alias("n"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(try_divide(error, "next_close"))).alias("mape"),
        )
    )
