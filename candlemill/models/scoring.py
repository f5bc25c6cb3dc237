"""Score samples and the latest input windows with a market-wide linear or recurrent model."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

from candlemill.models.strips import SYMBOL_COLUMNS, Samples, portions
from candlemill.models.totals import Batches
from candlemill.operators.scaling import to_price
from candlemill.operators.sequences import latest_input_windows
from candlemill.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEATURES,
    FLOAT,
    INT,
    STRING,
    schema_of,
)

# Maps an array of shape (samples, timesteps, features) to each sample's next scaled close.
Predictor = Callable[[np.ndarray], np.ndarray]

SCORED = schema_of(
    SYMBOL_COLUMNS,
    sample_idx=BIGINT,
    label_date=DATE,
    y=DOUBLE,
    y_last=DOUBLE,
    y_pred=DOUBLE,
)
PREDICTIONS = schema_of(
    symbol=STRING,
    sample_idx=INT,
    label_date=DATE,
    y=FLOAT,
    y_last=FLOAT,
    y_pred=DOUBLE,
    predicted_close=DOUBLE,
)


def score_samples(
    strips: DataFrame, predict: Predictor, window: int, start: float, stop: float
) -> DataFrame:
    """Score each symbol's samples from `start` up to `stop`, as fractions of its sample count."""

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            samples = Samples(batch, window)
            for indices in portions(samples.between(start, stop)):
                columns = [
                    *(
                        samples.of_symbol(name, indices)
                        for name in SYMBOL_COLUMNS.names
                    ),
                    samples.sample_idx[indices],
                    samples.label_dates(indices),
                    samples.y[indices],
                    samples.y_last[indices],
                    predict(samples.inputs(indices)).astype(float),
                ]
                yield pa.record_batch(columns, names=SCORED.names)

    scored_df = strips.mapInArrow(score_partition, SCORED)
    return scored_df.withColumn("predicted_close", to_price(col("y_pred"))).to(
        PREDICTIONS
    )


def prediction_errors(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the RMSE, in scaled units, of `score_samples` output and the last-close baseline."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        expr("sqrt(avg(pow(y_pred - y, 2)))").alias("rmse"),
        expr("sqrt(avg(pow(double(y_last) - y, 2)))").alias("baseline_rmse"),
    )


def forecast_latest(
    features: DataFrame, bounds: DataFrame, predict: Predictor, window: int
) -> DataFrame:
    """Return each symbol's latest `date` and `close` with the next step's `predicted_close`."""

    @arrow_udf(DOUBLE)
    def predict_scaled_close(x: pa.Array) -> pa.Array:
        inputs = x.flatten().flatten().to_numpy().reshape(len(x), -1, len(FEATURES))
        return pa.array(predict(inputs), pa.float64())

    return latest_input_windows(features, bounds, window).select(
        "symbol",
        col("last_date").alias("date"),
        "close",
        to_price(predict_scaled_close("x")).alias("predicted_close"),
    )
