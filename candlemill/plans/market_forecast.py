"""Train, persist and evaluate a single linear forecasting model across all symbols.

The model folder contains the `model` and its parameters, the scaling `bounds`, the test set
`predictions` and the `errors` for the train and test splits.
"""

from dataclasses import astuple
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from candlemill.models.market import StepRegression
from candlemill.models.scoring import (
    PREDICTIONS,
    Predictor,
    forecast_latest,
    prediction_errors,
    score_samples,
)
from candlemill.models.strips import sample_strips
from candlemill.operators.scaling import scale_with_bounds
from candlemill.operators.sequences import DEFAULT_SAMPLING, TEST, TRAIN, Sampling
from candlemill.plans.training_set import load_bounds, store_bounds
from candlemill.schemas import DOUBLE, DOUBLES, FORECAST_SCHEMA, INT, schema_of
from candlemill.sources.tables import create_empty_df, create_small_df, write_table
from candlemill.workspace import cached, materialize

MODEL_SCHEMA = schema_of(
    window=INT,
    train_share=DOUBLE,
    penalty=DOUBLE,
    robust_from=DOUBLE,
    passes=INT,
    coefficients=DOUBLES,
)
DEFAULT_REGRESSION = StepRegression()


def train_market_forecaster(
    features: DataFrame,
    model_folder: str,
    sampling: Sampling = DEFAULT_SAMPLING,
    regression: StepRegression = DEFAULT_REGRESSION,
) -> DataFrame:
    """Fit and save the model, then return the saved model's test set predictions.

    If there are no training samples, no model is fitted and the result is empty.
    """
    spark = features.sparkSession
    with cached(features):
        scaled = scale_with_bounds(features, store_bounds(features, model_folder))
        sample_chunks = materialize(sample_strips(scaled, sampling.window))

    coefficients = regression.fit(sample_chunks, sampling)
    hyperparams = *astuple(sampling), *astuple(regression)
    model_rows = [] if coefficients is None else [(*hyperparams, coefficients)]
    write_table(
        create_small_df(spark, model_rows, MODEL_SCHEMA), f"{model_folder}/model"
    )
    return _evaluate_stored_model(sample_chunks, model_folder)


def forecast_with_market_model(features: DataFrame, model_folder: str) -> DataFrame:
    """Forecast each symbol's next close using the saved model and scaling bounds."""
    spark = features.sparkSession
    if (model := _load_model(spark, model_folder)) is None:
        return create_empty_df(spark, FORECAST_SCHEMA)
    return forecast_latest(
        features, load_bounds(spark, model_folder), _make_predictor(model), model.window
    )


def _evaluate_stored_model(sample_chunks: DataFrame, model_folder: str) -> DataFrame:
    if (model := _load_model(sample_chunks.sparkSession, model_folder)) is None:
        return create_empty_df(sample_chunks.sparkSession, PREDICTIONS)
    score = partial(score_samples, sample_chunks, _make_predictor(model), model.window)
    train_preds = score(0, model.train_share)
    test_preds = write_table(score(model.train_share, 1), f"{model_folder}/predictions")
    all_preds = train_preds.withColumn("split", lit(TRAIN)).union(
        test_preds.withColumn("split", lit(TEST))
    )
    write_table(prediction_errors(all_preds, "split"), f"{model_folder}/errors")
    return test_preds


def _load_model(spark: SparkSession, model_folder: str) -> Row | None:
    return spark.read.schema(MODEL_SCHEMA).parquet(f"{model_folder}/model").first()


def _make_predictor(model: Row) -> Predictor:
    return partial(StepRegression.predict, np.array(model.coefficients))
