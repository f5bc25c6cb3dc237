"""Per-symbol ridge regression models that predict the next close from one row's features."""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    pandas_udf,
)

from candlemill.functions.statistics import root_mean_square
from candlemill.functions.windows import lead_value
from candlemill.models.least_squares import DEFAULT_PENALTY, Moments
from candlemill.operators.ordering import series_tail
from candlemill.operators.scaling import scale_with_bounds, to_price
from candlemill.operators.sequences import (
    DEFAULT_SAMPLING,
    TEST,
    TRAIN,
    Sampling,
    feature_vector,
    next_step_label,
)
from candlemill.schemas import BIGINT, DOUBLES, FEATURES, STRING, schema_of
from candlemill.series import DAILY

MIN_TRAIN_SAMPLES = 30
COEFFICIENTS = schema_of(symbol=STRING, n_train=BIGINT, coefficients=DOUBLES)


def fit_symbol_models(
    scaled_df: DataFrame,
    sampling: Sampling = DEFAULT_SAMPLING,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit an intercept and 14 weights for each symbol that has enough training samples.

    Each symbol is fitted in a single task. It has at most one sample per day, or 240 KB for ten
    years.
    """

    @pandas_udf(DOUBLES)
    def fit_ridge(samples: pd.Series) -> pd.Series:
        matrices = (flat.reshape(-1, len(FEATURES) + 1) for flat in samples)
        return pd.Series(
            [Moments.of(rows[:, :-1], rows[:, -1]).ridge(penalty) for rows in matrices]
        )

    sample = array_append(feature_vector(), col("next_close"))
    return (
        next_step_label(scaled_df, sampling=sampling)
        .where(col("split") == TRAIN)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_train"), flatten(collect_list(sample)).alias("samples")
        )
        .where(col("n_train") >= MIN_TRAIN_SAMPLES)
        .select("symbol", "n_train", fit_ridge("samples").alias("coefficients"))
    )


@dataclass(frozen=True)
class SymbolModels:
    """Fitted per-symbol coefficients and their scaling bounds, applied by joining on `symbol`."""

    coefficients: DataFrame
    bounds: DataFrame

    def forecast(self, features: DataFrame) -> DataFrame:
        """Add the one-step-ahead `predicted_close` and drop all feature columns except `close`."""
        terms = (
            f"coefficients[{i}] * {name}" for i, name in enumerate(("1", *FEATURES))
        )
        passthrough_cols = [name for name in features.columns if name not in FEATURES]
        return (
            scale_with_bounds(features, self.bounds)
            .join(self.coefficients, "symbol")
            .select(
                *passthrough_cols,
                col("target").alias("close"),
                to_price(expr(" + ".join(terms))).alias("predicted_close"),
            )
        )

    def forecast_latest(self, features: DataFrame) -> DataFrame:
        """Forecast the next close from each symbol's latest row, even if that row is stale."""
        return self.forecast(series_tail(features, 1))

    def forecast_test_samples(
        self, features: DataFrame, sampling: Sampling = DEFAULT_SAMPLING
    ) -> DataFrame:
        """Return the actual and predicted close for each test sample."""
        samples = next_step_label(features, ("date", "close"), sampling)
        return self.forecast(samples.where(col("split") == TEST)).select(
            "symbol",
            col("next_date").alias("label_date"),
            col("next_close").alias("actual_close"),
            "predicted_close",
        )

    def live_errors(self, features: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Compute errors, in price units, on rows after each symbol's `trained_until` in `cutoffs`.

        Each row is forecast from the previous one, regardless of the gap between them. The baseline
        predicts the previous close, and `n_outside` counts closes outside the scaling bounds.
        """
        lead_columns = {
            f"next_{name}": lead_value(name, DAILY) for name in ("date", "close")
        }
        samples = features.withColumns(lead_columns).join(cutoffs, "symbol")
        forecasts = self.forecast(
            samples.where(col("next_date") > col("trained_until"))
        )
        actual = col("next_close")
        error = col("predicted_close") - actual
        is_out_of_bounds = ~actual.between(col("data_min"), col("data_max"))
        return (
            forecasts.join(self.bounds.where(col("feature") == "close"), "symbol")
            .groupBy("symbol")
            .agg(
                count("*").alias("n_live"),
                count_if(is_out_of_bounds).alias("n_outside"),
                avg(error).alias("bias"),
                root_mean_square(error).alias("live_rmse"),
                root_mean_square(col("close") - actual).alias("baseline_rmse"),
            )
        )
