"""Market-wide linear models: a forecaster, a window length search and a walk-forward backtest.

Each task reduces its samples to Gram matrices, and only those are combined across tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.windows import lag_value
from candlemill.models.least_squares import DEFAULT_PENALTY, Moments, aggregate_moments
from candlemill.models.strips import CLOSE, Samples, portions, sample_strips
from candlemill.operators.indicators import with_returns
from candlemill.operators.sequences import DEFAULT_SAMPLING, TEST, TRAIN, Sampling
from candlemill.schemas import BIGINT, DOUBLE, FEATURES, INT, schema_of
from candlemill.sources.tables import create_small_df

WINDOW_LENGTHS = (5, 15, 30)
SAMPLE_COUNTS = schema_of(n_train=BIGINT, n_test=BIGINT)
WINDOW_SCORES = schema_of(
    schema_of(window_length=INT),
    SAMPLE_COUNTS,
    train_rmse=DOUBLE,
    test_rmse=DOUBLE,
    baseline_rmse=DOUBLE,
)
YEAR_SCORES = schema_of(
    schema_of(test_year=INT),
    SAMPLE_COUNTS,
    weight_lag_1=DOUBLE,
    rmse=DOUBLE,
    baseline_rmse=DOUBLE,
)


@dataclass(frozen=True)
class StepRegression:
    """A linear model of the next change in scaled close, using the full input window.

    It minimizes the Huber loss: quadratic for errors up to `robust_from`, and linear beyond. With
    squared loss, a few bad ticks and unadjusted stock splits would dominate the fit and bias the
    model toward mean reversion. Fitting runs `passes` rounds of iteratively reweighted least
    squares.
    """

    penalty: float = 1.0
    robust_from: float = 0.05
    passes: int = 3

    def fit(self, strips: DataFrame, sampling: Sampling) -> np.ndarray | None:
        """Fit and return the coefficients, or None if there are no training samples."""
        coefficients = np.zeros(1 + sampling.window * len(FEATURES))

        def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[str, Moments]]:
            samples = Samples(batch, sampling.window)
            for indices in portions(samples.between(0, sampling.train_share)):
                inputs = samples.inputs(indices)
                labels = samples.y[indices]
                errors = np.abs(self.predict(coefficients, inputs) - labels)
                weights = self.robust_from / np.maximum(errors, self.robust_from)
                yield TRAIN, Moments.of(
                    _flatten(inputs), labels - samples.y_last[indices], weights
                )

        for _ in range(self.passes):
            if not (moments := aggregate_moments(strips, compute_moments)):
                return None
            coefficients = moments[TRAIN].ridge(self.penalty)
        return coefficients

    @staticmethod
    def predict(coefficients: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Predict the next scaled close for each sample."""
        return (
            inputs[:, -1, CLOSE] + coefficients[0] + _flatten(inputs) @ coefficients[1:]
        )


def window_length_search(
    scaled_df: DataFrame,
    lengths: Iterable[int] = WINDOW_LENGTHS,
    train_fraction: float = DEFAULT_SAMPLING.train_share,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a ridge model for each window length and evaluate it against the last-close baseline."""
    lengths = sorted(set(lengths))
    splits = {TRAIN: (0, train_fraction), TEST: (train_fraction, 1)}

    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[str, Moments]]:
        for length in lengths:
            samples = Samples(batch, length)
            for split, split_range in splits.items():
                for indices in portions(samples.between(*split_range)):
                    inputs = _flatten(samples.inputs(indices))
                    yield f"{split} {length}", Moments.of(inputs, samples.y[indices])

    moments = aggregate_moments(sample_strips(scaled_df, max(lengths)), compute_moments)
    scores = []
    for length in lengths:
        train, test = (moments.get(f"{split} {length}") for split in splits)
        if train and test:
            model = train.ridge(penalty)
            baseline_model = np.zeros_like(model)
            baseline_model[CLOSE - len(FEATURES)] = 1
            errors = train.rmse(model), test.rmse(model), test.rmse(baseline_model)
            scores.append((length, train.count, test.count, *errors))
    return create_small_df(scaled_df.sparkSession, scores, WINDOW_SCORES)


def walk_forward_backtest(
    bars: DataFrame,
    n_lags: int = 15,
    min_train_samples: int = 100,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Backtest an autoregressive model of log returns with a yearly expanding window.

    Each year's returns are predicted from the previous `n_lags` returns by a model trained on all
    earlier years. The baseline always predicts a return of 0.
    """
    lag_columns = {
        f"lag_{lag}": lag_value("log_ret", lag) for lag in range(1, n_lags + 1)
    }
    samples = (
        with_returns(bars)
        .withColumns(lag_columns)
        .select(F.year("date").alias("year"), *lag_columns, "log_ret")
        .dropna()
    )

    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[str, Moments]]:
        years, *columns = (column.to_numpy() for column in batch.columns)
        values = np.column_stack(columns)
        for year in np.unique(years):
            year_values = values[years == year]
            yield str(year), Moments.of(year_values[:, :-1], year_values[:, -1])

    moments = aggregate_moments(samples, compute_moments)
    years = sorted(moments, key=int)
    scores = []
    for year, train in zip(
        years[1:], accumulate(moments[year] for year in years), strict=False
    ):
        if train.count >= min_train_samples:
            model, test = train.ridge(penalty), moments[year]
            errors = test.rmse(model), test.rmse(np.zeros_like(model))
            scores.append((int(year), train.count, test.count, model[1], *errors))
    return create_small_df(bars.sparkSession, scores, YEAR_SCORES)


def _flatten(inputs: np.ndarray) -> np.ndarray:
    return inputs.reshape(len(inputs), -1)
