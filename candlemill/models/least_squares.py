"""Ridge regression from Gram matrices, which are additive across tasks, years and splits."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from candlemill.models.totals import Batches, sum_over_tasks

DEFAULT_PENALTY = 0.01


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of (1, inputs, label) over a set of samples.

    These are sufficient statistics for fitting and evaluating a linear model. A model is
    represented by its coefficient vector: the intercept, then one weight per input.
    """

    products: np.ndarray

    @classmethod
    def of(
        cls, inputs: np.ndarray, labels: np.ndarray, weights: ArrayLike = 1
    ) -> "Moments":
        """Compute weighted moments from one row of `inputs` and one sample weight per label."""
        matrix = np.column_stack([np.ones(len(labels)), inputs, labels])
        matrix *= np.sqrt(weights).reshape(-1, 1)
        return cls(matrix.T @ matrix)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    @property
    def count(self) -> int:
        """The number of samples."""
        return round(self.products[0, 0])

    def ridge(self, penalty: float) -> np.ndarray:
        """Solve for the ridge coefficients with L2 `penalty`. The intercept is not penalized."""
        penalties = np.full(len(self.products) - 1, float(penalty))
        penalties[0] = 0
        return np.linalg.solve(
            self.products[:-1, :-1] + np.diag(penalties), self.products[:-1, -1]
        )

    def rmse(self, coefficients: np.ndarray) -> float:
        """Return the root mean squared error of the given coefficients on these samples."""
        residual_weights = np.append(coefficients, -1.0)
        return math.sqrt(
            max(residual_weights @ self.products @ residual_weights, 0.0) / self.count
        )


def aggregate_moments(
    df: DataFrame,
    compute_moments: Callable[[pa.RecordBatch], Iterable[tuple[str, Moments]]],
) -> dict[str, Moments]:
    """Aggregate moments for a small number of named groups in one pass, without shuffling rows."""

    def aggregate_partition(batches: Batches) -> dict[str, np.ndarray]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, moments in compute_moments(batch):
                totals[name] = totals.get(name, 0) + moments.products.ravel()
        return totals

    totals = sum_over_tasks(df, aggregate_partition)
    return {
        name: Moments(flat.reshape(math.isqrt(len(flat)), -1))
        for name, flat in totals.items()
    }
