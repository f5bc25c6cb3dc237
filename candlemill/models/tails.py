"""Tail analysis: fit normal and Student's t distributions to the returns of each series."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    pandas_udf,
    sort_array,
    struct,
)

from candlemill.operators.distributions import non_null_returns
from candlemill.schemas import DOUBLE, schema_of
from candlemill.series import DAILY, Series

MIN_RETURNS = 100
DOF_RANGE = (2.0, 100.0)
TAIL_FIT = schema_of(
    normal_loglik=DOUBLE,
    t_loglik=DOUBLE,
    t_location=DOUBLE,
    t_scale=DOUBLE,
    t_dof=DOUBLE,
)


class StudentT(NamedTuple):
    """Parameters and mean log-likelihood of a fitted Student's t distribution."""

    loglik: float
    location: float
    scale: float
    dof: float


def fit_return_tails(
    bars: DataFrame, min_returns: int = MIN_RETURNS, series: Series = DAILY
) -> DataFrame:
    """Fit normal and t distributions to each series' returns and report mean log-likelihoods.

    Series in which one value accounts for at least half of the returns are excluded, because the
    t fit degenerates to that value. Each fit runs in one task, on at most one return per bar.
    """

    @pandas_udf(TAIL_FIT)
    def fit_distributions(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        samples = map(np.repeat, values, counts)
        fits = [(_normal_loglik(sample), *_fit_student_t(sample)) for sample in samples]
        return pd.DataFrame(fits, columns=TAIL_FIT.names)

    n_returns = col("n_returns")
    return (
        non_null_returns(bars, series)
        .groupBy(*series.keys, "log_ret")
        .count()
        .groupBy(*series.keys)
        .agg(
            F.sum("count").alias("n_returns"),
            sort_array(collect_list(struct("log_ret", "count"))).alias("tally"),
        )
        .where((n_returns >= min_returns) & (2 * array_max("tally.count") < n_returns))
        .withColumn("fit", fit_distributions("tally.log_ret", "tally.count"))
        .select(*series.keys, n_returns, "fit.*")
    )


def _normal_loglik(sample: np.ndarray) -> float:
    return -0.5 * (math.log(math.tau * sample.var()) + 1)


def _fit_student_t(
    sample: np.ndarray, grid_size: int = 5, n_refinements: int = 12
) -> StudentT:
    """Grid-search the degrees of freedom on a log scale, then refine by halving the step."""
    median = np.median(sample)
    initial_fit = StudentT(
        -math.inf, median, np.median(np.abs(sample - median)), DOF_RANGE[0]
    )
    dof_grid = np.geomspace(*DOF_RANGE, grid_size)
    best = max(_fit_with_dof(sample, dof, initial_fit) for dof in dof_grid)
    step = dof_grid[1] / dof_grid[0]
    for _ in range(n_refinements):
        step = math.sqrt(step)
        candidate_dofs = {*np.clip([best.dof / step, best.dof * step], *DOF_RANGE)} - {
            best.dof
        }
        best = max(best, *(_fit_with_dof(sample, dof, best) for dof in candidate_dofs))
    return best


def _fit_with_dof(
    sample: np.ndarray, dof: float, initial_fit: StudentT, tolerance: float = 1e-6
) -> StudentT:
    """Estimate location and scale by iterative reweighting (Kent, Tyler and Vardi, 1994)."""
    centred = sample - initial_fit.location
    shift = 0.0
    scale = initial_fit.scale
    change = math.inf
    while change > tolerance * scale:
        residuals = centred - shift
        squared_residuals = residuals * residuals
        weights = 1 / (dof * scale**2 + squared_residuals)
        total_weight = weights.sum()
        step = weights @ residuals / total_weight
        new_scale = math.sqrt(weights @ squared_residuals / total_weight - step**2)
        shift, scale, change = (
            shift + step,
            new_scale,
            abs(step) + abs(new_scale - scale),
        )
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(math.pi * dof) / 2
    )
    mean_log_term = np.log1p(((centred - shift) / scale) ** 2 / dof).mean()
    loglik = log_norm - math.log(scale) - (dof + 1) / 2 * mean_log_term
    return StudentT(loglik, initial_fit.location + shift, scale, dof)
