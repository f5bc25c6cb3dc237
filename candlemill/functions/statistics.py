"""Aggregate expressions and derived statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    covar_pop,
    exp,
    floor,
    get,
    isnan,
    least,
    percentile,
    signum,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Distance from the quartiles to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5
# The relative rank error of the quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_500


def quartiles(value: Column | str) -> Column:
    """Aggregate to an array of the exact first and third quartiles, using linear interpolation."""
    return percentile(value, [0.25, 0.75])


def sorted_quantile(sorted_values: Column, quantile: float) -> Column:
    """Compute the exact quantile of a sorted, non-empty array using linear interpolation."""
    rank = (size(sorted_values) - 1) * quantile
    lower, upper = (get(sorted_values, fn(rank).cast("int")) for fn in (floor, ceil))
    return lower + (rank % 1) * (upper - lower)


def fence_columns(
    quartile_pair: Column, multiplier: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Return the quartiles, interquartile range and outlier fences, keyed by column name."""
    q1, q3 = quartile_pair[0], quartile_pair[1]
    iqr = q3 - q1
    return {
        "q1": q1,
        "q3": q3,
        "iqr": iqr,
        "lower_fence": q1 - multiplier * iqr,
        "upper_fence": q3 + multiplier * iqr,
    }


def outlier_side(column: str) -> Column:
    """Return 'low' or 'high' for a value strictly outside its row's fences, otherwise null."""
    value = col(column)
    return when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )


def value_range(value: Column | str) -> Column:
    """Compute max minus min per group. Unlike variance, this is 0 only for constant values."""
    return F.max(value) - F.min(value)


def pearson(x: Column, y: Column, min_range: float = 0.0) -> Column:
    """Compute the Pearson correlation per group. `x` and `y` must be null on the same rows.

    Return null if either column is constant or its range is below `min_range`. Spark's built-in
    `corr` raises on a constant column.
    """
    least_range = least(value_range(x), value_range(y))
    corr = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    clamped_corr = when(F.abs(corr) > 1, signum(corr)).otherwise(corr)
    return when(
        (least_range > 0) & (least_range >= min_range) & ~isnan(corr), clamped_corr
    )


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Evaluate the normal probability density function at `x`."""
    z = (x - mean) / stddev
    return exp(-0.5 * z * z) / (stddev * math.sqrt(math.tau))


def root_mean_square(values: Column) -> Column:
    """Compute the root mean square per group, or null if the group has no non-null values."""
    return sqrt(avg(values * values))
