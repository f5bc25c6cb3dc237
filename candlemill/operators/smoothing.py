"""Exponential smoothing using only window functions.

Each row updates an average as `y = decay * y + increment`. With `K` as the cumulative product of
`decay`, this unrolls to `y = K * sum(increment / K)`, which needs two running aggregates. To avoid
underflow on long series, `K` resets in blocks of about a thousand rows, and each row adds the
carry-in from preceding blocks. For values up to 1e80 the result matches the row-by-row recurrence
up to rounding error. The output stays partitioned by series for downstream operations.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    product,
    struct,
    when,
    zeroifnull,
)

from candlemill.functions.windows import last_non_null, row_position
from candlemill.partitioning import repartition_by_key, estimate_task_count
from candlemill.series import DAILY, Series

# A block ends before its cumulative product falls below this threshold.
MIN_DECAY_PRODUCT = 1e-180
# Minimum weight of the previous average after a long gap: negligible for a double, but nonzero.
MIN_DECAY_FACTOR = 1e-40


@dataclass(frozen=True)
class ExponentialAverage:
    """An exponential moving average of `column` with smoothing factor `alpha`.

    The average is seeded with the first value and carried forward over nulls. The longer a gap of
    nulls, the less weight the previous average has against the next value. Set `dense` only if
    the column has no nulls.
    """

    column: str
    alpha: float
    dense: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(
                f"alpha must lie strictly between 0 and 1, not {self.alpha}"
            )

    def rows_until(self, weight: float) -> int:
        """Return the number of rows needed for a value's weight to decay to `weight` or less."""
        return math.ceil(math.log(weight) / math.log(1 - self.alpha))

    @property
    def memory(self) -> int:
        """The number of rows after which a value's weight underflows a double."""
        return self.rows_until(math.ulp(0.0))


def ema(column: str, span: int, dense: bool = False) -> ExponentialAverage:
    """Define an EMA with the same centre of mass as a simple moving average of `span` rows."""
    return ExponentialAverage(column, 2 / (span + 1), dense)


def wilder_average(column: str, period: int) -> ExponentialAverage:
    """Define Wilder's moving average, as used in the RSI, for a column without nulls."""
    return ExponentialAverage(column, 1 / period, dense=True)


def smooth(
    df: DataFrame,
    averages: Mapping[str, ExponentialAverage],
    series: Series = DAILY,
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add one column per entry in `averages`, computing them all in the same window passes.

    `extra_columns` holds additional window expressions over the series. They are evaluated in the
    first pass, so they need no separate passes and can be used as inputs to the averages.
    """
    if not series.placed and estimate_task_count(df):
        df = repartition_by_key(df, *series.keys)
    block_size = min(
        average.rows_until(MIN_DECAY_PRODUCT) for average in averages.values()
    )
    block_window = series.split_by("_block").so_far()
    lookback_window = series.whole.orderBy("_block").rangeBetween(
        _max_lookback_blocks(averages, block_size), -1
    )

    ages = {
        f"_age_{column}": _rows_since_last_value(column, series)
        for column in _columns_with_gaps(averages)
    }
    products, sums, smoothed = {}, {}, {}
    for name, average in averages.items():
        decay, increment = _recurrence_terms_sql(average)
        product_col = f"_kept_{name}"
        sum_col = f"_sum_{name}"
        products[product_col] = product(expr(decay)).over(block_window)
        sums[sum_col] = expr(f"sum({increment} / `{product_col}`)").over(block_window)
        # Aggregate the preceding blocks only on a block's first row; other rows reuse the result.
        carry_in = expr(
            f"first(if(_offset = 0, {_carry_in_sql(product_col, sum_col)}, NULL))"
        ).over(block_window)
        smoothed[name] = coalesce(carry_in + zeroifnull(sum_col), sum_col) * col(
            product_col
        )
    block_end = when(col("_offset") == block_size - 1, struct(*products, *sums))

    return (
        df.withColumns(
            {**(extra_columns or {}), "_position": row_position(series), **ages}
        )
        .selectExpr(
            "*",
            f"_position div {block_size} _block",
            f"_position % {block_size} _offset",
        )
        .withColumns(products)
        .withColumns(sums)
        .withColumn("_earlier", collect_list(block_end).over(lookback_window))
        .withColumns(smoothed)
        .drop("_position", "_block", "_offset", "_earlier", *ages, *products, *sums)
    )


def _columns_with_gaps(averages: Mapping[str, ExponentialAverage]) -> list[str]:
    return sorted(
        {average.column for average in averages.values() if not average.dense}
    )


def _max_lookback_blocks(
    averages: Mapping[str, ExponentialAverage], block_size: int
) -> int:
    """Return the window frame start in blocks, unbounded if gaps can carry an average forward."""
    if _columns_with_gaps(averages):
        return Window.unboundedPreceding
    return -math.ceil(max(average.memory for average in averages.values()) / block_size)


def _rows_since_last_value(column: str, series: Series) -> Column:
    """Count the rows since the previous non-null value of `column`; null if there is none."""
    position = row_position(series)
    return position - last_non_null(when(isnotnull(column), position), 1, series)


def _recurrence_terms_sql(average: ExponentialAverage) -> tuple[str, str]:
    """Build SQL for a row's `decay` and `increment` terms, which are 1 and null within a gap."""
    value = f"`{average.column}`"
    age = f"`_age_{average.column}`"
    alpha = f"{average.alpha}D"
    decay = f"{1 - average.alpha}D"
    if average.dense:
        return decay, f"if(_position = 0, 1D, {alpha}) * {value}"
    prev_weight = f"if({age} = 1, {decay}, coalesce(pow({decay}, {age}), 0D))"
    normalized_decay = (
        f"greatest({prev_weight} / ({prev_weight} + {alpha}), {MIN_DECAY_FACTOR}D)"
    )
    return (
        f"if({value} IS NULL OR {age} IS NULL, 1D, {normalized_decay})",
        f"{alpha} / ({prev_weight} + {alpha}) * {value}",
    )


def _carry_in_sql(product_col: str, sum_col: str) -> str:
    """Build SQL for the average carried in from preceding blocks; null before the first value."""
    step = (
        f"block.`{product_col}` * coalesce(y + block.`{sum_col}`, y, block.`{sum_col}`)"
    )
    return f"aggregate(_earlier, double(NULL), (y, block) -> {step})"
