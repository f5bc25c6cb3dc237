"""Arithmetic and numeric parsing expressions that never raise or return NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    lit,
    nanvl,
    substring_index,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def relative_change(value: Column, base: Column) -> Column:
    """Compute `value / base - 1`. A zero base gives infinity with the value's sign; 0/0 is null."""
    return when(base == 0, nanvl(value * math.inf, lit(None))).otherwise(
        value / base - 1
    )


def gain_loss(change: Column) -> tuple[Column, Column]:
    """Split a change into a non-negative gain and loss. Both are 0 if the change is null."""
    zero = lit(0.0)
    return greatest(zero, change), greatest(zero, -change)


def rsi(average_gain: Column, average_loss: Column) -> Column:
    """Compute the relative strength index (0 to 100). Null until the first price change."""
    return 100 * try_divide(average_gain, average_gain + average_loss)


def is_decimal(text: Column) -> Column:
    """Check that `text` is strictly numeric. A cast would also accept 'NaN', ' 1' and '1d'."""
    return text.rlike(DECIMAL_PATTERN)


def parse_double(text: Column) -> Column:
    """Parse `text` as a double, returning null for invalid input and infinity on overflow."""
    return when(is_decimal(text), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse `text` as a bigint, truncating any fraction. Null on invalid input or overflow."""
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(
            text.rlike(r"\A\d++\.?+\d*+\z"),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~is_decimal(text), None)
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast("bigint"))
    )
