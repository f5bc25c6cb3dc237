"""Key lookups that prune a large table to the rows relevant to a small batch."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    isnull,
    lit,
    spark_partition_id,
)

KEY_RANGES = 32
# About 150 MB of object keys.
BROADCAST_KEYS = 1_000_000


def build_range_filter(
    keys_df: DataFrame, column: str, computed: bool = False
) -> Column:
    """Build a range predicate that covers every non-null value of `column` in `keys_df`.

    The predicate uses up to `KEY_RANGES` tight min/max ranges, so it may also match other values.
    It lets the scan skip files, row groups and pages, whereas a join alone would read every file.
    Set `computed` for a derived column, such as a key parsed from a file path, to evaluate it once
    instead of once per range.
    """
    partitioned_keys = (
        keys_df.select(column)
        .dropna()
        .distinct()
        .repartitionByRange(KEY_RANGES, column)
    )
    bounds = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )

    def in_any_range(value: Column) -> Column:
        return reduce(
            operator.or_,
            (value.between(lower, upper) for _, lower, upper in bounds),
            lit(False),
        )

    return (
        exists(array(column), in_any_range) if computed else in_any_range(col(column))
    )


def build_isin_filter(keys_df: DataFrame, column: str) -> Column:
    """Build an IN predicate for the values of a calendar `column` in `keys_df`, including null."""
    values = {value for (value,) in keys_df.select(column).distinct().collect()}
    in_values = col(column).isin(sorted(values - {None}))
    return in_values | isnull(column) if None in values else in_values


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, computed: bool = False
) -> DataFrame:
    """Semi-join `df` on all columns of `keys_df`, using the first column to prune the scan."""
    pruned = df.filter(build_range_filter(keys_df, keys_df.columns[0], computed))
    return pruned.join(keys_df, keys_df.columns, "left_semi")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized `keys_df` if it has at most `BROADCAST_KEYS` rows."""
    return broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df
