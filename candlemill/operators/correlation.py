"""Per-series column correlations and redundant feature detection."""

from collections.abc import Iterable
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from candlemill.functions.reshaping import explode_range, stack_columns
from candlemill.functions.statistics import pearson
from candlemill.functions.windows import lead_value
from candlemill.operators.scaling import MIN_RANGE
from candlemill.schemas import FEATURES, OHLCV, OTHER_PRICES, PRICES
from candlemill.series import DAILY, Series

MATRIX_COLUMNS = (*OHLCV, "log_ret", "volatility")
# The smallest correlation that rounds to 0.99 at two decimal places.
REDUNDANCY_THRESHOLD = 0.985
MIN_LABELLED_ROWS = 15


def correlate_columns(
    df: DataFrame, pairs: Iterable[tuple[str, str]], series: Series = DAILY
) -> DataFrame:
    """Compute `corr` per series and column pair, over the `n` rows where both are non-null."""
    left, right = zip(*pairs, strict=True)
    columns = sorted({*left, *right})
    index_arrays = [
        lit([columns.index(name) for name in names]) for names in (left, right)
    ]
    values = array(*(col(name).cast("double") for name in columns))
    pair_idx = col("pair")
    a, b = (col("values")[indices[pair_idx]] for indices in index_arrays)
    return (
        df.select(*series.keys, values.alias("values"))
        .withColumn("pair", explode_range(len(left)))
        .withColumns({"a": when(b.isNotNull(), a), "b": when(a.isNotNull(), b)})
        .groupBy(*series.keys, pair_idx)
        .agg(
            lit(list(left))[pair_idx].alias("col_a"),
            lit(list(right))[pair_idx].alias("col_b"),
            count("a").alias("n"),
            pearson(col("a"), col("b")).alias("corr"),
        )
        .drop("pair")
    )


def correlation_matrix(
    df: DataFrame, columns: Iterable[str] = MATRIX_COLUMNS, series: Series = DAILY
) -> DataFrame:
    """Compute each series' full Pearson matrix of `columns` by mirroring the upper triangle."""
    upper_triangle = correlate_columns(
        df, combinations_with_replacement(columns, 2), series
    )
    swapped_pair = struct(col("col_b").alias("col_a"), col("col_a").alias("col_b"))
    symmetric_pairs = array_distinct(array(struct("col_a", "col_b"), swapped_pair))
    return upper_triangle.select(*series.keys, inline(symmetric_pairs), "n", "corr")


def redundant_features(
    bars: DataFrame, threshold: float = REDUNDANCY_THRESHOLD, series: Series = DAILY
) -> DataFrame:
    """Return price column pairs correlated at or above `threshold`; a model needs only one."""
    correlations = correlate_columns(bars, combinations(sorted(PRICES), 2), series)
    return correlations.filter(col("corr") >= threshold).drop("n")


def price_differences(
    bars: DataFrame, threshold: float = REDUNDANCY_THRESHOLD, series: Series = DAILY
) -> DataFrame:
    """Replace each price that is highly correlated with the close by its difference from it.

    `replaced` lists the affected columns.
    """
    redundant_df = (
        correlate_columns(bars, [("close", name) for name in OTHER_PRICES], series)
        .filter(col("corr") >= threshold)
        .groupBy(*series.keys)
        .agg(sort_array(collect_list("col_b")).alias("redundant"))
    )
    value_columns = (
        when(array_contains("redundant", name), col(name) - col("close"))
        .otherwise(col(name))
        .alias(f"{name}_value")
        for name in OTHER_PRICES
    )
    return bars.join(redundant_df, list(series.keys), "left").select(
        *series.columns,
        "close",
        *value_columns,
        concat_ws(",", "redundant").alias("replaced"),
    )


def feature_label_correlation(
    features: DataFrame, min_rows: int = MIN_LABELLED_ROWS, series: Series = DAILY
) -> DataFrame:
    """Correlate each feature with the next row's close and percent change."""
    labels = {
        "next_close": lead_value("close", series),
        "next_change": lead_value("variation_pct", series),
    }
    value = col("value")
    return (
        features.withColumns(labels)
        .filter(isnotnull("next_close"))
        .select(*series.keys, *labels, stack_columns(FEATURES, "feature", "value"))
        .groupBy(*series.keys, "feature")
        .agg(
            count("*").alias("n"),
            pearson(value, col("next_close"), MIN_RANGE).alias("corr_close"),
            pearson(value, col("next_change"), MIN_RANGE).alias("corr_change"),
        )
        .filter(col("n") >= min_rows)
    )
