"""Cleaning rules for missing and non-finite values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from candlemill.functions.numbers import finite_or_null
from candlemill.schemas import FEATURES, OTHER_PRICES, PRICES


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace infinite and NaN values in `columns` with null."""
    return df.withColumns({name: finite_or_null(col(name)) for name in columns})


def clean_prices(bars: DataFrame) -> DataFrame:
    """Normalize non-finite prices to null, as every other operator expects."""
    return nullify_non_finite(bars, PRICES)


def is_complete(columns: Iterable[str] = FEATURES) -> Column:
    """Return whether all `columns` are non-null. Infinite values count as present."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def flag_priced(bars: DataFrame) -> DataFrame:
    """Replace open, high and low with `has_prices`, as models only need to know they are set."""
    return bars.withColumn("has_prices", is_complete(OTHER_PRICES)).drop(*OTHER_PRICES)


def is_usable() -> Column:
    """Return whether a row is valid for training: `has_prices` is true and features are finite."""
    finite_checks = (f"abs(double({name})) < double('inf')" for name in FEATURES)
    return expr(" AND ".join(["has_prices", *finite_checks]))


def drop_incomplete(df: DataFrame, columns: Iterable[str] = FEATURES) -> DataFrame:
    """Drop rows with a null in any of `columns`. Infinite values are kept."""
    return df.filter(is_complete(columns))
