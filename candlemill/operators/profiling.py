"""Data profiling and summary statistics for bars and features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from candlemill.functions.dates import day_of_week, month_of_year
from candlemill.functions.numbers import finite_or_null, is_finite
from candlemill.functions.reshaping import stack_columns
from candlemill.functions.statistics import SKETCH_ACCURACY, sorted_quantile
from candlemill.operators.cleaning import drop_incomplete, is_complete
from candlemill.operators.indicators import with_features, with_returns
from candlemill.schemas import FEATURES, OTHER_PRICES, PRICES
from candlemill.series import DAILY, Series

ENGINEERED_COLUMNS = ("date", *OTHER_PRICES, *FEATURES)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def column_profile(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Report each engineered column's data type and non-null and infinite counts, per series."""
    engineered = with_features(bars, series).withColumn(
        "complete", is_complete(ENGINEERED_COLUMNS)
    )
    dtypes = dict(engineered.dtypes)

    def build_profile_sql(name: str) -> str:
        n_infinite = (
            f"count_if(abs({name}) = double('inf'))"
            if dtypes[name] == "double"
            else "0L"
        )
        return (
            f"struct('{name}' AS column_name, '{dtypes[name]}' AS data_type, count(*) AS n_bars,"
            f" count({name}) AS n_non_null, {n_infinite} AS n_infinite,"
            " count_if(complete) AS n_complete)"
        )

    profiles = expr(
        f"inline(array({', '.join(map(build_profile_sql, ENGINEERED_COLUMNS))}))"
    )
    return engineered.groupBy(*series.keys).agg(profiles)


def summary_stats(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute moments, min, max and exact quartiles per series and engineered column.

    Only complete rows are included, and dates are expressed as days since the Unix epoch.
    Statistics that are undefined because of infinite values are null.
    """
    complete = drop_incomplete(with_features(bars, series), ENGINEERED_COLUMNS)
    # Array size is bounded by the calendar, and sorting is much faster than `percentile`.
    arrays = (
        expr(f"sort_array(collect_list(double({name}))) AS {name}")
        for name in ENGINEERED_COLUMNS
    )
    unpivoted = (
        complete.withColumn("date", unix_date("date"))
        .groupBy(*series.keys)
        .agg(*arrays)
        .unpivot(list(series.keys), list(ENGINEERED_COLUMNS), "column_name", "sorted")
    )
    values = col("sorted")
    n = size("sorted")
    mean = col("mean")
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    sum_squares = aggregate(
        values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return unpivoted.withColumn("mean", total / n).select(
        *series.keys,
        "column_name",
        n.cast("bigint").alias("n"),
        nanvl(mean, lit(None)).alias("mean"),
        when(
            col("column_name") != "date",
            finite_or_null(sqrt(try_divide(sum_squares, n - 1))),
        ).alias("std"),
        element_at(values, 1).alias("min_value"),
        *(
            finite_or_null(sorted_quantile(values, p)).alias(name)
            for name, p in QUARTILES.items()
        ),
        element_at(values, -1).alias("max_value"),
    )


def market_summary(features: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Summarize each feature's finite values across all series, using approximate quartiles."""
    values = features.unpivot([], list(FEATURES), "feature", "value").filter(
        is_finite("value")
    )
    approx_quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return values.groupBy("feature").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )


def bar_quality(bars: DataFrame) -> DataFrame:
    """Count bars with missing or invalid values, and trading days without a bar, per symbol."""
    has_prices = is_complete(PRICES)
    out_of_range = (col("high") < greatest(*PRICES)) | (col("low") > least(*PRICES))
    report = bars.groupBy("symbol").agg(
        count("*").alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_if(~has_prices).alias("n_missing_price"),
        count_if(least(*PRICES) <= 0).alias("n_nonpositive_price"),
        count_if(has_prices & out_of_range).alias("n_inconsistent"),
        count_if(isnull("volume")).alias("n_missing_volume"),
        count_if(col("volume") == 0).alias("n_zero_volume"),
    )
    # The trading calendar has only a few hundred dates per year, regardless of symbol count.
    calendar = (
        bars.select("date").distinct().agg(sort_array(collect_list("date"))).scalar()
    )
    first_idx, last_idx = (
        array_position(calendar, col(name)) for name in ("first_date", "last_date")
    )
    return report.withColumn("n_absent_days", last_idx - first_idx + 1 - col("n_bars"))


def calendar_seasonality(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Aggregate each series' returns and volumes by weekday and by month, across all years."""
    date_parts = {
        "day_of_week": day_of_week(series.order[0]),
        "month": month_of_year(series.order[0]),
    }
    return (
        with_returns(bars, series)
        .withColumns(date_parts)
        .select(
            *series.keys, "log_ret", "volume", stack_columns(date_parts, "unit", "slot")
        )
        .groupBy(*series.keys, "unit", "slot")
        .agg(
            count("*").alias("n_bars"),
            count("log_ret").alias("n_returns"),
            avg("log_ret").alias("mean_return"),
            stddev_samp("log_ret").alias("std_return"),
            avg("volume").alias("mean_volume"),
        )
    )
