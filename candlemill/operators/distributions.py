"""Log return distributions: histograms, kernel density estimates (KDE) and moments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    kurtosis,
    least,
    lit,
    log,
    map_from_entries,
    rint,
    sequence,
    skewness,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from candlemill.functions.reshaping import explode_range
from candlemill.functions.statistics import normal_density, value_range
from candlemill.operators.indicators import with_returns
from candlemill.series import DAILY, Series

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
# Returns at most this far below a bin edge count as on the edge, to allow for rounding error.
EDGE_TOLERANCE = 1e-12
# Kernels are truncated where their density falls below this threshold.
NEGLIGIBLE_DENSITY = 1e-15
# Number of standard deviations the market density grid covers on each side of the mean.
MARKET_DEVIATIONS = 5
# Bins of 1/100 of the bandwidth keep the market density within about 0.1% of the exact KDE.
CELLS_PER_BANDWIDTH = 100


def non_null_returns(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return one row per non-null log return."""
    return (
        with_returns(bars, series)
        .select(*series.columns, "log_ret")
        .dropna(subset="log_ret")
    )


def collect_sorted_returns(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Collect each series' `returns` in ascending order (20 KB for ten years of daily bars)."""
    return (
        non_null_returns(bars, series)
        .groupBy(*series.keys)
        .agg(
            count("*").alias("n_returns"),
            sort_array(collect_list("log_ret")).alias("returns"),
        )
    )


def return_moments(returns: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute the first four moments of `log_ret` per series.

    Skewness and excess kurtosis are both 0 for a normal distribution.
    """
    has_variance = value_range("log_ret") > 0
    return returns.groupBy(*series.keys).agg(
        count("log_ret").alias("n_returns"),
        avg("log_ret").alias("mean_return"),
        stddev_samp("log_ret").alias("std_return"),
        when(has_variance, skewness("log_ret")).alias("skewness"),
        when(has_variance, kurtosis("log_ret")).alias("excess_kurtosis"),
    )


def histogram(
    returns: DataFrame, bins: int = HISTOGRAM_BINS, series: Series = DAILY
) -> DataFrame:
    """Count `log_ret` in equal-width bins from its minimum to its maximum, including empty bins.

    The last bin includes its upper edge. Constant returns use a range of 1 centred on their value.
    """
    value = col("log_ret")
    min_ret = col("least")
    max_ret = col("greatest")
    padding = when(min_ret == max_ret, 0.5).otherwise(0.0)
    start = min_ret - padding
    width = (max_ret - min_ret + 2 * padding) / bins
    assigned_bin = floor(least((value - start + EDGE_TOLERANCE) / width, lit(bins - 1)))

    returns_with_bounds = returns.filter(value.isNotNull()).withColumns(
        {
            "least": F.min(value).over(series.whole),
            "greatest": F.max(value).over(series.whole),
        }
    )
    bin_counts = (
        returns_with_bounds.groupBy(
            *series.keys, min_ret, max_ret, assigned_bin.cast("int").alias("bin")
        )
        .count()
        .groupBy(*series.keys, min_ret, max_ret)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    bin_idx = col("bin")
    return bin_counts.withColumn("bin", explode_range(bins)).select(
        *series.keys,
        bin_idx,
        (start + bin_idx * width).alias("bin_lo"),
        (start + (bin_idx + 1) * width).alias("bin_hi"),
        coalesce(try_element_at("counts", bin_idx), lit(0)).alias("n"),
    )


def density(
    returns: DataFrame,
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
    series: Series = DAILY,
) -> DataFrame:
    """Compute the Gaussian KDE of `log_ret` over each series' range, skipping constant series.

    `scaled_density` is scaled to match the counts of a histogram with `bins` bins.
    """
    value, window = col("log_ret"), series.whole
    n = count(value).over(window)
    start = F.min(value).over(window)
    stop = F.max(value).over(window)
    kernels = returns.filter(value.isNotNull()).select(
        *series.keys,
        value.alias("centre"),
        n.alias("n"),
        start.alias("start"),
        ((stop - start) / (points - 1)).alias("step"),
        _scott_bandwidth(stddev_samp(value).over(window), n).alias("bandwidth"),
    )
    # Evaluate the minimum return's kernel on the full grid, so truncation drops no grid points.
    kernel_values = _evaluate_kernels_on_grid(
        kernels, points, everywhere="centre = start"
    )
    kernel_sum = F.sum("height")
    return kernel_values.groupBy(*series.keys, "point").agg(
        first("x").alias("x"),
        (kernel_sum / first("n")).alias("density"),
        (kernel_sum * first("step") * (points - 1) / bins).alias("scaled_density"),
    )


def market_density(returns: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Compute the KDE and the fitted normal density of returns pooled across all series.

    Returns are first grouped into narrow bins, reducing billions of kernels to thousands.
    """
    value = col("log_ret")
    pooled_df = returns.filter(value.isNotNull())
    n = count(value)
    mean = avg(value)
    stddev = stddev_samp(value)
    grid_expr = struct(
        n.alias("n"),
        mean.alias("mean"),
        stddev.alias("deviation"),
        (mean - MARKET_DEVIATIONS * stddev).alias("start"),
        (2 * MARKET_DEVIATIONS * stddev / (points - 1)).alias("step"),
        _scott_bandwidth(stddev, n).alias("bandwidth"),
    )
    grid = pooled_df.agg(when(value_range(value) > 0, grid_expr)).scalar()

    def get_bin_index(x: Column) -> Column:
        return floor((x - grid["mean"]) / grid["bandwidth"] * CELLS_PER_BANDWIDTH)

    binned_df = pooled_df.groupBy(get_bin_index(value).alias("cell")).agg(
        avg(value).alias("centre"), count(value).alias("weight")
    )
    kernel_values = _evaluate_kernels_on_grid(
        binned_df.withColumn("grid", grid).select("*", "grid.*"), points
    )
    kernel_sums = kernel_values.groupBy("point").agg(
        F.sum(col("height") * col("weight")).alias("mass")
    )

    x = col("grid.start") + col("point") * col("grid.step")
    return (
        returns.sparkSession.range(points, numPartitions=1)
        .select(col("id").cast("int").alias("point"), grid.alias("grid"))
        .filter(isnotnull("grid"))
        .join(kernel_sums, "point", "left")
        .select(
            "point",
            "grid.n",
            x.alias("x"),
            (coalesce("mass", lit(0.0)) / col("grid.n")).alias("density"),
            normal_density(x, col("grid.mean"), col("grid.deviation")).alias(
                "normal_density"
            ),
        )
    )


def _scott_bandwidth(stddev: Column, n: Column) -> Column:
    return stddev * F.pow(n, -0.2)


def _evaluate_kernels_on_grid(
    kernels: DataFrame, points: int, everywhere: str = "false"
) -> DataFrame:
    """Return one row per kernel and grid `point` within its cutoff, with the density as `height`."""
    centre, start, step, bandwidth = map(col, ("centre", "start", "step", "bandwidth"))
    cutoff = bandwidth * sqrt(-2 * log(bandwidth * NEGLIGIBLE_DENSITY))
    radius = when(expr(everywhere), step * points).otherwise(cutoff)

    def get_grid_index(x: Column) -> Column:
        index = greatest(rint((x - start) / step), lit(0))
        return least(index, lit(points - 1)).cast("int")

    grid_indices = sequence(
        get_grid_index(centre - radius), get_grid_index(centre + radius)
    )
    x = start + col("point") * step
    return (
        kernels.filter(step > 0)
        .withColumn("point", explode(grid_indices))
        .withColumns({"x": x, "height": normal_density(x, centre, bandwidth)})
    )
