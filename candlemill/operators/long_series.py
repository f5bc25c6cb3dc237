"""Indicators for series too long for one task, such as all trades of a high-volume symbol.

Rows are numbered by a distributed sort and split into fixed-size chunks. Each chunk includes enough
preceding rows as warm-up for the standard operators to process it as an independent series.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from candlemill.functions.windows import last_non_null
from candlemill.operators.bars import deduplicate_trades
from candlemill.operators.indicators import (
    AVERAGE_SPANS,
    RSI_PERIOD,
    with_indicators,
    with_rsi,
)
from candlemill.operators.smoothing import ema, wilder_average
from candlemill.partitioning import estimate_task_count
from candlemill.series import TRADES, Series
from candlemill.workspace import materialize

CHUNK_ROWS = 100_000
CHUNK = replace(TRADES.split_by("chunk"), order=("position",))


def with_positions(df: DataFrame, series: Series) -> DataFrame:
    """Add each row's zero-based `position` in its series, and the series length as `series_rows`.

    Range partitioning avoids moving a whole series to one task, even if many rows share a
    timestamp. The range boundaries are sampled, so the result is materialized to ensure that both
    sides of the join see the same partitions.
    """
    partition_args = (
        (n_tasks, *series.columns)
        if (n_tasks := estimate_task_count(df))
        else series.columns
    )
    sorted_df = materialize(
        df.repartitionByRange(*partition_args)
        .sortWithinPartitions(*series.columns)
        .withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    preceding_partitions = series.whole.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_preceding_rows = coalesce(F.sum("_rows").over(preceding_partitions), lit(0))
    offsets = (
        sorted_df.groupBy(*series.keys, "_part")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .select(
            *series.keys,
            "_part",
            (n_preceding_rows - col("_first_row")).alias("_shift"),
            F.sum("_rows").over(series.whole).alias("series_rows"),
        )
    )
    position = col("_row") + col("_shift")
    return sorted_df.join(offsets, [*series.keys, "_part"]).select(
        *df.columns, position.alias("position"), "series_rows"
    )


def assign_overlapping_chunks(
    df: DataFrame, chunk_rows: int, lead_in: int
) -> DataFrame:
    """Assign rows to a `chunk` by `position`, copying the preceding `lead_in` rows into each chunk.

    `is_lead_in` flags the copied warm-up rows.
    """
    first_chunk = expr(f"position div {chunk_rows}")
    last_chunk = expr(f"(position + {lead_in}) div {chunk_rows}")
    chunks = df.withColumn("chunk", explode(sequence(first_chunk, last_chunk)))
    return chunks.withColumn("is_lead_in", col("chunk") > first_chunk)


def trade_indicators(
    trades: DataFrame,
    sma_span: int = max(AVERAGE_SPANS),
    ema_spans: tuple[int, ...] = AVERAGE_SPANS,
    rsi_period: int = RSI_PERIOD,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute moving averages and RSI after each valid trade, without resetting between days.

    The warm-up covers every trade whose weight is representable as a double (about 11,000), so the
    chunked results match a single pass over the whole series. Trades with no price change carry
    forward the RSI from the last change, however old, since both averages decay at the same rate.
    """
    averages = [
        wilder_average("price", rsi_period),
        *(ema("price", span) for span in ema_spans),
    ]
    lead_in = max(sma_span, *(average.memory for average in averages))
    indexed_df = with_positions(deduplicate_trades(trades).drop("quantity"), TRADES)
    chunks = assign_overlapping_chunks(indexed_df, chunk_rows, lead_in)
    if n_tasks := estimate_task_count(trades):
        chunks = chunks.repartition(n_tasks, *CHUNK.keys)

    df = with_indicators(chunks, CHUNK, "price", [sma_span], ema_spans, rsi_period)
    forward_filled_rsi = last_non_null(
        when(col("delta") != 0, col("rsi")), series=CHUNK
    )
    df = df.filter(~col("is_lead_in")).withColumn("rsi", forward_filled_rsi)
    df = df.join(
        _initial_chunk_rsi(chunks, chunk_rows, rsi_period), list(CHUNK.keys), "left"
    )
    average_columns = [f"sma_{sma_span}", *(f"ema_{span}" for span in ema_spans)]
    rsi_col = coalesce("rsi", "entering_rsi").alias("rsi")
    return df.select(
        "trade_id", "symbol", "position", "price", *average_columns, rsi_col
    )


def _initial_chunk_rsi(chunks: DataFrame, chunk_rows: int, period: int) -> DataFrame:
    """Return the RSI at the last price change before each chunk, except a symbol's first chunk."""
    # The second filter implies the first, but the first is pushed down to the small offsets table.
    non_final_df = chunks.filter(col("series_rows") > chunk_rows)
    non_final_df = non_final_df.filter(
        col("series_rows") > (col("chunk") + 1) * chunk_rows
    )
    rsi_df = with_rsi(non_final_df, CHUNK, "price", period)
    change_position = when((col("delta") != 0) & ~col("is_lead_in"), col("position"))
    last_rsi_df = rsi_df.groupBy(*CHUNK.keys).agg(
        max_by("rsi", change_position).alias("rsi")
    )
    filled_df = last_rsi_df.withColumn(
        "rsi", last_non_null("rsi", series=Series(order=("chunk",)))
    )
    return filled_df.selectExpr("symbol", "chunk + 1 AS chunk", "rsi AS entering_rsi")
