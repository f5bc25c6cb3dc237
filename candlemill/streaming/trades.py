"""Streaming jobs for the live trade feed.

Trades can arrive days late or be duplicated at any time, so no watermark could bound streaming
state. The queries are therefore stateless: processed trades are stored in Parquet, partitioned by
trading day, and each micro-batch reads only the IDs for its own days. Duplicates are exact copies,
so they always fall in the same partition.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.bars import (
    BAR_ENDS,
    trades_to_bars,
    combine_bars,
    deduplicate_trades,
    trading_day,
    valid_trades,
)
from candlemill.operators.outliers import iqr_fences, find_outlier_trades
from candlemill.schemas import (
    BAR_KEY_SCHEMA,
    BAR_VALUES_SCHEMA,
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP,
    schema_of,
)
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.paths import glob, is_write_complete
from candlemill.sources.tables import create_empty_df, write_table
from candlemill.streaming.batches import StreamRun
from candlemill.workspace import cached

LIVE_BARS_SCHEMA = schema_of(
    BAR_KEY_SCHEMA, BAR_VALUES_SCHEMA, BAR_ENDS, n_trades=BIGINT, batch=STRING
)
FENCES_SCHEMA = schema_of(symbol=STRING, lower_fence=DOUBLE, upper_fence=DOUBLE)
ALERTS_SCHEMA = schema_of(
    trade_id=BIGINT,
    symbol=STRING,
    traded_at=TIMESTAMP,
    price=DOUBLE,
    side=STRING,
    fence=DOUBLE,
)


def live_bar_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the daily bar table, including the state columns used by `maintain_daily_bars`."""
    return KeyedTable(spark, f"{folder}/bars", LIVE_BARS_SCHEMA, ("date", "symbol"))


def read_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily bars under `folder`, with the same columns as the batch output."""
    return live_bar_table(spark, folder).read().drop("batch", *BAR_ENDS.names)


def maintain_daily_bars(
    trades: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Start or resume a query that merges trades into daily bars exactly once, however late.

    Bars and processed trade IDs are tagged with the batch that wrote them, making replays
    idempotent: a replayed batch finds the same new trades and skips the bars it already updated.
    """
    bar_table = live_bar_table(trades.sparkSession, folder)
    seen_ids_path = f"{folder}/seen"

    def update_bars(batch: DataFrame, batch_name: str) -> None:
        prior_paths = [
            path
            for path in _list_date_partitions(batch, seen_ids_path, "/*")
            if not path.endswith(batch_name)
        ]
        with cached(
            _drop_seen_trades(deduplicate_trades(batch), prior_paths)
        ) as new_trades:
            trade_ids = new_trades.select(
                "trade_id", trading_day(), lit(batch_name).alias("batch")
            )
            writer = _date_partitioned_writer(trade_ids, "batch").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(seen_ids_path, mode="overwrite")
            with cached(
                combine_bars(trades_to_bars(new_trades), "date")
            ) as partial_bars:
                _upsert_partial_bars(bar_table, partial_bars, batch_name)

    return run.start_named(valid_trades(trades), update_bars)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts that `alert_on_outliers` has appended under `folder`."""
    if not glob(spark, f"{folder}/alerts"):
        return create_empty_df(spark, ALERTS_SCHEMA)
    return (
        spark.read.schema(ALERTS_SCHEMA)
        .parquet(f"{folder}/alerts")
        .select(ALERTS_SCHEMA.names)
    )


def alert_on_outliers(
    trades: DataFrame, bars: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Start or resume a query that emits one alert per trade priced outside the IQR fences.

    The fences are computed from the closes in `bars` on the first start and are never updated.
    """
    spark = trades.sparkSession
    alerts_path = f"{folder}/alerts"
    if not is_write_complete(spark, f"{folder}/fences"):
        write_table(iqr_fences(bars), f"{folder}/fences")
    fences = spark.read.schema(FENCES_SCHEMA).parquet(f"{folder}/fences")

    def append_alerts(batch: DataFrame) -> None:
        new_alerts = _drop_seen_trades(
            find_outlier_trades(batch, fences),
            _list_date_partitions(batch, alerts_path),
        )
        _date_partitioned_writer(new_alerts.select("*", trading_day())).parquet(
            alerts_path, mode="append"
        )

    return run.start(valid_trades(trades), append_alerts)


def _upsert_partial_bars(
    bar_table: KeyedTable, partial_bars: DataFrame, batch_name: str
) -> None:
    stored = bar_table.lookup(partial_bars.select(*bar_table.keys))
    pending = partial_bars.join(
        stored.filter(col("batch") == batch_name), list(bar_table.keys), "left_anti"
    )
    merged = combine_bars(pending.unionByName(stored.drop("batch")), "date")
    bar_table.upsert(merged.withColumn("batch", lit(batch_name)))


def _list_date_partitions(
    trades: DataFrame, path: str, glob_suffix: str = ""
) -> list[str]:
    """List only the partition directories under `path` for the trading days in `trades`."""
    days = ",".join(
        str(day) for (day,) in trades.select(trading_day()).distinct().collect()
    )
    return glob(trades.sparkSession, f"{path}/date={{{days}}}{glob_suffix}")


def _drop_seen_trades(trades: DataFrame, partition_paths: list[str]) -> DataFrame:
    if not partition_paths:
        return trades
    seen_ids = trades.sparkSession.read.schema(schema_of(trade_id=BIGINT)).parquet(
        *partition_paths
    )
    # Semi-join first so Spark can broadcast the small batch instead of shuffling whole partitions.
    return trades.join(
        seen_ids.join(trades, "trade_id", "left_semi"), "trade_id", "left_anti"
    )


def _date_partitioned_writer(
    df: DataFrame, *extra_partition_columns: str
) -> DataFrameWriter:
    # Rebalancing writes one file per low-volume day and splits the current day across tasks.
    return df.hint("rebalance", "date").write.partitionBy(
        "date", *extra_partition_columns
    )
