"""Assign rows to contiguous, size-balanced shards using global prefix sums of row sizes.

Rows are range-partitioned and sorted. Each partition computes local prefix sums, which are offset
by the totals of the preceding partitions. No task processes more than one range.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from candlemill.llm.frames import pack_passthrough, column, unpack_passthrough, utf8
from candlemill.llm.scratch import stored
from candlemill.sources.tables import create_small_df, write_table


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `size`, `text_crc32`, `shard`, `slot` in the shard and global `byte_offset`.

    The size is the text's UTF-8 length plus one separator byte, so a null or empty text has size 1
    and checksum 0. The corpus is split into equal byte ranges, and each row is assigned to the
    shard containing its midpoint. Shard sizes therefore differ from the mean by at most the largest
    row, and a text longer than a shard leaves adjacent shards empty. Slots are consecutive from 0.

    Nulls in `order_by` sort first. Ties are broken by size and checksum, and duplicate rows get
    consecutive slots. Only the `keep` columns are passed through, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    df = docs.select(
        pack_passthrough(keep),
        struct(*map(column, order_by)).alias("order"),
        (octet_length(utf8(text)).cast("long") + 1).alias("size"),
        crc32(utf8(text)).alias("text_crc32"),
        # Tie-breaker that lets range partitioning split a long run of identical rows.
        monotonically_increasing_id().alias("serial"),
    )
    df = stored(_with_local_sums(stored(df, "shard-sizes")), "shard-ranges")
    partition_offsets, total_bytes = _range_offsets(df)
    byte_offset = col("bytes_before") + col("local_bytes")
    twice_midpoint = (2 * byte_offset + col("size")).cast("decimal(20, 0)")
    shard = call_function(
        "div", twice_midpoint * n_shards, lit(2 * max(total_bytes, 1))
    )
    df = df.join(broadcast(partition_offsets), "range").withColumns(
        {
            "byte_offset": byte_offset,
            "number": col("rows_before") + col("local_rows"),
            "shard": shard.cast("int"),
        }
    )
    shard_starts = df.groupBy("shard").agg(F.min("number").alias("first"))
    df = df.join(broadcast(shard_starts), "shard")
    df = df.withColumn("slot", col("number") - col("first"))
    return unpack_passthrough(
        df, ["size", "text_crc32", "shard", "slot", "byte_offset"]
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the rows partitioned by shard and sorted by slot, then read them back."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_df, path, partition_by=["shard"])


def _with_local_sums(df: DataFrame) -> DataFrame:
    """Range-partition and sort, then add each row's byte and row offsets within its partition."""
    sort_keys = ["order", "size", "text_crc32", "serial"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.select(
        "row", "size", "text_crc32", spark_partition_id().alias("range")
    )

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes = n_rows = 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            batch = batch.append_column(
                "local_bytes", pa.array(n_bytes + sizes.cumsum() - sizes)
            )
            yield batch.append_column(
                "local_rows", pa.array(n_rows + np.arange(len(sizes)))
            )
            n_bytes = n_bytes + sizes.sum()
            n_rows = n_rows + len(sizes)

    sums_schema = StructType.fromDDL("local_bytes long, local_rows long")
    return sorted_df.mapInArrow(
        add_prefix_sums, StructType(sorted_df.schema.fields + sums_schema.fields)
    )


def _range_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting byte and row offsets of each range partition, and the total bytes."""
    totals = df.groupBy("range").agg(F.sum("size"), count("*")).collect()
    offsets, n_bytes, n_rows = [], 0, 0
    for partition_id, partition_bytes, partition_rows in sorted(totals):
        offsets.append((partition_id, n_bytes, n_rows))
        n_bytes = n_bytes + partition_bytes
        n_rows = n_rows + partition_rows
    schema = StructType.fromDDL("range int, bytes_before long, rows_before long")
    return create_small_df(df.sparkSession, offsets, schema), n_bytes
