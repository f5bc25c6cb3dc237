"""Partition sizing that keeps task size stable by scaling the task count with the input.

Spark sizes tasks by compressed shuffle bytes. Bars are compact in a shuffle, but window operations
add columns and buffer several sorted copies, so a task can need up to 40 times that size in memory.
"""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from candlemill.workspace import overriding, eager_shuffle_cleanup, setting

# Target input size per task, measured as text: about 400,000 bars.
TASK_BYTES = 32 << 20
PARQUET_EXPANSION = 8
# Above this limit, scheduling overhead outweighs the cost of spilling.
MAX_TASKS = 50_000
# Size of one task's CSV input as compressed shuffle data.
SHUFFLED_TASK_BYTES = 8 << 20
# Size of the same input stored as Parquet.
SCANNED_TASK_BYTES = 4 << 20

PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count from input file sizes; return None if one task per core is enough.

    Uses only file listing metadata, so it does not trigger a Spark job.
    """
    parquet_bytes, text_bytes = _input_file_bytes(rows)
    n_tasks = min(
        math.ceil((parquet_bytes * PARQUET_EXPANSION + text_bytes) / TASK_BYTES),
        MAX_TASKS,
    )
    return (
        n_tasks if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else None
    )


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, sized by `estimate_task_count`. Spark skips the shuffle if repeated."""
    n_tasks = estimate_task_count(rows)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


@contextmanager
def small_tasks(files: DataFrame) -> Iterator[None]:
    """Use small scan and shuffle partitions for `files` in this context, with eager shuffle cleanup.

    Unlike `repartition_by_key`, this lets Spark drop superseded versions before the shuffle. That
    requires each task to sort its input, so Parquet is read in small splits of at least one row group.
    """
    spark, (parquet_bytes, _) = files.sparkSession, _input_file_bytes(files)
    with (
        (
            _cap_size_setting(spark, SCAN_BYTES, SCANNED_TASK_BYTES)
            if parquet_bytes
            else nullcontext()
        ),
        small_shuffles(spark, files),
        eager_shuffle_cleanup(spark),
    ):
        yield


@contextmanager
def small_shuffles(spark: SparkSession, rows: DataFrame) -> Iterator[None]:
    """Temporarily configure `spark` to shuffle `rows`, or a subset, into small partitions."""
    # Start high because AQE coalesces small partitions but does not split large ones.
    n_partitions = max(
        2 * (estimate_task_count(rows) or 0), int(spark.conf.get(PARTITIONS))
    )
    with (
        setting(spark, INITIAL_PARTITIONS, str(n_partitions)),
        _cap_size_setting(spark, PARTITION_BYTES, SHUFFLED_TASK_BYTES),
    ):
        yield


def _cap_size_setting(
    spark: SparkSession, key: str, size: int
) -> AbstractContextManager[None]:
    """Temporarily cap the config `key` at `size` bytes, preserving any smaller user setting."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return overriding(
        spark, key, str(min(parse_bytes(spark.conf.get(key, str(size))), size))
    )


def _input_file_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the sizes in bytes of the Parquet and non-Parquet input files of `rows`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    bytes_by_format = Counter()
    for leaf in map(leaves.apply, range(leaves.size())):
        source = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
        if source.getClass().getSimpleName() == "HadoopFsRelation":
            bytes_by_format[source.fileFormat().toString()] += source.sizeInBytes()
    return (
        bytes_by_format["Parquet"],
        bytes_by_format.total() - bytes_by_format["Parquet"],
    )
