"""Intermediate tables materialized in the shared directory so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.paths import resolve_hadoop_path
from candlemill.workspace import new_folder, setting

# A step's shuffle files are no longer needed once its result is written.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Parquet v2 delta-encodes ascending IDs and positions.
    "parquet.writer.version": "v2",
    # Small row groups keep read buffers small and let a file be split across tasks.
    "parquet.block.size": str(8 << 20),
}

Store = Callable[[DataFrame], DataFrame]


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` must not already exist."""
    spark = df.sparkSession
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a standalone table, subject to the shared directory's retention."""
    return write_and_reload(df, new_folder(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary directory, deleted on exit."""
    scratch_dir = new_folder(spark, purpose)
    counter = count()
    try:
        yield lambda df: write_and_reload(df, f"{scratch_dir}/{next(counter)}")
    finally:
        path, file_system = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)
