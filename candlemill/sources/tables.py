"""Plain Parquet table I/O: batch and streaming reads of inputs, and full writes of results."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.operators.cleaning import clean_prices
from candlemill.schemas import INPUT_TABLES
from candlemill.sources.paths import SUCCESS_MARKER, list_names
from candlemill.workspace import setting

FILE_PREFIX = "candlemill"
WRITE_OPTIONS = {
    "mapreduce.output.basename": FILE_PREFIX,
    # Override cluster defaults: overwrite the whole table and write a success marker for restarts.
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Computed numbers have high cardinality, so only `DICTIONARY_TYPES` are dictionary-encoded.
    "parquet.enable.dictionary": "false",
    "parquet.page.size": str(128 * 1024),
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
DICTIONARY_TYPES = ("string", "date", "int")
SPARK_METADATA_PREFIXES = (SUCCESS_MARKER, "_temporary")
# By default a stream ignores files a week older than the latest, such as moved or restored files.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor's daily bars, replacing non-finite prices with null."""
    return clean_prices(read_table(spark, data_dir, "price_bars"))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a stream that picks up new files added to its directory."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(**NO_FILE_AGE_LIMIT)
    # A streaming path must be a directory or a glob. The braces turn a single file into a glob.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, not per directory, for readers in this context."""
    return setting(
        spark, LISTING_PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism)
    )


def limit_session_listing_parallelism(spark: SparkSession) -> None:
    """Limit listing parallelism session-wide if unset, since streams list files for every batch."""
    if spark.conf.get(LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame, e.g. for a model, its scores or job arguments."""
    if not rows:
        return create_empty_df(spark, schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), schema).coalesce(1)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    **options: str,
) -> DataFrame:
    """Write `rows` to `path` as Parquet and read it back. `options` are passed to the writer.

    Only tables written by this function are overwritten. Other content raises `FileExistsError`.
    """
    _check_safe_to_overwrite(rows.sparkSession, path, partition_by)
    dictionary_columns = (
        name for name, dtype in rows.dtypes if dtype in DICTIONARY_TYPES
    )
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true" for name in dictionary_columns
    }
    writer = rows.write.options(
        **WRITE_OPTIONS | dictionary_options | options
    ).partitionBy(*partition_by)
    writer.parquet(path, mode=mode)
    with limit_listing_parallelism(rows.sparkSession):
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(path)
            .selectExpr(*rows.columns)
        )


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    expected_prefix = f"{partition_by[0]}=" if partition_by else f"{FILE_PREFIX}-"
    for name in list_names(spark, path):
        if not name.startswith((expected_prefix, *SPARK_METADATA_PREFIXES)):
            raise FileExistsError(
                f"not replacing {path}: candlemill did not write {name}"
            )
        if partition_by and name.startswith(expected_prefix):
            _check_safe_to_overwrite(spark, f"{path}/{name}", partition_by[1:])
