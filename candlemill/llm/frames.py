"""Shared DataFrame helpers for text operators: passthrough columns, batching and skewed joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.sources.tables import create_small_df

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
BLOCK_BYTES = 2 << 20
HOT_KEYS = 10_000
ROWS_PER_SALT = 250
BROADCAST_BYTES = 32 << 20

Kernel = Callable[[pa.Array], Mapping[str, Sequence]]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def digest(data: Column) -> Column:
    """Return a SHA-256 key for matching identical texts without comparing their contents."""
    return unhex(sha2(data, 256))


def pack_passthrough(keep: Sequence[str]) -> Column:
    """Pack the `keep` columns into a `row` struct to avoid collisions with intermediate columns."""
    if not keep:
        raise ValueError("keep must name at least one column")
    return struct(*map(column, keep)).alias("row")


def unpack_passthrough(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Select the passthrough columns, then `result_cols`, which replace any with the same name."""
    reserved = {name.lower() for name in result_cols}
    keep_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in reserved
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in keep_cols), *result_cols
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema to Arrow. Driver only, because parsing requires the Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the user has configured it.

    Workers retain the memory of their largest batch. This setting does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def block_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start row, row count) for consecutive blocks up to `max_size` or one oversized row."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        count = max(stop - start, 1)
        yield start, count
        start += count


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound per-task memory."""
    for batch in batches:
        for start, count in block_bounds(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, count)


def map_texts(
    df: DataFrame,
    make_kernel: Callable[[], Kernel],
    result_ddl: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the binary `text` column with the columns in `result_ddl`, without a shuffle.

    Each task calls `make_kernel` once, then applies the kernel to each block of texts in turn.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = arrow_schema(result_ddl)
    schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(result_ddl).fields
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = make_kernel()
        for block in split_batches(batches, max_bytes):
            results = kernel(block["text"])
            block = block.drop_columns("text")
            for field in result_schema:
                block = block.append_column(
                    field, pa.array(results[field.name], field.type)
                )
            yield block

    return df.mapInArrow(apply_kernel, schema)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a materialised `lookup_df`, salting hot keys to spread them across tasks.

    `count_col` is the `lookup_df` column with each key's row count, and `salt_by` is a `df` column
    that varies within a key. Up to `HOT_KEYS` of the most frequent keys are salted, so no key
    beyond that limit accounts for more than `1 / HOT_KEYS` of the rows.
    """
    spark = df.sparkSession
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = least(ceil(col(count_col) / ROWS_PER_SALT), lit(max_salts)).alias("salts")
    skewed_df = (
        lookup_df.where(col(count_col) > ROWS_PER_SALT)
        .select(key, count_col)
        .distinct()
    )
    skewed_df = skewed_df.orderBy(desc(count_col)).limit(HOT_KEYS).select(key, n_salts)
    hot_keys = skewed_df.collect()
    if not hot_keys:
        return df.join(lookup_df, key, how)
    hot_keys_df = broadcast(create_small_df(spark, hot_keys, skewed_df.schema))
    row_salt = pmod(xxhash64(col(salt_by).cast("string")), "salts")
    all_salts = sequence(lit(0), coalesce("salts", lit(1)) - 1)
    df = df.join(hot_keys_df, key, "left").withColumn(
        "salt", coalesce(row_salt, lit(0))
    )
    lookup_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "salt", explode(all_salts)
    )
    return (
        df.drop("salts").join(lookup_df.drop("salts"), [key, "salt"], how).drop("salt")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its size as JSON is at most `BROADCAST_BYTES`."""
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df
