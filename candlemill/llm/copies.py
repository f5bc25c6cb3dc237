"""Exact deduplication, so operators that compare texts process each distinct text only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    first,
    monotonically_increasing_id,
    octet_length,
)

from candlemill.llm.frames import (
    limit_arrow_batch_size,
    pack_passthrough,
    digest,
    salted_join,
    utf8,
)


def hash_texts(
    docs: DataFrame, text: str, keep: Sequence[str], *cols: Column
) -> DataFrame:
    """Select the passthrough `row`, the `text` as bytes, its `digest` and any extra `cols`."""
    limit_arrow_batch_size(docs.sparkSession)
    data = utf8(text)
    return docs.select(
        pack_passthrough(keep), data.alias("text"), digest(data).alias("digest"), *cols
    )


def deduplicate_texts(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per distinct `text`, with its `n_bytes`, `n_copies` and `text_id`.

    `text_id` is only stable once the result is materialised. Map-side partial aggregation means
    each text is shuffled at most once per task.
    """
    distinct_texts = df.groupBy("digest").agg(
        first("text").alias("text"), count("*").alias("n_copies"), *aggregates
    )
    return distinct_texts.withColumns(
        {"n_bytes": octet_length("text"), "text_id": monotonically_increasing_id()}
    )


def join_text_results(df: DataFrame, text_results: DataFrame) -> DataFrame:
    """Left-join materialised per-text results (digest, n_copies, ...) onto `df` by digest."""
    return salted_join(df, text_results, "digest", "n_copies", "row", "left")
