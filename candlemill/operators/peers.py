"""Exact top-k search for each symbol's most correlated peers.

Each pair is compared on its own overlapping dates, which rules out indexes and sketches: an exact
result requires comparing all pairs. The pairs are never materialized as rows. Instead, symbols are
partitioned into blocks that are written once to the shared folder. Each task loads one block,
compares it with every block in turn using return matrices, and keeps the top k peers per symbol.
Each history is therefore shuffled twice regardless of market size, and a task holds only two
blocks in memory. Symbols with similar start dates share a block, so its matrices omit earlier days.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    size,
    spark_partition_id,
    struct,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.functions.statistics import value_range
from candlemill.operators.distributions import non_null_returns
from candlemill.schemas import BIGINT, DOUBLE, INT, STRING, schema_of
from candlemill.sources.paths import resolve_arrow_path, list_names, qualify_uri
from candlemill.sources.tables import write_table
from candlemill.workspace import cached, new_folder

PEERS_SCHEMA = schema_of(
    symbol=STRING, peer_rank=INT, peer=STRING, n_days=BIGINT, corr=DOUBLE
)
# A variance below this fraction of its sum of squares indicates catastrophic cancellation.
CANCELLATION_TOLERANCE = 1e-5
# Round correlations to this precision for ranking, so ties do not depend on summation order.
RANKING_DECIMALS = 12


def peer_correlation(
    bars: DataFrame, top_k: int = 5, min_days: int = 60, block_symbols: int = 500
) -> DataFrame:
    """Find each symbol's `top_k` peers by return correlation over at least `min_days` common days.

    A task needs about 150 MB for the default `block_symbols` and ten years of daily data. Tasks read
    the shared folder through Arrow, which supports mounted folders, HDFS, S3, GCS and Azure.
    """
    spark = bars.sparkSession
    folder = qualify_uri(spark, new_folder(spark, "peer-blocks"))
    schema = to_arrow_schema(PEERS_SCHEMA)
    histories = (
        non_null_returns(bars)
        .groupBy("symbol")
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "log_ret")).alias(
                "returns"
            ),
            value_range("log_ret").alias("spread"),
        )
        .where((size("returns") >= min_days) & (col("spread") > 0))
        .select("symbol", "returns.day", "returns.log_ret")
    )
    with cached(histories):
        n_blocks = max(math.ceil(histories.count() / block_symbols), 1)
        partitioned = histories.repartitionByRange(n_blocks, array_min("day"), "symbol")
        write_table(
            partitioned.withColumn("block", spark_partition_id()), folder, ["block"]
        )
    blocks = [name for name in list_names(spark, folder) if name.startswith("block=")]

    def rank_peers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_path(folder)

        def read_block(block: str) -> pa.Table:
            table = pq.read_table(
                f"{path}/{block}", filesystem=file_system, partitioning=None
            )
            return table.sort_by("symbol")

        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            left = read_block(blocks[index])
            top_peers = schema.empty_table()
            for block in blocks:
                candidates = _top_peers_in_block(
                    left, read_block(block), block == blocks[index], top_k, min_days
                )
                top_peers = _rank_peers(
                    pa.concat_tables([top_peers, pa.table(candidates, schema=schema)]),
                    top_k,
                )
            yield from top_peers.to_batches()

    return spark.range(len(blocks), numPartitions=n_blocks).mapInArrow(
        rank_peers, PEERS_SCHEMA
    )


def _top_peers_in_block(
    left: pa.Table, right: pa.Table, is_same_block: bool, top_k: int, min_days: int
) -> list:
    """Return the top peers in `right` for each symbol in `left`, as `PEERS_SCHEMA` columns."""
    days = np.intersect1d(*(np.unique(_flatten_days(block)) for block in (left, right)))
    n_days, corr = _pairwise_correlations(
        _return_matrix(left, days), _return_matrix(right, days), min_days
    )
    if is_same_block:
        np.fill_diagonal(corr, np.nan)
    order = np.argsort(-corr.round(RANKING_DECIMALS), axis=1, kind="stable")[:, :top_k]
    i, rank = np.nonzero(~np.isnan(np.take_along_axis(corr, order, axis=1)))
    j = order[i, rank]
    return [
        left["symbol"].take(i),
        rank + 1,
        right["symbol"].take(j),
        n_days[i, j],
        corr[i, j],
    ]


def _rank_peers(candidates: pa.Table, top_k: int) -> pa.Table:
    """Re-rank the candidates and keep the `top_k` per symbol, breaking ties by peer name."""
    pdf = candidates.to_pandas().assign(
        score=lambda pdf: -pdf["corr"].round(RANKING_DECIMALS)
    )
    pdf = pdf.sort_values(["score", "peer"])
    pdf["peer_rank"] = pdf.groupby("symbol").cumcount() + 1
    top_peers = pdf[pdf["peer_rank"] <= top_k]
    return pa.Table.from_pandas(top_peers, candidates.schema, preserve_index=False)


def _flatten_days(block: pa.Table) -> np.ndarray:
    return block["day"].combine_chunks().flatten().to_numpy()


def _return_matrix(block: pa.Table, days: np.ndarray) -> np.ndarray:
    """Build a symbols-by-`days` matrix of returns, with NaN for missing values."""
    block_days = _flatten_days(block)
    values = block["log_ret"].combine_chunks()
    mask = np.isin(block_days, days)
    row_idx = values.value_parent_indices().to_numpy()
    col_idx = np.searchsorted(days, block_days)
    matrix = np.full((len(block), len(days)), np.nan)
    matrix[row_idx[mask], col_idx[mask]] = values.flatten().to_numpy()[mask]
    return matrix


def _pairwise_correlations(
    a: np.ndarray, b: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlap counts and correlations (NaN if undefined) for all row pairs of `a` and `b`."""
    mask_a = np.isfinite(a).astype(float)
    mask_b = np.isfinite(b).astype(float)
    x, y = np.nan_to_num(a), np.nan_to_num(b)
    n = mask_a @ mask_b.T
    sum_x, sum_y = x @ mask_b.T, mask_a @ y.T
    sum_xx = (x * x) @ mask_b.T
    sum_yy = mask_a @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x = sum_xx - sum_x**2 / n
        var_y = sum_yy - sum_y**2 / n
        corr = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)

    eligible = (n >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    unstable = (var_x < CANCELLATION_TOLERANCE * sum_xx) | (
        var_y < CANCELLATION_TOLERANCE * sum_yy
    )
    corr[~eligible] = np.nan
    for i, j in np.argwhere(eligible & unstable):
        overlap = mask_a[i] * mask_b[j] > 0
        u, v = a[i, overlap], b[j, overlap]
        corr[i, j] = (
            np.corrcoef(u - u[0], v - v[0])[0, 1] if np.ptp(u) and np.ptp(v) else np.nan
        )
    return n.astype(np.int64), corr.clip(-1, 1)
