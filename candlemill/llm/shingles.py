"""Build the shingle set of each text, with tokens sorted by ascending global frequency.

Token counts are pre-aggregated within each block of texts and shuffled as packed arrays, one per
block and hash bucket. Counting therefore costs about five bytes per token, and even a token that
appears in every text contributes at most one entry per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from candlemill.llm import arrays
from candlemill.llm.frames import arrow_schema, split_batches
from candlemill.llm.scratch import Store

COUNTED_BLOCK_BYTES = 4 << 20
BUCKET_TEXT_BYTES = 6 << 20
COUNTS = "bucket long, block long, cells binary, counts binary"
SETS = (
    "text_id long, size long, n_shared long, min_hashes array<long>, tokens array<long>"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 63-bit shingle hashes in ascending order, and per-text offsets."""
    words = arrays.Words.split(texts, arrays.NOT_BLANK, lower=True)
    vocabulary, codes = words.distinct()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad non-empty texts shorter than `width` words so they produce exactly one shingle.
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = arrays.lengths_to_offsets(padded_counts)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.expand_ranges(starts[:-1], words.counts)] = hashes[codes]

    counts = np.maximum(padded_counts - width + 1, 0)
    tokens = arrays.window_hashes(padded, width)[
        arrays.expand_ranges(starts[:-1], counts)
    ]
    tokens = (tokens >> np.uint64(1)).view(np.int64)
    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:stop].sort()
    is_first = np.ones(len(tokens) + 1, np.bool_)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return tokens[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def build_ordered_sets(
    texts: DataFrame, width: int, min_shared_percent: int, store: Store
) -> DataFrame:
    """Return each text's set `size` and the `n_shared` `tokens` that may occur in other texts.

    `tokens` is sorted by ascending frequency. It and its two `min_hashes` are null if shared tokens
    make up less than `min_shared_percent` of the set. Tokens are counted in the cells of a large
    hash table; a collision only overestimates frequency, and does so consistently across texts.
    """
    n_texts, n_bytes = texts.select(count("*"), F.sum("n_bytes")).first()
    texts_per_block = max(
        1, COUNTED_BLOCK_BYTES * n_texts // ((n_bytes or 0) + 100 * n_texts + 1)
    )
    n_cells = ((n_bytes or 0) // BUCKET_TEXT_BYTES + 1) << 32
    texts = texts.selectExpr(
        f"text_id div {texts_per_block} AS block", "text_id", "text"
    )
    counts_schema = arrow_schema(COUNTS)
    sets_schema = arrow_schema(SETS)

    def count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * COUNTED_BLOCK_BYTES):
            runs = arrays.run_offsets(batch["block"].to_numpy())
            for start, stop in zip(runs, runs[1:]):
                tokens, _ = shingle_sets(batch["text"][start:stop], width)
                packed_counts = _pack_counts(
                    tokens % n_cells, batch["block"][start].as_py()
                )
                yield pa.record_batch(packed_counts, counts_schema)

    def aggregate_counts(bucket: pa.Table) -> pa.Table:
        return pa.table(_count_shared_cells(bucket), counts_schema)

    def sort_block_tokens(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        cells, counts, _ = _unpack_counts(shared_counts)
        order = np.argsort(cells)
        cells, counts = cells[order], counts[order]
        output_batches = []
        for batch in split_batches(block.combine_chunks().to_batches()):
            tokens, offsets = shingle_sets(batch["text"], width)
            frequencies = arrays.lookup_sorted(cells, counts, tokens % n_cells, 1)
            set_cols = _sort_by_frequency(
                tokens, offsets, frequencies, min_shared_percent
            )
            output_batches.append(
                pa.record_batch({"text_id": batch["text_id"], **set_cols}, sets_schema)
            )
        return pa.Table.from_batches(output_batches, sets_schema)

    partial_counts = texts.mapInArrow(count_in_blocks, COUNTS)
    shared_counts = store(
        partial_counts.groupBy("bucket").applyInArrow(aggregate_counts, COUNTS)
    )
    return (
        texts.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(sort_block_tokens, SETS)
    )


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.binary_array(values.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _pack_counts(cells: np.ndarray, block: int) -> dict:
    """Pack the cells' low 32 bits and counts into one row per bucket (the high 32 bits)."""
    cells = np.sort(cells)
    runs = arrays.run_offsets(cells)
    cells = cells[runs[:-1]]
    row_offsets = arrays.run_offsets(cells >> 32)
    return {
        "bucket": cells[row_offsets[:-1]] >> 32,
        "block": np.full(len(row_offsets) - 1, block),
        "cells": _pack_uint32(cells, row_offsets),
        "counts": _pack_uint32(np.diff(runs), row_offsets),
    }


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bits, offsets = arrays.flatten_bytes(table["cells"].combine_chunks())
    counts, _ = arrays.flatten_bytes(table["counts"].combine_chunks())
    high_bits = np.repeat(table["bucket"].to_numpy(), np.diff(offsets) // 4)
    return high_bits << 32 | low_bits.view("<u4"), counts.view("<u4"), offsets // 4


def _count_shared_cells(bucket: pa.Table) -> dict:
    """Return each row's cells with their global counts, keeping only counts greater than 1."""
    cells, counts, offsets = _unpack_counts(bucket)
    order = np.argsort(cells)
    runs = arrays.run_offsets(cells[order])
    totals = np.empty(len(cells), np.int64)
    totals[order] = np.repeat(arrays.segment_sums(counts[order], runs), np.diff(runs))
    shared_idx = np.flatnonzero(totals > 1)
    row_offsets = np.searchsorted(shared_idx, offsets)
    return {
        "bucket": bucket["bucket"],
        "block": bucket["block"],
        "cells": _pack_uint32(cells[shared_idx], row_offsets),
        "counts": _pack_uint32(np.minimum(totals[shared_idx], 2**32 - 1), row_offsets),
    }


def _sort_by_frequency(
    tokens: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    min_shared_percent: int,
) -> dict:
    sizes = np.diff(offsets)
    n_shared = arrays.segment_counts(frequencies > 1, offsets)
    sorted_tokens = [None] * len(sizes)
    min_hashes = [None] * len(sizes)
    for i in np.flatnonzero(
        (sizes > 0) & (100 * n_shared >= min_shared_percent * sizes)
    ):
        text_slice = slice(offsets[i], offsets[i + 1])
        sorted_tokens[i] = tokens[text_slice][
            np.argsort(frequencies[text_slice], kind="stable")[-n_shared[i] :]
        ]
        min_hashes[i] = [sorted_tokens[i].min(), (~sorted_tokens[i]).min()]
    return {
        "size": sizes,
        "n_shared": n_shared,
        "min_hashes": min_hashes,
        "tokens": sorted_tokens,
    }
