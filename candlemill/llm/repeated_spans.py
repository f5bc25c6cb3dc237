"""Exact substring deduplication using suffix arrays built in independent buckets.

Only suffixes that share a prefix of at least one window matter, so no global sort is needed:

1. Split each text into segments, runs of windows with the same anchor (see `prefix_free`). Only
   the hash of a segment's head is shuffled. If it is unique, none of the segment's windows repeat.
2. Bucket the text of the remaining segments by head hash. The suffix arrays of each bucket's
   dictionary and parse give the suffix order, in which identical windows are adjacent.
3. Distribute skewed heads (too many segments for one task) across the cluster by window.

Each step reduces repetitive input: texts are deduplicated first, then identical segments within a
task, and each bucket sorts every distinct phrase only once.

Word-level passages go through the same steps, with each word encoded as a fixed-width symbol.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
)

from candlemill.llm import arrays
from candlemill.llm.copies import deduplicate_texts, hash_texts, join_text_results
from candlemill.llm.frames import (
    arrow_schema,
    split_batches,
    digest,
    salted_join,
    unpack_passthrough,
)
from candlemill.llm.prefix_free import (
    ParsingConfig,
    WordParsingConfig,
    find_repeated_windows,
)
from candlemill.llm.scratch import Store, scratch, stored

HASHED_WINDOWS = 1 << 16
COLLAPSED_BYTES = 4 << 20
BUCKET_STRETCHES = 2_000
CROWDED_STRETCHES = 20_000

STRETCHES = (
    "text_id long, first int, n_windows int, lead int, head long, repeated boolean"
)
CONTEXTS = f"{STRETCHES}, n_alike long, context binary"
# A mark covers `n_windows` windows from `first`. A window is repeated if its total weight is > 0.
MARKS = "text_id long, first int, n_windows int, weight int"
SPANS = "array<struct<start: int, stop: int>>"


def remove_repeats(
    docs: DataFrame,
    config: ParsingConfig = ParsingConfig(),
    whole_characters: bool = False,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated spans, returning `n_bytes`, `n_removed`, `spans` and `kept` bytes per row.

    A byte of the UTF-8 text is removed if it is part of a substring of `config.length` bytes that
    also occurs at another position in any text. All occurrences are removed, so no tie-breaking is
    needed. With `whole_characters`, spans are widened so that `kept` is valid UTF-8.

    With `passage_words`, repeated sequences of that many words are also reported, even if they are
    too short in bytes to be removed: `passages` holds the word spans they cover, and
    `n_passage_words` counts those words. Words are split on ASCII whitespace and case-sensitive.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are
    processed in full. Rows with identical text are duplicates regardless of their IDs. Only the
    `keep` columns are passed through, and empty input returns no rows.
    """
    df = hash_texts(docs, text, keep)
    with scratch(docs.sparkSession, "repeated-spans") as store:
        texts = store(deduplicate_texts(df))
        spans_df = _spans(texts, config, store)
        if passage_words is not None:
            word_config = WordParsingConfig(
                passage_words * WordParsingConfig.symbol_bytes, config.modulus
            )
            passages = _spans(texts, word_config, store).withColumnRenamed(
                "spans", "passages"
            )
            spans_df = spans_df.join(passages, "text_id", "full")
        spans_df = spans_df.join(
            texts.select("text_id", "digest", "n_copies"), "text_id"
        )
        spans_df = stored(spans_df.drop("text_id"), "spans")
    removal_result = _remove_spans(col("text"), col("spans"), whole_characters)
    n_bytes = octet_length("text").cast("long")
    output_cols = {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - octet_length("cut.kept"),
        "spans": col("cut.spans"),
        "kept": col("cut.kept"),
    }
    if passage_words is not None:
        output_cols["passages"] = coalesce("passages", array())
        output_cols["n_passage_words"] = aggregate(
            output_cols["passages"],
            lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        )
    df = join_text_results(df, spans_df).withColumn("cut", removal_result)
    return unpack_passthrough(df.withColumns(output_cols), list(output_cols))


def _spans(texts: DataFrame, config: ParsingConfig, store: Store) -> DataFrame:
    """Materialize the repeated `spans`, as byte or word offsets, of each text that has any."""
    symbol_bytes = config.symbol_bytes
    # Ignore windows that are not aligned to a symbol boundary.
    first = ceil(col("first") / symbol_bytes).cast("int")
    stop = ceil((col("first") + col("n_windows")) / symbol_bytes).cast("int")
    with scratch(texts.sparkSession, "repeated-windows") as store_step:
        marks = _marks(texts, config, store_step)
        marks = marks.withColumns({"first": first, "n_windows": stop - first}).groupBy(
            "text_id"
        )
        marks = marks.agg(
            collect_list(struct("first", "n_windows", "weight")).alias("marks")
        )
        spans = _covered_spans(col("marks"), config.length // symbol_bytes).alias(
            "spans"
        )
        return store(marks.select("text_id", spans))


def _marks(texts: DataFrame, config: ParsingConfig, store: Store) -> DataFrame:
    segments = store(_build_segments(texts, config))
    keyed_segments = segments.filter(col("head").isNotNull())
    heads = keyed_segments.groupBy("head").agg(
        F.count("*").alias("n_alike"), bool_and("repeated").alias("settled")
    )
    heads = store(heads.filter("n_alike > 1 AND NOT settled").drop("settled"))
    candidates = salted_join(keyed_segments, heads, "head", "n_alike", "text_id")
    contexts = store(_with_contexts(texts, candidates, config))
    n_buckets = contexts.count() // BUCKET_STRETCHES + 1
    is_skewed = col("n_alike") > CROWDED_STRETCHES
    return (
        _with_weight(segments.filter("repeated"), 1)
        .union(_mark_by_bucket_sort(contexts.filter(~is_skewed), n_buckets, config))
        .union(_mark_by_window_count(contexts.filter(is_skewed), config))
    )


def _with_weight(df: DataFrame, weight: int) -> DataFrame:
    return df.select("text_id", "first", "n_windows", lit(weight).alias("weight"))


def _build_segments(texts: DataFrame, config: ParsingConfig) -> DataFrame:
    """Split texts into segments, setting `repeated` where all windows are known duplicates."""
    schema = arrow_schema(STRETCHES)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, COLLAPSED_BYTES):
            data, offsets = config.spelled(block["text"])
            text_ids = block["text_id"].to_numpy()
            has_copies = block["n_copies"].to_numpy() > 1
            for first, count, anchor in _split_segments(data, offsets, config):
                head, is_duplicated, is_redundant = _hash_segment_heads(
                    data, first, count, anchor, config
                )
                text_idx = np.searchsorted(offsets, first, "right") - 1
                count = _merge_redundant_counts(first, count, is_redundant)
                position_cols = [
                    text_ids[text_idx],
                    first - offsets[text_idx],
                    count,
                    anchor - first,
                ]
                columns = [
                    *position_cols,
                    pa.array(head, mask=is_redundant),
                    is_duplicated | has_copies[text_idx],
                ]
                yield pa.record_batch(columns, schema).filter(count > 0)

    return texts.select("text_id", "n_copies", "text").mapInArrow(
        parse_batches, STRETCHES
    )


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, config: ParsingConfig
) -> Iterator[np.ndarray]:
    """Yield the first window, window count and anchor of a block's segments in bounded chunks."""
    start_limits = np.maximum(offsets[1:] - config.length + 1, offsets[:-1])
    buffer, n_buffered = [], 0
    for start in range(0, len(data) - config.length + 1, HASHED_WINDOWS):
        anchors = config.anchors(
            data[start : start + HASHED_WINDOWS + config.length - 1]
        )
        text_boundaries = offsets[
            slice(*np.searchsorted(offsets, [start, start + len(anchors)]))
        ]
        split_points = np.sort(
            np.concatenate((start + arrays.run_offsets(anchors), text_boundaries))
        )
        first = split_points[:-1]
        text_idx = np.searchsorted(offsets, first, "right") - 1
        count = np.minimum(split_points[1:], start_limits[text_idx]) - first
        anchor = start + anchors[first - start].astype(np.int64)
        buffer.append(np.stack([first, count, anchor])[:, count > 0])
        n_buffered += len(first)
        if n_buffered >= HASHED_WINDOWS:
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _hash_segment_heads(
    data: np.ndarray,
    first: np.ndarray,
    count: np.ndarray,
    anchor: np.ndarray,
    config: ParsingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's head hash and masks of the duplicated and redundant segments.

    Duplicates are detected within this chunk only. Every occurrence after the first is redundant.
    """
    view = memoryview(data)
    head_bytes = config.head_bytes
    hashes = [
        xxhash.xxh3_64_intdigest(view[pos : pos + head_bytes])
        for pos in anchor.tolist()
    ]
    heads = np.array(hashes, np.uint64).view(np.int64)
    _, group_ids, group_sizes = np.unique(
        heads, return_inverse=True, return_counts=True
    )
    is_duplicated, is_redundant = np.zeros((2, len(heads)), np.bool_)
    first_seen: dict[bytes, int] = {}
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    stops = first + count + config.length - 1
    for idx, start, stop in zip(
        candidates.tolist(), first[candidates].tolist(), stops[candidates].tolist()
    ):
        first_idx = first_seen.setdefault(bytes(view[start:stop]), idx)
        if first_idx != idx:
            is_duplicated[first_idx] = is_duplicated[idx] = is_redundant[idx] = True
    return heads, is_duplicated, is_redundant


def _merge_redundant_counts(
    first: np.ndarray, count: np.ndarray, is_redundant: np.ndarray
) -> np.ndarray:
    """Merge the window counts of adjacent redundant segments into the first segment of each run.

    This collapses periodic text into a single run.
    """
    is_adjacent = (
        is_redundant[1:] & is_redundant[:-1] & (first[1:] == first[:-1] + count[:-1])
    )
    run_starts = np.flatnonzero(np.append(True, ~is_adjacent)[: len(first)])
    merged = np.zeros_like(count)
    merged[run_starts] = arrays.segment_sums(count, np.append(run_starts, len(count)))
    return merged


def _with_contexts(
    texts: DataFrame, segments: DataFrame, config: ParsingConfig
) -> DataFrame:
    """Add a `context` column with the bytes covered by each segment's windows."""
    schema = arrow_schema(CONTEXTS)
    segment_list = collect_list(struct(*schema.names[:-1])).alias("stretches")

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            data, offsets = config.spelled(block["text"])
            block_segments = block["stretches"].flatten()
            counts = block["stretches"].value_lengths().to_numpy()
            starts = (
                np.repeat(offsets[:-1], counts)
                + block_segments.field("first").to_numpy()
            )
            stops = (
                starts
                + block_segments.field("n_windows").to_numpy()
                + config.length
                - 1
            )
            yield pa.record_batch(
                [
                    *block_segments.flatten(),
                    arrays.copy_byte_ranges(data, starts, stops),
                ],
                schema,
            )

    segments_by_text = (
        segments.groupBy("text_id").agg(segment_list).join(texts, "text_id")
    )
    return segments_by_text.select("text", "stretches").mapInArrow(
        extract_contexts, CONTEXTS
    )


def _mark_by_bucket_sort(
    contexts: DataFrame, n_buckets: int, config: ParsingConfig
) -> DataFrame:
    schema = arrow_schema(MARKS)

    def mark_bucket(bucket: pa.Table) -> pa.Table:
        anchor_offsets = bucket["lead"].to_numpy()
        counts = bucket["n_windows"].to_numpy()
        is_repeated = find_repeated_windows(
            bucket["context"].combine_chunks(), anchor_offsets, config
        )
        offsets = arrays.lengths_to_offsets(counts)
        runs = np.union1d(arrays.run_offsets(is_repeated), offsets)
        starts = runs[:-1][is_repeated[runs[:-1]]]
        lengths = np.diff(runs)[is_repeated[runs[:-1]]]
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        first = bucket["first"].to_numpy()[row_idx] + starts - offsets[row_idx]
        text_ids = bucket["text_id"].to_numpy()[row_idx]
        return pa.table(
            [text_ids, first, lengths, np.ones_like(row_idx)], schema=schema
        )

    buckets = contexts.withColumn("bucket", pmod("head", lit(n_buckets)))
    return buckets.groupBy("bucket").applyInArrow(mark_bucket, MARKS)


def _mark_by_window_count(contexts: DataFrame, config: ParsingConfig) -> DataFrame:
    """Mark whole segments as repeated, then cancel out unique windows with a negative weight.

    Identical contexts, and then identical windows, are aggregated map-side before the shuffle.
    A unique window has exactly one position, which avoids joining back on a hot key.
    """

    def deduplicate(df: DataFrame, key: str) -> DataFrame:
        is_repeated = ((F.count("*") > 1) | bool_or("repeated")).alias("repeated")
        position_cols = (
            F.min(name).alias(name) for name in ("text_id", "first", "n_windows")
        )
        return df.groupBy(key).agg(is_repeated, *position_cols)

    shifts = explode(sequence(lit(0), col("n_windows") - 1))
    window = substring("context", col("shift") + 1, config.length)
    windows = deduplicate(contexts, "context").withColumn("shift", shifts)
    windows = windows.withColumns(
        {
            "window": digest(window),
            "first": col("first") + col("shift"),
            "n_windows": lit(1),
        }
    )
    unique_windows = deduplicate(windows, "window").filter("NOT repeated")
    return _with_weight(contexts, 1).union(_with_weight(unique_windows, -1))


def _covered_spans(marks: Column, length: int) -> Column:
    """Merge the repeated windows of each text into maximal spans."""

    @arrow_udf(SPANS)
    def merge_marks(mark_lists: pa.Array) -> pa.Array:
        first, count, weight = (
            field.to_numpy() for field in mark_lists.flatten().flatten()
        )
        # Offset each text into a disjoint range so one sweep-line pass handles the whole batch.
        first = first + np.repeat(
            np.arange(len(mark_lists)) << 33, mark_lists.value_lengths().to_numpy()
        )
        points, point_idx = np.unique(
            np.append(first, first + count), return_inverse=True
        )
        depth = np.cumsum(np.bincount(point_idx, np.append(weight, -weight)))
        starts = points[:-1][depth[:-1] > 0]
        stops = points[1:][depth[:-1] > 0] + length - 1
        has_gap = np.ones(len(starts) + 1, np.bool_)
        has_gap[1:-1] = starts[1:] > stops[:-1]
        starts = starts[has_gap[:-1]]
        stops = stops[has_gap[1:]]
        offsets = np.searchsorted(starts >> 33, np.arange(len(mark_lists) + 1))
        pairs = pa.record_batch(
            {"start": starts.astype(np.int32), "stop": stops.astype(np.int32)}
        )
        return pa.ListArray.from_arrays(offsets, pairs.to_struct_array())

    return merge_marks(marks)


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove spans from a text, returning a struct of the removed `spans` and the `kept` bytes."""
    result_ddl = f"spans {SPANS}, kept binary"
    result_type = pa.struct(arrow_schema(result_ddl))

    def remove_from_text(
        data: bytes, text_spans: list[dict[str, int]] | None
    ) -> tuple[list, bytes]:
        bounds = [0]
        for span in text_spans or ():
            start, stop = span["start"], span["stop"]
            while whole_characters and start > 0 and data[start] & 0xC0 == 0x80:
                start -= 1
            while whole_characters and stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop += 1
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = stop
            else:
                bounds += [start, stop]
        bounds.append(len(data))
        remaining_bytes = b"".join(
            data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        return list(zip(bounds[1::2], bounds[2::2])), remaining_bytes

    @arrow_udf(result_ddl)
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()),
            result_type,
            size=len(texts),
        )

    return remove_from_batch(text, spans)
