import zlib
from collections import Counter
from itertools import accumulate, groupby

import pytest

from candlemill.llm.sharding import assign_shards, write_shards
from candlemill.workspace import setting
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def shard_sequentially(rows, n_shards):
    doc_stats = [
        (i, len(data) + 1, zlib.crc32(data))
        for i, text in rows
        for data in [(text or "").encode()]
    ]
    doc_stats.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    end_offsets = list(accumulate(size for _, size, _ in doc_stats))
    shards = [
        (2 * end - row[1]) * n_shards // (2 * end_offsets[-1])
        for row, end in zip(doc_stats, end_offsets)
    ]
    return Counter(
        (*row, shard, slot)
        for shard, members in groupby(zip(shards, doc_stats), key=lambda pair: pair[0])
        for slot, (_, row) in enumerate(members)
    )


@pytest.mark.parametrize(
    "rows",
    [
        with_edge_case_rows([random_text(seed, seed % 70) for seed in range(400)]),
        [(7, "the same")] * 300 + [(8, random_text(1, 50_000)), (9, "last")],
        [(1, None)],
        [],
    ],
    ids=["odd", "hot_and_long", "single", "empty"],
)
def test_shard_assignment_matches_sequential_reference(spark, rows):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sharded_df = assign_shards(make_documents_df(spark, rows), 16)
    assert row_multiset(
        sharded_df, "doc_id", "size", "text_crc32", "shard", "slot"
    ) == shard_sequentially(rows, 16)


def test_written_shards_are_balanced_and_contain_all_documents(spark, tmp_path):
    rows = [(seed, random_text(seed, 5 + seed % 40)) for seed in range(500)]
    sharded_df = assign_shards(
        make_documents_df(spark, rows), 4, keep=["doc_id", "text", "size"]
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "text") == Counter(rows)
    shard_sizes = [
        size for _, size in written_df.groupBy("shard").sum("size").collect()
    ]
    max_doc_size = max(len(text) for _, text in rows) + 1
    assert len(shard_sizes) == 4 and all(
        abs(size - sum(shard_sizes) / 4) <= max_doc_size for size in shard_sizes
    )
