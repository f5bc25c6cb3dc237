"""Tests for KeyedTable upserts, failure recovery and compaction."""

import random
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error

from candlemill.schemas import INT, STRING, schema_of
from candlemill.sources import commit_log
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.tables import create_small_df, write_table

SCHEMA = schema_of(key=STRING, value=INT)


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ("key",), max_changes=3)


def make_df(table, *rows):
    return create_small_df(table.spark, rows, SCHEMA)


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_table_without_commits_is_empty(stored):
    assert not stored.exists()
    assert stored.read().dtypes == [("key", "string"), ("value", "int")]
    assert read_sorted_rows(stored) == []


def test_replace_overwrites_all_rows_for_a_key(stored):
    stored.upsert(make_df(stored, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    snapshot_df = stored.read()
    written_df = stored.replace(
        make_df(stored, ("a", 0), ("b", 0)), make_df(stored, ("a", 5), ("d", 6))
    )

    assert read_sorted_rows(stored) == [("a", 5), ("c", 4), ("d", 6)]
    assert sorted(written_df.collect()) == [("a", 5), ("d", 6)]
    assert snapshot_df.count() == 4


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(stored):
    stored.overwrite(make_df(stored, ("a", 1)))
    failing_df = make_df(stored, ("a", 2)).withColumn(
        "value", raise_error("stopped").cast(INT)
    )
    with pytest.raises(Exception, match="stopped"):
        stored.upsert(failing_df)
    assert read_sorted_rows(stored) == [("a", 1)]

    stored.upsert(make_df(stored, ("a", 2)))
    assert read_sorted_rows(stored) == [("a", 2)]


def test_files_without_success_marker_are_ignored(stored):
    stored.overwrite(make_df(stored, ("a", 1)))
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_df(stored, ("a", 9)).write.options(**options).parquet(
        f"{stored.path}/commit=2/kind=full"
    )
    stored.upsert(make_df(stored, ("b", 2)))
    assert read_sorted_rows(stored) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    "untouched, kinds, superseded",
    [(0, {"kind=full"}, 4), (50_000, {"kind=full", "kind=folded"}, 3)],
)
def test_compaction_rewrites_table_only_for_large_changes(
    stored, untouched, kinds, superseded
):
    untouched_df = stored.spark.range(untouched).selectExpr("string(id)", "0")
    stored.overwrite(make_df(stored, ("a", 1), ("b", 1), ("c", 1)).union(untouched_df))
    stored.upsert(make_df(stored, ("a", 2), ("b", 2)), delete_where=col("key") == "a")
    stored.upsert(make_df(stored, ("a", 3), ("c", 3)))
    assert stored.superseded_folders() == []
    stored.upsert(make_df(stored, ("c", 4)), delete_where=lit(True))

    assert read_sorted_rows(stored)[untouched:] == [("a", 3), ("b", 2)]
    assert {Path(file).parent.name for file in stored.read().inputFiles()} == kinds
    assert len(stored.superseded_folders()) == superseded
    stored.upsert(make_df(stored, ("b", 5)))
    assert read_sorted_rows(stored)[untouched:] == [("a", 3), ("b", 5)]


def test_partitioned_table_matches_reference_dict(stored):
    stored = replace(stored, partition_by=("value",), max_changes=2)
    rng = random.Random(0)
    stored.overwrite(
        stored.spark.range(50_000).selectExpr("string(id) AS key", "0 AS value")
    )
    expected = {}
    for step in range(7):
        keys = rng.sample("abcde", step % 4)
        updates = {key: rng.choice([None, 1, 2]) for key in keys[1:]}
        stored.replace(
            make_df(stored, *((key, 0) for key in keys)),
            make_df(stored, *updates.items()),
        )
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | updates
        assert sorted(stored.read().filter("key >= 'a'").collect()) == sorted(
            expected.items()
        )


def test_later_concurrent_commit_fails_and_leaves_table_unchanged(stored):
    stored.overwrite(make_df(stored, ("a", 1)))

    def write_with_concurrent_commit(*args, **kwargs):
        with mock.patch("candlemill.sources.keyed_table.write_table", write_table):
            stored.upsert(make_df(stored, ("b", 2)))
        return write_table(*args, **kwargs)

    with (
        mock.patch(
            "candlemill.sources.keyed_table.write_table", write_with_concurrent_commit
        ),
        pytest.raises(commit_log.ConcurrentWriteError),
    ):
        stored.upsert(make_df(stored, ("a", 9)))
    assert read_sorted_rows(stored) == [("a", 1), ("b", 2)]


def test_latest_version_lookup_uses_few_existence_checks(spark, tmp_path):
    for version in range(1, 3001):
        (tmp_path / str(version)).write_text(f"entry-{version}")
    with mock.patch.object(commit_log, "exists", wraps=commit_log.exists) as exists_spy:
        assert commit_log.CommitLog(spark, str(tmp_path)).latest() == (
            3000,
            ["entry-3000"],
        )
    assert exists_spy.call_count <= 24
