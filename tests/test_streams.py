"""Test that streaming matches batch results regardless of delivery order, batching or restarts."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from candlemill.operators.indicators import usable_features
from candlemill.plans.history import open_history
from candlemill.sources.landing import (
    list_empty_uploads,
    read_nonempty_uploads,
)
from candlemill.sources.tables import read_bars, read_table_stream, read_table
from tests.support import (
    csv_body,
    day,
    append_input_file,
    put_file,
    stopping_at,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def history(spark, awkward_tables, tmp_path):
    return open_history(str(tmp_path / "history"), read_bars(spark, awkward_tables))


@pytest.fixture
def play(spark, awkward_tables, tmp_path):
    """Return a function that streams a table to a job in two randomly ordered batches.

    The job restarts between batches. The second file is backdated 30 days to simulate a restore.
    If `stop_at` is set, the second batch fails while writing to that table and is then replayed.
    """

    def stream_in_batches(table_name, start_query, stop_at=None):
        source = pq.read_table(Path(awkward_tables) / f"{table_name}.parquet")
        rows = sorted((tuple(row.values()) for row in source.to_pylist()), key=repr)
        random.Random(0).shuffle(rows)

        def run_to_completion():
            start_query(
                read_table_stream(spark, str(tmp_path), table_name)
            ).awaitTermination()

        append_input_file(tmp_path, table_name, rows[::2])
        run_to_completion()
        append_input_file(tmp_path, table_name, rows[1::2], days_old=30)
        if stop_at:
            with stopping_at(stop_at):
                run_to_completion()
        run_to_completion()

    return stream_in_batches


def test_file_written_after_listing_is_not_reported_as_empty(spark, tmp_path):
    put_file(tmp_path / "raw_EMPTY.csv", "")
    put_file(tmp_path / "raw_FILLED.csv", "")
    nonempty_df = read_nonempty_uploads(spark, str(tmp_path))
    put_file(tmp_path / "raw_FILLED.csv", csv_body("FILLED", [1.0]))
    empty_uploads_df = list_empty_uploads(nonempty_df, str(tmp_path))
    assert empty_uploads_df.select("object_key").collect() == [
        ("landing/raw_EMPTY.csv",)
    ]


def test_live_read_skips_file_deleted_after_listing(spark, tmp_path):
    for symbol in ("GONE", "KEPT"):
        put_file(tmp_path / f"raw_{symbol}.csv", csv_body(symbol, [1.0]))
    nonempty_df = read_nonempty_uploads(spark, str(tmp_path), live=True)
    (tmp_path / "raw_GONE.csv").unlink()
    uploads_df = nonempty_df.union(list_empty_uploads(nonempty_df, str(tmp_path)))
    assert [row.object_key for row in uploads_df.collect()] == ["landing/raw_KEPT.csv"]
