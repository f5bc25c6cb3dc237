"""Test that larger inputs increase task count rather than task size, without changing results."""

import uuid
from contextlib import ExitStack, contextmanager

import pyarrow.parquet as pq
import pytest

from candlemill import partitioning
from candlemill.plans.history import open_history
from candlemill.queries import catalog
from candlemill.workspace import overriding
from tests.support import (
    assert_same_rows,
    bar_rows,
    make_bars_df,
    random_walk,
)

QUERIES = [
    "scale_features",
    "trade_level_indicators",
    "indicator_backfill",
    "scale_with_train_bounds",
    "feature_label_correlation",
    "sample_yield",
    "latest_input_windows",
    "trades_to_features",
]


@contextmanager
def counting_tasks(spark):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    tracker = spark.sparkContext.statusTracker()
    tag = uuid.uuid4().hex
    task_counts = []
    spark.sparkContext.addJobTag(tag)
    try:
        yield task_counts
    finally:
        spark.sparkContext.removeJobTag(tag)
    job_ids = spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = (
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts.extend(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


@pytest.mark.parametrize("name", QUERIES)
def test_task_count_scales_with_input_size(spark, awkward_tables, monkeypatch, name):
    expected = catalog()[name](spark, awkward_tables).toArrow()
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(partitioning, "TASK_BYTES", 1)
    monkeypatch.setattr(partitioning, "MAX_TASKS", n_tasks)
    with counting_tasks(spark) as task_counts:
        actual = catalog()[name](spark, awkward_tables).toArrow()
    assert max(task_counts) >= n_tasks
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("chosen", "used"), [("1g", 8 << 20), ("16k", 16 << 10)])
def test_small_tasks_caps_partition_size_and_restores_it_on_exit(spark, chosen, used):
    with overriding(spark, partitioning.PARTITION_BYTES, chosen):
        with partitioning.small_tasks(spark.range(1)):
            assert spark.conf.get(partitioning.PARTITION_BYTES) == str(used)
        assert spark.conf.get(partitioning.PARTITION_BYTES) == chosen


@pytest.mark.parametrize("chosen", [None, "1g"])
def test_overlapping_overrides_restore_original_scan_size(spark, chosen):
    session = spark.newSession()
    key = partitioning.SCAN_BYTES
    if chosen:
        session.conf.set(key, chosen)
    with ExitStack() as first_override:
        first_override.enter_context(overriding(session, key, "4m"))
        with overriding(session, key, "2m"):
            first_override.close()
            active_value = session.conf.get(key, None)
    assert (active_value, session.conf.get(key, None)) == ("2m", chosen)


def test_large_monthly_history_partition_is_sorted_in_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    rows = [row for i in range(400) for row in bar_rows(f"S{i}", random_walk(20, i))]
    bars_df = make_bars_df(spark, rows).repartition(16)
    monkeypatch.setattr(partitioning, "SHUFFLED_TASK_BYTES", 16 << 10)
    with overriding(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    ):
        history_df = open_history(str(tmp_path), bars_df).read()
    assert len(history_df.inputFiles()) >= 8
    assert_same_rows(history_df.select(bars_df.columns), bars_df)
