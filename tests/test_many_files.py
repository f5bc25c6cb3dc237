"""Test that jobs on the landing and trusted zones scale to large numbers of files."""

import re

import pytest
from candlemill.sources.landing import read_landing
from candlemill.workspace import overriding, setting
from tests.support import csv_body, day, put_file, random_walk, table

RUN_DATE = day("2024-07-01")
CLOSES = random_walk(40, 1)


@pytest.fixture
def shuffled_columns(spark, capsys):
    """Yield a function that returns a plan's shuffled columns, with auto-broadcast disabled."""

    def get_shuffled_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield get_shuffled_columns


@pytest.fixture
def n_large_files(spark, tmp_path, monkeypatch):
    """Create landing files that each reach the target task size, and yield the file count."""
    n_files = 4 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        put_file(tmp_path / f"landing/01-07-2024/raw_{i}.csv", csv_body("A", CLOSES))
    monkeypatch.setattr(
        "candlemill.partitioning.TASK_BYTES", len(csv_body("A", CLOSES))
    )
    monkeypatch.setattr("candlemill.partitioning.SHUFFLED_TASK_BYTES", 1)
    with (
        overriding(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        ),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield n_files


def test_small_files_are_packed_into_partitions_by_size(spark, tmp_path, monkeypatch):
    body = csv_body("A", CLOSES[:1])
    n_tasks = spark.sparkContext.defaultParallelism + 1
    for i in range(100 * n_tasks):
        put_file(tmp_path / f"01-07-2024/raw_{i}.csv", body)
    monkeypatch.setattr("candlemill.partitioning.TASK_BYTES", 100 * len(body))
    uploads_df = read_landing(spark, str(tmp_path)).selectExpr(
        "spark_partition_id() AS task", "body"
    )
    partition_ids, bodies = zip(*uploads_df.collect(), strict=True)
    assert (len(set(partition_ids)), bodies) == (n_tasks, (body,) * 100 * n_tasks)
