"""Merge-on-read Parquet tables with keyed upserts whose cost scales with the size of the change.

    <path>/commit=4/attempt=.../kind=full/      full snapshot as of that commit
    <path>/commit=5/attempt=.../kind=changes/   upserted rows, and tombstones for deleted keys
    <path>/commit=9/attempt=.../kind=folded/    compacted changes since the last full commit
    <path>/_log/9                               manifest of the folders that make up version 9

Every write is a plain Parquet write to a new folder and becomes visible once recorded in the log.
Files are immutable, so a failed job leaves the table unchanged and readers never see partial
writes. Concurrency control is optimistic: if two writes overlap, the one that finishes last fails.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from candlemill.operators.lookup import build_isin_filter, build_range_filter
from candlemill.schemas import BIGINT, BOOLEAN, DATE, STRING, schema_of
from candlemill.sources.commit_log import CommitLog
from candlemill.sources.paths import glob, total_size_bytes
from candlemill.sources.tables import (
    limit_listing_parallelism,
    create_empty_df,
    write_table,
)

# Rewrite the whole table only once its changes reach this fraction of the last full commit's size.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A persisted table in which all rows with the same `keys` values are replaced together.

    Readers merge the changes into the last full commit. To limit the change folders they open, a
    write that reaches `max_changes` of them triggers compaction. `by_month_of` names a date key
    column used to partition full commits by month. With `many_rows_per_key`, readers first compare
    only the key columns, then join just the commits that contain a superseded key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    max_changes: int = 30
    by_month_of: str | None = None
    many_rows_per_key: bool = False

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._current(self._live_folders(), lambda df: df)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching `lookup_df`, which has some or all of the key columns.

        Before versions are compared, files are pruned by the first join key, by month, and by any
        partition columns in `lookup_df`. Those columns must be functionally dependent on the keys.
        """
        join_keys = [name for name in self.keys if name in lookup_df.columns]
        predicate, lookup_df = build_range_filter(
            lookup_df, join_keys[0]
        ), self._with_month(lookup_df)
        for name in self._partitions("full"):
            if name in lookup_df.columns:
                predicate &= build_isin_filter(lookup_df, name)
        return self._current(
            self._live_folders(),
            lambda df: df.filter(predicate).join(lookup_df, join_keys, "left_semi"),
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`. Like all writes, reads back and returns what it wrote."""
        return self._commit(
            "full", df.selectExpr(*self.schema.names), *self._log.latest()
        )

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> DataFrame:
        """Upsert `df` by key. Rows matching `delete_where` only delete their key's stored rows."""
        changes = df.withColumn(
            "deleted", lit(False) if delete_where is None else delete_where
        )
        changes = changes.selectExpr(*self.schema.names, "deleted")
        version, manifest = self._log.latest()
        if not manifest:
            return self._commit(
                "full", changes.filter("NOT deleted").drop("deleted"), version, manifest
            )
        written = self._commit("changes", changes, version, manifest)
        if len(manifest) >= self.max_changes:
            self._tidy_up()
        return written.filter("NOT deleted").drop("deleted")

    def replace(self, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Upsert `df` and, in the same commit, delete any of `keys` that have no rows in `df`."""
        partition_cols = [name for name in self.partition_by if name in keys.columns]
        tombstones = keys.select(
            *self.keys, *partition_cols, lit(True).alias("deleted")
        )
        upserts = df.withColumn("deleted", lit(False))
        return self.upsert(
            upserts.unionByName(tombstones, allowMissingColumns=True), col("deleted")
        )

    def superseded_folders(self) -> list[str]:
        """List the commit folders that new readers no longer need, for a retention job to delete."""
        active_commits = set(map(_parse_commit_number, self._live_folders()))
        obsolete_commits = set(range(max(active_commits, default=0))) - active_commits
        folders = glob(self.spark, f"{self.path}/commit=*")
        return [
            folder
            for folder in folders
            if _parse_commit_number(folder) in obsolete_commits
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_log")

    def _live_folders(self, manifest: list[str] | None = None) -> list[str]:
        """Return the last full commit's folder, followed by the subsequent change folders."""
        return [f"{self.path}/{name}" for name in manifest or self._log.latest()[1]]

    def _current(
        self, folders: list[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = filter_fn(self._read(folders[:1]))
        if folders[1:]:
            changes = filter_fn(self._read(folders[1:]))
            df = self._not_replaced(
                df.unionByName(changes.filter("NOT deleted")), changes
            )
        return df.selectExpr(*self.schema.names)

    def _read(self, folders: list[str]) -> DataFrame:
        month_field = {"month": DATE} if self.by_month_of else {}
        schema = schema_of(
            self.schema, deleted=BOOLEAN, commit=BIGINT, attempt=STRING, **month_field
        )
        with limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        return df.drop("attempt", "kind")

    def _not_replaced(self, versions: DataFrame, changes: DataFrame) -> DataFrame:
        latest_commits = changes.groupBy(*self.keys).agg(
            F.max("commit").alias("newest")
        )

        def filter_latest(df: DataFrame) -> DataFrame:
            joined = df.join(latest_commits, list(self.keys), "left")
            return joined.filter("newest IS NULL OR commit = newest").drop(
                "commit", "newest"
            )

        if not self.many_rows_per_key:
            return filter_latest(versions)
        key_commits = (
            versions.select(*self.keys, "commit")
            .distinct()
            .join(latest_commits, list(self.keys))
        )
        has_stale_keys = build_isin_filter(
            key_commits.filter("commit < newest"), "commit"
        )
        unaffected = versions.filter(~has_stale_keys).drop("commit")
        return unaffected.unionByName(filter_latest(versions.filter(has_stale_keys)))

    def _tidy_up(self) -> None:
        version, manifest = self._log.latest()
        base_folder, *change_folders = self._live_folders(manifest)
        if total_size_bytes(
            self.spark, change_folders
        ) >= COMPACTION_RATIO * total_size_bytes(self.spark, [base_folder]):
            kind, df = "full", self.read()
        else:
            changes = self._read(change_folders)
            kind = "folded"
            df = self._not_replaced(changes, changes)
        # Sort by key so that lookups can skip most files.
        self._commit(
            kind, df.orderBy(*self.partition_by, *self.keys), version, manifest
        )

    def _with_month(self, df: DataFrame) -> DataFrame:
        if self.by_month_of not in df.columns:
            return df
        return df.withColumn("month", trunc(self.by_month_of, "month"))

    def _partitions(self, kind: str) -> tuple[str, ...]:
        by_month = self.by_month_of and kind == "full"
        return (*self.partition_by, "month") if by_month else self.partition_by

    def _commit(
        self, kind: str, df: DataFrame, version: int, manifest: list[str]
    ) -> DataFrame:
        df = self._with_month(df)
        partition_cols = self._partitions(kind)
        if "month" in partition_cols:
            df = df.hint("rebalance", "month").sortWithinPartitions(
                *partition_cols, *self.keys
            )
        folder = f"commit={version + 1}/attempt={uuid.uuid4().hex}/kind={kind}"
        written = write_table(
            df, f"{self.path}/{folder}", partition_cols, mode="errorifexists"
        )
        retained_by_kind = {"full": [], "folded": manifest[:1], "changes": manifest}
        self._log.append(version + 1, [*retained_by_kind[kind], folder])
        return written.drop("month") if self.by_month_of else written


def _parse_commit_number(path: str) -> int:
    return int(re.findall(r"/commit=(\d+)", path)[-1])
