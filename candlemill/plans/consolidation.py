"""Incremental consolidation of overlapping snapshots into one history, in any arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from candlemill.operators.lookup import filter_by_keys
from candlemill.operators.snapshots import as_sightings, consolidate, usable_files
from candlemill.schemas import (
    BAR_KEY_SCHEMA,
    BAR_VALUES_SCHEMA,
    BIGINT,
    BOOLEAN,
    DATE,
    schema_of,
)
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.landing import latest_uploads, filter_uploads_by_keys
from candlemill.sources.snapshot_csv import (
    FILE_SCHEMA,
    UPLOAD_KEY,
    parse_bars,
    validate_uploads,
)
from candlemill.workspace import cached

MERGE_LOG_SCHEMA = schema_of(FILE_SCHEMA, merged=BOOLEAN)
SNAPSHOT_BARS_SCHEMA = schema_of(FILE_SCHEMA, BAR_VALUES_SCHEMA, date=DATE)
CONSOLIDATED_SCHEMA = schema_of(
    BAR_KEY_SCHEMA,
    BAR_VALUES_SCHEMA,
    snapshot_date=DATE,
    first_seen=DATE,
    n_files=BIGINT,
    upload_id=BIGINT,
)


@dataclass(frozen=True)
class SnapshotHistory:
    """A folder containing the consolidated `bars`, their source `snapshots` and the `merges` log."""

    spark: SparkSession
    folder: str

    @property
    def bars(self) -> KeyedTable:
        """Deduplicated bars, each taken from the latest snapshot that contains it."""
        return KeyedTable(
            self.spark, f"{self.folder}/bars", CONSOLIDATED_SCHEMA, ("symbol",)
        )

    @property
    def snapshots(self) -> KeyedTable:
        """The bars of every merged file, from which a symbol can be rebuilt."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/snapshots",
            SNAPSHOT_BARS_SCHEMA,
            ("object_key",),
        )

    @property
    def merges(self) -> KeyedTable:
        """The log of uploads whose merge has started, with a completion flag for each."""
        return KeyedTable(
            self.spark, f"{self.folder}/merges", MERGE_LOG_SCHEMA, UPLOAD_KEY
        )


def consolidate_snapshots(uploads: DataFrame, history: SnapshotHistory) -> None:
    """Upsert unmerged uploads. Reprocessing a merged or superseded upload is a no-op.

    New files are merged into their symbol's stored bars. Changes from an overwritten file or an
    interrupted merge cannot be rolled back, so those symbols are rebuilt from the stored snapshots.
    """
    merge_log = history.merges.read()
    pending = latest_uploads(
        _find_unmerged_uploads(uploads, merge_log)
        if history.merges.exists()
        else uploads
    )
    with cached(validate_uploads(pending)) as status:
        history.merges.upsert(status.withColumn("merged", lit(False)))
        with cached(
            parse_bars(pending, usable_files(status)).select(SNAPSHOT_BARS_SCHEMA.names)
        ) as bars:
            history.snapshots.replace(status, bars)
            reprocessed = merge_log.join(status, "object_key", "left_semi")
            _update_symbols(
                history,
                bars,
                _distinct_symbols(usable_files(status)),
                _distinct_symbols(reprocessed),
            )
        history.merges.upsert(status.withColumn("merged", lit(True)))


def _find_unmerged_uploads(uploads: DataFrame, merge_log: DataFrame) -> DataFrame:
    incoming = uploads.groupBy("object_key").agg(F.max("upload_id").alias("upload_id"))
    logged = merge_log.groupBy("object_key").agg(
        F.max(struct("upload_id", "merged")).alias("last")
    )
    is_newer = isnull("last") | (col("upload_id") > col("last.upload_id"))
    was_interrupted = (col("upload_id") == col("last.upload_id")) & ~col("last.merged")
    pending = incoming.join(logged, "object_key", "left").filter(
        is_newer | was_interrupted
    )
    return filter_uploads_by_keys(uploads, pending)


def _distinct_symbols(files: DataFrame) -> DataFrame:
    return files.select("symbol").dropna().distinct()


def _update_symbols(
    history: SnapshotHistory,
    new_bars: DataFrame,
    affected_symbols: DataFrame,
    stale_symbols: DataFrame,
) -> None:
    """Merge new bars for `affected_symbols` and rebuild `stale_symbols` in a single commit."""
    stored = history.bars.lookup(affected_symbols)
    extended = stored.unionByName(as_sightings(new_bars)).join(
        stale_symbols, "symbol", "left_anti"
    )
    rebuilt = as_sightings(filter_by_keys(history.snapshots.read(), stale_symbols))
    history.bars.replace(stale_symbols, consolidate(extended.unionByName(rebuilt)))
