"""Streaming jobs driven by the object store's arrival notifications.

Notifications can be duplicated or arbitrarily late, so no watermark could bound streaming state.
The queries are therefore stateless: processed notifications are stored in Parquet, partitioned by
their file's run date, and each micro-batch reads only the partitions it references.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.object_keys import (
    parse_folder_date,
    parent_folder,
    trusted_key,
)
from candlemill.operators.arrivals import (
    DEFAULT_BUCKET,
    NOTIFICATION_KEY,
    summarize_by_folder,
    get_landing_notifications,
    summarize_by_object,
)
from candlemill.partitioning import small_tasks
from candlemill.plans.cleaning import write_trusted
from candlemill.schemas import (
    BIGINT,
    DATE,
    FAILED,
    INT,
    OK,
    STRING,
    TIMESTAMP,
    schema_of,
)
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.landing import latest_uploads
from candlemill.sources.snapshot_csv import validate_uploads
from candlemill.sources.trusted import BY_RUN, TrustedZone
from candlemill.streaming.batches import StreamRun
from candlemill.workspace import cached

OUTCOMES_SCHEMA = schema_of(
    object_key=STRING,
    n_notices=BIGINT,
    status=INT,
    reason=STRING,
    trusted_key=STRING,
    n_feature_rows=BIGINT,
)
SENT_RANGE_SCHEMA = schema_of(first_sent_at=TIMESTAMP, last_sent_at=TIMESTAMP)
NOTIFICATIONS_SCHEMA = schema_of(
    folder=STRING,
    object_key=STRING,
    event_id=BIGINT,
    record_idx=INT,
    sent_at=TIMESTAMP,
    snapshot_date=DATE,
)
PROGRESS_SCHEMA = schema_of(
    schema_of(folder=STRING, n_notices=BIGINT, n_files=BIGINT), SENT_RANGE_SCHEMA
)


def arrival_outcome_table(zone: TrustedZone) -> KeyedTable:
    """Return the table holding the latest processing outcome for each notified object key."""
    return KeyedTable(
        zone.spark, f"{zone.folder}/arrivals", OUTCOMES_SCHEMA, ("object_key",)
    )


def handle_arrivals(
    events: DataFrame,
    fetch_uploads: Callable[[DataFrame], DataFrame],
    zone: TrustedZone,
    run: StreamRun,
    bucket: str = DEFAULT_BUCKET,
    normalize_key: Callable[[Column], Column] = lambda key: key,
) -> StreamingQuery:
    """Start or resume a query that cleans every object referenced by a notification.

    `fetch_uploads` returns the uploads for a batch's keys, e.g. via `filter_uploads_by_keys` for a
    table or `fetch_landing_files` for a directory. `normalize_key` maps a notification's key to
    the fetched upload's key; use `stable_key` with `fetch_landing_files`. Malformed events,
    missing objects and invalid files do not block the others.
    """
    notification_table = _notification_table(zone.spark, zone.folder)

    def process_arrivals(batch: DataFrame) -> None:
        normalized = batch.withColumn("object_key", normalize_key(col("object_key")))
        keys = _upsert_notifications(notification_table, normalized).select(
            "folder", "object_key", *BY_RUN
        )
        uploads = latest_uploads(fetch_uploads(keys))
        with small_tasks(uploads), cached(validate_uploads(uploads)) as status:
            features = write_trusted(uploads, status, zone)
            stored_status = zone.status.upsert(status)
        notification_summary = summarize_by_object(notification_table.lookup(keys))
        arrival_outcome_table(zone).upsert(
            _build_outcomes(notification_summary, stored_status, features)
        )

    return run.start(get_landing_notifications(events, bucket), process_arrivals)


def _notification_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/notices",
        NOTIFICATIONS_SCHEMA,
        ("folder", *NOTIFICATION_KEY),
        BY_RUN,
    )


def _upsert_notifications(
    notification_table: KeyedTable, notifications: DataFrame
) -> DataFrame:
    """Upsert a batch of notifications. This is idempotent for duplicates and replays."""
    key = col("object_key")
    derived_columns = {
        "folder": parent_folder(key),
        "snapshot_date": parse_folder_date(key),
    }
    return notification_table.upsert(
        notifications.distinct().withColumns(derived_columns)
    )


def _build_outcomes(
    notification_summary: DataFrame, status: DataFrame, features: DataFrame
) -> DataFrame:
    is_published = col("status") == OK
    return (
        notification_summary.join(status, "object_key", "left")
        .join(features.groupBy("object_key").count(), "object_key", "left")
        .select(
            "object_key",
            "n_notices",
            coalesce("status", lit(FAILED)).alias("status"),
            when(isnull("status"), "missing").otherwise(col("reason")).alias("reason"),
            when(is_published, trusted_key(col("object_key"))).alias("trusted_key"),
            when(is_published, coalesce("count", lit(0))).alias("n_feature_rows"),
        )
    )


def run_progress_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of notification and distinct file counts and times per landing folder."""
    return KeyedTable(spark, f"{folder}/runs", PROGRESS_SCHEMA, ("folder",))


def track_run_progress(
    events: DataFrame, folder: str, run: StreamRun, bucket: str = DEFAULT_BUCKET
) -> StreamingQuery:
    """Start or resume a query that keeps `run_progress_table` up to date.

    Counts are pre-aggregated by file to avoid skew on the one folder currently receiving uploads.
    """
    notification_table = _notification_table(events.sparkSession, folder)

    def update_progress(batch: DataFrame) -> None:
        notifications = notification_table.lookup(
            _upsert_notifications(notification_table, batch)
            .select("folder", *BY_RUN)
            .distinct()
        )
        run_progress_table(notification_table.spark, folder).upsert(
            summarize_by_folder(summarize_by_object(notifications))
        )

    return run.start(get_landing_notifications(events, bucket), update_progress)
