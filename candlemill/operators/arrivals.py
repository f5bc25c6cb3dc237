"""Parse object-store notifications and reconcile them with uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get_json_object,
    isnull,
    json_array_length,
    lit,
    posexplode,
    try_parse_json,
    when,
)

from candlemill.functions.object_keys import decode_key, parent_folder, is_landing_csv

DEFAULT_BUCKET = "prices"
CREATED_EVENT_PREFIX = "ObjectCreated:"
NOTIFICATION_KEY = ("object_key", "event_id", "record_idx")

# Parse records as strings first, so a malformed record does not affect the rest of the payload.
PAYLOAD_SCHEMA = "struct<Records: array<string>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_arrival_records(events: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Explode batch or streaming events into one row per record, without deduplicating.

    `triggers` is true if the record reports a new landing file in `bucket`.
    """
    records = posexplode(_parse_records(col("payload"))).alias("record_idx", "record")
    is_new_landing_file = (
        (col("bucket") == bucket)
        & col("event_name").startswith(CREATED_EVENT_PREFIX)
        & is_landing_csv(col("object_key"))
    )
    return (
        events.select("event_id", "sent_at", records)
        .select(
            "event_id",
            "record_idx",
            "sent_at",
            get_json_object("record", "$.eventName").alias("event_name"),
            get_json_object("record", "$.s3.bucket.name").alias("bucket"),
            decode_key(get_json_object("record", "$.s3.object.key")).alias(
                "object_key"
            ),
        )
        .withColumn("triggers", coalesce(is_new_landing_file, lit(False)))
    )


def build_arrival_log(events: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Deduplicate a batch of events and parse their records."""
    return parse_arrival_records(events.distinct(), bucket)


def find_malformed_events(events: DataFrame) -> DataFrame:
    """Return events that yield no records, with a `problem`: 'empty', 'invalid' or 'no_records'."""
    payload = col("payload")
    problem = (
        when(payload.isNull() | payload.rlike(r"\A\s*\z"), "empty")
        .when(
            ~_is_single_json_value(payload) | try_parse_json(payload).isNull(),
            "invalid",
        )
        .otherwise("no_records")
    )
    has_no_records = coalesce(array_size(_parse_records(payload)), lit(0)) == 0
    return (
        events.filter(has_no_records)
        .select("event_id", "sent_at", problem.alias("problem"), "payload")
        .distinct()
    )


def _is_single_json_value(payload: Column) -> Column:
    # `from_json` stops after the first value and would silently accept trailing content.
    return json_array_length(concat(lit("["), payload, lit(",0]"))).eqNullSafe(2)


def _parse_records(payload: Column) -> Column:
    return when(
        _is_single_json_value(payload),
        from_json(payload, PAYLOAD_SCHEMA, STRICT_JSON)["Records"],
    )


def get_landing_notifications(
    events: DataFrame, bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Return landing file notifications from batch or streaming events, without deduplicating."""
    return (
        parse_arrival_records(events, bucket)
        .filter("triggers")
        .select(*NOTIFICATION_KEY, "sent_at")
    )


def summarize_by_object(notifications: DataFrame) -> DataFrame:
    """Return the deduplicated notification count and first and last send times per landing file."""
    return (
        notifications.dropDuplicates(list(NOTIFICATION_KEY))
        .groupBy("object_key")
        .agg(
            count("*").alias("n_notices"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def summarize_by_folder(object_summary: DataFrame) -> DataFrame:
    """Aggregate the output of `summarize_by_object` by folder. Each folder is one run."""
    return object_summary.groupBy(parent_folder(col("object_key")).alias("folder")).agg(
        F.sum("n_notices").alias("n_notices"),
        count("*").alias("n_files"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )


def reconcile_arrivals(
    events: DataFrame, uploads: DataFrame, bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Reconcile uploads with notifications for each landing key.

    `state` is 'missing' for a notification without a file, 'unannounced' for a file without a
    notification, 'stale' if the last upload is newer than the last notification, otherwise 'ok'.
    """
    upload_summary = (
        uploads.filter(is_landing_csv(col("object_key")))
        .groupBy("object_key")
        .agg(
            count("*").alias("n_uploads"), F.max("modified_at").alias("last_upload_at")
        )
    )
    state = (
        when(isnull("n_uploads"), "missing")
        .when(isnull("n_notices"), "unannounced")
        .when(col("last_sent_at") < col("last_upload_at"), "stale")
        .otherwise("ok")
    )
    notification_summary = summarize_by_object(
        get_landing_notifications(events, bucket)
    )
    return upload_summary.join(notification_summary, "object_key", "full").select(
        "object_key",
        coalesce("n_uploads", lit(0)).alias("n_uploads"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
        "last_upload_at",
        col("last_sent_at").alias("last_notice_at"),
        state.alias("state"),
    )
