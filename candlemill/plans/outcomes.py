"""Run extraction and cleaning, recording an outcome for every request and upload."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from candlemill.functions.object_keys import trusted_key
from candlemill.operators.snapshots import SNAPSHOT_KEY, requested_snapshots
from candlemill.partitioning import small_tasks
from candlemill.plans.cleaning import file_features, newest_valid, write_trusted
from candlemill.plans.extraction import extract_to_landing
from candlemill.schemas import BIGINT, INT, NOT_FOUND, OK, STRING, TIMESTAMP, schema_of
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.landing import uploads_from_log
from candlemill.sources.snapshot_csv import UPLOAD_KEY, validate_uploads
from candlemill.sources.trusted import TrustedZone
from candlemill.workspace import cached

OUTCOMES_SCHEMA = schema_of(
    stage=STRING,
    call_id=BIGINT,
    called_at=TIMESTAMP,
    subject=STRING,
    status=INT,
    reason=STRING,
    output_key=STRING,
    n_rows=BIGINT,
)


def outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the outcomes table, keyed by call and stage. A rerun replaces only its own row."""
    return KeyedTable(spark, path, OUTCOMES_SCHEMA, ("call_id", "stage"))


def process_requests(
    requests: DataFrame, bars: DataFrame, landing_path: str, outcomes: KeyedTable
) -> DataFrame:
    """Extract snapshots to the landing zone, then upsert and return each request's outcome.

    Requests for the same symbol and day share a snapshot, and therefore an outcome. Requests with
    no matching bars or no symbol get status 404.
    """
    extracted = extract_to_landing(requested_snapshots(requests), bars, landing_path)
    calls = requests.select("request_id", "requested_at", "symbol").distinct()
    with_date = calls.withColumn("snapshot_date", col("requested_at").cast("date"))
    with_status = with_date.join(extracted, list(SNAPSHOT_KEY), "left").fillna(
        NOT_FOUND, "status"
    )
    with_reason = with_status.withColumn("reason", when(col("status") != OK, "no_data"))
    renames = {
        "request_id": "call_id",
        "requested_at": "called_at",
        "symbol": "subject",
    }
    return _upsert_outcomes(
        with_reason.withColumnsRenamed(renames), "extract", col("landing_key"), outcomes
    )


def process_uploads(
    upload_log: DataFrame, zone: TrustedZone, outcomes: KeyedTable
) -> DataFrame:
    """Publish the latest valid upload per key, then upsert and return every upload's outcome.

    Each upload is validated independently. Feature rows of valid but superseded uploads are counted
    without being published. Row counts for published uploads come from reading the output back.
    """
    key_cols = list(UPLOAD_KEY)
    with (
        small_tasks(upload_log),
        cached(uploads_from_log(upload_log).repartition(*key_cols)) as uploads,
        cached(validate_uploads(uploads)) as status,
        cached(newest_valid(status, zone)) as latest_valid,
    ):
        published = write_trusted(uploads, latest_valid, zone, key_cols).select(
            key_cols
        )
        zone.status.upsert(status)
        superseded = file_features(
            uploads, status.join(latest_valid, key_cols, "left_anti"), key_cols
        ).select(key_cols)
        row_counts = (
            published.union(superseded)
            .groupBy(key_cols)
            .agg(count("*").alias("n_rows"))
        )
        with_timestamp = status.drop("n_rows").join(
            upload_log.select(*key_cols, "modified_at"), key_cols
        )
        renames = {
            "upload_id": "call_id",
            "modified_at": "called_at",
            "object_key": "subject",
        }
        calls = with_timestamp.join(row_counts, key_cols, "left").withColumnsRenamed(
            renames
        )
        return _upsert_outcomes(calls, "clean", trusted_key(col("subject")), outcomes)


def _upsert_outcomes(
    calls: DataFrame, stage: str, output_key: Column, outcomes: KeyedTable
) -> DataFrame:
    extra_cols = {
        "stage": lit(stage),
        "output_key": when(col("status") == OK, output_key),
    }
    return outcomes.upsert(calls.withColumns(extra_cols).fillna(0, "n_rows"))
