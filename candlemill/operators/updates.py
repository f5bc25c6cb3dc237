"""Version resolution for new and corrected bars from the vendor feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from candlemill.operators.cleaning import clean_prices
from candlemill.operators.ordering import get_latest_records
from candlemill.partitioning import repartition_by_key
from candlemill.series import DAILY

# The most recently published version takes precedence, with ties broken by the highest update ID.
VERSION_COLUMNS = ("published_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each updated bar, with cleaned prices."""
    return clean_prices(get_latest_records(updates, DAILY.columns, VERSION_COLUMNS))


def apply_updates(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `bars`. An update replaces the entire row, even with null values."""
    versions = bars.unionByName(latest_updates(updates), allowMissingColumns=True)
    # Each bar has at most two versions, so the shuffle by symbol that downstream windows need
    # can happen before deduplication.
    return get_latest_records(
        repartition_by_key(versions, "symbol"), DAILY.columns, VERSION_COLUMNS
    ).drop(*VERSION_COLUMNS)


def pending_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter the output of `latest_updates` to new bars and newer versions of stored bars.

    `action` is 'inserted' for a bar that was not in the initial load, and 'updated' otherwise.
    """
    stored_versions = stored.select(
        *DAILY.columns,
        struct(*VERSION_COLUMNS).alias("stored_version"),
        (col("action") != "inserted").alias("in_first_load"),
    )
    is_newer = isnull("stored_version") | (
        struct(*VERSION_COLUMNS) > col("stored_version")
    )
    action = when(col("in_first_load"), "updated").otherwise("inserted")
    return (
        updates.join(stored_versions, list(DAILY.columns), "left")
        .filter(is_newer)
        .select(*updates.columns, action.alias("action"))
    )
