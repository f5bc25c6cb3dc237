"""Incremental updates to the bar history and feature tables from the vendor feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlemill.operators.cleaning import is_complete
from candlemill.operators.indicators import feature_table, with_features
from candlemill.operators.updates import latest_updates, pending_changes
from candlemill.partitioning import small_shuffles
from candlemill.schemas import (
    BAR_KEY_SCHEMA,
    BAR_VALUES_SCHEMA,
    BIGINT,
    FEATURE_VALUES_SCHEMA,
    STRING,
    TIMESTAMP,
    schema_of,
)
from candlemill.series import DAILY
from candlemill.sources.keyed_table import KeyedTable
from candlemill.workspace import cached

HISTORY_SCHEMA = schema_of(
    BAR_KEY_SCHEMA,
    BAR_VALUES_SCHEMA,
    action=STRING,
    update_id=BIGINT,
    published_at=TIMESTAMP,
)


def open_history(path: str, initial_bars: DataFrame) -> KeyedTable:
    """Open the history table at `path`, creating it from `initial_bars` if it does not exist.

    Each bar records which update it came from, so an older update can never overwrite it.
    """
    history = KeyedTable(
        initial_bars.sparkSession,
        path,
        HISTORY_SCHEMA,
        DAILY.columns,
        by_month_of="date",
    )
    if not history.exists():
        initial_metadata = {
            "action": lit("kept"),
            "update_id": lit(None).cast(BIGINT),
            "published_at": lit(None).cast(TIMESTAMP),
        }
        with small_shuffles(history.spark, initial_bars):
            history.overwrite(initial_bars.withColumns(initial_metadata))
    return history


def merge_updates(history: KeyedTable, updates: DataFrame) -> None:
    """Upsert the updates that are newer than the stored versions.

    Reads only the months that contain updated bars, and writes only the changed rows.
    """
    # A streaming micro-batch has its own SparkSession, and the join runs in that session.
    with (
        small_shuffles(updates.sparkSession, history.read()),
        cached(latest_updates(updates)) as latest,
    ):
        stored = history.lookup(latest.select(*DAILY.columns))
        history.upsert(pending_changes(stored, latest))


def open_feature_table(path: str, history: KeyedTable) -> KeyedTable:
    """Open the feature table at `path`, computing it from `history` if it does not exist."""
    features = KeyedTable(
        history.spark,
        path,
        schema_of(BAR_KEY_SCHEMA, FEATURE_VALUES_SCHEMA),
        DAILY.columns,
    )
    if not features.exists():
        features.overwrite(feature_table(history.read()))
    return features


def refresh_features(
    features: KeyedTable, history: KeyedTable, updates: DataFrame
) -> None:
    """Merge `updates` into the history and recompute features for the affected symbols.

    Only rows on or after a symbol's earliest updated bar are written, and those that are no
    longer complete are deleted. The refresh is idempotent and safe to rerun after an interruption.
    """
    merge_updates(history, updates)
    with cached(
        updates.groupBy("symbol").agg(F.min("date").alias("changed_from"))
    ) as affected_symbols:
        recomputed = with_features(history.lookup(affected_symbols.select("symbol")))
        changed = recomputed.join(affected_symbols, "symbol").filter(
            col("date") >= col("changed_from")
        )
        features.upsert(changed, delete_where=~is_complete())
