"""Streaming jobs that consume the vendor's live feed of new and corrected bars.

A correction can apply to a bar from years ago and changes every subsequent average, so these jobs
depend on the stored history. Each micro-batch reads history only for its own symbols, and
indicators and forecasts are updated incrementally as long as bars arrive in order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators import running
from candlemill.operators.cleaning import flag_priced, is_usable
from candlemill.operators.indicators import select_features, usable_features
from candlemill.operators.ordering import series_tail
from candlemill.partitioning import small_shuffles
from candlemill.plans.history import merge_updates
from candlemill.plans.symbol_forecasts import load_symbol_models
from candlemill.schemas import FORECAST_SCHEMA
from candlemill.series import DAILY
from candlemill.sources.keyed_table import KeyedTable
from candlemill.streaming.batches import StreamRun
from candlemill.workspace import cached


def upsert_bars(
    updates: DataFrame, history: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start or resume upserting bars into history. Stale versions never overwrite newer ones."""
    return run.start(updates, partial(merge_updates, history))


def indicator_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each symbol's latest features and state for incremental updates."""
    return KeyedTable(spark, path, running.STATE_SCHEMA, ("symbol",))


def read_latest_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per symbol with its `n_bars` and the features of its latest bar."""
    return (
        indicator_state_table(spark, path)
        .read()
        .select(running.LATEST_FEATURES_SCHEMA.names)
    )


def track_latest_indicators(
    updates: DataFrame, history: KeyedTable, path: str, run: StreamRun
) -> StreamingQuery:
    """Start or resume the stream that updates the history and `indicator_state_table`.

    All writes to the history table must go through this job.
    """
    states = indicator_state_table(history.spark, path)
    if not states.exists():
        states.overwrite(running.compute_running_state(history.read()))
    return run.start(updates, partial(_process_batch, states, history))


def live_forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of forecasts, one per modelled symbol, based on its latest usable bar."""
    return KeyedTable(spark, path, FORECAST_SCHEMA, ("symbol",))


def serve_next_close(
    updates: DataFrame, history: KeyedTable, model_dir: str, path: str, run: StreamRun
) -> StreamingQuery:
    """Start or resume the stream that updates the history and `live_forecast_table`.

    Models are not refitted. Each symbol's forecast uses its running state, which is initialized
    when the symbol first appears in the feed. Forecasting falls back to a history lookup only if
    the latest bar is not valid model input. All writes to the history table must go through this
    job.
    """
    models = load_symbol_models(history.spark, model_dir)
    states = indicator_state_table(history.spark, f"{path}/_states")
    forecasts = live_forecast_table(history.spark, path)
    if not forecasts.exists():
        forecasts.overwrite(models.forecast_latest(usable_features(history.read())))

    def refresh_forecasts(batch: DataFrame) -> None:
        updated_states = _process_batch(states, history, batch)
        latest_bars = flag_priced(history.lookup(updated_states.select(*DAILY.columns)))
        latest_features = updated_states.join(
            latest_bars.select("symbol", "has_prices"), "symbol"
        )
        with (
            small_shuffles(history.spark, latest_bars),
            cached(select_features(latest_features.filter(is_usable()))) as inputs,
            cached(
                updated_states.select("symbol").join(inputs, "symbol", "left_anti")
            ) as unusable,
        ):
            if unusable.count():
                inputs = inputs.union(
                    series_tail(usable_features(history.lookup(unusable)), 1)
                )
            forecasts.replace(updated_states.select("symbol"), models.forecast(inputs))

    return run.start(updates, refresh_forecasts)


def _process_batch(
    states: KeyedTable, history: KeyedTable, batch: DataFrame
) -> DataFrame:
    """Merge a micro-batch into the history, then upsert and return its symbols' updated states."""
    merge_updates(history, batch)
    with small_shuffles(history.spark, history.read()):
        return _upsert_states(states, history, batch)


def _upsert_states(
    states: KeyedTable, history: KeyedTable, batch: DataFrame
) -> DataFrame:
    symbols = batch.select("symbol").distinct()
    if not states.exists():
        return states.upsert(running.compute_running_state(history.lookup(symbols)))
    with (
        cached(history.lookup(batch.select(*DAILY.columns))) as bars,
        cached(
            running.filter_extensible_states(states.lookup(symbols), bars)
        ) as extensible_states,
        cached(symbols.join(extensible_states, "symbol", "left_anti")) as to_recompute,
    ):
        updated = running.extend(extensible_states, bars)
        if to_recompute.count():
            updated = updated.union(
                running.compute_running_state(history.lookup(to_recompute))
            )
        return states.upsert(updated)
