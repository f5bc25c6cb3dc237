"""Point-in-time indicators for past run dates, excluding corrections published later.

Recomputing each history for each run would multiply the table by the number of runs. Instead, bar
versions are split into segments that are either fully visible to a run or not visible at all, so
years of uncorrected bars form one segment. Each segment is smoothed once. A single pass over a
symbol's run dates then merges the segment summaries, caching the state after each one, and
recomputes only from the corrected segment onward.
"""

import calendar
import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    first,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.functions.dates import day_of_week
from candlemill.functions.numbers import rsi
from candlemill.functions.windows import lead_value, lag_value
from candlemill.operators.cleaning import clean_prices
from candlemill.operators.indicators import price_moves, rsi_averages
from candlemill.operators.ordering import get_latest_records, with_row_position
from candlemill.operators.smoothing import ema, smooth
from candlemill.operators.updates import VERSION_COLUMNS
from candlemill.partitioning import repartition_by_key
from candlemill.schemas import BIGINT, DATE, DOUBLE, STRING, schema_of
from candlemill.series import DAILY, Series

RUN_TIME = dt.timedelta(hours=21, minutes=10)
SPAN = 30

AVERAGES = {
    "ema": ema("close", SPAN),
    # The EMA of a 1 followed by 0s gives the weight of the first close in the average.
    "start_weight": ema("is_start", SPAN),
    **rsi_averages(),
}
AS_OF_SCHEMA = schema_of(
    run_date=DATE,
    symbol=STRING,
    n_bars=BIGINT,
    date=DATE,
    **dict.fromkeys(
        ["close", f"sma_{SPAN}", f"ema_{SPAN}", "avg_gain", "avg_loss"], DOUBLE
    ),
)

Segment = dict[str, Any]


def scheduled_runs(updates: DataFrame) -> DataFrame:
    """Return the distinct weekdays on which the vendor published updates, as `run_date`."""
    publish_dates = updates.select(col("published_at").cast("date").alias("run_date"))
    return publish_dates.where(
        day_of_week("run_date") < int(calendar.SATURDAY)
    ).distinct()


def indicators_as_of(
    bars: DataFrame,
    updates: DataFrame,
    runs: DataFrame,
    run_time: dt.timedelta = RUN_TIME,
) -> DataFrame:
    """Return the indicators for each symbol's latest bar as of each `run_date` in `runs`.

    A run includes updates published up to `run_time` that day, and only uses bars of earlier days.
    """
    # Safe to collect: at most one value per calendar day, regardless of table size.
    run_dates = sorted(
        day for (day,) in runs.select("run_date").dropna().distinct().collect()
    )
    first_run = lit(min(run_dates, default=None)).cast(DATE)
    segments_df = _summarize_segments(
        _assign_segments(
            repartition_by_key(_close_versions(bars, updates, run_time), "symbol"),
            first_run,
        )
    )
    arrow_schema = to_arrow_schema(AS_OF_SCHEMA)

    def compute_indicators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbol, segments in zip(
                batch["symbol"].to_pylist(), batch["stretches"], strict=True
            ):
                states = _iter_run_states(run_dates, segments.as_py())
                if rows := [
                    (run_date, symbol, *state.indicators())
                    for run_date, state in states
                ]:
                    yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    as_of_df = segments_df.mapInArrow(compute_indicators, AS_OF_SCHEMA)
    rsi_col = rsi(col("avg_gain"), col("avg_loss"))
    return as_of_df.withColumn("rsi", rsi_col).drop("avg_gain", "avg_loss")


def _close_versions(
    bars: DataFrame, updates: DataFrame, run_time: dt.timedelta
) -> DataFrame:
    """Return each close version visible to a run, with `known_on` (null for original bars)."""
    day = col("published_at").cast("date")
    on_time = col("published_at") <= day.cast("timestamp_ntz") + run_time
    dated_df = clean_prices(updates).withColumn(
        "known_on", when(on_time, day).otherwise(day + 1)
    )
    revisions = get_latest_records(
        dated_df, [*DAILY.columns, "known_on"], VERSION_COLUMNS
    )
    return bars.select(*DAILY.columns, "close").unionByName(
        revisions.select(*DAILY.columns, "close", "known_on"), allowMissingColumns=True
    )


def _assign_segments(versions: DataFrame, first_run: Column) -> DataFrame:
    """Add each version's validity interval as `seen`, starting a new segment when it changes."""
    series = Series(order=("date", "known_on"))
    is_revised = lead_value("date", series) == col("date")
    validity_interval = struct(
        greatest(first_run, "known_on", col("date") + 1).alias("since"),
        when(is_revised, lead_value("known_on", series)).alias("until"),
    )
    return (
        versions.withColumn("seen", validity_interval)
        .withColumn("is_break", col("seen") != lag_value("seen", 1, series))
        .withColumn("stretch", count_if("is_break").over(series.so_far()))
    )


def _summarize_segments(versions: DataFrame) -> DataFrame:
    """Smooth each segment independently and collect the summaries per symbol in date order."""
    series = Series(("symbol", "stretch"), placed=True)
    has_close = isnotnull("close")
    is_start = when(has_close, count("close").over(series.so_far()) == 1).cast("double")
    indexed_df = with_row_position(versions, series).withColumn("is_start", is_start)

    close_position = when(has_close, col("position"))
    is_recent = col("n_rows") - col("position") <= SPAN
    recent_bars = sort_array(collect_list(when(is_recent, struct("date", "close"))))
    summary = struct(
        "stretch",
        first("seen").alias("seen"),
        count("*").alias("n_bars"),
        F.max("date").alias("date"),
        recent_bars["close"].alias("recent"),
        min_by("close", "date").alias("first_close"),
        min_by("close", close_position).alias("start"),
        F.min(close_position).alias("missing_at_start"),
        (F.max("position") - F.max(close_position)).alias("missing_at_end"),
        *(max_by(name, "date").alias(name) for name in AVERAGES),
    )
    return (
        smooth(indexed_df, AVERAGES, series, price_moves("close", series))
        .groupBy(*series.keys)
        .agg(summary.alias("summary"))
        .groupBy("symbol")
        .agg(sort_array(collect_list("summary")).alias("stretches"))
    )


@dataclass(frozen=True)
class State:
    """Running state needed to compute indicators over a price history."""

    n_bars: int = 0
    date: dt.date | None = None
    recent: tuple[float | None, ...] = (None,)
    ema: float | None = None
    missing_at_end: int = 0
    avg_gain: float = 0.0
    avg_loss: float = 0.0

    def indicators(self) -> tuple:
        """Return the values of the `AS_OF_SCHEMA` columns from `n_bars` onward."""
        sma = None if None in self.recent else sum(self.recent) / SPAN
        return (
            self.n_bars,
            self.date,
            self.recent[-1],
            sma,
            self.ema,
            self.avg_gain,
            self.avg_loss,
        )

    def then(self, segment: Segment) -> "State":
        """Return the state after appending `segment`."""
        ema_alpha = AVERAGES["ema"].alpha
        rsi_alpha = AVERAGES["avg_gain"].alpha
        length = segment["n_bars"]
        new_ema = segment["ema"]
        n_missing = segment["missing_at_end"]
        if new_ema is None:
            new_ema = self.ema
            n_missing = self.missing_at_end + length
        elif self.ema is not None:
            decay = (1 - ema_alpha) ** (
                self.missing_at_end + segment["missing_at_start"] + 1
            )
            seed_adjustment = (
                (self.ema - segment["start"]) * decay / (decay + ema_alpha)
            )
            new_ema += segment["start_weight"] * seed_adjustment

        boundary_closes = self.recent[-1], segment["first_close"]
        delta = (
            0.0 if None in boundary_closes else boundary_closes[1] - boundary_closes[0]
        )

        def merge_average(name: str, boundary_delta: float) -> float:
            seed = (1 - rsi_alpha) * getattr(self, name) + rsi_alpha * max(
                boundary_delta, 0
            )
            return segment[name] + seed * (1 - rsi_alpha) ** (length - 1)

        recent = (*self.recent, *segment["recent"])[-SPAN:]
        rsi_avgs = merge_average("avg_gain", delta), merge_average("avg_loss", -delta)
        return State(
            self.n_bars + length, segment["date"], recent, new_ema, n_missing, *rsi_avgs
        )


def _iter_run_states(
    run_dates: list[dt.date], segments: list[Segment]
) -> Iterator[tuple[dt.date, State]]:
    """Yield `(run_date, state)` for each run with at least one visible bar."""
    events = []
    for segment_idx, segment in enumerate(segments):
        valid_from = segment["seen"]["since"]
        valid_to = segment["seen"]["until"] or dt.date.max
        if valid_from < valid_to:
            events += [(valid_from, segment_idx, True), (valid_to, segment_idx, False)]
    events.sort(reverse=True)

    visible_indices: list[int] = []
    states = [State()]
    for run_date in run_dates:
        while events and events[-1][0] <= run_date:
            _, segment_idx, is_visible = events.pop()
            position = bisect_left(visible_indices, segment_idx)
            del states[position + 1 :]
            if is_visible:
                visible_indices.insert(position, segment_idx)
            else:
                del visible_indices[position]
        for segment_idx in visible_indices[len(states) - 1 :]:
            states.append(states[-1].then(segments[segment_idx]))
        if visible_indices:
            yield run_date, states[-1]
