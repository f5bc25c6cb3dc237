"""Latest features per symbol, with the minimal state needed to update them incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    forall,
    inline,
    isnotnull,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType

from candlemill.functions.numbers import rsi
from candlemill.functions.windows import last_non_null, row_position, series_length
from candlemill.operators.indicators import (
    AVERAGE_SPANS,
    rsi_averages,
    with_feature_parts,
)
from candlemill.operators.smoothing import ema
from candlemill.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEATURE_VALUES_SCHEMA,
    STRING,
    schema_of,
)
from candlemill.series import DAILY

RECENT_BARS = max(AVERAGE_SPANS)
RECENT_BAR_SCHEMA = schema_of(date=DATE, close=DOUBLE, volume=BIGINT)
AVERAGES = {
    **rsi_averages(),
    **{f"ema_{span}": ema("close", span) for span in AVERAGE_SPANS},
}

LATEST_FEATURES_SCHEMA = schema_of(
    schema_of(symbol=STRING, n_bars=BIGINT, date=DATE), FEATURE_VALUES_SCHEMA
)
STATE_SCHEMA = schema_of(
    LATEST_FEATURES_SCHEMA,
    avg_gain=DOUBLE,
    avg_loss=DOUBLE,
    recent=ArrayType(RECENT_BAR_SCHEMA),
)


def compute_running_state(bars: DataFrame) -> DataFrame:
    """Compute each symbol's `n_bars`, latest features (including nulls) and incremental state."""
    return _latest_with_recent_bars(_with_features(bars)).select(STATE_SCHEMA.names)


def filter_extensible_states(states: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the states that `extend` can update incrementally; the rest need a full recompute.

    All new bars must be later than the state's date, and neither the new bars nor the state's
    recent bars may have a null close or volume.
    """
    new_bar_stats = new_bars.groupBy("symbol").agg(
        F.min("date").alias("first_new"),
        bool_and(isnotnull("close") & isnotnull("volume")).alias("whole"),
    )
    is_recent_complete = forall(
        "recent", lambda bar: bar["close"].isNotNull() & bar["volume"].isNotNull()
    )
    is_extensible = (col("first_new") > col("date")) & col("whole") & is_recent_complete
    return (
        states.join(new_bar_stats, "symbol")
        .filter(is_extensible)
        .select(STATE_SCHEMA.names)
    )


def extend(states: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Apply new bars to states from `filter_extensible_states` without reading the full history.

    Features are computed over the recent and new bars only. The resulting averages differ from the
    true ones by a known offset at the state's last bar, and that offset decays with each new bar.
    """
    prev_state = struct(*AVERAGES, "n_bars", size("recent").alias("n_recent")).alias(
        "before"
    )
    recent_bars = states.select("symbol", prev_state, inline("recent"))
    matched_bars = new_bars.join(states, "symbol", "left_semi").select(
        "symbol", *RECENT_BAR_SCHEMA.names
    )
    features = _with_features(
        recent_bars.unionByName(matched_bars, allowMissingColumns=True)
    )
    offsets = {
        f"gap_{name}": last_non_null(col(f"before.{name}") - col(name))
        for name in AVERAGES
    }
    latest = _latest_with_recent_bars(
        features.withColumns({**offsets, "before": last_non_null("before")})
    )

    n_new = col("n_bars") - col("before.n_recent")
    corrected = {
        name: col(name) + col(f"gap_{name}") * F.pow(lit(1 - average.alpha), n_new)
        for name, average in AVERAGES.items()
    }
    latest = latest.withColumns({**corrected, "n_bars": col("before.n_bars") + n_new})
    return latest.withColumn("rsi", rsi(col("avg_gain"), col("avg_loss"))).select(
        STATE_SCHEMA.names
    )


def _with_features(bars: DataFrame) -> DataFrame:
    return with_feature_parts(bars, position=row_position(), n_bars=series_length())


def _latest_with_recent_bars(df: DataFrame) -> DataFrame:
    recency_rank = col("n_bars") - col("position")
    recent_bars = collect_list(struct(*RECENT_BAR_SCHEMA.names)).over(
        DAILY.start_to_end
    )
    return (
        df.filter(recency_rank <= RECENT_BARS)
        .withColumn("recent", recent_bars)
        .filter(recency_rank == 1)
    )
