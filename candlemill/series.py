"""Time series definitions: partition keys, ordering columns and their window specs."""

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Series:
    """The partition keys and sort order of the time series in a table.

    Window functions sort each series in a single task. That is safe for bars, because a symbol
    has at most one bar per day or interval, so series length is bounded by the time range
    regardless of table size. Unbounded series, such as individual trades, are first split into
    chunks by `operators.long_series`.

    Set `dense` if no values are missing, to skip null handling. Set `placed` if each series is
    already in a single, suitably sized partition, to avoid a shuffle.
    """

    keys: tuple[str, ...] = ("symbol",)
    order: tuple[str, ...] = ("date",)
    dense: bool = False
    placed: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that identify a row."""
        return self.keys + self.order

    @property
    def whole(self) -> WindowSpec:
        """An unordered window over the entire series."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """A window over the series in chronological order."""
        return self.whole.orderBy(*self.order)

    @property
    def start_to_end(self) -> WindowSpec:
        """Like `whole`, but evaluated in the same sort and pass as the other ordered windows."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, size: int) -> WindowSpec:
        """Return a rolling window of `size` rows ending at the current row."""
        return self.ordered.rowsBetween(1 - size, Window.currentRow)

    def so_far(self, lag: int = 0) -> WindowSpec:
        """Return an expanding window ending `lag` rows before the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -lag)

    def split_by(self, *columns: str) -> "Series":
        """Return a copy with `columns` added to the partition keys."""
        return replace(self, keys=self.keys + columns)


DAILY = Series()
INTRADAY = Series(order=("bar_start",), dense=True)
TRADES = Series(order=("traded_at", "trade_id"), dense=True)
LANDED = Series(keys=("upload_id", "object_key"), placed=True)
