"""Single-node reference implementations of the linear models, fitted on DuckDB query results."""

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.schemas import FEATURES
from tests.support import run_duckdb_query

COLUMNS = list(FEATURES)


def ridge(inputs, labels, penalty=0.01):
    """Return (intercept, weights) from least squares with one extra row per penalized weight."""
    n_features = inputs.shape[1]
    design_matrix = np.block(
        [
            [np.ones((len(labels), 1)), inputs],
            [np.zeros((n_features, 1)), penalty**0.5 * np.eye(n_features)],
        ]
    )
    solution = np.linalg.lstsq(design_matrix, np.append(labels, np.zeros(n_features)))[
        0
    ]
    return solution[0], solution[1:]


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def usable_rows(tables, updated=False):
    """Return each symbol's finite feature rows in date order, before or after vendor updates."""
    features = run_duckdb_query(
        "refresh_feature_table" if updated else "feature_table", tables
    )
    bars = run_duckdb_query(
        "merged_bars" if updated else "vendor_bars", tables
    ).to_pandas()
    priced_bars = bars.dropna(subset=["open", "high", "low"])
    rows = features.to_pandas().merge(priced_bars[["symbol", "date"]])
    rows = rows[np.isfinite(rows[COLUMNS]).all(axis=1)].sort_values("date")
    return dict(list(rows.groupby("symbol")))


class SymbolModel:
    """Per-symbol ridge model trained to predict each sample's label from its latest row."""

    def __init__(self, rows, n_train):
        values = rows[COLUMNS].to_numpy(float)
        self.lowest = values.min(axis=0)
        data_range = np.ptp(values, axis=0)
        self.width = np.where(data_range < 1e-9, 1, data_range)
        scaled = (values - self.lowest) / self.width
        self.intercept, self.weights = ridge(
            scaled[14:][:n_train], scaled[15:, 0][:n_train]
        )
        self.test_inputs = rows[14 + n_train : -1]
        self.test_labels = rows[15 + n_train :]

    def predict(self, rows):
        scaled = (rows[COLUMNS].to_numpy(float) - self.lowest) / self.width
        return self.lowest[0] + (self.intercept + scaled @ self.weights) * self.width[0]


def symbol_models(tables):
    return {
        symbol: SymbolModel(rows, n_train)
        for symbol, rows in usable_rows(tables).items()
        if (n_train := (len(rows) - 15) * 4 // 5) >= 30
    }


def ridge_test_forecasts(tables):
    forecasts = [
        model.test_labels.assign(predicted_close=model.predict(model.test_inputs))
        for model in symbol_models(tables).values()
    ]
    column_renames = {"date": "label_date", "close": "actual_close"}
    return _forecast_table(forecasts).rename_columns(column_renames)


def latest_ridge_forecasts(tables, updated=False):
    models = symbol_models(tables)
    return _forecast_table(
        rows[-1:].assign(predicted_close=models[symbol].predict(rows[-1:]))
        for symbol, rows in usable_rows(tables, updated).items()
        if symbol in models
    )


def live_ridge_errors(tables):
    last_bar_dates = (
        run_duckdb_query("vendor_bars", tables).to_pandas().groupby("symbol").date.max()
    )
    original_rows = usable_rows(tables)
    updated_rows = usable_rows(tables, updated=True)
    report = []
    for symbol, model in symbol_models(tables).items():
        rows = updated_rows.get(symbol, original_rows[symbol][:0])
        original_closes = original_rows[symbol].close
        is_live = (rows.date > last_bar_dates[symbol]).to_numpy()[1:]
        inputs = rows[:-1][is_live]
        closes = rows.close.to_numpy()[1:][is_live]
        errors = model.predict(inputs) - closes
        has_live_rows = len(closes) > 0
        report.append(
            {
                "symbol": symbol,
                "n_live": len(closes),
                "n_outside": int(
                    (
                        (closes < original_closes.min())
                        | (closes > original_closes.max())
                    ).sum()
                ),
                "bias": errors.mean() if has_live_rows else None,
                "live_rmse": rmse(errors) if has_live_rows else None,
                "baseline_rmse": rmse(inputs.close - closes) if has_live_rows else None,
                "test_rmse": rmse(
                    model.predict(model.test_inputs) - model.test_labels.close
                ),
            }
        )
    errors = dict.fromkeys(
        ("bias", "live_rmse", "baseline_rmse", "test_rmse"), pa.float64()
    )
    counts = {"symbol": pa.string(), "n_live": pa.int64(), "n_outside": pa.int64()}
    return pa.Table.from_pylist(report, pa.schema(counts | errors))


def pooled_samples(tables, window_size):
    """Return the scaled samples of all symbols as flattened inputs, labels and a training mask."""
    symbol_samples = []
    for _, rows in (
        run_duckdb_query("scale_features", tables).to_pandas().groupby("symbol")
    ):
        values = rows.sort_values("date")[COLUMNS].to_numpy()
        n_samples = len(rows) - window_size
        if n_samples > 0:
            inputs = sliding_window_view(
                values[:-1], (window_size, len(COLUMNS))
            ).reshape(n_samples, -1)
            symbol_samples.append(
                (
                    inputs,
                    values[window_size:, 0],
                    np.arange(n_samples) < n_samples * 4 // 5,
                )
            )
    return map(np.concatenate, zip(*symbol_samples, strict=True))


def _forecast_table(forecasts):
    rows = pd.concat(forecasts)[["symbol", "date", "close", "predicted_close"]]
    return pa.Table.from_pandas(rows, preserve_index=False)
