"""Helpers for building test inputs and comparing results. All symbols and prices are synthetic."""

import datetime as dt
import json
import os
import time
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import quote_plus

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.operators.cleaning import clean_prices
from candlemill.queries.sql import load_sql
from candlemill.schemas import INPUT_TABLES
from candlemill.sources.tables import write_table


def day(text):
    return dt.date.fromisoformat(text)


def parse_timestamp(text):
    return dt.datetime.fromisoformat(text)


def weekdays(count, start="2024-01-01", end=None):
    span = {"end": end} if end else {"start": start}
    return list(pd.bdate_range(periods=count, **span).date)


def random_walk(count, seed, start=50.0):
    log_returns = np.random.default_rng(seed).standard_t(4, count) * 0.01
    return (start * np.exp(np.cumsum(log_returns))).round(2).tolist()


def periodic_closes(count):
    """Return sinusoidal closing prices on which a model can beat the last-close baseline."""
    return (100 + 10 * np.sin(np.arange(count) / 6)).tolist()


def bar_rows(symbol, closes, volumes=None, **span):
    """Build `price_bars` rows for consecutive weekdays, deriving open, high and low from the close."""
    volumes = volumes or [1000 + 10 * i for i in range(len(closes))]
    rows = []
    for date, close, volume in zip(
        weekdays(len(closes), **span), closes, volumes, strict=True
    ):
        mid_price = 1.0 if close is None else float(close)
        close_price = None if close is None else mid_price
        rows.append(
            (
                symbol,
                date,
                mid_price - 0.5,
                mid_price + 1,
                mid_price - 1,
                close_price,
                volume,
            )
        )
    return rows


def update_row(update_id, symbol, date, close, published_at, volume=500):
    return (
        symbol,
        date,
        1.0,
        2.0,
        0.5,
        close,
        volume,
        update_id,
        parse_timestamp(published_at),
    )


def trade_row(trade_id, symbol, traded_at, price, quantity=100):
    timestamp = parse_timestamp(traded_at) if isinstance(traded_at, str) else traded_at
    return (trade_id, symbol, timestamp, price, quantity, timestamp)


def upload_row(upload_id, key, body):
    return (
        upload_id,
        key,
        parse_timestamp("2024-07-01") + dt.timedelta(minutes=upload_id),
        body,
    )


def event_row(event_id, *keys, name="ObjectCreated:Put", bucket="prices"):
    records = [
        {
            "eventName": name,
            "s3": {"bucket": {"name": bucket}, "object": {"key": quote_plus(key)}},
        }
        for key in keys
    ]
    sent_at = parse_timestamp("2024-07-01") + dt.timedelta(minutes=event_id)
    return (event_id, sent_at, json.dumps({"Records": records}))


def csv_body(symbol, closes, **span):
    """Build a landing-zone CSV snapshot with the standard three-line header."""
    lines = [
        "Price,Close,High,Low,Open,Volume",
        "Ticker" + f",{symbol}" * 5,
        "Date,,,,,",
    ]
    for _, date, open_price, high, low, close, volume in bar_rows(
        symbol, closes, **span
    ):
        lines.append(
            f"{date},{'' if close is None else close},{high},{low},{open_price},{volume}"
        )
    return "\n".join(lines) + "\n"


def arrow_table(name, rows):
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name, rows):
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), INPUT_TABLES[name])


def make_bars_df(spark, rows):
    return clean_prices(table(spark, "price_bars", rows))


def append_input_file(data_dir, name, rows, days_old=0):
    """Write `rows` to a new Parquet file in the input table's directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table(name, rows), table_dir / ".incoming")
    backdate(table_dir / ".incoming", days_old)
    (table_dir / ".incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def put_file(path, text, days_old=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(".incoming")
    staging_path.write_text(text)
    backdate(staging_path, days_old)
    staging_path.replace(path)


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@contextmanager
def stopping_at(stored):
    """Inject a failure on writes to the `stored` table and assert that the enclosed job raises it."""

    def write_or_fail(df, path, *args, **kwargs):
        if path.startswith(f"{stored.path}/"):
            raise OSError("stopped for the test")
        return write_table(df, path, *args, **kwargs)

    with (
        mock.patch("candlemill.sources.keyed_table.write_table", write_or_fail),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield


def column(df, name, order="date"):
    """Collect one DataFrame column into a list, sorted by the `order` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def run_duckdb_query(name, data_dir):
    """Run the named DuckDB query on the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for view in INPUT_TABLES:
            path = Path(data_dir) / f"{view}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(view)
        return connection.sql(load_sql(name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert equal columns, types and rows, ignoring row order. Floats are compared approximately."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = [
        field.name for field in actual.schema if not _is_floating(field.type)
    ]
    actual, expected = (
        data.sort_by([(name, "ascending") for name in sort_columns])
        for data in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def _assert_same_values(name, actual, expected, tolerance):
    while pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, name
    if not _is_floating(actual.type):
        assert actual.to_pylist() == expected.to_pylist(), name
        return
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    tol = 1e-6 if actual.type == pa.float32() else tolerance
    values = actual.drop_null().to_numpy(), expected.drop_null().to_numpy()
    np.testing.assert_allclose(
        *values, rtol=tol, atol=tol, equal_nan=False, err_msg=name
    )


def _is_floating(dtype):
    return (
        _is_floating(dtype.value_type)
        if pa.types.is_list(dtype)
        else pa.types.is_floating(dtype)
    )
