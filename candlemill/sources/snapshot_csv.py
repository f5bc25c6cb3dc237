"""Validate, parse and serialize the snapshot CSV format used in the landing zone.

    Price,Close,High,Low,Open,Volume
    Ticker,AAA3.SA,AAA3.SA,AAA3.SA,AAA3.SA,AAA3.SA
    Date,,,,,
    2024-01-02,10.0,11.0,9.0,9.5,1000

Header lines are identified by their first cell and fields by name, so both may appear in any order.
Cells are comma-separated, with no quoting or trimming.

The input is an uploads table with `object_key`, `upload_id`, `snapshot_date`, `body` (the file's
text) and `named_symbol`, which overrides the ticker line in files written by extraction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    try_element_at,
    url_encode,
    when,
)

from candlemill.functions.dates import parse_date
from candlemill.functions.numbers import is_decimal, parse_double, parse_whole_number
from candlemill.functions.object_keys import is_symbol_too_long
from candlemill.operators.cleaning import clean_prices
from candlemill.schemas import (
    BAR_VALUES_SCHEMA,
    BIGINT,
    DATE,
    DOUBLE,
    FAILED,
    INT,
    OK,
    STRING,
    schema_of,
)

# The first cells of the three header lines, and the fields in the order they are written.
FIELD_LINE = "Price"
TICKER_LINE = "Ticker"
INDEX_LINE = "Date"
FIELDS = ("Close", "High", "Low", "Open", "Volume")
# Features require these fields, so a non-numeric value fails the file. In others it becomes null.
STRICT_FIELDS = ("Close", "Volume")
PARSERS = {DOUBLE: parse_double, BIGINT: parse_whole_number}

UPLOAD_KEY = ("object_key", "upload_id")
FILE_SCHEMA = schema_of(
    object_key=STRING, upload_id=BIGINT, symbol=STRING, snapshot_date=DATE
)
FILE_STATUS_SCHEMA = schema_of(
    FILE_SCHEMA,
    status=INT,
    reason=STRING,
    n_rows=BIGINT,
    n_bad=BIGINT,
    first_date=DATE,
    last_date=DATE,
)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Validate each upload, giving `status` 200, or 500 with a `reason`. Bad content never raises.

    The reason is 'header' unless exactly one line lists every field once and exactly one gives the
    symbol. It is 'rows' if any lines, counted in `n_bad`, have extra cells, an invalid or duplicate
    date, or a non-numeric close or volume.
    """
    is_malformed = isnull("date") | (size("cells") > col("width"))
    for field in STRICT_FIELDS:
        is_malformed |= (_get_cell(field) != "") & ~is_decimal(_get_cell(field))
    per_date = (
        _explode_lines(flatten_header(uploads))
        .groupBy(*FILE_SCHEMA.names, "has_header", "date")
        .agg(
            count_if("is_data").alias("n_rows"),
            count_if(col("is_data") & is_malformed).alias("n_malformed"),
        )
    )
    has_header = col("has_header")
    n_bad = F.sum(when(col("n_rows") > 1, col("n_rows")).otherwise(col("n_malformed")))
    reason = when(~has_header, "header").when(n_bad > 0, "rows")
    per_file = per_date.groupBy(*FILE_SCHEMA.names, "has_header").agg(
        when(reason.isNull(), OK).otherwise(FAILED).alias("status"),
        reason.alias("reason"),
        when(has_header, F.sum("n_rows")).alias("n_rows"),
        when(has_header, n_bad).alias("n_bad"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_file.drop("has_header")


def parse_bars(
    uploads: DataFrame, status: DataFrame, join_keys: Sequence[str] = ("object_key",)
) -> DataFrame:
    """Parse typed bars from the files marked valid in `status`, including their status columns.

    `uploads` must be unique on `join_keys`. Files absent from `status` are not parsed.
    """
    valid_files = status.filter(col("status") == OK).drop(
        *{"upload_id", "snapshot_date"} - set(join_keys)
    )
    lines = _explode_lines(
        flatten_header(valid_files.join(uploads, list(join_keys)))
    ).filter("is_data")
    value_columns = (
        PARSERS[field.dataType](_get_cell(field.name.title())).alias(field.name)
        for field in BAR_VALUES_SCHEMA
    )
    return clean_prices(lines.select(*status.columns, "date", *value_columns))


def extract_ticker(body: Column | str) -> Column:
    """Extract the symbol from a valid file's ticker line without splitting the body into lines."""
    return regexp_extract(body, rf"(?:\A|\n){TICKER_LINE},([^,\n]*?)(?:,|\r?\n|\z)", 1)


def flatten_header(uploads: DataFrame) -> DataFrame:
    """Split each body into `lines` and parse its header into `symbol` and field positions."""

    def parse_unique_header_line(first_cell: str) -> Column:
        matches_sql = (
            f"filter(worded, line -> substring_index(line, ',', 1) = '{first_cell}')"
        )
        return expr(
            f"if(array_size({matches_sql}) = 1, split({matches_sql}[0], ','), NULL)"
        )

    fields = col("fields")
    ticker = get("tickers", 1)
    has_header = ticker != ""
    for field in FIELDS:
        has_header &= array_size(array_remove(fields, field)) == array_size(fields) - 1
    return (
        uploads.withColumn(
            "lines", split(replace("body", lit("\r\n"), lit("\n")), "\n")
        )
        # Digits sort before letters, so this is a cheap prefilter for candidate header lines.
        .withColumn("worded", expr("filter(lines, line -> line >= 'A')"))
        .withColumns(
            {
                "fields": parse_unique_header_line(FIELD_LINE),
                "tickers": parse_unique_header_line(TICKER_LINE),
            }
        )
        .withColumns(
            {
                "has_header": coalesce(has_header, lit(False)),
                "symbol": coalesce("named_symbol", ticker),
                "width": array_size(fields),
                **{
                    f"at_{name}": array_position(fields, name).cast("int")
                    for name in FIELDS
                },
            }
        )
        .drop("body", "worded", "fields", "tickers")
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode to one row per line, with `cells` and `date`. A headerless file keeps one row."""
    first_cell = substring_index("line", ",", 1)
    is_data = (col("line") != "") & ~first_cell.isin(
        FIELD_LINE, TICKER_LINE, INDEX_LINE
    )
    return (
        files.withColumn("line", explode_outer(when(col("has_header"), col("lines"))))
        .withColumns(
            {
                "is_data": is_data,
                "date": parse_date(first_cell),
                "cells": split("line", ","),
            }
        )
        .drop("lines")
    )


def _get_cell(field: str) -> Column:
    return try_element_at("cells", f"at_{field}")


def csv_rows(is_first_bar: Column) -> Column:
    """Build a bar's CSV rows as structs of strings, prepending the header rows to the first bar.

    The struct field names form the first header line. `line_order` sorts the rest before the bars.
    """

    def build_row(line_order: int, first_cell: Column, cells: list[Column]) -> Column:
        named_cells = zip((FIELD_LINE, *FIELDS), (first_cell, *cells), strict=True)
        columns = (cell.cast("string").alias(name) for name, cell in named_cells)
        return struct(lit(line_order).alias("line_order"), *columns)

    ticker_row = build_row(0, lit(TICKER_LINE), [_format_ticker()] * len(FIELDS))
    index_row = build_row(1, lit(INDEX_LINE), [lit(None)] * len(FIELDS))
    bar_row = build_row(2, col("date"), [col(field.lower()) for field in FIELDS])
    return when(is_first_bar, array(ticker_row, index_row, bar_row)).otherwise(
        array(bar_row)
    )


def csv_text(is_first_bar: Column) -> Column:
    """Format the same rows as `csv_rows` as CSV text, including the field name line."""

    def format_line(*cells: Column) -> Column:
        string_cells = (coalesce(cell.cast("string"), lit("")) for cell in cells)
        return concat(concat_ws(",", *string_cells), lit("\n"))

    header = concat(
        format_line(*map(lit, (FIELD_LINE, *FIELDS))),
        format_line(lit(TICKER_LINE), *[_format_ticker()] * len(FIELDS)),
        format_line(lit(INDEX_LINE), *[lit(None)] * len(FIELDS)),
    )
    bar_line = format_line(col("date"), *(col(field.lower()) for field in FIELDS))
    return concat_ws("", when(is_first_bar, header), when(isnotnull("date"), bar_line))


def _format_ticker() -> Column:
    # Sanitize symbols that are invalid in a CSV cell. The directory name encodes the exact symbol.
    ticker = regexp_replace("symbol", r'[",\r\n]|\A\z', "_")
    return when(is_symbol_too_long("symbol"), url_encode("symbol")).otherwise(ticker)


def summarize_written_files(uploads: DataFrame) -> DataFrame:
    """Compute the row count and date range of files written from `csv_rows`, without a shuffle."""
    dates = regexp_extract_all("body", lit(r"\n([0-9]{4}-[0-9-]{5}),"))
    return uploads.withColumn("days", dates).select(
        col("named_symbol").alias("symbol"),
        "snapshot_date",
        size("days").cast(BIGINT).alias("n_rows"),
        parse_date(array_min("days")).alias("first_date"),
        parse_date(array_max("days")).alias("last_date"),
    )
