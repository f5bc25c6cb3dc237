"""Build and parse object keys for the landing and trusted zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    date_format,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split_part,
    substring,
    try_url_decode,
    unhex,
    url_decode,
    when,
)

from candlemill.functions.dates import parse_date, parse_day_first_date

# Key layout: landing/<run date>/raw_<symbol without the exchange suffix>.csv
LANDING_PREFIX = "landing/"
RUN_FOLDER_FORMAT = "dd-MM-yyyy"
LANDED_FILE_PREFIX = "raw_"
EXCHANGE_SUFFIX = ".SA"
LANDING_SUFFIX = ".csv"
# Replacements applied in order to convert a landing key to its trusted key.
TRUSTED_RENAMES = (("landing", "trusted"), (".csv", ".parquet"), ("raw_", "clean_"))
# Matches a part file written by extraction. Its partition folder ends with '-' and the hex-encoded
# symbol, or with '~' and the symbol's hash if the symbol is too long for a file name.
EXTRACTED_FILE_PATTERN = (
    r"\A(landing/snapshot_date=[\d-]+/ticker=\w*([-~])(\p{XDigit}*))/part-[^/]+\z"
)
# Match the hex-encoded and hashed forms of an extracted file's `stable_key`.
HEX_KEY_PATTERN = r"\Alanding/snapshot_date=[\d-]+/ticker=\w*-(\p{XDigit}*)\.csv\z"
HASHED_KEY_PATTERN = r"\Alanding/snapshot_date=[\d-]+/ticker=\w*~\p{XDigit}*\.csv\z"
MAX_HEX_SYMBOL_BYTES = 100


def landing_key(symbol: Column | str, snapshot_date: Column | str) -> Column:
    """Build a snapshot's landing key. Symbols that differ only by exchange suffix share a key."""
    return concat(
        lit(LANDING_PREFIX),
        date_format(snapshot_date, RUN_FOLDER_FORMAT),
        lit(f"/{LANDED_FILE_PREFIX}"),
        replace(symbol, lit(EXCHANGE_SUFFIX)),
        lit(LANDING_SUFFIX),
    )


def trusted_key(key: Column) -> Column:
    """Convert a landing key to the trusted key under which its features are published."""
    for old, new in TRUSTED_RENAMES:
        key = replace(key, lit(old), lit(new))
    return key


def is_landing_csv(key: Column) -> Column:
    """Check whether the key is a landing CSV to be cleaned. Trusted output never matches."""
    return key.startswith(LANDING_PREFIX) & key.endswith(LANDING_SUFFIX)


def is_symbol_too_long(symbol: Column | str) -> Column:
    """Check whether a symbol is too long for a folder name and is encoded in the file instead."""
    return octet_length(symbol) > MAX_HEX_SYMBOL_BYTES


def ticker_folder(symbol: Column | str) -> Column:
    """Build a readable folder name that is unique per symbol and safe on any file system."""
    prefix = regexp_replace(substring(symbol, 1, 24), r"\W", "_")
    hashed_name = concat_ws("~", prefix, sha2(symbol, 256))
    hex_name = concat_ws("-", prefix, F.hex(symbol))
    return when(is_symbol_too_long(symbol), hashed_name).otherwise(hex_name)


def extracted_key(symbol: Column | str, snapshot_date: Column | str) -> Column:
    """Build the `stable_key` of the extracted snapshot for a symbol and run date."""
    template = f"{LANDING_PREFIX}snapshot_date=%s/ticker=%s{LANDING_SUFFIX}"
    iso_date = date_format(snapshot_date, "yyyy-MM-dd")
    return format_string(template, iso_date, ticker_folder(symbol))


def stable_key(key: Column) -> Column:
    """Normalise a snapshot's key so it is stable across reruns, which change part file names."""
    return regexp_replace(key, EXTRACTED_FILE_PATTERN, f"$1{LANDING_SUFFIX}")


def parse_symbol(key: Column, encoded_ticker: Column) -> Column:
    """Return the original symbol of an extracted file, or null for any other key."""
    separator, digits = (
        regexp_extract(key, EXTRACTED_FILE_PATTERN, group) for group in (2, 3)
    )
    symbol = unhex(digits).cast("string")
    return when(separator == "-", symbol).when(
        separator == "~", try_url_decode(encoded_ticker)
    )


def decode_hex_symbol(key: Column) -> Column:
    """Decode the hex-encoded symbol in an extracted file's `stable_key`. Null if there is none."""
    digits = regexp_extract(key, HEX_KEY_PATTERN, 1)
    return when(key.rlike(HEX_KEY_PATTERN), unhex(digits).cast("string"))


def is_hashed_key(key: Column) -> Column:
    """Check whether a `stable_key` identifies its symbol by hash."""
    return key.rlike(HASHED_KEY_PATTERN)


def key_aliases(
    key: Column, symbol: Column | str, snapshot_date: Column | str
) -> Column:
    """Return a file's `stable_key` and, for extracted files, the `landing_key` reported for it."""
    aliases = array(key, landing_key(symbol, snapshot_date))
    return when(key == extracted_key(symbol, snapshot_date), aliases).otherwise(
        array(key)
    )


def parse_run_date(key: Column) -> Column:
    """Parse the run date from a key's second path segment, returning null if it is invalid."""
    return parse_day_first_date(split_part(key, lit("/"), lit(2)))


def parse_folder_date(key: Column) -> Column:
    """Parse the run date from a delivered or extracted file's key in either zone, else null."""
    partition_date = regexp_extract(key, r"\A[^/]*/snapshot_date=([^/]*)/ticker=", 1)
    return coalesce(parse_run_date(key), parse_date(partition_date))


def parent_folder(key: Column) -> Column:
    """Return a key's parent path without the trailing slash."""
    return regexp_extract(key, r"(?s)\A(.*)/", 1)


def decode_key(encoded_key: Column) -> Column:
    """URL-decode a key once. '+' becomes a space, and a '%' outside a valid escape is preserved."""
    return url_decode(regexp_replace(encoded_key, r"%(?!\p{XDigit}{2})", "%25"))
