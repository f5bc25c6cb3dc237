"""Read and write the landing zone, stored as a directory of CSV files or an uploads table.

A landing directory may contain both of these layouts:

    <landing>/30-09-2024/raw_AAA3.csv                                   delivered externally
    <landing>/snapshot_date=2024-09-30/ticker=AAA3_SA-4141.../part.csv  written by extraction

The second layout hex-encodes the symbol, so symbols that differ only by case or exchange never
collide and the name is valid on any file system. Only the directory readers interpret that layout;
keys in an uploads table are always used verbatim.
"""

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    format_string,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    substr,
    unix_millis,
    url_decode,
    when,
)

from candlemill.functions.object_keys import (
    LANDING_PREFIX,
    LANDING_SUFFIX,
    parse_folder_date,
    is_hashed_key,
    is_landing_csv,
    key_aliases,
    parse_run_date,
    decode_hex_symbol,
    stable_key,
    parse_symbol,
    ticker_folder,
)
from candlemill.functions.windows import row_position
from candlemill.operators.lookup import filter_by_keys
from candlemill.operators.ordering import get_latest_records
from candlemill.operators.snapshots import RECENCY, latest_files, usable_files
from candlemill.partitioning import repartition_by_key, estimate_task_count
from candlemill.schemas import BIGINT, OHLCV, STRING, schema_of
from candlemill.series import Series
from candlemill.sources.paths import (
    absolute_path,
    empty_file_mtime,
    glob,
    list_input_files,
)
from candlemill.sources.snapshot_csv import (
    FIELD_LINE,
    UPLOAD_KEY,
    csv_rows,
    csv_text,
    parse_bars,
    validate_uploads,
    extract_ticker,
)
from candlemill.sources.tables import (
    NO_FILE_AGE_LIMIT,
    limit_listing_parallelism,
    limit_session_listing_parallelism,
    create_empty_df,
    create_small_df,
)
from candlemill.sources.text_files import is_mounted, write_text_files
from candlemill.workspace import materialize, eager_shuffle_cleanup

SNAPSHOT = Series(("snapshot_date", "symbol"))
SNAPSHOT_PARTITION_COLUMNS = ("snapshot_date", "ticker")
CSV_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{LANDING_SUFFIX}",
}
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTED_FILE_SCHEMA = schema_of(uri=STRING, upload_id=BIGINT, body=STRING)


def write_landing(snapshots: DataFrame, folder: str, all_new: bool = False) -> None:
    """Write one date-sorted CSV file per symbol and run date, overwriting only those partitions.

    A row with a null date creates its file but is not written as a bar. Files are staged and then
    moved into place atomically. Set `all_new` only if none of the files exist yet: each task then
    commits its own files, instead of the job moving them sequentially at job commit.
    """
    df = repartition_by_key(snapshots, *SNAPSHOT.keys).withColumn(
        "is_first", row_position(SNAPSHOT) == 0
    )
    with eager_shuffle_cleanup(df.sparkSession):
        if all_new and is_mounted(df.sparkSession, folder):
            _write_directly(df, folder)
        else:
            _write_with_committer(df, folder, all_new)


def _write_directly(df: DataFrame, folder: str) -> None:
    path_template = f"snapshot_date=%s/ticker=%s/part-{uuid.uuid4().hex}"
    is_first = col("is_first")
    snapshot_date = col("snapshot_date").cast("string")
    file_name = format_string(
        path_template + LANDING_SUFFIX, snapshot_date, ticker_folder("symbol")
    )
    chunks = df.sortWithinPartitions(*SNAPSHOT.columns).select(
        when(is_first, file_name).alias("name"), csv_text(is_first).alias("text")
    )
    write_text_files(chunks, folder)


def _write_with_committer(df: DataFrame, folder: str, all_new: bool) -> None:
    ticker = ticker_folder("symbol").alias("ticker")
    writer = (
        df.select("snapshot_date", ticker, inline(csv_rows(col("is_first"))))
        .filter(isnotnull(FIELD_LINE))
        .sortWithinPartitions(*SNAPSHOT_PARTITION_COLUMNS, "line_order", FIELD_LINE)
        .drop("line_order")
        .write.partitionBy(*SNAPSHOT_PARTITION_COLUMNS)
        .options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    )
    if all_new:
        writer.options(**TASK_COMMIT_OPTIONS).csv(folder, mode="append")
    else:
        writer.option("partitionOverwriteMode", "dynamic").csv(folder, mode="overwrite")


def read_landing(
    spark: SparkSession,
    folder: str,
    run_dates: Iterable[dt.date] | None = None,
    live: bool = False,
) -> DataFrame:
    """Read the uploads in a landing directory, listing only `run_dates` if given.

    A file's modification time is used as its `upload_id`, and the file is opened only if `body` is
    needed. Zero-byte files have an empty `body`. Set `live` if the directory is being modified
    concurrently, so that files deleted after listing are skipped instead of failing the job.
    """
    nonempty_uploads = read_nonempty_uploads(spark, folder, run_dates, live)
    return nonempty_uploads.union(list_empty_uploads(nonempty_uploads, folder))


def read_nonempty_uploads(
    spark: SparkSession,
    folder: str,
    run_dates: Iterable[dt.date] | None = None,
    live: bool = False,
) -> DataFrame:
    """Read uploads like `read_landing`, excluding zero-byte files, which Spark skips."""
    patterns = [folder]
    if run_dates is not None:
        patterns = [
            f"{folder}/{{{run_date:%d-%m-%Y},snapshot_date={run_date}}}"
            for run_date in run_dates
        ]
    paths = [path for pattern in patterns for path in glob(spark, pattern)]
    if not paths:
        return _to_uploads(create_empty_df(spark, LISTED_FILE_SCHEMA), folder)
    with limit_listing_parallelism(spark):
        reader = spark.read.options(**CSV_LISTING_OPTIONS, ignoreMissingFiles=live)
        files = reader.load(paths, "binaryFile", BINARY_FILE_SCHEMA)
    # Coalesce because Spark's 4 MB open cost per file would create a task for every few files.
    uploads = _to_uploads(_to_listed_files(files), folder)
    num_tasks = estimate_task_count(files)
    return uploads.coalesce(num_tasks) if num_tasks else uploads


def list_empty_uploads(nonempty_uploads: DataFrame, folder: str) -> DataFrame:
    """Return the zero-byte files that `read_nonempty_uploads` skipped, without opening any file."""
    spark = nonempty_uploads.sparkSession
    listed = create_small_df(
        spark,
        [(uri,) for uri in list_input_files(nonempty_uploads)],
        schema_of(uri=STRING),
    )
    listed = listed.withColumn(
        "object_key", stable_key(_object_key_from_uri(spark, folder))
    )
    skipped_files = listed.join(nonempty_uploads, "object_key", "left_anti").collect()
    # Recheck the size: a file written after listing must not be reported empty with its new mtime.
    mtimes = ((row.uri, empty_file_mtime(spark, row.uri)) for row in skipped_files)
    empty_files = [(uri, mtime, "") for uri, mtime in mtimes if mtime is not None]
    return _to_uploads(create_small_df(spark, empty_files, LISTED_FILE_SCHEMA), folder)


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the uploads in a landing directory, one row per new path with a non-empty file."""
    limit_session_listing_parallelism(spark)
    # An extraction rerun may replace a file after it is listed but before it is read.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, ignoreMissingFiles=True
    )
    files = reader.load(
        folder,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        **CSV_LISTING_OPTIONS,
        **NO_FILE_AGE_LIMIT,
    )
    return _to_uploads(_to_listed_files(files), folder)


def uploads_from_log(upload_log: DataFrame) -> DataFrame:
    """Select the landing uploads from a batch or streaming log of all uploads to the bucket."""
    key = col("object_key")
    return upload_log.filter(is_landing_csv(key)).select(
        *UPLOAD_KEY,
        parse_run_date(key).alias("snapshot_date"),
        lit(None).cast(STRING).alias("named_symbol"),
        "body",
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per object key. Parsing and feature steps reuse this shuffle."""
    return get_latest_records(uploads, ["object_key"], ["upload_id"])


def filter_uploads_by_keys(uploads: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the uploads whose `object_key` is in `keys`, pruning most or all other files."""
    return filter_by_keys(uploads, keys.select("object_key"))


def fetch_landing_files(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Read the landing files that match `keys` on `stable_key`, listing only their runs."""
    key = col("object_key")
    return filter_uploads_by_keys(
        _read_runs_for_keys(keys, folder),
        keys.select(stable_key(key).alias("object_key")),
    )


def snapshot_bars(current_uploads: DataFrame, status: DataFrame) -> DataFrame:
    """Return the bars from each symbol's latest usable file, never mixing bars across files."""
    bars = parse_bars(current_uploads, latest_files(status))
    return bars.select("symbol", "snapshot_date", "date", *OHLCV)


def read_snapshot(
    uploads: DataFrame,
    run_date: dt.date | None = None,
    symbols: Iterable[str] | None = None,
) -> DataFrame:
    """Read the history of `symbols` (default: all) as of `run_date` or their latest usable runs.

    Files are selected by object key, upload ID and ticker line. Only each symbol's latest file is
    shuffled and validated, with a fallback to its older files if that one is unusable.
    """
    snapshot_date = col("snapshot_date")
    uploads = uploads.filter(
        snapshot_date.isNotNull() if run_date is None else snapshot_date == run_date
    )
    symbol = coalesce("named_symbol", extract_ticker("body")).alias("symbol")
    files = latest_uploads(uploads.select(*UPLOAD_KEY, snapshot_date, symbol)).dropna(
        subset="symbol"
    )
    files = materialize(
        files if symbols is None else files.filter(files.symbol.isin(list(symbols)))
    )

    def validate_and_parse(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        candidate_uploads = latest_uploads(
            filter_by_keys(uploads, candidates.select(*UPLOAD_KEY))
        )
        status = materialize(usable_files(validate_uploads(candidate_uploads)))
        return status, snapshot_bars(candidate_uploads, status)

    latest = get_latest_records(files, ["symbol"], [*RECENCY, "object_key"])
    usable_status, bars = validate_and_parse(latest)
    fallback_files = files.join(usable_status, "symbol", "left_anti").join(
        latest, "object_key", "left_anti"
    )
    return (
        bars
        if fallback_files.isEmpty()
        else bars.union(validate_and_parse(fallback_files)[1])
    )


def read_by_landing_keys(folder: str, keys: DataFrame) -> DataFrame:
    """Read the bars for each distinct `object_key`, either a file's own key or its snapshot alias.

    Only the runs referenced by the keys are listed, and files are selected by path. The exception
    is a symbol too long to encode in a path, which is read from the file's contents.
    """
    key = col("object_key")
    keys = keys.filter(is_landing_csv(key))
    uploads = _read_runs_for_keys(keys, folder)
    unhashed_uploads = uploads.filter(~is_hashed_key(key)).withColumn(
        "named_symbol", decode_hex_symbol(key)
    )
    aliases = unhashed_uploads.union(uploads.filter(is_hashed_key(key))).select(
        key, explode(key_aliases(key, "named_symbol", "snapshot_date")).alias("name")
    )
    matched_aliases = materialize(
        aliases.join(keys.select(key.alias("name")), "name", "left_semi")
    )
    files = latest_uploads(
        filter_by_keys(uploads, matched_aliases.select(key), computed=True)
    )
    bars = parse_bars(
        files, validate_uploads(files).join(matched_aliases, "object_key")
    )
    return bars.select(
        col("name").alias("object_key"), "symbol", "snapshot_date", "date", *OHLCV
    )


def _read_runs_for_keys(keys: DataFrame, folder: str) -> DataFrame:
    runs = keys.select(parse_folder_date(col("object_key"))).distinct()
    run_dates = [run_date for (run_date,) in runs.collect()]
    return read_landing(
        keys.sparkSession, folder, None if None in run_dates else run_dates
    )


def _to_listed_files(files: DataFrame) -> DataFrame:
    # Spark prunes files only for filters on `_metadata`.
    return files.select(
        col("_metadata.file_path").alias("uri"),
        unix_millis("modificationTime").alias("upload_id"),
        col("content").cast("string").alias("body"),
    )


def _object_key_from_uri(spark: SparkSession, folder: str) -> Column:
    """Derive the object key from the percent-encoded `uri`, treating '+' as a literal plus."""
    encoded_uri = replace("uri", lit("+"), lit("%2B"))
    path = url_decode(regexp_replace(encoded_uri, r"\A[^:/]+:(//[^/]*)?", ""))
    relative_path = substr(path, lit(len(f"{absolute_path(spark, folder)}/") + 1))
    return concat(lit(LANDING_PREFIX), relative_path)


def _to_uploads(files: DataFrame, folder: str) -> DataFrame:
    key = _object_key_from_uri(files.sparkSession, folder)
    return files.select(
        stable_key(key).alias("object_key"),
        "upload_id",
        parse_folder_date(key).alias("snapshot_date"),
        parse_symbol(key, extract_ticker("body")).alias("named_symbol"),
        "body",
    )
