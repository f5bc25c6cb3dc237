"""Read and write web pages as Zstandard WARC archives on any file system Spark supports."""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, struct, when

from candlemill.llm import warc_format
from candlemill.llm.frames import (
    BLOCK_BYTES,
    arrow_schema,
    limit_arrow_batch_size,
    column,
    digest,
    salted_join,
    utf8,
)
from candlemill.llm.scratch import scratch
from candlemill.sources.paths import resolve_arrow_path, resolve_hadoop_path

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 << 20
LOADED_WHOLE_BYTES = 128 << 20
RECORDS = (
    "archive string, offset long, length long, record_type string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

T = TypeVar("T")


def read_archives(
    spark: SparkSession, folder: str, loaded_whole_bytes: int = LOADED_WHOLE_BYTES
) -> DataFrame:
    """Read every `*.warc.zst` under `folder` into one row per record, with schema `RECORDS`.

    An archive's dictionary comes from its leading skippable frame. Each subsequent frame must
    decode to exactly one record with a valid header, length and digests. An invalid frame produces
    a row with only its location and an `error`, and reading resumes at the next frame. Header names
    are lowercased. `payload` is the block with the HTTP status line, headers and chunked transfer
    encoding removed; its `content-encoding` is not decoded. Empty files and folders yield no rows.

    Spark loads archives of up to `loaded_whole_bytes` into memory. Tasks stream larger ones through
    Arrow's file systems, so memory use does not grow with file size.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    is_small = col("length") <= loaded_whole_bytes
    uri = col("_metadata.file_path").alias("path")
    large_files = files.filter(~is_small).select(uri, lit(None).cast("binary"))
    schema = arrow_schema(RECORDS)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(path, content.as_py()) as stream:
                    for record in warc_format.read_records(stream):
                        yield {"archive": path, **record}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _batch_by_size(
            iter_records(batches), _estimate_record_bytes, BLOCK_BYTES
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    return (
        files.filter(is_small)
        .select(uri, "content")
        .union(large_files)
        .mapInArrow(decode, RECORDS)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page into archives in `folder`, which must not exist yet.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response record and the others as revisit records. Rows tied for that id,
    such as duplicate rows, are all responses, and null ids sort lowest. Ids are stored in
    `WARC-Page-ID` and `WARC-Refers-To-Page-ID`. Null HTML becomes an empty payload and a null URL
    becomes `about:blank`. Large pages are not split, so an archive can exceed its target size.
    Other columns are ignored, and empty input creates a folder with no records.
    """
    limit_arrow_batch_size(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = struct(column(id_col), column(url_col)).cast("struct<id: long, url: string>")
    df = pages.select(page.alias("page"), utf8(html_col).alias("payload"))
    df = df.withColumn("digest", digest(col("payload")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_key = f"{folder} {TaskContext.get().partitionId()}"
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            _format_page_record(row, date, f"{task_key} {i}")
            for i, row in enumerate(rows)
        )
        for record_batch in _batch_by_size(records, len, ARCHIVE_BYTES):
            # Spark's text writer appends a newline to each row, completing the skippable frame.
            archive = (
                warc_format.pack_archive(record_batch)
                + warc_format.skippable_frame(b"\n")[:-1]
            )
            yield pa.record_batch({"archive": [archive]})

    with scratch(pages.sparkSession, "warc-payloads") as materialize:
        eligible_df = df.filter(octet_length("payload") >= min_revisit_bytes)
        groups = eligible_df.groupBy("digest").agg(
            count("*").alias("n"), F.max("page").alias("first")
        )
        df = salted_join(
            df, materialize(groups.filter("n > 1")), "digest", "n", "page", "left"
        )
        original = when(~col("page.id").eqNullSafe(col("first.id")), col("first"))
        archives = df.select("page", "payload", original.alias("original"))
        archives = archives.mapInArrow(encode, "archive binary")
        writer = archives.select(col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            folder, compression="none", lineSep="\n"
        )
    _rename_to_archives(pages.sparkSession, folder)


def _format_page_record(row: dict[str, Any], date: str, record_key: str) -> bytes:
    page = row["page"]
    payload = row["payload"]
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": warc_format.format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["id"],
        }
    http_header = HTTP_HEAD % len(payload) + warc_format.BLANK_LINE
    return warc_format.format_record(
        fields, http_header if original else http_header + payload
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=URL_PUNCTUATION) if url else "about:blank"


def _rename_to_archives(spark: SparkSession, folder: str) -> None:
    """Rename the `.txt` files that Spark just committed to use the archive suffix."""
    path, file_system = resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            target, _ = resolve_hadoop_path(
                spark, f"{folder}/{name.removesuffix('.txt')}{SUFFIX}"
            )
            if not file_system.rename(status.getPath(), target):
                raise OSError(f"could not rename {name} in {folder}")


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, fs_path = resolve_arrow_path(path)
    return file_system.open_input_stream(
        fs_path, compression=None, buffer_size=BLOCK_BYTES
    )


def _estimate_record_bytes(record: dict[str, Any]) -> int:
    return len(record.get("payload", b"")) + 1024


def _batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches `target_size`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
