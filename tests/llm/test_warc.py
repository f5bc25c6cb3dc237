import io
from collections import Counter

import pytest
import zstandard
from pyspark.errors import AnalysisException

from candlemill.llm import warc, warc_format
from candlemill.llm.warc import read_archives, write_archives
from candlemill.llm.warc_format import (
    format_record,
    pack_archive,
    format_sha1_digest,
    skippable_frame,
)
from tests.llm.support import EDGE_CASE_TEXTS, row_multiset, random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
PAYLOADS = [random_text(seed, 80).encode() for seed in range(60)]
RECORDS = [format_record(FIELDS, payload) for payload in PAYLOADS]


def read(archive):
    return list(warc_format.read_records(io.BytesIO(archive)))


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 50_000)
    texts = [*EDGE_CASE_TEXTS, random_text(1, 90_000), "a\r\n\r\nb", *["hot"] * 400]
    rows = [(i, f"https://example.org/{i}", text) for i, text in enumerate(texts)]
    rows += [rows[3], (None, None, "hot"), (None, "x\r\nWARC-Type: forged", "no id")]
    archive_dir = str(tmp_path / "archives")
    write_archives(table(spark, rows, PAGES_SCHEMA), archive_dir)

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        duplicate_ids = [
            i for i, _, other in rows if (other or "") == (html or "") and i is not None
        ]
        original_id = (
            max(duplicate_ids)
            if duplicate_ids and max(duplicate_ids) != page_id
            else None
        )
        content = ("response", payload) if original_id is None else ("revisit", b"")
        expected[
            page_id,
            original_id,
            format_sha1_digest(payload),
            len(payload),
            *content,
            None,
        ] += 1
    records_df = read_archives(spark, archive_dir)
    actual_df = records_df.selectExpr(
        "CAST(headers['warc-page-id'] AS long)",
        "CAST(headers['warc-refers-to-page-id'] AS long)",
        "headers['warc-payload-digest']",
        "CAST(http_headers['content-length'] AS long)",
        *["record_type", "payload", "error"],
    )
    assert row_multiset(actual_df, "*") == expected
    assert len(row_multiset(records_df, "headers.`warc-record-id`")) == len(rows)
    streamed_df = read_archives(spark, archive_dir, loaded_whole_bytes=0)
    columns = ["archive", "offset", "payload"]
    assert row_multiset(streamed_df, *columns) == row_multiset(records_df, *columns)
    assert len(row_multiset(records_df, "archive")) > 3


def test_small_payloads_are_not_deduplicated_and_output_is_not_overwritten(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    archive_dir = str(tmp_path / "archives")
    write_archives(pages_df, archive_dir, min_revisit_bytes=3)
    with pytest.raises(AnalysisException):
        write_archives(pages_df, archive_dir)
    revisits_df = read_archives(spark, archive_dir).filter("record_type = 'revisit'")
    assert row_multiset(revisits_df, "headers.`warc-page-id`") == {("3",): 1}


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_dictionary_is_required_and_may_be_compressed_or_uncompressed():
    archive = pack_archive(RECORDS)
    start = read(archive)[0]["offset"]
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    raw_dict_frame = skippable_frame(
        zstandard.decompress(archive[8:start]), warc_format.DICTIONARY_MAGIC
    )
    for variant in (
        archive,
        raw_dict_frame + skippable_frame(b"other") + archive[start:],
    ):
        assert [record["payload"] for record in read(variant)] == PAYLOADS
    assert ["error" in record for record in read(archive[start:])] == [True] * len(
        RECORDS
    )


# Synthetic records, deliberately corrupted for this test.
@pytest.mark.parametrize(
    ("record", "error"),
    [
        (RECORDS[1].replace(b"WARC/1.1", b"WARC/9.9"), "no WARC header"),
        (RECORDS[1].replace(b"WARC-Type:", b"WARC-Kind:"), "no warc-type"),
        (RECORDS[1].replace(b"WARC-Type:", b"WARC-Type"), "without a field name"),
        (RECORDS[1].replace(b"2024-01", b"2024-13"), "no date"),
        (
            RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 1"),
            "content-length",
        ),
        (RECORDS[1][:-2], "content-length"),
        (RECORDS[1] * 2, "content-length"),
        (RECORDS[1][:-5] + b"?\r\n\r\n", "warc-block-digest"),
        (
            format_record(
                FIELDS | {"WARC-Payload-Digest": format_sha1_digest(b"a")}, b"b"
            ),
            "payload-digest",
        ),
    ],
    ids="version field line date length ending two block payload".split(),
)
def test_invalid_record_is_reported_and_reading_continues(record, error):
    first, invalid, last = read(pack_archive([RECORDS[0], record, RECORDS[2]]))
    assert (first["payload"], last["payload"]) == (PAYLOADS[0], PAYLOADS[2])
    assert error in invalid["error"]


def test_corrupted_and_truncated_frames_are_reported():
    archive = bytearray(pack_archive(RECORDS))
    second = read(archive)[1]
    archive[second["offset"] + second["length"] - 1] ^= 1
    error_indices = [
        i for i, record in enumerate(read(archive[:-3])) if "error" in record
    ]
    assert error_indices == [1, len(RECORDS) - 1]
    assert read(b"plain text") == [
        {"offset": 0, "length": 10, "error": "not a Zstandard frame"}
    ]


def test_corrupting_any_frame_byte_does_not_affect_other_records():
    archive = pack_archive(RECORDS)
    second = read(archive)[1]
    for offset in range(second["offset"], second["offset"] + second["length"]):
        corrupted = bytearray(archive)
        corrupted[offset] ^= 0x5A
        records = read(corrupted)
        # A corrupted back-reference may point to identical bytes, leaving the record intact.
        has_error = any("error" in record for record in records)
        expected = [PAYLOADS[0], *PAYLOADS[2:]] if has_error else PAYLOADS
        assert [
            record["payload"] for record in records if "error" not in record
        ] == expected
        assert records[0]["offset"] + sum(
            record["length"] for record in records
        ) == len(archive)


@pytest.mark.parametrize("n_stray", range(1, 12))
def test_stray_bytes_between_frames_produce_one_error(monkeypatch, n_stray):
    monkeypatch.setattr(warc_format, "SCAN_BYTES", 5)
    first_frame, second_frame = map(zstandard.compress, RECORDS[:2])
    first, invalid, last = read(first_frame + b"\x28" * n_stray + second_frame)
    assert [first["payload"], last["payload"]] == PAYLOADS[:2]
    assert invalid == {
        "offset": len(first_frame),
        "length": n_stray,
        "error": "not a Zstandard frame",
    }


CHUNKED_BODY = b"5;note=x\r\n<p>ab\r\nA\r\nc\r\ndef</p>\r\n0\r\nExpires: never\r\n\r\n"
DECODED_BODY = b"<p>abc\r\ndef</p>"


@pytest.mark.parametrize(
    ("body", "digested", "expected"),
    [
        (CHUNKED_BODY, DECODED_BODY, DECODED_BODY),
        (CHUNKED_BODY, CHUNKED_BODY, DECODED_BODY),
        (DECODED_BODY, DECODED_BODY, DECODED_BODY),
        (CHUNKED_BODY[:22], CHUNKED_BODY[:22], CHUNKED_BODY[:22]),
        (b"0\r\n\r\n", b"", b""),
        (CHUNKED_BODY, b"other", "warc-payload-digest does not match"),
    ],
    ids="joined as-sent joined-by-crawler cut empty wrong".split(),
)
def test_chunked_response_is_decoded_and_validated(body, digested, expected):
    fields = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": format_sha1_digest(digested),
    }
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    [record] = read(pack_archive([format_record(FIELDS | fields, block)]))
    assert record.get("payload", record.get("error")) == expected
