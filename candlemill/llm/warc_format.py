"""Encode and parse WARC records and archives (a dictionary, then one Zstandard frame per record)."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import Any, BinaryIO

import zstandard

# Magic numbers for Zstandard frames, skippable frames and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
RUN_LENGTH_BLOCK = 1

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"
CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")

MAX_RECORD_BYTES = 1 << 30
SCAN_BYTES = 64 << 10
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 256
SAMPLE_BYTES = 4 << 10


class InvalidArchive(ValueError):
    """Raised when an archive or record is malformed."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join((VERSIONS[-1], *lines)).encode() + BLANK_LINE + block + BLANK_LINE
    )


def skippable_frame(data: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


def pack_archive(records: Sequence[bytes]) -> bytes:
    """Compress `records` into an archive, with a dictionary if there are enough to train one."""
    step = max(len(records) // DICTIONARY_SAMPLES, 1)
    samples = [record[:SAMPLE_BYTES] for record in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
        dict_frame = skippable_frame(
            zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join((dict_frame, *map(compressor.compress, records)))


def read_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield each parsed record, or an `error`, with the `offset` and `length` of its frame.

    Corruption only loses the affected records. A frame that fails to decode may declare the wrong
    length, so its error spans the bytes up to the next magic number, where reading resumes.
    """
    reader = _PushbackReader(stream)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while frame := bytearray(reader.read(1)):
        try:
            magic = _read_rest_of_frame(reader, frame)
            length, record = len(frame), None
            if magic == FRAME_MAGIC:
                record = _try_parse_record(
                    _decompress_frame(decompressor, bytes(frame))
                )
            elif magic == DICTIONARY_MAGIC:
                if offset:
                    raise InvalidArchive(
                        "a dictionary frame that does not lead the archive"
                    )
                decompressor = _build_decompressor(bytes(frame[8:]))
        except (InvalidArchive, zstandard.ZstdError) as error:
            reader.unread(frame[1:])
            length = 1 + reader.skip_to(FRAME_MAGIC.to_bytes(4, "little"))
            record = {"error": str(error)}
        if record:
            yield {"offset": offset, "length": length, **record}
        offset += length


class _PushbackReader:
    """Wraps a non-seekable stream with a pushback buffer."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._put_back = io.BytesIO()

    def read(self, size: int) -> bytes:
        data = self._put_back.read(size)
        return data if len(data) == size else data + self._stream.read(size - len(data))

    def unread(self, data: bytes | bytearray) -> None:
        self._put_back = io.BytesIO(data + self._put_back.read())

    def skip_to(self, marker: bytes) -> int:
        """Advance to the next `marker`, or to EOF, and return the number of bytes skipped."""
        n_read, data = 0, b""
        while chunk := self.read(SCAN_BYTES):
            n_read = n_read + len(chunk)
            data = data[1 - len(marker) :] + chunk
            if (pos := data.find(marker)) >= 0:
                self.unread(data[pos:])
                return n_read - (len(data) - pos)
        return n_read


def _read_rest_of_frame(reader: _PushbackReader, frame: bytearray) -> int:
    """Read the rest of `frame` in place, using its block headers, and return its magic number."""

    def read_exact(size: int) -> bytes:
        if len(frame) + size > MAX_RECORD_BYTES:
            raise InvalidArchive("a frame is too long")
        data = reader.read(size)
        frame.extend(data)
        if len(data) < size:
            raise InvalidArchive("the archive ends inside a frame")
        return data

    read_exact(3)
    magic = int.from_bytes(frame, "little")
    if magic in SKIPPABLE_MAGICS:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif magic == FRAME_MAGIC:
        has_checksum = read_exact(1)[0] >> 2 & 1
        read_exact(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            header = int.from_bytes(read_exact(3), "little")
            is_last = header & 1
            read_exact(1 if header >> 1 & 3 == RUN_LENGTH_BLOCK else header >> 3)
        read_exact(4 * has_checksum)
    else:
        raise InvalidArchive("not a Zstandard frame")
    return magic


def _try_parse_record(data: bytes) -> dict[str, Any]:
    try:
        return parse_record(data)
    except InvalidArchive as error:
        return {"error": str(error)}


def _build_decompressor(data: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(data[:4], "little") == FRAME_MAGIC:
        data = _decompress_frame(zstandard.ZstdDecompressor(), data)
    dictionary = zstandard.ZstdCompressionDict(data, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    data = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        data.extend(chunk)
        if len(data) > MAX_RECORD_BYTES:
            raise InvalidArchive("a record is too long")
    return bytes(data)


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse exactly one record, validating its version, mandatory fields, length and digests."""
    raw_header, separator, rest = record.partition(BLANK_LINE)
    version, *lines = raw_header.decode(errors="replace").split("\r\n")
    if version not in VERSIONS or not separator:
        raise InvalidArchive("no WARC header")
    if any(":" not in line and not line.startswith((" ", "\t")) for line in lines):
        raise InvalidArchive("a header line without a field name")
    headers = _parse_headers(lines)
    for name in MANDATORY_FIELDS:
        if not headers.get(name):
            raise InvalidArchive(f"no {name}")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise InvalidArchive("warc-date is no date") from None
    block = rest.removesuffix(BLANK_LINE)
    if block == rest or headers["content-length"].lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise InvalidArchive("content-length does not match the frame")
    _check_digest(headers, "warc-block-digest", block)

    http_headers = None
    body = block
    is_chunked = False
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, body = block.partition(BLANK_LINE)
        http_headers = _parse_headers(
            raw_http_header.decode("latin-1").split("\r\n")[1:]
        )
        is_chunked = (
            http_headers.get("transfer-encoding", "").lower().endswith("chunked")
        )
    payload = _decode_chunked_body(body) if is_chunked else body
    # In revisit and truncated records, the payload digest covers bytes that are not in the record.
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        # Crawlers may hash the body before or after chunked decoding, so accept either.
        _check_digest(headers, "warc-payload-digest", payload, body)
    return {
        "record_type": headers["warc-type"],
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Truncated or already decoded bodies are returned unchanged."""
    chunks, pos = [], 0
    while chunk_header := CHUNK_HEAD.match(body, pos):
        chunk_end = chunk_header.end() + int(chunk_header[1], 16)
        if chunk_end == chunk_header.end():
            return b"".join(chunks)
        if not body.startswith(b"\r\n", chunk_end):
            break
        chunks.append(body[chunk_header.end() : chunk_end])
        pos = chunk_end + 2
    return body


def _parse_headers(lines: Sequence[str]) -> dict[str, str]:
    """Map lowercase header names to values, unfolding lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    name = None
    for line in lines:
        if line.startswith((" ", "\t")) and name is not None:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _check_digest(headers: Mapping[str, str], name: str, *candidates: bytes) -> None:
    """Raise if header `name` holds a supported digest that matches none of `candidates`."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return
    for data in candidates:
        actual = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(actual).decode().lower().rstrip("=")
        if expected.rstrip("=") in (base32, actual.hex()):
            return
    raise InvalidArchive(f"{name} does not match")
