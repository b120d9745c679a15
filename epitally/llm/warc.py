"""Write and scan web archives (WARC 1.1, ISO 28500) on any file system that Spark supports."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    substring,
    when,
)

from epitally.llm.arrays import iter_bytes
from epitally.sources.files import FileSystem, parallel_map

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(r"^([\w-]+):[ \t]*(.*?)[ \t]*\r$", re.MULTILINE)
_RECORD_END = b"\r\n\r\n"
_INFLATE_CHUNK_BYTES = 1 << 14
_RECORDS_PER_BATCH = 512

_SCAN_FIELDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "sound": pa.bool_(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "content": pa.binary(),
    }
)
_SCAN_SCHEMA = (
    "file string, offset long, length long, digest binary, sound boolean, "
    "record_id string, record_type string, url string, content binary"
)


def resource_record(
    key: Column, url: Column, page: Column, fetched_at: Column
) -> Column:
    """Build a WARC resource record with a block digest, using the standard per-record gzip.

    The record ID is derived from ``key``, the URL and the page. A null page is stored as empty
    content and a null URL as ``about:blank``. Control characters are stripped from the URL.
    ``fetched_at`` is a timezone-naive timestamp interpreted as UTC; null defaults to the Unix epoch.
    """

    @arrow_udf("binary")
    def gzip_records(records: pa.Array) -> pa.Array:
        return pa.array(map(_gzip, iter_bytes(records)), pa.binary(), size=len(records))

    content = coalesce(page, lit("")).cast("binary")
    digest = sha2(content, 256)
    id_hash = md5(concat_ws(" ", key.cast("string"), url, digest))
    timestamp = coalesce(
        fetched_at.cast("timestamp_ntz"), lit("1970-01-01").cast("timestamp_ntz")
    )
    header = format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\nWARC-Block-Digest: sha256:%s\r\n"
        "Content-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        regexp_replace(timestamp.cast("string"), " (.*)", "T$1Z"),
        coalesce(regexp_replace(url, r"\p{Cntrl}", ""), lit("about:blank")),
        digest,
        octet_length(content),
    )
    return gzip_records(concat(header.cast("binary"), content, lit(_RECORD_END)))


def write_warc(records: DataFrame, folder: str, records_per_file: int = 10_000) -> None:
    """Write the gzipped ``record`` column to a new folder as ``part-<task>-<n>.warc.gz`` files.

    Uses Spark's text writer so that a lost executor leaves no partial file. The writer appends a
    line separator to each row, so the trailing NUL byte of every ``resource_record`` record is
    stripped and written back as that separator. Null records are skipped.
    """
    record = col("record")
    size = octet_length("record")
    ends_with_nul = substring(record, size, 1) == lit(b"\0")
    trimmed = when(ends_with_nul, substring(record, 1, size - 1).cast("string"))
    format_error = raise_error(
        lit("Only records made by resource_record can be written")
    )
    lines = records.select(
        when(isnotnull(record), trimmed.otherwise(format_error))
    ).dropna()
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )

    fs = FileSystem(records.sparkSession, folder)

    def rename_part_file(name: str) -> None:
        if match := re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name):
            fs.rename(
                f"{folder}/{name}", f"{folder}/part-{match[1]}-{match[2]}.warc.gz"
            )

    parallel_map(rename_part_file, fs.children(folder))


def scan_warc(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Recursively scan a folder's ``.warc`` and ``.warc.gz`` files, returning one row per record.

    Each row has the relative ``file`` path and the ``offset``, ``length`` and SHA-256 ``digest`` of
    the stored bytes. Every byte of a file belongs to exactly one row: a byte range that fails to
    parse, or fails its checksum or block digest, becomes a row with ``sound`` set to false, and the
    scan resumes at the next record. Valid rows also have ``record_id``, ``record_type``, ``url``
    and, if requested, ``content``. Each task loads one file at a time, up to Spark's 2 GB limit.
    """
    root = FileSystem(spark, folder).absolute(folder).rstrip("/")

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                data = memoryview(content.as_buffer()).cast("B")
                rows = _scan_file(path[len(root) + 1 :], data, with_content)
                while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(batch_rows, _SCAN_FIELDS)

    files = spark.read.load(
        root, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(scan_files, _SCAN_SCHEMA)


def _gzip(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a NUL byte.

    A gzip member ends with its uncompressed size, so its last byte is zero for records under 16 MB.
    Larger records are padded with an empty member.
    """
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    member = compressor.compress(record) + compressor.flush()
    return member if member[-1] == 0 else member + _gzip(b"")


def _scan_file(path: str, data: memoryview, with_content: bool) -> Iterator[dict]:
    def build_row(start: int, end: int, is_valid: bool) -> dict:
        digest = hashlib.sha256(data[start:end]).digest()
        return dict(
            file=path, offset=start, length=end - start, digest=digest, sound=is_valid
        )

    is_gzipped = path.endswith(".gz")
    start_pattern = re.compile(_GZIP_MAGIC if is_gzipped else b"WARC/")
    read_record = _read_gzipped_record if is_gzipped else _read_record
    prev_end = position = 0
    while match := start_pattern.search(data, position):
        parsed = read_record(data[match.start() :])
        if parsed is None:
            position = match.start() + 1
            continue
        if match.start() > prev_end:
            yield build_row(prev_end, match.start(), False)
        length, fields, content = parsed
        prev_end = position = match.start() + length
        yield build_row(match.start(), prev_end, True) | {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "content": bytes(content) if with_content else None,
        }
    if prev_end < len(data):
        yield build_row(prev_end, len(data), False)


def _read_record(data: memoryview) -> tuple[int, dict[str, str], memoryview] | None:
    """Parse the leading record into (stored length, header fields, content), or None if invalid."""
    header = _HEADER.match(data)
    pairs = _FIELD.findall(header[1].decode(errors="replace")) if header else []
    fields = {name.lower(): value for name, value in pairs}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    end = header.end() + int(fields["content-length"])
    content = data[header.end() : end]
    is_complete = data[end : end + len(_RECORD_END)] == _RECORD_END
    if is_complete and _matches_digest(content, fields.get("warc-block-digest", "")):
        return end + len(_RECORD_END), fields, content
    return None


def _read_gzipped_record(
    data: memoryview,
) -> tuple[int, dict[str, str], memoryview] | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    offset = 0
    try:
        while not decompressor.eof and offset < len(data):
            chunks.append(
                decompressor.decompress(data[offset : offset + _INFLATE_CHUNK_BYTES])
            )
            offset = min(offset + _INFLATE_CHUNK_BYTES, len(data))
    except zlib.error:
        return None
    record = memoryview(b"".join(chunks))
    parsed = _read_record(record) if decompressor.eof else None
    if parsed is None or parsed[0] != len(record):
        return None
    length = offset - len(decompressor.unused_data)
    if (
        data[length - 1] != 0
        and data[length:][: len(empty_member := _gzip(b""))] == empty_member
    ):
        length += len(empty_member)
    return length, *parsed[1:]


def _matches_digest(content: memoryview, expected_digest: str) -> bool:
    """Verify a hex or Base32 digest. Return True if it is missing or its algorithm unsupported."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == _encode_base32(digest)


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
