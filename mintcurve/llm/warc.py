"""Write WARC files (ISO 28500) and hash the records of potentially corrupt files.

Files are streamed inside Spark tasks, using the filesystem that PyArrow resolves from their URI.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mintcurve.llm.documents import stored
from mintcurve.sources.files import Location

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_STEP_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 16
_BUFFER_BYTES = 4 << 20
_RECORDS_PER_BATCH = 10_000

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "url": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime, max_bytes: int = 1 << 30
) -> DataFrame:
    """Write one individually gzipped resource record per row of ``url`` and ``html``.

    ``output_dir`` must be new or empty. Each task rolls over to a new file at ``max_bytes``. Files
    are written to a temporary path and renamed when complete. A null ``html`` becomes an empty
    block, a null ``url`` becomes ``about:blank``, and rows are not deduplicated. Returns the
    ``archive`` name and number of ``records`` for each file.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.children():
        raise FileExistsError(f"{output_dir} is not empty")
    fs, path = target.for_tasks()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        rows = chain.from_iterable(
            zip(batch["url"], batch["html"]) for batch in batches
        )
        for file_index, first_row in zip(count(), rows):
            name = f"pages-{task.partitionId():05d}-{file_index:05d}.warc.gz"
            fs.create_dir(path)
            temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
                for record_count, (url, html) in enumerate(chain([first_row], rows), 1):
                    record = _serialize_record(
                        f"{name}#{record_count}", date, url.as_py(), html.as_py()
                    )
                    file.write(gzip.compress(record, compresslevel=1, mtime=0))
                    if file.tell() >= max_bytes:
                        break
            fs.move(temp_path, f"{path}/{name}")
            yield pa.record_batch({"archive": [name], "records": [record_count]})

    encoded_pages = pages.select(
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
        .cast("binary")
        .alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("html"),
    )
    return stored(
        encoded_pages.mapInArrow(write_partition, "archive string, records long")
    )


def hash_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hash the records of all ``.warc`` and ``.warc.gz`` files under ``input_dir``.

    Returns ``archive``, the relative file path; ``offset`` and ``length`` within the file; the
    SHA-256 ``digest`` of those bytes; ``readable``; and the target ``url``. Each corrupt byte
    range, up to the next valid record, becomes one unreadable row, so the rows cover every byte.
    The result is empty if the directory does not exist.
    """
    location = Location(spark, input_dir)
    if not location.exists():
        return spark.createDataFrame(_RECORD_SCHEMA.empty_table())
    fs, path = location.for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{path}/{archive}") as file:
                records = _iter_records(
                    io.BufferedReader(file, _BUFFER_BYTES), archive.endswith(".gz")
                )
                for rows in batched(
                    ((archive, *row) for row in records), _RECORDS_PER_BATCH
                ):
                    yield pa.record_batch(list(map(list, zip(*rows))), _RECORD_SCHEMA)

    listing = spark.read.load(
        input_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    archives = listing.select(location.relative("path").alias("archive"))
    return archives.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _serialize_record(name: str, date: str, url: bytes, block: bytes) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _iter_records(file: BinaryIO, is_gzipped: bool) -> Iterator[tuple]:
    """Yield ``(offset, length, digest, readable, url)`` for each record or corrupt byte range."""
    read_record, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if is_gzipped
        else (_read_plain_record, _WARC_MAGIC)
    )
    size = file.seek(0, io.SEEK_END)
    last_end = 0
    offset = 0
    while offset < size:
        if not (record := read_record(file, offset, size)):
            offset = _find_magic_offset(file, magic, offset + 1, size)
            continue
        if last_end < offset:
            yield last_end, offset - last_end, _hash_byte_range(
                file, last_end, offset
            ), False, None
        last_end, header = record
        url = _get_header_field(header, b"WARC-Target-URI")
        yield offset, last_end - offset, _hash_byte_range(
            file, offset, last_end
        ), True, url
        offset = last_end
    if last_end < size:
        yield last_end, size - last_end, _hash_byte_range(
            file, last_end, size
        ), False, None


def _read_gzip_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at ``offset``.

    Returns None if the member is truncated, corrupt or not a WARC record.
    """
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    try:
        while not decompressor.eof and file.tell() < size:
            prefix += decompressor.decompress(file.read(_STEP_BYTES))[
                : _MAX_HEADER_BYTES - len(prefix)
            ]
    except zlib.error:
        return None
    if not (decompressor.eof and prefix.startswith(_WARC_MAGIC)):
        return None
    return file.tell() - len(decompressor.unused_data), prefix.partition(_BLANK_LINE)[0]


def _read_plain_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the uncompressed record at ``offset``.

    Returns None if the header is invalid or the record does not match its ``Content-Length``.
    """
    file.seek(offset)
    header = file.read(_MAX_HEADER_BYTES).partition(_BLANK_LINE)[0]
    length = _get_header_field(header, b"Content-Length") or ""
    if not (header.startswith(_WARC_MAGIC) and re.fullmatch("[0-9]{1,18}", length)):
        return None
    end = offset + len(header) + int(length) + 2 * len(_BLANK_LINE)
    file.seek(min(end, size) - len(_BLANK_LINE))
    return (
        (end, header)
        if end <= size and file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\r\n" + name + rb":([^\r\n]*)", header)
    return match and match[1].decode(errors="replace").strip()


def _find_magic_offset(file: BinaryIO, magic: bytes, start: int, size: int) -> int:
    """Return the first offset of ``magic`` at or after ``start``, or ``size`` if not found."""
    for offset in range(start, size, _STEP_BYTES):
        file.seek(offset)
        if (index := file.read(_STEP_BYTES + len(magic) - 1).find(magic)) >= 0:
            return offset + index
    return size


def _hash_byte_range(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, _BUFFER_BYTES):
        digest.update(file.read(min(end - offset, _BUFFER_BYTES)))
    return digest.digest()
