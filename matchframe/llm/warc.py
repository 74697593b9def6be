"""Write WARC files (ISO 28500), make them splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially, by one task. :func:`normalise`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of their offsets. This
gives every task random access to any record.

Tasks open files directly through ``pyarrow.fs``, whose URI schemes and credentials are independent of Hadoop's.
A folder it can't access raises :class:`InaccessibleFolderError` before any task starts. Files are renamed into place
only when complete, and use the same final name in every attempt, so a lost executor leaves no partial archive
and a retry creates no duplicate.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.batches import Batches, python_values
from matchframe.llm.frames import (
    BATCH_BYTES,
    checkpoint_to_storage,
    get_shuffle_partitions,
)
from matchframe.sources.files import FilePath

RECORD_END = b"\r\n\r\n"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset bigint, length bigint, record_type string, record_id string, target_uri string"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_SPLIT_BYTES = 64 * 2**20


class CorruptArchiveError(ValueError):
    """The decompressed data is not a sequence of complete WARC records."""


class InaccessibleFolderError(OSError):
    """``pyarrow.fs`` can't access an archive folder, even though Spark may be able to."""


def write_archives(
    records: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write each partition's binary ``record`` column as one single-stream gzip archive and return each ``path``.

    Null records are skipped, and an empty partition writes no file.
    """
    output_folder = _require_accessible_folder(
        FilePath(records.sparkSession, folder).make_folder()
    )

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        with _atomic_write(path) as file:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            for batch in chain([first_batch], batches):
                file.write(
                    compressor.compress(
                        b"".join(python_values(batch["record"].drop_null()))
                    )
                )
            file.write(compressor.flush())
        yield pa.record_batch({"path": [path]})

    return checkpoint_to_storage(
        records.select("record").mapInArrow(write_partition, "path string")
    )


def normalise(
    archives: DataFrame, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the archive at each ``path`` URI into ``folder``, with one gzip member per record and an index.

    Returns each ``source`` with its new ``path``, its number of ``records`` and any ``error``. Sources may be
    single-stream gzip, multi-member gzip with any member size, or uncompressed; they are streamed and never modified.
    For a corrupt source, complete records before the corruption are kept and ``error`` describes the problem. An empty
    source produces an empty archive. Null paths are skipped and the rest deduplicated; a missing file fails the job.
    """
    output_folder = _require_accessible_folder(
        FilePath(archives.sparkSession, folder).make_folder()
    )

    def rewrite_partition(batches: Batches) -> Batches:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [_rewrite_archive(source, output_folder, compression_level)],
                _REPORT_SCHEMA,
            )

    sources = archives.select("path").dropna().distinct()
    repartitioned = sources.repartitionByRange(max(sources.count(), 1), "path")
    return checkpoint_to_storage(
        repartitioned.mapInArrow(
            rewrite_partition,
            "source string, path string, records bigint, error string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one :data:`INDEX_SCHEMA` row per record in a folder written by :func:`normalise`."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read ``file``, ``offset``, ``headers`` and ``block`` for each record in ``index``. Header names are lowercased.

    Only the listed records are read, so filter the index first. Large archives are split across tasks.
    """
    input_folder = _require_accessible_folder(
        FilePath(index.sparkSession, folder).uri()
    )

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for filename, entries in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            fs, path = _resolve_filesystem(f"{input_folder}/{filename}")
            with fs.open_input_file(path) as file:
                for entry in entries:
                    record = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                    raw_headers, _, body = record.partition(RECORD_END)
                    headers, block = (
                        _parse_headers(raw_headers.splitlines()),
                        body[: -len(RECORD_END)],
                    )
                    rows.append(
                        {
                            "file": filename,
                            "offset": entry["offset"],
                            "headers": headers,
                            "block": block,
                        }
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    entries = index.select("file", "offset", "length")
    splits = entries.repartition(
        get_shuffle_partitions(index), "file", F.floor(F.col("offset") / _SPLIT_BYTES)
    )
    schema = "file string, offset bigint, headers map<string, string>, block binary"
    return splits.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _require_accessible_folder(folder: str) -> str:
    message = f"pyarrow.fs finds no folder {folder}; use a mounted one, or HDFS, S3 or GCS with PyArrow's credentials"
    try:
        fs, path = _resolve_filesystem(folder)
        file_info = fs.get_file_info(path)
    except (pa.ArrowException, OSError) as error:
        raise InaccessibleFolderError(message) from error
    if file_info.type != FileType.Directory:
        raise InaccessibleFolderError(message)
    return folder


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file, hidden from Spark's readers, and rename it to ``uri`` if the block succeeds."""
    fs, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)


def _rewrite_archive(source: str, folder: str, compression_level: int) -> dict:
    stem = re.sub(r"[^A-Za-z0-9]", "-", posixpath.basename(source).partition(".")[0])
    filename = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {
        "source": source,
        "path": f"{folder}/{filename}",
        "records": 0,
        "error": None,
    }
    offset = 0
    fs, path = _resolve_filesystem(source)
    # Commit the index last so that it never references a missing archive.
    with (
        io.BufferedReader(fs.open_input_file(path), _CHUNK_BYTES) as file,
        _atomic_write(report["path"] + INDEX_SUFFIX) as index,
        _atomic_write(report["path"]) as archive,
    ):
        decompressed = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )
        try:
            for headers, member in _iter_gzip_members(decompressed, compression_level):
                entry = {
                    "file": filename,
                    "offset": offset,
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                }
                entry.update(
                    record_id=headers.get("warc-record-id"),
                    target_uri=headers.get("warc-target-uri"),
                )
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    return report


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """For each record in a decompressed stream, yield its headers and the record compressed as a gzip member."""
    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
        lines = [line.rstrip(b"\r\n")]
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(lines)
        if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
            raise CorruptArchiveError("a record has no length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        remaining_bytes = int(headers["content-length"])
        parts = [compressor.compress(b"\r\n".join(lines) + RECORD_END)]
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("the last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse the header fields after a record's version line. Lines starting with whitespace are continuation lines."""
    unfolded = re.sub(r"\n[ \t]+", " ", b"\n".join(lines[1:]).decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {name.strip().lower(): value.strip() for name, _, value in fields}
