"""Recompress WARC archives for random access and read records through an offset index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. `normalise_archives` decompresses each such file once and rewrites it with one gzip member
per record, as the standard recommends, along with an index of member offsets. Records can then be
fetched individually, and `read_records` can split a single large archive across many tasks.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import blake2b
from io import BufferedReader, BytesIO
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm.batches import Columns, map_batches, as_numpy, iter_chunk_ranges
from hubweave.sources.files import Folder, ManagedFolder, create_scratch_folder
from hubweave.sources.listing import resolve_arrow_location

RECORD_END = "\r\n\r\n"
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_id string, uri string"
)

_OUTCOME_SCHEMA = "source string, archive string, records bigint, error string"
_SUFFIX = ".warc.gz"

TASK_BYTES = 64 * 2**20
# A header block larger than this is treated as corrupt.
MAX_HEADER_BYTES = 16 * 2**20
_CHUNK_BYTES = 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite each `*.gz` archive under `source` into the new folder `target`, with an index.

    Record contents and order are preserved. Each task holds one compressed record in memory at a
    time and writes its files atomically, so it is safe to retry. The index is a JSON Lines file
    with one `INDEX_SCHEMA` entry per record.

    A `*.warc.gz` file directly in `source` keeps its name. Other files get a path hash appended,
    so that files with the same name in different folders do not overwrite each other.

    Returns `source`, `archive`, `records` and `error` per file. For a corrupt file, the records
    before the corruption are kept and `error` describes the problem; otherwise `error` is null.
    Zero-byte files are skipped.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(source, pathGlobFilter="*.gz", recursiveFileLookup=True).select(
        "path"
    )
    rewrite = partial(
        _normalise_archives, Folder(spark, source).uri, ManagedFolder(spark, target).uri
    )
    results = map_batches(files, rewrite, _OUTCOME_SCHEMA)
    return create_scratch_folder(spark, "normalised").materialize(results)[0]


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index of all archives in `folder`, with each `archive` as a full path."""
    index_df = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index_df.withColumn(
        "archive", F.concat(F.lit(f"{Folder(spark, folder).uri}/"), "archive")
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records listed in `index_df`. Filter the index first to read a subset.

    Returns `headers`, a map with lowercase keys, and the record's content `block`.
    """
    split_id = F.floor(F.col("offset") / TASK_BYTES)
    # Index rows are much smaller than their records. An explicit partition count stops Spark from
    # coalescing the partitions.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = index_df.select("archive", "offset", "length").repartition(
        num_partitions, "archive", split_id
    )
    entries = entries.sortWithinPartitions("archive", "offset")
    return map_batches(
        entries, _fetch_records, "headers map<string, string>, block binary"
    )


def _normalise_archives(
    root: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        name = _archive_name(source, root)
        record_count, error = _rewrite_archive(source, target, name)
        yield {
            "source": [source],
            "archive": [name],
            "records": [record_count],
            "error": [error],
        }


def _archive_name(source: str, root: str) -> str:
    folder, _, name = source.rpartition("/")
    if root in (folder, source) and name.endswith(_SUFFIX):
        return name
    path_hash = blake2b(source.removeprefix(root).encode(), digest_size=8).hexdigest()
    return f"{name.removesuffix('.gz').removesuffix('.warc')}-{path_hash}{_SUFFIX}"


def _rewrite_archive(source: str, target: str, name: str) -> tuple[int, str | None]:
    fs, path = resolve_arrow_location(source)
    record_count = offset = 0
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_CHUNK_BYTES
        ) as compressed,
        _atomic_write(f"{target}/{name}{INDEX_SUFFIX}") as index,
        _atomic_write(f"{target}/{name}") as archive,
    ):
        try:
            for headers, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb")
            ):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "record_id": headers.get("warc-record-id"),
                    "uri": headers.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            return record_count, str(exc)
    return record_count, None


def _iter_gzip_members(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and the record compressed as a separate gzip member."""
    while raw_header := _read_header(stream):
        headers = _parse_header(raw_header)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        compressor = zlib.compressobj(wbits=_GZIP_WBITS)
        parts = [compressor.compress(raw_header)]
        remaining = int(headers["content-length"])
        while remaining:
            chunk = stream.read(min(remaining, _CHUNK_BYTES))
            if not chunk:
                raise CorruptArchiveError("the archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if stream.peek(1)[:1] not in (b"", b"\r", b"\n"):
            raise CorruptArchiveError("a record goes on beyond its Content-Length")
        yield headers, b"".join(
            [*parts, compressor.compress(RECORD_END.encode()), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header block, including its closing blank line. Return empty bytes at EOF."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(_CHUNK_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with a WARC version")
    raw_header = bytearray(line)
    while raw_header and not raw_header.endswith((b"\n\r\n", b"\n\n")):
        if not (line := stream.readline(_CHUNK_BYTES)):
            raise CorruptArchiveError("the archive ends inside a record's headers")
        if len(raw_header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's headers do not end")
        raw_header += line
    return bytes(raw_header)


def _parse_header(raw_header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start, end in iter_chunk_ranges(as_numpy(batch["length"]), _CHUNK_BYTES):
            headers, blocks = [], []
            entries = batch.slice(start, end - start).to_pylist()
            for archive, archive_entries in groupby(
                entries, lambda entry: entry["archive"]
            ):
                fs, path = resolve_arrow_location(archive)
                with fs.open_input_file(path) as file:
                    buffered = BufferedReader(file, _CHUNK_BYTES)
                    for entry in archive_entries:
                        buffered.seek(entry["offset"])
                        record = BytesIO(
                            gzip.decompress(buffered.read(entry["length"]))
                        )
                        headers.append(_parse_header(_read_header(record)))
                        blocks.append(record.read(int(headers[-1]["content-length"])))
            yield {"headers": headers, "block": blocks}


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    fs, path = resolve_arrow_location(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)
