import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hubweave.llm.corpus import SCHEMAS
from hubweave.llm.page_archives import archive_pages, archived_pages, read_pages
from hubweave.llm.warc import (
    MAX_HEADER_BYTES,
    normalise_archives,
    read_index,
    read_records,
)
from tests.llm.corpora import min_non_null
from tests.support import bag, create_df

PAGES = [
    (3, "http://a.example/copy", "<p>é𝒜\x00</p>"),
    (1, "http://a.example/\r\nWARC-Type: forged", "<p>é𝒜\x00</p>"),
    (None, None, "<p>é𝒜\x00</p>"),
    (4, "http://a.example/a b", None),
    (5, "", ""),
    (6, "http://a.example/twice", "\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\n\r\n"),
    (6, "http://a.example/twice", "\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\n\r\n"),
    (None, "http://a.example/nameless", "alone"),
    (7, "http://a.example/long", "long " * 500_000),
]


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-record-id: <{record_id}>\r\nNote: folded\r\n line\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    random_bytes = random.Random(1).randbytes(3_000_000)
    blocks = {"binary": random_bytes, "empty": b"", "inner": record(0, b"")}
    records = [record(name, block) for name, block in blocks.items()]
    source = tmp_path / "one stream"
    target = tmp_path / "50% done"
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    # These two files are intentionally corrupt.
    (source / "cut.warc.gz").write_bytes(
        gzip.compress(record("saved", b"x") + records[0])[:9999]
    )
    (source / "other.gz").write_bytes(gzip.compress(b"not an archive"))

    results = normalise_archives(spark, str(source), str(target)).collect()
    assert {
        Path(row.source).name: (row.records, bool(row.error)) for row in results
    } == {
        "whole.warc.gz": (3, False),
        "cut.warc.gz": (1, True),
        "other.gz": (0, True),
    }
    assert {row.archive for row in results} == {
        file.name for file in target.glob("*.warc.gz")
    }
    index_df = read_index(spark, str(target))
    archive_bytes = (target / "whole.warc.gz").read_bytes()
    entries = (
        index_df.filter("archive LIKE '%whole.warc.gz'").orderBy("offset").collect()
    )
    members = [
        archive_bytes[entry.offset : entry.offset + entry.length] for entry in entries
    ]
    assert b"".join(members) == archive_bytes
    assert [zlib.decompress(member, 31) for member in members] == records

    fetched = read_records(index_df.filter("record_id != '<empty>'")).collect()
    assert {bytes(row.block) for row in fetched} == {
        blocks["binary"],
        blocks["inner"],
        b"x",
    }
    assert fetched[0].headers["note"] == "folded line"
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source), str(target))


def test_files_with_the_same_name_do_not_overwrite_each_other(spark, tmp_path):
    names = [
        "a.warc.gz",
        "a.gz",
        "day=1/a.warc.gz",
        "day=2/a.warc.gz",
        "deep/down/a.warc.gz",
    ]
    source = tmp_path / "crawl"
    target = str(tmp_path / "seekable")
    for name in names:
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(gzip.compress(record(name, name.encode())))
    normalise_archives(spark, str(source), target)
    fetched = read_records(read_index(spark, target)).collect()
    assert Counter(row.block.decode() for row in fetched) == Counter(names)


def test_reports_wrong_content_length_and_oversized_headers(spark, tmp_path):
    # The second record of each file is intentionally corrupt.
    corrupt_records = {
        "short.warc.gz": record("short", b"0123456789").replace(
            b"Length: 10", b"Length: 4"
        ),
        "endless.warc.gz": b"WARC/1.0\r\n" + b"x" * (2 * MAX_HEADER_BYTES),
    }
    source = tmp_path / "crawl"
    source.mkdir()
    for name, corrupt_record in corrupt_records.items():
        (source / name).write_bytes(
            gzip.compress(record("sound", b"x") + corrupt_record)
        )
    results = normalise_archives(
        spark, str(source), str(tmp_path / "seekable")
    ).collect()
    assert {row.archive: (row.records, row.error) for row in results} == {
        "short.warc.gz": (1, "a record goes on beyond its Content-Length"),
        "endless.warc.gz": (1, "a record's headers do not end"),
    }


def test_pages_round_trip_as_response_and_revisit_records(spark, corpus, as_if_huge):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min_non_null(
            other_id for other_id, _, text in PAGES if (text or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert bag(archived_pages(spark, corpus(pages=PAGES))) == Counter(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    conflicting_columns = dict.fromkeys(
        ["size", "content", "record_id", "original"], F.lit(0)
    )
    pages_df = create_df(spark, SCHEMAS["pages"], PAGES).withColumns(
        conflicting_columns
    )
    target = tmp_path / "warc"
    archive_pages(pages_df, str(target), datetime(2024, 1, 30), min_revisit_bytes=100)
    stored_df = read_pages(spark, str(target))
    assert bag(stored_df, "page_id", "html") == Counter(
        (i, html or "") for i, _, html in PAGES
    )
    assert stored_df.filter("page_id = 4").first().url == "http://a.example/a%20b"
