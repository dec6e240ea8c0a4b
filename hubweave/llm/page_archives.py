"""Write web pages to WARC archives with payload deduplication, and read them back.

Records are built with column expressions and written by Spark's text sink, which compresses each
file as a single gzip stream. The normaliser then makes those files seekable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm import warc
from hubweave.llm.corpus import materialise_lookup, min_by_id, read_table, text_or_empty
from hubweave.operators.skew import skew_join
from hubweave.settings import DEFAULT_RUN_TIME
from hubweave.sources.files import ManagedFolder, create_scratch_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

# Percent-encodings for characters that would terminate or fold a header line.
_URL_ESCAPES = {"\t": "%09", "\n": "%0A", "\r": "%0D", " ": "%20"}
_RECORD_IDS_BYTES = 160


def archive_pages(
    pages: DataFrame, output_dir: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `output_dir`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` gets a
    response record and the others get revisit records that refer to it. `captured_at` is the record
    timestamp, in UTC. Returns the result of `normalise_archives`.

    Null html is treated as empty, and a null url becomes `about:blank`. Null ids sort last. Rows
    tied for the lowest id are all responses, and duplicate rows produce duplicate records. Other
    columns are ignored, and an empty input produces an archive with no records.
    """
    warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    enriched = _with_record_metadata(pages, warc_date)
    with create_scratch_folder(pages.sparkSession, "records") as work:
        revisits = _find_revisits(
            enriched.filter(F.col("size") >= min_revisit_bytes), work
        )
        records = enriched.join(revisits, "record_id", "left").select(
            _format_record(warc_date)
        )
        staging_dir = (work / "streams").path
        # These files are decompressed again immediately, so favour speed over compression ratio.
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(staging_dir, compression="gzip", lineSep=warc.RECORD_END)
        return warc.normalise_archives(pages.sparkSession, staging_dir, output_dir)


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read pages from the archives written by `archive_pages`.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (a page id),
    `url` and `html`. A response's size and digest are computed from the bytes read. A revisit has
    no html, and takes the original payload's size and digest from its headers.
    """
    headers = F.col("headers")
    block = F.col("block").cast("string")
    http_headers = F.substring_index(block, "\r\n\r\n", 1)
    html = F.when(
        headers["warc-type"] == "response", F.substr(block, F.length(http_headers) + 5)
    )
    records = warc.read_records(warc.read_index(spark, archive_dir)).withColumn(
        "html", html
    )
    declared_size = F.regexp_extract(http_headers, r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["page-id"].cast("bigint").alias("page_id"),
        F.coalesce(F.octet_length("html"), declared_size).alias("payload_bytes"),
        F.coalesce(_hex_to_base32(F.sha1("html")), declared_digest).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "html",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the records back through the index and return their metadata."""
    archive_dir = (create_scratch_folder(spark, "warc") / "archives").path
    results = archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, DEFAULT_RUN_TIME
    )
    if failure := results.filter(F.col("error").isNotNull()).first():
        raise warc.CorruptArchiveError(f"{failure.archive}: {failure.error}")
    return read_pages(spark, archive_dir).drop("url", "html")


def _with_record_metadata(pages: DataFrame, warc_date: str) -> DataFrame:
    url = F.coalesce("url", F.lit(UNKNOWN_URL))
    for character, escape in _URL_ESCAPES.items():
        url = F.replace(url, F.lit(character), F.lit(escape))
    df = pages.select("page_id", url.alias("url"), text_or_empty("html"))
    # SHA-1 is vulnerable to collision attacks, so use SHA-256 as the deduplication key.
    df = df.withColumns(
        {"size": F.octet_length("html"), "content": F.sha2("html", 256)}
    )
    record_hash = F.md5(
        F.to_json(F.struct("page_id", "url", "content", F.lit(warc_date)))
    )
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    record_id = F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))
    return df.withColumns({"record_id": record_id, "sha1": F.sha1("html")})


def _find_revisits(pages: DataFrame, work: ManagedFolder) -> DataFrame:
    """Return the `original` for each `record_id` that duplicates a lower-id page's payload."""
    digests, _ = work.materialize(
        pages.select("content", "page_id", "record_id", "url")
    )
    originals = digests.groupBy("content").agg(
        min_by_id("page_id", "record_id", "url").alias("original"),
        F.count("*").alias("pages"),
    )
    duplicates = skew_join(digests, originals.filter(F.col("pages") > 1), ["content"])
    revisits = duplicates.filter(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    revisits = revisits.select("record_id", "original").distinct()
    return materialise_lookup(
        revisits, _RECORD_IDS_BYTES + F.octet_length("original.url")
    )


def _format_record(warc_date: str) -> Column:
    """Serialise a WARC record as text, without the trailing blank lines."""
    is_revisit = F.col("original").isNotNull()
    http_headers = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "size",
    )
    block = F.concat(http_headers, F.when(is_revisit, "").otherwise(F.col("html")))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    # A null header value makes the whole line null, which concat_ws skips.
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a 160-bit hex digest to RFC 4648 Base32, 40 bits at a time."""
    groups = [
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in (1, 11, 21, 31)
    ]
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
