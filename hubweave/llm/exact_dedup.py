"""Exact deduplication with stateful streaming, using only DataFrame functions.

Documents pass through a streaming aggregation whose RocksDB state never expires. For each digest,
the state stores the minimum ID, that row's locator (file and row number) and a count, but no text.
When a digest occurs more than once, each of its rows is compared byte for byte with the text at
the locator, so the result is exact even if digests collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm.corpus import (
    ASCII_WHITESPACE,
    materialise_lookup,
    min_by_id,
    text_or_empty,
)
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.sources.files import Folder, ManagedFolder, create_scratch_folder

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Share one memory budget across an executor's state stores and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

BATCH_BYTES_PER_CORE = 64 * 2**20

_COLUMNS = "doc_id bigint, text string"

Digest = Callable[[Column], Column]


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def deduplicate_files(
    spark: SparkSession,
    source_path: str,
    state_dir: str | None = None,
    digest: Digest = sha256_hex,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace runs to one space.

    Args:
        source_path: Parquet file or directory with `doc_id` and `text`. Files may be added between
            calls, but must not be modified or moved because the state references their rows.
        state_dir: Streaming checkpoint directory. Reuse it to process only new files or to resume
            an interrupted run. If omitted, the state is discarded after this call.
        digest: Function that computes the string state key from the normalised text.

    Returns one row per input row: `doc_id`, `keep_id` (the group's minimum ID), `group_size`,
    `kept`, `digest` and `locator`. Null text is treated as empty. Null IDs sort last, so `keep_id`
    is null only if every ID in the group is. Duplicate rows are all counted, and every row with the
    minimum ID is marked `kept`. Extra columns are not read, and an empty source returns no rows.
    """
    with create_scratch_folder(spark, "digests") as work:
        checkpoint = Folder(spark, state_dir) if state_dir else work / "state"
        index = _update_digest_index(source_path, checkpoint, digest, work)
        unique_docs = index.filter(F.col("seen") == 1).select(
            "keeper.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("seen").alias("group_size"),
            "digest",
            "keeper.locator",
        )
        docs = _with_locator(spark.read.schema(_COLUMNS).parquet(source_path))
        verified_docs = _verify_digest_matches(
            docs, index.filter(F.col("seen") > 1), digest, work
        )
        results, _ = create_scratch_folder(spark, "duplicates").materialize(
            unique_docs.unionByName(verified_docs)
        )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return results.select(
        "doc_id", "keep_id", "group_size", is_canonical, "digest", "locator"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical ID and duplicate group size for each document."""
    results = deduplicate_files(spark, f"{data_dir}/documents.parquet")
    return results.drop("locator").withColumnRenamed("digest", "text_sha256")


def _with_locator(docs: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return docs.withColumn(
        "locator", F.struct(file_path.alias("file"), row_index.alias("row"))
    )


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    normalised = docs.withColumn(
        "text", F.regexp_replace(text_or_empty(), f"[{ASCII_WHITESPACE}]+", " ")
    )
    return normalised.withColumn("digest", digest(F.col("text")))


def _update_digest_index(
    source_path: str, checkpoint: Folder, digest: Digest, work: ManagedFolder
) -> DataFrame:
    """Stream files not yet in `checkpoint` and return the state's `digest`, `keeper` and `seen`."""
    spark = checkpoint.spark
    session = _session_with_disk_state(spark)
    parent_dir, slash, name = source_path.rstrip("/").rpartition("/")
    doc_stream = (
        session.readStream.schema(_COLUMNS).option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        # By default, Spark skips files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        # A glob pattern lets the path refer to either a single file or a directory.
        .parquet(f"{parent_dir}{slash}{{{name}}}")
    )
    index = (
        _with_digest(_with_locator(doc_stream), digest)
        .groupBy("digest")
        .agg(min_by_id("doc_id", "locator").alias("keeper"), F.count("*").alias("seen"))
    )
    writer = (
        index.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
    )
    writer.start(checkpointLocation=checkpoint.path).awaitTermination()

    snapshot = work.create("index")
    if (checkpoint / "commits").names():
        state_rows = session.read.format("statestore").load(checkpoint.path)
        snapshot.write(state_rows.select("key.*", "value.*").toDF(*index.columns))
    return spark.read.schema(index.schema).parquet(snapshot.path)


def _session_with_disk_state(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with the state store settings, isolating them from other jobs."""
    session = spark.newSession()
    inherited_conf = {
        k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }
    for key, value in (inherited_conf | STATE_SETTINGS).items():
        session.conf.set(key, value)
    return session


def _verify_digest_matches(
    docs: DataFrame, duplicate_digests: DataFrame, digest: Digest, work: ManagedFolder
) -> DataFrame:
    """Compare rows matching `duplicate_digests` with the canonical text at each digest's locator.

    Rows that differ (hash collisions) are grouped by their own text. Texts are fetched by locator,
    which is unique per row, so large duplicate groups only create hot keys in skew-aware joins.
    """
    digests, _ = work.materialize(
        _with_digest(docs, digest).select("digest", "locator")
    )
    locators = skew_join(digests, duplicate_digests, ["digest"], "left_semi").select(
        "locator"
    )
    locators = materialise_lookup(locators, F.octet_length("locator.file"))
    candidates, _ = work.materialize(
        _with_digest(docs.join(locators, "locator", "left_semi"), digest)
    )

    texts = candidates.select("locator", F.col("text").alias("original"))
    canonical_texts = duplicate_digests.join(
        texts, F.col("locator") == F.col("keeper.locator")
    ).drop("locator")
    # Retain the text only for hash collisions. Wrapping it in a struct makes equality null-safe.
    variant = F.struct(F.nullif("text", "original").alias("text")).alias("variant")
    compared = skew_join(candidates, canonical_texts, ["digest"], "left")
    compared, _ = work.materialize(
        compared["doc_id", "locator", "digest", "keeper", variant]
    )

    group_keys = ["digest", "variant"]
    candidate_id = F.when(F.isnull("variant.text"), F.col("keeper.doc_id")).otherwise(
        F.col("doc_id")
    )
    group_stats = compared.groupBy(group_keys).agg(
        F.min(candidate_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    results = skew_join(
        compared, group_stats, group_keys, hot=HotKeys(compared, group_keys)
    )
    return results.drop("keeper", "variant")
