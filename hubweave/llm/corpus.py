"""Corpus table schemas and helpers for joining per-document results back to the documents.

Operators work on narrow rows, such as hashes and counts, to avoid shuffling the text. Results are
joined back on `document_key`, so ids may be null or duplicated.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.sources.files import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# ASCII whitespace, for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

BROADCAST_SETTING = "spark.hubweave.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Estimated size of a key and a few numeric columns in a join's hash table.
KEYED_ROW_BYTES = 96


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or directory, using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `num_folds` is `fold`. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def document_key(*extra_cols: str) -> Column:
    """Build `key` from the id and a hash of `text` and `extra_cols`. Only duplicates share one."""
    content_hash = F.xxhash64(*(F.xxhash64(column) for column in ("text", *extra_cols)))
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), content_hash.alias("content")).alias("key")


def min_by_id(id_col: str, *value_cols: str) -> Column:
    """Aggregate to a struct of the lowest `id_col` (nulls last) and that row's `value_cols`."""
    return F.min(F.struct(F.isnull(id_col).alias("nameless"), id_col, *value_cols))


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return `key` and a `row` struct that nests the input columns to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), key)


def materialise_lookup(
    lookup_df: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Materialise `lookup_df` and add a strategy hint for joining it to the documents.

    It is broadcast only if its measured size is within `BROADCAST_SETTING`. Otherwise a shuffle
    hash join avoids sorting the text. `extra_bytes` is the size of a row's variable-width columns.
    """
    spark = lookup_df.sparkSession
    total_bytes = F.sum(F.lit(KEYED_ROW_BYTES) + extra_bytes)
    stored_df, metrics = create_scratch_folder(spark, "decisions").materialize(
        lookup_df, size=total_bytes
    )
    threshold = int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return stored_df.hint(
        "broadcast" if (metrics["size"] or 0) <= threshold else "shuffle_hash"
    )


def with_copy_counts(docs: DataFrame, key: Column, copy_plan: DataFrame) -> DataFrame:
    """Return one `row` of `docs` per key with its number of `copies`, dropping keys with zero.

    `copy_plan` has one row per `key`, with its input count (`rows`) and target total (`copies`).
    """
    overrides = materialise_lookup(
        copy_plan.filter((F.col("rows") > 1) | (F.col("copies") != 1))
    )
    joined = (
        to_keyed_rows(docs, key)
        .join(overrides, "key", "left")
        .fillna(1, ["rows", "copies"])
    )
    is_duplicate = F.col("rows") > 1
    if not overrides.filter(is_duplicate).isEmpty():
        joined = joined.filter(~is_duplicate).union(
            joined.filter(is_duplicate).dropDuplicates(["key"])
        )
    return joined.filter(F.col("copies") > 0).select("row", "copies")
