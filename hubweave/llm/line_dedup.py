"""Deduplicate lines across documents to remove boilerplate such as menus and footers.

Only hashes are shuffled. They are range-partitioned and sorted by hash, descending document ID and
position, so the document that retains a line comes first. Partitioning on the full sort key avoids
skew by spreading very frequent lines across many tasks. The result is a compressed bitmap per
document, which is applied when the text is next read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm.batches import (
    KEY_FIELD,
    Columns,
    map_batches,
    map_texts,
    as_numpy,
    expand_runs,
)
from hubweave.llm.corpus import (
    materialise_lookup,
    document_key,
    to_keyed_rows,
    read_table,
    text_or_empty,
)
from hubweave.operators.skew import skew_join
from hubweave.sources.files import ManagedFolder, create_scratch_folder

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), marked AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT [doc_id]) OVER same >= 3
              AND doc_id IS DISTINCT FROM max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM marked GROUP BY row, doc_id
"""

_OCCURRENCE_SCHEMA = f"line binary, {KEY_FIELD}, position int, n_lines int"


def build_keep_bitmaps(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return `key`, `n_dropped` and the `keep` bitmap for each document with lines to drop.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least
    `min_characters` that appears in at least `min_documents` is dropped from all but the highest
    `doc_id`, which retains every occurrence. `keep` is zlib-compressed and has one bit per line,
    most significant bit first.

    Null and empty texts count as one empty line. Rows that share an ID count as one document, as do
    all rows with a null ID, which ranks lowest. Other columns are ignored, and empty input produces
    no bitmaps.
    """
    texts = docs.select(document_key(), text_or_empty())
    sort_cols = ["line", F.desc_nulls_last("key.doc_id"), "key.content", "position"]
    with create_scratch_folder(docs.sparkSession, "lines") as work:
        # Range partitioning adds a sampling pass, so materialise the rows to avoid hashing twice.
        hashed = map_texts(
            texts,
            partial(_extract_line_occurrences, min_characters),
            _OCCURRENCE_SCHEMA,
        )
        hashed, _ = work.materialize(hashed)
        ordered = hashed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        find_duplicates = partial(_find_duplicate_occurrences, min_documents)
        candidates, _ = work.materialize(
            map_batches(ordered, find_duplicates, f"{_OCCURRENCE_SCHEMA}, cut boolean")
        )
        dropped = candidates.filter(~F.col("cut")).unionByName(
            _resolve_cross_batch_runs(candidates.filter("cut"), min_documents, work)
        )
        per_doc = dropped.groupBy("key", "n_lines").agg(
            F.collect_set("position").alias("dropped")
        )
        bitmaps = map_batches(
            per_doc, _pack_bitmaps, f"{KEY_FIELD}, n_dropped bigint, keep binary"
        )
        return materialise_lookup(bitmaps, F.octet_length("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of `text` using `bitmaps`, updating `n_chars` if that column exists.

    All rows and columns are preserved. A text becomes empty if all its lines are dropped, and a
    null text remains null.
    """
    cleaned = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.isnull("keep"), F.col("row.n_chars")).otherwise(length)
        cleaned = cleaned.withField("n_chars", n_chars)
    return (
        _with_filtered_text(docs, bitmaps).select(cleaned.alias("row")).select("row.*")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its filtered text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_or_empty())
    return _with_filtered_text(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id",
        (F.regexp_count("row.text", F.lit("\n")) + 1).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def _extract_line_occurrences(min_characters: int, docs: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(docs["text"], "\n")
    n_lines = as_numpy(pc.list_value_length(lines))
    row_indices, positions = expand_runs(n_lines)
    normalised = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    meets_min_length = as_numpy(pc.utf8_length(normalised)) >= min_characters
    line_bytes = normalised.filter(meets_min_length).cast(pa.binary()).to_pylist()
    return {
        "line": [blake2b(line, digest_size=16).digest() for line in line_bytes],
        "key": docs["key"].take(row_indices[meets_min_length]),
        "position": positions[meets_min_length],
        "n_lines": n_lines[row_indices[meets_min_length]],
    }


def _find_duplicate_occurrences(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield occurrences of frequent lines, excluding those in each line's first document.

    The first and last line hashes of a batch may continue in another batch or partition. All their
    rows are emitted with `cut` set, so no buffering is needed regardless of line frequency.
    """
    for batch in batches:
        is_new_line = _differs_from_previous(batch["line"])
        doc_index = np.cumsum(
            is_new_line | _differs_from_previous(batch["key"].field("doc_id"))
        )
        line_index = np.cumsum(is_new_line) - 1
        starts = np.flatnonzero(is_new_line)
        rank = doc_index - doc_index[starts][line_index]
        is_frequent = np.maximum.reduceat(rank, starts) + 1 >= min_documents
        is_boundary = (line_index == 0) | (line_index == line_index[-1])
        output = batch.append_column("cut", pa.array(is_boundary)).filter(
            is_boundary | is_frequent[line_index] & (rank > 0)
        )
        yield dict(zip(output.column_names, output.columns, strict=True))


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    prev, curr = values[:-1], values[1:]
    differs = pc.coalesce(
        pc.not_equal(prev, curr), pc.xor(prev.is_null(), curr.is_null())
    )
    return np.concatenate([[True], as_numpy(differs)])


def _resolve_cross_batch_runs(
    boundary_rows: DataFrame, min_documents: int, work: ManagedFolder
) -> DataFrame:
    """Return the occurrences to drop for lines that may span multiple batches."""
    docs_by_line = boundary_rows.select("line", "key.doc_id").distinct().groupBy("line")
    owners = docs_by_line.agg(
        F.max("doc_id").alias("owner"), F.count("*").alias("documents")
    )
    owners, _ = work.materialize(owners.filter(F.col("documents") >= min_documents))
    is_owner = F.col("key.doc_id").eqNullSafe(F.col("owner"))
    return (
        skew_join(boundary_rows, owners, ["line"])
        .filter(~is_owner)
        .select(boundary_rows.columns)
    )


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        bitmaps = []
        for n_lines, dropped in zip(
            as_numpy(batch["n_lines"]), batch["dropped"], strict=True
        ):
            keep_mask = np.ones(n_lines, bool)
            keep_mask[as_numpy(dropped.values)] = False
            bitmaps.append(zlib.compress(np.packbits(keep_mask)))
        n_dropped = pc.list_value_length(batch["dropped"])
        yield {"key": batch["key"], "n_dropped": n_dropped, "keep": bitmaps}


def _with_filtered_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    joined = to_keyed_rows(docs, document_key()).join(bitmaps, "key", "left")
    return joined.withColumn(
        "kept_text", _filter_text(F.col("row.text"), F.col("keep"))
    )


def _filter_text(text: Column, bitmap: Column) -> Column:
    @F.arrow_udf("string")
    def filter_lines_udf(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            map(_filter_lines, texts, bitmaps), pa.string(), size=len(texts)
        )

    # Only send texts with dropped lines to Python. Mark the UDF as nondeterministic so Spark does
    # not evaluate it again for a filter on its result.
    text_to_filter = F.when(bitmap.isNotNull(), F.make_valid_utf8(text))
    return F.coalesce(
        filter_lines_udf.asNondeterministic()(text_to_filter, bitmap), text
    )


def _filter_lines(text: pa.Scalar, bitmap: pa.Scalar) -> str | None:
    if not text.is_valid:
        return None
    keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
    return "\n".join(compress(text.as_py().split("\n"), keep_mask))
