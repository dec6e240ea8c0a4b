"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus
tables. It returns the columns of `documents` and drops any extra input columns. Every stage
handles empty input and null or duplicate ids, and processes texts without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubweave.llm.corpus import ASCII_WHITESPACE, read_table
from hubweave.llm.decontamination import drop_contaminated
from hubweave.llm.language_id import filter_by_language_score, train_language_model
from hubweave.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from hubweave.llm.mixing import mix_sources
from hubweave.llm.near_dedup import drop_near_duplicates
from hubweave.sources.files import create_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have a top language probability below 0.5.

    The model is trained on rows with a `lang` label; if there are none, all rows are dropped. A
    null `lang` alone does not cause a row to be dropped.
    """
    return filter_by_language_score(docs.select(COLUMNS), train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them in the highest id.

    `n_chars` is updated to match the text. Rows whose text is null or ends up blank are dropped.
    """
    deduped_df = apply_bitmaps(docs.select(COLUMNS), build_keep_bitmaps(docs))
    return deduped_df.filter(deduped_df["text"].rlike(f"[^{ASCII_WHITESPACE}]"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of texts that share 80% of their five-word shingles.

    Duplicate rows are kept once. Null and blank texts are never clustered, so they are retained.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are retained."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, numbered by `epoch`, to match the target source weights.

    Texts without words are excluded, and a null source is treated as a separate source.
    """
    return mix_sources(docs.select(COLUMNS))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs, _ = folder.materialize(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
