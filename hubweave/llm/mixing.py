"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within each source, documents are assigned consecutive intervals whose lengths equal their expected
copy counts. The intervals are shifted by a single random offset, and a document is sampled once per
integer in its interval. Sorting documents by size keeps each source's deviation from its target
below the size of its longest document; independent sampling would deviate far more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubweave.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    read_table,
    text_or_empty,
    with_copy_counts,
)
from hubweave.operators.numbering import number_rows
from hubweave.operators.skew import sort_balanced
from hubweave.sources.files import ManagedFolder, create_scratch_folder

# Fixed-point sums are exact, so the sample does not depend on partitioning.
_COPIES_TYPE = "decimal(18,12)"
_POSITION_TYPE = "decimal(28,12)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for weighted source mixing.

    Attributes:
        weights: A mapping of source name to weight, where unlisted sources default to 0, or a
            sequence cycled over the sources in code point order, with the null source last.
        share: Target word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum copies per document, which also caps each source's upsampling factor.
        seed: Seed for the sampling offsets. The same seed produces the same mix.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times to sample each row of `docs` (`doc_id`, `text`, `source`).

    Returns one row per input row: `key`, `source`, `size` in words, `source_size`, the source's
    `target` and `copies`. Null is treated as its own source. Null and blank texts have size 0 and
    are never sampled. Rows with null or duplicate IDs are sampled normally; ties in size are broken
    by ID. Other columns are ignored, and empty input produces an empty plan.
    """
    spark = docs.sparkSession
    n_words = F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "bigint"
    )
    # Wrap the source in a struct to make the join key null-safe.
    group = F.struct("source").alias("group")
    result_dir = create_scratch_folder(spark, "mix")
    with create_scratch_folder(spark, "sizes") as work:
        sizes, _ = work.materialize(
            docs.select(group, n_words.alias("size"), document_key("source"))
        )
        partitioned = sort_balanced(sizes, sizes.columns).withColumn(
            "range", F.spark_partition_id()
        )
        partitioned, _ = result_dir.materialize(partitioned)
        sources = sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
        sources, stats = result_dir.materialize(
            _with_weights(sources, config.weights, work), words=F.sum("source_size")
        )
    targets = _with_targets(
        sources, config.share * (stats["words"] or 0), config.max_epochs
    )
    sampled = _sample_copies(partitioned, targets, config.seed)
    return sampled.select(
        "key", "group.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row according to `plan_mix`, numbering its copies from 1 in `epoch`.

    Rows with the same ID, source and text are interchangeable. An existing `epoch` column is
    overwritten; all other columns are preserved.
    """
    plan = plan_mix(docs, config).groupBy("key")
    plan = plan.agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
    sampled = with_copy_counts(docs, document_key("source"), plan)
    sampled = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    )
    row_with_epoch = F.col("row").withField("epoch", F.col("epoch"))
    return sampled.select(row_with_epoch.alias("row")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for the default mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "key.doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def _with_weights(
    sources: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    work: ManagedFolder,
) -> DataFrame:
    name = F.col("group.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(name.eqNullSafe(source), float(weights[source]))
            for source in weights
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked, _ = number_rows(sources, [name.asc_nulls_last()], "rank", work)
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    ).drop("rank")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate `budget` by weight, iteratively redistributing the excess from capped sources."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        capped = capacity <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(capped),
            F.sum(F.when(capped, capacity)),
            F.sum(F.when(~capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _sample_copies(partitioned: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add `copies`, using per-partition prefix sums so no task processes an entire source."""
    has_words, rate = F.col("size") > 0, F.col("rate")
    ranges = partitioned.groupBy("group", "range").agg(
        F.count_if(has_words).alias("documents")
    )
    ranges = ranges.join(targets, "group")
    ranges = ranges.withColumn(
        "rate", F.try_divide("target", "source_size").cast(_COPIES_TYPE)
    )

    range_length = F.col("documents").cast("decimal(14,0)") * rate
    source_window = Window.partitionBy("group").orderBy("range")
    prefix = F.sum(range_length).over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "group"), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    ranges = ranges.withColumn(
        "start", F.coalesce(prefix, F.lit(0)).cast(_POSITION_TYPE) + offset
    )

    expected = F.when(has_words, rate).otherwise(0).cast(_COPIES_TYPE)
    range_window = Window.partitionBy("group", "range").orderBy("size", "key")
    end = F.col("start") + F.sum(expected).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = partitioned.join(ranges, ["group", "range"]).withColumn("end", end)
    copies = F.floor("end") - F.floor(F.col("end") - expected)
    return intervals.withColumn("copies", copies.cast("int"))
