"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

Texts with identical shingle sets are deduplicated into one node. Nodes with a matching band share
an LSH bucket, where their packed signatures are compared by bit counts. Pairs with a high enough
estimated similarity are verified against the full shingle sets. This runs in two passes to avoid
materialising all pairs of a large group:

1. Each node is paired only with its most similar lower-id and higher-id neighbour. This gives at
   most two pairs per node and connects almost all near duplicates.
2. In buckets that still contain several components, the minority nodes (those outside the largest
   component) are compared with all other nodes. Nodes that still have a candidate match are joined
   with their texts and compared again, and each task emits only verified links.

The resulting groups are the same as if every candidate pair had been verified. Comparisons always
run in tiles of bounded size, so a skewed bucket cannot overload a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm import batches
from hubweave.llm.batches import KEY_FIELD, Columns, map_batches, map_texts, as_numpy
from hubweave.llm.corpus import (
    materialise_lookup,
    document_key,
    read_table,
    text_or_empty,
    with_copy_counts,
)
from hubweave.llm.minhash import SKETCH_FIELDS, MinHash, as_matrix
from hubweave.operators.graph import contract_components
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.sources.files import ManagedFolder, create_scratch_folder

# Expected size of one side of a tile: in nodes for the first pass, in nodes for the second pass,
# and in shingles for tiles that include the texts.
NEIGHBOURHOOD = 64
TILE_NODES = 512
TILE_SHINGLES = 2**16

_PAIRS_AT_ONCE = 2**13


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return `key`, `n_shingles` and `first` (the group's lowest key) for each row of `docs`.

    A group is a connected component of verified links. Null and blank texts have no shingles and
    are never linked. Rows are keyed by id and text, so ids may be duplicated or null; null ids sort
    last. Other columns are ignored, and an empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key(), text_or_empty())
    with create_scratch_folder(spark, "minhash") as work:
        sketches = map_texts(
            texts, partial(_compute_sketches, minhash), f"{KEY_FIELD}, {SKETCH_FIELDS}"
        )
        sketches, _ = work.materialize(sketches)
        nodes, _ = work.materialize(_deduplicate_shingle_sets(sketches))
        components = _find_components(nodes, texts, minhash, work)

        min_keys = components.groupBy("component").agg(
            _min_key("first").alias("group_first")
        )
        components = skew_join(components, work.materialize(min_keys)[0], ["component"])
        components = components.select("digest", "group_first")
        groups = nodes.select("digest", "first").join(components, "digest", "left")
        rows = skew_join(
            sketches.select("key", "n_shingles", "digest"), groups, ["digest"], "left"
        )
        rows = rows.withColumn("first", F.coalesce("group_first", "first", "key"))
        return create_scratch_folder(spark, "groups").materialize(
            rows["key", "n_shingles", "first"]
        )[0]


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, minhash).groupBy("key", "first")
    counts = groups.agg(F.count("*").alias("rows"))
    counts = counts.select(
        "key", "rows", (F.col("key") == F.col("first")).cast("int").alias("copies")
    )
    return with_copy_counts(docs, document_key(), counts).select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 80% word-bigram similarity."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHash(shingle_words=2)).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def _compute_sketches(minhash: MinHash, docs: pa.RecordBatch) -> Columns:
    return {"key": docs["key"], **minhash.sketch(docs["text"])}


def _min_key(column: str) -> Column:
    return F.min(F.struct(F.isnull(f"{column}.doc_id"), column))[column]


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        F.first(column).alias(column) for column in ("n_shingles", "signature", "bands")
    ]
    shingle_sets = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    shingle_sets = shingle_sets.agg(_min_key("key").alias("first"), *sketch_aggs)
    return shingle_sets.withColumn("node", F.monotonically_increasing_id())


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, work: ManagedFolder
) -> DataFrame:
    """Return `node`, `digest`, `first` and `component` for all nodes that share a bucket."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members, _ = work.materialize(skew_join(node_buckets, shared_buckets, ["bucket"]))

    candidates = nodes.join(members.select("node").distinct(), "node").drop("bands")
    candidates, _ = work.materialize(candidates)
    candidate_keys = materialise_lookup(
        candidates.select(F.col("first").alias("key"), "node")
    )
    texts = texts.join(candidate_keys, "key").select(
        "node", F.col("text").cast("binary")
    )
    texts, _ = work.materialize(texts.dropDuplicates(["node"]))

    best_pairs, _ = work.materialize(
        _likeliest_pairs(members.join(candidates, "node"), minhash)
    )
    labels = candidates.select(
        "node", "digest", "first", F.col("node").alias("component")
    )
    labels = _merge_components(labels, _verify_pairs(best_pairs, texts, minhash), work)

    members, _ = work.materialize(members.join(labels["node", "component"], "node"))
    unresolved_nodes, _ = work.materialize(
        _find_cross_component_candidates(members, candidates, minhash)
    )
    node_data = candidates.select("node", "signature").join(texts, "node")
    return _merge_components(
        labels, _find_component_links(unresolved_nodes, node_data, minhash), work
    )


def _likeliest_pairs(members: DataFrame, minhash: MinHash) -> DataFrame:
    tile = F.xxhash64("bucket", _assign_block("size", NEIGHBOURHOOD)).alias("tile")
    tiled = members.select(tile, "node", "n_shingles", "signature")
    tiled = tiled.repartition("tile").sortWithinPartitions("tile", "node")
    schema = "node bigint, partner bigint, closeness bigint"
    neighbours = map_batches(tiled, partial(_find_best_neighbours, minhash), schema)
    best = neighbours.groupBy("node", F.col("partner") < F.col("node"))
    best = best.agg(F.max_by("partner", "closeness").alias("partner"))
    pair_cols = "node", "partner"
    return best.select(
        F.least(*pair_cols).alias("a"), F.greatest(*pair_cols).alias("b")
    ).distinct()


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    hot_keys = HotKeys(pairs, ["a"], ["b"])
    for join_key in "ab":
        pairs = skew_join(
            pairs, texts.toDF(join_key, f"text_{join_key}"), [join_key], hot=hot_keys
        )

    def filter_matches(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in parts:
            shingle_sets = [
                (minhash.shingles(text.as_py()) for text in batch[f"text_{c}"])
                for c in "ab"
            ]
            is_match = pa.array(list(map(minhash.links, *shingle_sets)))
            yield {column: pc.filter(batch[column], is_match) for column in "ab"}

    return map_batches(pairs, filter_matches, "a bigint, b bigint")


def _find_cross_component_candidates(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the nodes that may be linked to another component, each with its bucket's `anchor`.

    The anchor is the bucket's largest component, so both nodes of a pair get the same anchor, as
    do most of the buckets that belong to one group.
    """
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max(F.struct("count", "component"))["component"].alias("anchor"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    rows = skew_join(members, buckets.filter(F.col("strays") > 0), ["bucket"])
    columns = "anchor", "node", "component", "n_shingles"

    def filter_paired_nodes(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in batches.rebatch_by_group(parts, "tile"):
            is_paired = np.zeros(tiles.num_rows, bool)
            for left_rows, right_rows in _iter_cross_component_pairs(minhash, tiles):
                is_paired[left_rows] = is_paired[right_rows] = True
            yield {column: tiles[column].filter(is_paired) for column in columns}

    tiled = _build_comparison_tiles(
        rows.join(candidates.drop("digest", "first"), "node"), TILE_NODES
    )
    return map_batches(
        tiled, filter_paired_nodes, ", ".join(f"{c} bigint" for c in columns)
    ).distinct()


def _find_component_links(
    unresolved_nodes: DataFrame, node_data: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return component pairs (`a`, `b`) connected by a verified link between unresolved nodes."""
    minority_shingles = F.when(
        F.col("component") != F.col("anchor"), F.col("n_shingles")
    )
    sizes = unresolved_nodes.groupBy("anchor").agg(
        F.sum("n_shingles").alias("size"), F.sum(minority_shingles).alias("strays")
    )
    rows = skew_join(unresolved_nodes, sizes, ["anchor"]).join(node_data, "node")

    def verify_links(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in batches.rebatch_by_group(parts, "tile"):
            links = set()
            for start, end in pairwise(
                [*batches.find_run_starts(as_numpy(tiles["tile"])), len(tiles)]
            ):
                _add_component_links(minhash, tiles.slice(start, end - start), links)
            yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    tiled = _build_comparison_tiles(
        rows.withColumn("bucket", F.col("anchor")), TILE_SHINGLES
    )
    return map_batches(tiled, verify_links, "a bigint, b bigint")


def _merge_components(
    labels: DataFrame, links: DataFrame, work: ManagedFolder
) -> DataFrame:
    """Return `labels` with components connected by `links` merged under one `component` id."""
    mapping = contract_components(links, work).toDF("old", "component")
    relabelled = skew_join(
        labels.withColumnRenamed("component", "old"), mapping, ["old"], "left"
    )
    relabelled = relabelled.withColumn("component", F.coalesce("component", "old"))
    return work.materialize(relabelled.select(labels.columns))[0]


def _assign_block(size_col: str, side: int) -> Column:
    """Hash-partition a bucket's nodes into blocks of about `side`, in the units of `size_col`."""
    return F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col(size_col) / side))


def _build_comparison_tiles(rows: DataFrame, side: int) -> DataFrame:
    """Replicate rows into tiles, one per pair of probe and target blocks in a bucket.

    Probe blocks cover the bucket's minority nodes, and target blocks cover all of its nodes.
    """

    def assign_tiles(
        size_col: str,
        is_probe: bool,
        to_coords: Callable[[Column], tuple[Column, Column]],
    ) -> Column:
        blocks = F.sequence(F.lit(0), F.ceil(F.col(size_col) / side) - 1)
        tiles = F.transform(
            blocks, lambda block: F.xxhash64("bucket", *to_coords(block))
        )
        return F.transform(
            tiles, lambda tile: F.struct(tile.alias("tile"), F.lit(is_probe))
        )

    target_tiles = assign_tiles(
        "strays", False, lambda block: (block, _assign_block("size", side))
    )
    probe_tiles = assign_tiles(
        "size", True, lambda block: (_assign_block("strays", side), block)
    )
    is_minority = F.col("component") != F.col("anchor")
    assignments = F.when(is_minority, F.concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    tiled = rows.select("*", F.inline(assignments).alias("tile", "probe"))
    tiled = tiled.drop("bucket", "size", "strays")
    return tiled.repartition("tile").sortWithinPartitions("tile", "probe")


def _find_best_neighbours(
    minhash: MinHash, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tiles in batches.rebatch_by_group(parts, "tile"):
        node = as_numpy(tiles["node"])
        tile = as_numpy(tiles["tile"])
        tile_starts = np.searchsorted(tile, tile)
        pairs = _iter_candidate_pairs(
            minhash, tiles, tile_starts, np.arange(len(tile)) - tile_starts
        )
        # For each direction and row, pack the best similarity estimate into the high 32 bits and
        # the neighbour's row index into the low 32 bits.
        best = np.full((2, len(tile)), -1)
        for higher_rows, lower_rows, estimate in pairs:
            similarity = ((estimate + 1) * 2**16).astype(np.int64) << 32
            np.maximum.at(best[0], higher_rows, similarity | lower_rows)
            np.maximum.at(best[1], lower_rows, similarity | higher_rows)
        direction, row = np.nonzero(best >= 0)
        similarity, neighbour = np.divmod(best[direction, row], 2**32)
        yield {"node": node[row], "partner": node[neighbour], "closeness": similarity}


def _add_component_links(
    minhash: MinHash, tile: pa.RecordBatch, links: set[tuple[int, int]]
) -> None:
    component = tile["component"].to_pylist()
    get_shingles = cache(lambda row: minhash.shingles(tile["text"][row].as_py()))
    for left_rows, right_rows in _iter_cross_component_pairs(minhash, tile):
        for left, right in zip(left_rows.tolist(), right_rows.tolist(), strict=True):
            link = component[left], component[right]
            if link not in links and minhash.links(
                get_shingles(left), get_shingles(right)
            ):
                links.add(link)


def _iter_cross_component_pairs(
    minhash: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (probe, target) row pairs whose nodes are in different components."""
    tile, is_probe, component = (
        as_numpy(tiles[name]) for name in ("tile", "probe", "component")
    )
    tile_starts = np.searchsorted(tile, tile)
    target_counts = np.bincount(tile_starts[~is_probe], minlength=len(tile_starts))[
        tile_starts
    ]
    for left_rows, right_rows, _ in _iter_candidate_pairs(
        minhash, tiles, tile_starts, target_counts * is_probe
    ):
        is_cross_component = component[left_rows] != component[right_rows]
        yield left_rows[is_cross_component], right_rows[is_cross_component]


def _iter_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch, first: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare row i with `counts[i]` rows starting at `first[i]`, and yield the candidate pairs."""
    sizes = as_numpy(tiles["n_shingles"])
    signatures = as_matrix(tiles["signature"])
    for start, end in batches.iter_chunk_ranges(counts, _PAIRS_AT_ONCE):
        left, offsets = batches.expand_runs(counts[start:end])
        left += start
        right = first[left] + offsets
        estimate = minhash.estimate(signatures[left], signatures[right])
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        is_candidate = (estimate >= minhash.min_estimate) & (
            100 * smaller >= minhash.percent * larger
        )
        yield left[is_candidate], right[is_candidate], estimate[is_candidate]
