"""Graph operators over membership tables, where nodes that share a link key are neighbours.

A link key, such as an email address, can be shared by a large fraction of the nodes, so its members
are never expanded into all pairs. Each iteration is checkpointed to the shared scratch folder,
which truncates lineage and lets the job survive executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.operators.skew import HotKeys, skew_join
from hubweave.sources.files import Folder, create_scratch_folder


def connected_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Find the connected components formed by shared link keys.

    Returns `node_col`, `component` (the component's minimum node) and `size`, excluding isolated
    nodes. The result is materialised, so it can be reused without recomputation.
    """
    members = memberships.select(F.col(node_col).alias("a"), link_col).dropna()
    node_bounds = members.groupBy(link_col).agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    pairs = skew_join(
        members, node_bounds.filter(F.col("b") < F.col("highest")), [link_col]
    )
    with create_scratch_folder(memberships.sparkSession, "merging") as work:
        labels = contract_components(pairs, work)
        components = labels.groupBy("target").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        labelled = skew_join(labels, components, ["target"])
        labelled = labelled.select(F.col("node").alias(node_col), "component", "size")
        return create_scratch_folder(work.spark, "components").materialize(labelled)[0]


def contract_components(pairs: DataFrame, work: Folder) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its component's representative, `target`.

    Each iteration merges every node into a nearby node with a low hash. This shrinks the graph by a
    constant factor in expectation, so the number of iterations is logarithmic even for a long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis"). Intermediate and final
    results are materialised in `work`.
    """
    merge_history = []
    edges, metrics = work.materialize(_distinct_edges(pairs))
    while metrics["rows"] or not merge_history:
        merges, _ = work.materialize(
            _choose_merge_targets(edges, seed=len(merge_history))
        )
        edges, metrics = work.materialize(
            _distinct_edges(_relabel_nodes(edges, merges, "a", "b"))
        )
        merge_history.append(merges)

    # Propagate labels from the smallest graph to the largest, joining the full node set only once.
    labels = merge_history.pop()
    for earlier_merges in reversed(merge_history):
        labels = _relabel_nodes(earlier_merges, labels, "target")
    return work.materialize(labels)[0] if merge_history else labels


def hop_distances(
    memberships: DataFrame, node_col: str, link_col: str, start_nodes: DataFrame
) -> DataFrame:
    """Return each reachable node and its minimum `hops` from any start node, using BFS."""
    spark = memberships.sparkSession
    levels_folder = create_scratch_folder(spark, "hops")
    with create_scratch_folder(spark, "ties") as work:
        # Most link keys have a single member and add no edges. Drop them once, before traversing.
        members, _ = work.materialize(memberships.select(node_col, link_col).dropna())
        link_flags = members.groupBy(link_col).agg(
            (F.min(node_col) < F.max(node_col)).alias("shared")
        )
        links, _ = work.materialize(
            skew_join(members, link_flags.filter("shared"), [link_col], "left_semi")
        )
        hot_keys = HotKeys(links, [node_col], [link_col])
        next_frontier = start_nodes.select(node_col).distinct()
        prev_frontier = next_frontier.limit(0)
        for hops in count():
            frontier, metrics = levels_folder.materialize(
                next_frontier.withColumn("hops", F.lit(hops))
            )
            if not metrics["rows"]:
                break
            frontier_links = skew_join(
                links, frontier, [node_col], "left_semi", hot_keys
            )
            neighbours = (
                skew_join(links, frontier_links, [link_col], "left_semi", hot_keys)
                .select(node_col)
                .distinct()
            )
            # The graph is undirected, so any visited neighbour is in the last two levels.
            next_frontier = neighbours.join(
                frontier.select(node_col).union(prev_frontier), node_col, "left_anti"
            )
            prev_frontier = frontier.select(node_col)
    return spark.read.schema(frontier.schema).parquet(
        levels_folder.path, recursiveFileLookup=True
    )


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate the undirected edges (`a`, `b`) and drop self-loops."""
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return pairs.filter(F.col("a") != F.col("b")).select(ordered).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` and the `target` it merges into, which may be itself.

    Each node selects its minimum-hash neighbour, then merges into that neighbour or the neighbour's
    own selection, whichever has the lower hash. The second hop contracts a star of any size in one
    iteration.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, `to`)")
    ranked_neighbour = F.struct(F.xxhash64(F.lit(seed), "to").alias("rank"), "to")
    min_neighbours = directed_edges.groupBy("node").agg(
        F.min(ranked_neighbour).alias("pick")
    )

    first_hop = min_neighbours.withColumn("to", F.col("pick.to"))
    second_hop = skew_join(
        first_hop,
        min_neighbours.toDF("to", "next_pick"),
        ["to"],
        hot=HotKeys(directed_edges, ["to"]),
    )
    return second_hop.select("node", F.least("pick", "next_pick")["to"].alias("target"))


def _relabel_nodes(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in `columns` with their merge targets, leaving unmapped nodes unchanged."""
    hot_keys = HotKeys(df, *([column] for column in columns))
    for column in columns:
        joined = skew_join(
            df, merges.toDF(column, "_target"), [column], "left", hot_keys
        )
        df = joined.withColumn(column, F.coalesce("_target", column)).select(df.columns)
    return df
