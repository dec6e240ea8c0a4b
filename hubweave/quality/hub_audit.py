"""Integrity audits and entity deduplication for the hub, independent of the feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.operators.absence import not_exists
from hubweave.operators.rows import all_not_null, union_all
from hubweave.operators.skew import NO_HOT_KEYS, HotKeys, skew_join
from hubweave.session import run_in_parallel
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.hub import (
    ENTITIES,
    HUB_COLUMNS,
    LINK_ID_COLUMNS,
    LINK_TABLES,
    Hub,
    qualify_table_name,
)
from hubweave.sources.store import TableStore, open_store

LINK = ["kind", *LINK_ID_COLUMNS]
# The parent link tables of `cust_prod_domain`, and its foreign key columns to each.
BASE_LINKS = {
    "cust_prod": ["customer_id", "product_id"],
    "customer_domain": ["customer_id", "domain_id"],
}
MERGED_LINKS = "reports.merged_links"


def broken_links(hub: Hub) -> DataFrame:
    """Return one row per distinct link and `problem`, with the stored row count in `copies`."""
    links = hub.links
    three_way_links = hub.links.filter(F.col("kind") == "cust_prod_domain")
    fk_checks = {
        **{
            name: (links.filter(F.isnotnull(e.id)), [e.id])
            for name, e in ENTITIES.items()
        },
        **{kind: (three_way_links, id_cols) for kind, id_cols in BASE_LINKS.items()},
    }
    hot = HotKeys(links, *(id_cols for _, id_cols in fk_checks.values()))
    orphaned_links = union_all(
        skew_join(df, hub[table], id_cols, "left_anti", hot).withColumn(
            "lacks", F.lit(table)
        )
        for table, (df, id_cols) in fk_checks.items()
    )
    row_count = F.count("*").alias("copies")
    orphan_counts = orphaned_links.groupBy(
        *LINK, F.concat(F.lit("no_"), "lacks").alias("problem")
    ).agg(row_count)
    link_counts = links.groupBy(LINK).agg(F.lit("repeated").alias("problem"), row_count)
    return orphan_counts.unionByName(link_counts.filter(F.col("copies") > 1))


def find_duplicate_keys(hub: Hub, table: str) -> DataFrame:
    """Return the non-null natural keys that have multiple ids in an entity table."""
    entity = ENTITIES[table]
    return (
        hub[table]
        .filter(all_not_null(entity.key))
        .groupBy(entity.key)
        .agg(
            F.count("*").alias("copies"),
            F.min(entity.id).alias("first_id"),
            F.max(entity.id).alias("last_id"),
        )
        .filter(F.col("copies") > 1)
    )


def find_all_duplicate_keys(hub: Hub) -> DataFrame:
    """Return the duplicate natural keys of all four entity tables."""
    duplicates = union_all(
        find_duplicate_keys(hub, table)
        .withColumnRenamed(entity.name, "name")
        .withColumn("entity", F.lit(table))
        for table, entity in ENTITIES.items()
    )
    return duplicates.select(
        "entity", "name", "export_group_id", "copies", "first_id", "last_id"
    )


def find_unused_entities(hub: Hub) -> DataFrame:
    """Return the `entity`, `id` and `name` of every entity that no link references."""
    return union_all(
        not_exists(hub.names(table), hub.links, [entity.id], NO_HOT_KEYS)
        .select(F.lit(table), entity.id, entity.name)
        .toDF("entity", "id", "name")
        for table, entity in ENTITIES.items()
    )


def split_link_tables(links: DataFrame) -> dict[str, DataFrame]:
    """Split `links` by `kind` into the three link tables of a stored hub."""
    return {
        qualify_table_name(kind): links.filter(F.col("kind") == kind).select(
            HUB_COLUMNS[kind]
        )
        for kind in LINK_TABLES
    }


def compact_hub(hub: Hub, store: TableStore) -> DataFrame:
    """Keep the lowest id per natural key, remap the links, and commit the result to `store`.

    Returns the deduplicated links, each with its original row count in `merged_rows`.
    """
    with create_scratch_folder(store.spark, "compaction") as scratch:
        # Map only superseded ids. The maps are usually small; materializing tells Spark their size.
        jobs = [
            partial(scratch.materialize, _build_survivor_id_map(hub, table))
            for table in ENTITIES
        ]
        id_maps = run_in_parallel(store.spark, jobs)

        tables, links = {}, hub.links
        hot = HotKeys(links, *([column] for column in LINK_ID_COLUMNS))
        for (table, entity), (id_map, _) in zip(ENTITIES.items(), id_maps, strict=True):
            tables[qualify_table_name(table)] = hub.stored(table).join(
                id_map, entity.id, "left_anti"
            )
            links = skew_join(links, id_map, [entity.id], "left", hot)
            links = links.withColumn(entity.id, F.coalesce("first_id", entity.id)).drop(
                "first_id"
            )
        tables[MERGED_LINKS] = links.groupBy(LINK).agg(
            F.count("*").alias("merged_rows")
        )
        staged_tables = store.stage_all(tables)

    merged_links = store.read(staged_tables[MERGED_LINKS])
    staged_tables |= store.stage_all(split_link_tables(merged_links))
    store.commit(replace=staged_tables)
    return merged_links


def hub_integrity_audit(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Find links that are duplicated or that reference a missing entity or parent link."""
    return broken_links(Hub.open(spark, data_dir, hub_dir))


def hub_duplicate_keys(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Find the natural keys that the hub stores under more than one id."""
    return find_all_duplicate_keys(Hub.open(spark, data_dir, hub_dir))


def hub_unused_entities(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Find the servers, products, domains and customers that were loaded but never linked."""
    return find_unused_entities(Hub.open(spark, data_dir, hub_dir))


def hub_compact_duplicates(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Deduplicate the hub in `hub_dir`, or a scratch copy of the input hub, and return its links."""
    return compact_hub(
        Hub.open(spark, data_dir, hub_dir), open_store(spark, hub_dir, "hub")
    )


def _build_survivor_id_map(hub: Hub, table: str) -> DataFrame:
    """Map each duplicate entity's id to the surviving `first_id`, the lowest id for its key."""
    entity = ENTITIES[table]
    duplicates = skew_join(
        hub.names(table), find_duplicate_keys(hub, table), entity.key
    )
    return duplicates.filter(F.col(entity.id) != F.col("first_id")).select(
        entity.id, "first_id"
    )
