"""Maintenance jobs that remove invalid and obsolete hub rows, since loads never delete.

Each job commits all its tables atomically and keeps the removed rows in a separate schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.codes import first_match
from hubweave.operators.absence import not_exists
from hubweave.operators.rows import union_all
from hubweave.operators.skew import NO_HOT_KEYS, HotKeys, skew_join
from hubweave.quality.hub_audit import BASE_LINKS, LINK, broken_links, split_link_tables
from hubweave.quality.reconciliation import reconcile_customers
from hubweave.settings import DEFAULT_CODES, FeedBCodes
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder, create_scratch_folder
from hubweave.sources.hub import (
    CUSTOMER_KEY,
    ENTITIES,
    HUB_SCHEMA,
    LINK_ID_COLUMNS,
    Hub,
    qualify_table_name,
)
from hubweave.sources.store import TableStore, open_store

REPAIRED_LINKS = "reports.repaired_links"
BROKEN_LINKS = "quarantine.broken_links"
ARCHIVE = "archive"


def repair_links(hub: Hub, store: TableStore) -> DataFrame:
    """Repair and deduplicate the links of `hub`, then commit them to `store`.

    References to unknown servers are set to null. Other broken links are dropped, along with the
    customer-product-domain links that depend on them. In both cases the original rows are
    appended to `BROKEN_LINKS` with their `problem`.

    Returns each remaining link with its `source_rows` count and, as `repointed_rows`, how many of
    those had their server cleared. Nothing is committed if the staged links fail the audit.
    """
    with create_scratch_folder(store.spark, "repair") as work:
        flagged, _ = work.materialize(_flag_link_problems(hub, work))
        quarantined = store.stage(BROKEN_LINKS, flagged.filter(F.isnotnull("problem")))
        server_id = F.when(F.isnull("problem"), F.col("server_id"))
        repaired = (
            flagged.filter(_is_repairable())
            .withColumn("server_id", server_id)
            .groupBy(LINK)
        )
        counts = F.count("*").alias("source_rows"), F.count("problem").alias(
            "repointed_rows"
        )
        report = store.stage(REPAIRED_LINKS, repaired.agg(*counts))

    tables = split_link_tables(store.read(report))
    staged = store.stage_all({name: links.distinct() for name, links in tables.items()})

    def read_repaired_table(table: str) -> DataFrame:
        return (
            hub.stored(table)
            if table in ENTITIES
            else store.read(staged[qualify_table_name(table)])
        )

    if problem_count := broken_links(Hub(read_repaired_table)).count():
        raise RuntimeError(f"{problem_count} problems are left after the repair")
    store.commit(
        replace=staged | {REPAIRED_LINKS: report}, append={BROKEN_LINKS: quarantined}
    )
    return store.read(report)


def archive_customers(
    feeds: Feeds, hub: Hub, store: TableStore, codes: FeedBCodes = DEFAULT_CODES
) -> DataFrame:
    """Move customers that are inactive or missing in the feeds to the `ARCHIVE` schema of `store`.

    Also archives their links and any domains referenced only by those links. Returns the
    `target` and the ids of every row archived by this call.
    """
    with create_scratch_folder(store.spark, "ended") as work:
        ended = reconcile_customers(feeds, hub, codes).filter(F.col("hub_rows") > 0)
        customers = skew_join(hub.names("customer"), ended, CUSTOMER_KEY, "left_semi")
        customers, _ = work.materialize(customers.select("customer_id"))

        hot = HotKeys(hub.links, ["customer_id"])
        archived_links, retained_links = (
            skew_join(hub.links, customers, ["customer_id"], how, hot).select(LINK)
            for how in ("left_semi", "left_anti")
        )
        archived = {f"{ARCHIVE}.links": store.stage(f"{ARCHIVE}.links", archived_links)}
        archived_links, (retained_links, _) = store.read(
            archived[f"{ARCHIVE}.links"]
        ), work.materialize(retained_links)
        candidate_domains = archived_links.select("domain_id").dropna().distinct()
        domains, _ = work.materialize(
            not_exists(candidate_domains, retained_links, ["domain_id"], NO_HOT_KEYS)
        )

        def filter_entity_tables(schema: str, how: str) -> dict[str, DataFrame]:
            return {
                f"{schema}.{table}": hub.stored(table).join(ids, ids.columns, how)
                for table, ids in (("customer", customers), ("domain", domains))
            }

        archived |= store.stage_all(filter_entity_tables(ARCHIVE, "left_semi"))
        retained = store.stage_all(
            filter_entity_tables(HUB_SCHEMA, "left_anti")
            | split_link_tables(retained_links)
        )
    store.commit(replace=retained, append=archived)

    report_parts = [archived_links.withColumnRenamed("kind", "target")] + [
        store.read(archived[f"{ARCHIVE}.{table}"]).withColumn("target", F.lit(table))
        for table in ("customer", "domain")
    ]
    return union_all(report_parts).select("target", *LINK_ID_COLUMNS)


def hub_repair_links(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Repair the links of the hub in `hub_dir`, or of a scratch copy of the input hub."""
    return repair_links(
        Hub.open(spark, data_dir, hub_dir), open_store(spark, hub_dir, "hub")
    )


def hub_archive_ended_customers(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    codes: FeedBCodes = DEFAULT_CODES,
) -> DataFrame:
    """Archive the ended customers of the hub in `hub_dir`, or of a copy of the input hub."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return archive_customers(feeds, hub, open_store(spark, hub_dir, "hub"), codes)


def _is_repairable() -> Column:
    return F.isnull("problem") | (F.col("problem") == "no_server")


def _flag_link_problems(hub: Hub, work: Folder) -> DataFrame:
    """Return every link row with its most severe `problem`, which is null for valid rows."""
    links = hub.links
    hot = HotKeys(
        hub.links, *([name] for name in LINK_ID_COLUMNS), *BASE_LINKS.values()
    )
    foreign_key_checks = []
    for table in ("customer", "product", "domain", "server"):
        entity_id = ENTITIES[table].id
        existing_ids = hub[table].select(entity_id, F.lit(True).alias(table))
        links = skew_join(links, existing_ids, [entity_id], "left", hot)
        foreign_key_checks.append(
            (F.isnotnull(entity_id) & F.isnull(table), f"no_{table}")
        )
    links, _ = work.materialize(
        links.select(*LINK, first_match(foreign_key_checks).alias("problem"))
    )

    needs_base_links = _is_repairable() & (F.col("kind") == "cust_prod_domain")
    dependent_links = links.filter(needs_base_links)
    for kind, join_keys in BASE_LINKS.items():
        base_links = (
            links.filter(_is_repairable() & (F.col("kind") == kind))
            .select(join_keys)
            .distinct()
        )
        dependent_links = skew_join(
            dependent_links,
            base_links.withColumn(kind, F.lit(True)),
            join_keys,
            "left",
            hot,
        )
    base_link_problem = first_match(
        [(F.isnull(kind), f"no_{kind}") for kind in BASE_LINKS]
    )
    dependent_links = dependent_links.select(
        *LINK, F.coalesce(base_link_problem, "problem").alias("problem")
    )
    return links.filter(~needs_base_links).unionByName(dependent_links)
