"""Streaming ingestion of domains and their customer links into the hub.

Each micro-batch first looks up the stored rows it references, then joins against only that subset.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hubweave.operators.absence import not_exists
from hubweave.operators.lookup import rows_with_keys
from hubweave.operators.rows import union_all
from hubweave.operators.skew import NO_HOT_KEYS, skew_join
from hubweave.plans import feed_a, feed_b
from hubweave.plans.staging import StagedChanges, StagingWriter
from hubweave.plans.steps import resolve_customer_domains
from hubweave.settings import DEFAULT_CODES, FeedBCodes
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder, create_scratch_folder
from hubweave.sources.hub import CUSTOMER_KEY, HUB_COLUMNS, Hub, qualify_table_name
from hubweave.sources.store import TableStore
from hubweave.streaming.landing import replay_feeds
from hubweave.streaming.sinks import store_sink

DOMAINS = qualify_table_name("domain")
LINKS = qualify_table_name("customer_domain")


def addon_domain_stream(
    addons: DataFrame, feeds: Feeds, store: TableStore
) -> DataStreamWriter:
    """Insert each new domain from a stream of add-ons into the hub exactly once.

    Domains are deduplicated against the stored table, so the streaming query is stateless.
    """

    def stage_batch(batch_df: DataFrame) -> StagedChanges:
        names = feed_a.addon_domains(feeds.replacing(a_user_products=batch_df))
        with create_scratch_folder(store.spark, "names") as work:
            return _stage_domains(store, work.materialize(names.distinct())[0], work)[0]

    return store_sink(addons, store, qualify_table_name("addon_domains"), stage_batch)


def held_domain_stream(
    holdings: DataFrame,
    feeds: Feeds,
    store: TableStore,
    codes: FeedBCodes = DEFAULT_CODES,
) -> DataStreamWriter:
    """Insert domains from streamed feed B holdings, and their customer links in the same commit."""

    def stage_batch(batch_df: DataFrame) -> StagedChanges:
        candidates = feed_b.get_customer_domains(
            feeds.replacing(b_holdings=batch_df), codes
        ).drop("product")
        candidates = candidates.withColumns(
            {name: F.lower(name) for name in ("customer_userid", "fqdn")}
        )
        with create_scratch_folder(store.spark, "claims") as work:
            candidates, _ = work.materialize(candidates.distinct())
            staged, domains = _stage_domains(store, candidates.select("fqdn"), work)
            staged.append[LINKS] = store.stage(
                LINKS, _find_missing_links(store, candidates, domains, work)
            )
        return staged

    return store_sink(holdings, store, qualify_table_name("held_domains"), stage_batch)


def stream_new_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the add-ons into a copy of the hub's domains, and return the appended rows."""
    feeds = Feeds.from_folder(spark, data_dir)
    store = TableStore(create_scratch_folder(spark, "hub"))
    Hub.from_folder(spark, data_dir).only("domain").copy_to(store)
    baseline = store.tables
    replay_feeds(
        feeds,
        ["a_user_products"],
        partial(addon_domain_stream, feeds=feeds, store=store),
    )
    return store.read(store.tables[DOMAINS].since(baseline[DOMAINS]))


def stream_domain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay feed B's holdings into a copy of the hub, and return the new links by domain name."""
    feeds = Feeds.from_folder(spark, data_dir)
    store = TableStore(create_scratch_folder(spark, "hub"))
    Hub.from_folder(spark, data_dir).only(
        "customer", "domain", "customer_domain"
    ).copy_to(store)
    baseline = store.tables
    replay_feeds(
        feeds, ["b_holdings"], partial(held_domain_stream, feeds=feeds, store=store)
    )

    added = {
        name: store.read(store.tables[name].since(baseline[name]))
        for name in (DOMAINS, LINKS)
    }
    domains = union_all(
        df.withColumn("new_domain", F.lit(is_new))
        for is_new, df in (
            (False, store.read(baseline[DOMAINS])),
            (True, added[DOMAINS]),
        )
    )
    return skew_join(added[LINKS], domains, ["domain_id"]).drop("domain_id")


def _stage_domains(
    store: TableStore, names: DataFrame, work: Folder
) -> tuple[StagedChanges, DataFrame]:
    """Stage new domains, and return the staged changes and all domain rows matching `names`."""
    existing = rows_with_keys(store.read(DOMAINS), names, work)
    new_domains = not_exists(names.dropna().distinct(), existing, ["fqdn"], NO_HOT_KEYS)
    staged = StagingWriter(store, Hub.from_store(store)).entities("domain", new_domains)
    return staged, union_all([existing, *map(store.read, staged.append.values())])


def _find_missing_links(
    store: TableStore, candidates: DataFrame, domains: DataFrame, work: Folder
) -> DataFrame:
    """Return a link to each FQDN's lowest id, unless the customer is linked to any of its ids."""
    customers = store.read(qualify_table_name("customer")).select(
        "customer_id", *CUSTOMER_KEY
    )
    customers = rows_with_keys(customers, candidates.select(CUSTOMER_KEY), work)
    lookups = {"customer": customers, "domain": domains}
    resolved, _ = work.materialize(
        resolve_customer_domains(candidates, Hub(lookups.get, lookups), customers)
    )

    join_keys = ["domain_id", "customer_id"]
    existing_links = rows_with_keys(store.read(LINKS), resolved.select(join_keys), work)
    return (
        resolved.join(
            existing_links.distinct().withColumn("linked", F.lit(True)),
            join_keys,
            "left",
        )
        .groupBy("customer_id", "fqdn")
        .agg(F.min("domain_id").alias("domain_id"), F.count("linked").alias("links"))
        .filter(F.col("links") == 0)
        .select(HUB_COLUMNS["customer_domain"])
        .sortWithinPartitions(join_keys)
    )
