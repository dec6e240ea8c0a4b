"""Reconcile the hub with the feeds, and report gaps and conflicts under the legacy load rules."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.codes import first_match
from hubweave.operators.absence import not_exists
from hubweave.operators.merge import Merge, MergeConflictError
from hubweave.operators.rows import all_not_null, union_all
from hubweave.operators.skew import NO_HOT_KEYS, HotKeys, skew_join
from hubweave.plans import feed_a
from hubweave.plans.staging import StagingWriter
from hubweave.plans.steps import LoadOptions, resolve_customer_domains
from hubweave.settings import (
    ACTIVE_STATUS,
    DEFAULT_CODES,
    DEFAULT_RUN_TIME,
    LIVE_CUSTOMER_STATUSES,
    FeedBCodes,
)
from hubweave.sources.feeds import ACCOUNT_KEY, Feeds
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.hub import CUSTOMER_KEY, Hub
from hubweave.sources.store import TableStore

log = logging.getLogger(__name__)

CLAIM = [*CUSTOMER_KEY, "fqdn"]


def find_merge_conflicts(merge: Merge) -> DataFrame:
    """Return the customer keys that multiple source rows would update or insert.

    `variants` is the number of distinct rows among the `source_rows`; 1 means exact duplicates.
    """
    merge_keys = list(merge.keys)
    target_df = merge.target.select(*merge_keys, "customer_id", merge.loaded_at)
    updates = skew_join(
        merge.updaters(),
        target_df,
        merge_keys,
        lookup_hot=HotKeys(target_df, merge_keys),
    )
    updates = updates.filter(F.col(merge.changed_at) > F.col(merge.loaded_at))
    upserts = union_all([updates, merge.inserts().filter(all_not_null(merge_keys))])
    problem = F.when(F.isnull("customer_id"), "double_insert").otherwise(
        "update_conflict"
    )
    return (
        upserts.groupBy(problem.alias("problem"), *merge_keys, "customer_id")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct(F.struct(*merge.values)).alias("variants"),
        )
        .filter(F.col("source_rows") > 1)
    )


def reconcile_customers(
    feeds: Feeds, hub: Hub, codes: FeedBCodes = DEFAULT_CODES
) -> DataFrame:
    """Return the customer keys that are missing in the hub, or inactive or missing at the source."""
    accounts = feeds.users.select(
        *map(F.lower, ACCOUNT_KEY),
        (F.col("acct_status") == ACTIVE_STATUS) & (F.col("status") == ACTIVE_STATUS),
    )
    customers = (
        feeds.table("b_customers")
        .filter(F.col("customer") != codes.house_account)
        .select(
            F.lower("customer"),
            F.lit(codes.tenant),
            F.col("status").isin(LIVE_CUSTOMER_STATUSES),
        )
    )
    feed_df = (
        accounts.union(customers)
        .toDF(*CUSTOMER_KEY, "live")
        .withColumn("fed", F.lit(True))
    )
    hub_df = hub["customer"].select(*CUSTOMER_KEY, F.lit(False).alias("fed"))

    hub_count = F.count_if(~F.col("fed"))
    feed_count = F.count_if("fed")
    is_live = F.count_if("live") > 0
    finding = first_match(
        [
            ((hub_count == 0) & is_live, "missing_in_hub"),
            (feed_count == 0, "missing_at_source"),
            ((hub_count > 0) & ~is_live, "ended_at_source"),
        ]
    )
    return (
        union_all([feed_df, hub_df])
        .filter(all_not_null(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY)
        .agg(
            finding.alias("finding"),
            hub_count.alias("hub_rows"),
            feed_count.alias("feed_rows"),
        )
        .filter(F.isnotnull("finding"))
    )


def find_case_mismatched_links(feeds: Feeds, hub: Hub) -> DataFrame:
    """Return feed A's new domain links whose keys match the hub only after lowercasing."""
    raw_claims = feed_a.get_customer_domains(feeds).filter(all_not_null(CLAIM))
    lowercase_cols = [F.lower(name).alias(name) for name in CLAIM]
    claims = raw_claims.select(
        *lowercase_cols,
        (F.struct(*lowercase_cols) == F.struct(*CLAIM)).alias("as_stored"),
    )
    mismatched_claims = (
        claims.groupBy(CLAIM)
        .agg(F.bool_or("as_stored").alias("found"))
        .filter("NOT found")
    )

    resolved_claims = resolve_customer_domains(
        mismatched_claims.select(CLAIM), hub, hub.names("customer")
    )
    links = resolved_claims.select("customer_id", "domain_id", "fqdn")
    return not_exists(
        links, hub["customer_domain"], ["customer_id", "domain_id"], NO_HOT_KEYS
    )


def find_stale_domain_links(
    feeds: Feeds, hub: Hub, codes: FeedBCodes = DEFAULT_CODES
) -> DataFrame:
    """Return the domain links with no live row in either feed, ignoring the case of feed values."""
    claims = (
        feeds.active_addons.select(*ACCOUNT_KEY, "virtkey")
        .union(feeds.current_users.select(*ACCOUNT_KEY, "domain"))
        .union(feeds.live_holdings.select("customer", F.lit(codes.tenant), "name"))
    )
    claims = claims.select([F.lower(name) for name in claims.columns]).toDF(*CLAIM)

    links = hub["customer_domain"]
    hot = HotKeys(links, ["domain_id"], ["customer_id"])
    links_with_keys = skew_join(links, hub.names("domain"), ["domain_id"], hot=hot)
    links_with_keys = skew_join(
        links_with_keys, hub.names("customer"), ["customer_id"], hot=hot
    )
    links_with_keys = links_with_keys.select(
        "customer_id", "domain_id", *CLAIM
    ).distinct()
    return not_exists(links_with_keys, claims, CLAIM, NO_HOT_KEYS)


def merge_conflict_check(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Dry-run a strict customer merge against a scratch store and return the conflicting keys.

    If any customer has an update conflict, the merge is aborted and nothing is committed.
    """
    options = LoadOptions(run_time, strict=True)
    hub = Hub.open(spark, data_dir, hub_dir).only("customer")
    merge = feed_a.customer_merge(Feeds.from_folder(spark, data_dir), hub, options)
    store = TableStore(create_scratch_folder(spark, "strict-merge"))
    try:
        StagingWriter(store, hub, options).merge("customer", merge).commit_to(store)
    except MergeConflictError as exc:
        log.warning("strict merge refused: %s", exc)
    return find_merge_conflicts(merge)


def hub_source_reconciliation(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Reconcile the hub's customers against both feeds."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return reconcile_customers(feeds, hub)


def links_lost_to_case(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """List the domain links that feed A's load misses only because of case-sensitive matching."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return find_case_mismatched_links(feeds, hub)


def stale_domain_links(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """List the domain links with no live source row, which remain because loads never delete."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return find_stale_domain_links(feeds, hub)
