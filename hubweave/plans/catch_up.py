"""Catch-up jobs for the nightly load: backfill missed updates and bulk-load domains."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.units import in_date_range
from hubweave.operators.merge import UPDATE
from hubweave.operators.numbering import number_rows
from hubweave.plans import feed_a
from hubweave.plans.staging import StagingWriter
from hubweave.plans.steps import deduplicate_new_entities
from hubweave.settings import DEFAULT_CODES, FeedBCodes
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.hub import Hub, qualify_table_name
from hubweave.sources.store import TableStore, open_store


def backfill_customers(
    store: TableStore, feeds: Feeds, hub: Hub, first_day: date, last_day: date
) -> DataFrame:
    """Apply each customer's latest change within a date range, and return the updated rows.

    The nightly merge applies only changes from its run date, so it never picks up those of a missed
    run. This writes `hub`'s full customer table, with updates applied, to `store`. It inserts no
    rows and is idempotent.
    """
    merge = replace(
        feed_a.customer_merge(feeds, hub),
        update_if=in_date_range(F.col("upd_stamp"), first_day, last_day),
        latest_wins=True,
    )
    staged = StagingWriter(store, hub).updates("customer", merge)
    staged.commit_to(store)
    return (
        store.read(staged.merged)
        .filter(F.col("action") == UPDATE)
        .drop("ins_dt", "action")
    )


def backfill_missed_updates(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 1, 29),
) -> DataFrame:
    """Backfill the customer table in `hub_dir`, or a scratch copy of the one in `data_dir`."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return backfill_customers(
        open_store(spark, hub_dir, "hub"), feeds, hub, first_day, last_day
    )


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, codes: FeedBCodes = DEFAULT_CODES
) -> DataFrame:
    """Append new domains from both feeds, in any status, to a scratch copy of the domain table.

    New domains get consecutive ids in name order, starting after the current maximum, so the ids
    are deterministic. Returns the inserted rows.
    """
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.from_folder(spark, data_dir)
    domain_holdings = feeds.table("b_holdings").filter(
        F.col("product").isin(*codes.domain_products)
    )
    domains = feeds.users.select(F.lower("domain").alias("fqdn")).union(
        domain_holdings.select(F.lower("name"))
    )
    max_id = hub["domain"].agg(F.zeroifnull(F.max("domain_id"))).scalar()

    store = TableStore(create_scratch_folder(spark, "domains"))
    table = qualify_table_name("domain")
    hub.only("domain").copy_to(store)
    with create_scratch_folder(spark, "numbering") as scratch_folder:
        new_domains, _ = number_rows(
            deduplicate_new_entities(domains, hub, "domain"),
            ["fqdn"],
            "domain_id",
            scratch_folder,
        )
        staged = store.stage(
            table, new_domains.withColumn("domain_id", max_id + F.col("domain_id"))
        )
    store.commit(append={table: staged})
    return store.read(staged)
