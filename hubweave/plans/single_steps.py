"""Standalone jobs that dry-run each load step against the input hub.

Each job applies its step to a working copy of the target table in the scratch folder, then reads
back and returns the inserted rows without the hub-generated columns. The input is not modified.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.operators.merge import INSERT
from hubweave.plans import feed_a, feed_b
from hubweave.plans.load import log_audit_entry
from hubweave.plans.staging import StagedChanges, StagingWriter
from hubweave.plans.steps import DEFAULT_OPTIONS, LoadOptions, Step
from hubweave.session import run_in_parallel
from hubweave.settings import DEFAULT_RUN_TIME
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.hub import ENTITIES, HUB_COLUMNS, Hub, qualify_table_name
from hubweave.sources.store import TableStore


def dry_run_step(
    spark: SparkSession,
    data_dir: str,
    step: Step,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run an insert-only step on a working copy of its target, and return the inserted rows."""
    feeds = Feeds.from_folder(spark, data_dir)
    store = TableStore(create_scratch_folder(spark, step.name))
    hub = Hub.from_folder(spark, data_dir).only(*step.tables)
    copy_target = partial(hub.only(step.target).copy_to, store)
    stage_step = partial(StagingWriter(store, hub, options).step, step, feeds, hub)
    _, staged = run_in_parallel(spark, [copy_target, stage_step])
    rows_before = store.tables[qualify_table_name(step.target)].rows
    staged.commit_to(store, note=log_audit_entry(step, staged, rows_before))
    generated_columns = (
        [ENTITIES[step.target].id, "ins_dt"] if step.target in ENTITIES else []
    )
    return _read_inserted_rows(store, step, staged).drop(*generated_columns)


def a_load_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new active feed A servers, using the records from each server's owning tenant."""
    return dry_run_step(spark, data_dir, feed_a.SERVERS)


def a_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new active products from the finance catalog, including `plan_long_name`."""
    return dry_run_step(spark, data_dir, feed_a.PRODUCTS)


def a_load_addon_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new add-on domains of feed A accounts."""
    return dry_run_step(spark, data_dir, feed_a.ADDON_DOMAINS)


def a_load_base_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new base domains of active feed A accounts."""
    return dry_run_step(spark, data_dir, feed_a.BASE_DOMAINS)


def a_merge_customers(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert feed A accounts into the customer table, and return every row with its `action`.

    Inserted rows are written with an ID but returned with a null one, so that runs can be
    compared. Conflicting source rows are quarantined, and the audit log records the merge counts.
    """
    step = feed_a.CUSTOMERS
    hub = Hub.from_folder(spark, data_dir).only("customer")
    feeds = Feeds.from_folder(spark, data_dir)
    store = TableStore(create_scratch_folder(spark, step.name))
    staged = StagingWriter(store, hub, LoadOptions(run_time)).step(step, feeds, hub)
    staged.commit_to(store, note=log_audit_entry(step, staged, staged.merged.rows))

    existing = store.read(staged.merged).select(*HUB_COLUMNS["customer"], "action")
    inserted = _read_inserted_rows(store, step, staged).drop("customer_id")
    return existing.unionByName(
        inserted.withColumn("action", F.lit(INSERT)), allowMissingColumns=True
    )


def a_link_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customers to their feed A base plans and add-ons."""
    return dry_run_step(spark, data_dir, feed_a.PRODUCT_LINKS)


def a_link_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customers to the domains of their feed A accounts and add-ons."""
    return dry_run_step(spark, data_dir, feed_a.DOMAIN_LINKS)


def a_link_product_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customers' feed A domains to the associated products."""
    return dry_run_step(spark, data_dir, feed_a.PRODUCT_DOMAIN_LINKS)


def b_load_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new servers from feed B."""
    return dry_run_step(spark, data_dir, feed_b.SERVERS)


def b_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new live customers from feed B."""
    return dry_run_step(spark, data_dir, feed_b.CUSTOMERS)


def b_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new active products from the finance catalog, without `plan_long_name`."""
    return dry_run_step(spark, data_dir, feed_b.PRODUCTS).drop("plan_long_name")


def b_load_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new domains of live feed B customers."""
    return dry_run_step(spark, data_dir, feed_b.DOMAINS)


def b_link_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customers to the products on their live feed B accounts."""
    return dry_run_step(spark, data_dir, feed_b.PRODUCT_LINKS)


def b_link_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customers to their feed B domains."""
    return dry_run_step(spark, data_dir, feed_b.DOMAIN_LINKS)


def b_link_product_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customers' feed B domains to the associated products."""
    return dry_run_step(spark, data_dir, feed_b.PRODUCT_DOMAIN_LINKS)


def _read_inserted_rows(
    store: TableStore, step: Step, staged: StagedChanges
) -> DataFrame:
    table_name = qualify_table_name(step.target)
    return (
        store.read(staged.append[table_name])
        if table_name in staged.append
        else store.read(table_name).limit(0)
    )
