"""Streaming upserts of out-of-order account changes into the hub's customer table.

New customers are appended immediately. Rewriting the table for every micro-batch would be too
expensive, so updates are appended to the hub's pending changes table, which `Hub` merges on read.
Pending changes are compacted into the customer table past a size threshold, or by the next merge.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hubweave.operators.lookup import rows_with_keys
from hubweave.operators.merge import INSERT, KEEP, UPDATE
from hubweave.operators.rows import all_not_null
from hubweave.operators.skew import skew_join, sort_balanced
from hubweave.plans.feed_a import build_customer_rows
from hubweave.plans.feed_loads import working_hub
from hubweave.plans.staging import StagedChanges, StagingWriter
from hubweave.plans.steps import LoadOptions
from hubweave.session import run_in_parallel
from hubweave.settings import DEFAULT_RUN_TIME
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder, create_scratch_folder
from hubweave.sources.hub import (
    CUSTOMER_DETAIL_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_VERSION_COLUMNS,
    PENDING_CHANGES,
    Hub,
    qualify_table_name,
)
from hubweave.sources.store import TableStore
from hubweave.streaming.landing import replay_feeds
from hubweave.streaming.sinks import store_sink

CUSTOMERS = qualify_table_name("customer")
# Each `version` that was the latest for its key on arrival, and whether the stream `inserted`
# that key. Late-arriving versions are compared against this table.
STREAMED = qualify_table_name("streamed_versions")


def customer_stream(
    accounts: DataFrame,
    feeds: Feeds,
    store: TableStore,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataStreamWriter:
    """Upsert a stream of account versions into the hub in `store`.

    New customers get `run_time` as their load time, and ids above any used by a customer or link.
    """

    def stage_batch(batch_df: DataFrame) -> StagedChanges:
        versions = build_customer_rows(feeds.replacing(a_users=batch_df))
        with create_scratch_folder(store.spark, "upsert") as work:
            return _compact_if_needed(
                store, _stage_upsert(store, versions, run_time, work)
            )

    return store_sink(accounts, store, qualify_table_name("customers"), stage_batch)


def read_streamed_customers(store: TableStore) -> DataFrame:
    """Return all hub customers with the merge `action` that the stream applied to each."""
    customers = Hub.from_store(store)["customer"]
    if STREAMED not in store.tables:
        return customers.withColumn("action", F.lit(KEEP))
    is_newer = F.col("version.upd_stamp") > F.col("ins_dt")
    action = F.when(F.col("inserted"), INSERT).when(is_newer, UPDATE).otherwise(KEEP)
    joined = skew_join(
        customers, _get_latest_versions(store.read(STREAMED)), CUSTOMER_KEY, "left"
    )
    return joined.select(*customers.columns, action.alias("action"))


def stream_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the account versions into a copy of the hub, and return the final customers.

    Inserted rows are returned with a null id, because the stored id depends on arrival order.
    """
    feeds = Feeds.from_folder(spark, data_dir)
    store = working_hub(spark, data_dir)
    replay_feeds(feeds, ["a_users"], partial(customer_stream, feeds=feeds, store=store))
    output_id = F.when(F.col("action") != INSERT, F.col("customer_id")).alias(
        "customer_id"
    )
    return read_streamed_customers(store).select(
        output_id, *CUSTOMER_KEY, *CUSTOMER_DETAIL_COLUMNS, "action"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(CUSTOMER_KEY).agg(
        F.max("version").alias("version"), F.bool_or("inserted").alias("inserted")
    )


def _stage_upsert(
    store: TableStore, versions: DataFrame, run_time: datetime, work: Folder
) -> StagedChanges:
    valid = versions.filter(all_not_null([*CUSTOMER_KEY, "upd_stamp"]))
    valid = valid.withColumns(
        {"version": F.struct(*CUSTOMER_VERSION_COLUMNS), "inserted": F.lit(False)}
    )
    incoming, _ = work.materialize(_get_latest_versions(valid))

    # Keys, ids and load times are immutable, so pending changes can be ignored here.
    customers = store.read(CUSTOMERS).select("customer_id", *CUSTOMER_KEY, "ins_dt")
    history = store.read(STREAMED) if STREAMED in store.tables else incoming.limit(0)
    fetch = partial(rows_with_keys, keys=incoming.select(CUSTOMER_KEY), work=work)
    existing, previous = run_in_parallel(
        store.spark, [partial(fetch, df) for df in (customers, history)]
    )

    previous = _get_latest_versions(previous).toDF(
        *CUSTOMER_KEY, "rival", "was_inserted"
    )
    key_counts = existing.groupBy(CUSTOMER_KEY).agg(F.count("*").alias("stored_rows"))
    upserts = incoming.join(previous, CUSTOMER_KEY, "left").join(
        key_counts, CUSTOMER_KEY, "left"
    )
    upserts = upserts.filter(F.isnull("rival") | (F.col("version") > F.col("rival")))
    is_new = F.isnull("stored_rows")
    upserts = upserts.withColumn(
        "inserted", is_new | F.col("was_inserted").eqNullSafe(True)
    )
    upserts, _ = work.materialize(upserts.drop("rival", "was_inserted"))

    inserts = (
        upserts.filter(is_new).select(*CUSTOMER_KEY, "version.*").drop("upd_stamp")
    )
    should_update = F.col("inserted") | (F.col("version.upd_stamp") > F.col("ins_dt"))
    updates = skew_join(existing, upserts, CUSTOMER_KEY).filter(should_update)
    staged = StagingWriter(
        store, Hub.from_store(store), LoadOptions(run_time)
    ).entities("customer", inserts)
    staged.append |= store.stage_all(
        {
            STREAMED: upserts.select(incoming.columns).sortWithinPartitions(
                CUSTOMER_KEY
            ),
            PENDING_CHANGES: updates.select("customer_id", "version"),
        }
    )
    return staged


def _compact_if_needed(store: TableStore, staged: StagedChanges) -> StagedChanges:
    """Compact once pending changes exceed 25% of customers, capping write amplification at 4x."""
    tables = staged.applied_to(store.tables)
    if 4 * tables[PENDING_CHANGES].rows <= tables[CUSTOMERS].rows:
        return staged
    current = {
        CUSTOMERS: Hub.from_store(store, tables).stored("customer"),
        STREAMED: _get_latest_versions(store.read(tables[STREAMED])),
    }
    compacted = store.stage_all(
        {name: sort_balanced(df, CUSTOMER_KEY) for name, df in current.items()}
    )
    return StagedChanges(
        replace=compacted | {PENDING_CHANGES: tables[PENDING_CHANGES].emptied()}
    )
