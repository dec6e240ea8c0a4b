"""Stateful streaming queries that monitor feed A's account changes: alerts and daily counts.

Neither uses a watermark, because late data must never be dropped. State grows by one entry per
output row, not per input row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hubweave.plans.staging import StagedChanges
from hubweave.quality.feed_checks import find_zero_price_accounts
from hubweave.settings import CLOSED_STATUS
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder, create_scratch_folder
from hubweave.sources.store import TableStore
from hubweave.streaming.landing import replay_feeds
from hubweave.streaming.sinks import file_sink, read_file_sink, store_sink

ALERT_COLUMNS = "export_group_id string, userid string, plancode string, message string"
DAILY_CHANGES = "live.daily_changes"


def zero_price_stream(
    accounts: DataFrame, feeds: Feeds, out: Folder
) -> DataStreamWriter:
    """Append one alert per account and zero-price plan, on its first occurrence."""
    streaming_feeds = feeds.replacing(a_users=accounts)
    return file_sink(
        find_zero_price_accounts(streaming_feeds.billable_users, feeds), out
    )


def daily_change_stream(accounts: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain change and closure counts per tenant and event date, including late rows."""
    versions = Feeds.of(a_users=accounts).users.filter(F.isnotnull("upd_stamp"))
    counts = versions.groupBy(
        F.lower("export_group_id").alias("export_group_id"),
        F.col("upd_stamp").cast("date").alias("change_day"),
    ).agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("acct_status") == CLOSED_STATUS).alias("closures"),
        F.max("upd_stamp").alias("last_change"),
    )

    def stage_batch(all_counts: DataFrame) -> StagedChanges:
        return StagedChanges(
            replace={DAILY_CHANGES: store.stage(DAILY_CHANGES, all_counts)}
        )

    return store_sink(counts, store, DAILY_CHANGES, stage_batch).outputMode("complete")


def stream_zero_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the account versions, and return the alerts raised for zero-price plans."""
    feeds = Feeds.from_folder(spark, data_dir)
    out = create_scratch_folder(spark, "alerts")
    replay_feeds(feeds, ["a_users"], partial(zero_price_stream, feeds=feeds, out=out))
    return read_file_sink(out, ALERT_COLUMNS)


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the account versions, and return the final counts per tenant and day."""
    feeds = Feeds.from_folder(spark, data_dir)
    store = TableStore(create_scratch_folder(spark, "live"))
    replay_feeds(feeds, ["a_users"], partial(daily_change_stream, store=store))
    return store.read(DAILY_CHANGES)
