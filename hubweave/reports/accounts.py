"""Reports on account change history and on how the load parses feed B's free-text fields."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.codes import is_linkable, os_class
from hubweave.functions.text import null_if_empty, split_contact
from hubweave.functions.units import format_day
from hubweave.operators.merge import UPDATE, Merge
from hubweave.operators.versions import build_validity_periods
from hubweave.plans.feed_a import customer_merge
from hubweave.plans.steps import LoadOptions
from hubweave.settings import DEFAULT_RUN_TIME
from hubweave.sources.feeds import ACCOUNT_KEY, Feeds
from hubweave.sources.hub import Hub

ACCOUNT_STATE = ["plancode", "wserver", "acct_status"]


def get_changed_fields(merge: Merge) -> DataFrame:
    """Return one row per customer and column whose value is changed by the customer merge."""
    change_exprs = [
        f"named_struct('column_name', '{name}', 'old_value', {name}, 'new_value', offer.{name})"
        for name in merge.values
    ]
    updated = merge.matched().filter(F.col("action") == UPDATE)
    return updated.select(
        "customer_id",
        F.inline(F.array(*map(F.expr, change_exprs))),
        format_day(F.col("offer")[merge.changed_at]).alias("changed_day"),
    ).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def customer_change_log(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """List every field changed by the daily customer merge, with its old and new value."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return get_changed_fields(customer_merge(feeds, hub, LoadOptions(run_time)))


def account_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous validity periods (SCD type 2) for each account's plan, server and status."""
    users = Feeds.from_folder(spark, data_dir).users
    versions = users.withColumn("acct_status", null_if_empty("acct_status"))
    return build_validity_periods(versions, ACCOUNT_KEY, "upd_stamp", ACCOUNT_STATE)


def split_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed B contact into first and last name using the legacy and corrected rules."""
    customers = Feeds.from_folder(spark, data_dir).table("b_customers")
    parsed = customers.select(
        "customer",
        "contact",
        *split_contact("contact"),
        *split_contact("contact", corrected=True),
    )
    return parsed.toDF(
        "customer",
        "contact",
        "first_name",
        "last_name",
        "first_corrected",
        "last_corrected",
    )


def classify_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed B's account holdings by platform segment and classify each segment."""
    holdings = Feeds.from_folder(spark, data_dir).holdings("acctprod")
    segment = F.col("segment")
    segment_counts = holdings.groupBy(segment).agg(F.count("*").alias("holdings"))
    return segment_counts.withColumns(
        {
            "os": os_class(segment),
            "os_corrected": os_class(segment, corrected=True),
            "linkable": is_linkable(segment),
        }
    )
