"""Monthly price listings, revenue totals and reseller rankings for feed A accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubweave.functions.text import concat_text
from hubweave.operators.rows import take_until
from hubweave.operators.skew import sort_balanced
from hubweave.plans.routes import is_zero_price, no_revenue_message, with_price
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import resolve_output_folder, create_scratch_folder

LISTED = ["export_group_id", "userid", "plancode", "reseller", "pr_month"]
REPORT_ORDER = ["userid", "plancode", "reseller", "pr_month"]


def price_lines(feeds: Feeds) -> DataFrame:
    """Return every price matching an active account's plan, with a formatted report `line`."""
    tenant, user, plan, _, price = map(F.col, LISTED)
    line = concat_text(tenant, " - ", user, ",", plan, ",", price)
    return with_price(feeds.active_users, feeds).select(*LISTED, line.alias("line"))


def build_tenant_price_lines(feeds: Feeds, tenant: str, prefix: str) -> DataFrame:
    """Return a tenant's price lines, ending with a no-revenue message at the first free plan."""
    user_filter = (F.col("export_group_id") == tenant) & F.col("userid").startswith(
        prefix
    )
    lines = price_lines(
        feeds.replacing(a_users=feeds.delivered("a_users").filter(user_filter))
    )
    report = take_until(lines, REPORT_ORDER, is_zero_price(), flag="stops")
    line = F.when(F.col("stops"), no_revenue_message()).otherwise(F.col("line"))
    return report.select(*LISTED, line.alias("line"))


def subscriptions(feeds: Feeds, group_column: Column | str) -> DataFrame:
    """Return the highest monthly price per billable account, plan and `group_column` value."""
    priced = with_price(feeds.billable_users, feeds).filter(F.isnotnull("pr_month"))
    plans = priced.groupBy("export_group_id", "userid", "plancode", group_column)
    return plans.agg(F.max("pr_month").alias("pr_month"))


def aggregate_channel_revenue(feeds: Feeds) -> DataFrame:
    """Roll up monthly revenue by tenant and channel, with tenant subtotals and a grand total."""
    level = F.get(F.lit(["channel", "tenant", "all"]), F.bit_count(F.grouping_id()))
    return (
        subscriptions(feeds, F.lower("id_channel").alias("channel"))
        .rollup("export_group_id", "channel")
        .agg(
            level.alias("level"),
            F.count("*").alias("subscriptions"),
            F.count_if(is_zero_price()).alias("free_subscriptions"),
            F.sum("pr_month").alias("revenue"),
        )
        .select(
            "level",
            "export_group_id",
            "channel",
            "subscriptions",
            "free_subscriptions",
            "revenue",
        )
    )


def rank_resellers(feeds: Feeds, places: int) -> DataFrame:
    """Return each tenant's top `places` resellers by monthly revenue, breaking ties by name."""
    resellers = (
        subscriptions(feeds, "reseller")
        .groupBy("export_group_id", "reseller")
        .agg(F.count("*").alias("subscriptions"), F.sum("pr_month").alias("revenue"))
    )
    revenue_window = Window.partitionBy("export_group_id").orderBy(
        F.desc("revenue"), "reseller"
    )
    return (
        resellers.withColumn("place", F.row_number().over(revenue_window))
        .filter(F.col("place") <= places)
        .select("export_group_id", "place", "reseller", "subscriptions", "revenue")
    )


def plan_price_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly price of every active account in every tenant, including free plans."""
    return price_lines(Feeds.from_folder(spark, data_dir))


def plan_price_report(
    spark: SparkSession,
    data_dir: str,
    tenant: str = "group13",
    prefix: str = "w",
    out_dir: str | None = None,
) -> DataFrame:
    """Report prices for a tenant's user ids matching `prefix`, stopping at the first free plan.

    The lines are written to `<out_dir>/lines` as text files whose names sort in report order.
    """
    feeds = Feeds.from_folder(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "price-report")
    lines = build_tenant_price_lines(feeds, tenant, prefix)
    report, _ = create_scratch_folder(spark, "price-lines").materialize(lines)
    sort_balanced(report, REPORT_ORDER).select("line").write.text(
        (output_folder / "lines").path
    )
    return report


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly recurring revenue by tenant and sales channel, with subtotals."""
    return aggregate_channel_revenue(Feeds.from_folder(spark, data_dir))


def top_resellers_by_revenue(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each tenant's top resellers by monthly recurring revenue."""
    return rank_resellers(Feeds.from_folder(spark, data_dir), places)
