"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows.

Scanning a large table produces too many per-task sketches for a single reducer, so they are
merged in two stages: first within a fixed number of buckets (`lane`), then across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubweave.operators.rows import union_all
from hubweave.plans.routes import with_price
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import Hub

MERGE_LANES = 256

# The standard error is 0.8% with 2**14 HyperLogLog registers and 0.4% with 2**16 theta entries.
HLL_LOG_SIZE = 14
THETA_LOG_SIZE = 16

# With this many counters, the error in a frequent value's count is below 0.1% of the total rows.
FREQUENCY_COUNTERS = 4096
FREQUENCY_SLACK = 0.002

# The join and grouping keys most likely to be skewed.
WATCHED_KEYS = {
    "a_user_products": ["userid", "acct_code"],
    "a_users": ["reseller"],
    "b_holdings": ["customer", "product"],
}


def count_addons_per_tenant(feeds: Feeds) -> DataFrame:
    """Count each tenant's active add-ons, and estimate their distinct accounts and names."""
    hll_cols = {"accounts": "userid", "names": "virtkey"}
    tenant = F.lower("export_group_id").alias("export_group_id")
    by_bucket = feeds.active_addons.withColumn("lane", _merge_bucket()).groupBy(
        tenant, "lane"
    )
    partial_sketches_df = by_bucket.agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(F.lower(c), HLL_LOG_SIZE).alias(name)
            for name, c in hll_cols.items()
        ),
    )
    return partial_sketches_df.groupBy("export_group_id").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in hll_cols
        ),
    )


def estimate_name_overlap(feeds: Feeds, hub: Hub) -> DataFrame:
    """Estimate the pairwise union and intersection sizes of the four name sets."""
    sources = {
        "a_addons": (feeds.table("a_user_products"), "virtkey"),
        "a_base": (feeds.users, "domain"),
        "feed_b": (feeds.table("b_holdings"), "name"),
        "hub": (hub["domain"], "fqdn"),
    }
    partial_sketches_df = union_all(
        df.withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(F.theta_sketch_agg(F.lower(column), THETA_LOG_SIZE).alias(name))
        for name, (df, column) in sources.items()
    )
    merged_df = partial_sketches_df.agg(
        *(F.theta_union_agg(name, THETA_LOG_SIZE).alias(name) for name in sources)
    )
    pair_estimates = [
        F.struct(
            F.lit(left).alias("left_set"),
            F.lit(right).alias("right_set"),
            F.theta_sketch_estimate(F.theta_union(left, right, THETA_LOG_SIZE)).alias(
                "union_size"
            ),
            F.theta_sketch_estimate(F.theta_intersection(left, right)).alias("shared"),
        )
        for left, right in combinations(sources, 2)
    ]
    return merged_df.select(F.inline(F.array(*pair_estimates)))


def compute_price_quantiles(feeds: Feeds, percents: Sequence[int]) -> DataFrame:
    """Compute nearest-rank price percentiles per tenant. Values in `percents` must be above 0.

    All prices come from a price list, so a histogram of prices does not grow with the number of
    accounts. It is mergeable like a sketch, but exact.
    """
    priced_df = with_price(feeds.billable_users, feeds).filter(F.isnotnull("pr_month"))
    histogram_df = priced_df.groupBy("export_group_id", "pr_month").count()
    tenant_window = Window.partitionBy("export_group_id")
    cumulative_df = histogram_df.withColumns(
        {
            "prices": F.sum("count").over(tenant_window),
            "up_to": F.sum("count").over(tenant_window.orderBy("pr_month")),
        }
    )
    scaled_rank = F.col("percent") * F.col("prices")
    cum_count = F.col("up_to")
    return (
        cumulative_df.withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(
            (100 * (cum_count - F.col("count")) < scaled_rank)
            & (scaled_rank <= 100 * cum_count)
        )
        .select("export_group_id", "percent", "prices", "pr_month")
    )


def find_heavy_hitters(feeds: Feeds, share: float) -> DataFrame:
    """Return all values with a relative frequency of at least `share` in a `WATCHED_KEYS` column.

    The result may include false positives just below the threshold.
    """
    min_share = share - FREQUENCY_SLACK
    if min_share < FREQUENCY_SLACK:
        raise ValueError(
            f"a share below {2 * FREQUENCY_SLACK} is within the error of the estimate"
        )
    unpivoted_df = union_all(
        feeds.table(table)
        .unpivot([], columns, "column", "value")
        .select(
            F.concat(F.lit(f"{table}."), "column").alias("source"),
            "value",
            _merge_bucket(),
        )
        for table, columns in WATCHED_KEYS.items()
    )
    partial_sketches_df = (
        unpivoted_df.filter(F.isnotnull("value"))
        .groupBy("source", "lane")
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(f"approx_top_k_accumulate(value, {FREQUENCY_COUNTERS})").alias(
                "sketch"
            ),
        )
    )
    merged_df = partial_sketches_df.groupBy("source").agg(
        F.sum("total_rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {FREQUENCY_COUNTERS})").alias("sketch"),
    )
    # Fewer than `top_k` values can reach `min_share`, so the limit drops no heavy hitters.
    top_k = int(1 / min_share) * 2
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    top_df = merged_df.select(
        "source", top_items.alias("key_value", "estimated_rows"), "total_rows"
    )
    return top_df.filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)


def approx_distinct_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of accounts and resource names with active add-ons per tenant."""
    return count_addons_per_tenant(Feeds.from_folder(spark, data_dir))


def approx_name_overlap(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Estimate the overlap of domain and resource names across the feeds and the hub."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return estimate_name_overlap(feeds, hub)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute monthly plan price percentiles per tenant (quartiles and upper tail by default)."""
    return compute_price_quantiles(Feeds.from_folder(spark, data_dir), percents)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys among the accounts, customers, resellers and products in the feeds."""
    return find_heavy_hitters(Feeds.from_folder(spark, data_dir), share)


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_LANES)).alias("lane")
