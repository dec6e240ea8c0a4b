"""Pre-load data quality checks for the feeds. Each check returns all of its findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.codes import first_match, is_linkable
from hubweave.operators.absence import flag_not_in, not_exists
from hubweave.operators.checks import check_not_empty, find_violations, profile_text
from hubweave.operators.rows import all_not_null, union_all
from hubweave.operators.skew import NO_HOT_KEYS, HotKeys, skew_join
from hubweave.plans.feed_b import (
    PROVISIONED_STATUS,
    get_catalog_versions,
    new_customers,
    new_products,
)
from hubweave.plans.routes import (
    is_zero_price,
    no_revenue_message,
    get_price_list,
    with_channel,
    with_price,
)
from hubweave.plans.steps import LoadOptions
from hubweave.settings import (
    ACTIVE_STATUS,
    DEFAULT_CODES,
    LIVE_CUSTOMER_STATUSES,
    FeedBCodes,
)
from hubweave.sources.feeds import ACCOUNT_KEY, Feeds
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.hub import Hub
from hubweave.sources.store import publish_table

LARGE_FEED_TABLES = (
    "a_users",
    "a_user_products",
    "b_customers",
    "b_accounts",
    "b_holdings",
)


def find_zero_price_accounts(accounts: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the distinct account and plan pairs priced at 0. `accounts` may be a stream."""
    violations = find_violations(
        with_price(accounts, feeds), is_zero_price(), no_revenue_message()
    )
    return violations.select(
        "export_group_id", "userid", "plancode", "message"
    ).distinct()


def find_rejected_accounts(feeds: Feeds) -> DataFrame:
    """Return the current accounts that the merge would drop or duplicate, with a `reason`."""
    reason = first_match(
        [
            (~all_not_null(ACCOUNT_KEY), "no_key"),
            (F.isnull("routes"), "no_dealer"),
            (F.col("active_dealers") == 0, "dealer_inactive"),
            (F.col("routes") == 0, "no_subchannel"),
            (F.col("routes") > 1, "several_routes"),
        ]
    )
    # Materialize the counts so Spark knows their size and can broadcast them to the wide accounts.
    accounts = feeds.current_users
    route_counts, _ = create_scratch_folder(
        accounts.sparkSession, "routes"
    ).materialize(_count_reseller_routes(feeds))
    joined_df = skew_join(
        accounts, route_counts, ["export_group_id", "reseller"], "left"
    )
    return joined_df.select(*accounts.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def find_rejected_holdings(
    feeds: Feeds, hub: Hub, codes: FeedBCodes = DEFAULT_CODES
) -> DataFrame:
    """Return the live account holdings that feed B's load would not link, with a `reason`.

    Lookups cover the customers and products in the hub, plus those the same load would insert.
    """
    holdings = feeds.live_holdings.filter(F.col("kind") == "acctprod")
    normalized_df = holdings.withColumn("prod_name", F.lower("product"))
    version_key = ["prod_name", "prod_version"]
    options = LoadOptions(codes=codes)
    products = union_all([hub["product"], new_products(feeds, hub, options)])
    products = products.groupBy("prod_name").agg(F.count("*").alias("products"))
    versions = get_catalog_versions(feeds).distinct().withColumn("listed", F.lit(True))

    hot = HotKeys(normalized_df, version_key, ["account"])
    joined_df = skew_join(
        normalized_df,
        versions.join(products, "prod_name", "left"),
        version_key,
        "left",
        hot,
    )
    joined_df = skew_join(
        joined_df, _count_account_owners(feeds, hub, options), ["account"], "left", hot
    )
    reason = first_match(
        [
            (
                ~F.array_contains("status_history", PROVISIONED_STATUS).eqNullSafe(
                    True
                ),
                "not_provisioned",
            ),
            (~is_linkable(F.col("segment")), "excluded_segment"),
            (F.isnull("listed"), "unlisted_version"),
            (F.isnull("live_accounts"), "no_account"),
            (F.col("live_accounts") == 0, "account_ended"),
            (F.col("owners") == 0, "no_customer"),
            (F.isnull("products"), "no_product"),
        ]
    )
    return joined_df.select(*holdings.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def find_pricing_gaps(feeds: Feeds) -> DataFrame:
    """Return the reseller plans that are in use but have no price or multiple prices."""
    plan_key = ["export_group_id", "reseller", "plancode"]
    account_counts = feeds.billable_users.groupBy(plan_key).agg(
        F.count_distinct("userid").alias("accounts")
    )
    price_counts = (
        get_price_list(feeds)
        .groupBy(plan_key)
        .agg(F.count_distinct("pr_month").alias("prices"))
    )
    num_prices = F.zeroifnull("prices")
    problem = F.when(num_prices == 0, "unpriced").otherwise("ambiguous")
    gaps = account_counts.join(price_counts, plan_key, "left").filter(num_prices != 1)
    return gaps.select(
        *plan_key, problem.alias("problem"), num_prices.alias("prices"), "accounts"
    )


def find_unmatched_holdings(feeds: Feeds) -> DataFrame:
    """Return the account holdings that have no matching direct holding for the same customer.

    `surely_absent` is false where a null on either side makes the comparison unknown. These are
    the rows that a `NOT EXISTS` filter loads and a `NOT IN` filter silently drops.
    """
    join_keys = ["customer", "product", "name"]
    account_holdings, direct_holdings = (
        feeds.holdings(kind).filter(F.isnotnull("customer")).select(join_keys)
        for kind in ("acctprod", "custprod")
    )
    unmatched_df = not_exists(
        account_holdings.distinct(), direct_holdings, join_keys, NO_HOT_KEYS
    )
    return flag_not_in(
        unmatched_df,
        direct_holdings,
        join_keys,
        "surely_absent",
        origin=account_holdings,
    )


def anti_join_null_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account holdings with no direct holding, under `NOT EXISTS` and `NOT IN` semantics."""
    return find_unmatched_holdings(Feeds.from_folder(spark, data_dir))


def check_feeds_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every active tenant has rows in each of feed A's source tables."""
    feeds = Feeds.from_folder(spark, data_dir)
    sources = {
        name: feeds.table(name) for name in ("a_users", "a_user_products", "gl_ref")
    }
    sources["a_servers"] = feeds.servers("a")
    sources |= {
        kind: feeds.partners(kind) for kind in ("dealer", "subchannel", "price")
    }
    return check_not_empty(feeds.active_partners("tenant"), sources, "export_group_id")


def check_zero_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every active account whose plan earns no monthly revenue."""
    feeds = Feeds.from_folder(spark, data_dir)
    return find_zero_price_accounts(feeds.active_users, feeds)


def check_forbidden_channel(
    spark: SparkSession, data_dir: str, channel: str = "Enduser"
) -> DataFrame:
    """List the current accounts that are sold through the forbidden `channel`."""
    feeds = Feeds.from_folder(spark, data_dir)
    violations = find_violations(
        with_channel(feeds.current_users, feeds),
        F.col("id_channel") == channel,
        F.lit(f"Sold through the forbidden channel {channel}"),
    )
    return violations.select(
        "export_group_id", "userid", "reseller", "message"
    ).distinct()


def account_load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the accounts that would not load properly to `quarantine.accounts`, and say why."""
    rejected_df = find_rejected_accounts(Feeds.from_folder(spark, data_dir))
    quarantined_df = publish_table(rejected_df, "quarantine.accounts", out_dir)
    return quarantined_df.select(*ACCOUNT_KEY, "reseller", "reason")


def holding_load_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hub_dir: str | None = None,
    codes: FeedBCodes = DEFAULT_CODES,
) -> DataFrame:
    """Write the live holdings that would get no product link to `quarantine.holdings`."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    quarantined_df = publish_table(
        find_rejected_holdings(feeds, hub, codes), "quarantine.holdings", out_dir
    )
    return quarantined_df.select("recno", "account", "customer", "product", "reason")


def plan_pricing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plans on current accounts that have missing or conflicting prices."""
    return find_pricing_gaps(Feeds.from_folder(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw text columns of the large feed tables for values that affect load results."""
    feeds = Feeds.from_folder(spark, data_dir)
    return profile_text({name: feeds.delivered(name) for name in LARGE_FEED_TABLES})


def _count_account_owners(feeds: Feeds, hub: Hub, options: LoadOptions) -> DataFrame:
    """Count live rows per account, and those whose owner is in the hub or will be inserted."""
    customers = union_all([hub.names("customer"), new_customers(feeds, hub, options)])
    owners = customers.filter(F.col("export_group_id") == options.codes.tenant)
    owners = owners.select("customer_userid", F.lit(True).alias("loaded")).distinct()
    accounts = feeds.table("b_accounts").withColumn(
        "customer_userid", F.lower("customer")
    )
    is_live = F.col("status").isin(LIVE_CUSTOMER_STATUSES)
    accounts = skew_join(accounts, owners, ["customer_userid"], "left")
    return accounts.groupBy("account").agg(
        F.count_if(is_live).alias("live_accounts"),
        F.count_if(is_live & F.col("loaded")).alias("owners"),
    )


def _count_reseller_routes(feeds: Feeds) -> DataFrame:
    """Count the active dealer rows and channel routes for each known reseller."""
    partner_key = ["export_group_id", "ppid"]
    is_active = F.col("status_rec") == ACTIVE_STATUS
    channel_counts = feeds.active_partners("subchannel").groupBy(partner_key).count()
    return (
        feeds.partners("dealer")
        .join(channel_counts, partner_key, "left")
        .groupBy("export_group_id", F.col("dealerid").alias("reseller"))
        .agg(
            F.count_if(is_active).alias("active_dealers"),
            F.zeroifnull(F.sum(F.when(is_active, F.col("count")))).alias("routes"),
        )
    )
