"""The seven insert-only steps that load feed B, the managed-hosting system, into the hub.

As in feed A, the legacy rules compare some keys in their original case and others lowercased.
`LoadOptions.corrected` lowercases all keys before any step runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.functions.codes import (
    UNCLASSIFIED,
    coalesce_placeholders,
    is_linkable,
    map_codes,
    os_class,
)
from hubweave.functions.text import split_contact
from hubweave.operators.absence import not_exists
from hubweave.operators.lookup import apply_key_filter
from hubweave.operators.sizes import is_small
from hubweave.operators.skew import NO_HOT_KEYS, HotKeys, skew_join
from hubweave.plans.steps import (
    DEFAULT_OPTIONS,
    LoadOptions,
    Step,
    deduplicate_with_customer_id,
    get_catalog_products,
    filter_name_not_in_hub,
    find_new_entities,
    find_new_links,
    deduplicate_new_entities,
    resolve_customer_domains_once,
    join_held_products,
    with_entity_id,
)
from hubweave.settings import FeedBCodes
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import CUSTOMER_KEY, HUB_COLUMNS, Hub

SERVER_FUNCTION = 1
NO_RESELLER = "n/a"
PROVISIONED_STATUS = "N"

# The key columns of each table, which the corrected load lowercases.
KEY_COLUMNS = {
    "b_customers": ("customer",),
    "b_accounts": ("customer", "server"),
    "b_holdings": ("customer", "name"),
    "feed_servers": ("server",),
}


def new_servers(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return servers not yet in the hub, with derived host name and operating system.

    Under the legacy rule, a server with two IP addresses produces duplicate rows.
    """
    host_name = coalesce_placeholders(
        F.col("domain"), F.col("server"), options.codes.placeholder_hosts
    )
    source_servers = _normalize_feed_keys(feeds, options).servers("b")
    servers = source_servers.select(
        F.lit(options.codes.tenant).alias("export_group_id"),
        F.lower("server").alias("server_name"),
        host_name.alias("host_name"),
        F.lit(SERVER_FUNCTION).alias("p_function"),
        os_class(F.col("segment"), options.corrected).alias("os"),
        "ip",
    )
    return find_new_entities(servers, hub, "server", options).drop("ip")


def new_customers(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return live customers not yet in the hub, with contact names split and channels mapped.

    The legacy rule keeps duplicate rows and skips user IDs that already exist under any tenant.
    """
    codes = options.codes
    first_name, last_name = split_contact("contact", options.corrected)
    channel = F.when(F.col("customer").isin(*codes.oem_customers), "oem").otherwise(
        map_codes(F.col("channel"), codes.channel_classes, UNCLASSIFIED)
    )
    live_customers = _normalize_feed_keys(feeds, options).live_customers.filter(
        F.col("customer") != codes.house_account
    )
    customers = live_customers.select(
        F.lower("customer").alias("customer_userid"),
        F.lit(codes.tenant).alias("export_group_id"),
        "status",
        F.col("name").alias("company"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        *(
            "address1",
            "address2",
            "city",
            "state",
            "country",
            "zip",
            "phone",
            "fax",
            "email",
        ),
        channel.alias("id_channel"),
        F.col("channel").alias("id_subchannel"),
        F.lit(NO_RESELLER).alias("reseller"),
    )
    if options.corrected:
        return deduplicate_new_entities(customers, hub, "customer")
    return apply_key_filter(
        customers, CUSTOMER_KEY, lambda df: filter_name_not_in_hub(df, hub, "customer")
    )


def new_products(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return active finance catalog products not yet in the hub, without `plan_long_name`."""
    return find_new_entities(
        get_catalog_products(feeds).drop("plan_long_name"), hub, "product", options
    )


def new_domains(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return live customers' domains that are not yet in the hub.

    The legacy rule looks up a name in its original case but stores it lowercased, so a name with
    uppercase letters is reinserted on every run.
    """
    normalized_feeds = _normalize_feed_keys(feeds, options)
    codes = options.codes
    source_domains = _get_all_customer_domains(normalized_feeds, hub, codes).filter(
        F.col("product").isin(*codes.domain_products)
    )
    hot_keys = hub.once(
        "hot claimants of feed b",
        [],
        lambda: HotKeys(source_domains, ["customer_userid"]),
    )
    customer_domains = get_customer_domains(
        normalized_feeds, codes, source_domains, hot_keys
    )
    catalog_products = feeds.domain_catalog.select(F.col("acct_code").alias("product"))
    domain_names = skew_join(
        customer_domains, catalog_products, ["product"], "left_semi"
    ).select("fqdn")
    lowercase_fqdn = F.lower("fqdn").alias("fqdn")
    if options.corrected:
        return deduplicate_new_entities(
            domain_names.select(lowercase_fqdn),
            hub,
            "domain",
            source_domains.select(lowercase_fqdn),
        )
    return (
        find_new_entities(domain_names, hub, "domain", options, source_domains)
        .select(lowercase_fqdn)
        .distinct()
    )


def new_product_links(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return new links between customers and the products on their live accounts.

    A holding qualifies if it was ever provisioned, its version is in the catalog, and it is outside
    the test and monitoring segments. A link is new unless the customer has the product on any server.
    """
    feeds = _normalize_feed_keys(feeds, options)
    hub = hub.for_tenant(options.codes.tenant)
    versions = get_catalog_versions(feeds)
    holdings = (
        feeds.holdings("acctprod")
        .filter(
            F.array_contains("status_history", PROVISIONED_STATUS)
            & is_linkable(F.col("segment"))
        )
        .select("account", F.lower("product").alias("prod_name"), "prod_version")
    )
    valid_holdings = skew_join(holdings, versions, versions.columns, "left_semi")
    account_products = (
        with_entity_id(valid_holdings, hub, "product")
        .select("account", "product_id")
        .distinct()
    )

    accounts = feeds.live_accounts.select(
        "account",
        F.lower("customer").alias("customer_userid"),
        F.lit(options.codes.tenant).alias("export_group_id"),
        F.lower("server").alias("server_name"),
    )
    accounts = with_entity_id(accounts, hub, "server", "left")
    hot_keys = hub.once(
        "hot accounts of feed b", ["server"], lambda: HotKeys(accounts, ["account"])
    )
    customer_products = skew_join(accounts, account_products, ["account"], hot=hot_keys)
    links = deduplicate_with_customer_id(
        customer_products, hub, "product_id", "server_id"
    ).select(HUB_COLUMNS["cust_prod"])
    return not_exists(
        links, hub["cust_prod"], ["customer_id", "product_id"], NO_HOT_KEYS
    )


def new_domain_links(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return new links between live customers and their domains."""
    customer_domains = _get_resolved_customer_domains(feeds, hub, options)
    links = customer_domains.filter(
        F.col("product").isin(*options.codes.domain_products)
    )
    return find_new_links(
        links, hub.for_tenant(options.codes.tenant), "customer_domain"
    )


def new_product_domain_links(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return new product-domain links for live customers that are already linked to both."""
    product_codes = options.codes.domain_link_products
    hub = hub.for_tenant(options.codes.tenant)
    customer_domains = _get_resolved_customer_domains(feeds, hub, options).filter(
        F.col("product").isin(*product_codes)
    )
    products = hub["product"].filter(
        F.col("prod_name").isin([F.lower(F.lit(code)) for code in product_codes])
    )
    links = join_held_products("b", customer_domains, products, hub)

    new_links = find_new_links(links, hub, "cust_prod_domain")
    join_keys = HUB_COLUMNS["customer_domain"]
    valid_links = skew_join(
        new_links, hub["customer_domain"], join_keys, "left_semi", NO_HOT_KEYS
    )
    return valid_links.select(new_links.columns)


def get_catalog_versions(feeds: Feeds) -> DataFrame:
    """Return each `prod_name` and `prod_version` in the catalog, regardless of tenant or status."""
    return feeds.table("gl_ref").select(
        F.lower("acct_code").alias("prod_name"),
        F.explode("prod_versions").alias("prod_version"),
    )


def get_customer_domains(
    feeds: Feeds,
    codes: FeedBCodes,
    customer_domains: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the customer key, `fqdn` and `product` of live customers' domains, preserving case.

    Args:
        customer_domains: Optional precomputed domain rows for all customers, live or not.
        hot_keys: The skewed customer keys in `customer_domains`, if already known.
    """
    if customer_domains is None:
        customer_domains = _extract_customer_domains(
            feeds, codes.tenant, codes.domain_products
        )
    return skew_join(
        customer_domains,
        _get_live_customer_ids(feeds),
        ["customer_userid"],
        "left_semi",
        hot_keys,
    )


def _get_all_customer_domains(feeds: Feeds, hub: Hub, codes: FeedBCodes) -> DataFrame:
    """Return the customer domains for all three domain steps from one scan of the holdings."""
    customer_domains = _extract_customer_domains(
        feeds, codes.tenant, [*codes.domain_products, *codes.domain_link_products]
    )
    if is_small(customer_domains):
        return customer_domains
    materialized = hub.shared(
        "domain holdings of feed b",
        [],
        lambda: customer_domains.drop("export_group_id"),
    )
    return materialized.withColumn("export_group_id", F.lit(codes.tenant)).select(
        customer_domains.columns
    )


def _extract_customer_domains(
    feeds: Feeds, tenant: str, product_codes: Sequence[str]
) -> DataFrame:
    holdings = feeds.live_holdings.filter(
        F.col("product").isin(*product_codes) & F.isnotnull("name")
    )
    return holdings.select(
        F.col("customer").alias("customer_userid"),
        F.lit(tenant).alias("export_group_id"),
        F.col("name").alias("fqdn"),
        "product",
    )


def _get_live_customer_ids(feeds: Feeds) -> DataFrame:
    return feeds.live_customers.select(F.col("customer").alias("customer_userid"))


def _get_resolved_customer_domains(
    feeds: Feeds, hub: Hub, options: LoadOptions
) -> DataFrame:
    feeds = _normalize_feed_keys(feeds, options)
    codes = options.codes
    customer_domains = _get_all_customer_domains(feeds, hub, codes)
    # Apply the live filter on the customer side to avoid shuffling the much larger holdings table.
    customers = hub.names("customer").filter(F.col("export_group_id") == codes.tenant)
    live_keys = _get_live_customer_ids(feeds).withColumn(
        "export_group_id", F.lit(codes.tenant)
    )
    customers = skew_join(
        customers, live_keys, CUSTOMER_KEY, "left_semi", hub.hot_keys("customer")
    )
    return resolve_customer_domains_once(
        "b", customer_domains, hub, customers, sparse=True
    )


def _normalize_feed_keys(feeds: Feeds, options: LoadOptions) -> Feeds:
    return feeds.lowercased(KEY_COLUMNS) if options.corrected else feeds


SERVERS = Step("b", "b_load_servers", "server", new_servers)
CUSTOMERS = Step("b", "b_load_customers", "customer", new_customers)
PRODUCTS = Step("b", "b_load_products", "product", new_products)
DOMAINS = Step("b", "b_load_domains", "domain", new_domains)
PRODUCT_LINKS = Step(
    "b",
    "b_link_products",
    "cust_prod",
    new_product_links,
    ("customer", "product", "server"),
)
DOMAIN_LINKS = Step(
    "b", "b_link_domains", "customer_domain", new_domain_links, ("customer", "domain")
)
PRODUCT_DOMAIN_LINKS = Step(
    "b",
    "b_link_product_domains",
    "cust_prod_domain",
    new_product_domain_links,
    ("customer", "domain", "product", "cust_prod", "customer_domain"),
)

STEPS = (
    SERVERS,
    CUSTOMERS,
    PRODUCTS,
    DOMAINS,
    PRODUCT_LINKS,
    DOMAIN_LINKS,
    PRODUCT_DOMAIN_LINKS,
)
