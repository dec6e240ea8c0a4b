"""Hub reports on customer holdings, server outage impact and domain ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.operators.rows import union_all
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.settings import DEFAULT_CODES
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import ENTITIES, Hub
from hubweave.sources.store import publish_table


def get_linked_entity_names(
    hub: Hub, links: str, table: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return `customer_id` and the entity name for every link to an entity with a non-null name."""
    entity = ENTITIES[table]
    link_ids = (
        hub[links].select("customer_id", entity.id).filter(F.isnotnull(entity.id))
    )
    entity_names = hub.names(table).filter(F.isnotnull(entity.name))
    return skew_join(link_ids, entity_names, [entity.id], hot=hot).select(
        "customer_id", entity.name
    )


def get_domain_owners(hub: Hub) -> DataFrame:
    """Return distinct (customer, domain name) pairs for existing customers, with their tenant."""
    customers = hub["customer"].select("customer_id", "export_group_id")
    hot = HotKeys(hub["customer_domain"], ["domain_id"], ["customer_id"])
    domain_names = get_linked_entity_names(hub, "customer_domain", "domain", hot)
    return skew_join(domain_names, customers, ["customer_id"], hot=hot).distinct()


def customer_overview(hub: Hub) -> DataFrame:
    """Return one row per customer summarizing its distinct products, servers and domains."""
    entity_names = union_all(
        [
            get_linked_entity_names(hub, "cust_prod", "product"),
            get_linked_entity_names(hub, "cust_prod", "server"),
            get_linked_entity_names(hub, "customer_domain", "domain"),
        ]
    )
    # Only product names are collected into a list, so its length is bounded by the catalog size.
    product_names = F.array_join(F.sort_array(F.collect_list("prod_name")), ",")
    holdings = (
        entity_names.distinct()
        .groupBy("customer_id")
        .agg(
            F.count("prod_name").alias("products"),
            F.count("server_name").alias("servers"),
            F.count("fqdn").alias("domains"),
            F.when(F.count("prod_name") > 0, product_names).alias("product_names"),
            F.min("fqdn").alias("first_domain"),
        )
    )
    overview = hub.names("customer").join(holdings, "customer_id", "left")
    return overview.fillna(0, ["products", "servers", "domains"])


def compute_outage_impact(hub: Hub) -> DataFrame:
    """Count the customers, resellers, tenants and domains that depend on each server name."""
    # A customer appears at most once per server, so `customer_id` is not skewed here.
    hosted = get_linked_entity_names(hub, "cust_prod", "server").distinct()
    customers = hub["customer"].select("customer_id", "export_group_id", "id_channel")
    hosted = hosted.join(customers, "customer_id")
    customer_counts = hosted.groupBy("server_name").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("id_channel") == "reseller").alias("resellers"),
        F.count_distinct("export_group_id").alias("tenants"),
    )
    hot = HotKeys(hub["customer_domain"], ["domain_id"], ["customer_id"])
    server_domains = skew_join(
        _group_domains_by_owners(hub, hot), hosted, ["customer_id"], hot=hot
    )
    domain_counts = (
        server_domains.select("server_name", "bundle", "domains")
        .distinct()
        .groupBy("server_name")
        .agg(F.sum("domains").alias("domains"))
    )
    servers = hub["server"].select("server_name").dropna().distinct()
    impact = servers.join(customer_counts, "server_name", "left").join(
        domain_counts, "server_name", "left"
    )
    return impact.fillna(0)


def find_shared_domains(
    hub: Hub, feed_b_tenant: str = DEFAULT_CODES.tenant
) -> DataFrame:
    """Return domain names linked to multiple customers, flagging those owned in both feeds."""
    from_feed_b = F.col("export_group_id") == feed_b_tenant
    in_both_feeds = (F.count_if(from_feed_b) > 0) & (F.count_if(~from_feed_b) > 0)
    return (
        get_domain_owners(hub)
        .groupBy("fqdn")
        .agg(
            F.count("*").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
            in_both_feeds.alias("in_both_feeds"),
        )
        .filter(F.col("customers") > 1)
    )


def known_domains(feeds: Feeds, hub: Hub) -> DataFrame:
    """Return every active domain name in the feeds and the hub, with a presence flag per source."""
    domain_codes = feeds.domain_catalog.select("acct_code")
    holdings = feeds.live_holdings.withColumnRenamed("product", "acct_code")
    sources = {
        "in_base": (feeds.active_users, "domain"),
        "in_addons": (
            skew_join(feeds.active_addons, domain_codes, ["acct_code"], "left_semi"),
            "virtkey",
        ),
        "in_feed_b": (
            skew_join(holdings, domain_codes, ["acct_code"], "left_semi"),
            "name",
        ),
        "in_hub": (hub["domain"], "fqdn"),
    }
    source_domains = union_all(
        df.select(F.lower(domain_column).alias("fqdn"), F.lit(flag).alias("place"))
        for flag, (df, domain_column) in sources.items()
    )
    flags = [F.bool_or(F.col("place") == flag).alias(flag) for flag in sources]
    return source_domains.filter(F.isnotnull("fqdn")).groupBy("fqdn").agg(*flags)


def hub_customer_overview(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the customer overview as the table `reports.customer_overview`."""
    overview = customer_overview(Hub.open(spark, data_dir, hub_dir))
    return publish_table(overview, "reports.customer_overview", out_dir)


def server_outage_impact(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Report the customer and domain impact of an outage of each server."""
    return compute_outage_impact(Hub.open(spark, data_dir, hub_dir))


def shared_domains(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Find the domain names that the hub links to more than one customer."""
    return find_shared_domains(Hub.open(spark, data_dir, hub_dir))


def domain_inventory(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Union the domain names from both feeds and the hub, and flag which sources contain each."""
    feeds = Feeds.from_folder(spark, data_dir)
    hub = Hub.open(spark, data_dir, hub_dir)
    return known_domains(feeds, hub)


def _group_domains_by_owners(hub: Hub, hot: HotKeys) -> DataFrame:
    """Return each customer's domains in disjoint groups, as (`customer_id`, `bundle`, `domains`).

    Domains with the same one or two owners map to the same servers, so they are pre-aggregated into
    a count. Otherwise the join would fan out to every (domain, server) pair of a large customer.
    """
    links = hub["customer_domain"].filter(F.isnotnull("domain_id")).distinct()
    owners = links.groupBy("domain_id").agg(
        (F.count("*") > 2).alias("widely_shared"),
        F.array(F.min("customer_id"), F.max("customer_id")).alias("owners"),
    )
    grouped = (
        owners.filter(~F.col("widely_shared"))
        .groupBy("owners")
        .agg(F.min("domain_id").alias("bundle"), F.count("*").alias("domains"))
        .select(
            F.explode(F.array_distinct("owners")).alias("customer_id"),
            "bundle",
            "domains",
        )
    )
    widely_shared = owners.filter("widely_shared")
    ungrouped = skew_join(links, widely_shared, ["domain_id"], "left_semi", hot)
    return grouped.union(ungrouped.select("customer_id", "domain_id", F.lit(1)))
