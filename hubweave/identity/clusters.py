"""Graph analysis of the hub: customer identity clusters and groups of linked entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.identity.matching import extract_contact_points
from hubweave.operators.graph import connected_components, hop_distances
from hubweave.operators.skew import skew_join
from hubweave.reports.estate import get_domain_owners
from hubweave.sources.hub import Hub
from hubweave.sources.store import publish_table

MASTER_COLUMNS = ("company", "email", "phone", "country")


def assign_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Add `cluster_id` and `cluster_size`, linking customers transitively by email or phone."""
    contacts_df = extract_contact_points(customers_df, "customer_id")
    components_df = connected_components(contacts_df, "customer_id", "contact_point")
    return customers_df.join(components_df, "customer_id", "left").select(
        *customers_df.columns,
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def build_golden_records(customers_df: DataFrame) -> DataFrame:
    """Build one record per multi-customer cluster from each column's latest non-null value."""

    def latest_non_null(column: str) -> Column:
        candidate = F.when(
            F.isnotnull(column), F.struct("ins_dt", "customer_id", column)
        )
        return F.max(candidate)[column].alias(column)

    duplicates_df = assign_identity_clusters(customers_df).filter(
        F.col("cluster_size") > 1
    )
    return duplicates_df.groupBy("cluster_id").agg(
        F.count("*").alias("members"),
        F.count_distinct("export_group_id").alias("tenants"),
        F.min("ins_dt").alias("first_loaded"),
        *map(latest_non_null, MASTER_COLUMNS),
    )


def find_server_move_groups(hub: Hub) -> DataFrame:
    """Group servers connected by shared customers, with server and customer counts per group."""
    servers_df = hub["server"].select("server_id")
    edges_df = skew_join(hub["cust_prod"], servers_df, ["server_id"], "left_semi")
    components_df = connected_components(edges_df, "server_id", "customer_id")
    groups_df = servers_df.join(components_df, "server_id", "left").select(
        "server_id",
        F.coalesce("component", "server_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_servers"),
    )

    # A customer's servers are all in one group, so count each customer on just one server.
    min_server_df = edges_df.groupBy("customer_id").agg(
        F.min("server_id").alias("server_id")
    )
    per_server_df = (
        min_server_df.groupBy("server_id").count().join(groups_df, "server_id")
    )
    per_group_df = per_server_df.groupBy("group_id").agg(
        F.sum("count").alias("group_customers")
    )
    return groups_df.join(per_group_df, "group_id", "left").select(
        *groups_df.columns, F.zeroifnull("group_customers").alias("group_customers")
    )


def compute_sharing_distances(hub: Hub, userid: str, tenant: str) -> DataFrame:
    """Return customers reachable from an account via shared domains, with distances in `hops`."""
    is_seed = (F.col("customer_userid") == userid) & (
        F.col("export_group_id") == tenant
    )
    return hop_distances(
        get_domain_owners(hub), "customer_id", "fqdn", hub["customer"].filter(is_seed)
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Cluster hub customers that represent the same entity, across tenants and feeds."""
    clustered_df = assign_identity_clusters(
        Hub.open(spark, data_dir, hub_dir)["customer"]
    )
    return clustered_df.select("customer_id", "cluster_id", "cluster_size")


def golden_customer_records(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish golden records for multi-customer clusters as `master.customer`."""
    golden_df = build_golden_records(Hub.open(spark, data_dir, hub_dir)["customer"])
    return publish_table(golden_df, "master.customer", out_dir)


def server_move_groups(
    spark: SparkSession, data_dir: str, hub_dir: str | None = None
) -> DataFrame:
    """Group the servers that must be migrated together because they share customers."""
    return find_server_move_groups(Hub.open(spark, data_dir, hub_dir))


def domain_sharing_distance(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    userid: str = "wbulk001",
    tenant: str = "group13",
) -> DataFrame:
    """Compute the hop distance from an account to each customer linked through shared domains."""
    return compute_sharing_distances(Hub.open(spark, data_dir, hub_dir), userid, tenant)
