"""Explicit schemas for the source tables. No schema is inferred at runtime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_SCHEMAS = {
    "a_users": (
        "userid string, export_group_id string, reseller string, plancode string, wserver string,"
        " domain string, acct_status string, status string, company string, fname string,"
        " lname string, add1 string, add2 string, city string, state string, country string,"
        " zip string, phone string, fax string, email string, upd_stamp timestamp_ntz"
    ),
    "a_user_products": (
        "userid string, export_group_id string, acct_code string, virtkey string, status_rec string"
    ),
    "b_customers": (
        "customer string, status string, name string, contact string, address1 string,"
        " address2 string, city string, state string, country string, zip string, phone string,"
        " fax string, email string, channel string"
    ),
    "b_accounts": "account bigint, customer string, server string, status string",
    "b_holdings": (
        "customer string, kind string, recno bigint, account bigint, product string,"
        " prod_version int, segment string, name string, status string,"
        " status_history array<string>"
    ),
    "feed_servers": (
        "server string, feed string, export_group_id string, group_id string, fqdn string,"
        " os string, status_rec string, domain string, segment string, ip string"
    ),
    "gl_ref": (
        "export_group_id string, acct_code string, product_type_desc string, product_name string,"
        " product_family_desc string, status_rec string, prod_versions array<int>"
    ),
    "partners": (
        "export_group_id string, kind string, dealerid string, ppid bigint, pricecode string,"
        " id_channel string, id_subchannel string, plancode string, pr_month decimal(12,2),"
        " status_rec string"
    ),
    "hub_customer": (
        "customer_id bigint, customer_userid string, export_group_id string, status string,"
        " company string, first_name string, last_name string, address1 string, address2 string,"
        " city string, state string, country string, zip string, phone string, fax string,"
        " email string, id_channel string, id_subchannel string, reseller string,"
        " ins_dt timestamp_ntz"
    ),
    "hub_domain": "domain_id bigint, fqdn string",
    "hub_catalog": (
        "entity_id bigint, kind string, export_group_id string, server_name string,"
        " host_name string, p_function int, os string, prod_version string, prod_name string,"
        " prod_description string, prod_source string, plan_long_name string"
    ),
    "hub_links": (
        "customer_id bigint, kind string, product_id bigint, server_id bigint, domain_id bigint"
    ),
}


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or folder) without normalizing any values."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
