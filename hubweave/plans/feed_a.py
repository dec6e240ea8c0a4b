"""The eight steps that load feed A, the shared-hosting system, into the hub.

The legacy rules compare some keys in their original case and others lowercased. This determines
which rows are loaded, so it is preserved exactly; `LoadOptions.corrected` lowercases all keys
before any step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.functions.text import trim_to_null
from hubweave.functions.units import in_date_range
from hubweave.operators.absence import find_unseen_rows, not_exists, not_in
from hubweave.operators.merge import Merge
from hubweave.operators.rows import all_not_null, union_all
from hubweave.operators.skew import NO_HOT_KEYS, skew_join
from hubweave.plans.routes import with_channel
from hubweave.plans.steps import (
    DEFAULT_OPTIONS,
    LoadOptions,
    Step,
    deduplicate_with_customer_id,
    get_catalog_products,
    find_new_entities,
    find_new_links,
    deduplicate_new_entities,
    collect_ids_per_customer,
    resolve_customer_domains_once,
    join_held_products,
    with_entity_id,
)
from hubweave.settings import ACTIVE_STATUS, DOMAIN_DESCRIPTION
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import CUSTOMER_DETAIL_COLUMNS, CUSTOMER_KEY, HUB_COLUMNS, Hub

SERVER_FUNCTION = 0
MAX_PHONE_LENGTH = 20

# The key columns of each table, which the corrected load lowercases.
KEY_COLUMNS = {
    "a_users": ("userid", "export_group_id", "wserver", "domain"),
    "a_user_products": ("userid", "export_group_id", "virtkey"),
    "feed_servers": ("export_group_id", "group_id", "server", "domain"),
    "gl_ref": ("export_group_id",),
    "partners": ("export_group_id",),
}


def new_servers(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return active servers that have a host name and are not yet in the hub.

    A server is listed under every tenant that uses it; only the owner's row is kept. The legacy
    existence checks don't compare the normalized values that are stored, so an existing server
    with uppercase letters in its name can be inserted again.
    """
    servers = _normalize_feed_keys(feeds, options).servers("a")
    owned_servers = servers.filter(
        (F.col("status_rec") == ACTIVE_STATUS)
        & (F.col("export_group_id") == F.col("group_id"))
        & trim_to_null("fqdn").isNotNull()
    )
    target_columns = [
        "export_group_id",
        F.lower("server").alias("server_name"),
        F.trim(F.lower("fqdn")).alias("host_name"),
        F.lit(SERVER_FUNCTION).alias("p_function"),
        "os",
    ]
    if options.corrected:
        return deduplicate_new_entities(
            owned_servers.select(target_columns), hub, "server"
        )

    existing = hub["server"].select("export_group_id", "server_name", "host_name")
    lowercase_keys = {
        "tenant": F.lower("export_group_id"),
        "name": F.lower("server"),
        "host": F.lower("fqdn"),
    }
    unmatched = not_in(
        owned_servers.withColumns(lowercase_keys),
        existing.toDF(*lowercase_keys),
        list(lowercase_keys),
    )
    unmatched = not_in(
        unmatched, existing.withColumnRenamed("server_name", "server"), ["server"]
    )
    return unmatched.select(target_columns).distinct()


def new_products(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return active finance catalog products not yet in the hub, with their long names."""
    return find_new_entities(get_catalog_products(feeds), hub, "product", options)


def new_addon_domains(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the domains of accounts' add-on products that are not yet in the hub."""
    domains = hub.kept_for_rerun(
        "add-on domains", [], addon_domains(_normalize_feed_keys(feeds, options))
    )
    return find_new_entities(domains, hub, "domain", options)


def new_base_domains(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return active accounts' base domains that are not yet in the hub.

    Under the legacy rule, accounts without a domain add one null `fqdn` on every run.
    """
    domains = feeds.active_users.select(F.lower("domain").alias("fqdn"))
    if options.corrected:
        return deduplicate_new_entities(domains, hub, "domain", origin=domains)
    return not_exists(
        domains.distinct(), hub["domain"], ["fqdn"], NO_HOT_KEYS, origin=domains
    )


def customer_merge(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> Merge:
    """Build the upsert of current accounts into the hub's customer table.

    The legacy rule applies only changes from the run date, and inserts every unmatched row.
    The corrected rule applies changes from any date, and inserts each fully non-null key once.
    """
    run_date = options.run_time.date()
    return Merge(
        target=hub["customer"],
        source=hub.kept_for_rerun(
            "customer rows",
            [],
            build_customer_rows(_normalize_feed_keys(feeds, options)),
        ),
        keys=CUSTOMER_KEY,
        values=CUSTOMER_DETAIL_COLUMNS,
        changed_at="upd_stamp",
        loaded_at="ins_dt",
        update_if=(
            None
            if options.corrected
            else in_date_range(F.col("upd_stamp"), run_date, run_date)
        ),
        insert_if=all_not_null(CUSTOMER_KEY) if options.corrected else None,
        insert_once=options.corrected,
        target_hot=hub.hot_keys("customer"),
    )


def new_product_links(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the new links from customers to base plans and add-ons, with the server if known.

    A base plan is new unless it is linked on the same server, so under the legacy rule one without
    a server is linked again on every run. An add-on is new unless it is linked on any server.
    """
    feeds = _normalize_feed_keys(feeds, options)
    columns = HUB_COLUMNS["cust_prod"]
    plan_links = _get_base_plan_links(feeds, hub).select(columns)
    if options.corrected:
        plan_links = find_unseen_rows(plan_links, hub["cust_prod"])
    else:
        plan_links = find_new_links(plan_links, hub, "cust_prod")
    return plan_links.unionByName(
        _get_new_addon_links(feeds, hub).select(columns)
    ).distinct()


def new_domain_links(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the new links from customers to the domains of their accounts and add-ons."""
    return find_new_links(
        _get_resolved_customer_domains(feeds, hub, options), hub, "customer_domain"
    )


def new_product_domain_links(
    feeds: Feeds, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the new links between customers' domains and the domain products they hold."""
    products = hub["product"].filter(F.col("prod_description") == DOMAIN_DESCRIPTION)
    links = join_held_products(
        "a", _get_resolved_customer_domains(feeds, hub, options), products, hub
    )
    return find_new_links(links, hub, "cust_prod_domain")


def addon_domains(feeds: Feeds) -> DataFrame:
    """Return the `fqdn` of every active add-on that its tenant sells as a domain product."""
    join_keys = ["export_group_id", "acct_code"]
    addons = skew_join(
        feeds.active_addons, feeds.domain_catalog, join_keys, "left_semi"
    )
    return addons.select(F.lower("virtkey").alias("fqdn"))


def build_customer_rows(feeds: Feeds) -> DataFrame:
    """Map current accounts to the hub's customer schema, one row per account and sales route."""
    return with_channel(feeds.current_users, feeds).selectExpr(
        "lower(userid) AS customer_userid",
        "lower(export_group_id) AS export_group_id",
        "acct_status AS status",
        "lower(company) AS company",
        "lower(fname) AS first_name",
        "lower(lname) AS last_name",
        "lower(add1) AS address1",
        "lower(add2) AS address2",
        "lower(city) AS city",
        "lower(state) AS state",
        "lower(country) AS country",
        "zip",
        f"left(phone, {MAX_PHONE_LENGTH}) AS phone",
        f"left(fax, {MAX_PHONE_LENGTH}) AS fax",
        "lower(email) AS email",
        "lower(id_channel) AS id_channel",
        "lower(id_subchannel) AS id_subchannel",
        "lower(reseller) AS reseller",
        "upd_stamp",
    )


def get_customer_domains(feeds: Feeds) -> DataFrame:
    """Return the customer key and `fqdn` of every active add-on and account, preserving case."""
    addons = feeds.active_addons.select(_customer_domain_columns("virtkey"))
    return addons.unionByName(
        feeds.active_users.select(_customer_domain_columns("domain"))
    )


def _normalize_feed_keys(feeds: Feeds, options: LoadOptions) -> Feeds:
    return feeds.lowercased(KEY_COLUMNS) if options.corrected else feeds


def _customer_key_columns() -> list:
    return [F.col("userid").alias("customer_userid"), "export_group_id"]


def _customer_domain_columns(domain_column: str) -> list:
    return [*_customer_key_columns(), F.col(domain_column).alias("fqdn")]


def _get_resolved_customer_domains(
    feeds: Feeds, hub: Hub, options: LoadOptions
) -> DataFrame:
    feeds = _normalize_feed_keys(feeds, options)
    addons = feeds.active_addons.select(
        *_customer_domain_columns("virtkey"), F.col("acct_code").alias("product")
    )
    customer_domains = union_all(
        [addons, feeds.active_users.select(_customer_domain_columns("domain"))]
    )
    return resolve_customer_domains_once(
        "a", customer_domains, hub, hub.names("customer")
    )


def _get_base_plan_links(feeds: Feeds, hub: Hub) -> DataFrame:
    plans = feeds.active_users.select(
        F.lower("userid").alias("customer_userid"),
        F.lower("export_group_id").alias("export_group_id"),
        F.lower("plancode").alias("prod_name"),
        F.lower("wserver").alias("server_name"),
    )
    plans_with_ids = with_entity_id(
        with_entity_id(plans, hub, "product"), hub, "server", "left"
    )
    return deduplicate_with_customer_id(plans_with_ids, hub, "product_id", "server_id")


def _get_new_addon_links(feeds: Feeds, hub: Hub) -> DataFrame:
    """Return the add-ons not yet linked, once per server in the account's history."""
    active_catalog = feeds.active_catalog.select(
        "export_group_id",
        F.lower("acct_code").alias("prod_name"),
        F.lower("product_type_desc").alias("prod_description"),
    )
    products = hub["product"].select("product_id", "prod_name", "prod_description")
    addons = feeds.active_addons.select(
        *_customer_key_columns(), F.lower("acct_code").alias("prod_name")
    )
    addons = skew_join(
        addons, feeds.active_partners("tenant"), ["export_group_id"], "left_semi"
    )
    addons = skew_join(addons, products, ["prod_name"])
    addons = skew_join(addons, active_catalog, active_catalog.columns, "left_semi")
    customer_addons = collect_ids_per_customer(addons, "product_id", "held")
    customer_addons = hub.kept_for_rerun(
        "add-on products", ["product"], customer_addons
    )

    is_active_or_unset = F.col("acct_status").isin(ACTIVE_STATUS, "") | F.isnull(
        "acct_status"
    )
    hosts = feeds.users.filter(is_active_or_unset).select(
        *_customer_key_columns(), F.col("wserver").alias("server_name")
    )
    hosts = collect_ids_per_customer(
        with_entity_id(hosts, hub, "server", "left"), F.struct("server_id"), "hosts"
    )
    accounts = skew_join(customer_addons, hosts, CUSTOMER_KEY, hot=NO_HOT_KEYS)
    customers = with_entity_id(accounts, hub, "customer", hot=NO_HOT_KEYS)

    existing_links = (
        hub["cust_prod"]
        .groupBy("customer_id")
        .agg(F.collect_set("product_id").alias("old"))
    )
    customers = skew_join(
        customers, existing_links, ["customer_id"], "left", NO_HOT_KEYS
    )
    unlinked_product_id = F.explode(F.coalesce(F.array_except("held", "old"), "held"))
    return customers.withColumn("product_id", unlinked_product_id).select(
        "*", F.inline("hosts")
    )


SERVERS = Step("a", "a_load_servers", "server", new_servers)
PRODUCTS = Step("a", "a_load_products", "product", new_products)
ADDON_DOMAINS = Step("a", "a_load_addon_domains", "domain", new_addon_domains)
BASE_DOMAINS = Step("a", "a_load_base_domains", "domain", new_base_domains)
CUSTOMERS = Step("a", "a_merge_customers", "customer", customer_merge)
PRODUCT_LINKS = Step(
    "a",
    "a_link_products",
    "cust_prod",
    new_product_links,
    ("customer", "product", "server"),
)
DOMAIN_LINKS = Step(
    "a", "a_link_domains", "customer_domain", new_domain_links, ("customer", "domain")
)
PRODUCT_DOMAIN_LINKS = Step(
    "a",
    "a_link_product_domains",
    "cust_prod_domain",
    new_product_domain_links,
    ("customer", "domain", "product", "cust_prod"),
)

STEPS = (
    SERVERS,
    PRODUCTS,
    ADDON_DOMAINS,
    BASE_DOMAINS,
    CUSTOMERS,
    PRODUCT_LINKS,
    DOMAIN_LINKS,
    PRODUCT_DOMAIN_LINKS,
)
