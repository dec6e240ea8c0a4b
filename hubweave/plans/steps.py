"""The load step definition, load options, and transformations shared by both feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.operators.absence import not_exists, not_in
from hubweave.operators.lookup import apply_key_filter, prefilter_by_keys
from hubweave.operators.merge import Merge
from hubweave.operators.rows import all_not_null, smallest_per_key
from hubweave.operators.skew import NO_HOT_KEYS, HotKeys, skew_join
from hubweave.settings import DEFAULT_CODES, DEFAULT_RUN_TIME, FeedBCodes
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import (
    CUSTOMER_KEY,
    ENTITIES,
    HUB_COLUMNS,
    Hub,
    get_tables_sharing_sequence,
)

# The hub stores this literal string, not SQL NULL, as the version and source of every product.
UNKNOWN_PRODUCT_DETAIL = "null"


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        run_time: Insert timestamp for new customers. The merge applies changes from this date.
        codes: Feed B's code lists.
        corrected: Fix the legacy rules' handling of case, nulls and duplicates, so that rerunning
            a load inserts nothing.
        set_aside_nameless: Quarantine new entities with a null name. Under the legacy rules, one
            stored null name blocks every later insert into its table.
        strict: Fail the customer merge on a conflict instead of quarantining the source rows.
        keep_going: Continue with the remaining steps after a step fails.
    """

    run_time: datetime = DEFAULT_RUN_TIME
    codes: FeedBCodes = DEFAULT_CODES
    corrected: bool = False
    set_aside_nameless: bool = False
    strict: bool = False
    keep_going: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class Step:
    """A single step of a load.

    Attributes:
        target: The hub table that the step modifies.
        compute: Returns either the rows to insert (without ids) or a merge. It writes nothing.
        needs: The other hub tables that the step reads.
    """

    feed: str
    name: str
    target: str
    compute: Callable[[Feeds, Hub, LoadOptions], DataFrame | Merge]
    needs: tuple[str, ...] = ()

    @property
    def tables(self) -> list[str]:
        """All hub tables that the step depends on, including those needed to allocate ids."""
        return [self.target, *self.needs, *get_tables_sharing_sequence(self.target)]


def deduplicate_new_entities(
    df: DataFrame, hub: Hub, table: str, origin: DataFrame | None = None
) -> DataFrame:
    """Apply the corrected entity rule: keep the smallest row per non-null key not in the hub."""
    key_cols = ENTITIES[table].key
    valid_df = df.filter(all_not_null(key_cols))
    if df.columns == key_cols:
        return not_exists(
            valid_df.distinct(), hub[table], key_cols, NO_HOT_KEYS, origin
        )
    new_df = apply_key_filter(
        valid_df, key_cols, lambda keys_df: not_exists(keys_df, hub[table], key_cols)
    )
    return smallest_per_key(new_df, key_cols)


def find_new_entities(
    df: DataFrame,
    hub: Hub,
    table: str,
    options: LoadOptions,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct new entities, using the legacy `NOT IN` rule or the corrected rule.

    Under both rules, `origin` has the same meaning as in `not_exists`.
    """
    if options.corrected:
        return deduplicate_new_entities(df, hub, table, origin)
    return filter_name_not_in_hub(df.distinct(), hub, table, NO_HOT_KEYS, origin)


def filter_name_not_in_hub(
    df: DataFrame,
    hub: Hub,
    table: str,
    hot: HotKeys | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Apply the legacy entity rule: keep the rows whose name is `NOT IN` the hub table."""
    name_col = ENTITIES[table].name
    missing_name_df = hub.stored(table).filter(
        F.isnull(name_col) | (F.col(name_col) == "")
    )
    return not_in(df, hub[table], [name_col], hot, missing_name_df, origin)


def find_new_links(df: DataFrame, hub: Hub, table: str) -> DataFrame:
    """Return the distinct links in `df` that are not already in the link table."""
    id_cols = HUB_COLUMNS[table]
    return not_exists(df.select(id_cols).distinct(), hub[table], id_cols, NO_HOT_KEYS)


def get_catalog_products(feeds: Feeds) -> DataFrame:
    """Return the finance catalog's active rows, mapped to the hub's product schema."""
    return feeds.active_catalog.select(
        F.lit(UNKNOWN_PRODUCT_DETAIL).alias("prod_version"),
        F.lower("acct_code").alias("prod_name"),
        F.lower("product_type_desc").alias("prod_description"),
        F.lit(UNKNOWN_PRODUCT_DETAIL).alias("prod_source"),
        F.lower("product_name").alias("plan_long_name"),
    )


def with_entity_id(
    df: DataFrame, hub: Hub, table: str, how: str = "inner", hot: HotKeys | None = None
) -> DataFrame:
    """Join on an entity's natural key to add its id, producing one row per matching hub row."""
    return skew_join(
        df, hub.names(table), ENTITIES[table].key, how, hot, hub.hot_keys(table)
    )


def deduplicate_with_customer_id(
    df: DataFrame, hub: Hub, *catalog_id_cols: str
) -> DataFrame:
    """Deduplicate `df` by customer key and product or server ids, and add `customer_id`.

    Rows are aggregated before the customer join. The catalog size bounds the remaining rows per
    customer, so there are no hot customer keys in this join or downstream.
    """
    ids_per_customer = collect_ids_per_customer(df, F.struct(*catalog_id_cols), "_ids")
    customers = with_entity_id(ids_per_customer, hub, "customer", hot=NO_HOT_KEYS)
    return customers.select(*CUSTOMER_KEY, F.inline("_ids"), "customer_id")


def collect_ids_per_customer(
    df: DataFrame, catalog_id_col: Column | str, output_col: str
) -> DataFrame:
    """Collect the distinct ids per customer key. A later join on that key needs no extra shuffle."""
    return df.groupBy(*CUSTOMER_KEY).agg(
        F.collect_set(catalog_id_col).alias(output_col)
    )


def resolve_customer_domains(
    claims: DataFrame, hub: Hub, customers: DataFrame
) -> DataFrame:
    """Deduplicate domain claims (customer key and `fqdn`) and add `customer_id` and `domain_id`."""
    valid_claims = claims.filter(all_not_null([*CUSTOMER_KEY, "fqdn"]))
    hot = HotKeys(valid_claims, ["fqdn"], CUSTOMER_KEY, distinct=True)
    return _join_customers(
        with_entity_id(valid_claims.distinct(), hub, "domain", hot=hot),
        hub,
        customers,
        hot,
    )


def _join_customers(
    claims: DataFrame, hub: Hub, customers: DataFrame, hot: HotKeys
) -> DataFrame:
    if hub.hot_keys("domain").pieces(["fqdn"]) is not None:
        # An fqdn with many ids fans out in the join, causing customer skew the raw claims don't show.
        hot = None
    return skew_join(
        claims, customers, CUSTOMER_KEY, "inner", hot, hub.hot_keys("customer")
    )


def resolve_customer_domains_once(
    feed: str, claims: DataFrame, hub: Hub, customers: DataFrame, sparse: bool = False
) -> DataFrame:
    """Resolve a feed's domain claims to ids once, for reuse by both of its domain link steps.

    `claims` must have a `product` column. Heavily duplicated claims may not be fully deduplicated.

    Args:
        sparse: Prefilter the hub's domains, which is faster when most have no matching claim.
    """

    def resolve_ids() -> DataFrame:
        valid_claims = claims.filter(all_not_null([*CUSTOMER_KEY, "fqdn"]))
        detect_hot_keys = partial(HotKeys, valid_claims, ["fqdn"], CUSTOMER_KEY)
        hot = hub.once(f"hot claims of feed {feed}", [], detect_hot_keys)
        domains = hub.names("domain")
        hot_domains = hub.hot_keys("domain")
        if sparse:
            domains = prefilter_by_keys(domains, valid_claims.select("fqdn"))
        matched_claims = skew_join(
            valid_claims,
            domains,
            ["fqdn"],
            "inner",
            hot,
            hot_domains,
            drop_repeats=True,
        )
        return _join_customers(matched_claims, hub, customers, hot)[
            "customer_id", "domain_id", "product"
        ]

    return hub.shared(f"claims of feed {feed}", ["customer", "domain"], resolve_ids)


def join_held_products(
    feed: str, claims: DataFrame, products: DataFrame, hub: Hub
) -> DataFrame:
    """Add `product_id` from `products` to resolved claims, keeping only pairs in `cust_prod`."""
    normalized_claims = claims.withColumn("prod_name", F.lower("product"))
    candidate_links = skew_join(
        normalized_claims, products.select("product_id", "prod_name"), ["prod_name"]
    )
    customer_products = skew_join(
        hub["cust_prod"], products, ["product_id"], "left_semi"
    )
    join_keys = ["customer_id", "product_id"]
    source_tables = ["customer", "domain", "product"]
    hot = hub.once(
        f"hot holders of feed {feed}",
        source_tables,
        partial(HotKeys, candidate_links, join_keys),
    )
    return skew_join(candidate_links, customer_products, join_keys, "left_semi", hot)
