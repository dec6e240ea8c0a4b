"""Rule-based record matching between feed A accounts and feed B customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.text import normalise_email, normalise_name, normalise_phone
from hubweave.operators.rows import all_not_null
from hubweave.operators.similarity import find_similar_texts
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.settings import ACTIVE_STATUS
from hubweave.sources.feeds import ACCOUNT_KEY, Feeds
from hubweave.sources.files import create_scratch_folder

PAIR = [*ACCOUNT_KEY, "customer"]

# Shorter company names match too easily at an edit distance of two.
MIN_LABEL_LENGTH = 6


def get_feed_a_parties(feeds: Feeds) -> DataFrame:
    """Return current feed A account records, whether or not the account is active."""
    return feeds.users.filter(
        (F.col("status") == ACTIVE_STATUS) & all_not_null(ACCOUNT_KEY)
    )


def get_feed_b_parties(feeds: Feeds) -> DataFrame:
    """Return feed B customer records, whether or not the customer is active."""
    return feeds.table("b_customers").filter(F.isnotnull("customer"))


def extract_contact_points(rows: DataFrame, *keys: str) -> DataFrame:
    """Return `keys` with each usable email and phone as `contact_point`; only emails have '@'."""
    contact = F.explode(
        F.array(normalise_email("email"), normalise_phone("phone"))
    ).alias("contact_point")
    return rows.select(*keys, contact).filter(F.isnotnull("contact_point"))


def match_by_contact(feeds: Feeds) -> DataFrame:
    """Return account-customer pairs that share an email address or phone number."""
    left_df = extract_contact_points(get_feed_a_parties(feeds), *ACCOUNT_KEY)
    right_df = extract_contact_points(get_feed_b_parties(feeds), "customer")
    join_keys = ["contact_point"]
    pairs_df = _distinct_skew_join(
        left_df,
        right_df.distinct(),
        join_keys,
        HotKeys(right_df, join_keys, distinct=True),
    )
    is_email = F.col("contact_point").contains("@")
    return pairs_df.groupBy(PAIR).agg(
        F.bool_or(is_email).alias("same_email"),
        F.bool_or(~is_email).alias("same_phone"),
    )


def match_by_company_name(feeds: Feeds) -> DataFrame:
    """Return pairs with the same postal code and company names within an edit distance of two.

    Each distinct name is compared once, regardless of how many records share it.
    """
    left_df = _with_company_label(get_feed_a_parties(feeds), "company", *ACCOUNT_KEY)
    right_df = _with_company_label(get_feed_b_parties(feeds), "name", "customer")
    pairs_df = find_similar_texts(left_df, right_df, block="zip", text="label")

    scratch_folder = create_scratch_folder(pairs_df.sparkSession, "companies")
    for records_df, text_col in ((right_df, "right_text"), (left_df, "left_text")):
        (pairs_df, _), join_keys = scratch_folder.materialize(pairs_df), [
            "zip",
            text_col,
        ]
        records_df = records_df.withColumnRenamed("label", text_col)
        pairs_df = _distinct_skew_join(
            records_df, pairs_df, join_keys, HotKeys(pairs_df, join_keys)
        )
    return pairs_df.groupBy(PAIR).agg(F.min("distance").alias("distance"))


def cross_feed_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed A accounts to feed B customers by email address or phone number."""
    return match_by_contact(Feeds.from_folder(spark, data_dir))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match accounts to customers by company name, blocking on postal code."""
    return match_by_company_name(Feeds.from_folder(spark, data_dir))


def _distinct_skew_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], lookup_hot: HotKeys
) -> DataFrame:
    """Deduplicate `rows` and inner-join to `lookup`, splitting hot keys on either side."""
    hot_keys = HotKeys(rows, keys, distinct=True)
    return skew_join(rows.distinct(), lookup, keys, "inner", hot_keys, lookup_hot)


def _with_company_label(rows: DataFrame, company: str, *keys: str) -> DataFrame:
    normalised_df = rows.select(*keys, "zip", normalise_name(company).alias("label"))
    return normalised_df.filter(
        F.isnotnull("zip") & (F.length("label") >= MIN_LABEL_LENGTH)
    )
