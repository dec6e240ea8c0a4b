"""Predict account closure risk and customer sales channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.codes import map_codes
from hubweave.learning.cross_fit import MAX_ITERATIONS, collect_hashed_codes, cross_fit
from hubweave.operators.rows import all_not_null
from hubweave.settings import ACTIVE_STATUS, CLOSED_STATUS, DEFAULT_CODES, FeedBCodes
from hubweave.sources.feeds import ACCOUNT_KEY, Feeds

PURGED = "D"
PENALTY = 8.0


def predict_closure_risk(
    feeds: Feeds, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each account with its `closed` flag and predicted closure `risk`.

    The features are tenant, reseller, plan, country and add-on history. Statuses, domain and last
    modified time are excluded to avoid target leakage, since closing an account changes them.
    """
    categorical_cols = ["reseller", "plancode", "country"]
    records = feeds.users.filter(
        F.col("status").isin(ACTIVE_STATUS, PURGED) & all_not_null(ACCOUNT_KEY)
    )
    accounts = records.groupBy(ACCOUNT_KEY).agg(
        (F.count_if(F.col("acct_status") == CLOSED_STATUS) > 0)
        .cast("int")
        .alias("label"),
        *(F.max(F.lower(name)).alias(name) for name in categorical_cols),
    )
    addons = (
        feeds.table("a_user_products")
        .groupBy(ACCOUNT_KEY)
        .agg(
            F.log1p(F.count("*")).alias("addons"),
            collect_hashed_codes(F.lower("acct_code")).alias("codes"),
        )
    )
    examples = accounts.join(addons, ACCOUNT_KEY, "left").fillna({"addons": 0})
    examples = examples.withColumn("tenant", F.lower("export_group_id"))

    feature_cols = ["tenant", *categorical_cols, "addons"]
    scored = cross_fit(
        examples, ACCOUNT_KEY, feature_cols, "codes", 2, PENALTY, max_iterations
    )
    is_closed = F.col("label") == 1
    risk = F.col("probabilities")[1]
    return scored.select(*ACCOUNT_KEY, is_closed.alias("closed"), risk.alias("risk"))


def predict_channels(
    feeds: Feeds,
    codes: FeedBCodes = DEFAULT_CODES,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each feed B customer with its known channel as `label` and its `predicted` channel.

    A customer is labelled only if its rows map to exactly one channel. The features are the
    customer's location, account count and product holdings.
    """
    channels = F.lit(list(codes.channel_classes))
    categorical_cols = ["country", "state"]
    class_index = (
        F.array_position(channels, map_codes(F.col("channel"), codes.channel_classes))
        - 1
    )
    customers = (
        feeds.table("b_customers")
        .filter(F.isnotnull("customer"))
        .groupBy("customer")
        .agg(
            F.when(F.min(class_index) == F.max(class_index), F.min(class_index))
            .cast("int")
            .alias("label"),
            *(F.max(F.lower(name)).alias(name) for name in categorical_cols),
        )
    )
    log_count = F.log1p(F.count("*"))
    accounts = (
        feeds.table("b_accounts").groupBy("customer").agg(log_count.alias("accounts"))
    )
    holdings = (
        feeds.table("b_holdings")
        .groupBy("customer")
        .agg(
            log_count.alias("holdings"),
            collect_hashed_codes(F.lower("product")).alias("codes"),
        )
    )
    examples = customers.join(accounts, "customer", "left").join(
        holdings, "customer", "left"
    )
    examples = examples.fillna({"accounts": 0, "holdings": 0})

    feature_cols = [*categorical_cols, "accounts", "holdings"]
    num_classes = len(codes.channel_classes)
    scored = cross_fit(
        examples,
        ["customer"],
        feature_cols,
        "codes",
        num_classes,
        PENALTY,
        max_iterations,
    )
    predicted_index = (
        F.array_position("probabilities", F.array_max("probabilities")) - 1
    )
    return scored.select(
        "customer",
        F.get(channels, "label").alias("label"),
        F.get(channels, predicted_index.cast("int")).alias("predicted"),
    )


def learn_account_closure(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Score each feed A account's closure risk using models trained on past closures."""
    return predict_closure_risk(Feeds.from_folder(spark, data_dir), max_iterations)


def learn_customer_channel(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Predict the sales channel of feed B customers, including those the load cannot map."""
    return predict_channels(
        Feeds.from_folder(spark, data_dir), max_iterations=max_iterations
    )
