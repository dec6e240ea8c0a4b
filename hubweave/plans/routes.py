"""Resolve the sales routes of feed A accounts: reseller, partner, sales channel and price list.

The partner tables are joined one at a time. Spark has size statistics for each table but not for
their join, so this lets it broadcast them while they are small and avoid shuffling the accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.functions.text import concat_text
from hubweave.operators.skew import skew_join
from hubweave.sources.feeds import Feeds

RESELLER_KEY = ["export_group_id", "reseller"]
PARTNER_KEY = ["export_group_id", "ppid"]
PRICE_LIST_KEY = [*PARTNER_KEY, "pricecode"]


def with_channel(
    accounts: DataFrame, feeds: Feeds, dealers: DataFrame | None = None
) -> DataFrame:
    """Join accounts to sales channels, with one row per account and active reseller route.

    Adds `ppid`, `pricecode`, `id_channel` and `id_subchannel`. The active `dealers` can be passed
    in if they are stored in another database.
    """
    with_partner = skew_join(accounts, _get_resellers(feeds, dealers), RESELLER_KEY)
    return skew_join(with_partner, _get_active_channels(feeds), PARTNER_KEY)


def with_price(accounts: DataFrame, feeds: Feeds) -> DataFrame:
    """Add channel columns and `pr_month`, with one row per account, route and active plan price."""
    return skew_join(
        with_channel(accounts, feeds),
        _get_active_prices(feeds),
        [*PRICE_LIST_KEY, "plancode"],
    )


def get_price_list(feeds: Feeds) -> DataFrame:
    """Return every `plancode` and `pr_month` that each reseller offers, once per route."""
    return (
        _get_resellers(feeds)
        .join(_get_active_channels(feeds), PARTNER_KEY)
        .join(_get_active_prices(feeds), PRICE_LIST_KEY)
    )


def is_zero_price() -> Column:
    """Return a predicate for a monthly price of zero. Null prices do not match."""
    return F.col("pr_month") == 0


def no_revenue_message() -> Column:
    """Return the message for a plan without monthly recurring revenue."""
    return concat_text("Plancode ", F.col("plancode"), " has no MRR")


def _get_resellers(feeds: Feeds, dealers: DataFrame | None = None) -> DataFrame:
    if dealers is None:
        dealers = feeds.active_partners("dealer")
    return dealers.select(*PARTNER_KEY, F.col("dealerid").alias("reseller"))


def _get_active_channels(feeds: Feeds) -> DataFrame:
    return feeds.active_partners("subchannel").select(
        *PRICE_LIST_KEY, "id_channel", "id_subchannel"
    )


def _get_active_prices(feeds: Feeds) -> DataFrame:
    return feeds.active_partners("price").select(
        *PRICE_LIST_KEY, "plancode", "pr_month"
    )
