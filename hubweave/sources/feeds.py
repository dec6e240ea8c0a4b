"""Read access to the tables of both source systems."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.text import empty_text_as_null
from hubweave.operators.rows import union_all
from hubweave.settings import (
    ACTIVE_STATUS,
    DOMAIN_FAMILY,
    LIVE_CUSTOMER_STATUSES,
    LIVE_HOLDING_STATUSES,
)
from hubweave.sources.files import Folder
from hubweave.sources.schemas import scan_table

# A feed A account is identified by user id and tenant.
ACCOUNT_KEY = ["userid", "export_group_id"]

# These columns are only compared with non-empty codes. They are not normalized, because that would
# prevent predicate pushdown to the Parquet or JDBC scan.
CODE_COLUMNS = (
    "kind",
    "feed",
    "status",
    "status_rec",
    "acct_status",
    "product_family_desc",
)

# Source tables delivered as a subset of another table: (parent table, discriminator column, value).
TABLE_SUBSETS = {
    "dealers": ("partners", "kind", "dealer"),
    "b_servers": ("feed_servers", "feed", "b"),
}


class Feeds:
    """Views of the feed tables with empty strings read as null, matching the source systems.

    `read_table` returns a raw table by name, from Parquet, a database or a stream. `origin` returns
    a fingerprint of the delivery a table came from, or None if it is unknown.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        origin: Callable[[str], str | None] = lambda name: None,
    ):
        self.delivered = cache(read_table)
        self.origin = cache(origin)
        self.table = cache(
            lambda name: empty_text_as_null(self.delivered(name), CODE_COLUMNS)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Feeds:
        def get_fingerprint(name: str) -> str | None:
            return (Folder(spark, data_dir) / f"{name}.parquet").fingerprint()

        return cls(partial(scan_table, spark, data_dir), get_fingerprint)

    @classmethod
    def of(cls, **tables: DataFrame) -> Feeds:
        """Return feeds that contain only the given tables."""
        return cls(lambda name: tables[name])

    def replacing(self, **overrides: DataFrame) -> Feeds:
        """Return feeds with the given tables or `TABLE_SUBSETS` overridden."""

        def read_with_overrides(name: str) -> DataFrame:
            df = overrides[name] if name in overrides else self.delivered(name)
            for subset, (parent_table, column, value) in TABLE_SUBSETS.items():
                if parent_table == name and subset in overrides:
                    remaining_df = df.filter(F.col(column) != value)
                    df = union_all(
                        [
                            remaining_df,
                            overrides[subset].withColumn(column, F.lit(value)),
                        ]
                    )
            return df

        return Feeds(
            read_with_overrides,
            lambda name: None if name in overrides else self.origin(name),
        )

    def watched(self, accessed_tables: set[str]) -> Feeds:
        """Return equivalent feeds that record each requested table name in `accessed_tables`."""

        def read_and_track(name: str) -> DataFrame:
            accessed_tables.add(name)
            return self.delivered(name)

        return Feeds(read_and_track, self.origin)

    def lowercased(self, columns_by_table: Mapping[str, Sequence[str]]) -> Feeds:
        """Return feeds with the given columns of each table converted to lowercase."""

        def read_lowercased(name: str) -> DataFrame:
            lowercase_exprs = {
                column: F.lower(column) for column in columns_by_table.get(name, ())
            }
            return self.delivered(name).withColumns(lowercase_exprs)

        return Feeds(read_lowercased)

    @property
    def users(self) -> DataFrame:
        """Every version of every feed A account."""
        return self.table("a_users")

    @property
    def active_users(self) -> DataFrame:
        """Account versions with an active account status, including superseded versions."""
        return self.users.filter(F.col("acct_status") == ACTIVE_STATUS)

    @property
    def current_users(self) -> DataFrame:
        """The current versions of active accounts."""
        return self.active_users.filter(F.col("status") == ACTIVE_STATUS)

    @property
    def billable_users(self) -> DataFrame:
        """The current versions of active accounts that have a non-null user id to bill."""
        return self.current_users.filter(F.isnotnull("userid"))

    @property
    def active_addons(self) -> DataFrame:
        return _filter_active(self.table("a_user_products"))

    @property
    def active_catalog(self) -> DataFrame:
        """Active products in the finance catalog, by tenant."""
        return _filter_active(self.table("gl_ref"))

    @property
    def domain_catalog(self) -> DataFrame:
        return self.active_catalog.filter(F.col("product_family_desc") == DOMAIN_FAMILY)

    @property
    def live_customers(self) -> DataFrame:
        return self.table("b_customers").filter(
            F.col("status").isin(LIVE_CUSTOMER_STATUSES)
        )

    @property
    def live_accounts(self) -> DataFrame:
        return self.table("b_accounts").filter(
            F.col("status").isin(LIVE_CUSTOMER_STATUSES)
        )

    @property
    def live_holdings(self) -> DataFrame:
        """Products that feed B customers currently hold, directly or through an account."""
        return self.table("b_holdings").filter(
            F.col("status").isin(LIVE_HOLDING_STATUSES)
        )

    def holdings(self, kind: str) -> DataFrame:
        """Return direct (`custprod`) or account (`acctprod`) holdings, in any status."""
        return self.table("b_holdings").filter(F.col("kind") == kind)

    def servers(self, feed: str) -> DataFrame:
        """Return the servers of feed `a` or `b`."""
        return self.table("feed_servers").filter(F.col("feed") == feed)

    def partners(self, kind: str) -> DataFrame:
        """Return the `tenant`, `dealer`, `subchannel` or `price` rows, in any status."""
        return self.table("partners").filter(F.col("kind") == kind)

    def active_partners(self, kind: str) -> DataFrame:
        return _filter_active(self.partners(kind))


def _filter_active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status_rec") == ACTIVE_STATUS)
