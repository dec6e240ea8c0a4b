"""The hub: four entity tables and the three link tables between them.

A hub is delivered as four files, with `kind` as the discriminator column. Loads persist it as seven
tables in the `hub` schema of a `TableStore`. `Hub` reads either layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.text import empty_text_as_null
from hubweave.operators.bloom import BloomFilter, key_filter
from hubweave.operators.lookup import prefilter_by_keys
from hubweave.operators.rows import empty_table, union_all
from hubweave.operators.sizes import is_small
from hubweave.operators.skew import HotKeys
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.schemas import SOURCE_SCHEMAS, scan_table
from hubweave.sources.store import TableMetadata, TableStore, open_store

HUB_SCHEMA = "hub"

CUSTOMER_KEY = ["customer_userid", "export_group_id"]
CUSTOMER_DETAIL_COLUMNS = (
    "status company first_name last_name address1 address2 city state country zip phone fax email"
    " id_channel id_subchannel reseller"
).split()
# The customer version that sorts highest by these columns is kept, regardless of arrival order.
CUSTOMER_VERSION_COLUMNS = ["upd_stamp", *CUSTOMER_DETAIL_COLUMNS]
# Streamed updates (`customer_id`, `version`) not yet merged into the stored customer table.
PENDING_CHANGES = f"{HUB_SCHEMA}.pending_changes"

LINK_ID_COLUMNS = ["customer_id", "product_id", "server_id", "domain_id"]

HUB_COLUMNS = {
    "server": "server_id export_group_id server_name host_name p_function os".split(),
    "product": (
        "product_id prod_version prod_name prod_description prod_source plan_long_name".split()
    ),
    "domain": ["domain_id", "fqdn"],
    "customer": ["customer_id", *CUSTOMER_KEY, *CUSTOMER_DETAIL_COLUMNS, "ins_dt"],
    "cust_prod": ["customer_id", "product_id", "server_id"],
    "customer_domain": ["customer_id", "domain_id"],
    "cust_prod_domain": ["customer_id", "domain_id", "product_id"],
}
LINK_TABLES = ("cust_prod", "customer_domain", "cust_prod_domain")


@dataclass(frozen=True)
class Entity:
    """An entity's surrogate id column and natural key. The first key column holds its name.

    Ids are unique across all entities that share a `sequence`.
    """

    id: str
    key: list[str]
    sequence: str

    @property
    def name(self) -> str:
        return self.key[0]


ENTITIES = {
    "server": Entity("server_id", ["server_name"], "catalog"),
    "product": Entity("product_id", ["prod_name"], "catalog"),
    "domain": Entity("domain_id", ["fqdn"], "domain"),
    "customer": Entity("customer_id", CUSTOMER_KEY, "customer"),
}


def qualify_table_name(table: str) -> str:
    """Return the schema-qualified name of a hub table in a store."""
    return f"{HUB_SCHEMA}.{table}"


def get_tables_sharing_sequence(table: str) -> list[str]:
    """Return the entity tables that use the same id sequence as `table`, including itself."""
    sequence = ENTITIES[table].sequence if table in ENTITIES else None
    return [name for name, entity in ENTITIES.items() if entity.sequence == sequence]


class Hub:
    """A read-only snapshot of the hub, or of a subset of its `tables`.

    `hub[table]` reads empty strings as null; `hub.stored(table)` returns values unchanged.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        tables: Iterable[str] = HUB_COLUMNS,
        links: Callable[[], DataFrame] | None = None,
    ):
        self.tables = tuple(dict.fromkeys(tables))
        self._read = cache(read_table)
        self._cleaned = cache(lambda table: empty_text_as_null(self._read(table)))
        self._hot_keys = cache(lambda table: HotKeys(self[table], ENTITIES[table].key))
        self._links = links or self._united_links

    @classmethod
    def from_delivery(cls, delivered: Callable[[str], DataFrame]) -> Hub:
        """Create a view over the four source tables, which `delivered` returns by name."""
        delivered = cache(delivered)
        return cls(
            partial(_extract_hub_table, delivered),
            links=partial(delivered, "hub_links"),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Hub:
        return cls.from_delivery(partial(scan_table, spark, data_dir))

    @classmethod
    def from_store(
        cls, store: TableStore, state: Mapping[str, TableMetadata] | None = None
    ) -> Hub:
        """Return a snapshot at `state` or the current commit. Later commits are not visible."""
        return StoredHub(store, store.tables if state is None else state)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, hub_dir: str | None = None
    ) -> Hub:
        """Open the hub stored in `hub_dir` if given, otherwise the delivered hub in `data_dir`."""
        if hub_dir:
            return cls.from_store(open_store(spark, hub_dir))
        return cls.from_folder(spark, data_dir)

    @classmethod
    def empty(cls, spark: SparkSession) -> Hub:
        return cls.from_delivery(lambda name: empty_table(spark, SOURCE_SCHEMAS[name]))

    def only(self, *tables: str) -> Hub:
        view = copy(self)
        view.tables = tuple(table for table in self.tables if table in tables)
        return view

    def for_tenant(self, tenant: str) -> Hub:
        """Return a view in which `hub[table]` prefilters links to the tenant's customers.

        The filter is approximate, so links of other tenants may remain.
        """
        customer_ids_df = (
            self["customer"]
            .filter(F.col("export_group_id") == tenant)
            .select("customer_id")
        )
        # A new customer with an incomplete key has no links, so the filter can safely omit it.
        build_filter = partial(
            self.shared_filter, f"customers of {tenant}", ["customer"]
        )

        def read_prefiltered(table: str) -> DataFrame:
            return (
                prefilter_by_keys(self[table], customer_ids_df, build_filter)
                if table in LINK_TABLES
                else self[table]
            )

        view = copy(self)
        view._cleaned = cache(read_prefiltered)
        return view

    def stored(self, table: str) -> DataFrame:
        return self._read(self._visible(table))

    def __getitem__(self, table: str) -> DataFrame:
        return self._cleaned(self._visible(table))

    @property
    def links(self) -> DataFrame:
        """All links: `kind` and the four id columns, which are null where they do not apply."""
        return self._links().select("kind", *LINK_ID_COLUMNS)

    def names(self, table: str) -> DataFrame:
        """Return the ids and natural keys of an entity table."""
        entity = ENTITIES[table]
        return self[table].select(entity.id, *entity.key)

    def hot_keys(self, table: str) -> HotKeys:
        """Return the skewed (heavily duplicated) natural keys of an entity table, if any."""
        return self._hot_keys(table)

    def once[T](self, name: str, tables: Sequence[str], compute: Callable[[], T]) -> T:
        """Return the value that `compute` derives from the feeds and the entity `tables`.

        Within a load, the result is cached by `name` and invalidated only when a row with a
        complete key is inserted into one of `tables`. It must therefore not depend on other rows,
        or on detail columns that a merge updates.
        """
        return compute()

    def shared(
        self, name: str, tables: Sequence[str], build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the DataFrame `build_df` derives from `tables`, materialized unless it is small.

        Within a load, the result is cached by `name` under the same rules as `once`.
        """
        df = build_df()
        if is_small(df):
            return df
        return create_scratch_folder(df.sparkSession, "shared").materialize(df)[0]

    def shared_filter(
        self, name: str, tables: Sequence[str], keys: DataFrame
    ) -> BloomFilter:
        """Return a Bloom filter of `keys`. Within a load, it follows the cache rules of `once`."""
        return key_filter(keys)

    def kept_for_rerun(
        self, name: str, tables: Sequence[str], df: DataFrame
    ) -> DataFrame:
        """Return `df`, which a load reads once. It is cached via `shared` if the load is rerun."""
        return df

    def highest_id(self, table: str) -> int:
        """Return the highest id ever used in an entity's sequence, or 0.

        Link tables are included so that a new entity cannot inherit a purged one's orphaned links.
        """
        used_ids_df = union_all(
            self.stored(name).select(F.greatest(F.lit(0), *columns).alias("id"))
            for name, columns in self._id_columns(table).items()
        )
        return used_ids_df.agg(F.max("id")).first()[0] or 0

    def copy_to(self, store: TableStore) -> None:
        """Write the tables to a store that does not have them yet."""
        store.create(
            {qualify_table_name(table): self.stored(table) for table in self.tables}
        )

    def _visible(self, table: str) -> str:
        if table not in self.tables:
            raise LookupError(f"this view of the hub has no table {table}")
        return table

    def _id_columns(self, entity: str) -> dict[str, list[str]]:
        """Map each table to its columns that hold ids from the entity's sequence."""
        id_columns = {ENTITIES[name].id for name in get_tables_sharing_sequence(entity)}
        columns_by_table = {
            name: sorted(id_columns.intersection(HUB_COLUMNS[name]))
            for name in self.tables
        }
        return {name: columns for name, columns in columns_by_table.items() if columns}

    def _united_links(self) -> DataFrame:
        return union_all(
            self.stored(kind).withColumn("kind", F.lit(kind)) for kind in LINK_TABLES
        )


class StoredHub(Hub):
    """A snapshot of the hub at a given `state` of a store."""

    def __init__(self, store: TableStore, state: Mapping[str, TableMetadata]):
        existing_tables = [
            table for table in HUB_COLUMNS if qualify_table_name(table) in state
        ]
        super().__init__(self._current, existing_tables)
        self.state, self._store = state, store

    def highest_id(self, table: str) -> int:
        max_ids = [
            self.state[qualify_table_name(name)].highest.get(column)
            for name, columns in self._id_columns(table).items()
            for column in columns
        ]
        return super().highest_id(table) if None in max_ids else max(max_ids)

    def _current(self, table: str) -> DataFrame:
        df = self._store.read(self.state[qualify_table_name(table)])
        pending = self.state.get(PENDING_CHANGES)
        if table != "customer" or not pending or not pending.rows:
            return df
        changes = self._store.read(pending).groupBy("customer_id")
        changes = changes.agg(F.max("version").alias("new"))
        detail_exprs = {
            name: F.when(F.isnull("new"), F.col(name)).otherwise(F.col(f"new.{name}"))
            for name in CUSTOMER_DETAIL_COLUMNS
        }
        return (
            df.join(changes, "customer_id", "left")
            .withColumns(detail_exprs)
            .select(df.columns)
        )


def _extract_hub_table(delivered: Callable[[str], DataFrame], table: str) -> DataFrame:
    if table in LINK_TABLES:
        df = delivered("hub_links")
    elif table in ("server", "product"):
        df = delivered("hub_catalog").withColumnRenamed("entity_id", ENTITIES[table].id)
    else:
        return delivered(f"hub_{table}")
    return df.filter(F.col("kind") == table).select(HUB_COLUMNS[table])
