"""Incremental join of feed B's holding and account streams, regardless of arrival order.

The join has no time bound, so rows from neither side can be evicted. Spark's stream-stream join
would keep both sides entirely in executor state, with all holdings of an account under one key.
This module stores them as tables instead. Each micro-batch looks up only the stored rows needed
for deduplication and joining, and appends only the matches that involve its own rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hubweave.operators.absence import find_unseen_rows
from hubweave.operators.lookup import rows_with_keys
from hubweave.operators.rows import union_all
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.plans.staging import StagedChanges
from hubweave.session import run_in_parallel
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder, create_scratch_folder
from hubweave.sources.store import TableMetadata, TableStore
from hubweave.streaming.landing import replay_feeds
from hubweave.streaming.sinks import store_sink

HOLDINGS = "live.holdings"
ACCOUNTS = "live.accounts"
MATCHES = "live.account_holdings"
COLUMNS = {
    HOLDINGS: "recno BIGINT,account BIGINT,product STRING",
    ACCOUNTS: "account BIGINT,customer STRING,server STRING",
    MATCHES: "recno BIGINT,account BIGINT,product STRING,customer STRING,server STRING",
}
_OPPOSITES = (HOLDINGS, ACCOUNTS), (ACCOUNTS, HOLDINGS)


def holding_account_stream(
    holdings: DataFrame, accounts: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Join live holdings to live accounts; append distinct matches to `live.account_holdings`."""
    if MATCHES not in store.tables:
        store.commit(
            replace={
                name: TableMetadata(schema, [], 0) for name, schema in COLUMNS.items()
            }
        )

    feeds = Feeds.of(b_holdings=holdings, b_accounts=accounts)
    join_sides = {
        HOLDINGS: feeds.live_holdings.filter(F.col("kind") == "acctprod").select(
            "recno", "account", F.lower("product").alias("product")
        ),
        ACCOUNTS: feeds.live_accounts.select(
            "account",
            F.lower("customer").alias("customer"),
            F.lower("server").alias("server"),
        ),
    }
    incoming = union_all(
        df.withColumn("side", F.lit(name)) for name, df in join_sides.items()
    )
    incoming = incoming.filter(F.isnotnull("account"))
    return store_sink(incoming, store, MATCHES, partial(_stage_matches, store))


def stream_holdings_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay feed B's holdings and accounts together, and return the joined rows."""
    feeds = Feeds.from_folder(spark, data_dir)
    store = TableStore(create_scratch_folder(spark, "live"))
    replay_feeds(
        feeds,
        ["b_holdings", "b_accounts"],
        partial(holding_account_stream, store=store),
    )
    return store.read(MATCHES)


def _stage_matches(store: TableStore, batch: DataFrame) -> StagedChanges:
    """Stage new rows and their matches. A match involving a new row cannot already be stored."""
    with create_scratch_folder(store.spark, "arrivals") as work:
        batch, _ = work.materialize(batch.distinct())
        tasks = [
            partial(_stage_join_side, store, batch, work, *names)
            for names in _OPPOSITES
        ]
        (holdings, old_accounts), (accounts, old_holdings) = run_in_parallel(
            store.spark, tasks
        )
        new_holdings = store.read(holdings)
        new_accounts = store.read(accounts)
        join_inputs = (new_holdings, old_accounts.union(new_accounts)), (
            old_holdings,
            new_accounts,
        )
        matches = union_all(
            skew_join(
                holdings_df,
                accounts_df,
                ["account"],
                lookup_hot=HotKeys(accounts_df, ["account"]),
            )
            for holdings_df, accounts_df in join_inputs
        )
        matches = store.stage(MATCHES, matches.select(store.read(MATCHES).columns))
    return StagedChanges({HOLDINGS: holdings, ACCOUNTS: accounts, MATCHES: matches})


def _stage_join_side(
    store: TableStore, batch: DataFrame, work: Folder, side: str, opposite: str
) -> tuple[TableMetadata, DataFrame]:
    """Stage one join side's new rows, and look up the matching stored rows on the other side."""
    stored = store.read(side)
    incoming = batch.filter(F.col("side") == side).select(
        "account", *stored.drop("account").columns
    )
    new_rows = find_unseen_rows(incoming, rows_with_keys(stored, incoming, work))
    staged = store.stage(side, new_rows.sortWithinPartitions("account"))
    return staged, rows_with_keys(
        store.read(opposite), store.read(staged).select("account"), work
    )
