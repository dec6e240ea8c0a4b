"""Test file streams with late rows, duplicates and crashes between sink write and checkpoint."""

import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder
from hubweave.sources.hub import Hub
from hubweave.sources.store import TableStore, open_store
from hubweave.streaming import domains, holdings, monitors, sql
from hubweave.streaming.landing import run_available_now, read_landing
from hubweave.streaming.sinks import read_file_sink
from tests.samples import (
    CATALOG,
    PARTNER_HIERARCHY,
    account,
    make_addon,
    client,
    domain_link,
    make_holding,
    hub_customer,
    hub_domain,
    price,
)
from tests.support import (
    assert_matches_sql,
    bag,
    session_settings,
    values,
)


class LandingZone:
    """A test landing folder that receives one file per table on each `send` call."""

    def __init__(self, spark, folder, deliver):
        self.spark = spark
        self.folder = folder
        self.deliver = deliver

    def stream(self, table):
        (self.folder / table).mkdir(parents=True, exist_ok=True)
        return read_landing(Folder(self.spark, self.folder), table)

    def send(self, job, **tables):
        source_dir = Path(self.deliver(**tables))
        for table in tables:
            landing_file = self.folder / table / f"{source_dir.name}.parquet"
            landing_file.write_bytes((source_dir / f"{table}.parquet").read_bytes())
        run_available_now(job)


@pytest.fixture
def landing(spark, tmp_path, deliver):
    return LandingZone(spark, tmp_path / "landing", deliver)


@pytest.fixture
def store(spark, tmp_path):
    return open_store(spark, str(tmp_path / "store"))


def simulate_crash_before_checkpoint(store):
    """Delete the checkpoint commit log so Spark replays its only batch, which is already stored."""
    for commit_file in Path(store.folder.path).glob("streams/*/commits/*"):
        commit_file.unlink()


def version(userid, company, day):
    return account(userid, company=company, upd_stamp=datetime(2024, 1, day))


def test_batch_replay_after_crash_is_idempotent(spark, deliver, landing, store):
    data_dir = deliver(
        b_customers=[client("C")],
        hub_customer=[hub_customer(1, "c", export_group_id="feed_b")],
        hub_domain=[
            hub_domain(1, "linked"),
            hub_domain(2, "linked"),
            hub_domain(3, None),
        ],
        hub_links=[domain_link(1, 2)],
    )
    Hub.from_folder(spark, data_dir).only(
        "customer", "domain", "customer_domain"
    ).copy_to(store)

    def create_job():
        feeds = Feeds.from_folder(spark, data_dir)
        reopened_store = TableStore(store.folder)
        return domains.held_domain_stream(
            landing.stream("b_holdings"), feeds, reopened_store
        )

    landing.send(
        create_job(), b_holdings=[make_holding("C", "Linked"), make_holding("C", "New")]
    )
    simulate_crash_before_checkpoint(store)
    landing.send(
        create_job(), b_holdings=[make_holding("C", "NEW"), make_holding("C", "next")]
    )

    final_store = TableStore(store.folder)
    assert final_store.version == store.version + 2
    new_domains_df = final_store.read("hub.domain").filter("domain_id > 3")
    assert bag(new_domains_df) == Counter([(4, "new"), (5, "next")])
    assert bag(final_store.read("hub.customer_domain")) == Counter(
        [(1, 2), (1, 4), (1, 5)]
    )


def test_daily_counts_recover_from_crash_and_include_late_rows(landing, store):
    job = monitors.daily_change_stream(landing.stream("a_users"), store)
    landing.send(job, a_users=[version("u", None, 1), version("u", None, 30)])
    simulate_crash_before_checkpoint(store)
    landing.send(job, a_users=[version("late", None, 1)])

    counts = bag(store.read(monitors.DAILY_CHANGES), "change_day", "changes")
    assert counts == Counter([(date(2024, 1, 1), 2), (date(2024, 1, 30), 1)])


def test_new_rows_are_not_skipped_after_checkpoint_loss(spark, deliver, landing, store):
    data_dir = deliver(gl_ref=CATALOG)
    Hub.from_folder(spark, data_dir).only("domain").copy_to(store)
    feeds = Feeds.from_folder(spark, data_dir)
    job = domains.addon_domain_stream(landing.stream("a_user_products"), feeds, store)

    landing.send(job, a_user_products=[make_addon("u", "first")])
    shutil.rmtree(f"{store.folder.path}/streams")
    landing.send(job, a_user_products=[make_addon("u", "second")])
    assert bag(store.read("hub.domain")) == Counter([(1, "first"), (2, "second")])


def test_holdings_join_accounts_regardless_of_arrival_order(landing, store):
    def make_holding_row(recno, account_id):
        return make_holding("c", None, kind="acctprod", recno=recno, account=account_id)

    def make_account_row(account_id):
        return {"account": account_id, "customer": "C", "server": "", "status": "A"}

    input_streams = landing.stream("b_holdings"), landing.stream("b_accounts")
    job = holdings.holding_account_stream(*input_streams, store)
    landing.send(
        job,
        b_holdings=[make_holding_row(None, 1), make_holding_row(9, None)],
        b_accounts=[make_account_row(2), make_account_row(None)],
    )
    landing.send(
        job,
        b_holdings=[make_holding_row(None, 1), make_holding_row(20, 2)],
        b_accounts=[make_account_row(1), make_account_row(2)],
    )
    assert bag(store.read(holdings.MATCHES)) == Counter(
        [(None, 1, "domreg", "c", None), (20, 2, "domreg", "c", None)]
    )


def test_alerts_are_deduplicated_across_restarts(spark, deliver, landing, tmp_path):
    data_dir = deliver(
        partners=[*PARTNER_HIERARCHY, price("Web", 0), price("Mail", None)]
    )
    feeds = Feeds.from_folder(spark, data_dir)
    sink_folder = Folder(spark, tmp_path / "alerts")
    job = monitors.zero_price_stream(landing.stream("a_users"), feeds, sink_folder)
    landing.send(job, a_users=[account("u"), account("u", plancode="Mail")])
    landing.send(job, a_users=[account("u"), account("v")])
    assert values(
        read_file_sink(sink_folder, monitors.ALERT_COLUMNS), "userid"
    ) == Counter("uv")


def test_streamed_domains_are_inserted_once_with_unique_ids(spark, messy_dir):
    new_domains_df = domains.stream_new_domains(spark, messy_dir)
    assert_matches_sql(
        new_domains_df.select("fqdn"), messy_dir, sql.STREAMED_DOMAIN_NAMES
    )
    id_counts = values(
        new_domains_df.union(Hub.from_folder(spark, messy_dir)["domain"]), "domain_id"
    )
    assert max(id_counts.values()) == 1
