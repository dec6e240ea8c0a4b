"""Test report output and edge cases not covered by the sample tables."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from hubweave import commands
from hubweave.functions.units import GIB
from hubweave.quality.feed_checks import account_load_rejects
from hubweave.reports import storage
from hubweave.reports.estate import server_outage_impact
from hubweave.reports.prices import plan_price_report, build_tenant_price_lines
from hubweave.sources.feeds import Feeds
from hubweave.sources.listing import build_file_inventory
from hubweave.sources.store import open_store
from tests.samples import (
    PARTNER_HIERARCHY,
    account,
    domain_link,
    hub_customer,
    partner,
    price,
)
from tests.support import bag, create_df, get_physical_plan

NOW = datetime(2024, 1, 30, 12)
FILE_LISTING_SCHEMA = "area string, path string, length bigint, modified timestamp_ntz"


def read_text_lines(folder):
    return "".join(
        part.read_text() for part in sorted(folder.glob("part-*"))
    ).splitlines()


def test_price_report_is_sorted_and_stops_at_zero_price_plan(
    spark, deliver, tmp_path, as_if_large
):
    plans = {"w4": "Web", "w3": "Free", "w2": "Open", "w1": "Web", "W0": "Free"}
    data_dir = deliver(
        partners=[
            *PARTNER_HIERARCHY,
            price("Web", "0.5"),
            price("Open", None),
            price("Free", 0),
        ],
        a_users=[account(user, plancode=plan) for user, plan in plans.items()],
    )
    plan_price_report(spark, data_dir, tenant="t1", prefix="w", out_dir=str(tmp_path))
    assert read_text_lines(tmp_path / "lines") == [
        "t1 - w1,Web,0.50",
        "t1 - w2,Open,",
        "Plancode Free has no MRR",
    ]
    assert not list(tmp_path.glob("rows-*"))


def test_tenant_and_prefix_filters_are_pushed_down(spark, deliver):
    plan = get_physical_plan(
        build_tenant_price_lines(Feeds.from_folder(spark, deliver()), "t1", "w")
    )
    assert (
        "EqualTo(export_group_id,t1)" in plan and "StringStartsWith(userid,w)" in plan
    )


def test_rejected_accounts_are_quarantined_as_full_records(spark, deliver, tmp_path):
    dealers = [
        partner("dealer", dealerid="ended", status_rec=None),
        partner("dealer", dealerid="stranded", ppid=None),
        *[partner("dealer", dealerid="twice")] * 2,
    ]
    resellers = ["R1", "unknown", "ended", "stranded", "twice"]
    users = [account("u", reseller=name, city=name) for name in resellers] + [
        account("")
    ]
    account_load_rejects(
        spark,
        deliver(partners=PARTNER_HIERARCHY + dealers, a_users=users),
        str(tmp_path),
    )

    quarantine_df = open_store(spark, str(tmp_path)).read("quarantine.accounts")
    assert dict(quarantine_df.select("city", "reason").collect()) == {
        None: "no_key",
        "unknown": "no_dealer",
        "ended": "dealer_inactive",
        "stranded": "no_subchannel",
        "twice": "several_routes",
    }


def test_shared_domain_is_counted_once_per_server(spark, deliver):
    servers = {1: "x", 2: "x", 3: "y", 4: "idle"}
    customer_servers = [(10, 1), (11, 2), (11, 3), (12, 3), (99, 3)]
    owners = {
        1: [10],
        2: [10],
        3: [10, 11],
        4: [10, 11],
        5: [10, 11, 12],
        6: [99],
        None: [12],
    }
    data_dir = deliver(
        hub_catalog=[
            {"entity_id": i, "kind": "server", "server_name": name}
            for i, name in servers.items()
        ],
        hub_customer=[hub_customer(i, "u") for i in (10, 11, 12)],
        hub_links=[
            {"kind": "cust_prod", "customer_id": c, "server_id": s}
            for c, s in customer_servers
        ]
        + [
            domain_link(customer, domain)
            for domain in owners
            for customer in owners[domain] * 2
        ],
    )
    impact = bag(
        server_outage_impact(spark, data_dir), "server_name", "customers", "domains"
    )
    assert impact == Counter([("x", 2, 5), ("y", 2, 3), ("idle", 0, 0)])


def test_files_expire_after_eight_full_days(spark):
    ages = {
        "a.log": timedelta(8),
        "b.log": timedelta(7, hours=23),
        "c.tmp": timedelta(9),
    }
    files = [("x", path, 1, NOW - age) for path, age in ages.items()]
    files += [("x", "future.log", 1, NOW + timedelta(9)), ("x", "undated.log", 1, None)]
    expired_df = storage.expired_files(
        create_df(spark, FILE_LISTING_SCHEMA, files), NOW
    )
    assert bag(expired_df, "path", "age_days") == Counter([("a.log", 8)])


def test_space_usage_flags_areas_over_quota(spark):
    files = [
        ("full", "a", GIB, NOW),
        ("full", "b", GIB // 2, NOW),
        (None, "c", 20 * GIB, NOW),
    ]
    usage_df = storage.space_usage(
        create_df(spark, FILE_LISTING_SCHEMA, files), quotas={"full": GIB}
    )
    assert bag(usage_df) == Counter(
        [("full", 2, 1.5, 1.0, True), (None, 1, 20.0, 20.0, False)]
    )


def test_inventory_includes_hidden_and_empty_files(spark, tmp_path):
    sizes = {
        "a 5%/run.log": 10,
        "a 5%/empty": 0,
        "_temporary/0/part": 1000,
        ".hidden": 100,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    assert bag(
        build_file_inventory(spark, {"x": str(tmp_path)}), "area", "path", "length"
    ) == Counter(("x", f"file:{tmp_path}/{name}", size) for name, size in sizes.items())


def test_expired_snapshot_is_reported_and_its_files_remain_listed(
    spark, deliver, tmp_path
):
    data_dir = deliver()
    backup_dir = tmp_path / "backup"
    commands.export(
        spark,
        data_dir,
        str(backup_dir),
        datetime(2024, 1, 1),
        "feed_a",
        retention_days=7,
    )
    messages = commands.export(
        spark, data_dir, str(backup_dir), NOW, "feed_a", retention_days=7
    )
    assert messages[1:] == [
        f"marked as expired, still on disk: {backup_dir}/feed_a_exp_20240101_0000"
    ]
    assert (
        backup_dir / "feed_a_exp_20240130_1200/retention.log"
    ).read_text().splitlines() == messages[1:]

    expired_df = commands.expired_files(spark, [str(backup_dir)], datetime(9999, 1, 1))
    files = [(f"file:{path}",) for path in backup_dir.rglob("*") if path.is_file()]
    assert bag(expired_df, "path") == Counter(files)
