"""Test the legacy and corrected load rules against hand-computed results."""

from collections import Counter

import pytest

from hubweave.plans import feed_a, feed_b
from hubweave.plans.steps import LoadOptions
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import Hub
from tests.samples import (
    CATALOG,
    LONG_AGO,
    PARTNER_HIERARCHY,
    TODAY,
    YESTERDAY,
    account,
    make_addon,
    client,
    make_holding,
    hub_customer,
    hub_domain,
)
from tests.support import bag, get_physical_plan, values

PRODUCTS = [
    {
        "entity_id": 1,
        "kind": "product",
        "prod_name": "web",
        "prod_description": "web plan",
    },
    {
        "entity_id": 2,
        "kind": "product",
        "prod_name": "domreg",
        "prod_description": "domain name",
    },
]


@pytest.fixture
def both_rules(spark, deliver):
    """Return a function that computes a step under both the legacy and corrected rules."""

    def compute(step, **tables):
        data_dir = deliver(
            **{"gl_ref": CATALOG, "partners": PARTNER_HIERARCHY} | tables
        )
        feeds, hub = Feeds.from_folder(spark, data_dir), Hub.from_folder(
            spark, data_dir
        )
        hub = hub.only(*step.tables)
        return [
            step.compute(feeds, hub, LoadOptions(corrected=corrected))
            for corrected in (False, True)
        ]

    return compute


def make_feed_server(name, fqdn, **overrides):
    row = {"feed": "a", "export_group_id": "t1", "group_id": "t1", "status_rec": "A"}
    return row | {"server": name, "fqdn": fqdn} | overrides


def test_legacy_reinserts_existing_server_with_unnormalized_name(both_rules):
    existing_server = {
        "export_group_id": "t1",
        "server_name": "old",
        "host_name": "old.example",
    }
    legacy, corrected = both_rules(
        feed_a.SERVERS,
        hub_catalog=[{"entity_id": 1, "kind": "server", **existing_server}],
        feed_servers=[
            make_feed_server("New", " New.example "),
            make_feed_server("OLD", "OLD.example"),
            make_feed_server("OLD", " old.example", os="L"),
            make_feed_server("blank", "  "),
            make_feed_server("borrowed", "borrowed.example", group_id="t2"),
        ],
    )
    new_server = ("t1", "new", "new.example", 0, None)
    assert bag(legacy) == Counter([new_server, ("t1", "old", "old.example", 0, "L")])
    assert bag(corrected) == Counter([new_server])


def test_legacy_skips_addon_domains_when_hub_has_empty_fqdn(both_rules):
    legacy, corrected = both_rules(
        feed_a.ADDON_DOMAINS,
        hub_domain=[hub_domain(1, "")],
        a_user_products=[make_addon("u", "New.example"), make_addon("u", None)],
    )
    assert (legacy.count(), values(corrected, "fqdn")) == (0, Counter(["new.example"]))


def test_legacy_reinserts_null_fqdn_for_accounts_without_domain(both_rules):
    legacy, corrected = both_rules(
        feed_a.BASE_DOMAINS,
        hub_domain=[hub_domain(1, None)],
        a_users=[account("u"), account("v", domain="")],
    )
    assert (values(legacy, "fqdn"), corrected.count()) == (Counter([None]), 0)


def test_legacy_merge_applies_only_updates_from_run_date(both_rules):
    timestamps = {
        "today": TODAY,
        "yesterday": YESTERDAY,
        "as loaded": LONG_AGO,
        "undated": None,
    }
    legacy, corrected = both_rules(
        feed_a.CUSTOMERS,
        hub_customer=[
            hub_customer(i, name) for i, name in enumerate([*timestamps, "closed"])
        ],
        a_users=[
            account(name, upd_stamp=timestamp) for name, timestamp in timestamps.items()
        ]
        + [account("closed", acct_status="D"), account(None)]
        + [account("New", upd_stamp=LONG_AGO)] * 2,
    )
    for merge, expected_updates, expected_inserts in (
        (legacy, ["today"], ["new", "new", None]),
        (corrected, ["today", "yesterday"], ["new"]),
    ):
        changed_df = merge.applied().filter("action <> 'keep'")
        assert values(changed_df, "customer_userid") == Counter(expected_updates)
        assert values(merge.inserts(), "customer_userid") == Counter(expected_inserts)


def test_legacy_relinks_plan_without_server_and_drops_addon_for_uppercase_userid(
    both_rules,
):
    legacy, corrected = both_rules(
        feed_a.PRODUCT_LINKS,
        hub_catalog=PRODUCTS,
        hub_customer=[hub_customer(7, "w7")],
        hub_links=[{"kind": "cust_prod", "customer_id": 7, "product_id": 1}],
        a_users=[account("W7", wserver="unknown")],
        a_user_products=[make_addon("W7", "w7.example")],
    )
    assert (bag(legacy), bag(corrected)) == (
        Counter([(7, 1, None)]),
        Counter([(7, 2, None)]),
    )


def test_legacy_addon_requires_account_with_active_or_missing_status(both_rules):
    statuses = {"null": None, "empty": "", "closed": "D"}
    users = [*statuses, "missing"]
    legacy, _ = both_rules(
        feed_a.PRODUCT_LINKS,
        hub_catalog=PRODUCTS,
        hub_customer=[hub_customer(i, name) for i, name in enumerate(users)],
        a_users=[
            account(name, acct_status=status) for name, status in statuses.items()
        ],
        a_user_products=[make_addon(name, None) for name in users],
    )
    assert values(legacy, "customer_id") == Counter([0, 1])


def test_legacy_duplicates_server_per_distinct_ip(both_rules):
    server = {
        "feed": "b",
        "server": "Node",
        "domain": "shared.example.net",
        "segment": "mssql",
    }
    legacy, corrected = both_rules(
        feed_b.SERVERS,
        feed_servers=[server | {"ip": ip} for ip in ("192.0.2.1", None, None)],
    )
    assert bag(legacy) == Counter([("feed_b", "node", "Node", 1, "SS")] * 2)
    assert bag(corrected) == Counter([("feed_b", "node", "node", 1, "W")])


def test_legacy_skips_customer_whose_userid_exists_in_another_tenant(both_rules):
    legacy, corrected = both_rules(
        feed_b.CUSTOMERS,
        hub_customer=[hub_customer(1, "w1")],
        b_customers=[
            client("W1"),
            client("house"),
            *[client("000000017", channel="retail")] * 2,
        ],
    )
    columns = "customer_userid", "id_channel"
    assert bag(legacy, *columns) == Counter([("000000017", "oem")] * 2)
    assert bag(corrected, *columns) == Counter([("000000017", "oem"), ("w1", "na")])


def test_legacy_reinserts_mixed_case_holding_domain_without_linking_it(both_rules):
    tables = {
        "hub_domain": [hub_domain(5, "web1.example")],
        "hub_customer": [hub_customer(1, "c", export_group_id="feed_b")],
        "b_customers": [client("c")],
        "b_holdings": [make_holding("c", "Web1.example")],
    }
    legacy, corrected = both_rules(feed_b.DOMAINS, **tables)
    assert (values(legacy, "fqdn"), corrected.count()) == (Counter(["web1.example"]), 0)
    legacy, corrected = both_rules(feed_b.DOMAIN_LINKS, **tables)
    assert (legacy.count(), bag(corrected)) == (0, Counter([(1, 5)]))


def test_scan_uses_status_filter_pushdown_and_column_pruning(both_rules):
    plan = get_physical_plan(both_rules(feed_a.BASE_DOMAINS)[0])
    assert "EqualTo(acct_status,A)" in plan
    assert "ReadSchema: struct<domain:string,acct_status:string>" in plan
