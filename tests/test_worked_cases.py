"""Check jobs against hand-computed results on small synthetic inputs, using large-table plans."""

from collections import Counter
from datetime import datetime

import pytest

from hubweave.identity import clusters, matching
from hubweave.plans import single_steps
from hubweave.quality import feed_checks, hub_audit, reconciliation
from hubweave.reports import accounts, estate, prices
from tests.samples import (
    CATALOG,
    LONG_AGO,
    PARTNER_HIERARCHY,
    YESTERDAY,
    account,
    make_account_holding,
    make_addon,
    make_b_account,
    catalog_entry,
    client,
    domain_link,
    make_holding,
    hub_customer,
    hub_domain,
    make_hub_product,
    make_hub_server,
    partner,
    price,
    product_domain_link,
    make_product_link,
)
from tests.support import assert_scalable, bag, before_each_write


@pytest.fixture
def run(spark, deliver, as_if_large):
    """Run a job on the given tables, assert every query plan is scalable, and return its rows."""

    def run_job(job, **tables):
        with before_each_write(assert_scalable):
            return bag(assert_scalable(job(spark, deliver(**tables))))

    return run_job


def in_feed_b(customer_id, userid):
    return hub_customer(customer_id, userid, export_group_id="feed_b")


def test_both_feeds_load_only_new_active_products(run):
    tables = {
        "hub_catalog": [make_hub_product(1, "web")],
        "gl_ref": [
            catalog_entry("WEB", "Known", None),
            catalog_entry("Mail", "Box", None) | {"product_name": "Small Box"},
            catalog_entry("MAIL", "BOX", None)
            | {"product_name": "", "export_group_id": "t2"},
            catalog_entry("Old", "Withdrawn", None) | {"status_rec": "I"},
            catalog_entry("", "No code", None),
        ],
    }
    mail_product = "null", "mail", "box", "null"
    expected_with_names = Counter([(*mail_product, "small box"), (*mail_product, None)])
    assert run(single_steps.a_load_products, **tables) == expected_with_names
    assert run(single_steps.b_load_products, **tables) == Counter([mail_product])


def test_feed_a_product_domain_link_requires_customer_to_hold_domain_product(run):
    links = run(
        single_steps.a_link_product_domains,
        hub_customer=[hub_customer(1, "u"), hub_customer(2, "holds nothing")],
        hub_domain=[
            hub_domain(10, "new"),
            hub_domain(11, "linked"),
            hub_domain(12, "other"),
        ],
        hub_catalog=[
            make_hub_product(20, "domreg", "domain name"),
            make_hub_product(21, "web", "web plan"),
        ],
        hub_links=[
            make_product_link(1, 20, 5),
            make_product_link(1, 21),
            product_domain_link(1, 11, 20),
        ],
        a_user_products=[
            *[make_addon("u", "new")] * 2,
            make_addon("u", "linked"),
            make_addon("u", "OTHER"),
            make_addon("U", "other"),
            make_addon("u", "other", acct_code="Web"),
            make_addon("u", "other", status_rec="I"),
            make_addon("holds nothing", "other"),
        ],
        a_users=[account("u", domain="other")],
    )
    assert links == Counter([(1, 10, 20)])


def test_feed_b_links_products_to_owners_of_active_accounts(run):
    links = run(
        single_steps.b_link_products,
        gl_ref=CATALOG,
        hub_customer=[in_feed_b(1, "c"), in_feed_b(2, "d"), hub_customer(3, "c")],
        hub_catalog=[
            make_hub_product(20, "web"),
            make_hub_product(21, "domreg"),
            make_hub_server(30, "node"),
        ],
        hub_links=[make_product_link(1, 21, 99)],
        b_accounts=[
            make_b_account(1, "C", "NODE"),
            make_b_account(1, "C", "unknown"),
            make_b_account(2, "d", status="X"),
            make_b_account(3, "d"),
        ],
        b_holdings=[
            make_account_holding(1, customer="ignored", status="X"),
            make_account_holding(1, product="DomReg"),
            make_account_holding(2),
            make_account_holding(3, segment="linuxmon"),
            make_account_holding(3, segment="a test"),
            make_account_holding(3, prod_version=2),
            make_account_holding(3, status_history=["X"]),
        ],
    )
    assert links == Counter([(1, 20, 30), (1, 20, None)])


def test_feed_b_product_domain_link_requires_existing_product_and_domain_links(run):
    links = run(
        single_steps.b_link_product_domains,
        b_customers=[client("c"), client("ended", status="X")],
        hub_customer=[in_feed_b(1, "c"), in_feed_b(2, "ended")],
        hub_domain=[hub_domain(10, "linked"), hub_domain(11, "unlinked")],
        hub_catalog=[make_hub_product(20, "domregvps"), make_hub_product(21, "domreg")],
        hub_links=[
            link
            for i in (1, 2)
            for link in (make_product_link(i, 20), domain_link(i, 10))
        ],
        b_holdings=[
            make_holding("c", "linked", product="DomRegVps"),
            make_holding("c", "unlinked", product="DomRegVps"),
            make_holding("c", "linked", product="DomReg"),
            make_holding("ended", "linked", product="DomRegVps"),
        ],
    )
    assert links == Counter([(1, 10, 20)])


PRICING_TABLES = {
    "partners": [
        *PARTNER_HIERARCHY,
        partner("dealer", dealerid="R0", ppid=2),
        partner("subchannel", ppid=2, id_channel="Enduser"),
        price("Web", 10),
        price("Web", 12),
        price("Free", 0),
        price("Open", None),
        price("Web", 12) | {"ppid": 2},
    ],
    "a_users": [
        *[account("u")] * 2,
        account("v", plancode="Free"),
        account("w", plancode="Open"),
        account("x", reseller="R0"),
        account("", reseller="R0"),
        account("replaced", reseller="R0", status="I"),
    ],
}


def test_revenue_counts_each_subscription_once_at_its_highest_price(run):
    assert run(prices.revenue_by_channel, **PRICING_TABLES) == Counter(
        [
            ("channel", "t1", "retail", 2, 1, 12),
            ("channel", "t1", "enduser", 1, 0, 12),
            ("tenant", "t1", None, 3, 1, 24),
            ("all", None, None, 3, 1, 24),
        ]
    )


def test_resellers_with_equal_revenue_rank_by_name(run):
    ranking = run(prices.top_resellers_by_revenue, **PRICING_TABLES)
    assert ranking == Counter([("t1", 1, "R0", 1, 12), ("t1", 2, "R1", 2, 12)])


def test_plan_requires_exactly_one_price_and_zero_is_valid(run):
    assert run(feed_checks.plan_pricing_gaps, **PRICING_TABLES) == Counter(
        [("t1", "R1", "Web", "ambiguous", 2, 1), ("t1", "R1", "Open", "unpriced", 0, 1)]
    )


def test_flags_accounts_in_forbidden_channel(run):
    findings = run(feed_checks.check_forbidden_channel, **PRICING_TABLES)
    assert {row[:3] for row in findings} == {("t1", "x", "R0"), ("t1", None, "R0")}
    assert findings.total() == 2 and all("Enduser" in row[3] for row in findings)


SALES_ATTRIBUTES = {
    "status": "A",
    "id_channel": "retail",
    "id_subchannel": "shop",
    "reseller": "r1",
}
CUSTOMER_MERGE_TABLES = {
    "partners": PARTNER_HIERARCHY,
    "hub_customer": [
        hub_customer(
            1, "moved", company="same", city="oslo", fax="", **SALES_ATTRIBUTES
        ),
        hub_customer(2, "torn"),
        hub_customer(3, "earlier"),
    ],
    "a_users": [
        account("Moved", company="SAME", zip="Z1"),
        *[account("torn", company="X")] * 2,
        account("torn", company="Y"),
        *[account("earlier", company="X", upd_stamp=YESTERDAY)] * 2,
        *(account(userid) for userid in ("new", "NEW", "once", None, None)),
    ],
}


def test_change_log_includes_only_changed_values(run):
    assert run(accounts.customer_change_log, **CUSTOMER_MERGE_TABLES) == Counter(
        [(1, "city", "oslo", None, "01/30/2024"), (1, "zip", None, "Z1", "01/30/2024")]
    )


def test_detects_update_conflicts_and_duplicate_inserts(run):
    assert run(reconciliation.merge_conflict_check, **CUSTOMER_MERGE_TABLES) == Counter(
        [
            ("update_conflict", "torn", "t1", 2, 3, 2),
            ("double_insert", "new", "t1", None, 2, 1),
        ]
    )


def test_reconciliation_reports_customer_mismatches_between_hub_and_feeds(run):
    findings = run(
        reconciliation.hub_source_reconciliation,
        a_users=[
            account("Fine"),
            *[account("closed", acct_status="D")] * 2,
            account(None),
        ],
        b_customers=[
            client("New"),
            client("house"),
            client("never loaded", status="X"),
        ],
        hub_customer=[
            *(
                hub_customer(i, name)
                for i, name in enumerate(["fine", "closed", "gone", "gone"])
            ),
            hub_customer(9, ""),
        ],
    )
    assert findings == Counter(
        [
            ("new", "feed_b", "missing_in_hub", 0, 1),
            ("closed", "t1", "ended_at_source", 1, 2),
            ("gone", "t1", "missing_at_source", 2, 0),
        ]
    )


DOMAIN_OWNERSHIP_TABLES = {
    "hub_customer": [hub_customer(1, "u"), in_feed_b(2, "c")],
    "hub_domain": [
        hub_domain(i, name) for i, name in enumerate(["lost", "both", "held", "ended"])
    ],
    "hub_links": [
        domain_link(2, 2),
        *(domain_link(1, domain_id) for domain_id in (2, 3, 3, 9)),
    ],
    "a_users": [account("U", domain="both"), account("u", domain="ended", status="I")],
    "a_user_products": [
        *(make_addon("u", name) for name in ("LOST", "both", "Held")),
        make_addon("u", "label", acct_code="Web"),
    ],
    "b_holdings": [
        make_holding("C", "HELD"),
        make_holding("c", "cancelled", status="X"),
    ],
    "gl_ref": CATALOG,
}


def test_case_mismatch_is_reported_only_if_link_has_no_other_source(run):
    assert run(reconciliation.links_lost_to_case, **DOMAIN_OWNERSHIP_TABLES) == Counter(
        [(1, 0, "lost")]
    )


def test_link_is_stale_if_it_matches_only_superseded_rows(run):
    stale_links = run(reconciliation.stale_domain_links, **DOMAIN_OWNERSHIP_TABLES)
    assert stale_links == Counter([(1, 3, "u", "t1", "ended")])


def test_domain_inventory_flags_presence_in_each_source(run):
    assert run(estate.domain_inventory, **DOMAIN_OWNERSHIP_TABLES) == Counter(
        [
            ("lost", False, True, False, True),
            ("both", True, True, False, True),
            ("held", False, True, True, True),
            ("ended", True, False, False, True),
        ]
    )


CUSTOMER_ASSET_TABLES = {
    "hub_customer": [hub_customer(1, "u"), in_feed_b(2, "c"), hub_customer(3, "idle")],
    "hub_domain": [hub_domain(10 + i, name) for i, name in enumerate("bbaz")],
    "hub_catalog": [
        *(
            make_hub_product(20 + i, name)
            for i, name in enumerate(["web", "web", "mail", "unsold"])
        ),
        *(
            make_hub_server(30 + i, name)
            for i, name in enumerate(["x", "x", "y", "spare"])
        ),
    ],
    "hub_links": [
        *(
            make_product_link(1, 20, 30),
            make_product_link(1, 21, 31),
            make_product_link(1, 22, 20),
        ),
        *(make_product_link(2, 22, 31), make_product_link(2, 30, 32)),
        *(
            domain_link(1, 10),
            domain_link(2, 11),
            *[domain_link(1, 12)] * 2,
            domain_link(9, 12),
        ),
        *(product_domain_link(1, 10, 20), product_domain_link(2, 99, 20)),
    ],
}


def test_integrity_audit_reports_orphaned_and_duplicate_links(run):
    missing_reference_issues = "no_domain", "no_cust_prod", "no_customer_domain"
    assert run(hub_audit.hub_integrity_audit, **CUSTOMER_ASSET_TABLES) == Counter(
        [
            ("cust_prod", 1, 22, 20, None, "no_server", 1),
            ("cust_prod", 2, 30, 32, None, "no_product", 1),
            ("customer_domain", 1, None, None, 12, "repeated", 2),
            ("customer_domain", 9, None, None, 12, "no_customer", 1),
            *(
                ("cust_prod_domain", 2, 20, None, 99, issue, 1)
                for issue in missing_reference_issues
            ),
        ]
    )


def test_customer_overview_counts_distinct_names_not_ids(run):
    assert run(estate.hub_customer_overview, **CUSTOMER_ASSET_TABLES) == Counter(
        [
            (1, "u", "t1", 2, 1, 2, "mail,web", "a"),
            (2, "c", "feed_b", 1, 2, 1, "mail", "b"),
            (3, "idle", "t1", 0, 0, 0, None, None),
        ]
    )


def test_shared_domains_match_by_name_and_exclude_purged_customers(run):
    assert run(estate.shared_domains, **CUSTOMER_ASSET_TABLES) == Counter(
        [("b", 2, 1, True)]
    )


def test_servers_are_grouped_transitively_by_shared_customers(run):
    assert run(clusters.server_move_groups, **CUSTOMER_ASSET_TABLES) == Counter(
        [(30, 30, 3, 2), (31, 30, 3, 2), (32, 30, 3, 2), (33, 33, 1, 0)]
    )


def test_reports_unlinked_entities_as_unused(run):
    assert run(hub_audit.hub_unused_entities, **CUSTOMER_ASSET_TABLES) == Counter(
        [
            ("customer", 3, "idle"),
            ("domain", 13, "z"),
            ("product", 23, "unsold"),
            ("server", 33, "spare"),
        ]
    )


def test_customers_match_on_normalized_email_or_phone(run):
    matches = run(
        matching.cross_feed_customer_matches,
        a_users=[
            account("u", email=" A@example.test", phone="555-0100"),
            account("unusable", email="none", phone="123456"),
            account("replaced", email="a@example.test", status="I"),
        ],
        b_customers=[
            client("both", email="a@EXAMPLE.test", status="X"),
            client("both", phone="(555) 0100"),
            client("phone", phone="5550100"),
            client("unusable", email="none", phone="123456"),
        ],
    )
    assert matches == Counter(
        [("u", "t1", "both", True, True), ("u", "t1", "phone", False, True)]
    )


def test_golden_record_uses_latest_non_empty_value_per_column(run):
    later_timestamp = datetime(2023, 6, 1)
    records = run(
        clusters.golden_customer_records,
        hub_customer=[
            hub_customer(
                1, "a", email="A@example.test", company="x", country="no", ins_dt=None
            ),
            hub_customer(
                2, "b", email="a@example.test", phone="555 0100", company="early"
            ),
            hub_customer(
                3, "c", phone="555-0100", company="tied", ins_dt=later_timestamp
            ),
            in_feed_b(4, "d")
            | {"phone": "5550100", "company": "", "ins_dt": later_timestamp},
            hub_customer(5, "alone", email="b@example.test"),
        ],
    )
    assert records == Counter(
        [(1, 4, 2, LONG_AGO, "tied", "a@example.test", "5550100", "no")]
    )
