"""Check that the link steps shuffle their largest inputs only once."""

from collections import Counter
from itertools import product

import pytest

from hubweave.plans.steps import (
    deduplicate_with_customer_id,
    find_new_links,
    resolve_customer_domains_once,
)
from hubweave.sources.hub import Hub
from tests.support import bag, create_df, count_shuffled_values

KEY_SCHEMA = "customer_userid string, export_group_id string"
IDS = range(200)


def key(customer_id):
    return f"user{customer_id}", f"tenant{customer_id % 10}"


@pytest.fixture
def hub(spark, deliver, as_if_large):
    columns = "customer_id", "customer_userid", "export_group_id"
    data_dir = deliver(
        hub_customer=[dict(zip(columns, (i, *key(i)), strict=True)) for i in IDS],
        hub_domain=[{"domain_id": i, "fqdn": f"{i}.example"} for i in IDS],
        hub_links=[
            {"kind": "customer_domain", "customer_id": i, "domain_id": i} for i in IDS
        ],
    )
    return Hub.from_folder(spark, data_dir)


def test_domain_names_are_shuffled_once(spark, hub):
    rows = [(*key(i), f"{i}.example", "DomReg") for i in (0, *IDS)]
    customer_domains_df = create_df(
        spark, f"{KEY_SCHEMA}, fqdn string, product string", rows
    )
    customers_df = hub.names("customer")
    resolved_df, shuffle_counts = count_shuffled_values(
        spark,
        lambda: resolve_customer_domains_once(
            "a", customer_domains_df, hub, customers_df
        ),
    )
    assert bag(resolved_df) == Counter((i, i, "DomReg") for i in IDS)
    assert shuffle_counts["fqdn"] == len(rows) + len(IDS)


def test_products_are_grouped_by_customer_and_shuffled_once(spark, hub):
    expected_links = list(product(IDS, [1, 2, 3], [None, 7]))
    rows = [(*key(customer_id), *ids) for customer_id, *ids in expected_links * 2]
    rows = create_df(
        spark, f"{KEY_SCHEMA}, product_id bigint, server_id bigint", rows
    ).coalesce(1)
    id_columns = ["product_id", "server_id"]
    links_df, shuffle_counts = count_shuffled_values(
        spark, lambda: deduplicate_with_customer_id(rows, hub, *id_columns)
    )
    assert bag(links_df, "customer_id", *id_columns) == Counter(expected_links)
    assert shuffle_counts["customer_userid"] == 2 * len(IDS)


def test_links_of_other_tenants_are_not_shuffled(spark, hub):
    candidates_df = create_df(
        spark, "customer_id bigint, domain_id bigint", [(10, 10), (10, 11)]
    )
    tenant_hub = hub.for_tenant("tenant0")
    links_df, shuffle_counts = count_shuffled_values(
        spark, lambda: find_new_links(candidates_df, tenant_hub, "customer_domain")
    )
    assert bag(links_df) == Counter([(10, 11)])
    assert 0 < shuffle_counts["domain_id"] < len(IDS) / 4
