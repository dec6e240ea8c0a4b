"""Check that a resumed load either matches an uninterrupted run or is rejected."""

import os
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from hubweave import commands
from hubweave.plans.steps import LoadOptions
from hubweave.sources.hub import ENTITIES, LINK_ID_COLUMNS, Hub
from tests.samples import (
    CATALOG,
    PARTNER_HIERARCHY,
    account,
    make_account_holding,
    make_addon,
    make_b_account,
    client,
    make_holding,
)
from tests.support import bag, values, write_source_tables

LOAD_TIMESTAMP = datetime(2024, 2, 1)
CONTINUE_ON_ERROR_OPTIONS = LoadOptions(keep_going=True)

SERVER = {
    "export_group_id": "t1",
    "group_id": "t1",
    "fqdn": "node.example",
    "status_rec": "A",
}
TWO_FEED_TABLES = {
    "partners": PARTNER_HIERARCHY,
    "gl_ref": CATALOG,
    "feed_servers": [SERVER | {"server": "node", "feed": "a"}],
    "a_users": [account("hosted", wserver="node", domain="own"), account("serverless")],
    "a_user_products": [make_addon("hosted", "extra")],
    "b_customers": [client("c"), client("hosted")],
    "b_accounts": [make_b_account(1, "c", "node")],
    "b_holdings": [
        make_holding("c", "held"),
        make_account_holding(1, product="DomReg"),
    ],
}


def make_failing_check(failing_step):
    def check(step, _written):
        if step is failing_step:
            raise OSError("made-up failure")

    return check


def snapshot_without_ids(store):
    hub = Hub.from_store(store)
    links_df = hub.links
    for table, entity in ENTITIES.items():
        links_df = links_df.join(hub.names(table), entity.id, "left")
    return [
        bag(df.drop(*LINK_ID_COLUMNS)) for df in (links_df, *map(hub.stored, ENTITIES))
    ]


def test_other_feed_success_does_not_mask_failed_steps(spark, deliver, tmp_path):
    data_dir = deliver()
    hub_dir = str(tmp_path / "hub")
    Path(data_dir, "b_holdings.parquet").unlink()
    commands.load(spark, data_dir, hub_dir, LOAD_TIMESTAMP, ["a"])
    with pytest.raises(RuntimeError, match="4 of 7 steps failed: b_load_domains"):
        commands.load(spark, data_dir, hub_dir, LOAD_TIMESTAMP, ["b"], keep_going=True)
