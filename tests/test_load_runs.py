"""End-to-end load tests: ID assignment, quarantine, failure, resumption and rollback."""

from dataclasses import replace

import pytest
from hubweave.plans import feed_a, sql
from hubweave.plans.catch_up import backfill_missed_updates
from hubweave.plans.drills import hub_load_keep_going
from hubweave.quality.hub_audit import hub_compact_duplicates, hub_duplicate_keys
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import Hub
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_sample_data_dir,
    session_settings,
    values,
)


def test_small_daily_merge_uses_broadcast_join_without_shuffle(spark):
    data_dir = get_sample_data_dir("sf0.1")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        feeds = Feeds.from_folder(spark, data_dir)
        hub = Hub.from_folder(spark, data_dir)
        plan = get_physical_plan(feed_a.customer_merge(feeds, hub).applied())
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_downstream_steps_run_without_failed_step_output(spark, messy_dir):
    audit_df = hub_load_keep_going(spark, messy_dir)
    assert_matches_sql(audit_df.drop("error"), messy_dir, sql.LOAD_WITHOUT_CUSTOMERS)
    assert all(bool(row.error) != row.ok for row in audit_df.collect())
