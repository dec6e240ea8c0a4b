"""Check that the customer merge does not recompute its source."""

from collections import Counter

from pyspark.sql import functions as F

from hubweave.operators.merge import Merge
from hubweave.plans import feed_a, sql
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import Hub
from tests.samples import PARTNER_HIERARCHY, account, hub_customer
from tests.support import session_settings, count_table_reads, values


def make_edge_case_accounts(deliver):
    """Write 3,000 changed customers (one duplicated), a duplicated new one and two missing keys."""
    userids = [f"u{i}" for i in range(3000)]
    return deliver(
        partners=PARTNER_HIERARCHY,
        hub_customer=[
            hub_customer(i, userid) for i, userid in enumerate([*userids, None])
        ],
        a_users=[
            account(userid) for userid in [*userids, "u0", "new", "NEW", None, ""]
        ],
    )


def test_daily_updates_scan_accounts_once(spark, deliver, small_catalogs_only):
    data_dir = make_edge_case_accounts(deliver)
    merge = feed_a.customer_merge(
        Feeds.from_folder(spark, data_dir), Hub.open(spark, data_dir)
    )
    action_counts, read_counts = count_table_reads(
        spark, lambda: values(merge.applied(), "action")
    )
    assert read_counts["a_users"] == 1
    assert action_counts == {"update": 2999, "conflict": 1, "keep": 1}


def test_skewed_target_key_is_spread_across_partitions(spark, as_if_large):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    target_df = (
        spark.range(6000).select(skewed_key, "id", F.lit(1)).toDF("k", "v", "loaded")
    )
    source_df = (
        spark.range(6000).select("id", -F.col("id"), F.lit(2)).toDF("k", "v", "changed")
    )
    merged_df = Merge(target_df, source_df, ["k"], ["v"], "changed", "loaded").applied()
    rows = merged_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 6000 and all(row.v == -row.k for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 0.25 * len(rows)
