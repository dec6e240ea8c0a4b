"""Recovery drills: simulate a crash, a step failure and a rollback on a scratch copy of the hub."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.operators.rows import compare_multisets, union_all
from hubweave.plans import feed_a, feed_b
from hubweave.plans.feed_loads import STEP_COLUMNS, UPSERT_COLUMNS, working_hub
from hubweave.plans.load import load_hub
from hubweave.plans.staging import StagedChanges
from hubweave.plans.steps import LoadOptions, Step
from hubweave.session import SimulatedCrash
from hubweave.settings import DEFAULT_RUN_TIME
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.hub import HUB_COLUMNS, HUB_SCHEMA, Hub, qualify_table_name
from hubweave.sources.store import TableStore
from hubweave.transfer.exports import ExportFolder
from hubweave.transfer.imports import restore_schema


def hub_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash feed A's load at the domain link step, rerun it twice, and return the audit log.

    Each attempt reopens the hub, so it sees only the state persisted by earlier attempts.
    """
    feeds = Feeds.from_folder(spark, data_dir)
    folder = working_hub(spark, data_dir).folder

    def inject_crash(step: Step, _staged: StagedChanges) -> None:
        if step is feed_a.DOMAIN_LINKS:
            raise SimulatedCrash

    with suppress(SimulatedCrash):
        load_hub(TableStore(folder), feeds, feed_a.STEPS, before_commit=inject_crash)
    load_hub(TableStore(folder), feeds, feed_a.STEPS)
    return load_hub(TableStore(folder), feeds, feed_a.STEPS).select(
        *UPSERT_COLUMNS, "attempt"
    )


def hub_load_keep_going(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail feed B's customer step after staging, continue the load, and return the audit log."""

    def inject_failure(step: Step, staged: StagedChanges) -> None:
        if step is feed_b.CUSTOMERS:
            raise OSError(
                f"drill: storage lost after {staged.rows_inserted} rows were written"
            )

    feeds = Feeds.from_folder(spark, data_dir)
    store = working_hub(spark, data_dir)
    audit = load_hub(
        store,
        feeds,
        feed_b.STEPS,
        LoadOptions(keep_going=True),
        before_commit=inject_failure,
    )
    return audit.select(*STEP_COLUMNS, "ok", "rows_inserted", "rows_after", "error")


def hub_rollback_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hub, load feed A, restore the export, and compare each table with the original."""
    store = working_hub(spark, data_dir)
    exports = ExportFolder(create_scratch_folder(spark, "exports"))
    snapshot = exports.export_schema(store.read_all(), HUB_SCHEMA, DEFAULT_RUN_TIME)
    load_hub(store, Feeds.from_folder(spark, data_dir), feed_a.STEPS)
    loaded_tables = store.tables
    restore_schema(snapshot, store, HUB_SCHEMA)

    original = Hub.from_folder(spark, data_dir)
    restored = Hub.from_store(store)
    return union_all(
        compare_multisets(original.stored(table), restored.stored(table)).select(
            F.lit(table).alias("target"),
            F.col("left_rows").alias("rows_before"),
            F.lit(loaded_tables[qualify_table_name(table)].rows)
            .cast("bigint")
            .alias("rows_loaded"),
            F.col("right_rows").alias("rows_restored"),
            F.col("different_rows").alias("rows_different"),
        )
        for table in HUB_COLUMNS
    )
