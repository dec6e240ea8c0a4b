"""Operational CLI commands. They use persistent storage and have no default run time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hubweave.functions.units import GIB
from hubweave.operators.skew import sort_balanced
from hubweave.plans.feed_loads import ALL_STEPS, feeds_by_step, working_hub
from hubweave.plans.load import load_hub, read_audit
from hubweave.plans.runs import Progress, run_name
from hubweave.plans.steps import LoadOptions
from hubweave.reports import storage
from hubweave.settings import DEFAULT_CODES, FeedBCodes
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder
from hubweave.sources.listing import build_file_inventory
from hubweave.sources.remote import RemoteDatabase
from hubweave.sources.store import open_store, publish_table
from hubweave.streaming import customers, domains, holdings, monitors
from hubweave.streaming.landing import run_available_now, read_landing
from hubweave.transfer.database import VERSIONED, read_source_tables
from hubweave.transfer.exports import (
    FULL_EXPORT,
    RETENTION_DAYS,
    ExportFolder,
    get_tables_as_of,
    write_retention_log,
)
from hubweave.transfer.imports import (
    ImportSelection,
    import_snapshot,
    preview_import,
    replace_schemas,
)


def load(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str,
    run_time: datetime,
    feeds: Sequence[str] = ("a", "b"),
    codes: FeedBCodes = DEFAULT_CODES,
    corrected: bool = False,
    set_aside_nameless: bool = True,
    strict: bool = False,
    keep_going: bool = False,
    databases: Sequence[RemoteDatabase] = (),
) -> DataFrame:
    """Load feeds into the stored hub. Reuse an interrupted run's run time to resume it.

    Tables configured for a database are read from that database instead of `data_dir`. A load that
    continues past a failed step still raises an error at the end, so failures are never silent.
    """
    if unknown_feeds := set(feeds) - {step.feed for step in ALL_STEPS}:
        raise ValueError(f"there is no feed {', '.join(sorted(unknown_feeds))}")
    steps = [step for step in ALL_STEPS if step.feed in feeds]
    options = LoadOptions(
        run_time, codes, corrected, set_aside_nameless, strict, keep_going
    )
    sources = feeds_by_step(spark, data_dir, databases)
    store = working_hub(spark, data_dir, hub_dir)
    audit_df = load_hub(store, sources, steps, options)
    completed = Progress.of(store, run_name(options)).done
    if failed := [step.name for step in steps if step.name not in completed]:
        raise RuntimeError(
            f"{len(failed)} of {len(steps)} steps failed: {', '.join(failed)}"
        )
    return _format_log_entries(audit_df)


def audit(spark: SparkSession, hub_dir: str) -> DataFrame:
    """Show the audit log of all steps attempted on the stored hub."""
    return _format_log_entries(read_audit(open_store(spark, hub_dir)))


def export(
    spark: SparkSession,
    source: str,
    folder: str,
    run_time: datetime,
    schema: str | None = None,
    moment: datetime | None = None,
    compression: str = "gzip",
    retention_days: int | None = None,
) -> list[str]:
    """Export one or all schemas of a store or source folder, optionally as of a point in time."""
    tables = open_store(spark, source).read_all()
    tables = tables or read_source_tables(spark, source, *([schema] if schema else []))
    if moment:
        tables = get_tables_as_of(tables, VERSIONED, moment)
    export_folder = ExportFolder(Folder(spark, folder))
    if schema:
        snapshot = export_folder.export_schema(tables, schema, run_time, compression)
    else:
        snapshot = export_folder.export_full(tables, run_time, compression)

    lines = [f"exported {snapshot.folder.path}"]
    if retention_days is not None:
        expired = export_folder.expire(schema or FULL_EXPORT, run_time, retention_days)
        write_retention_log(snapshot, expired)
        lines += map(str, expired)
    return lines


def import_(
    spark: SparkSession,
    snapshot: str,
    target: str,
    schemas: Sequence[str] | None = None,
    remap: Sequence[str] = (),
    exclude: Sequence[str] = (),
    replace: bool = False,
    preview: bool = False,
) -> list[str]:
    """Import a snapshot into a store. --remap takes old:new; --replace restores whole schemas."""
    source = open_store(spark, snapshot)
    selection = ImportSelection(
        schemas, dict(pair.split(":") for pair in remap), exclude
    )
    import_plan = preview_import(source, selection)
    if not preview:
        import_fn = replace_schemas if replace else import_snapshot
        import_fn(source, open_store(spark, target), selection)
    return [
        f"{name} ({table.columns}): {table.rows} rows"
        for name, table in import_plan.items()
    ]


def rewrite(
    spark: SparkSession, store: str, table: str, sort_by: Sequence[str] = ()
) -> None:
    """Compact the small parts that loads and streams have appended to a table into a single part.

    Sorting by a stream's lookup key lets small micro-batches skip most of the table's data.
    """
    df = open_store(spark, store).read(table)
    publish_table(sort_balanced(df, sort_by) if sort_by else df, table, store)


def space_usage(
    spark: SparkSession, areas: Sequence[str], quota_gib: int = 20
) -> DataFrame:
    """Show storage usage and quota for each of the given folders."""
    files_df = build_file_inventory(spark, {area: area for area in areas})
    return storage.space_usage(files_df, default_quota=quota_gib * GIB)


def expired_files(
    spark: SparkSession,
    areas: Sequence[str],
    run_time: datetime,
    patterns: Sequence[str] = storage.EXPORT_FILE_PATTERNS,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """List the files in the given folders that are past retention. Nothing is deleted."""
    files_df = build_file_inventory(spark, {area: area for area in areas})
    return storage.expired_files(files_df, run_time, patterns, days)


def unused_folders(spark: SparkSession, store: str) -> list[str]:
    """List a store's orphaned folders, which no table references. Nothing is deleted."""
    return open_store(spark, store).unused_folders()


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    landing: str,
    target: str,
    run_time: datetime,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Stream a landing folder's available files and stop, or run at an interval like '1 minute'.

    The customers, addon-domains and held-domains jobs use the stored hub as their target. The
    holdings, zero-prices and daily-changes jobs each need a dedicated target folder.
    """
    feeds = Feeds.from_folder(spark, data_dir)
    store = open_store(spark, target)
    if job in ("customers", "addon-domains", "held-domains"):
        store = working_hub(spark, data_dir, target)

    def read_stream(table: str) -> DataFrame:
        return read_landing(Folder(spark, landing), table, files_per_batch)

    writer: DataStreamWriter
    match job:
        case "customers":
            writer = customers.customer_stream(
                read_stream("a_users"), feeds, store, run_time
            )
        case "addon-domains":
            writer = domains.addon_domain_stream(
                read_stream("a_user_products"), feeds, store
            )
        case "held-domains":
            writer = domains.held_domain_stream(read_stream("b_holdings"), feeds, store)
        case "holdings":
            input_streams = read_stream("b_holdings"), read_stream("b_accounts")
            writer = holdings.holding_account_stream(*input_streams, store)
        case "zero-prices":
            writer = monitors.zero_price_stream(
                read_stream("a_users"), feeds, store.folder
            )
        case "daily-changes":
            writer = monitors.daily_change_stream(read_stream("a_users"), store)
        case _:
            raise ValueError(f"there is no stream {job!r}")
    if interval:
        writer.trigger(processingTime=interval).start().awaitTermination()
    else:
        run_available_now(writer)


def _format_log_entries(audit_df: DataFrame) -> DataFrame:
    return audit_df.orderBy("version").drop("version", "added_parts")
