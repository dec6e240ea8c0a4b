"""Export and import jobs that treat the source tables as a database of four schemas.

The jobs run in the scratch folder and return table statistics computed at the destination.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.codes import first_match
from hubweave.operators.rows import union_all
from hubweave.operators.versions import diff_states
from hubweave.session import SimulatedCrash, run_in_parallel
from hubweave.settings import DEFAULT_RUN_TIME
from hubweave.sources.feeds import ACCOUNT_KEY
from hubweave.sources.files import resolve_output_folder, create_scratch_folder
from hubweave.sources.schemas import scan_table
from hubweave.sources.store import TableStore, open_store
from hubweave.transfer.exports import (
    ExportFolder,
    VersioningSpec,
    get_tables_as_of,
    export_with_retention,
)
from hubweave.transfer.imports import ImportSelection, import_snapshot, preview_import
from hubweave.transfer.logs import compute_table_stats, write_log

SCHEMAS = {
    "feed_a": ("a_users", "a_user_products"),
    "feed_b": ("b_customers", "b_accounts", "b_holdings"),
    "lookup": ("feed_servers", "gl_ref", "partners"),
    "hub": ("hub_customer", "hub_domain", "hub_catalog", "hub_links"),
}

ACCOUNTS = "feed_a.a_users"
VERSIONED = {ACCOUNTS: VersioningSpec(ACCOUNT_KEY, "upd_stamp")}

MID_JANUARY = datetime(2024, 1, 15)
YEAR_END = datetime(2023, 12, 31)

# At the third backup, the first is just outside the retention period and the second just inside.
BACKUP_TIMES = (datetime(2024, 1, 22, 12), datetime(2024, 1, 22, 13), DEFAULT_RUN_TIME)


def read_source_tables(
    spark: SparkSession, data_dir: str, *schemas: str
) -> dict[str, DataFrame]:
    """Return the delivered tables of the given schemas, or of all, named `schema.table`."""
    return {
        f"{schema}.{table}": scan_table(spark, data_dir, table)
        for schema in schemas or SCHEMAS
        for table in SCHEMAS[schema]
    }


def schema_export_with_retention(
    spark: SparkSession,
    data_dir: str,
    schema: str = "feed_b",
    folder: str | None = None,
    run_times: Sequence[datetime] = BACKUP_TIMES,
) -> DataFrame:
    """Back up one schema at each of `run_times`, and return statistics for the retained snapshots.

    Each snapshot's `retention.log` lists the older snapshots its run removed or marked as expired.
    """
    tables = read_source_tables(spark, data_dir, schema)
    exports = ExportFolder(resolve_output_folder(spark, folder, "exports"))
    for run_time in run_times:
        export_with_retention(tables, schema, exports, run_time)
    return union_all(
        compute_table_stats(snapshot.read_all()).select(
            F.lit(snapshot.folder.name).alias("snapshot"), "*"
        )
        for snapshot in exports.snapshots(schema)
    ).drop("schema_name")


def full_export_and_import(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export and import the whole database, writing an import preview next to the export log."""
    snapshot = _create_full_snapshot(spark, data_dir)
    target = open_store(spark, target_dir, "target")
    write_log(snapshot.folder, "import_preview.log", preview_import(snapshot))
    import_snapshot(snapshot, target)
    return compute_table_stats(target.read_all())


def import_schema_list(
    spark: SparkSession, data_dir: str, schemas: Sequence[str] = ("FEED_A", "LOOKUP")
) -> DataFrame:
    """Export the whole database, and import only the listed schemas into an empty target."""
    target = TableStore(create_scratch_folder(spark, "target"))
    import_snapshot(
        _create_full_snapshot(spark, data_dir), target, ImportSelection(schemas)
    )
    return compute_table_stats(target.read_all())


def import_resume_after_stall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before a hub import commits its last table, then resume the import."""
    exports = ExportFolder(create_scratch_folder(spark, "exports"))
    snapshot = exports.export_schema(
        read_source_tables(spark, data_dir, "hub"), "hub", DEFAULT_RUN_TIME
    )
    folder = create_scratch_folder(spark, "target")

    def crash_on_last_table(table_name: str) -> None:
        if table_name == "hub.hub_links":
            raise SimulatedCrash

    with suppress(SimulatedCrash):
        import_snapshot(snapshot, TableStore(folder), before_commit=crash_on_last_table)
    target = TableStore(folder)
    attempts = import_snapshot(TableStore(snapshot.folder), target)

    qualified_name = F.concat_ws(".", "schema_name", "table_name")
    attempt = first_match(
        (qualified_name == table, number) for table, number in attempts.items()
    )
    return compute_table_stats(target.read_all()).select(
        "table_name", attempt.alias("attempt"), "row_count", "null_cells", "text_chars"
    )


def export_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = MID_JANUARY,
    folder: str | None = None,
) -> DataFrame:
    """Export a point-in-time snapshot of feed A's accounts as of `moment`, and read it back."""
    tables = get_tables_as_of(
        {ACCOUNTS: scan_table(spark, data_dir, "a_users")}, VERSIONED, moment
    )
    exports = ExportFolder(resolve_output_folder(spark, folder, "exports"))
    return exports.export_schema(tables, "feed_a", moment).read(ACCOUNTS)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = YEAR_END,
    new: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the accounts as of two timestamps, and return the accounts that differ."""
    states = run_in_parallel(
        spark, [partial(export_as_of, spark, data_dir, as_of) for as_of in (old, new)]
    )
    return diff_states(*states, ACCOUNT_KEY, "upd_stamp")


def clone_empty_table(
    spark: SparkSession, data_dir: str, table: str = "partners"
) -> DataFrame:
    """Create an empty clone named `<table>_test`, and return its stored schema and row count."""
    store = TableStore(create_scratch_folder(spark, "clone"))
    name = f"scratch.{table}_test"
    store.create_like(name, scan_table(spark, data_dir, table))
    clone = TableStore(store.folder).read(name)
    columns = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(column).alias("column_name"),
            F.lit(data_type).alias("data_type"),
        )
        for ordinal, (column, data_type) in enumerate(clone.dtypes, start=1)
    ]
    count_df = clone.agg(F.count("*").alias("row_count"))
    return count_df.select(F.inline(F.array(*columns)), "row_count")


def _create_full_snapshot(spark: SparkSession, data_dir: str) -> TableStore:
    """Export every schema, and reopen the snapshot from storage as a separate import job would."""
    exports = ExportFolder(create_scratch_folder(spark, "exports"))
    return TableStore(
        exports.export_full(
            read_source_tables(spark, data_dir), DEFAULT_RUN_TIME
        ).folder
    )
