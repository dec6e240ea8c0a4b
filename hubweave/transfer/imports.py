"""Import all or part of a snapshot into a store, optionally remapping or replacing schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from hubweave.session import JobPool, run_in_parallel
from hubweave.sources.store import TableMetadata, TableStore, get_schema_name
from hubweave.transfer.logs import write_log

LOG_FOLDER = "logs"


@dataclass(frozen=True)
class ImportSelection:
    """The snapshot tables to import and their target names. Matching is case-insensitive.

    Attributes:
        schemas: The schemas to import. Defaults to all.
        remap: Mapping from source to target schema names.
        exclude: Tables to skip, as `table` or `schema.table`. They are never read.
    """

    schemas: Collection[str] | None = None
    remap: Mapping[str, str] = field(default_factory=dict)
    exclude: Collection[str] = ()


ALL_TABLES = ImportSelection()


def preview_import(
    snapshot: TableStore, selection: ImportSelection = ALL_TABLES
) -> dict[str, TableMetadata]:
    """Return metadata for the tables that an import would create, without loading any data."""
    available = {get_schema_name(name).lower() for name in snapshot.tables}
    if not available:
        raise LookupError(f"{snapshot.folder.path} is not a finished snapshot")
    requested = (
        available
        if selection.schemas is None
        else {s.lower() for s in selection.schemas}
    )
    schema_map = {old.lower(): new for old, new in selection.remap.items()}
    excluded = {table.lower() for table in selection.exclude}
    if missing := (requested | schema_map.keys()) - available:
        raise LookupError(
            f"{snapshot.folder.path} has no schema {', '.join(sorted(missing))}"
        )

    plan = {}
    for name, metadata in sorted(snapshot.tables.items()):
        schema, table = name.split(".")
        if schema.lower() in requested and excluded.isdisjoint(
            {name.lower(), table.lower()}
        ):
            target_name = f"{schema_map.get(schema.lower(), schema)}.{table}"
            if target_name in plan:
                raise ValueError(f"two tables would be imported as {target_name}")
            plan[target_name] = metadata
    return plan


def import_snapshot(
    snapshot: TableStore,
    target: TableStore,
    selection: ImportSelection = ALL_TABLES,
    before_commit: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Import the selected tables into `target`, and return the attempt number that committed each.

    Tables are copied in parallel and committed individually, so retrying an interrupted import
    loads only the missing tables. Raises if a target table already exists from another source.

    Args:
        before_commit: Called with each table's name once it is staged. Raise to abort the import.
    """
    plan = preview_import(snapshot, selection)
    source = snapshot.folder.path
    marker_keys = {name: f"{name} imported from {source}" for name in plan}
    completed = {
        name: target.marks[key]
        for name, key in marker_keys.items()
        if key in target.marks
    }
    if conflicts := (plan.keys() & target.tables.keys()) - completed.keys():
        raise FileExistsError(
            f"{target.folder.path} already has {', '.join(sorted(conflicts))}"
        )

    attempt = max(completed.values(), default=0) + 1
    with JobPool(target.spark) as pool:
        futures = {
            name: pool.submit(_copy_table, snapshot, table, target, name)
            for name, table in plan.items()
            if name not in completed
        }
        for name, future in futures.items():
            staged = future.result()
            if before_commit:
                before_commit(name)
            target.commit(replace={name: staged}, marks={marker_keys[name]: attempt})
            completed[name] = attempt
    _log_import(target, plan)
    return completed


def replace_schemas(
    snapshot: TableStore, target: TableStore, selection: ImportSelection
) -> None:
    """Drop the selected schemas from `target` and reimport them in a single atomic commit.

    Readers see the old schemas until every new table is staged and its row count verified. Tables
    missing from the snapshot are dropped; other schemas are unaffected.
    """
    plan = preview_import(snapshot, selection)
    schema_tables = preview_import(
        snapshot, ImportSelection(selection.schemas, selection.remap)
    )
    copy_tasks = [
        partial(_copy_table, snapshot, table, target, name)
        for name, table in plan.items()
    ]
    staged = dict(zip(plan, run_in_parallel(target.spark, copy_tasks), strict=True))
    target.commit(
        drop_schemas={get_schema_name(name) for name in schema_tables}, replace=staged
    )
    _log_import(target, plan)


def restore_schema(snapshot: TableStore, target: TableStore, schema: str) -> None:
    """Restore one schema of `target` from the snapshot."""
    replace_schemas(snapshot, target, ImportSelection([schema]))


def _copy_table(
    snapshot: TableStore, table: TableMetadata, target: TableStore, name: str
) -> TableMetadata:
    staged = target.stage(name, snapshot.read(table))
    if staged.rows != table.rows:
        raise OSError(
            f"{name}: read {staged.rows} rows of the {table.rows} that were exported"
        )
    return staged


def _log_import(target: TableStore, table_names: Collection[str]) -> None:
    log_folder = target.folder / LOG_FOLDER
    name = f"import_{target.version:010d}.log"
    if not (log_folder / name).exists():
        write_log(
            log_folder, name, {table: target.tables[table] for table in table_names}
        )
