"""Export schemas to timestamped snapshots, and expire old snapshots.

A snapshot is a self-contained `TableStore` with a single commit. It preserves rows and column types
exactly, and its tables become visible only once the export has completed.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hubweave.operators.versions import get_state_as_of
from hubweave.sources.files import Folder, ManagedFolder
from hubweave.sources.store import TableStore, get_schema_name
from hubweave.transfer.logs import write_log

log = logging.getLogger(__name__)

FULL_EXPORT = "full"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M"
# A LIKE pattern matching every file inside a snapshot.
SNAPSHOT_FILE_PATTERN = rf"%\_exp\_{'_' * 8}\_{'_' * 4}/%"
EXPORT_LOG = "export.log"
RETENTION_LOG = "retention.log"
EXPIRED_MARKER = "EXPIRED"

# An export is kept until it is more than this many whole days old.
RETENTION_DAYS = 7


@dataclass(frozen=True)
class VersioningSpec:
    """The key columns and change timestamp column of a table that stores one row per change."""

    keys: Sequence[str]
    stamp: str


@dataclass(frozen=True)
class ExpiredSnapshot:
    """An expired snapshot, and whether its files were deleted or only marked for deletion."""

    path: str
    removed: bool

    def __str__(self) -> str:
        return f"{'removed' if self.removed else 'marked as expired, still on disk:'} {self.path}"


def get_tables_as_of(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, VersioningSpec],
    as_of: datetime,
) -> dict[str, DataFrame]:
    """Return the state of `tables` at `as_of`. Unversioned tables are returned unchanged."""
    as_of_tables = {
        name: get_state_as_of(tables[name], spec.keys, spec.stamp, as_of)
        for name, spec in specs.items()
        if name in tables
    }
    return {**tables, **as_of_tables}


class ExportFolder:
    """A folder of snapshots named `<schema>_exp_<run time>`, each containing its export log."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: dict[str, ManagedFolder] = {}

    def export_full(
        self,
        tables: Mapping[str, DataFrame],
        run_time: datetime,
        compression: str | None = None,
    ) -> TableStore:
        """Write all `tables`, named `schema.table`, to one snapshot."""
        return self._export(FULL_EXPORT, tables, run_time, compression)

    def export_schema(
        self,
        tables: Mapping[str, DataFrame],
        schema: str,
        run_time: datetime,
        compression: str | None = None,
    ) -> TableStore:
        """Write the tables that belong to `schema` to a snapshot."""
        schema_tables = {
            name: df for name, df in tables.items() if get_schema_name(name) == schema
        }
        return self._export(schema, schema_tables, run_time, compression)

    def snapshots(self, schema: str) -> list[TableStore]:
        """Return the completed, unexpired snapshots of `schema`, oldest first."""
        folders = [self.folder / name for name in self._run_times(schema)]
        unexpired = [
            TableStore(f) for f in folders if not (f / EXPIRED_MARKER).exists()
        ]
        return [snapshot for snapshot in unexpired if snapshot.tables]

    def expire(
        self, schema: str, now: datetime, retention_days: int = RETENTION_DAYS
    ) -> list[ExpiredSnapshot]:
        """Expire and return the snapshots of `schema` older than `retention_days` whole days.

        Snapshots created by this instance are deleted, including their logs. It does not own those
        from earlier runs, so they get an `EXPIRED` marker, are excluded from `snapshots`, and are
        reported until deleted externally. Nothing else in the folder is modified.
        """
        expired = []
        for name, run_time in self._run_times(schema).items():
            if (now - run_time).days <= retention_days:
                continue
            snapshot = self.folder / name
            managed_folder = self._written.pop(name, None)
            if managed_folder:
                managed_folder.remove()
            elif not (snapshot / EXPIRED_MARKER).exists():
                snapshot.publish_text(EXPIRED_MARKER, f"{now.isoformat()}\n")
            expired.append(
                ExpiredSnapshot(snapshot.path, removed=managed_folder is not None)
            )
            log.info("%s", expired[-1])
        return expired

    def _export(
        self,
        label: str,
        tables: Mapping[str, DataFrame],
        run_time: datetime,
        compression: str | None,
    ) -> TableStore:
        if not tables:
            raise LookupError(f"there are no tables to export for {label!r}")
        name = f"{label}_exp_{run_time:{TIMESTAMP_FORMAT}}"
        if not (self.folder / name).exists():
            self._written[name] = self.folder.create(name)
        snapshot = TableStore(self.folder / name)
        if snapshot.tables:
            raise FileExistsError(
                f"{snapshot.folder.path} is a finished snapshot already"
            )
        snapshot.commit(replace=snapshot.stage_all(tables, compression))
        write_log(snapshot.folder, EXPORT_LOG, snapshot.tables)
        return snapshot

    def _run_times(self, schema: str) -> dict[str, datetime]:
        pattern = re.compile(rf"{re.escape(schema)}_exp_(\d{{8}}_\d{{4}})")
        run_times = {}
        for match in filter(None, map(pattern.fullmatch, self.folder.names())):
            with suppress(ValueError):
                run_times[match[0]] = datetime.strptime(match[1], TIMESTAMP_FORMAT)
        return run_times


def export_with_retention(
    tables: Mapping[str, DataFrame],
    schema: str,
    exports: ExportFolder,
    run_time: datetime,
    retention_days: int = RETENTION_DAYS,
) -> list[ExpiredSnapshot]:
    """Run the nightly backup: export one schema with gzip and, on success, expire old snapshots.

    The new snapshot's retention log records which were deleted and which were only marked.
    """
    snapshot = exports.export_schema(tables, schema, run_time, compression="gzip")
    expired = exports.expire(schema, run_time, retention_days)
    write_retention_log(snapshot, expired)
    return expired


def write_retention_log(
    snapshot: TableStore, expired: Sequence[ExpiredSnapshot]
) -> None:
    snapshot.folder.publish_text(
        RETENTION_LOG, "".join(f"{entry}\n" for entry in expired)
    )
