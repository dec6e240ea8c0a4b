"""A Parquet table store with atomic multi-table commits.

Plain Parquet cannot overwrite a table that is being read or roll back a partial append. Each change
is therefore written to a new folder, and a small journal entry records which folders make up each
table. Data is not visible until it is committed to the journal. Only one writer is supported at a
time; a concurrent writer fails with a journal version conflict.

    <root>/tables/<schema>/<table>/part-<id>/*.parquet
    <root>/journal/<number>.json
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.functions.text import quoted
from hubweave.operators.rows import empty_table
from hubweave.session import run_in_parallel
from hubweave.sources.files import (
    Folder,
    ManagedFolder,
    resolve_output_folder,
    generate_unique_name,
)

_TABLE_NAME_PATTERN = re.compile(r"\w+\.\w+")
_JOURNAL_ENTRY_PATTERN = re.compile(r"\d+\.json")


@dataclass(frozen=True)
class TableMetadata:
    """The column DDL, part folders (relative to the root) and row count of written data.

    `highest` holds the high-water mark (at least 0) of each `bigint` column, where known. It is
    collected on write and retained when rows are deleted, so unused ids can be allocated without
    a table scan.
    """

    columns: str
    parts: list[str]
    rows: int
    highest: dict[str, int] = field(default_factory=dict, compare=False)

    def emptied(self) -> TableMetadata:
        return TableMetadata(self.columns, [], 0, dict.fromkeys(self.highest, 0))

    def following(self, previous: TableMetadata | None) -> TableMetadata:
        """Return a copy whose high-water marks are at least those of `previous`."""
        previous_highest = previous.highest if previous else {}
        highest = {
            name: max(value, previous_highest.get(name, 0))
            for name, value in self.highest.items()
        }
        return TableMetadata(self.columns, self.parts, self.rows, highest)

    def since(self, previous: TableMetadata) -> TableMetadata:
        """Return metadata for the rows appended since a previous snapshot of the same table."""
        if self.parts[: len(previous.parts)] != previous.parts:
            raise ValueError("the table was replaced in the meantime")
        return TableMetadata(
            self.columns, self.parts[len(previous.parts) :], self.rows - previous.rows
        )


def get_schema_name(qualified_name: str) -> str:
    """Return the schema in a name of the form `schema.table`."""
    return qualified_name.partition(".")[0]


def get_column_ddl(df: DataFrame) -> str:
    """Return the DDL used to store `df`. As in Parquet, every column is nullable."""
    return df.schema.toNullable().toDDL()


def align_columns(template_df: DataFrame, df: DataFrame) -> DataFrame:
    """Reorder the columns of `df` to match `template_df`, filling missing columns with null."""
    return template_df.limit(0).unionByName(df, allowMissingColumns=True)


class TableStore:
    """The tables below `folder`, named `schema.table`, as of the latest journal entry.

    Attributes:
        tables: The committed tables by name.
        marks: Progress that jobs commit along with their rows in order to resume. A mark is named
            like a table and is dropped with its schema, so a restored schema has none.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self.version = 0
        self.tables: dict[str, TableMetadata] = {}
        self.marks: dict[str, Any] = {}
        self._journal = folder / "journal"
        self._written: dict[str, ManagedFolder] = {}

        entries = [
            name
            for name in self._journal.names()
            if _JOURNAL_ENTRY_PATTERN.fullmatch(name)
        ]
        if entries:
            self.version = int(entries[-1].removesuffix(".json"))
            self.tables, self.marks = self._read_entry(self.version)

    def read(self, table: str | TableMetadata) -> DataFrame:
        """Read a committed table by name, or staged or committed data by its metadata."""
        if isinstance(table, str):
            if table not in self.tables:
                raise LookupError(f"{self.folder.path} has no table {table}")
            table = self.tables[table]
        if not table.parts:
            return empty_table(self.spark, table.columns)
        paths = [(self.folder / part).path for part in table.parts]
        return self.spark.read.schema(table.columns).parquet(*paths)

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in sorted(self.tables)}

    def notes(self, column_ddl: str) -> DataFrame:
        """Read the notes of all commits as a DataFrame with `version` and the given DDL columns."""
        reader = self.spark.read.schema(f"version bigint, note struct<{column_ddl}>")
        return reader.json(self._journal.path).select("version", "note.*")

    def stage(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> TableMetadata:
        """Write `df` for table `name` without committing it."""
        return self.stage_measured(name, df, compression)[0]

    def stage_measured(
        self, name: str, df: DataFrame, compression: str | None = None, **metrics
    ) -> tuple[TableMetadata, dict]:
        """Stage `df` and collect aggregate `metrics` in the same pass."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not of the form schema.table")
        part = f"tables/{name.replace('.', '/')}/{generate_unique_name('part')}"
        folder = self._written[part] = self.folder.create(part)
        bigint_columns = [
            column for column, data_type in df.dtypes if data_type == "bigint"
        ]
        maxima = F.expr(
            f"array({', '.join(f'greatest(max({quoted(c)}), 0)' for c in bigint_columns)})"
        )
        metric_values = folder.write(df, compression, maxima=maxima, **metrics)
        highest = dict(zip(bigint_columns, metric_values.pop("maxima"), strict=True))
        return (
            TableMetadata(get_column_ddl(df), [part], metric_values["rows"], highest),
            metric_values,
        )

    def stage_all(
        self, tables: Mapping[str, DataFrame], compression: str | None = None
    ) -> dict[str, TableMetadata]:
        """Stage several tables in parallel."""
        jobs = [
            partial(self.stage, name, df, compression) for name, df in tables.items()
        ]
        return dict(zip(tables, run_in_parallel(self.spark, jobs), strict=True))

    def commit(
        self,
        *,
        drop_schemas: Collection[str] = (),
        replace: Mapping[str, TableMetadata] | None = None,
        append: Mapping[str, TableMetadata] | None = None,
        marks: Mapping[str, Any] | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop schemas, replace tables and append to tables, in that order."""
        tables = _exclude_schemas(drop_schemas, self.tables)
        tables |= {
            name: staged.following(tables.get(name))
            for name, staged in (replace or {}).items()
        }
        marks = _exclude_schemas(drop_schemas, self.marks) | dict(marks or {})
        self._write_entry(apply_appends(tables, append or {}), marks, note)

    def revert(self, version: int, marks: Mapping[str, Any]) -> None:
        """Restore tables to `version` in a new commit with `marks`. Newer tables are truncated."""
        restored_tables, _ = self._read_entry(version)
        referenced_parts = {
            part for table in self.tables.values() for part in table.parts
        }
        for part in {
            part for table in restored_tables.values() for part in table.parts
        } - referenced_parts:
            if not (self.folder / part).exists():
                raise FileNotFoundError(
                    f"version {version} needs {part}, which was removed"
                )
        truncated_tables = {
            name: table.emptied() for name, table in self.tables.items()
        }
        self._write_entry(truncated_tables | restored_tables, self.marks | dict(marks))

    def create(self, tables: Mapping[str, DataFrame]) -> None:
        """Write and commit new tables, failing if any already exists."""
        existing_names = sorted(tables.keys() & self.tables.keys())
        if existing_names:
            raise FileExistsError(
                f"{self.folder.path} already has {', '.join(existing_names)}"
            )
        self.commit(replace=self.stage_all(tables))

    def create_like(self, name: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of `template_df`, without reading its rows."""
        self.create({name: template_df.limit(0)})

    def append(self, name: str, df: DataFrame) -> int:
        """Append `df` by column name and return its row count. Missing columns are set to null."""
        staged = self.stage(name, align_columns(self.read(name), df))
        self.commit(append={name: staged})
        return staged.rows

    def tidy(self) -> None:
        """Delete the folders written by this instance that no table currently references."""
        referenced_parts = {
            part for table in self.tables.values() for part in table.parts
        }
        for part in self._written.keys() - referenced_parts:
            self._written.pop(part).remove()

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders (dropped, replaced or uncommitted data) from any run."""
        referenced_parts = {
            part for table in self.tables.values() for part in table.parts
        }
        parts = ["tables"]
        for _level in ("schema", "table", "part"):
            parts = [
                f"{path}/{name}"
                for path in parts
                for name in (self.folder / path).names()
            ]
        return [
            (self.folder / part).path for part in parts if part not in referenced_parts
        ]

    def _write_entry(
        self,
        tables: dict[str, TableMetadata],
        marks: dict[str, Any],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        version = self.version + 1
        entry = {
            "version": version,
            "note": note,
            "marks": marks,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        self._journal.publish_text(f"{version:010d}.json", json.dumps(entry))
        self.version, self.tables, self.marks = version, tables, marks

    def _read_entry(
        self, version: int
    ) -> tuple[dict[str, TableMetadata], dict[str, Any]]:
        entry = json.loads(self._journal.read_text(f"{version:010d}.json"))
        return {
            name: TableMetadata(**table) for name, table in entry["tables"].items()
        }, entry["marks"]


def open_store(
    spark: SparkSession, path: str | None, prefix: str = "tables"
) -> TableStore:
    """Open the store at `path`, or create one in a scratch folder if no path is given."""
    return TableStore(resolve_output_folder(spark, path, prefix))


def publish_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or replace table `name` at `path` with `df`, and return the committed table."""
    store = open_store(df.sparkSession, path)
    store.commit(replace={name: store.stage(name, df)})
    return store.read(name)


def apply_appends(
    tables: Mapping[str, TableMetadata], appends: Mapping[str, TableMetadata]
) -> dict[str, TableMetadata]:
    """Return a copy of `tables` with the staged `appends` applied."""
    return {
        **tables,
        **{
            name: _append_table_parts(name, tables.get(name), appends[name])
            for name in appends
        },
    }


def _exclude_schemas[T](
    schemas: Collection[str], entries: Mapping[str, T]
) -> dict[str, T]:
    return {
        name: value
        for name, value in entries.items()
        if get_schema_name(name) not in schemas
    }


def _append_table_parts(
    name: str, table: TableMetadata | None, staged: TableMetadata
) -> TableMetadata:
    if table is None:
        return staged
    if table.columns != staged.columns:
        raise ValueError(
            f"{name} has columns ({table.columns}), not ({staged.columns})"
        )
    if not staged.rows:
        return table
    tracked_columns = table.highest.keys() & staged.highest.keys()
    highest = {
        column: max(table.highest[column], staged.highest[column])
        for column in tracked_columns
    }
    return TableMetadata(
        table.columns, table.parts + staged.parts, table.rows + staged.rows, highest
    )
