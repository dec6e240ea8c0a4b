"""Stage the output of a load step in a table store, ready to be committed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.functions.units import timestamp_ntz_literal
from hubweave.operators.merge import CONFLICT, UPDATE, Merge
from hubweave.operators.numbering import number_rows
from hubweave.operators.rows import all_not_null
from hubweave.plans.steps import DEFAULT_OPTIONS, LoadOptions, Step
from hubweave.session import run_in_parallel
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.hub import ENTITIES, PENDING_CHANGES, Hub, qualify_table_name
from hubweave.sources.store import (
    TableMetadata,
    TableStore,
    apply_appends,
    get_column_ddl,
    align_columns,
)

QUARANTINE = "quarantine"


@dataclass
class StagedChanges:
    """The staged output of a step. Changes are not visible until committed.

    Attributes:
        append: Rows to append, by table: the target's new rows and any quarantined rows.
        replace: After a merge, the target's existing rows with the updates applied.
        merged: The same rows, including each row's merge `action` column.
        inputs: The feed tables that the step read.
        rows_keyless: Number of inserted entities with a null key column, which no lookup can match.
    """

    append: dict[str, TableMetadata] = field(default_factory=dict)
    replace: dict[str, TableMetadata] = field(default_factory=dict)
    merged: TableMetadata | None = None
    inputs: set[str] = field(default_factory=set)
    rows_inserted: int = 0
    rows_keyless: int = 0
    rows_updated: int = 0
    rows_set_aside: int = 0
    rows_in_conflict: int = 0

    def applied_to(
        self, tables: Mapping[str, TableMetadata]
    ) -> dict[str, TableMetadata]:
        """Return the metadata of `tables` with these changes applied, without committing."""
        return apply_appends({**tables, **self.replace}, self.append)

    def commit_to(self, store: TableStore, **journal_fields) -> None:
        store.commit(replace=self.replace, append=self.append, **journal_fields)


class StagingWriter:
    """Stages hub changes and allocates surrogate ids for a single run.

    `hub` is the snapshot at the start of the run. It provides the table schemas and existing ids.
    """

    def __init__(
        self, store: TableStore, hub: Hub, options: LoadOptions = DEFAULT_OPTIONS
    ):
        self._store = store
        self._hub = hub
        self._options = options
        self._highest_ids: dict[str, int] = {}
        self._id_locks = {entity.sequence: Lock() for entity in ENTITIES.values()}

    def step(self, step: Step, feeds: Feeds, hub: Hub) -> StagedChanges:
        """Run a step against `hub`, which includes earlier steps' changes, and stage the result."""
        input_tables: set[str] = set()
        result = step.compute(
            feeds.watched(input_tables), hub.only(*step.tables), self._options
        )
        if isinstance(result, Merge):
            staged = self.merge(step.target, result)
        elif step.target in ENTITIES:
            staged = self.entities(step.target, result)
        else:
            links = self._store.stage(qualify_table_name(step.target), result)
            staged = StagedChanges(
                {qualify_table_name(step.target): links}, rows_inserted=links.rows
            )
        return replace(staged, inputs=input_tables)

    def entities(self, table: str, df: DataFrame) -> StagedChanges:
        """Stage new entities with consecutive unused ids in name order; customers get `ins_dt`."""
        entity = ENTITIES[table]
        target_df = self._hub.stored(table)
        should_quarantine = (
            F.isnull(entity.name) if self._options.set_aside_nameless else F.lit(False)
        )
        sort_cols = [F.asc_nulls_last(entity.name), *df.columns]
        metric_exprs = {
            "set_aside": F.count_if(should_quarantine),
            "keyed": F.count_if(all_not_null(entity.key)),
        }
        with create_scratch_folder(self._store.spark, "numbering") as scratch:
            df, metrics = number_rows(df, sort_cols, entity.id, scratch, **metric_exprs)
            insert_count = metrics["rows"] - metrics["set_aside"]
            outputs = {}
            if metrics["set_aside"]:
                outputs[f"{QUARANTINE}.nameless_{table}"] = df.filter(
                    should_quarantine
                ).drop(entity.id)
            if insert_count:
                generated_cols = {
                    entity.id: self._reserve_ids(table, insert_count) + F.col(entity.id)
                }
                if "ins_dt" in target_df.columns:
                    generated_cols["ins_dt"] = timestamp_ntz_literal(
                        self._options.run_time
                    )
                outputs[qualify_table_name(table)] = df.filter(
                    ~should_quarantine
                ).withColumns(generated_cols)
            aligned = {
                name: align_columns(target_df, output_df)
                for name, output_df in outputs.items()
            }
            staged_tables = self._store.stage_all(aligned)
        return StagedChanges(
            staged_tables,
            rows_inserted=insert_count,
            rows_keyless=insert_count - metrics["keyed"],
            rows_set_aside=metrics["set_aside"],
        )

    def merge(self, table: str, merge: Merge) -> StagedChanges:
        """Stage a merge's updates and inserts in parallel."""
        if self._options.strict:
            merge.refuse_conflicts()
        jobs = lambda: self.updates(table, merge), lambda: self.entities(
            table, merge.inserts()
        )
        updates, inserts = run_in_parallel(self._store.spark, jobs)
        return replace(
            updates,
            append=updates.append | inserts.append,
            rows_inserted=inserts.rows_inserted,
            rows_keyless=inserts.rows_keyless,
            rows_set_aside=inserts.rows_set_aside,
        )

    def updates(self, table: str, merge: Merge) -> StagedChanges:
        """Stage the updated merge target and quarantine any conflicting source rows."""
        store = self._store
        merged, metrics = store.stage_measured(
            qualify_table_name(table),
            merge.applied(),
            updated=F.count_if(F.col("action") == UPDATE),
            conflicts=F.count_if(F.col("action") == CONFLICT),
        )
        staged = StagedChanges(
            replace={
                qualify_table_name(table): replace(
                    merged, columns=get_column_ddl(merge.target)
                )
            },
            merged=merged,
            rows_updated=metrics["updated"],
            rows_in_conflict=metrics["conflicts"],
        )
        if table == "customer" and PENDING_CHANGES in store.tables:
            # Clear the pending changes: they were applied on read, so the table now includes them.
            staged.replace[PENDING_CHANGES] = store.tables[PENDING_CHANGES].emptied()
        if metrics["conflicts"]:
            name = f"{QUARANTINE}.conflicting_{table}"
            staged.append[name] = store.stage(
                name, merge.conflicting_sources(store.read(merged))
            )
        return staged

    def _reserve_ids(self, table: str, count: int) -> int:
        """Reserve `count` consecutive ids and return the id just before the reserved range."""
        sequence = ENTITIES[table].sequence
        with self._id_locks[sequence]:
            if sequence not in self._highest_ids:
                self._highest_ids[sequence] = self._hub.highest_id(table)
            self._highest_ids[sequence] += count
            return self._highest_ids[sequence] - count
