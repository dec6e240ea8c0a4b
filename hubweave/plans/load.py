"""Apply load steps to a stored hub, with an audit log and support for resuming interrupted runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import CancelledError, Future
from contextlib import contextmanager, nullcontext
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.plans.runs import Progress, run_name, step_basis
from hubweave.plans.sharing import RunHub, SharedWork, shared_work
from hubweave.plans.staging import StagedChanges, StagingWriter
from hubweave.plans.steps import DEFAULT_OPTIONS, LoadOptions, Step
from hubweave.session import JobPool
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import Hub, qualify_table_name
from hubweave.sources.store import TableStore

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "run string, attempt int, feed string, step_no int, step string, target string, ok boolean,"
    " rows_inserted bigint, rows_updated bigint, rows_set_aside bigint, rows_in_conflict bigint,"
    " rows_after bigint, error string, added_parts array<string>"
)


def load_hub(
    store: TableStore,
    feeds: Feeds | Mapping[Step, Feeds],
    steps: Sequence[Step],
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    run: str | None = None,
    before_commit: Callable[[Step, StagedChanges], None] | None = None,
    shared: SharedWork | None = None,
) -> DataFrame:
    """Apply `steps` in order to the hub in `store`, and return the run's audit log.

    A step's rows, audit entry and completion status are committed atomically, so a failed or
    interrupted step adds no rows, and restarting the same run executes only the pending steps.
    If the run continued past a failure, the later steps are rolled back and rerun.
    Independent steps are computed concurrently, but always committed in order.

    Args:
        feeds: The input for all steps, or a mapping from each step to its input.
        run: Identifies the run across attempts. Defaults to a name based on the run time.
        before_commit: Hook called with each step's staged changes. Raise to fail the step.
        shared: Intermediate results shared with other loads with the same store, feeds and options.

    Raises:
        RunConflictError: The run already completed a step with different input or rules, or cannot
            roll back the steps committed after a failure.
    """
    sources = {
        step.name: feeds if isinstance(feeds, Feeds) else feeds[step] for step in steps
    }
    progress = Progress.of(store, run or run_name(options))
    progress.begin_attempt(store, sources, options)
    pending_steps = [step for step in steps if step.name not in progress.done]

    def commit_step(
        step: Step, staged: StagedChanges, error: str | None = None
    ) -> None:
        entry = log_audit_entry(
            step, staged, store.tables[qualify_table_name(step.target)].rows, error
        )
        entry.update(
            run=progress.run, attempt=progress.attempt, step_no=steps.index(step) + 1
        )
        fingerprint = (
            None if error else step_basis(sources[step.name], staged.inputs, options)
        )
        progress.record(store.version + 1, step.name, fingerprint)
        staged.commit_to(store, marks=progress.marks, note=entry)

    with _stage_steps_concurrently(
        store, sources, pending_steps, options, before_commit, shared
    ) as futures:
        for step, future in futures.items():
            try:
                staged = future.result()
            except Exception as error:
                commit_step(step, StagedChanges(), _format_error(error))
                if not options.keep_going:
                    raise
            else:
                commit_step(step, staged)
    is_current = (F.col("version") > progress.since) & ~F.col("version").isin(
        progress.taken_back
    )
    return read_audit(store).filter((F.col("run") == progress.run) & is_current)


def read_audit(store: TableStore) -> DataFrame:
    """Return one row per step attempt across all runs, with its row counts or error."""
    return store.notes(AUDIT_SCHEMA).filter(F.isnotnull("step"))


def log_audit_entry(
    step: Step, staged: StagedChanges, rows_before: int, error: str | None = None
) -> dict:
    """Log the outcome of a step, and return it as an audit entry for the journal."""
    if error:
        log.error("%s failed: %s", step.name, error)
    else:
        counts = staged.rows_inserted, staged.rows_updated
        log.info("%s: %d rows inserted, %d updated", step.name, *counts)
    appended = staged.append.get(qualify_table_name(step.target))
    return {
        "feed": step.feed,
        "step": step.name,
        "target": step.target,
        "ok": error is None,
        "rows_inserted": staged.rows_inserted,
        "rows_updated": staged.rows_updated,
        "rows_set_aside": staged.rows_set_aside,
        "rows_in_conflict": staged.rows_in_conflict,
        "rows_after": rows_before + staged.rows_inserted,
        "error": error,
        "added_parts": appended.parts if appended else [],
    }


@contextmanager
def _stage_steps_concurrently(
    store: TableStore,
    sources: Mapping[str, Feeds],
    steps: Sequence[Step],
    options: LoadOptions,
    check: Callable[[Step, StagedChanges], None] | None,
    shared: SharedWork | None,
) -> Iterator[dict[Step, Future[StagedChanges]]]:
    """Stage each step as soon as the upstream steps that write to its tables are staged."""
    committed_tables = store.tables
    cancelled = Event()
    writer = StagingWriter(store, Hub.from_store(store), options)

    def stage_step(
        step: Step, dependencies: list[Future[StagedChanges]]
    ) -> StagedChanges:
        tables = committed_tables
        target = qualify_table_name(step.target)
        feeds = sources[step.name]
        for future in dependencies:
            if not (options.keep_going and future.exception()):
                tables = future.result().applied_to(tables)
        if cancelled.is_set():
            raise CancelledError
        staged = writer.step(step, feeds, RunHub(shared_cache, tables, feeds))
        shared_cache.record(target, tables[target], staged)
        if check:
            check(step, staged)
        return staged

    futures: dict[Step, Future[StagedChanges]] = {}
    with (
        nullcontext(shared) if shared else shared_work(store) as shared_cache,
        JobPool(store.spark, threads=max(1, len(steps))) as pool,
    ):
        for step in steps:
            dependencies = [
                futures[upstream]
                for upstream in futures
                if upstream.target in step.tables
            ]
            futures[step] = pool.submit(stage_step, step, dependencies)
        try:
            yield futures
        finally:
            cancelled.set()


def _format_error(error: Exception) -> str:
    """Return the type and message of an error on one line, without the Java stack trace."""
    message = str(error).partition("\n\tat ")[0]
    return " ".join([f"{type(error).__name__}:", *message.split()])
