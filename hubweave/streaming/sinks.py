"""Streaming sinks with exactly-once semantics across failures and restarts."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hubweave.plans.staging import StagedChanges
from hubweave.sources.files import Folder
from hubweave.sources.store import TableStore


def store_sink(
    stream: DataFrame,
    store: TableStore,
    name: str,
    stage_batch: Callable[[DataFrame], StagedChanges],
) -> DataStreamWriter:
    """Commit the output of `stage_batch` for each micro-batch, together with its batch id.

    Spark replays an unfinished batch on restart. If the store has already committed that batch id,
    the batch is skipped. `name` has the form `schema.job`.
    """
    checkpoint = store.folder / "streams" / name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint has a new query id and restarts batch ids at 0.
        batch_key = [json.loads(checkpoint.read_text("metadata"))["id"], batch_id]
        if store.marks.get(name) == batch_key:
            # Consume the batch anyway: a stateful query saves its state only as the batch is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.tidy()
            stage_batch(batch_df).commit_to(store, marks={name: batch_key})

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.path
    )


def file_sink(stream: DataFrame, out: Folder) -> DataStreamWriter:
    """Append to the Parquet table `<out>/rows` with Spark's file sink, which logs its batches."""
    writer = stream.writeStream.format("parquet")
    return writer.options(
        path=(out / "rows").path, checkpointLocation=(out / "checkpoint").path
    )


def read_file_sink(out: Folder, schema: str) -> DataFrame:
    """Read the rows of all committed batches of a `file_sink`."""
    return out.spark.read.schema(schema).parquet((out / "rows").path)
