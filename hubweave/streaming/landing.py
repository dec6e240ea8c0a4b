"""File stream sources for feeds, and helpers to replay whole tables through a streaming job.

Every streaming job is a function that takes streams and returns a `DataStreamWriter` with its sink
and checkpoint set. The caller picks the trigger, so the same job can run continuously or catch up
on a schedule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hubweave.session import run_in_parallel
from hubweave.sources.feeds import Feeds
from hubweave.sources.files import Folder, create_scratch_folder
from hubweave.sources.schemas import SOURCE_SCHEMAS

REPLAY_DELIVERIES = 3


def read_landing(
    landing: Folder, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `<landing>/<table>`, with the declared schema."""
    reader = landing.spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet((landing / table).path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_feeds(
    feeds: Feeds,
    tables: Sequence[str],
    job: Callable[..., DataStreamWriter],
    num_batches: int = REPLAY_DELIVERIES,
) -> None:
    """Replay all rows of `tables` through `job`, which takes one stream per table.

    Rows are split into random batches, so they arrive out of order. The job stops after each batch.
    """
    source_dfs = {name: feeds.delivered(name) for name in tables}
    spark = source_dfs[tables[0]].sparkSession
    splits = {
        name: df.randomSplit([1.0] * num_batches, seed=0)
        for name, df in source_dfs.items()
    }
    with create_scratch_folder(spark, "landing") as landing:
        folders = {name: landing.create(name) for name in tables}
        writer = job(*(read_landing(landing, name) for name in tables))
        for i in range(num_batches):
            run_in_parallel(
                spark,
                [partial(folders[name].write, splits[name][i]) for name in tables],
            )
            run_available_now(writer)
