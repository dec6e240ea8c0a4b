"""Executor-side file access and distributed listing of arbitrarily large folder trees.

Spark's built-in listing skips empty files and names that start with `_` or `.`, and collects the
whole result on the driver. Python tasks have no Hadoop client, so they use PyArrow's file systems,
which support shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.operators.rows import union_all
from hubweave.sources.files import Folder, create_scratch_folder

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "area string, path string, is_folder boolean, length bigint, nanos bigint"
)


def resolve_arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a `Folder.uri`."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{location.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def build_file_inventory(
    spark: SparkSession, area_paths: Mapping[str, str]
) -> DataFrame:
    """Return `area`, `path`, `length` and `modified` for every file under each area's folder.

    Hidden and empty files are included. Tasks list the folders breadth-first without opening any
    file. Timestamps are in the session time zone.
    """
    roots = {area: Folder(spark, path) for area, path in area_paths.items()}
    if missing_paths := [root.path for root in roots.values() if not root.exists()]:
        raise FileNotFoundError(f"there is no folder {', '.join(missing_paths)}")
    root_structs = F.array(
        *(F.struct(F.lit(area), F.lit(root.uri)) for area, root in roots.items())
    )
    folders_df = spark.range(1).select(F.inline(root_structs).alias("area", "path"))

    scratch_folder = create_scratch_folder(spark, "listing")
    file_dfs = []
    pending_count = len(roots)
    while pending_count:
        partitioned_df = folders_df.repartition(
            min(pending_count, spark.sparkContext.defaultParallelism), "path"
        )
        entries_df, metrics = scratch_folder.materialize(
            partitioned_df.mapInArrow(_list_folder_entries, _ENTRY_SCHEMA),
            folders=F.count_if("is_folder"),
        )
        file_dfs.append(entries_df.filter(~F.col("is_folder")))
        folders_df = entries_df.filter("is_folder").select("area", "path")
        pending_count = metrics["folders"]
    modified = F.timestamp_micros(F.expr("nanos div 1000")).cast("timestamp_ntz")
    return union_all(file_dfs).select(
        "area", "path", "length", modified.alias("modified")
    )


def _list_folder_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_arrow_location(folder["path"])
        # A folder may be deleted between being discovered and being listed.
        if entries := filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            yield pa.record_batch(
                {
                    "area": [folder["area"]] * len(entries),
                    "path": [
                        f"{folder['path']}/{entry.base_name}" for entry in entries
                    ],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                    "length": pa.array([entry.size for entry in entries], pa.int64()),
                    "nanos": pa.array(
                        [entry.mtime_ns for entry in entries], pa.int64()
                    ),
                }
            )
