"""Folder operations on Hadoop-compatible file systems, and per-run scratch space.

Only a `ManagedFolder` can be removed, and constructing one always creates a new folder. A run
therefore never deletes anything it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A path on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path with its scheme, which resolves identically on every node."""
        filesystem, path = self._locate()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._locate()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly inside this folder."""
        filesystem, path = self._locate()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def fingerprint(self) -> str | None:
        """Return a metadata fingerprint for change detection, or None if the path is missing."""
        filesystem, path = self._locate()
        if not filesystem.exists(path):
            return None
        status = filesystem.getFileStatus(path)
        if status.isFile():
            return f"{self.uri}, {status.getLen()} bytes, of {status.getModificationTime()}"
        # Object stores have no folder modification time, so hash the listing of the data files.
        # No file is opened.
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        listing_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        file_count, digest = files_df.agg(F.count("*"), listing_hash).first()
        return f"{self.uri}, {file_count} files, listed as {digest}"

    def read_text(self, name: str) -> str:
        """Return the content of a small metadata file."""
        filesystem, path = (self / name)._locate()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file, failing if it already exists."""
        filesystem, path = (self / name)._locate()
        _, temp_path = (self / f".{generate_unique_name(name)}")._locate()
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if filesystem.exists(path) or not filesystem.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} exists already")

    def create(self, name: str) -> ManagedFolder:
        """Create a new subfolder."""
        return ManagedFolder(self.spark, f"{self.path}/{name}")

    def materialize(self, rows: DataFrame, **metrics) -> tuple[DataFrame, dict]:
        """Write `rows` to truncate their lineage; return the reloaded DataFrame and its metrics.

        The copy survives executor loss and gives the optimizer accurate size statistics.
        """
        folder = self.create(generate_unique_name("rows"))
        metric_values = folder.write(rows, **metrics)
        return self.spark.read.schema(rows.schema).parquet(folder.path), metric_values

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created by this run. When used as a context manager, it is removed on exit."""

    def __init__(self, spark: SparkSession, path: str):
        """Create the folder, raising `FileExistsError` if it already exists."""
        super().__init__(spark, path)
        filesystem, hadoop_path = self._locate()
        if filesystem.exists(hadoop_path):
            raise FileExistsError(f"{self.path} exists already")
        filesystem.mkdirs(hadoop_path)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *error) -> None:
        self.remove()

    def remove(self) -> None:
        filesystem, path = self._locate()
        filesystem.delete(path, True)

    def write(self, rows: DataFrame, compression: str | None = None, **metrics) -> dict:
        """Write `rows` as Parquet; return the observed `metrics` and the row count (key `rows`).

        Metrics are aggregate expressions. They are collected in the write stage, where Spark counts
        each task once regardless of retries, so they need no second pass.
        """
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), *metric_exprs
        )
        observed_df.write.parquet(self.path, mode="append", compression=compression)
        return observation.get


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a uniquely named folder under the session's shared checkpoint directory."""
    return Folder(spark, _get_checkpoint_root(spark)).create(
        generate_unique_name(prefix)
    )


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at `path`, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark, prefix)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubweave-"))
    return sc.getCheckpointDir()
