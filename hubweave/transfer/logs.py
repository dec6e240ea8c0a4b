"""Export and import logs, and table statistics for reconciling source and target copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.functions.text import quoted, get_string_columns
from hubweave.operators.rows import union_all
from hubweave.sources.files import Folder
from hubweave.sources.store import TableMetadata

LOG_SCHEMA = "schema_name string, table_name string, row_count bigint"


def write_log(
    folder: Folder, file_name: str, tables: Mapping[str, TableMetadata]
) -> None:
    """Write a CSV file with one line per transferred table."""
    lines = ["schema_name,table_name,row_count"]
    lines += [
        f"{table.replace('.', ',')},{tables[table].rows}" for table in sorted(tables)
    ]
    folder.publish_text(file_name, "\n".join(lines) + "\n")


def read_log(folder: Folder, file_name: str) -> DataFrame:
    """Read an export or import log as a DataFrame."""
    return folder.spark.read.csv(
        (folder / file_name).path, schema=LOG_SCHEMA, header=True
    )


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return, for each `schema.table`, its numbers of rows, null cells and characters of text."""
    return union_all(
        _compute_single_table_stats(name, df) for name, df in tables.items()
    )


def _compute_single_table_stats(name: str, df: DataFrame) -> DataFrame:
    schema, table = name.split(".")
    null_counts = [f"count_if({quoted(column)} IS NULL)" for column in df.columns]
    char_counts = [
        f"coalesce(sum(length({quoted(column)})), 0)"
        for column in get_string_columns(df)
    ]
    return df.agg(
        F.lit(schema).alias("schema_name"),
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.expr(" + ".join(null_counts)).alias("null_cells"),
        F.expr(" + ".join(["0L", *char_counts])).alias("text_chars"),
    )
