"""Data quality checks that return their results as DataFrames instead of failing fast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.functions.text import quoted, get_string_columns
from hubweave.operators.rows import union_all

# The error code for an empty source.
NO_DATA_CODE = -20999


class NoDataError(LookupError):
    """Raised when a required table is empty."""

    code = NO_DATA_CODE

    def __init__(self, table: str):
        super().__init__(f"error {self.code}: {table} is empty")


def find_violations(df: DataFrame, is_violation: Column, message: Column) -> DataFrame:
    """Return the rows that violate a rule, with a `message`. A null condition counts as a pass."""
    return df.filter(is_violation).withColumn("message", message)


def check_not_empty(
    expected: DataFrame, sources: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Check that each source has rows for every non-null `key` of `expected`.

    Returns one row per key and `source`, with `row_count`, `ok` and, on failure, the error `code`.
    """
    tagged = union_all(
        [expected.select(key)]
        + [df.select(key, F.lit(name).alias("source")) for name, df in sources.items()]
    )
    source = F.col("source")
    counts = [
        F.struct(
            F.lit(name).alias("source"), F.count_if(source == name).alias("row_count")
        )
        for name in sources
    ]
    counts_by_key = (
        tagged.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.bool_or(source.isNull()).alias("expected"),
            F.array(*counts).alias("counts"),
        )
    )
    has_rows = F.col("row_count") > 0
    results = counts_by_key.filter("expected").select(key, F.inline("counts"))
    return results.withColumns(
        {"ok": has_rows, "code": F.when(~has_rows, NO_DATA_CODE)}
    )


def profile_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column for nulls, blanks, padding, uppercase and distinct values.

    Grouping by column and value first gives exact distinct counts for all columns in one shuffle,
    and each check then runs once per distinct value rather than once per row.
    """
    group_cols = ["table_name", "column_name"]
    unpivoted = union_all(
        _unpivot_string_columns(name, df) for name, df in tables.items()
    )
    value_counts = unpivoted.groupBy(*group_cols, "value").agg(F.sum("n").alias("n"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    value, trimmed = F.col("value"), F.trim("value")
    return value_counts.groupBy(group_cols).agg(
        F.sum("n").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(trimmed == "").alias("blank_count"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        count_rows_where(F.lower(value) != value).alias("capital_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def _unpivot_string_columns(table: str, df: DataFrame) -> DataFrame:
    """Unpivot string columns into one row per cell, each with weight 1.

    A zero-weight placeholder row per column ensures that empty tables are still profiled.
    """
    string_cols = get_string_columns(df)
    unpivoted = df.unpivot(
        [], [quoted(name) for name in string_cols], "column_name", "value"
    )
    one_row = df.sparkSession.range(0, 1, numPartitions=1)
    placeholders = one_row.select(F.explode(F.lit(string_cols)).alias("column_name"))
    weighted = union_all(
        [unpivoted.withColumn("n", F.lit(1)), placeholders.withColumn("n", F.lit(0))]
    )
    return weighted.withColumn("table_name", F.lit(table))
