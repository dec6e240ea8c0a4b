"""General-purpose row-level DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given DDL schema that the optimizer knows to be empty."""
    row = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all `columns` are non-null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def smallest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the smallest row (compared in column order, nulls first)."""
    min_row = F.min(F.struct(*df.columns)).alias("_row")
    return df.groupBy(*keys).agg(min_row).select("_row.*")


def take_until(
    df: DataFrame, order_by: Sequence[str], stop_condition: Column, flag: str
) -> DataFrame:
    """Return the rows that sort before the first match of `stop_condition`, plus that row once.

    The column `flag` is true for the stop row. If no row matches, all rows are returned. Ties in
    `order_by` are broken by the remaining columns. No sort is needed: the stop row is found by
    aggregation, and the other rows are filtered against it.
    """
    sort_key = F.struct(
        *order_by, *(name for name in df.columns if name not in order_by)
    )
    first_stop = df.filter(stop_condition).agg(F.min(sort_key).alias("_row"))
    preceding_rows = df.filter(F.coalesce(sort_key < first_stop.scalar(), F.lit(True)))
    stop_row = first_stop.filter(F.isnotnull("_row")).select("_row.*")
    return preceding_rows.withColumn(flag, F.lit(False)).unionByName(
        stop_row.withColumn(flag, F.lit(True))
    )


def compare_multisets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of counts: `left_rows`, `right_rows` and `different_rows`.

    `different_rows` is the size of the symmetric difference, counting duplicates and treating nulls
    as equal. Both directions are compared in a single shuffle.
    """
    tagged = union_all(
        df.select(F.struct(*left.columns).alias("row"), F.lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    row_counts = tagged.groupBy("row").agg(
        F.count_if("is_left").alias("left"),
        F.count_if(~F.col("is_left")).alias("right"),
    )
    return row_counts.agg(
        F.zeroifnull(F.sum("left")).alias("left_rows"),
        F.zeroifnull(F.sum("right")).alias("right_rows"),
        F.zeroifnull(F.sum(F.abs(F.col("left") - F.col("right")))).alias(
            "different_rows"
        ),
    )
