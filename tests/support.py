"""Helpers for building test DataFrames and source tables, and comparing rows as multisets."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubweave.session import build_session
from hubweave.sources.files import ManagedFolder
from hubweave.sources.schemas import SOURCE_SCHEMAS

NON_NULLABLE_COLUMNS = {"kind", "feed", "customer_id", "entity_id"}
PRIMARY_KEYS = {
    "hub_customer": "customer_id",
    "hub_domain": "domain_id",
    "hub_catalog": "entity_id",
}

# A single null in these columns makes a legacy step return no rows, leaving nothing to compare.
HUB_NAME_COLUMNS = {"server_name", "prod_name", "fqdn", "customer_userid"}

FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
TABLE_PATH_PATTERN = re.compile(r"/(\w+(?=\.parquet$)|hub/\w+(?=/part-))", re.MULTILINE)


def create_spark_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bag(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def values(rows: DataFrame, column: str) -> Counter:
    return Counter(value for (value,) in rows.select(column).collect())


def write_source_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SOURCE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Copy the source tables, injecting nulls, empty strings, uppercase, padding and duplicates."""
    rng, tables = random.Random(7), {}
    for name in SOURCE_SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        protected_columns = NON_NULLABLE_COLUMNS | (
            HUB_NAME_COLUMNS | {PRIMARY_KEYS[name]} if name in PRIMARY_KEYS else set()
        )
        for row in rows:
            for column, value in row.items():
                if column not in protected_columns and rng.random() < 0.04:
                    dirty_values = (
                        ["", value.upper(), f" {value} "]
                        if isinstance(value, str)
                        else []
                    )
                    row[column] = rng.choice([None, *dirty_values])
        if name not in PRIMARY_KEYS:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        tables[name] = rows
    return write_source_tables(output_dir, tables)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(rows: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns and rows match the query and the plan has no forbidden operators."""
    columns, expected = run_sql(data_dir, query)
    assert expected, "the input gives no rows to compare"
    assert rows.columns == columns
    assert bag(rows) == Counter(expected)
    assert_scalable(rows)


def assert_scalable(rows: DataFrame) -> DataFrame:
    plan = get_physical_plan(rows)
    assert not [
        operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan
    ], plan
    return rows


@contextmanager
def before_each_write(look: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call `look` on each DataFrame before it is written.

    Jobs often return only a scan of their written output, which hides the plan that produced it.
    """
    original_write = ManagedFolder.write

    def patched_write(folder: ManagedFolder, rows: DataFrame, *args, **kwargs) -> dict:
        look(rows)
        return original_write(folder, rows, *args, **kwargs)

    with patch.object(ManagedFolder, "write", patched_write):
        yield


def count_shuffled_values(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, Counter]:
    """Return a job's result and the number of values shuffled per column, including by writes."""
    counts = Counter()

    def record_shuffles(rows: DataFrame) -> None:
        rows = rows.select("*")
        rows.collect()
        nodes = [rows._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                records_written = node.metrics().apply("shuffleRecordsWritten").value()
                counts.update(
                    dict.fromkeys(node.schema().fieldNames(), records_written)
                )

    with (
        session_settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        before_each_write(record_shuffles),
    ):
        record_shuffles(result := job())
    return result, counts


def count_table_reads[T](
    spark: SparkSession, job: Callable[[], T]
) -> tuple[T, Counter]:
    """Return a job's result and the number of actions that read each source or hub table.

    Tracks `count`, `collect`, `persist` (for samples) and writes. Hub tables are named like
    `hub/customer`.
    """
    tables_read, df_class = [], type(spark.range(0))

    def record_reads(rows: DataFrame) -> None:
        files = "\n".join(rows.inputFiles())
        tables_read.extend(set(TABLE_PATH_PATTERN.findall(files)))

    def track_action(action: Callable) -> Callable:
        def wrapper(rows: DataFrame):
            record_reads(rows)
            return action(rows)

        return wrapper

    actions = {
        name: track_action(getattr(df_class, name))
        for name in ("count", "collect", "persist")
    }
    with patch.multiple(df_class, **actions), before_each_write(record_reads):
        return job(), Counter(tables_read)


def get_physical_plan(rows: DataFrame) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[j] + 1,
                )
            )
        previous = current
    return previous[-1]
