from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hubweave.session import SimulatedCrash
from hubweave.sources.files import Folder
from hubweave.sources.store import TableStore, open_store
from hubweave.transfer.exports import (
    EXPORT_LOG,
    ExpiredSnapshot,
    ExportFolder,
    export_with_retention,
)
from hubweave.transfer.imports import (
    ImportSelection,
    import_snapshot,
    preview_import,
    replace_schemas,
    restore_schema,
)
from hubweave.transfer.logs import read_log
from tests.support import bag, create_df

NOW = datetime(2024, 1, 30, 12)
EDGE_CASE_ROW = ("", Decimal("0.50"), datetime(2023, 9, 24, 2, 30), [1, None], -(2**63))


@pytest.fixture(scope="module")
def tables(spark):
    schema = (
        "text string, price decimal(12,2), at timestamp_ntz, list array<int>, n bigint"
    )
    return {
        "sales.orders": create_df(
            spark, schema, [EDGE_CASE_ROW, EDGE_CASE_ROW, (None,) * 5]
        ),
        "sales.images": create_df(spark, "n int", [(1,)]),
        "geo.places": create_df(spark, "name string", []),
    }


@pytest.fixture(scope="module")
def snapshot(spark, tables, tmp_path_factory):
    return ExportFolder(Folder(spark, tmp_path_factory.mktemp("exports"))).export_full(
        tables, NOW
    )


@pytest.fixture
def target(spark, tmp_path):
    return open_store(spark, str(tmp_path / "target"))


def test_export_import_round_trip_preserves_rows_and_types(tables, snapshot, target):
    import_snapshot(TableStore(snapshot.folder), target)
    assert target.tables.keys() == tables.keys()
    for name, df in target.read_all().items():
        assert df.dtypes == tables[name].dtypes
        assert sorted(map(str, df.collect())) == sorted(
            map(str, tables[name].collect())
        )

    expected_log = Counter(
        [("sales", "orders", 3), ("sales", "images", 1), ("geo", "places", 0)]
    )
    log_folder = target.folder / "logs"
    assert bag(read_log(snapshot.folder, EXPORT_LOG)) == expected_log
    assert [bag(read_log(log_folder, name)) for name in log_folder.names()] == [
        expected_log
    ]


def test_import_selection_is_case_insensitive_and_remaps_schemas(snapshot):
    selection = ImportSelection(["SALES"], remap={"Sales": "copy"}, exclude=["IMAGES"])
    assert list(preview_import(snapshot, selection)) == ["copy.orders"]
    with pytest.raises(LookupError, match="no schema stock"):
        preview_import(snapshot, ImportSelection(["geo", "stock"]))


def test_import_rejects_incomplete_snapshot(spark, tables, target, tmp_path):
    incomplete_snapshot = open_store(spark, str(tmp_path / "unfinished"))
    incomplete_snapshot.stage("sales.images", tables["sales.images"])
    with pytest.raises(LookupError, match="not a finished snapshot"):
        import_snapshot(incomplete_snapshot, target)


def test_export_can_be_retried_after_failure_but_not_after_success(
    spark, tables, tmp_path
):
    exports = ExportFolder(Folder(spark, tmp_path))
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("n")
    )
    with pytest.raises(PySparkException, match="disk full"):
        exports.export_schema({"geo.places": failing_df}, "geo", NOW)
    assert exports.snapshots("geo") == []

    assert list(exports.export_schema(tables, "geo", NOW).tables) == ["geo.places"]
    with pytest.raises(FileExistsError):
        exports.export_schema(tables, "geo", NOW)


def test_import_does_not_overwrite_table_from_another_source(tables, snapshot, target):
    target.create({"sales.images": tables["geo.places"]})
    with pytest.raises(FileExistsError, match="sales.images"):
        import_snapshot(snapshot, target)


def test_interrupted_import_resumes_without_reloading_committed_tables(
    snapshot, target
):
    def crash_on_orders(name):
        if name == "sales.orders":
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        import_snapshot(snapshot, target, before_commit=crash_on_orders)
    reopened_store = TableStore(target.folder)
    committed_tables = dict(reopened_store.tables)
    assert committed_tables.keys() == {"geo.places", "sales.images"}

    attempts = import_snapshot(snapshot, reopened_store)
    assert attempts == {"geo.places": 1, "sales.images": 1, "sales.orders": 2}
    assert all(
        reopened_store.tables[name] == table for name, table in committed_tables.items()
    )
    assert reopened_store.read("sales.orders").count() == 3


def test_restore_fully_replaces_only_the_selected_schema(tables, snapshot, target):
    existing_tables = ["sales.orders", "sales.extra", "geo.extra"]
    target.create(dict.fromkeys(existing_tables, tables["sales.images"]))
    restore_schema(snapshot, target, "SALES")
    row_counts = {name: df.count() for name, df in target.read_all().items()}
    assert row_counts == {"sales.orders": 3, "sales.images": 1, "geo.extra": 1}


def test_corrupt_snapshot_leaves_target_unchanged(spark, tables, target, tmp_path):
    corrupt_snapshot = ExportFolder(Folder(spark, tmp_path)).export_schema(
        tables, "sales", NOW
    )
    for data_file in Path(corrupt_snapshot.folder.path).glob(
        "tables/sales/orders/*/*.parquet"
    ):
        data_file.unlink()
    target.create({"sales.old": tables["sales.images"]})
    with pytest.raises(OSError, match="0 rows of the 3"):
        replace_schemas(corrupt_snapshot, target, ImportSelection(["sales"]))
    assert list(TableStore(target.folder).tables) == ["sales.old"]


def test_retention_deletes_own_exports_and_only_reports_those_of_prior_runs(
    spark, tables, tmp_path
):
    small_tables = {
        "sales.images": tables["sales.images"],
        "geo.places": tables["geo.places"],
    }
    prior_run, current_run = (ExportFolder(Folder(spark, tmp_path)) for _ in range(2))
    prior_run.export_schema(small_tables, "sales", NOW - timedelta(days=30))
    current_run.export_schema(small_tables, "geo", NOW - timedelta(days=30))
    current_run.export_schema(small_tables, "sales", NOW - timedelta(days=8))
    current_run.export_schema(small_tables, "sales", NOW - timedelta(days=7, hours=23))
    (tmp_path / "sales_exp_00000000_9999").write_text("not an export")

    assert export_with_retention(small_tables, "sales", current_run, NOW) == [
        ExpiredSnapshot(f"{tmp_path}/sales_exp_20231231_1200", removed=False),
        ExpiredSnapshot(f"{tmp_path}/sales_exp_20240122_1200", removed=True),
    ]
    retained = ["sales_exp_20240122_1300", "sales_exp_20240130_1200"]
    assert [
        snapshot.folder.name for snapshot in current_run.snapshots("sales")
    ] == retained
    untouched = {
        "geo_exp_20231231_1200",
        "sales_exp_20231231_1200",
        "sales_exp_00000000_9999",
    }
    assert {path.name for path in tmp_path.iterdir()} == {*retained, *untouched}

    data_file = next((tmp_path / retained[1]).rglob("*.parquet"))
    assert pq.read_metadata(data_file).row_group(0).column(0).compression == "GZIP"
