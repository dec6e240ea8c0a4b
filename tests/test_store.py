from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from hubweave.sources.files import Folder, create_scratch_folder
from hubweave.sources.store import open_store
from tests.support import bag, create_df

SCHEMA = "n int, text string"


@pytest.fixture
def store(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "store"))
    store.create({"s.t": create_df(spark, SCHEMA, [(1, "one")])})
    return store


def reopen_store(store):
    return open_store(store.spark, store.folder.path)


def test_staged_rows_are_invisible_until_committed(spark, store):
    staged = store.stage("s.t", create_df(spark, SCHEMA, [(2, "two")]))
    assert reopen_store(store).read("s.t").count() == 1
    previous_table = store.tables["s.t"]
    store.commit(append={"s.t": staged}, marks={"s.job": 1})

    reopened_store = reopen_store(store)
    assert (reopened_store.read("s.t").count(), reopened_store.marks) == (
        2,
        {"s.job": 1},
    )
    assert reopened_store.tables["s.t"].since(previous_table) == staged


def test_append_matches_columns_by_name_and_rejects_unknown_columns(spark, store):
    assert store.append("s.t", create_df(spark, "text string", [("two",)])) == 1
    with pytest.raises(ValueError, match="has columns"):
        store.append("s.t", create_df(spark, "other string", [("x",)]))
    assert bag(store.read("s.t")) == Counter([(1, "one"), (None, "two")])


def test_empty_clone_supports_append(store):
    store.create_like("s.clone", store.read("s.t"))
    assert store.read("s.clone").count() == 0
    store.append("s.clone", store.read("s.t"))
    assert bag(store.read("s.clone")) == bag(store.read("s.t"))


def test_table_can_be_overwritten_with_rows_derived_from_itself(store):
    doubled_df = store.read("s.t").selectExpr("n * 2 AS n", "text")
    store.commit(replace={"s.t": store.stage("s.t", doubled_df)})
    assert bag(store.read("s.t")) == Counter([(2, "one")])


def test_concurrent_writer_fails_instead_of_overwriting_commit(store):
    concurrent_store = reopen_store(store)
    store.commit(marks={"s.first": True})
    with pytest.raises(FileExistsError):
        concurrent_store.commit(drop_schemas=["s"])
    assert "s.t" in reopen_store(store).tables


def test_cleanup_removes_only_files_written_by_same_instance(spark, store):
    reopened_store = reopen_store(store)
    reopened_store.stage("s.t", create_df(spark, SCHEMA, []))
    reopened_store.commit(drop_schemas=["s"])
    reopened_store.tidy()
    assert reopened_store.unused_folders() == [
        f"{store.folder.path}/{store.tables['s.t'].parts[0]}"
    ]


@pytest.mark.parametrize("name", ["table", "a.b.c", "../x.y", "s.t/.."])
def test_rejects_malformed_table_names_and_path_traversal(store, name):
    with pytest.raises(ValueError, match="schema.table"):
        store.stage(name, store.read("s.t"))


def test_create_fails_if_table_or_folder_exists(spark, store, tmp_path):
    with pytest.raises(FileExistsError):
        store.create({"s.t": store.read("s.t")})
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).create("store")


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    with create_scratch_folder(spark, "test") as scratch:
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert Path(scratch.path).parent == Path(checkpoint_dir)
        assert scratch.exists()
    assert not scratch.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
