from itertools import count

import pytest

from tests import support


@pytest.fixture(scope="session")
def spark():
    return support.create_spark_session()


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Return the path to a copy of the smallest sample dataset with dirty data injected."""
    output_dir = tmp_path_factory.mktemp("messy")
    return support.write_dirty_copy(support.get_sample_data_dir("sf0.001"), output_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a factory that writes source tables from lists of rows and returns their directory."""
    counter = count()
    return lambda **tables: support.write_source_tables(
        tmp_path / f"delivery-{next(counter)}", tables
    )


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing so small tables get large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with support.session_settings(spark, settings):
        yield


@pytest.fixture
def small_catalogs_only(spark):
    """Lower the broadcast threshold to fit tables with a few rows, but not thousands."""
    with support.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ):
        yield
