from itertools import count

import pytest

from hubweave.llm.corpus import BROADCAST_SETTING
from tests.llm.corpora import write_corpus
from tests.support import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Limit partitions: each costs a Python task, and a few suffice to test cross-partition results."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a factory that writes corpus tables from lists of rows and returns their directory."""
    counter = count()
    return lambda **tables: write_corpus(tmp_path / f"corpus-{next(counter)}", tables)


@pytest.fixture
def as_if_huge(spark, as_if_large):
    """Extend `as_if_large` to disable decision-table broadcasts and use small Arrow batches."""
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with session_settings(spark, settings):
        yield
