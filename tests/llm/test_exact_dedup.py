import os
import random
import shutil
from collections import Counter

from pyspark.sql import functions as F

from hubweave.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    deduplicate_files,
    exact_duplicates,
)
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import bag, run_sql

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def copies():
    rng = random.Random(1)
    fragments = ["a", "A", " ", "\t\n", "\x0b", "\N{NO-BREAK SPACE}"]
    rows = [
        (i, "".join(rng.choices(fragments, k=3))) for i in rng.sample(range(300), 300)
    ]
    long_texts = [(400, "long " * 200_000), (401, "long\n" * 200_000)]
    return [*rows, (None, rows[0][1]), *long_texts, *EDGE_CASE_ROWS]


def test_duplicate_groups_match_reference_sql(spark, corpus):
    data_dir = corpus(documents=copies())
    columns, expected = run_sql(data_dir, EXACT_DUPLICATES_SQL)
    result_df = exact_duplicates(spark, data_dir)
    assert (result_df.columns, bag(result_df)) == (columns, Counter(expected))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_do_not_merge_different_texts(spark, corpus, as_if_huge):
    data_dir = corpus(documents=copies())
    result_df = deduplicate_files(
        spark,
        f"{data_dir}/documents.parquet",
        digest=lambda text: F.substring(F.md5(text), 1, 1),
    )
    expected = run_sql(data_dir, EXACT_DUPLICATES_SQL)[1]
    assert bag(result_df, *DECISION_COLUMNS) == Counter(row[:4] for row in expected)


def test_state_persists_across_runs_and_crashes(spark, corpus, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "state"
    landing_dir.mkdir()

    def ingest_file(filename, rows, mtime):
        shutil.copy(
            f"{corpus(documents=rows)}/documents.parquet", landing_dir / filename
        )
        os.utime(landing_dir / filename, (mtime, mtime))
        return bag(
            deduplicate_files(spark, str(landing_dir), str(checkpoint_dir)),
            *DECISION_COLUMNS,
        )

    assert deduplicate_files(spark, str(landing_dir), str(checkpoint_dir)).count() == 0
    assert ingest_file("first.parquet", [(5, "x y")], 10**9) == Counter(
        [(5, 5, 1, True)]
    )
    # Delete the commit log to simulate a crash before the first batch was committed.
    for commit_file in checkpoint_dir.glob("commits/*"):
        commit_file.unlink()
    decisions = ingest_file(
        "dated long ago.parquet", [(2, "x\ny"), (9, "x  y"), (7, "z")], 10**8
    )
    assert decisions == Counter(
        [*((i, 2, 3, i == 2) for i in (2, 5, 9)), (7, 7, 1, True)]
    )
    assert list(checkpoint_dir.glob("state/0/*/SSTs/*.sst"))
