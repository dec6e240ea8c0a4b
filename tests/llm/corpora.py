"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable, Mapping
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubweave.llm.corpus import SCHEMAS
from tests.support import create_df

# Null and blank texts, unusual characters, a duplicate row, and null or duplicate IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (
        9004,
        "İ \N{KELVIN SIGN} ÄÖ 𝒜\x00 no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}\x1c\x85x",
    ),
    (9005, "this row is delivered twice"),
    (9005, "this row is delivered twice"),
    (9006, "one id"),
    (9006, "for two texts"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "1234 !?"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row rows score size copies count keep kept first node words label line".split()
)


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text, ...) rows, adding columns with conflicting names."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return create_df(spark, SCHEMAS["documents"], padded_rows).withColumns(
        extra_columns
    )


def write_corpus(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty and short rows are null-padded."""
    output_dir.mkdir(parents=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip_longest(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def is_in_fold(doc_id: int | None, fold: int, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
