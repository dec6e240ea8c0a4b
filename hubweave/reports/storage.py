"""Read-only storage usage and retention reports over a file inventory. No files are deleted.

An inventory has one row per file: its storage `area`, `path`, `length` and `modified` time. It can
be an object store's inventory export, or come from `sources.listing.build_file_inventory`.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.functions.codes import first_match
from hubweave.functions.units import (
    GIB,
    bytes_to_gib,
    timestamp_ntz_literal,
    full_days_between,
)
from hubweave.transfer.exports import RETENTION_DAYS, SNAPSHOT_FILE_PATTERN

DEFAULT_QUOTA = 20 * GIB
EXPORT_FILE_PATTERNS = ("%.dmp.gz", "%.log", SNAPSHOT_FILE_PATTERN)


def space_usage(
    files: DataFrame,
    quotas: Mapping[str, int] | None = None,
    default_quota: int = DEFAULT_QUOTA,
) -> DataFrame:
    """Return the usage and quota of each storage area in GiB. Input quotas are in bytes."""
    quota_overrides = (
        (F.col("area") == area, size) for area, size in (quotas or {}).items()
    )
    used_bytes = F.sum("length")
    quota_bytes = first_match(quota_overrides, default_quota)
    return files.groupBy("area").agg(
        F.count("*").alias("files"),
        bytes_to_gib(used_bytes).alias("used_gib"),
        bytes_to_gib(quota_bytes).alias("limit_gib"),
        (used_bytes > quota_bytes).alias("over_quota"),
    )


def expired_files(
    files: DataFrame,
    run_time: datetime,
    patterns: Sequence[str] = EXPORT_FILE_PATTERNS,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return files that match a `LIKE` pattern and are more than `retention_days` full days old."""
    matches_pattern = reduce(
        operator.or_, map(F.col("path").like, patterns), F.lit(False)
    )
    age_days = full_days_between(F.col("modified"), timestamp_ntz_literal(run_time))
    expired = files.filter(matches_pattern & (age_days > retention_days))
    return expired.select("area", "path", "modified", age_days.alias("age_days"))
