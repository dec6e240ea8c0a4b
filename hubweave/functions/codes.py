"""Column expressions that map source system codes and labels to their hub equivalents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNCLASSIFIED = "na"

# Pairs of (platform segment substring, operating system class).
OS_PATTERNS = (
    ("ss", "SS"),
    ("mssql", "W"),
    ("mysql", "L"),
    ("oracle", "L"),
    ("windows", "W"),
    ("freebsd", "F"),
    ("solaris", "S"),
    ("linux", "L"),
)


def first_match[T](
    cases: Iterable[tuple[Column, T]], default: T | None = None
) -> Column:
    """Return the label of the first true condition, or `default`."""
    return F.coalesce(
        *(F.when(condition, label) for condition, label in cases), F.lit(default)
    )


def classify_patterns(
    text: Column, patterns: Iterable[tuple[str, str]], default: str
) -> Column:
    """Return the label of the first pattern found in `text` (case-sensitive), or `default`."""
    return first_match(
        ((text.contains(pattern), label) for pattern, label in patterns), default
    )


def map_codes(
    code: Column, mapping: Mapping[str, Sequence[str]], default: str | None = None
) -> Column:
    """Return the label whose code list contains `code`, or `default` if it is unmapped or null."""
    return first_match(
        ((code.isin(*codes), label) for label, codes in mapping.items()), default
    )


def coalesce_placeholders(
    value: Column, fallback: Column, placeholders: Sequence[str]
) -> Column:
    """Return `fallback` if `value` is null or a placeholder, otherwise `value`."""
    return F.when(value.isNull() | value.isin(*placeholders), fallback).otherwise(value)


def os_class(segment: Column, corrected: bool = False) -> Column:
    """Classify a platform segment by operating system.

    The legacy order checks 'ss' first, which also matches 'mssql' and 'business-linux'. The
    corrected order checks it last.
    """
    patterns = (*OS_PATTERNS[1:], OS_PATTERNS[0]) if corrected else OS_PATTERNS
    return classify_patterns(segment, patterns, UNCLASSIFIED)


def is_linkable(segment: Column) -> Column:
    """Check whether a segment is non-null and customer-facing (not monitoring or test)."""
    return segment.isNotNull() & ~segment.endswith("mon") & ~segment.contains("test")
