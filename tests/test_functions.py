from datetime import date, datetime

from pyspark.sql import functions as F

from hubweave.functions import codes, text, units
from tests.support import create_df

X = "x"


def evaluate(spark, inputs, *expressions, kind="string"):
    """Map each input to the value of the expression, or to a tuple if there are several."""
    df = create_df(spark, f"x {kind}", [(value,) for value in inputs]).select(
        X, *expressions
    )
    return {
        row[0]: row[1] if len(expressions) == 1 else row[1:] for row in df.collect()
    }


def test_legacy_split_includes_middle_names_in_both_parts(spark):
    expected = {
        "Ann Lee": ("Ann ", "Lee"),
        "Mary Ann Lee": ("Mary Ann ", "Ann Lee"),
        "Lee": (None, "Lee"),
        "Lee ": ("Lee ", None),
        " Lee": (" ", "Lee"),
        "Ann\tLee": (None, "Ann\tLee"),
        "  ": ("  ", None),
        None: (None, None),
    }
    assert evaluate(spark, expected, *text.split_contact(X)) == expected


def test_corrected_split_uses_the_last_space_as_delimiter(spark):
    expected = {
        " Mary Ann  Lee ": ("Mary Ann", "Lee"),
        "𝒜 Øre": ("𝒜", "Øre"),
        "Lee ": (None, "Lee"),
        "  ": (None, None),
        None: (None, None),
    }
    assert evaluate(spark, expected, *text.split_contact(X, corrected=True)) == expected


def test_find_char_returns_zero_when_not_found(spark):
    expected = {"a.b.c": (2, 4), ".": (1, 1), "abc": (0, 0), None: (None, None)}
    actual = evaluate(
        spark, expected, text.find_char(X, "."), text.find_char(X, ".", last=True)
    )
    assert actual == expected


def test_empty_slices_and_blank_text_are_null(spark):
    expected = {" ab ": (" a", None, "ab"), " ": (" ", None, None)}
    slices = text.slice_text(X, 0, 2), text.slice_text(X, 1, 0)
    assert evaluate(spark, expected, *slices, text.trim_to_null(X)) == expected


def test_concat_treats_null_as_empty_string(spark):
    expected = {7: "<7>", None: "<>"}
    assert (
        evaluate(spark, expected, text.concat_text("<", F.col(X), ">"), kind="int")
        == expected
    )


def test_email_and_phone_normalisation_ignores_placeholders(spark):
    expected = {
        " Ann@Example.test ": ("ann@example.test", None),
        "none": (None, None),
        "(555) 010-0": (None, "5550100"),
        "555-010 ٣": (None, None),
    }
    assert (
        evaluate(spark, expected, text.normalise_email(X), text.normalise_phone(X))
        == expected
    )


def test_corrected_os_class_tries_the_shortest_pattern_last(spark):
    expected = {
        "mssql": ("SS", "W"),
        "business-linux": ("SS", "L"),
        "ss2": ("SS", "SS"),
        "windows-mysql": ("L", "L"),
        "Linux": ("na", "na"),
        None: ("na", "na"),
    }
    os_classes = codes.os_class(F.col(X)), codes.os_class(F.col(X), corrected=True)
    assert evaluate(spark, expected, *os_classes) == expected


def test_monitoring_and_test_segments_are_not_linkable(spark):
    expected = {
        "monitor": True,
        "Test": True,
        "linuxmon": False,
        "a-test-1": False,
        None: False,
    }
    assert evaluate(spark, expected, codes.is_linkable(F.col(X))) == expected


def test_maps_codes_and_replaces_placeholders(spark):
    expected = {
        "a": ("first", "a"),
        "c": ("second", "-"),
        "z": ("na", "z"),
        None: ("na", "-"),
    }
    mapped = codes.map_codes(
        F.col(X), {"first": ["a", "b"], "second": ["c"], "unused": []}, "na"
    )
    replaced = codes.coalesce_placeholders(F.col(X), F.lit("-"), ["c"])
    assert evaluate(spark, expected, mapped, replaced) == expected


def test_date_functions_do_not_depend_on_session_time_zone(spark):
    # In the session time zone, daylight saving skips from 02:00 to 03:00 on 24 September 2023.
    end_time = units.timestamp_ntz_literal(datetime(2023, 10, 2, 2, 30))
    day = date(2023, 9, 24)
    expected = {
        datetime(2023, 9, 24, 2, 30): (8, True, "09/24/2023"),
        datetime(2023, 9, 24, 2, 30, 0, 1): (7, True, "09/24/2023"),
        datetime(2023, 9, 25): (7, False, "09/25/2023"),
        None: (None, None, None),
    }
    timestamp = F.col(X)
    expressions = (
        units.full_days_between(timestamp, end_time),
        units.in_date_range(timestamp, day, day),
        units.format_day(X),
    )
    assert evaluate(spark, expected, *expressions, kind="timestamp_ntz") == expected
