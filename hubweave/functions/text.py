"""String expressions that follow the source systems' convention of treating empty strings as null.

"Space" means U+0020 throughout, and positions are 1-based and measured in code points.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, excluding arrays of strings."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def empty_text_as_null(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace empty strings with null in every string column not listed in `exclude`."""
    target_cols = {
        quoted(name) for name in get_string_columns(df) if name not in exclude
    }
    if not target_cols:
        return df
    all_cols = map(quoted, df.columns)
    return df.selectExpr(
        [f"nullif({c}, '') AS {c}" if c in target_cols else c for c in all_cols]
    )


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def slice_text(
    text: Column | str, start: Column | int, length: Column | int | None = None
):
    """Return the substring from `start`, optionally limited to `length`. A start of 0 acts as 1."""
    return null_if_empty(
        F.substr(text, F.lit(start), None if length is None else F.lit(length))
    )


def find_char(text: Column | str, char: str, last: bool = False) -> Column:
    """Return the first or last position of `char`, or 0 if it is not found."""
    if not last:
        return F.instr(text, char)
    return F.length(text) - F.length(F.substring_index(text, char, -1))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns of any type and string literals, skipping nulls."""
    return F.concat_ws("", *(F.lit(part).cast("string") for part in parts))


def split_contact(
    full_name: Column | str, corrected: bool = False
) -> tuple[Column, Column]:
    """Split a full name into first and last name.

    The legacy rule takes the first name up to the last space and the last name from the first
    space, so 'Ab Cd Ef' gives 'Ab Cd ' and 'Cd Ef'. The corrected rule splits once, at the last
    space, and gives 'Ab Cd' and 'Ef'. Both rules treat a single word as a last name.
    """
    if corrected:
        full_name = F.trim(full_name)
    last_space = find_char(full_name, " ", last=True)
    first_name = slice_text(full_name, 1, last_space)
    if corrected:
        return trim_to_null(first_name), slice_text(full_name, last_space + 1)
    return first_name, trim_to_null(slice_text(full_name, find_char(full_name, " ")))


def normalise_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null for placeholders without an '@'."""
    return F.when(F.instr(email, "@") > 0, F.lower(F.trim(email)))


def normalise_phone(phone: Column | str) -> Column:
    """Return the digits of a phone number, or null if there are too few to use as an identifier."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def normalise_name(name: Column | str) -> Column:
    """Normalise a name for matching: lowercase it and remove spaces, commas and full stops."""
    return null_if_empty(F.translate(F.lower(name), " ,.", ""))
