"""Strict CSV field parsing. Malformed values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long input.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving whitespace and quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unescaped)
        .otherwise(field)
    )


def parse_value(text: Column, dtype: str) -> Column:
    """Parse a string as the source column type ``dtype``.

    Dates must be valid ``yyyy-MM-dd`` dates. Numbers must use plain decimal notation and fit the
    type, and are rounded half away from zero to its scale. Booleans are ``true`` or ``false``,
    case-insensitive.
    """
    if dtype == "string":
        return text
    pattern = {"date": _DATE_PATTERN, "boolean": _BOOLEAN_PATTERN}.get(
        dtype, _NUMBER_PATTERN
    )
    # Spreadsheets export integers as 3.0, which an int cast rejects, so cast to decimal first.
    value = text.try_cast("decimal(10,0)") if dtype == "int" else text
    return F.when(text.rlike(pattern), value.try_cast(dtype))


def cast_to_declared_type(name: str, stored_type: str | None, dtype: str) -> Column:
    """Cast a column to its declared type. Strings are parsed and missing columns become null."""
    column = F.col(name) if stored_type else F.lit(None)
    return (
        parse_value(column, dtype)
        if stored_type == "string"
        else column.try_cast(dtype)
    ).alias(name)
