"""Strict text parsers for the drop-folder feeds.

Each `parse_` function returns null for invalid input and never fails a job. They are stricter
than Spark's casts, which would accept '1e5' as a quantity and '2022' as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep Java's regex engine from recursing on quoted fields of thousands of characters.
_FIELD_AND_SEPARATOR_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|[^{0}]*+){0}'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}"


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV line on separators outside quotes. Use `field_text` to clean the resulting fields."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(_FIELD_AND_SEPARATOR_PATTERN.format(separator)),
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, separator)
    )


def field_text(field: Column) -> Column:
    """Unquote and trim a CSV field, returning null if the result is empty."""
    return F.nullif(F.trim(unquote_field(field)), F.lit(""))


def unquote_field(field: Column) -> Column:
    """Unquote a CSV field, preserving the spaces in its value."""
    trimmed = F.trim(field)
    unquoted = F.replace(
        trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(trimmed.like('"%"'), unquoted).otherwise(field)


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss.SSSSSS timestamp without a time zone."""
    return _null_unless_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double: an optional minus sign, digits, and an optional fractional part."""
    return _null_unless_matches(text, r"-?[0-9]+(?:\.[0-9]+)?").try_cast("double")


def parse_count(text: Column) -> Column:
    """Parse one to nine digits as an int."""
    return _null_unless_matches(text, "[0-9]{1,9}").try_cast("int")


def parse_code(text: Column) -> Column:
    """Parse like `parse_count`, but allow a trailing '.0'."""
    return F.regexp_extract(text, r"\A([0-9]{1,9})(?:\.0)?\z", 1).try_cast("int")


def parse_integer(text: Column) -> Column:
    """Parse a bigint, allowing a leading minus sign and a trailing '.0'."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0)?\z", 1).try_cast("bigint")


def parse_store_id(text: Column) -> Column:
    """Parse a digits-only string as a bigint."""
    return _null_unless_matches(text, "[0-9]+").try_cast("bigint")


def parse_item_id(text: Column) -> Column:
    """Parse a positive integer, allowing the trailing '.0' that spreadsheet exports append to ids."""
    return F.regexp_extract(text, r"\A0*+([0-9]+)(?:\.0)?\z", 1).try_cast("bigint")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
