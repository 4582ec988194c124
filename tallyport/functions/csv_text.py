"""Parse CSV text with a variable number of fields per row.

``from_csv`` requires a single schema per query, but a table of many uploads has no common schema. Two
dialects are supported: *lenient*, which matches the defaults of Spark's CSV reader, and *standard*,
which follows RFC 4180. All regex repetition is possessive, so matching never backtracks and long
values cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_LENIENT_FIELD = r'(?s),((?:"(?:[^"\\]++|\\.?|"")*+)?[^,]*+)'
_LENIENT_QUOTED = r'(?s)\A"((?:[^"\\]++|\\.?)*+)"?\z'
_QUOTED_SECTION = r'(?s)"(?:[^"\\]++|\\.?)*+"?'
_STANDARD_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def is_blank_line(line: Column) -> Column:
    return ltrim(line) == ""


def count_occurrences(text: Column, ascii_character: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, ascii_character))


def has_odd_quotes(line: Column) -> Column:
    return count_occurrences(line, lit('"')) % 2 == 1


def remove_quoted_sections(line: Column) -> Column:
    """Remove quoted sections from a line so that any candidate delimiter can be counted."""
    return when(
        line.contains('"'), regexp_replace(line, _QUOTED_SECTION, "")
    ).otherwise(line)


def lenient_split(line: Column) -> Column:
    """Split a line into raw fields. A quoted field extends to its closing quote, if it has one."""
    return _split_fields(line, _LENIENT_FIELD)


def lenient_value(field: Column) -> Column:
    """Parse a raw field from ``lenient_split``, returning null for an empty value.

    Outer quotes are removed and a backslash escapes an inner quote. A field with any other quoting, such
    as doubled quotes, keeps its outer quotes.
    """
    unquoted = replace(
        regexp_replace(field, _LENIENT_QUOTED, "$1"), lit('\\"'), lit('"')
    )
    return _parse_field(field, unquoted)


def lenient_fields(line: Column) -> Column:
    return transform(lenient_split(line), lenient_value)


def is_standard_record(record: Column) -> Column:
    """Check that every field either contains no quotes or is fully quoted with its inner quotes doubled."""
    return ~record.contains('"') | record.rlike(
        rf"\A(?>{_STANDARD_FIELD})(?:,(?>{_STANDARD_FIELD}))*+\z"
    )


def standard_fields(record: Column) -> Column:
    """Parse a record that passes ``is_standard_record`` into its values. Empty values become null."""

    def parse_value(field: Column) -> Column:
        return _parse_field(
            field, replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        )

    return transform(_split_fields(record, f",({_STANDARD_FIELD})"), parse_value)


def _split_fields(text: Column, comma_field_pattern: str) -> Column:
    matched_fields = regexp_extract_all(
        concat(lit(","), text), lit(comma_field_pattern), 1
    )
    return when(text.contains('"'), matched_fields).otherwise(split(text, ","))


def _parse_field(field: Column, unquoted: Column) -> Column:
    quoted_value = when((field != '""') & (field != '"'), unquoted)
    return when(field.startswith('"'), quoted_value).when(field != "", field)
