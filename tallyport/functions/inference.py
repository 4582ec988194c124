"""Type inference for CSV values, implemented as an aggregation.

Each value is mapped to a bitmask of compatible types, one bit per type. ``bit_and`` over a column
gives the types compatible with all of its values, so the result is independent of row order and
partitioning, and masks from multiple files can be merged without rereading the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    get,
    lit,
    octet_length,
    replace,
    when,
    xxhash64,
)

# Inferable types, narrowest first, mapped to their Spark types.
SPARK_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "decimal": "decimal(38,0)",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
    "string": "string",
}
TYPES_BY_CLASS = {
    "numeric": ("int", "bigint", "decimal", "double"),
    "text": ("string",),
    "other": ("date", "timestamp", "boolean"),
}
# One character per type, so that a file's column types can be encoded in a short string.
TYPE_CODES = {name: str(position) for position, name in enumerate(SPARK_TYPES)}

# Accepted string formats for each type.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Inf",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?)?",
    "boolean": r"(?i:true|false)",
}

_TYPE_BITS = {name: 1 << position for position, name in enumerate(SPARK_TYPES)}


def matches_type_pattern(text: Column, type_name: str) -> Column:
    """Check whether ``text`` matches the type's format. Numeric range and date validity are not checked."""
    return text.rlike(rf"\A(?:{_TYPE_PATTERNS[type_name]})\z")


def compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with ``text``. Nulls return null and do not affect inference.

    Cheap checks run first, so nearly every value is matched against at most one regular expression.
    """
    size = octet_length(text)
    word_mask = (
        when(size > len("false"), _type_mask())
        .when(text.isin("NaN", "Inf"), _type_mask("double"))
        .when(matches_type_pattern(text, "boolean"), _type_mask("boolean"))
        .otherwise(_type_mask())
    )
    datetime_mask = (
        when(text.try_cast(SPARK_TYPES["timestamp"]).isNull(), _type_mask())
        .when(size == len("yyyy-MM-dd"), _type_mask("date", "timestamp"))
        .otherwise(_type_mask("timestamp"))
    )
    as_decimal = text.try_cast(SPARK_TYPES["decimal"])
    integer_mask = (
        when(
            (size < 10) | as_decimal.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "decimal", "double"),
        )
        .when(
            as_decimal.between(-(2**63), 2**63 - 1),
            _type_mask("bigint", "decimal", "double"),
        )
        .when(as_decimal.isNotNull(), _type_mask("decimal", "double"))
        .otherwise(_type_mask("double"))
    )
    return (
        when(text >= "A", word_mask)
        .when(
            text.contains("-") & matches_type_pattern(text, "timestamp"), datetime_mask
        )
        .when(~text.contains(".") & matches_type_pattern(text, "int"), integer_mask)
        .when(matches_type_pattern(text, "double"), _type_mask("double"))
        .when(text.isNotNull(), _type_mask())
    )


def includes_type(mask: Column, type_name: str) -> Column:
    return mask.bitwiseAND(_TYPE_BITS[type_name]) != 0


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, defaulting to ``string`` for a column with no values."""
    lowest_bit = bit_count(mask.bitwiseAND(-mask) - 1)
    return coalesce(get(lit(list(SPARK_TYPES)), lowest_bit), lit("string"))


def classify_type(type_name: Column) -> Column:
    return coalesce(
        *(
            when(type_name.isin(*names), type_class)
            for type_class, names in TYPES_BY_CLASS.items()
        )
    )


def canonical_text(text: Column, type_name: Column) -> Column:
    """Normalize a value to the canonical string for its column's type, so that 007 equals 7 and TRUE equals true."""
    return _canonicalize(text, lambda name: type_name == name, is_shown=True)


def canonical_by_code(text: Column, type_code: Column, is_shown: bool = True) -> Column:
    """Like ``canonical_text``, but takes a ``TYPE_CODES`` code. Unless ``is_shown``, doubles are hashed for comparison."""
    return _canonicalize(text, lambda name: type_code == TYPE_CODES[name], is_shown)


def _canonicalize(
    text: Column, has_type: Callable[[str], Column], is_shown: bool
) -> Column:
    def normalize_as(name: str) -> Column:
        return text.try_cast(SPARK_TYPES[name]).cast("string")

    # Skip parsing for integers with no sign or leading zero, and for timestamps with second precision.
    integer_text = when(text >= "1", text).otherwise(normalize_as("decimal"))
    in_seconds = octet_length(text) == len("yyyy-MM-dd HH:mm:ss")
    timestamp_text = when(in_seconds, replace(text, lit("T"), lit(" "))).otherwise(
        normalize_as("timestamp")
    )
    # Adding zero turns -0.0 into 0.0. XXH64 maps doubles one-to-one to longs, which are much faster to format.
    number = text.try_cast("double") + 0.0
    double_text = (
        number if is_shown else when(text.isNotNull(), xxhash64(number))
    ).cast("string")
    return (
        when(has_type("string") | has_type("date"), text)
        .when(has_type("double"), double_text)
        .when(has_type("timestamp"), timestamp_text)
        .when(has_type("boolean"), normalize_as("boolean"))
        .otherwise(integer_text)
    )


def _type_mask(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in (*type_names, "string"))
