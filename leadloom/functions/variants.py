"""Predicates and casts for JSON values stored as VARIANT.

A missing key is SQL null, while an explicit JSON null is a variant. The predicates never return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null

# Falsy JSON values, as serialized by Spark.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def _type_name(value: Column) -> Column:
    return fill_null(F.schema_of_variant(value), "VOID")


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return _type_name(value) == "STRING"


def is_optional_string(value: Column) -> Column:
    """Check whether the value is a JSON string, null or missing."""
    return _type_name(value).isin("STRING", "VOID")


def is_integer(value: Column) -> Column:
    """Check whether the value is a JSON number written without a fraction or exponent."""
    return _type_name(value) == "BIGINT"


def is_numeric(value: Column) -> Column:
    """Check whether the value is a JSON number or a boolean (treated as 1 or 0)."""
    return F.substring_index(_type_name(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE", "BOOLEAN"
    )


def is_whole(value: Column) -> Column:
    """Check whether a numeric value's fractional part is exactly zero."""
    number = value.try_cast("double")
    has_decimal_fraction = _type_name(value).startswith("DECIMAL") & F.to_json(
        value
    ).rlike(r"\.0*+[1-9]")
    return fill_null((number == F.rint(number)) & ~has_decimal_fraction, False)


def truncate_fraction(value: Column) -> Column:
    """Truncate a numeric value toward zero before casting to double, which could otherwise round it up."""
    return F.coalesce(value.try_cast("bigint").cast("double"), value.try_cast("double"))


def is_filled(value: Column) -> Column:
    """Check whether the value is truthy: present and not null, false, zero or empty."""
    return ~fill_null(F.to_json(value), "null").isin(*_EMPTY_VALUES)


def as_text(value: Column) -> Column:
    """Return strings unquoted and other values as JSON text, preserving nulls."""
    return value.try_cast("string")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Return null for any other value."""
    return value.try_cast("array<variant>")
