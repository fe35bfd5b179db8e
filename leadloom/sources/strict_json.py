"""Strict JSON parsing per RFC 8259: exactly one value, with no trailing content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.relational import with_column_computed_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_UP_TO_FRACTION = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+-]*+)'
)


def with_json(
    df: DataFrame, name: str, text: Column, schema: str, array: bool = False
) -> DataFrame:
    """Parse `text` into column `name` as an object matching `schema`, or an array of them if `array` is set.

    The column is null if the text is malformed or does not match the schema. `from_json` ignores
    trailing content, so the text is wrapped as the first value of a two-entry map with sentinel keys
    derived from its hash. The parsed map has exactly those keys only if the text was a single value.
    The sentinels sit outside that value, so they cannot collide with its own keys.

    For duplicate keys, the last value is kept. This function enables `spark.sql.variant.allowDuplicateKeys`
    on the session so that VARIANT values behave the same way.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value_type = f"ARRAY<STRUCT<{schema}>>" if array else f"STRUCT<{schema}>"
    start_key, end_key = (
        F.concat(F.lit(prefix), F.xxhash64("_text")) for prefix in "<>"
    )
    wrapped = F.concat(
        F.lit('{"entries":{"'),
        start_key,
        F.lit('":'),
        "_text",
        F.lit(',"'),
        end_key,
        F.lit('":null}}'),
    )
    parsed = F.from_json(
        wrapped, f"entries MAP<STRING, {value_type}>, broken STRING", _OPTIONS
    )

    is_valid = F.col("_json.broken").isNull() & (
        F.map_keys("_json.entries") == F.array(start_key, end_key)
    )
    return (
        with_column_computed_once(df.withColumn("_text", text), "_json", parsed)
        .withColumn(name, F.when(is_valid, F.get(F.map_values("_json.entries"), 0)))
        .drop("_text", "_json")
    )


def quote_fractions(text: Column | str) -> Column:
    """Quote numbers with a fraction or exponent in well-formed JSON to preserve their original formatting."""
    return F.regexp_replace(text, _UP_TO_FRACTION, '$1"$2"')
