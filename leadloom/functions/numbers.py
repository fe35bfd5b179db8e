"""Numeric expressions that do not overflow or raise on any input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

DIGITS = "[0-9]++"
INTEGER = f"[+-]?{DIGITS}"
DECIMAL = rf"[+-]?(?:{DIGITS}\.?[0-9]*+|\.{DIGITS})(?:[eE]{INTEGER})?"


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_int(value: Column) -> Column:
    """Truncate toward zero and clamp to the INT range."""
    return clamp(value, INT_MIN, INT_MAX).cast("int")


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches `pattern`, otherwise return null. A plain cast would accept ' 5', 'NaN' or '5d'."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def label_by_threshold(
    value: Column, thresholds: Mapping[int, object], default: object
) -> Column:
    """Return the label of the highest threshold the value meets, or `default` for lower values and nulls."""
    cases = [
        F.when(value >= threshold, thresholds[threshold])
        for threshold in sorted(thresholds, reverse=True)
    ]
    return F.coalesce(*cases, F.lit(default))


def stable_hash(text: Column | str) -> Column:
    """Return the first 32 bits of the text's MD5 hash, which is deterministic across processes and engines."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
