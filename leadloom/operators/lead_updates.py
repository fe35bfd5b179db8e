"""Upsert exported records of new and changed leads into a table with one row per lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadloom import schemas
from leadloom.operators.leads import filter_with_id
from leadloom.operators.relational import latest_per_key

INSERTED, UPDATED, UNCHANGED = CHANGES = ("inserted", "updated", "unchanged")


def get_latest_updates(records: DataFrame) -> DataFrame:
    """Return the latest record for each `id`, ordered by `filename` and then by row number."""
    return latest_per_key(filter_with_id(records), ["id"], ["filename", "row_no"]).drop(
        "row_no"
    )


def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each update with its `existing` row. Columns in `updates` take precedence, even when null.

    `change` holds the change type and `changed_fields` lists the modified columns, treating null and the
    empty string as equal. `differs` flags rows that must be written, even if that is their only difference.
    """
    exported_fields = [
        field for field in StructType.fromDDL(schemas.LEAD_RECORD) if field.name != "id"
    ]
    old_row = F.col("_old")
    field_names = [field.name for field in exported_fields]
    changed_fields = F.array(
        *(
            F.when(old_row.isNotNull() & _is_changed(field), field.name)
            for field in exported_fields
        )
    )
    is_identical = F.struct(*field_names).eqNullSafe(
        F.struct(*(old_row[name].alias(name) for name in field_names))
    )
    return (
        updates.join(existing.select("id", F.struct("*").alias("_old")), "id", "left")
        .withColumns(
            {
                name: old_row[name]
                for name in existing.columns
                if name not in updates.columns
            }
        )
        .withColumns(
            {
                "changed_fields": F.array_compact(changed_fields),
                "differs": old_row.isNull() | ~is_identical,
            }
        )
        .withColumn(
            "change",
            F.when(old_row.isNull(), INSERTED).when(
                F.size("changed_fields") > 0, UPDATED
            ),
        )
        .fillna({"change": UNCHANGED})
        .drop("_old")
    )


def _is_changed(field: StructField) -> Column:
    old = F.col("_old")[field.name]
    new = F.col(field.name)
    if isinstance(field.dataType, StringType):
        old = F.nullif(old, F.lit(""))
        new = F.nullif(new, F.lit(""))
    return ~old.eqNullSafe(new)
