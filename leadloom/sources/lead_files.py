"""Parse lead files: CRM exports in CSV and scoring input as JSON arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadloom import schemas
from leadloom.functions import variants
from leadloom.functions.dates import parse_iso_date
from leadloom.functions.numbers import INTEGER, parse_as
from leadloom.operators.relational import with_column_computed_once
from leadloom.sources import csv_files
from leadloom.sources.strict_json import quote_fractions, with_json

# Schema of a JSON lead. `company_size` is a VARIANT so that a type mismatch nulls only that field.
JSON_LEAD_FIELDS = {
    "lead_id": "STRING",
    "company_name": "STRING",
    "industry": "STRING",
    "company_size": "VARIANT",
    "job_title": "STRING",
    "deal_stage": "STRING",
    "last_activity_date": "STRING",
    "lead_source": "STRING",
    "notes": "STRING",
    "email": "STRING",
    "phone": "STRING",
}

_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_records(
    spark: SparkSession, path: str, require_id: bool = False
) -> DataFrame:
    """Read the `*.csv` exports at `path` as typed records with `filename` and `row_no` columns.

    A record is invalid if it has the wrong field count, an unparseable number or date, or no id when
    `require_id` is set. Invalid records have the error in `reason` and their CSV text in `content`; both are
    null for valid records. `row_no` is unique and increases monotonically within each file.
    """
    schema = StructType.fromDDL(schemas.LEAD_RECORD)
    casts = {
        field.name: _cast_field(field)
        for field in schema
        if field.dataType.typeName() != "string"
    }
    raw_df = csv_files.read_records(spark, path, schema.names)
    df = with_column_computed_once(
        raw_df,
        "_typed",
        F.struct(*(value.alias(name) for name, value in casts.items())),
    )

    typed_cols = {name: F.col("_typed")[name] for name in casts}
    reason = F.coalesce(
        F.when(F.col("malformed").isNotNull(), f"not {len(schema)} fields"),
        *(
            F.when(F.col(name).isNotNull() & value.isNull(), f"unreadable {name}")
            for name, value in typed_cols.items()
        ),
        F.when(F.col("id").isNull() & require_id, "no id"),
    )
    content = F.coalesce(
        "malformed", F.to_csv(F.struct(*schema.names), _VERBATIM_CSV_OPTIONS)
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("content", F.when(F.col("reason").isNotNull(), content))
        .withColumns(typed_cols)
        .drop("_typed", "malformed")
    )


def _cast_field(field: StructField) -> Column:
    data_type = field.dataType.simpleString()
    return (
        parse_iso_date(F.col(field.name))
        if data_type == "date"
        else parse_as(F.col(field.name), INTEGER, data_type)
    )


def parse_json_leads(files_df: DataFrame) -> DataFrame:
    """Parse the `*.json` files into one row per lead, with its `filename` and zero-based `position`.

    A file that is not a single strict JSON array of objects produces only one error row, with a `reason`
    and the file's `content`. Both columns are null for parsed leads.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in JSON_LEAD_FIELDS.items()
    )
    df = with_json(
        files_df.filter(F.col("filename").endswith(".json")),
        "leads",
        F.col("content"),
        schema,
        array=True,
    )
    # Spark reformats numbers like 15551234567.0, so reparse the few affected files with those numbers quoted.
    quoted_json = F.when(
        F.col("content").rlike(r'"\s*+:\s*+-?[0-9]++[.eE]'), quote_fractions("content")
    )
    df = with_json(df, "quoted", quoted_json, schema, array=True)
    is_malformed = F.col("leads").isNull() | F.exists(
        "leads", lambda lead: lead.isNull()
    )
    validated_df = df.withColumn("malformed", is_malformed).select(
        "filename",
        F.when(F.col("malformed"), "not a JSON array of objects").alias("reason"),
        F.when(F.col("malformed"), F.col("content")).alias("content"),
        F.when(
            ~F.col("malformed"),
            F.coalesce(F.zip_with("leads", "quoted", _as_written), "leads"),
        ).alias("leads"),
    )
    company_size = F.col("company_size")
    return (
        validated_df.select(
            "filename",
            "reason",
            "content",
            F.posexplode_outer("leads").alias("position", "lead"),
        )
        .filter(F.col("reason").isNotNull() | F.col("position").isNotNull())
        .select(
            "filename",
            "position",
            *(f"lead.{name}" for name in JSON_LEAD_FIELDS),
            "reason",
            "content",
        )
        .withColumn(
            "company_size",
            F.when(variants.is_integer(company_size), company_size.try_cast("int")),
        )
    )


def _as_written(lead: Column, quoted: Column) -> Column:
    """Return `lead` with numeric values in string fields taken from `quoted` to preserve their formatting."""

    def resolve_field(name: str) -> Column:
        if JSON_LEAD_FIELDS[name] != "STRING":
            return lead[name]
        return F.when(quoted[name].rlike(r"\A-?[0-9]"), quoted[name]).otherwise(
            lead[name]
        )

    return F.struct(*(resolve_field(name).alias(name) for name in JSON_LEAD_FIELDS))


def require_id(df: DataFrame) -> DataFrame:
    """Reject leads from `parse_json_leads` without a `lead_id`, setting `reason` and storing the JSON in `content`."""
    is_missing_id = F.col("reason").isNull() & F.col("lead_id").isNull()
    lead_json = F.to_json(F.struct("position", *JSON_LEAD_FIELDS))
    return df.withColumns(
        {
            "reason": F.when(is_missing_id, "no lead_id").otherwise(F.col("reason")),
            "content": F.when(is_missing_id, lead_json).otherwise(F.col("content")),
        }
    )


def select_accepted(df: DataFrame) -> DataFrame:
    """Return the valid leads from the output of `read_csv_records` or `parse_json_leads`."""
    return df.filter(F.col("reason").isNull()).drop("reason", "content")


def select_rejected(df: DataFrame) -> DataFrame:
    """Return the rows to quarantine from the output of `read_csv_records` or `parse_json_leads`."""
    return df.filter(F.col("reason").isNotNull()).select(
        "filename", "reason", "content"
    )
