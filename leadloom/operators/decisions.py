"""Parse and validate routing decisions from model replies."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions import variants
from leadloom.functions.scales import ROUTES, Route
from leadloom.functions.text import SPACE_CLASS, fill_null, strip
from leadloom.operators.relational import with_column_computed_once
from leadloom.operators.routing import route_by_rules
from leadloom.sources.strict_json import with_json

# Allowed values for each route field, ordered from highest to lowest.
ALLOWED_ROUTE_VALUES = dict(zip(Route._fields, zip(*ROUTES)))

# The fields supplied by the model, and the full set of decision fields.
REPLY_FIELDS = (*ALLOWED_ROUTE_VALUES, "reason")
DECISION_FIELDS = ("lead_id", "company_name", "score", *REPLY_FIELDS)

# Default reason for plain-text replies that omit one, and validation error messages.
FALLBACK_REASON = "Extracted from plain-text fallback"
MISSING_FIELDS_ERROR = "Missing fields"
INVALID_VALUE_ERROR = "Invalid {field}"
SCORE_NOT_NUMERIC_ERROR = "Score must be numeric"

JSON = "json"
KEYWORDS = "keywords"
REJECTED = "rejected"


def _with_json_object(
    replies: DataFrame, text_col: str, fields: tuple[str, ...]
) -> DataFrame:
    """Add `_bare`, the reply without its code fence, and parse it into `_object` if it is a single JSON object."""
    stripped = replies.withColumn(
        "_bare", strip(F.regexp_replace(strip(text_col), r"\A```(?:json)?|```\z", ""))
    )
    return with_json(
        stripped,
        "_object",
        F.col("_bare"),
        ", ".join(f"{field} VARIANT" for field in fields),
    )


def parse_replies(replies: DataFrame, text_col: str = "reply") -> DataFrame:
    """Parse `priority`, `urgency`, `rep_tier` and `reason` from `text_col`, and record the parsing `method`.

    A JSON object with all four fields populated is accepted without validation. Otherwise each route
    field falls back to the highest allowed value found in the text, and the reply is 'rejected' if
    any has no match. The lead identity and score reported by the model are never trusted.
    """
    json_values = {field: F.col("_object")[field] for field in REPLY_FIELDS}
    keyword_values = {
        field: F.coalesce(
            *(F.when(F.col("_lower").contains(value), value) for value in values)
        )
        for field, values in ALLOWED_ROUTE_VALUES.items()
    }
    method = (
        F.when(reduce(and_, map(variants.is_filled, json_values.values())), JSON)
        .when(
            reduce(and_, (value.isNotNull() for value in keyword_values.values())),
            KEYWORDS,
        )
        .otherwise(REJECTED)
    )
    extracted_reason = strip(
        F.regexp_extract("_bare", f"(?i)reason[:{SPACE_CLASS}]++([^\n]*)", 1)
    )
    keyword_values["reason"] = fill_null(
        F.nullif(extracted_reason, F.lit("")), FALLBACK_REASON
    )

    def resolve_field(field: str) -> Column:
        json_case = F.when(
            F.col("method") == JSON, variants.as_text(json_values[field])
        )
        return json_case.when(F.col("method") == KEYWORDS, keyword_values[field])

    prepared = _with_json_object(replies, text_col, REPLY_FIELDS).withColumn(
        "_lower", F.lower("_bare")
    )
    fields = {field: resolve_field(field) for field in REPLY_FIELDS}
    parsed = with_column_computed_once(prepared, "method", method).withColumns(fields)
    return parsed.drop("_bare", "_lower", "_object")


def filter_parsed(parsed: DataFrame) -> DataFrame:
    """Keep the rows from `parse_replies` that contain a decision, whether or not it is valid."""
    return parsed.filter(F.col("method") != REJECTED)


def _route_error(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(
                ~fill_null(values[field].isin(*allowed), False),
                INVALID_VALUE_ERROR.format(field=field),
            )
            for field, allowed in ALLOWED_ROUTE_VALUES.items()
        )
    )


def validate(decisions: DataFrame) -> DataFrame:
    """Set `error` to each typed decision's first validation error, or null if it is valid."""
    route_error = _route_error({field: F.col(field) for field in ALLOWED_ROUTE_VALUES})
    return decisions.withColumn(
        "error",
        F.coalesce(
            route_error, F.when(F.col("score").isNull(), SCORE_NOT_NUMERIC_ERROR)
        ),
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Keep the rows that passed `validate` and drop the `error` column."""
    return validated.filter(F.col("error").isNull()).drop("error")


def parse_routing_log(attempts: DataFrame) -> DataFrame:
    """Parse and validate the decisions in a log of routing attempts, using the reply time as `created_at`."""
    decisions = filter_parsed(parse_replies(attempts, "raw_text"))
    return validate(
        decisions.select(
            "reply_id",
            *DECISION_FIELDS,
            F.lit(None).cast("boolean").alias("override_applied"),
            F.col("replied_at").alias("created_at"),
        )
    )


def validate_json_replies(replies: DataFrame, text_col: str = "reply") -> DataFrame:
    """Validate raw replies against the full decision schema, dropping any that are not a single JSON object.

    Adds `missing_fields`, the first `error` and `is_valid`. A key with a null value counts as present.
    """
    decision = F.col("_object")
    missing = F.array_compact(
        F.array(
            *(
                F.when(decision[field].isNull(), field)
                for field in sorted(DECISION_FIELDS)
            )
        )
    )
    error = F.coalesce(
        F.when(F.size("missing_fields") > 0, MISSING_FIELDS_ERROR),
        _route_error(
            {field: variants.as_text(decision[field]) for field in ALLOWED_ROUTE_VALUES}
        ),
        F.when(~variants.is_numeric(decision["score"]), SCORE_NOT_NUMERIC_ERROR),
    )
    return (
        _with_json_object(replies, text_col, DECISION_FIELDS)
        .filter(decision.isNotNull())
        .withColumn("missing_fields", missing)
        .withColumn("error", error)
        .withColumn("is_valid", F.col("error").isNull())
        .drop("_bare", "_object")
    )


def count_outcomes(parsed: DataFrame) -> DataFrame:
    """Count the attempts, unparsed replies, and total, valid and invalid decisions from `parse_replies`."""
    is_parsed = F.col("method") != REJECTED
    is_valid = F.col("error").isNull()
    return validate(parsed).agg(
        F.count("*").alias("attempts"),
        F.count_if(~is_parsed).alias("unparsed"),
        F.count_if(is_parsed).alias("total"),
        F.count_if(is_valid).alias("valid"),
        F.count_if(is_parsed & ~is_valid).alias("invalid"),
    )


def agreement_with_rules(attempts: DataFrame) -> DataFrame:
    """Count valid decisions by `rule_priority` and `model_priority`, with their `share` within each rule priority."""
    rule_routed = route_by_rules(attempts).withColumnRenamed(
        "priority", "rule_priority"
    )
    return (
        filter_valid(validate(parse_replies(rule_routed, "raw_text")))
        .groupBy("rule_priority", F.col("priority").alias("model_priority"))
        .agg(F.count("*").alias("decisions"), F.avg("score").alias("mean_score"))
        .withColumn(
            "share",
            F.col("decisions")
            / F.sum("decisions").over(Window.partitionBy("rule_priority")),
        )
    )
