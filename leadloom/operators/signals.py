"""Authenticate and parse inbound HTTP requests from external platforms.

Input rows follow `schemas.INBOUND_REQUEST`. All transformations are stateless and shuffle-free, so they
work on both batch and streaming DataFrames.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions import variants
from leadloom.functions.numbers import DIGITS, parse_as
from leadloom.functions.scales import MAX_SCORE, MIN_SCORE
from leadloom.functions.text import is_null_or_empty, fill_null
from leadloom.operators.actions import (
    ALERT,
    ASSIGN,
    DISPATCHED,
    OK,
    SKIPPED,
    UPDATE_CRM,
)
from leadloom.operators.relational import with_column_computed_once
from leadloom.sources.strict_json import with_json

# The signed endpoint, the unsigned endpoint for arbitrary actions, and the single-action endpoints.
WEBHOOK, DISPATCH = "/webhook", "/dispatch"
SINGLE_ACTION_ENDPOINTS = {
    "/assign": ASSIGN,
    "/crm-update": UPDATE_CRM,
    "/alert": ALERT,
}
DIRECT_ENDPOINTS = (DISPATCH, *SINGLE_ACTION_ENDPOINTS)

SIGNATURE_PREFIX = "sha256="
MISSING_SIGNATURE, INVALID_SIGNATURE = UNAUTHENTICATED = (
    "missing_signature",
    "invalid_signature",
)
BAD_ENVELOPE = "bad_envelope"
BAD_BODY = "bad_body"
ACCEPTED_STATUSES = (DISPATCHED, SKIPPED)

OPTIONAL_FIELDS = ("rep", "priority", "reason", "company", "contact")
_REQUEST_FIELDS = ", ".join(
    f"{name} VARIANT" for name in ("lead_id", "score", "action_type", *OPTIONAL_FIELDS)
)


def filter_webhooks(requests: DataFrame) -> DataFrame:
    """Keep requests made to the signed endpoint."""
    return requests.filter(F.col("endpoint") == WEBHOOK)


def filter_direct_calls(requests: DataFrame) -> DataFrame:
    """Keep requests made to the unsigned endpoints."""
    return requests.filter(F.col("endpoint").isin(*DIRECT_ENDPOINTS))


def is_accepted() -> Column:
    """Return a predicate for requests that passed validation."""
    return F.col("status").isin(*ACCEPTED_STATUSES)


def hmac_sha256(spark: SparkSession, secret: str, message: Column | str) -> Column:
    """Compute the lowercase hex HMAC-SHA256 (RFC 2104) of a binary column using Spark's built-in `sha2`.

    The padded keys are passed as scalar subqueries, because literals would leak into query plans and event logs.
    """
    block_size = hashlib.sha256().block_size
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner_key, outer_key = (
        spark.createDataFrame(
            pa.table({"pad": [bytes(byte ^ mask for byte in key)]})
        ).scalar()
        for mask in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def with_signature_status(requests: DataFrame, secret: str | None) -> DataFrame:
    """Verify each signature against the raw body and add `signature_status`. Without a secret, all are 'ok'."""
    if not secret:
        return requests.withColumn("signature_status", F.lit(OK))
    expected = F.concat(
        F.lit(SIGNATURE_PREFIX), hmac_sha256(requests.sparkSession, secret, "body")
    )
    status = F.when(is_null_or_empty("signature"), MISSING_SIGNATURE).when(
        F.col("signature") == expected, OK
    )
    return requests.withColumn("signature_status", status.otherwise(INVALID_SIGNATURE))


def parse_webhook_bodies(requests: DataFrame) -> DataFrame:
    """Parse `{event, data}` bodies into `event` and the action request fields.

    An invalid request gets a `reject_reason` and nulls in all parsed columns.
    """
    parsed = with_json(
        requests,
        "_body",
        _body_text(),
        f"event VARIANT, data STRUCT<{_REQUEST_FIELDS}>",
    )
    event = F.col("_body.event")
    data = F.col("_body.data")
    validated = _with_request_fields(
        parsed, data, variants.is_string(event) & data.isNotNull(), BAD_ENVELOPE
    )
    return validated.withColumn(
        "event", F.when(F.col("reject_reason").isNull(), variants.as_text(event))
    ).drop("_body")


def parse_direct_call_bodies(requests: DataFrame) -> DataFrame:
    """Parse action requests that have no envelope, producing the same columns as `parse_webhook_bodies`."""
    parsed = with_json(requests, "_body", _body_text(), _REQUEST_FIELDS)
    body = F.col("_body")
    validated = _with_request_fields(parsed, body, body.isNotNull(), BAD_BODY)
    return validated.withColumn("event", F.lit(None).cast("string")).drop("_body")


def screen_webhooks(requests: DataFrame, secret: str | None) -> DataFrame:
    """Parse and validate webhook requests, adding a `status`: 'dispatched', 'skipped' or the rejection reason.

    The envelope is validated first, then the signature, then the fields.
    """
    parsed = parse_webhook_bodies(
        with_signature_status(filter_webhooks(requests), secret)
    )
    reject_reason = F.coalesce(
        F.when(F.col("reject_reason") == BAD_ENVELOPE, BAD_ENVELOPE),
        F.nullif("signature_status", F.lit(OK)),
        "reject_reason",
    )
    return _with_status(parsed, reject_reason).drop("signature_status")


def screen_direct_calls(requests: DataFrame) -> DataFrame:
    """Parse and validate direct calls, like `screen_webhooks`. A single-action endpoint overrides `action_type`."""
    endpoint = F.col("endpoint")
    overrides = (
        F.when(endpoint == path, F.lit([action]))
        for path, action in SINGLE_ACTION_ENDPOINTS.items()
    )
    parsed = parse_direct_call_bodies(filter_direct_calls(requests)).withColumn(
        "action_type", F.coalesce(*overrides, "action_type")
    )
    return _with_status(parsed, F.col("reject_reason"))


def _with_status(parsed: DataFrame, reject_reason: Column) -> DataFrame:
    status = F.coalesce(
        reject_reason, F.when(F.size("action_type") > 0, DISPATCHED).otherwise(SKIPPED)
    )
    return parsed.withColumn("status", status).drop("reject_reason")


def _body_text() -> Column:
    return F.try_validate_utf8(F.col("body").cast("string"))


def _with_request_fields(
    parsed: DataFrame, data: Column, is_well_formed: Column, malformed_reason: str
) -> DataFrame:
    """Validate the request struct `data` and add its typed fields, or the first applicable `reject_reason`."""
    score = data["score"]
    actions = data["action_type"]
    numeric_score = F.when(
        variants.is_numeric(score),
        F.when(variants.is_whole(score), score.try_cast("double")),
    ).otherwise(parse_as(variants.as_text(score), DIGITS, "double"))
    is_valid_score = F.col("_score").between(MIN_SCORE, MAX_SCORE)
    is_string_array = fill_null(
        F.forall(variants.as_array(actions), variants.is_string), False
    )
    optional_fields_valid = reduce(
        and_, (variants.is_optional_string(data[name]) for name in OPTIONAL_FIELDS)
    )
    reject_reason = (
        F.when(~is_well_formed, malformed_reason)
        .when(~variants.is_string(data["lead_id"]), "bad_lead_id")
        .when(~fill_null(is_valid_score, False), "bad_score")
        .when(~(variants.is_string(actions) | is_string_array), "bad_action_type")
        .when(~optional_fields_valid, "bad_optional_field")
    )
    single_action = F.array_remove(F.array(variants.as_text(actions)), "")
    fields = {
        "lead_id": variants.as_text(data["lead_id"]),
        "score": F.col("_score").cast("int"),
        "action_type": F.coalesce(actions.try_cast("array<string>"), single_action),
        **{name: variants.as_text(data[name]) for name in OPTIONAL_FIELDS},
    }
    validated = with_column_computed_once(
        parsed.withColumn("_score", numeric_score), "reject_reason", reject_reason
    )
    is_valid = F.col("reject_reason").isNull()
    return validated.withColumns(
        {name: F.when(is_valid, value) for name, value in fields.items()}
    ).drop("_score")
