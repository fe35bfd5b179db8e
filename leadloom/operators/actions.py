"""Action requests and their effects: rep assignments, CRM stage updates and chat alerts.

Requests follow the `schemas.ACTION_REQUEST` schema. IDs and messages are derived from the request
timestamp, never the wall clock, so reprocessing a request produces identical records.

A streaming query uses the same expressions in every micro-batch, and building one costs a JVM call per
subexpression. The larger expressions are therefore built once and cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import format_utc_minute
from leadloom.functions.scales import ALERT_SCORE, stage_for_score
from leadloom.functions.text import (
    capitalize,
    is_null_or_empty,
    fill_null,
    render,
    squeeze,
)
from leadloom.operators.relational import latest_per_key
from leadloom.operators.reps import with_pool_rep

ASSIGN, UPDATE_CRM, ALERT = ACTION_NAMES = ("assign", "update_crm", "alert")
OK = "ok"
SKIPPED = "skipped"
ERROR = "error"
DISPATCHED = "dispatched"

# Default values for null request fields.
REQUEST_DEFAULTS = {
    "lead_id": "unknown",
    "score": 0,
    "priority": "low",
    "reason": "",
    "contact": "",
}
UNASSIGNED_REP = "unassigned"

# Record ID templates, and detail messages for skipped or unknown actions.
ASSIGNMENT_ID_TEMPLATE = "asgn_{lead_id}_{second}"
CRM_EVENT_ID_TEMPLATE = "crm_{lead_id}_{second}"
NO_ACTION_MESSAGE = "no action_type provided"
UNKNOWN_ACTION_MESSAGE = "unknown action type: {action}"
BELOW_THRESHOLD_MESSAGE = f"score {{score}} < threshold {ALERT_SCORE}"

# Constant fields of a CRM event and its export record.
CRM_EVENT_TYPE = "stage_update"
CRM_LEAD_STATUS = "IN_PROGRESS"
SCORING_VERSION = "1.0"

# Alert message templates.
PRIORITY_EMOJI = {"high": ":fire:", "medium": ":large_yellow_circle:"}
DEFAULT_EMOJI = ":white_circle:"
ALERT_HEADER = "{emoji} New {priority} priority lead — {company}{contact}"
ALERT_FIELDS = (
    "*Lead ID:*\n`{lead_id}`",
    "*Score:*\n{score}/100",
    "*Assigned to:*\n{rep}",
    "*Priority:*\n{priority}",
)
ALERT_REASON = "*Why:*\n{reason}"
ALERT_FOOTER = "Lead alerts · {minute} UTC"

# Alert delivery modes: written to the outbox but not sent, or posted.
OUTBOX_MODE, POSTED_MODE = "mock", "live"


@cache
def lists(action: str) -> Column:
    """Check whether the request's `action_type` contains an exact match for `action`."""
    return fill_null(F.array_contains("action_type", action), False)


@cache
def alert_is_due() -> Column:
    """Check whether the request includes the alert action and meets the score threshold."""
    return lists(ALERT) & (F.col("score") >= ALERT_SCORE)


def build_requests_from_decisions(decisions: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each valid routing decision into a request for all three actions, using the decision's timestamp.

    `extra_cols` lists additional columns to pass through.
    """
    return decisions.select(
        F.coalesce("reply_id", F.xxhash64("lead_id", "created_at")).alias("request_id"),
        "lead_id",
        "score",
        F.lit(list(ACTION_NAMES)).alias("action_type"),
        F.lit(None).cast("string").alias("rep"),
        "priority",
        "reason",
        F.col("company_name").alias("company"),
        F.lit(None).cast("string").alias("contact"),
        F.col("created_at").alias("requested_at"),
        *extra_cols,
    )


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null request fields with defaults. `company` is skipped because each action applies its own default."""
    return requests.fillna(REQUEST_DEFAULTS)


def resolve_requests(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """Apply defaults and resolve each request's `rep`, so all of its actions use the same rep.

    An assignment request without a rep gets one from the pool and is flagged with `from_pool`.
    """
    return (
        with_pool_rep(with_defaults(requests), pools)
        .withColumn("from_pool", lists(ASSIGN) & is_null_or_empty("rep"))
        .withColumn(
            "rep",
            fill_null(
                F.when(F.col("from_pool"), F.col("pool_rep")).otherwise(F.col("rep")),
                UNASSIGNED_REP,
            ),
        )
        .drop("pool_rep")
    )


def _alert_status() -> Column:
    return F.when(F.col("score") >= ALERT_SCORE, OK).otherwise(SKIPPED)


def _action_status(action: Column, known: tuple[str, ...]) -> Column:
    return (
        F.when(~action.isin(*known), ERROR)
        .when(action == ALERT, _alert_status())
        .otherwise(OK)
    )


@cache
def _status_detail() -> Column:
    status = F.col("status")
    return F.when(status == ERROR, render(UNKNOWN_ACTION_MESSAGE)).when(
        status == SKIPPED, render(BELOW_THRESHOLD_MESSAGE)
    )


@cache
def _distinct_actions() -> Column:
    return F.array_distinct(
        F.transform(
            F.coalesce("action_type", F.array()), lambda action: fill_null(action, "")
        )
    )


@cache
def record_id(template: str) -> Column:
    """Build the ID of a request's output record from `ASSIGNMENT_ID_TEMPLATE` or `CRM_EVENT_ID_TEMPLATE`."""
    return render(template, second=F.unix_seconds("requested_at"))


def explode_actions(
    requests: DataFrame, known: tuple[str, ...] = ACTION_NAMES
) -> DataFrame:
    """Explode requests into one row per action, with its `status` and, unless that is 'ok', a `detail`.

    Each action not in `known` gets its own error row. A request with no actions produces one
    skipped row at position -1.
    """
    action = F.col("action")
    detail = F.when(action.isNull(), NO_ACTION_MESSAGE).otherwise(_status_detail())
    return (
        with_defaults(requests)
        .select(
            "request_id",
            "lead_id",
            "score",
            F.posexplode_outer("action_type").alias("position", "action"),
        )
        .withColumn(
            "action", F.when(F.col("position").isNotNull(), fill_null(action, ""))
        )
        .withColumn(
            "status",
            F.when(action.isNull(), SKIPPED).otherwise(_action_status(action, known)),
        )
        .select(
            "request_id",
            "position",
            "lead_id",
            "action",
            "status",
            detail.alias("detail"),
        )
        .fillna({"position": -1})
    )


def results(requests: DataFrame, known: tuple[str, ...] = ACTION_NAMES) -> DataFrame:
    """Return one row per request, with its distinct `actions` and their `outcomes` in order of first occurrence."""
    return (
        with_defaults(requests)
        .withColumn("actions", _distinct_actions())
        .withColumn(
            "outcomes",
            F.transform("actions", lambda action: _action_status(action, known)),
        )
        .select(
            "request_id",
            "lead_id",
            F.when(F.size("actions") > 0, DISPATCHED)
            .otherwise(SKIPPED)
            .alias("status"),
            "actions",
            "outcomes",
            (F.size("outcomes") - F.size(F.array_remove("outcomes", ERROR))).alias(
                "error_count"
            ),
        )
    )


def with_action_results(
    processed_requests: DataFrame, known: tuple[str, ...] = ACTION_NAMES
) -> DataFrame:
    """Add action result columns to each resolved request, based on its `failures` map.

    Columns are null for actions that failed or were not requested, except that a failed alert has status 'error'.
    """
    return processed_requests.withColumns(_action_result_columns(known))


@cache
def _action_result_columns(known: tuple[str, ...]) -> dict[str, Column]:
    def succeeded(action: str) -> Column:
        return lists(action) & ~F.map_contains_key("failures", action)

    unknown_actions = F.array_except(_distinct_actions(), F.lit(list(known)))
    errors = F.concat(
        F.transform(
            unknown_actions,
            lambda action: render(UNKNOWN_ACTION_MESSAGE, action=action),
        ),
        F.transform(
            F.map_entries("failures"),
            lambda failure: F.concat_ws(" failed: ", failure.key, failure.value),
        ),
    )
    return {
        "assignment_id": F.when(succeeded(ASSIGN), record_id(ASSIGNMENT_ID_TEMPLATE)),
        "rep": F.when(succeeded(ASSIGN), F.col("rep")),
        "event_id": F.when(succeeded(UPDATE_CRM), record_id(CRM_EVENT_ID_TEMPLATE)),
        "stage": F.when(succeeded(UPDATE_CRM), stage_for_score(F.col("score"))),
        "alert_status": F.when(succeeded(ALERT), _alert_status()).when(
            lists(ALERT), ERROR
        ),
        "errors": errors,
    }


def outcomes(
    processed_requests: DataFrame, known: tuple[str, ...] = ACTION_NAMES
) -> DataFrame:
    """Return one outcome row per resolved request and distinct action, based on the `failures` map.

    Actions with status 'ok' have a `record_id`; all others have a `detail`.
    """
    action, status = F.col("action"), F.col("status")
    failure = F.try_element_at("failures", action)
    action_record_id = (
        F.when(action == ASSIGN, record_id(ASSIGNMENT_ID_TEMPLATE))
        .when(action == UPDATE_CRM, record_id(CRM_EVENT_ID_TEMPLATE))
        .when(action == ALERT, F.col("request_id").cast("string"))
    )
    return (
        processed_requests.withColumn("action", F.explode(_distinct_actions()))
        .withColumn(
            "status",
            F.when(failure.isNotNull(), ERROR).otherwise(_action_status(action, known)),
        )
        .withColumns(
            {
                "detail": F.coalesce(failure, _status_detail()),
                "record_id": F.when(status == OK, action_record_id),
            }
        )
        .select(
            "request_id",
            "action",
            "lead_id",
            "status",
            "detail",
            "record_id",
            "requested_at",
        )
    )


def get_latest_per_second(requests: DataFrame, action: str, *columns: str) -> DataFrame:
    """Return the latest request for `action` per lead and second. Only these requests produce a record."""
    second_expr = "unix_seconds(requested_at) AS _second"
    action_requests = requests.filter(lists(action)).selectExpr(
        "request_id", "lead_id", "requested_at", *columns, second_expr
    )
    return latest_per_key(
        action_requests, ["_second", "lead_id"], ["requested_at", "request_id"]
    ).drop("_second")


def filter_latest_seconds(requests: DataFrame, action: str, count: int) -> DataFrame:
    """Filter the requests for `action` to their latest `count` distinct seconds.

    Each such second produces at least one record, so the latest `count` records all come from these requests.
    """
    action_requests = requests.filter(lists(action))
    second = F.unix_seconds("requested_at")
    latest_seconds = (
        action_requests.select(second.alias("second"))
        .distinct()
        .orderBy(F.desc("second"))
        .limit(count)
    )
    return action_requests.filter(
        second >= latest_seconds.agg(F.min("second")).scalar()
    )


def assignments(resolved_requests: DataFrame) -> DataFrame:
    """Build rep assignment records from resolved requests, deduplicated by `id`."""
    return get_latest_per_second(
        resolved_requests, ASSIGN, "rep", "score", "priority", "reason"
    ).select(
        record_id(ASSIGNMENT_ID_TEMPLATE).alias("id"),
        "lead_id",
        "rep",
        "score",
        "priority",
        "reason",
        F.col("requested_at").alias("assigned_at"),
        "request_id",
    )


def with_crm_record(resolved_requests: DataFrame, prefix: str = "scoring") -> DataFrame:
    """Add the nine-field CRM export as a `record` struct and a `payload` JSON string.

    The names of its two custom CRM properties start with `prefix`.
    """
    return (
        resolved_requests.withColumn("_names", _contact_names())
        .withColumn("record", _crm_record(prefix))
        .withColumn("payload", F.to_json("record"))
        .drop("_names")
    )


@cache
def _contact_names() -> Column:
    return F.split(squeeze("contact"), " ", 2)


@cache
def _crm_record(prefix: str) -> Column:
    name_parts = F.col("_names")
    return F.struct(
        stage_for_score(F.col("score")).alias("dealstage"),
        F.lit(CRM_LEAD_STATUS).alias("hs_lead_status"),
        F.col("score").alias("lead_score"),
        F.col("rep").alias("hubspot_owner_id"),
        fill_null("company", "").alias("company"),
        F.get(name_parts, 0).alias("firstname"),
        fill_null(F.get(name_parts, 1), "").alias("lastname"),
        F.col("reason").alias(f"{prefix}_reason"),
        F.lit(SCORING_VERSION).alias(f"{prefix}_version"),
    )


def crm_events(resolved_requests: DataFrame) -> DataFrame:
    """Build CRM stage-update events from resolved requests, deduplicated by `event_id`."""
    updates = get_latest_per_second(
        resolved_requests, UPDATE_CRM, "score", "rep", "company", "contact", "reason"
    )
    return with_crm_record(updates).select(
        record_id(CRM_EVENT_ID_TEMPLATE).alias("event_id"),
        "lead_id",
        F.lit(CRM_EVENT_TYPE).alias("event_type"),
        F.col("record.dealstage").alias("stage"),
        "score",
        "rep",
        "record.company",
        "contact",
        "payload",
        F.col("requested_at").alias("created_at"),
        "request_id",
    )


def alerts(resolved_requests: DataFrame) -> DataFrame:
    """Return the alert requests with their rendered text, or a `skip_reason` if below the score threshold."""
    return resolved_requests.filter(lists(ALERT)).withColumns(_alert_columns())


@cache
def _alert_columns() -> dict[str, Column]:
    emojis = (
        F.when(F.col("priority") == priority, emoji)
        for priority, emoji in PRIORITY_EMOJI.items()
    )
    text_cols = {
        "header": render(
            ALERT_HEADER,
            emoji=F.coalesce(*emojis, F.lit(DEFAULT_EMOJI)),
            priority=F.upper("priority"),
            company=F.coalesce("company", "lead_id"),
            contact=F.when(is_null_or_empty("contact"), "").otherwise(
                render(" ({contact})")
            ),
        ),
        "fields": F.array(
            *(render(field, priority=capitalize("priority")) for field in ALERT_FIELDS)
        ),
        "reason_text": render(ALERT_REASON),
        "footer": render(ALERT_FOOTER, minute=format_utc_minute("requested_at")),
    }
    is_due = _alert_status() == OK
    status_cols = {
        "status": _alert_status(),
        "skip_reason": F.when(~is_due, render(BELOW_THRESHOLD_MESSAGE)),
    }
    return status_cols | {
        name: F.when(is_due, text) for name, text in text_cols.items()
    }


def build_alert_messages(resolved_requests: DataFrame) -> DataFrame:
    """Build outbox rows for the due alerts. Each `payload` is a five-block chat message, ready to post."""
    mode = F.lit(OUTBOX_MODE).alias("mode")
    due_alerts = alerts(resolved_requests.filter(alert_is_due()))
    return due_alerts.select(
        "request_id",
        "status",
        mode,
        "lead_id",
        "score",
        _alert_payload(),
        "requested_at",
    )


@cache
def _alert_payload() -> Column:
    def build_element(element_type: str, **fields: Column) -> Column:
        return F.struct(
            F.lit(element_type).alias("type"),
            *(value.alias(name) for name, value in fields.items()),
        )

    def build_markdown(text: Column) -> Column:
        return build_element("mrkdwn", text=text)

    blocks = (
        build_element(
            "header",
            text=build_element("plain_text", text=F.col("header"), emoji=F.lit(True)),
        ),
        build_element(
            "section",
            fields=F.array(
                *(build_markdown(F.get("fields", i)) for i in range(len(ALERT_FIELDS)))
            ),
        ),
        build_element("section", text=build_markdown(F.col("reason_text"))),
        build_element("divider"),
        build_element("context", elements=F.array(build_markdown(F.col("footer")))),
    )
    return render(
        '{{"blocks":[{blocks}]}}', blocks=F.concat_ws(",", *map(F.to_json, blocks))
    ).alias("payload")
