"""DuckDB SQL reference implementations of the action queries."""

from leadloom.queries.leads_sql import DUPLICATE_LEAD_GROUPS, REFRESH_LEAD_MART
from leadloom.queries.routing_sql import WRITE_ROUTING_DECISIONS
from leadloom.queries.shared_sql import (
    WHITESPACE_CHARS,
    assign_rep_sql,
    record_id,
    stage_sql,
)

_REQUESTS_WITH_DEFAULTS = """
SELECT * REPLACE (coalesce(lead_id, 'unknown') AS lead_id, coalesce(score, 0) AS score,
    coalesce(priority, 'low') AS priority, coalesce(reason, '') AS reason, coalesce(contact, '') AS contact,
    [coalesce(item, '') FOR item IN coalesce(action_type, [])] AS action_type)
FROM action_queue"""

RESOLVED_REQUESTS = f"""
SELECT * REPLACE (CASE
    WHEN 'assign' IN action_type THEN coalesce(nullif(q.rep, ''), {assign_rep_sql("lead_id", "q.priority")})
    ELSE coalesce(q.rep, 'unassigned') END AS rep), coalesce(q.rep, '') = '' AS from_pool
FROM ({_REQUESTS_WITH_DEFAULTS}) q"""

ACTION_REQUESTS = f"""
SELECT reply_id AS request_id, lead_id, score, ['assign', 'update_crm', 'alert'] AS action_type, priority, reason,
    company_name AS company, created_at AS requested_at
FROM ({WRITE_ROUTING_DECISIONS})"""

_ACTION_STATUS = """CASE WHEN action IN ('assign', 'update_crm') THEN 'ok'
    WHEN action = 'alert' THEN if(score >= 70, 'ok', 'skipped') ELSE 'error' END"""

FAN_OUT_ACTIONS = f"""
SELECT request_id, position, lead_id, action, {_ACTION_STATUS} AS status,
    CASE status WHEN 'skipped' THEN 'score ' || score || ' < threshold 70'
        WHEN 'error' THEN 'unknown action type: ' || action END AS detail
FROM (SELECT *, unnest(action_type) AS action, unnest(range(len(action_type)))::INT AS position FROM ({_REQUESTS_WITH_DEFAULTS}))
UNION ALL
SELECT request_id, -1, lead_id, NULL, 'skipped', 'no action_type provided' FROM ({_REQUESTS_WITH_DEFAULTS}) WHERE action_type = []"""

DISPATCH_RESULTS = f"""
SELECT request_id, lead_id, if(action_type = [], 'skipped', 'dispatched') AS status,
    list_filter(action_type, lambda item, place: list_position(action_type, item) = place) AS actions,
    [{_ACTION_STATUS} FOR action IN actions] AS outcomes,
    len([outcome FOR outcome IN outcomes IF outcome = 'error'])::INT AS error_count
FROM ({_REQUESTS_WITH_DEFAULTS})"""

ASSIGN_REPS = f"SELECT request_id, lead_id, priority, rep, from_pool FROM ({RESOLVED_REQUESTS}) WHERE 'assign' IN action_type"

CRM_PAYLOADS = f"""
SELECT request_id, unnest(record), to_json(record)::VARCHAR AS payload FROM (
    SELECT request_id, regexp_extract_all(contact, '[^{WHITESPACE_CHARS}]+') AS names, struct_pack(
        dealstage := {stage_sql("score")}, hs_lead_status := 'IN_PROGRESS', lead_score := score, hubspot_owner_id := rep,
        company := coalesce(company, ''), firstname := coalesce(names[1], ''),
        lastname := coalesce(array_to_string(names[2:], ' '), ''), scoring_reason := reason,
        scoring_version := '1.0') AS record
    FROM ({RESOLVED_REQUESTS}) WHERE 'update_crm' IN action_type)"""

BUILD_ALERTS = rf"""
SELECT request_id, lead_id, 'ok' AS status, NULL::VARCHAR AS skip_reason,
    CASE priority WHEN 'high' THEN ':fire:' WHEN 'medium' THEN ':large_yellow_circle:' ELSE ':white_circle:' END
        || ' New ' || upper(priority) || ' priority lead — ' || coalesce(company, lead_id)
        || if(contact = '', '', ' (' || contact || ')') AS header,
    [e'*Lead ID:*\n`' || lead_id || '`', e'*Score:*\n' || score || '/100', e'*Assigned to:*\n' || rep,
        e'*Priority:*\n' || upper(priority[1]) || lower(priority[2:])] AS fields,
    e'*Why:*\n' || reason AS reason_text,
    strftime(make_timestamp(epoch_us(requested_at)), 'Lead alerts · %Y-%m-%d %H:%M UTC') AS footer
FROM ({RESOLVED_REQUESTS}) WHERE 'alert' IN action_type AND score >= 70
UNION ALL
SELECT request_id, lead_id, 'skipped', 'score ' || score || ' < threshold 70', NULL, NULL, NULL, NULL
FROM ({_REQUESTS_WITH_DEFAULTS}) WHERE 'alert' IN action_type AND score < 70"""

UPSERT_REP_ASSIGNMENTS = f"""
SELECT {record_id("asgn", "requested_at")} AS id, lead_id, rep, score, priority, reason, requested_at AS assigned_at
FROM ({RESOLVED_REQUESTS}) WHERE 'assign' IN action_type
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1"""

UPSERT_CRM_EVENTS = f"""
SELECT {record_id("crm", "requested_at")} AS event_id, lead_id, 'stage_update' AS event_type, dealstage AS stage, score,
    rep, p.company, contact, payload, requested_at AS created_at
FROM ({RESOLVED_REQUESTS}) JOIN ({CRM_PAYLOADS}) p USING (request_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC) = 1"""

SYNC_CRM_RECORDS = f"""
WITH events AS (
    SELECT *, rep = 'unassigned' OR rep IN (SELECT rep FROM rep_pools) AS welcome FROM ({UPSERT_CRM_EVENTS})
), newest AS (
    SELECT * FROM (
        SELECT 1 AS run, * FROM events WHERE created_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
        UNION ALL SELECT 2, * FROM events)
    QUALIFY row_number() OVER (PARTITION BY run, lead_id ORDER BY created_at DESC) = 1
)
SELECT n.run, n.lead_id, n.event_id,
    CASE WHEN n.payload = held.payload THEN 'unchanged' WHEN n.welcome THEN 'ok' ELSE 'error' END AS status,
    if(status = 'error', 'unknown owner', NULL) AS error,
    if(status = 'ok', n.event_id, held.event_id) AS accepted_event_id
FROM newest n LEFT JOIN newest held ON held.lead_id = n.lead_id AND held.run = n.run - 1 AND held.welcome"""

WRITE_ALERT_OUTBOX = f"""
SELECT request_id, status, 'mock' AS mode, a.lead_id, score, json_object('blocks', json_array(
    json_object('type', 'header', 'text', json_object('type', 'plain_text', 'text', header, 'emoji', true)),
    json_object('type', 'section', 'fields', [json_object('type', 'mrkdwn', 'text', field) FOR field IN fields]),
    json_object('type', 'section', 'text', json_object('type', 'mrkdwn', 'text', reason_text)),
    json_object('type', 'divider'),
    json_object('type', 'context', 'elements', [json_object('type', 'mrkdwn', 'text', footer)])))::VARCHAR AS payload
FROM ({BUILD_ALERTS}) a JOIN action_queue USING (request_id) WHERE status = 'ok'"""

DELIVER_ALERTS = f"""
SELECT request_id, lead_id, score, 'live' AS mode, if(code = 200, 'ok', 'error') AS status,
    code AS response_code, payload
FROM ({WRITE_ALERT_OUTBOX}) JOIN (
    SELECT request_id, minute(make_timestamp(epoch_us(requested_at))) AS minute,
        CASE WHEN minute > 5 THEN 200 WHEN minute = 5 THEN 204 WHEN minute > 1 THEN 500 END AS code
    FROM action_queue) USING (request_id)"""


def action_results_sql(decisions: str) -> str:
    """Return SQL that adds dispatch result columns to routing decisions."""
    return f"""
    SELECT *, {assign_rep_sql("lead_id", "d.priority")} AS rep, {stage_sql("score")} AS stage,
        {record_id("asgn", "created_at")} AS assignment_id, {record_id("crm", "created_at")} AS event_id,
        if(score >= 70, 'ok', 'skipped') AS alert_status
    FROM ({decisions}) d"""


DISPATCH_DECISIONS = f"""
SELECT reply_id, lead_id, score, priority, rep, stage, assignment_id, event_id, alert_status,
    row_number() OVER (PARTITION BY assignment_id ORDER BY created_at DESC, reply_id DESC) = 1 AS stored
FROM ({action_results_sql(WRITE_ROUTING_DECISIONS)})"""

RECENT_RECORDS = " UNION ALL ".join(
    f"""(
    SELECT '{feed}' AS feed, row_number() OVER (ORDER BY {time} DESC NULLS LAST, {key})::INT AS position,
        {key}::VARCHAR AS record_key, lead_id, {time} AS record_time, {detail} AS detail
    FROM ({records}) QUALIFY position <= 50)"""
    for feed, records, time, key, detail in (
        ("decisions", WRITE_ROUTING_DECISIONS, "created_at", "reply_id", "priority"),
        (
            "leads",
            REFRESH_LEAD_MART,
            "to_timestamp(epoch(lead_created_date))",
            "row_no",
            "company_name",
        ),
        ("assignments", UPSERT_REP_ASSIGNMENTS, "assigned_at", "id", "rep"),
        ("crm_events", UPSERT_CRM_EVENTS, "created_at", "event_id", "stage"),
    )
)

SPEED_TO_ASSIGNMENT = f"""
SELECT s.lead_id, final_score, scored_at, request_id, requested_at AS assigned_at, a.rep,
    (epoch_us(requested_at) - epoch_us(scored_at)) // 1000000 AS wait_seconds
FROM stored_scores s LEFT JOIN (
    SELECT request_id, q.lead_id, requested_at, r.rep FROM action_queue q JOIN ({ASSIGN_REPS}) r USING (request_id)
) a ON a.lead_id = s.lead_id AND requested_at >= scored_at
WHERE final_score >= 70 AND scored_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.lead_id ORDER BY requested_at, request_id) = 1"""

REP_WORKLOAD = f"""
SELECT rep, make_timestamp(epoch_us(assigned_at))::DATE AS day,
    count(*) AS assignments, count(DISTINCT lead_id) AS leads,
    count(*) FILTER (priority = 'high') AS high_priority, count(*) FILTER (previous <> rep) AS taken_over,
    (sum(count(*)) OVER (PARTITION BY rep ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS week_assignments
FROM (SELECT *, lag(rep) OVER (PARTITION BY lead_id ORDER BY assigned_at) AS previous FROM ({UPSERT_REP_ASSIGNMENTS}))
GROUP BY rep, day"""

CONTESTED_CONTACTS = f"""
SELECT group_id, group_size, count(*) AS assigned_leads, count(DISTINCT rep) AS reps,
    first(rep ORDER BY assigned_at, rep) AS first_rep
FROM ({DUPLICATE_LEAD_GROUPS}) JOIN (
    FROM ({UPSERT_REP_ASSIGNMENTS}) QUALIFY assigned_at = max(assigned_at) OVER (PARTITION BY lead_id)) USING (lead_id)
GROUP BY 1, 2 HAVING reps > 1"""

CRM_STAGE_HISTORY = f"""
WITH events AS (
    SELECT lead_id, requested_at, {stage_sql("score")} AS stage FROM ({_REQUESTS_WITH_DEFAULTS}) WHERE 'update_crm' IN action_type
    QUALIFY row_number() OVER (
        PARTITION BY {record_id("crm", "requested_at")} ORDER BY requested_at DESC, request_id DESC) = 1),
changes AS (
    SELECT *, stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY lead_id ORDER BY requested_at) AS changed
    FROM events),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY lead_id ORDER BY requested_at))::INT AS period_no FROM changes)
SELECT lead_id, period_no, stage, lag(stage) OVER periods AS previous_stage, min(requested_at) AS valid_from,
    lead(min(requested_at)) OVER periods AS valid_to, count(*) AS event_count
FROM numbered GROUP BY lead_id, period_no, stage WINDOW periods AS (PARTITION BY lead_id ORDER BY period_no)"""
