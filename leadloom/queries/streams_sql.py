"""DuckDB batch queries that define the expected output of each stream after all input is processed."""

from leadloom.queries.actions_sql import FAN_OUT_ACTIONS, RESOLVED_REQUESTS
from leadloom.queries.documents_sql import chunks, transcripts
from leadloom.queries.scoring_sql import CRM_SCORES_WITH_REPLY
from leadloom.queries.shared_sql import assign_rep_sql, record_id, stage_sql
from leadloom.queries.signals_sql import READ_REQUESTS, VERIFY_SIGNATURES

_VALIDATED_REQUESTS = f"""
SELECT r.*, CASE WHEN reject_reason = 'bad_envelope' THEN reject_reason WHEN v.status <> 'ok' THEN v.status
    ELSE coalesce(reject_reason, if(actions = [] AND endpoint IN ('/webhook', '/dispatch'), 'skipped', 'dispatched'))
    END AS status
FROM ({READ_REQUESTS}) r LEFT JOIN ({VERIFY_SIGNATURES}) v USING (request_id)"""

_RECEIPTS = f"""
SELECT request_id, endpoint, status, if(status IN ('skipped', 'dispatched'), lead_id, NULL) AS lead_id,
    if('assign' IN run, {record_id("asgn", "received_at")}, NULL) AS assignment_id,
    if('assign' IN run, coalesce(nullif(rep, ''), {assign_rep_sql("lead_id", "s.priority")}), NULL) AS rep,
    if('update_crm' IN run, {record_id("crm", "received_at")}, NULL) AS event_id,
    if('update_crm' IN run, {stage_sql("score")}, NULL) AS stage,
    if('alert' IN run, if(score >= 70, 'ok', 'skipped'), NULL) AS alert_status
FROM (
    SELECT *, CASE WHEN status <> 'dispatched' THEN [] WHEN endpoint = '/assign' THEN ['assign']
        WHEN endpoint = '/crm-update' THEN ['update_crm'] WHEN endpoint = '/alert' THEN ['alert']
        ELSE actions END AS run
    FROM ({_VALIDATED_REQUESTS})) s"""

STREAM_SIGNAL_DISPATCH = (
    f"SELECT * EXCLUDE (endpoint) FROM ({_RECEIPTS}) WHERE endpoint = '/webhook'"
)

STREAM_DIRECT_ACTIONS = f"FROM ({_RECEIPTS}) WHERE endpoint IN ('/dispatch', '/assign', '/crm-update', '/alert')"

_ALL_DELIVERIES = f"""
SELECT 'transcript' AS source, filename AS document, lead_id, raw_content AS body, file_id, landed_at
FROM ({transcripts("FROM transcript_files")})"""

STREAM_INDEX_UPDATES = f"""
SELECT id, text, lead_id, chunk_i, file_id FROM ({chunks(_ALL_DELIVERIES)})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC) = 1"""

STREAM_SCORE_UPDATES = f"""
SELECT lead_id, reply_id, llm_score, final_score, tier, rules_fired, replied_at AS scored_at
FROM ({CRM_SCORES_WITH_REPLY}) WHERE reply_id IS NOT NULL"""

STREAM_SIGNAL_HEALTH = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
    count(*) FILTER (status IN ('dispatched', 'skipped')) AS accepted,
    count(*) FILTER (status LIKE '%signature') AS unauthenticated, count(*) FILTER (status LIKE 'bad%') AS invalid,
    max(score) FILTER (status IN ('dispatched', 'skipped')) AS max_score
FROM ({_VALIDATED_REQUESTS}) WHERE endpoint = '/webhook' GROUP BY 1"""

STREAM_LEAD_STATE = f"""
SELECT lead_id, count(*) AS requests, min(requested_at) AS first_seen, max(requested_at) AS last_seen,
    max(score) AS peak_score, last(score ORDER BY requested_at, request_id) AS last_score,
    last(rep ORDER BY requested_at, request_id) FILTER ('assign' IN action_type) AS current_rep,
    count(*) FILTER ('alert' IN action_type AND score >= 70) AS alerts
FROM ({RESOLVED_REQUESTS}) GROUP BY lead_id"""

STREAM_REQUEST_BURSTS = """
WITH gaps AS (
    SELECT *,
        epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (PARTITION BY lead_id ORDER BY requested_at) AS gap
    FROM action_queue WHERE lead_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY lead_id ORDER BY requested_at) AS burst FROM gaps)
SELECT lead_id, min(requested_at) AS burst_start, max(requested_at) AS burst_end, count(*) AS requests,
    max(score) AS peak_score
FROM numbered GROUP BY lead_id, burst"""

STREAM_ACTION_OUTCOMES = f"""
WITH outcomes AS (
    SELECT DISTINCT request_id, action, f.lead_id, requested_at,
        action = 'update_crm' AND coalesce(company, '') = '' AS refused, if(refused, 'error', status) AS status,
        if(refused, 'company required', detail) AS detail
    FROM ({FAN_OUT_ACTIONS}) f JOIN action_queue USING (request_id) WHERE action IS NOT NULL),
records AS (
    SELECT *, CASE WHEN status <> 'ok' THEN NULL WHEN action = 'assign' THEN {record_id("asgn", "requested_at")}
        WHEN action = 'alert' THEN request_id::VARCHAR ELSE {record_id("crm", "requested_at")} END AS record_id
    FROM outcomes)
SELECT request_id, action, lead_id, status, detail, record_id, record_id IS NOT NULL
    AND row_number() OVER (PARTITION BY record_id ORDER BY requested_at DESC, request_id DESC) = 1 AS stored
FROM records"""
