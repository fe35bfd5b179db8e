"""DuckDB reference SQL for the routing queries. Free-text columns are omitted."""

from leadloom.queries.search_sql import analyst_contexts_sql
from leadloom.queries.shared_sql import (
    RUN_TIME,
    WHITESPACE_CHARS,
    json_truthy_sql,
    parse_json_object_sql,
    route_sql,
    sanitize_sql,
    strip_sql,
)


def _is_urgent_sql(summary: str) -> str:
    return f"regexp_matches(lower({sanitize_sql(summary)}), 'deadline|q1|q2|urgent|budget approved|ready to buy')"


def routing_decisions_sql(scores_sql: str, chunks_sql: str) -> str:
    """Build SQL for the rule-based routing decision for each scored lead, using context from `chunks_sql`."""
    return f"""
    SELECT lead_id, company_name, final_score AS score, {route_sql("final_score", "urgent")}, urgent AS override_applied,
        {RUN_TIME} AS created_at
    FROM (
        SELECT *, {_is_urgent_sql("concat(reasoning, ' ', context)")} AS urgent
        FROM ({scores_sql}) JOIN ({analyst_contexts_sql(scores_sql, chunks_sql)}) USING (lead_id) WHERE final_score >= 0)"""


STORED_ROUTES = routing_decisions_sql("FROM stored_scores", "FROM stored_chunks")

SCORED_LEADS_VIEW = "SELECT lead_id, company_name, final_score AS score, reasoning AS rep_notes FROM stored_scores"

ROUTING_QUEUE = """
SELECT lead_id, company_name, final_score AS score, coalesce(reasoning, '') AS rep_notes,
    row_number() OVER (ORDER BY final_score DESC, lead_id) AS position
FROM stored_scores WHERE final_score >= 0"""

ROUTE_BY_SCORE = rf"""
SELECT *, {route_sql("score")} FROM (
    SELECT reply_id, lead_id, CASE WHEN regexp_full_match(given, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN trunc(greatest(-2147483648, least(2147483647, given::DOUBLE))) ELSE 0 END::INT AS score
    FROM (SELECT *, {strip_sql("tool_score")} AS given FROM routing_replies))"""

URGENCY_OVERRIDE = f"""
SELECT reply_id, lead_id, score, {route_sql("score", "urgent")}, urgent AS override_applied,
    if(urgent AND score < 80, 'Priority bumped due to urgency signals in context', 'No override applied') AS note
FROM (SELECT *, {_is_urgent_sql("summary")} AS urgent FROM routing_replies)"""

_TEXT_WITHOUT_CODE_FENCES = strip_sql(
    f"regexp_replace(regexp_replace({strip_sql('raw_text')}, '^```(json)?', ''), '```$', '')"
)
_ATTEMPTS = f"SELECT *, {parse_json_object_sql('text')} AS decision FROM (SELECT *, {_TEXT_WITHOUT_CODE_FENCES} AS text FROM routing_replies)"
_EXTRACTED_REASON = strip_sql(
    rf"regexp_extract(text, '(?i)reason[:{WHITESPACE_CHARS}]+([^\n]*)', 1)"
)

PARSE_DECISION_RESPONSES = f"""
SELECT reply_id, lead_id, company_name, score, method,
    CASE method WHEN 'json' THEN decision ->> 'priority' WHEN 'keywords' THEN priority END AS priority,
    CASE method WHEN 'json' THEN decision ->> 'urgency' WHEN 'keywords' THEN urgency END AS urgency,
    CASE method WHEN 'json' THEN decision ->> 'rep_tier' WHEN 'keywords' THEN rep_tier END AS rep_tier,
    CASE method WHEN 'json' THEN decision ->> 'reason'
        WHEN 'keywords' THEN coalesce(nullif({_EXTRACTED_REASON}, ''), 'Extracted from plain-text fallback') END AS reason
FROM (
    SELECT *, [word FOR word IN ['high', 'medium', 'low'] IF contains(lower(text), word)][1] AS priority,
        [word FOR word IN ['immediate', 'within_48h', 'nurture'] IF contains(lower(text), word)][1] AS urgency,
        [word FOR word IN ['senior_rep', 'mid_rep', 'sdr'] IF contains(lower(text), word)][1] AS rep_tier,
        CASE WHEN list_bool_and(
                [{json_truthy_sql("decision -> field")} FOR field IN ['priority', 'urgency', 'rep_tier', 'reason']])
                THEN 'json'
            WHEN priority || urgency || rep_tier IS NOT NULL THEN 'keywords' ELSE 'rejected' END AS method
    FROM ({_ATTEMPTS}))"""

VALIDATE_DECISIONS = f"""
SELECT reply_id, failure IS NULL AS is_valid, failure AS error, missing_fields FROM (
    SELECT reply_id,
        [field FOR field IN ['company_name', 'lead_id', 'priority', 'reason', 'rep_tier', 'score', 'urgency']
            IF field NOT IN json_keys(decision)] AS missing_fields,
        CASE WHEN len(missing_fields) > 0 THEN 'Missing fields'
            WHEN ((decision ->> 'priority') IN ('high', 'medium', 'low')) IS NOT TRUE THEN 'Invalid priority'
            WHEN ((decision ->> 'urgency') IN ('immediate', 'within_48h', 'nurture')) IS NOT TRUE THEN 'Invalid urgency'
            WHEN ((decision ->> 'rep_tier') IN ('senior_rep', 'mid_rep', 'sdr')) IS NOT TRUE THEN 'Invalid rep_tier'
            WHEN json_type(decision, '$.score') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                THEN 'Score must be numeric' END AS failure
    FROM ({_ATTEMPTS}) WHERE decision IS NOT NULL)"""

WRITE_ROUTING_DECISIONS = f"""
SELECT d.* EXCLUDE (method), replied_at AS created_at
FROM ({PARSE_DECISION_RESPONSES}) d JOIN routing_replies USING (reply_id)
WHERE priority IN ('high', 'medium', 'low') AND urgency IN ('immediate', 'within_48h', 'nurture')
    AND rep_tier IN ('senior_rep', 'mid_rep', 'sdr')"""

DECISION_COUNTS = f"""
SELECT *, total - valid AS invalid FROM (
    SELECT count(*) AS attempts, count(*) FILTER (method = 'rejected') AS unparsed, attempts - unparsed AS total,
        (SELECT count(*) FROM ({WRITE_ROUTING_DECISIONS})) AS valid
    FROM ({PARSE_DECISION_RESPONSES}))"""

DECISION_AGREEMENT = f"""
SELECT r.priority AS rule_priority, m.priority AS model_priority, count(*) AS decisions, avg(m.score) AS mean_score,
    count(*) / sum(count(*)) OVER (PARTITION BY r.priority) AS share
FROM ({URGENCY_OVERRIDE}) r JOIN ({WRITE_ROUTING_DECISIONS}) m USING (reply_id) GROUP BY 1, 2"""
