"""DuckDB reference SQL for the scoring queries. Free-text columns are omitted."""

from leadloom.queries.documents_sql import transcripts
from leadloom.queries.leads_sql import (
    ACTIVITY_AGE,
    GUARDRAILS,
    SCORING_INPUT,
    apply_guardrails_sql,
)
from leadloom.queries.search_sql import LEAD_CONTEXT_SCORING
from leadloom.queries.shared_sql import (
    CURRENT_LEADS,
    RUN_DATE,
    RUN_TIME,
    json_truthy_sql,
    parse_json_object_sql,
    strip_sql,
    tier_sql,
)

PROMPT_BLOCKS = rf"""
SELECT row_no, l.lead_id,
    concat_ws(e'\n', '  Lead ID: ' || l.lead_id, '  Company: ' || coalesce(company_name, '—'),
        '  Industry: ' || coalesce(industry, '—'), '  Company size: ' || coalesce(company_size::VARCHAR, '—'),
        '  Contact role: ' || job_title, '  Deal stage: ' || deal_stage,
        '  Last activity: ' || coalesce(last_activity_date::VARCHAR, '—'), '  Lead source: ' || lead_source,
        '  Notes: ' || notes) AS crm_block,
    context AS context_block
FROM ({SCORING_INPUT}) l JOIN ({LEAD_CONTEXT_SCORING}) USING (row_no)"""

PARSE_SCORE_RESPONSES = rf"""
WITH texts AS (
    SELECT DISTINCT reply_id, lead_id::VARCHAR AS lead_id,
        {strip_sql("regexp_replace(raw_text, '```json|```', '', 'g')")} AS text
    FROM judge_replies WHERE raw_text IS NOT NULL),
objects AS (
    SELECT *, regexp_extract(text, '(?s)\{{.*\}}') AS span,
        coalesce({parse_json_object_sql("text")}, {parse_json_object_sql("span")}) AS verdict
    FROM texts),
numbers AS (
    SELECT *, {strip_sql("verdict ->> 'score'")} AS given, CASE
        WHEN json_type(verdict, '$.score') = 'BOOLEAN' THEN (given = 'true')::INT
        WHEN json_type(verdict, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(given, '[+-]?\d+')
            THEN trunc(given::DOUBLE) END AS number
    FROM objects),
checked AS (
    SELECT *, verdict -> '$.top_signals[*]' AS signals, greatest(0, least(100, coalesce(number, 0)))::INT AS score, CASE
        WHEN span = '' THEN 'No JSON object found in response'
        WHEN verdict IS NULL THEN 'JSON parse failed after regex extraction'
        WHEN number IS NULL THEN 'Invalid score value' END AS parse_error
    FROM numbers)
SELECT reply_id, lead_id, score,
    CASE WHEN parse_error IS NULL AND (verdict ->> 'tier') IN ('Hot', 'Warm', 'Cold') THEN verdict ->> 'tier'
        ELSE {tier_sql("score")} END AS tier,
    coalesce('Score could not be parsed: ' || parse_error, nullif({strip_sql("verdict ->> 'reasoning'")}, ''),
        'No reasoning provided.') AS reasoning,
    CASE WHEN parse_error IS NULL
        THEN [{strip_sql("item ->> '$'")} FOR item IN signals IF {json_truthy_sql("item")}][1:5]
        ELSE [] END AS top_signals,
    parse_error
FROM checked"""

_GUARDRAIL_SCORES = apply_guardrails_sql(
    """
SELECT r.*, r.id::VARCHAR AS lead_id, coalesce(llm_score, 0) AS score_0
FROM raw_leads r LEFT JOIN stored_scores s ON r.id::VARCHAR = s.lead_id WHERE r.id IS NOT NULL"""
)

APPLY_SCORE_RULES = f"""
SELECT row_no, lead_id, score_0 AS llm_score, final_score, final_score - score_0 AS score_delta, rules_fired
FROM ({_GUARDRAIL_SCORES})"""

_LEADS_WITH_RECENCY = f"""
SELECT r.*, r.id::VARCHAR AS lead_id, coalesce(llm_score, 0) AS model_score, activity_date >= '2026-03-25' AS touched,
    last_activity_date <> '' AND activity_date IS NULL AS undated,
    annual_revenue / nullif(employee_count, 0) < 20000 AS thin,
    employee_count = 0 AND annual_revenue IS NOT NULL AS unstaffed,
    if(touched, greatest(model_score, 50), model_score) AS score_0
FROM raw_leads r JOIN ({ACTIVITY_AGE}) USING (row_no) LEFT JOIN stored_scores s ON r.id::VARCHAR = s.lead_id
WHERE r.id IS NOT NULL"""

SCORES_UNDER_CALLER_RULES = f"""
SELECT row_no, lead_id, model_score AS llm_score, capped AS final_score, capped::BIGINT - model_score AS score_delta,
    if(touched, ['recent_touch'], []) || rules_fired || if(thin, ['thin_revenue'], []) AS rules_fired,
    if(undated, ['recent_touch'], []) || if(unstaffed, ['thin_revenue'], []) AS rules_failed
FROM (SELECT *, if(thin, least(final_score, 60), final_score) AS capped FROM ({apply_guardrails_sql(_LEADS_WITH_RECENCY)}))"""

BACKTEST_SCORES = f"""
WITH counted AS (
    SELECT lower(c.deal_stage) = 'closed won' AS is_won, unnest(['llm_score', 'final_score']) AS score_name,
        unnest([llm_score, final_score])::BIGINT AS score
    FROM ({CURRENT_LEADS}) c JOIN stored_scores s USING (lead_id)
    WHERE lower(c.deal_stage) IN ('closed won', 'closed lost') AND tier IS DISTINCT FROM 'Error'
        AND coalesce(lower(s.deal_stage), '') NOT IN ('closed won', 'closed lost')
        AND llm_score IS NOT NULL AND final_score IS NOT NULL),
pairs AS (
    SELECT score_name, (sum(sign(w.score - l.score) + 1) / 2) / count(*) AS auc
    FROM counted w JOIN counted l USING (score_name) WHERE w.is_won AND NOT l.is_won GROUP BY score_name)
SELECT score_name, threshold::INT AS threshold, count(*) FILTER (score >= threshold) AS flagged,
    count(*) FILTER (score >= threshold AND is_won) AS won, won / nullif(flagged, 0) AS win_rate,
    won / nullif(count(*) FILTER (is_won), 0) AS recall, any_value(auc) AS auc
FROM (SELECT unnest(['llm_score', 'final_score']) AS score_name, range AS threshold FROM range(101))
LEFT JOIN counted USING (score_name) LEFT JOIN pairs USING (score_name)
GROUP BY score_name, threshold"""

RULE_IMPACT = f"WITH ruled AS ({_GUARDRAIL_SCORES})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS rule_name, {step + 1} AS rule_order, count(*) FILTER ('{name}' IN rules_fired) AS fired,
        count(*) FILTER (score_{step + 1} > score_{step}) AS raised,
        count(*) FILTER (score_{step + 1} < score_{step}) AS lowered,
        coalesce(sum(score_{step + 1} - score_{step}), 0)::BIGINT AS net_points
    FROM ruled""" for step, name in enumerate(GUARDRAILS))


def _scored(leads_sql: str) -> str:
    leads_with_responses_sql = f"""
    SELECT l.*, reply_id, replied_at, raw_text, error, coalesce(score, 0) AS score_0, tier, reasoning, top_signals
    FROM ({leads_sql}) l
    LEFT JOIN (
        FROM judge_replies QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY replied_at DESC, reply_id DESC) = 1
    ) j ON l.lead_id = j.lead_id::VARCHAR
    LEFT JOIN ({PARSE_SCORE_RESPONSES}) USING (reply_id)"""
    return f"""
    SELECT * EXCLUDE (row_no) FROM (
        SELECT lead_id, coalesce(company_name, '') AS company_name, coalesce(job_title, '') AS job_title,
            coalesce(deal_stage, '') AS deal_stage, score_0 AS llm_score,
            if(raw_text IS NULL, 0, final_score) AS final_score, coalesce(tier, 'Error') AS tier,
            coalesce(reasoning, error, 'no reply') AS reasoning, coalesce(top_signals, []) AS top_signals,
            if(raw_text IS NULL, [], rules_fired) AS rules_fired,
            if(raw_text IS NULL, 0, final_score - score_0) AS score_delta, {RUN_TIME} AS scored_at,
            coalesce({strip_sql("raw_text")}, '') AS raw_llm_response, reply_id, replied_at, row_no
        FROM ({apply_guardrails_sql(leads_with_responses_sql)}))
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY final_score, row_no DESC) = 1"""


_CRM_LEADS = f"SELECT l.*, last_activity_days FROM ({SCORING_INPUT}) l JOIN raw_leads USING (row_no)"

CRM_SCORES_WITH_REPLY = _scored(_CRM_LEADS)

CRM_SCORES = f"SELECT * EXCLUDE (reply_id, replied_at) FROM ({CRM_SCORES_WITH_REPLY})"

FILE_LEADS = """
SELECT filename, position, lead ->> 'lead_id' AS lead_id, lead ->> 'company_name' AS company_name,
    lead ->> 'industry' AS industry,
    CASE WHEN json_type(lead, '$.company_size') LIKE '%BIGINT' THEN TRY_CAST(lead ->> 'company_size' AS INT) END
        AS company_size,
    lead ->> 'job_title' AS job_title, lead ->> 'deal_stage' AS deal_stage,
    lead ->> 'last_activity_date' AS last_activity_date, lead ->> 'lead_source' AS lead_source,
    lead ->> 'notes' AS notes, lead ->> 'email' AS email, lead ->> 'phone' AS phone
FROM (
    SELECT filename, unnest(leads) AS lead, unnest(range(len(leads)))::INT AS position
    FROM (SELECT filename, TRY_CAST(content AS JSON) -> '$[*]' AS leads FROM lead_files WHERE suffix(filename, '.json'))
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN leads]))"""

_DATED_FILE_LEADS = rf"""
SELECT *, (filename, position) AS row_no, last_activity_date[1:10] AS head,
    CASE WHEN regexp_full_match(head, '\d{{4}}-\d\d?-\d\d?|\d\d?/\d\d?/\d{{4}}')
        THEN {RUN_DATE} - try_strptime(head, ['%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y'])::DATE END AS last_activity_days
FROM ({FILE_LEADS}) WHERE lead_id IS NOT NULL"""

FILE_SCORES = (
    f"SELECT * EXCLUDE (reply_id, replied_at) FROM ({_scored(_DATED_FILE_LEADS)})"
)

_MERGED_COLUMNS = """lead_id, company_name, job_title, deal_stage, llm_score, final_score, tier, rules_fired,
    score_delta, scored_at"""

UPSERT_LEAD_SCORES = f"""
WITH batch AS ({FILE_SCORES})
SELECT {_MERGED_COLUMNS}, if(lead_id IN (SELECT lead_id FROM stored_scores), 'replaced', 'inserted') AS change
FROM batch
UNION ALL SELECT {_MERGED_COLUMNS}, 'kept' FROM stored_scores ANTI JOIN batch USING (lead_id)"""

LOOKUP_SCORES = """
SELECT a.lead_id, s.lead_id IS NOT NULL AS found, s.* EXCLUDE (lead_id)
FROM (SELECT DISTINCT lead_id FROM action_queue WHERE lead_id IS NOT NULL) a
LEFT JOIN stored_scores s ON a.lead_id = s.lead_id"""

SCORE_TIER = f"""
SELECT lead_id, final_score, tier AS stored_tier, {tier_sql("final_score")} AS final_tier,
    tier IS DISTINCT FROM final_tier AS differs
FROM stored_scores"""

SCORE_SUMMARY = """
SELECT count(*) AS total_leads, round(avg(final_score), 1) AS avg_score, count(*) FILTER (tier = 'Hot') AS hot_count,
    count(*) FILTER (tier = 'Warm') AS warm_count, count(*) FILTER (tier = 'Cold') AS cold_count,
    max(scored_at) AS last_scored_at
FROM stored_scores"""

HOT_LEADS = """
SELECT *, row_number() OVER (ORDER BY final_score DESC, lead_id) AS position FROM stored_scores
WHERE final_score >= 70"""

TOP_SCORES = """
SELECT *, row_number() OVER (ORDER BY final_score DESC, lead_id)::INT AS position FROM stored_scores
WHERE final_score >= 0 QUALIFY position <= 50"""

TIER_MIGRATION = f"""
SELECT
    CASE WHEN o.lead_id IS NULL THEN 'Absent' WHEN o.tier = 'Error' THEN 'Error'
        ELSE {tier_sql("o.final_score")} END AS old_tier,
    CASE WHEN n.lead_id IS NULL THEN 'Absent' WHEN n.tier = 'Error' THEN 'Error'
        ELSE {tier_sql("n.final_score")} END AS new_tier,
    count(*) AS leads, avg(n.final_score - o.final_score) AS mean_change
FROM stored_scores o FULL JOIN ({CRM_SCORES}) n ON o.lead_id = n.lead_id GROUP BY 1, 2"""

JUDGE_REPLY_HEALTH = f"""
SELECT make_timestamp(epoch_us(replied_at))::DATE AS day,
    count(*) AS calls, count(*) FILTER (raw_text IS NULL) AS failed,
    count(parse_error) AS unparsed, count(level) AS parsed,
    count(level) FILTER (tier <> {tier_sql("level")}) AS tier_conflicts, avg(level) AS mean_score,
    median(level::DOUBLE) AS median_score
FROM (SELECT DISTINCT * FROM judge_replies)
LEFT JOIN (SELECT *, if(parse_error IS NULL, score, NULL) AS level FROM ({PARSE_SCORE_RESPONSES})) USING (reply_id)
GROUP BY 1"""

LEADS_TO_RESCORE = f"""
SELECT lead_id, cause, scored_at, new_documents FROM (
    SELECT l.lead_id, scored_at,
        (SELECT count(*) FROM ({transcripts()}) t
            WHERE t.lead_id = l.lead_id AND (scored_at IS NULL OR landed_at > scored_at)) AS new_documents,
        lower(coalesce(l.deal_stage, 'Prospecting')) <> lower(coalesce(s.deal_stage, 'Prospecting')) AS moved,
        s.lead_id IS NULL AS unscored, tier = 'Error' OR final_score IS NULL AS failed
    FROM ({CURRENT_LEADS}) l LEFT JOIN stored_scores s ON l.lead_id = s.lead_id),
    LATERAL (SELECT CASE WHEN unscored THEN 'never_scored' WHEN failed THEN 'failed' WHEN moved THEN 'stage_changed'
        WHEN new_documents > 0 THEN 'new_context' END AS cause)
WHERE cause IS NOT NULL"""

RESCORE_OUTDATED_LEADS = f"""
SELECT lead_id, cause, o.final_score AS old_score, n.final_score, n.tier
FROM ({LEADS_TO_RESCORE}) JOIN ({CRM_SCORES}) n USING (lead_id) LEFT JOIN stored_scores o USING (lead_id)"""
