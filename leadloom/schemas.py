"""Explicit Spark DDL schemas for all job inputs and outputs. Schema inference is never used."""

# Inputs

LEAD_RECORD = """
    id BIGINT, name STRING, company STRING, email STRING, industry STRING, job_title STRING,
    lead_source STRING, deal_stage STRING, last_activity_days INT, has_budget STRING,
    in_buying_stage STRING, num_website_visits INT, num_emails_opened INT, num_demo_requests INT,
    annual_revenue BIGINT, employee_count INT, country STRING, created_date DATE"""

CRM_EXPORT = f"""
    row_no BIGINT, {LEAD_RECORD}, phone STRING, notes STRING, description STRING,
    last_activity_date STRING"""

FILE = "filename STRING, content STRING"

DELIVERY = f"file_id BIGINT, {FILE}, landed_at TIMESTAMP"

EMAIL_THREAD = """
    gmail_thread_id STRING, history_id STRING,
    messages ARRAY<STRUCT<
        id: STRING, threadId: STRING, labelIds: ARRAY<STRING>, snippet: STRING, internalDate: STRING,
        payload: STRUCT<
            headers: ARRAY<STRUCT<name: STRING, value: STRING>>, mimeType: STRING,
            body: STRUCT<data: STRING>>>>,
    _crm_enrichment STRUCT<
        lead_id: BIGINT, synced_to_salesforce: BOOLEAN, sf_lead_id: STRING, rep_notes: STRING,
        next_action: STRING, follow_up_date: STRING>"""

SEARCH_REQUEST = "query_id BIGINT, lead_id STRING, query_text STRING, requested_at TIMESTAMP, embedding ARRAY<FLOAT>"

SIGNAL_QUERY = "signal_id BIGINT, signal_text STRING, embedding ARRAY<FLOAT>"

JUDGE_REPLY = "reply_id BIGINT, lead_id BIGINT, raw_text STRING, error STRING, replied_at TIMESTAMP"

ROUTING_REPLY = """
    reply_id BIGINT, lead_id STRING, company_name STRING, score INT, summary STRING, tool_score STRING,
    raw_text STRING, error STRING, replied_at TIMESTAMP"""

ACTION_REQUEST = """
    request_id BIGINT, lead_id STRING, score INT, action_type ARRAY<STRING>, rep STRING, priority STRING,
    reason STRING, company STRING, contact STRING, requested_at TIMESTAMP"""

INBOUND_REQUEST = "request_id BIGINT, endpoint STRING, body BINARY, signature STRING, received_at TIMESTAMP"

REP_POOL = "rep STRING, priority STRING"

# Leads and documents

RAW_LEAD = f"filename STRING, {CRM_EXPORT}"

SCORING_INPUT = """
    row_no BIGINT, lead_id STRING, name STRING, company_name STRING, industry STRING, job_title STRING,
    deal_stage STRING, lead_source STRING, last_activity_date DATE, notes STRING, email STRING,
    phone STRING, has_budget STRING, in_buying_stage STRING, company_size INT, annual_revenue BIGINT,
    country STRING, num_website_visits INT, num_emails_opened INT, num_demo_requests INT,
    created_date DATE, idle_days INT"""

LEAD_MART = """
    row_no BIGINT, lead_id STRING, lead_name STRING, email STRING, company_name STRING, job_title STRING,
    industry STRING, employee_count INT, annual_revenue_usd BIGINT, country STRING, company_tier STRING,
    revenue_band STRING, lead_source STRING, days_since_last_activity INT, website_visits INT,
    emails_opened INT, demo_requests INT, engagement_score INT, lead_temperature STRING,
    has_budget BOOLEAN, in_buying_stage BOOLEAN, is_icp_fit BOOLEAN, lead_created_date DATE,
    updated_at TIMESTAMP"""

CURRENT_MART = f"{LEAD_MART}, dead BOOLEAN"

LEAD_CHANGE = """
    merged_at TIMESTAMP, lead_id STRING, change STRING, changed_fields ARRAY<STRING>, filename STRING,
    differs BOOLEAN"""

TRANSCRIPT = "filename STRING, lead_id STRING, source_type STRING, raw_content STRING, char_count INT"

REJECTED_FILE = "filename STRING, reason STRING, content STRING"

REJECTED_DELIVERY = f"file_id BIGINT, {REJECTED_FILE}, landed_at TIMESTAMP"

# Search

CHUNK = "id STRING, text STRING, source STRING, lead_id STRING, chunk_i INT, embedding ARRAY<FLOAT>"

INDEXED_CHUNK = f"{CHUNK}, encoder STRING, current_at TIMESTAMP, file_id BIGINT"

CELL_CENTRE = "cell INT, members BIGINT, centre ARRAY<DOUBLE>"

CELL_MEMBER = "id STRING, cell INT, embedding ARRAY<FLOAT>"

# Scores and decisions

MODEL_CALL = "call_id STRING, model STRING, prompt STRING, reply STRING, error STRING"

LEAD_SCORE = """
    lead_id STRING, company_name STRING, job_title STRING, deal_stage STRING, llm_score INT,
    final_score INT, tier STRING, reasoning STRING, top_signals ARRAY<STRING>, rules_fired ARRAY<STRING>,
    rule_reasons ARRAY<STRING>, score_delta INT, scored_at TIMESTAMP, raw_llm_response STRING"""

STORED_SCORE = f"{LEAD_SCORE}, reply_id BIGINT"

DECISION = """
    reply_id BIGINT, lead_id STRING, company_name STRING, score INT, priority STRING, urgency STRING,
    rep_tier STRING, reason STRING, override_applied BOOLEAN, created_at TIMESTAMP"""

INVALID_DECISION = f"raw STRUCT<{DECISION}>, error STRING"

# Actions

ASSIGNMENT = """
    id STRING, lead_id STRING, rep STRING, score INT, priority STRING, reason STRING,
    assigned_at TIMESTAMP, request_id BIGINT"""

CRM_EVENT = """
    event_id STRING, lead_id STRING, event_type STRING, stage STRING, score INT, rep STRING,
    company STRING, contact STRING, payload STRING, created_at TIMESTAMP, request_id BIGINT"""

CRM_POST = "run INT, lead_id STRING, event_id STRING, message STRING, reply STRING, error STRING"

CRM_SYNC_STATE = """
    lead_id STRING, run INT, event_id STRING, created_at TIMESTAMP, request_id BIGINT, payload STRING,
    status STRING, error STRING, accepted_event_id STRING, accepted_payload STRING"""

ALERT = """
    request_id BIGINT, status STRING, mode STRING, lead_id STRING, score INT, payload STRING,
    requested_at TIMESTAMP"""

ALERT_DELIVERY = """
    request_id BIGINT, lead_id STRING, score INT, mode STRING, status STRING, response_code INT,
    payload STRING, error STRING, requested_at TIMESTAMP"""

ACTION_OUTCOME = """
    request_id BIGINT, action STRING, lead_id STRING, status STRING, detail STRING, record_id STRING,
    requested_at TIMESTAMP"""

FAILED_ACTION = "request_id BIGINT, action STRING, error STRING"

RECEIPT = """
    request_id BIGINT, endpoint STRING, status STRING, event STRING, lead_id STRING, assignment_id STRING,
    rep STRING, event_id STRING, stage STRING, alert_status STRING, errors ARRAY<STRING>,
    received_at TIMESTAMP"""

REJECTED_REQUEST = "request_id BIGINT, endpoint STRING, reason STRING, body BINARY, received_at TIMESTAMP"

# Streaming activity

WEBHOOK_VERDICT = "request_id BIGINT, hour_start TIMESTAMP, status STRING, score INT"

SIGNAL_HEALTH = """
    hour_start TIMESTAMP, requests BIGINT, accepted BIGINT, unauthenticated BIGINT, invalid BIGINT,
    max_score INT"""

LEAD_STATE = """
    lead_id STRING, requests BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, peak_score INT,
    last_score INT, current_rep STRING, alerts BIGINT"""

REQUEST_SLOT = """
    lead_id STRING, slot BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, requests BIGINT, peak_score INT,
    batch BIGINT"""

BURST = """
    lead_id STRING, slot BIGINT, burst_start TIMESTAMP, burst_end TIMESTAMP, requests BIGINT,
    peak_score INT, absorbed BOOLEAN"""
