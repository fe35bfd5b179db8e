"""DuckDB reference SQL for the webhook queries."""

from leadloom.queries.shared_sql import parse_json_object_sql

# Dummy secret used only to sign the requests in the sample tables. No job uses it as a default.
_HMAC_KEY = b"invented-test-secret".ljust(64, b"\0")
_INNER, _OUTER = (
    f"unhex('{bytes(byte ^ mask for byte in _HMAC_KEY).hex()}')"
    for mask in (0x36, 0x5C)
)

VERIFY_SIGNATURES = f"""
SELECT DISTINCT request_id, CASE WHEN coalesce(signature, '') = '' THEN 'missing_signature'
    WHEN signature = 'sha256=' || sha256({_OUTER} || unhex(sha256({_INNER} || body))) THEN 'ok'
    ELSE 'invalid_signature' END AS status
FROM inbound_requests WHERE endpoint = '/webhook'"""

READ_REQUESTS = rf"""
WITH bodies AS (
    SELECT *, {parse_json_object_sql("try(decode(body))")} AS whole, if(endpoint = '/webhook', whole -> 'data', whole) AS data
    FROM (SELECT DISTINCT * FROM inbound_requests)),
numbers AS (
    SELECT *, CASE WHEN json_type(data, '$.score') = 'BOOLEAN' THEN ((data ->> 'score') = 'true')::INT
        WHEN json_type(data, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(data ->> 'score', '\d+')
            THEN (data ->> 'score')::DOUBLE END AS number
    FROM bodies),
judged AS (
    SELECT *, CASE
        WHEN endpoint <> '/webhook' AND whole IS NULL THEN 'bad_body'
        WHEN endpoint = '/webhook'
            AND (json_type(whole, '$.event') = 'VARCHAR' AND json_type(data) = 'OBJECT') IS NOT TRUE
            THEN 'bad_envelope'
        WHEN json_type(data, '$.lead_id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_lead_id'
        WHEN (number BETWEEN 0 AND 100 AND number = trunc(number)) IS NOT TRUE THEN 'bad_score'
        WHEN (json_type(data, '$.action_type') IN ('VARCHAR', 'ARRAY')) IS NOT TRUE
            OR false IN [kind = 'VARCHAR' FOR kind IN json_type(data, '$.action_type[*]')] THEN 'bad_action_type'
        WHEN false IN [coalesce(kind, 'NULL') IN ('VARCHAR', 'NULL')
            FOR kind IN json_type(data, ['$.rep', '$.priority', '$.reason', '$.company', '$.contact'])]
            THEN 'bad_optional_field' END AS reject_reason
    FROM numbers)
SELECT request_id, endpoint, received_at, reject_reason, accepted.* EXCLUDE (request_id)
FROM judged LEFT JOIN (
    SELECT request_id, whole ->> 'event' AS event, data ->> 'lead_id' AS lead_id, number::INT AS score,
        CASE WHEN json_type(data, '$.action_type') = 'ARRAY' THEN data ->> '$.action_type[*]'
            WHEN (data ->> 'action_type') = '' THEN [] ELSE [data ->> 'action_type'] END AS actions,
        data ->> 'rep' AS rep, data ->> 'priority' AS priority, data ->> 'reason' AS reason,
        data ->> 'company' AS company, data ->> 'contact' AS contact
    FROM judged WHERE reject_reason IS NULL) accepted USING (request_id)"""

VALIDATE_SIGNALS = f"SELECT * EXCLUDE (endpoint, received_at) FROM ({READ_REQUESTS}) WHERE endpoint = '/webhook'"
