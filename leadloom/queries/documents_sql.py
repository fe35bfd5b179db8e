"""DuckDB SQL reference implementations of the document queries."""

from leadloom.queries.shared_sql import (
    CURRENT_LEADS,
    parse_json_object_sql,
    md5_int_sql,
    sanitize_sql,
    strip_sql,
)

CURRENT_FILES = """
SELECT * FROM transcript_files
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY landed_at DESC, file_id DESC) = 1"""


def calls_sql(files: str = CURRENT_FILES) -> str:
    """Return SQL that selects the call transcripts from `files`."""
    return rf"""
    SELECT filename, file_id, landed_at,
        CASE WHEN regexp_full_match(piece, '[0-9]*[1-9][0-9]*') THEN ltrim(piece, '0') ELSE '0' END AS lead_id,
        'gong_transcript' AS source_type, replace(replace(content, e'\r\n', e'\n'), e'\r', e'\n') AS raw_content
    FROM (SELECT *, split_part(split_part(filename, '_', 2), '.', 1) AS piece FROM ({files}))
    WHERE suffix(filename, '.txt') AND filename[1] NOT IN ('.', '_') AND content <> ''"""


def threads_sql(files: str = CURRENT_FILES) -> str:
    """Return SQL that parses each email thread file into a JSON `thread`, its `messages` and a `malformed` flag."""
    return f"""
    SELECT *, coalesce(thread ->> '$._crm_enrichment.lead_id', '0') AS lead_id, thread -> '$.messages[*]' AS messages,
        thread IS NULL OR false IN [json_type(m, '$.payload.body') IS NOT DISTINCT FROM 'OBJECT' FOR m IN messages]
            AS malformed
    FROM (SELECT *, {parse_json_object_sql("content")} AS thread FROM ({files}))
    WHERE suffix(filename, '.json') AND filename[1] NOT IN ('.', '_') AND content <> ''"""


_BODY_WITHOUT_TAGS = (
    "regexp_replace(coalesce(m ->> '$.payload.body.data', ''), '<[^>]+>', ' ', 'g')"
)
_DECODED_BODY = f"""{_BODY_WITHOUT_TAGS}.replace('&#39;', '''').replace('&lt;', '<').replace('&gt;', '>')
    .replace('&amp;', '&').replace('&nbsp;', ' ')"""


def _header_sql(name: str) -> str:
    headers = "json_extract(m, '$.payload.headers[*]')"
    return f"coalesce([h ->> 'value' FOR h IN {headers} IF (h ->> 'name') = '{name}'][-1], 'unknown')"


def _flattened_threads_sql(files: str = CURRENT_FILES) -> str:
    message = rf"'[' || {_header_sql('Date')} || '] FROM: ' || {_header_sql('From')} || e'\n' || {strip_sql(_DECODED_BODY)}"
    return rf"""
    SELECT filename, file_id, landed_at, lead_id, 'gmail_api' AS source_type,
        coalesce(array_to_string([{message} FOR m IN messages], e'\n\n---\n\n'), '') AS raw_content,
        coalesce(array_to_string([{strip_sql(_BODY_WITHOUT_TAGS)} FOR m IN messages], e'\n\n---\n\n'), '') AS bodies_only
    FROM ({threads_sql(files)}) WHERE NOT malformed"""


def transcripts(files: str = CURRENT_FILES) -> str:
    """Return SQL that selects the valid call transcripts and email threads from `files`."""
    return f"""
    SELECT *, length(raw_content)::INT AS char_count
    FROM ({calls_sql(files)} UNION ALL SELECT * EXCLUDE (bodies_only) FROM ({_flattened_threads_sql(files)}))"""


def chunks(documents: str) -> str:
    """Return SQL that chunks documents with `source`, `document`, `lead_id` and `body` columns."""
    windows = f"[{strip_sql('whole[start + 1:start + 300]')} FOR start IN range(0, length(whole), 250)]"
    return rf"""
    SELECT *, CASE source WHEN 'transcript' THEN 'transcript_' || regexp_replace(document, '\.[^.]*$', '') || '_'
        ELSE 'lead_' || lead_id || '_note_' END || chunk_i AS id
    FROM (
        SELECT * EXCLUDE (kept), unnest(kept) AS text, unnest(range(len(kept)))::INT AS chunk_i
        FROM (
            SELECT * EXCLUDE (whole), [passage FOR passage IN {windows} IF length(passage) > 20] AS kept
            FROM (SELECT * EXCLUDE (body), {strip_sql("body")} AS whole FROM ({documents}))))"""


def word_weights_sql(texts: str, key: str) -> str:
    """Return SQL for the non-zero values of the offline encoder's vectors, as rows of `key`, `slot` and `weight`."""
    return rf"""
    SELECT {key}, slot, n / sqrt(sum(n * n) OVER (PARTITION BY {key})) AS weight
    FROM (
        SELECT {key}, {md5_int_sql("word")} % 384 AS slot, count(*) AS n
        FROM (SELECT {key}, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}]+')) AS word FROM ({texts}))
        GROUP BY ALL)"""


def embeddings_sql(texts: str) -> str:
    """Return SQL that computes the offline encoder's `embedding` of `text` for each `id`."""
    return f"""
    SELECT id, list(coalesce(weight, 0)::FLOAT ORDER BY slot) AS embedding
    FROM (SELECT id, unnest(range(384)) AS slot FROM ({texts})) LEFT JOIN ({word_weights_sql(texts, "id")}) USING (id, slot)
    GROUP BY id"""


CLEAN_EMAIL_HTML = f"""
SELECT filename, message_i, lead_id, {strip_sql(_DECODED_BODY)} AS body_text
FROM (
    SELECT filename, lead_id, unnest(messages) AS m, unnest(range(len(messages)))::INT AS message_i
    FROM ({threads_sql()}) WHERE NOT malformed)"""

FLATTEN_EMAIL_THREADS = f"SELECT filename, lead_id, raw_content, bodies_only FROM ({_flattened_threads_sql()})"

PREVIEW_TRANSCRIPTS = f"""
SELECT filename, lead_id, source_type, char_count, raw_content[1:100] || '...' AS content_preview
FROM ({transcripts()})"""

LEAD_NOTE_DOCUMENTS = f"""
SELECT lead_id, {strip_sql("concat(notes, ' ', description)")} AS text
FROM ({CURRENT_LEADS}) WHERE length(concat(notes, description)) > 20"""

_CORPUS = f"""
SELECT 'transcript' AS source, filename AS document, lead_id, raw_content AS body FROM ({transcripts()})
UNION ALL SELECT 'lead_notes', lead_id, lead_id, text FROM ({LEAD_NOTE_DOCUMENTS})"""

CHUNK_DOCUMENTS = (
    f"SELECT source, document, chunk_i, id, lead_id, text FROM ({chunks(_CORPUS)})"
)

INDEXED_CHUNKS = f"""
SELECT id, text, source, lead_id, chunk_i FROM ({CHUNK_DOCUMENTS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY suffix(document, '.json')) = 1"""

SANITIZE_TEXT = f"""
SELECT reply_id, {sanitize_sql("summary", strict=False)} AS safe_text, {sanitize_sql("summary")} AS strict_text
FROM routing_replies"""

EMBED_TEXT = embeddings_sql("FROM stored_chunks")

UPSERT_CHUNK_INDEX = f"""
WITH fresh AS ({INDEXED_CHUNKS})
SELECT *, CASE WHEN id IN (SELECT id FROM stored_chunks) THEN 'replaced' ELSE 'inserted' END AS change FROM fresh
UNION ALL SELECT id, text, source, lead_id, chunk_i, 'kept' FROM stored_chunks ANTI JOIN fresh USING (id)"""

CONTEXT_COVERAGE = f"""
SELECT *, CASE WHEN crm_rows = 0 THEN 'orphan' WHEN chunks > 0 THEN 'indexed'
    WHEN calls + threads > 0 THEN 'unindexed' ELSE 'no_context' END AS coverage
FROM (
    SELECT lead_id, coalesce(crm.n, 0) AS crm_rows, coalesce(texts.calls, 0) AS calls,
        coalesce(texts.threads, 0) AS threads, coalesce(texts.chars, 0)::BIGINT AS transcript_chars,
        coalesce(store.n, 0) AS chunks
    FROM (SELECT id::VARCHAR AS lead_id, count(*) AS n FROM raw_leads GROUP BY 1) crm
    FULL JOIN (
        SELECT lead_id, count(*) FILTER (source_type = 'gong_transcript') AS calls,
            count(*) FILTER (source_type = 'gmail_api') AS threads, sum(char_count) AS chars
        FROM ({transcripts()}) GROUP BY 1) texts USING (lead_id)
    FULL JOIN (SELECT lead_id, count(*) AS n FROM stored_chunks GROUP BY 1) store USING (lead_id))
WHERE lead_id <> ''"""
