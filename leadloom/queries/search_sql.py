"""Brute-force DuckDB reference SQL for the exact search queries."""

from leadloom.queries.documents_sql import word_weights_sql
from leadloom.queries.shared_sql import sanitize_sql, strip_sql

IS_VALID_EMBEDDING = "len(list_filter(embedding, lambda x: isfinite(x))) = 384 AND list_max([abs(x) FOR x IN embedding]) > 0"


def _lexical_ranking_sql(
    queries_sql: str, chunks_sql: str, scopes: str = "[lead_id]"
) -> str:
    return f"""
    WITH asked AS (SELECT asker, lead_id AS scope, text FROM ({queries_sql})),
    passages AS (SELECT id, lead_id, source, text, unnest({scopes}) AS scope FROM ({chunks_sql})),
    matches AS (
        SELECT asker, id, sum(q.weight * p.weight) AS cosine
        FROM (SELECT asker, scope, slot, weight FROM ({word_weights_sql(queries_sql, "asker")}) JOIN asked USING (asker)) q
        JOIN (SELECT id, scope, slot, weight FROM ({word_weights_sql(chunks_sql, "id")}) JOIN passages USING (id)) p
            USING (scope, slot)
        GROUP BY ALL)
    SELECT asker, p.* EXCLUDE (scope), round(coalesce(cosine, 0), 6) AS similarity,
        row_number() OVER (PARTITION BY asker ORDER BY similarity DESC, id) AS rank
    FROM asked JOIN passages p USING (scope) LEFT JOIN matches USING (asker, id)"""


def _contexts_sql(
    queries_sql: str,
    chunks_sql: str,
    k: int,
    chunk_expr: str,
    separator: str,
    fallback_expr: str,
) -> str:
    return f"""
    SELECT asker, lead_id, coalesce(ids, []) AS chunk_ids, coalesce(joined, {fallback_expr}) AS context
    FROM ({queries_sql}) LEFT JOIN (
        SELECT asker, list(id ORDER BY rank) AS ids, string_agg({chunk_expr}, e'{separator}' ORDER BY rank) AS joined
        FROM ({_lexical_ranking_sql(queries_sql, chunks_sql)}) WHERE rank <= {k} GROUP BY asker) USING (asker)"""


def analyst_contexts_sql(leads_sql: str, chunks_sql: str) -> str:
    """Build SQL that retrieves each lead's analyst context from `chunks_sql`."""
    queries_sql = f"SELECT lead_id AS asker, lead_id, 'lead context for ' || lead_id AS text FROM ({leads_sql})"
    chunk_expr = f"'Chunk ' || rank || ': ' || {sanitize_sql('text')}"
    fallback_expr = "'No transcript context found for lead_id: ' || lead_id"
    return f"SELECT * EXCLUDE (asker) FROM ({_contexts_sql(queries_sql, chunks_sql, 3, chunk_expr, r'\n---\n', fallback_expr)})"


_PLAIN_QUERIES = """
SELECT DISTINCT id AS asker, id::VARCHAR AS lead_id, 'lead context signals buying intent objections sentiment' AS text
FROM raw_leads WHERE id IS NOT NULL"""

LEAD_CONTEXT_PLAIN = f"""
SELECT * EXCLUDE (asker) FROM ({_contexts_sql(_PLAIN_QUERIES, "FROM stored_chunks", 5, "text", r"\n---\n", "''")})"""

_SCORING_CONTEXTS = _contexts_sql(
    """SELECT row_no AS asker, id::VARCHAR AS lead_id,
        concat(company, ' ', coalesce(job_title, 'Unknown'), ' ', notes) AS text FROM raw_leads WHERE id IS NOT NULL""",
    "FROM stored_chunks",
    5,
    f"'  [' || rank || '] ' || {strip_sql('text')}",
    r"\n\n",
    "'  No transcript or context available for this lead.'",
)

LEAD_CONTEXT_SCORING = (
    f"SELECT asker AS row_no, lead_id, chunk_ids, context FROM ({_SCORING_CONTEXTS})"
)

LEAD_CONTEXT_ANALYST = analyst_contexts_sql("FROM stored_scores", "FROM stored_chunks")

_SEARCH_QUERIES = "SELECT query_id AS asker, coalesce(lead_id, '') AS lead_id, query_text AS text FROM search_requests"

SEARCH_BY_TEXT = f"""
SELECT asker AS query_id, rank::INT AS rank, id AS chunk_id, similarity, lead_id, source, text
FROM ({_lexical_ranking_sql(_SEARCH_QUERIES, "FROM stored_chunks", "list_distinct([lead_id, ''])")}) WHERE rank <= 5"""


def _nearest_neighbors_sql(
    query_table: str, query_key: str, join_condition: str
) -> str:
    return f"""
    SELECT {query_key}, row_number() OVER (PARTITION BY {query_key} ORDER BY similarity DESC, id)::INT AS rank, id AS chunk_id,
        similarity, lead_id, source, chunk_i, text
    FROM (
        SELECT {query_key}, c.* EXCLUDE (embedding),
            round(list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) + 0.0 AS similarity
        FROM (FROM {query_table} WHERE {IS_VALID_EMBEDDING}) q JOIN (FROM stored_chunks WHERE {IS_VALID_EMBEDDING}) c ON {join_condition})
    QUALIFY rank <= 5"""


SEMANTIC_SEARCH = _nearest_neighbors_sql("signal_queries", "signal_id", "true")

LEAD_SCOPED_SEARCH = f"""
SELECT * EXCLUDE (chunk_i)
FROM ({_nearest_neighbors_sql("search_requests", "query_id", "coalesce(q.lead_id, '') = '' OR q.lead_id = c.lead_id")})"""

LEADS_BY_SIGNAL = f"""
SELECT signal_id, lead_id, row_number() OVER (PARTITION BY signal_id ORDER BY min(rank))::INT AS lead_rank,
    arg_min(source, rank) AS source, arg_min(text, rank)[1:200] AS excerpt
FROM ({SEMANTIC_SEARCH}) WHERE lead_id <> '' GROUP BY signal_id, lead_id"""
