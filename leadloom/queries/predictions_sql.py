"""DuckDB reference SQL for the prediction query that has a closed-form solution."""

from leadloom.queries.search_sql import IS_VALID_EMBEDDING
from leadloom.queries.shared_sql import CURRENT_LEADS

LOOKALIKE_LEADS = f"""
WITH profiles AS (
    SELECT lead_id, coalesce(lower(deal_stage), '') AS stage, slot, count(*) AS chunks, avg(value / length) AS value
    FROM (
        SELECT lead_id, unnest(embedding::DOUBLE[]) AS value, unnest(range(384)) AS slot, length
        FROM (
            SELECT *, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS length
            FROM stored_chunks WHERE {IS_VALID_EMBEDDING}))
    JOIN ({CURRENT_LEADS}) USING (lead_id) GROUP BY 1, 2, 3),
direction AS (
    SELECT slot, avg(value) FILTER (stage = 'closed won') - avg(value) FILTER (stage = 'closed lost') AS pull
    FROM profiles GROUP BY slot)
SELECT lead_id, chunks, round(sum(value * pull) / nullif(sqrt(sum(value * value) * sum(pull * pull)), 0), 6) AS affinity
FROM profiles JOIN direction USING (slot) WHERE stage NOT IN ('closed won', 'closed lost') GROUP BY lead_id, chunks"""
