"""DuckDB SQL fragments shared by the reference queries. They assume the sample settings and UTC."""

RUN_TIME = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
RUN_DATE = "DATE '2026-04-01'"

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

CURRENT_LEADS = """
SELECT id::VARCHAR AS lead_id, * FROM raw_leads WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1"""


def strip_sql(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def sanitize_sql(text: str, strict: bool = True) -> str:
    """Build SQL that sanitizes text for use in prompts."""
    unsafe_pattern = r"[<>\\]" if strict else "[<>]"
    replaced_text = f"""replace(replace(replace(coalesce({text}, ''), '"', ''''), '{{', '('), '}}', ')')"""
    return strip_sql(
        f"regexp_replace(regexp_replace({replaced_text}, '{unsafe_pattern}', '', 'g'), '[{WHITESPACE_CHARS}]+', ' ', 'g')"
    )


def parse_flag_sql(text: str) -> str:
    """Build SQL that parses a CRM flag as a boolean."""
    return f"coalesce(lower(trim({text}, ' ')) = 'true', false)"


def tier_sql(score: str) -> str:
    """Build SQL that maps a score to its tier."""
    return f"CASE WHEN {score} >= 70 THEN 'Hot' WHEN {score} >= 40 THEN 'Warm' ELSE 'Cold' END"


def stage_sql(score: str) -> str:
    """Build SQL that maps a score to its CRM stage."""
    return f"""CASE WHEN {score} >= 80 THEN 'SQL — Sales Qualified Lead'
        WHEN {score} >= 60 THEN 'MQL — Marketing Qualified Lead' WHEN {score} >= 40 THEN 'Prospect' ELSE 'Lead' END"""


def route_sql(score: str, override_condition: str = "false") -> str:
    """Build SQL that derives the `priority`, `urgency` and `rep_tier` columns from a score."""
    route_index = f"CASE WHEN {override_condition} OR {score} >= 80 THEN 1 WHEN {score} >= 55 THEN 2 ELSE 3 END"
    return f"""['high', 'medium', 'low'][{route_index}] AS priority,
        ['immediate', 'within_48h', 'nurture'][{route_index}] AS urgency,
        ['senior_rep', 'mid_rep', 'sdr'][{route_index}] AS rep_tier"""


def md5_int_sql(text: str) -> str:
    """Build SQL that converts the first eight hex digits of the text's MD5 hash to an integer."""
    return f"('0x' || md5({text})[1:8])::BIGINT"


def assign_rep_sql(lead_id: str, priority: str) -> str:
    """Build SQL that assigns a rep from the priority's pool by lead ID hash. `priority` must be table-qualified."""
    pool = f"""coalesce((SELECT list(p.rep ORDER BY p.rep) FROM rep_pools p WHERE p.priority = {priority}),
        (SELECT list(p.rep ORDER BY p.rep) FROM rep_pools p WHERE p.priority = 'low'), ['unassigned'])"""
    return f"({pool})[1 + {md5_int_sql(lead_id)} % len({pool})]"


def parse_json_object_sql(text: str) -> str:
    """Build SQL that parses a strict JSON object, or yields NULL. DuckDB's parser accepts trailing commas and NaN."""
    masked_json = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT'
        AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf') THEN TRY_CAST({text} AS JSON) END"""


def json_truthy_sql(value: str) -> str:
    """Build SQL that checks whether a JSON value is present and not null, false, zero or empty."""
    return f"""coalesce(({value})::VARCHAR, 'null') NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')"""


def record_id(prefix: str, timestamp: str) -> str:
    """Build SQL that generates a record ID from the prefix, lead ID and timestamp in epoch seconds."""
    return f"'{prefix}_' || lead_id || '_' || floor(epoch_us({timestamp}) / 1000000)::BIGINT"
