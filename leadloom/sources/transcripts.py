"""Parse call transcripts (`*.txt`) and email threads (`*.json`) from rows of `filename` and `content`.

The input may come from a directory, a delivery log or a stream. Other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.functions.text import html_to_text, normalize_newlines, fill_null, render
from leadloom.sources.folders import get_latest_files
from leadloom.sources.strict_json import with_json

FILE_PATTERN = "*.{txt,json}"

# The `source_type` values for calls and threads, and the default lead id for files without one.
CALL, THREAD = "gong_transcript", "gmail_api"
NO_LEAD = "0"

# Formatting used to render a thread as a single document.
MESSAGE_FORMAT = "[{date}] FROM: {sender}\n{body}"
MESSAGE_SEPARATOR = "\n\n---\n\n"
MISSING_HEADER = "unknown"


def _is_call_file() -> Column:
    return F.col("filename").endswith(".txt")


def _is_thread_file() -> Column:
    return F.col("filename").endswith(".json")


def _filter_visible_files(files_df: DataFrame, type_filter: Column) -> DataFrame:
    return files_df.filter(type_filter & ~F.substring("filename", 1, 1).isin(".", "_"))


def _drop_empty_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("content") != "")


def _extract_call_lead_id() -> Column:
    """The number after the first underscore of the file name, as in lead_020_call5.txt."""
    lead_id = F.regexp_extract("filename", r"\A[^_]*_0*([0-9]+)[._]", 1)
    return F.when(lead_id != "", lead_id).otherwise(NO_LEAD)


def _extract_thread_lead_id() -> Column:
    return fill_null(F.col("thread._crm_enrichment.lead_id").cast("string"), NO_LEAD)


def _get_messages() -> Column:
    return F.coalesce("thread.messages", F.array())


def _with_parsed_thread(files_df: DataFrame) -> DataFrame:
    """Add the parsed `thread` and a `malformed` flag for threads that fail to parse or lack a message body."""
    parsed_df = with_json(
        files_df,
        "thread",
        F.when(_is_thread_file(), F.col("content")),
        schemas.EMAIL_THREAD,
    )
    has_missing_body = F.exists(
        _get_messages(), lambda message: message["payload"]["body"].isNull()
    )
    return parsed_df.withColumn(
        "malformed", _is_thread_file() & (F.col("thread").isNull() | has_missing_body)
    )


def _parse_valid_threads(files_df: DataFrame) -> DataFrame:
    return _with_parsed_thread(
        _filter_visible_files(_drop_empty_files(files_df), _is_thread_file())
    ).filter(~F.col("malformed"))


def _get_header(message: Column, name: str) -> Column:
    matching_headers = F.filter(
        message["payload"]["headers"], lambda header: header["name"] == name
    )
    return fill_null(
        F.try_element_at(matching_headers, F.lit(-1))["value"], MISSING_HEADER
    )


def _extract_body_text(message: Column, decode_entities: bool = True) -> Column:
    return html_to_text(message["payload"]["body"]["data"], decode_entities)


def _format_thread_text() -> Column:
    def format_message(message: Column) -> Column:
        date = _get_header(message, "Date")
        sender = _get_header(message, "From")
        return render(
            MESSAGE_FORMAT, date=date, sender=sender, body=_extract_body_text(message)
        )

    return F.array_join(F.transform(_get_messages(), format_message), MESSAGE_SEPARATOR)


def parse_calls(files_df: DataFrame) -> DataFrame:
    """Return one transcript per call file, with the lead id from the filename and newlines normalized to LF."""
    return (
        _filter_visible_files(_drop_empty_files(files_df), _is_call_file())
        .withColumns({"lead_id": _extract_call_lead_id(), "source_type": F.lit(CALL)})
        .withColumn("raw_content", normalize_newlines("content"))
        .withColumn("char_count", F.length("raw_content"))
        .drop("content")
    )


def extract_thread_metadata(files_df: DataFrame) -> DataFrame:
    """Return the lead, thread and message ids of each thread file, or its raw `content` if `malformed`."""
    metadata_columns = {
        "lead_id": _extract_thread_lead_id(),
        "thread_id": F.col("thread.gmail_thread_id"),
        "message_count": F.size(_get_messages()),
        "message_ids": _get_messages()["id"],
    }
    return _with_parsed_thread(
        _filter_visible_files(_drop_empty_files(files_df), _is_thread_file())
    ).select(
        "filename",
        "malformed",
        *(
            F.when(~F.col("malformed"), expr).alias(name)
            for name, expr in metadata_columns.items()
        ),
        F.when(F.col("malformed"), F.col("content")).alias("content"),
    )


def extract_message_texts(files_df: DataFrame) -> DataFrame:
    """Explode valid threads into one row per message, converting HTML bodies to plain text."""
    return (
        _parse_valid_threads(files_df)
        .select(
            "filename",
            _extract_thread_lead_id().alias("lead_id"),
            _get_messages().alias("messages"),
        )
        .select(
            "filename",
            "lead_id",
            F.posexplode("messages").alias("message_i", "message"),
        )
        .select(
            "filename",
            "message_i",
            "lead_id",
            _extract_body_text(F.col("message")).alias("body_text"),
        )
    )


def flatten_threads(files_df: DataFrame) -> DataFrame:
    """Flatten each valid thread into one document: `raw_content` with date and sender lines, `bodies_only` without."""
    bodies = F.transform(
        _get_messages(),
        lambda message: _extract_body_text(message, decode_entities=False),
    )
    return _parse_valid_threads(files_df).select(
        "filename",
        _extract_thread_lead_id().alias("lead_id"),
        _format_thread_text().alias("raw_content"),
        F.array_join(bodies, MESSAGE_SEPARATOR).alias("bodies_only"),
    )


def _parse(files_df: DataFrame) -> DataFrame:
    return (
        _with_parsed_thread(
            _filter_visible_files(files_df, _is_call_file() | _is_thread_file())
        )
        .withColumns(
            {
                "lead_id": F.when(_is_call_file(), _extract_call_lead_id()).otherwise(
                    _extract_thread_lead_id()
                ),
                "source_type": F.when(_is_call_file(), CALL).otherwise(THREAD),
                "raw_content": F.when(
                    _is_call_file(), normalize_newlines("content")
                ).otherwise(_format_thread_text()),
                "content": F.when(F.col("malformed"), F.col("content")),
            }
        )
        .withColumn("char_count", F.length("raw_content"))
        .drop("thread")
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse calls and threads into transcripts in a single pass. A `malformed` thread retains its `content`."""
    return _parse(_drop_empty_files(files_df))


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid transcripts from the output of `parse_files`."""
    return parsed_df.filter(~F.col("malformed")).drop("malformed", "content")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows to quarantine from the output of `parse_files` or `extract_thread_metadata`."""
    return parsed_df.filter("malformed").withColumn("reason", F.lit("malformed thread"))


def from_deliveries(deliveries_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the valid transcripts from the latest delivery of each file, with the given columns.

    Every delivery is parsed before deduplicating by filename, so that only the selected columns
    are shuffled instead of whole files.
    """
    parsed_df = _parse(deliveries_df.withColumn("empty", F.col("content") == ""))
    is_valid = (~F.col("empty") & ~F.col("malformed")).alias("usable")
    projected_df = parsed_df.select(
        "filename", "landed_at", "file_id", "lead_id", is_valid, *columns
    )
    return get_latest_files(projected_df).filter("usable").drop("usable")
