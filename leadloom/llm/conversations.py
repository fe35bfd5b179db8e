"""Build the input for the chat operators: a `conv_id` and its ordered `messages`.

Like a document, a single-row conversation must fit in one task. A chunked conversation has no such limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.sources.dataset import read_table

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MESSAGES_TYPE = "ARRAY<STRUCT<role: STRING, text: STRING>>"

# Number of consecutive turn numbers covered by one conversation chunk.
TURNS_PER_CHUNK = 1024


def read_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `conversations` table, which has one row per turn, from `data_dir`."""
    return read_table(spark, data_dir, "conversations", schema=TURN_SCHEMA)


def collect_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate turns into one `messages` array per `conv_id`, keeping duplicates.

    Messages are sorted by `turn` (nulls first), then by role and text. Null roles and texts become empty
    strings, and rows with a null ID form a single conversation.
    """
    numbered_message = F.struct(
        "turn", message_struct(F.col("role"), F.col("text")).alias("message")
    )
    return turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(numbered_message))["message"].alias("messages")
    )


def collect_conversation_chunks(
    turns: DataFrame, piece_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Like `collect_conversations`, but return one row per chunk to spread long conversations across tasks.

    The chunk index `piece` increases with `turn`; unnumbered turns form a null chunk that sorts first. Each chunk
    has the preceding turn count (`turns_before`), the previous role (`role_before`) and whether another chunk
    follows (`goes_on`). These are computed from one small summary row per chunk, so each text is shuffled only once.
    """
    chunk_key = F.struct("conv_id", F.expr(f"turn DIV {piece_turns}").alias("piece"))
    numbered_message = F.struct(
        "turn", message_struct(F.col("role"), F.col("text")).alias("message")
    )
    by_chunk = turns.select(
        chunk_key.alias("place"), numbered_message.alias("numbered")
    ).groupBy("place")
    chunks = by_chunk.agg(
        F.sort_array(F.collect_list("numbered"))["message"].alias("messages")
    )

    last_role = F.max(F.struct("numbered.turn", "numbered.message.role"))["role"]
    chunk_window = Window.partitionBy("place.conv_id").orderBy("place.piece")
    chunk_context = by_chunk.agg(
        F.count("*").alias("size"), last_role.alias("last_role")
    ).select(
        "place",
        (F.sum("size").over(chunk_window) - F.col("size")).alias("turns_before"),
        F.lag("last_role").over(chunk_window).alias("role_before"),
        F.lead("size").over(chunk_window).isNotNull().alias("goes_on"),
    )
    joined = chunks.join(
        chunk_context.filter("turns_before > 0 OR goes_on"), "place", "left"
    )
    return (
        joined.fillna({"turns_before": 0, "goes_on": False})
        .select("place.*", "*")
        .drop("place")
    )


def message_struct(role: Column, text: Column) -> Column:
    """Build a message struct, replacing a null role or text with an empty string."""
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def fill_null_messages(messages: Column | str) -> Column:
    """Replace a null array with an empty one, and give null messages an empty role and text."""
    filled = F.transform(
        messages, lambda message: message_struct(message["role"], message["text"])
    )
    return F.coalesce(filled, F.array().cast(MESSAGES_TYPE))
