"""Streaming updates to the chunk index and score table as documents and model replies arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.models.encoders import HASHED_WORDS, Encoder
from leadloom.models.language import RecordedReplies
from leadloom.operators import documents, scoring
from leadloom.operators.guardrails import Rule
from leadloom.operators.relational import build_key_filter, latest_per_key, skew_join
from leadloom.plans.index import embed_for_index
from leadloom.session import cached, run_concurrently
from leadloom.sources import transcripts
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming.runner import coalesce_to_cores, start


def index_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    encoder: Encoder = HASHED_WORDS,
    every: str | None = None,
) -> StreamingQuery:
    """Chunk and embed each delivered file into `chunk_index`, and quarantine malformed threads.

    For each chunk id, the delivery with the latest `landed_at` is kept, even if deliveries arrive out of order.
    """

    def write_batch(batch_df: DataFrame) -> None:
        with cached(transcripts.parse_files(batch_df)) as parsed:
            accepted = transcripts.accepted(parsed).withColumnRenamed(
                "landed_at", "current_at"
            )
            chunks = documents.chunk(
                documents.build_transcript_documents(accepted, "current_at", "file_id")
            )
            embedded = embed_for_index(
                latest_per_key(
                    chunks.drop("document"), ["id"], ["current_at", "file_id"]
                ),
                encoder,
            )
            malformed = transcripts.rejected(parsed)
            steps = {
                "chunk_index": lambda: warehouse["chunk_index"].upsert(embedded),
                "quarantine": lambda: warehouse["rejected_deliveries"].append_new(
                    malformed, ["file_id"]
                ),
            }
            run_concurrently(warehouse.spark, steps)

    return start(warehouse, "deliveries", deliveries, write_batch, every)


def score_replies(
    warehouse: Warehouse,
    replies: DataFrame,
    scoring_input: DataFrame,
    rules: Sequence[Rule] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply guardrails to each judge reply using its lead's CRM values and upsert the score into `lead_scores`.

    A score takes its reply's timestamp. Replies that are no newer than the stored score, or that refer to
    unknown leads, are ignored. The score and lead scans are filtered to the batch's lead ids, so a small
    batch reads only a few pages of each table, even when its keys are scattered.
    """
    table = warehouse["lead_scores"]

    def write_batch(batch_df: DataFrame) -> None:
        with cached(coalesce_to_cores(RecordedReplies(batch_df).by_lead())) as incoming:
            key_filter = build_key_filter(incoming, "lead_id")
            stored = table.read(key_filter).selectExpr(
                "lead_id", "struct(scored_at AS replied_at, reply_id) AS stored"
            )
            is_newer = F.col("stored").isNull() | (
                F.struct("replied_at", "reply_id") > F.col("stored")
            )
            new_replies = (
                incoming.join(stored, "lead_id", "left").filter(is_newer).drop("stored")
            )
            leads_with_replies = skew_join(
                key_filter(scoring_input), new_replies, "lead_id", "inner"
            )
            table.upsert(
                scoring.score(
                    leads_with_replies, F.col("replied_at"), rules, table.schema.names
                )
            )

    return start(warehouse, "replies", replies, write_batch, every)
