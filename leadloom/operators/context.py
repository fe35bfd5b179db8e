"""Text retrieval: search chunks and assemble each lead's top passages into prompt context."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import (
    template_fields,
    is_null_or_empty,
    fill_null,
    render,
    sanitize,
    strip,
)
from leadloom.models.encoders import HASHED_WORDS, Encoder
from leadloom.operators.documents import embed
from leadloom.operators.relational import prefilter, skew_join
from leadloom.operators.search import TOP_CHUNKS
from leadloom.operators.similarity import (
    find_nearest,
    find_nearest_per_scope,
    find_nearest_within_scope,
)
from leadloom.session import materialize


@dataclass(frozen=True)
class ContextStyle:
    """The search query, passage count and formatting used to build a lead's context.

    `query` and `if_none` are templates over the lead's columns. `item` is a template over a passage's
    `rank` and its `text` after `clean` is applied.
    """

    query: str
    passages: int
    item: str
    clean: Callable[[str], Column]
    separator: str
    if_none: str


PLAIN_STYLE = ContextStyle(
    query="lead context signals buying intent objections sentiment",
    passages=5,
    item="{text}",
    clean=F.col,
    separator="\n---\n",
    if_none="",
)

SCORING_STYLE = ContextStyle(
    query="{company_name} {job_title} {notes}",
    passages=5,
    item="  [{rank}] {text}",
    clean=strip,
    separator="\n\n",
    if_none="  No transcript or context available for this lead.",
)

ANALYST_STYLE = ContextStyle(
    query="lead context for {lead_id}",
    passages=3,
    item="Chunk {rank}: {text}",
    clean=partial(sanitize, strict=True),
    separator="\n---\n",
    if_none="No transcript context found for lead_id: {lead_id}",
)


@dataclass(frozen=True)
class Retriever:
    """Similarity search over a DataFrame of chunks using the given encoder.

    Set `reuse_vectors` if the chunks' stored embeddings come from this encoder and reading them is
    cheaper than re-encoding the text, as it is with any neural model.
    """

    chunks: DataFrame
    encoder: Encoder = HASHED_WORDS
    reuse_vectors: bool = False

    def search(self, raw_queries: DataFrame, k: int = TOP_CHUNKS) -> DataFrame:
        """Return the `k` chunks nearest to each `query_id`'s `text`, scoped to its `lead_id` unless null or empty."""
        queries, encoder = self._prepared(
            raw_queries.select("query_id", "lead_id", "text")
        )
        passages = self._passages("source")
        candidates = prefilter(passages, raw_queries, "lead_id")
        scoped_hits = find_nearest_within_scope(
            queries.filter(F.col("lead_id") != ""), candidates, "lead_id", k, encoder
        )
        return scoped_hits.unionByName(
            find_nearest(
                queries.filter(is_null_or_empty("lead_id")), passages, k, encoder
            )
        )

    def add_context(self, leads: DataFrame, style: ContextStyle) -> DataFrame:
        """Add the retrieved `chunk_ids` and `context` for each row's `lead_id`.

        If the query uses no column other than `lead_id`, chunks are scored in their input partitions.
        Otherwise they are joined to the queries, which are deduplicated by lead and query text.
        """
        fields = template_fields(style.query)
        query = render(style.query, **{name: fill_null(name, "") for name in fields})
        passages = prefilter(self._passages(), leads, "lead_id")
        if fields <= {"lead_id"}:
            hits = find_nearest_per_scope(
                passages, "lead_id", query, style.passages, self.encoder
            )
            enriched = leads.join(
                _aggregate_context(hits, "lead_id", style), "lead_id", "left"
            )
        else:
            keyed_leads = leads.withColumn(
                "query_id", F.unhex(F.md5(F.concat(F.md5("lead_id"), query)))
            )
            queries, encoder = self._prepared(
                keyed_leads.select(
                    "query_id", "lead_id", query.alias("text")
                ).distinct()
            )
            hits = find_nearest_within_scope(
                queries, passages, "lead_id", style.passages, encoder
            )
            enriched = skew_join(
                keyed_leads, _aggregate_context(hits, "query_id", style), "query_id"
            )
        return enriched.select(
            *leads.columns,
            F.coalesce("chunk_ids", F.array()).alias("chunk_ids"),
            F.coalesce("context", render(style.if_none)).alias("context"),
        )

    def _passages(self, *extra_cols: str) -> DataFrame:
        return self.chunks.select(
            "id",
            "lead_id",
            *extra_cols,
            "text",
            *(["embedding"] if self.reuse_vectors else []),
        )

    def _prepared(self, queries: DataFrame) -> tuple[DataFrame, Encoder | None]:
        """Return the queries for a similarity join and the encoder to use, or None if they are already embedded."""
        if self.reuse_vectors:
            return materialize(embed(queries, self.encoder), "queries"), None
        return queries, self.encoder


def _aggregate_context(hits: DataFrame, key: str, style: ContextStyle) -> DataFrame:
    item = render(style.item, text=style.clean("text")).alias("item")
    ranked = F.sort_array(F.collect_list(F.struct("rank", "id", item)))
    return hits.groupBy(key).agg(
        ranked["id"].alias("chunk_ids"),
        F.array_join(ranked["item"], style.separator).alias("context"),
    )
