"""Tests for chunking, embedding and the chunk index, using synthetic documents."""

import hashlib
import re

import numpy as np
import pytest

from leadloom.models.encoders import Encoder
from leadloom.operators import context, documents
from leadloom.plans import index
from tests.support import (
    AS_OF,
    collect_by_key,
    crm,
    get_executed_plan,
    make_df,
    records,
)

DOCUMENT_SCHEMA = "source STRING, document STRING, lead_id STRING, text STRING"


def make_call_documents(spark, texts: dict[str, str]):
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [("transcript", name, "1", text) for name, text in texts.items()],
    )


def test_chunk_counts_at_length_boundaries(spark):
    texts = {
        str(length): " \n" + "👍" * length + "\xa0"
        for length in (0, 20, 21, 270, 271, 521)
    }
    counts = collect_by_key(
        documents.chunk(make_call_documents(spark, texts)).groupBy("document").count(),
        "document",
        "count",
    )
    assert counts == {"21": 1, "270": 1, "271": 2, "521": 3}


def test_chunks_are_numbered_after_blank_windows_are_dropped(spark):
    chunks = documents.chunk(
        make_call_documents(spark, {"lead_1.v2.txt": "a" * 30 + " " * 170 + "b" * 30}),
        size=60,
        overlap=10,
    )
    assert collect_by_key(chunks, "id", "text") == {
        "transcript_lead_1.v2_0": "a" * 30,
        "transcript_lead_1.v2_1": "b" * 30,
    }


def test_lead_notes_use_last_row_and_check_length_before_stripping(spark):
    export = crm(
        spark,
        {"id": 1, "notes": "n" * 50},
        {"id": 1, "notes": "n" * 10, "description": "d" * 10},
        {"id": 2, "notes": "n" * 11, "description": "d" * 10},
        {"id": 3, "notes": "\t" * 21},
        {"id": None, "notes": "n" * 50},
    )
    assert collect_by_key(documents.extract_lead_notes(export), "lead_id", "text") == {
        "2": "n" * 11 + " " + "d" * 10,
        "3": "",
    }


def test_offline_encoder_returns_normalized_hashed_token_counts(spark):
    tokens_by_text = {
        "Buy, BUY_now!": ["buy", "buy", "now"],
        "Été ٣٤ 商事x² ½": ["été", "٣٤", "商事x"],
        "👍 _": [],
        "": [],
    }
    embeddings = collect_by_key(
        documents.embed(make_df(spark, "text STRING", zip(tokens_by_text))),
        "text",
        "embedding",
    )
    for text, tokens in tokens_by_text.items():
        counts = np.zeros(384)
        for token in tokens:
            counts[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 384] += 1
        assert embeddings[text] == pytest.approx(counts / (np.linalg.norm(counts) or 1))


def test_index_is_upserted_unless_rebuild_is_requested(spark, warehouse):
    def run_indexing(texts, **options):
        report = index.index_documents(
            warehouse, make_call_documents(spark, texts), AS_OF, **options
        )
        stored = collect_by_key(warehouse["chunk_index"].read(), "chunk_i", "text")
        return report["embedded_chunks"], "".join(
            stored[i][0] for i in range(report["indexed_chunks"])
        )

    same_stem = {"lead_1.txt": "c" * 100, "lead_1.json": "t" * 600}
    assert run_indexing(same_stem) == (3, "ctt")
    assert run_indexing(same_stem) == (0, "ctt")
    assert run_indexing({"lead_1.txt": "s" * 100}) == (1, "stt")
    assert run_indexing({"lead_1.txt": "s" * 100}, rebuild=True) == (1, "s")


def test_chunk_ids_are_deduplicated_without_shuffling_text(spark):
    texts = {"lead_1.txt": "c" * 100, "lead_1.json": "t" * 300, "lead_2.json": "u" * 30}
    chunks = documents.chunk(make_call_documents(spark, texts), unique_ids=True)
    assert not re.search("Window|Exchange hashpartitioning", get_executed_plan(chunks))
    document_by_chunk_id = collect_by_key(chunks, "id", "document")
    assert document_by_chunk_id == dict(
        zip(
            ("transcript_lead_1_0", "transcript_lead_1_1", "transcript_lead_2_0"), texts
        )
    )


def test_custom_encoder_is_used_for_indexing_and_retrieval(spark, warehouse):
    def count_letters(texts):
        return [[text.count("z"), text.count("t")] for text in texts]

    letter_encoder = Encoder(
        "letters", lambda: count_letters, dimensions=2, batch_size=2
    )
    texts = {"a.txt": "z" * 30, "b.txt": "t" * 30, "c.txt": "zt" * 15}
    index.index_documents(
        warehouse,
        make_call_documents(spark, {"other.txt": "embedded by another encoder"}),
        AS_OF,
    )
    with pytest.raises(ValueError, match="embedded by letters"):
        index.open_retriever(warehouse, letter_encoder)

    index.index_documents(
        warehouse, make_call_documents(spark, texts), AS_OF, letter_encoder
    )
    retriever = index.open_retriever(warehouse, letter_encoder)
    [result] = records(
        retriever.add_context(
            make_df(spark, "lead_id STRING", [("1",)]), context.PLAIN_STYLE
        )
    )
    assert result["chunk_ids"] == ["transcript_b_0", "transcript_c_0", "transcript_a_0"]
