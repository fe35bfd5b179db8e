"""Tests for the corpus pipeline stages, run on the sample corpus and on edge-case rows."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadloom.llm.corpus import (
    DOCUMENT_SCHEMA,
    DOCUMENT_COLUMNS,
    LABEL_SCHEMA,
    read_documents,
)
from leadloom.session import materialize
from tests.llm.support import (
    LONG_TEXT,
    make_documents,
    load_reference_encoding,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, records


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    # The insults and the email address are synthetic test data.
    injected_rows = enumerate(
        [
            "You stupid idiot, you moron.",
            " o n e ",
            LONG_TEXT + " more",
            "ask a@b.example",
        ],
        20,
    )
    docs, stage_outputs = (
        make_edge_case_documents(spark).union(
            with_conflicting_columns(make_documents(spark, injected_rows))
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir), name)
        assert docs.columns == DOCUMENT_COLUMNS
        stage_outputs.append(
            {row["doc_id"]: (row["text"], row["n_chars"]) for row in records(docs)}
        )

    non_toxic, exact_deduped, near_deduped, masked = stage_outputs
    assert (
        20 not in non_toxic and {0, 1, 2, 3, 10, 21, 22, 23, None} <= non_toxic.keys()
    )
    assert non_toxic.keys() - exact_deduped.keys() == {
        0,
        1,
        3,
    } and exact_deduped.keys() - near_deduped.keys() == {22}
    assert masked == near_deduped | {23: ("ask [EMAIL]", 11)} and docs.count() == len(
        masked
    )
    assert {
        row["doc_id"]
        for row in records(corpus_pipeline.pack_sequences(spark, docs, data_dir))
    } == masked.keys()


def test_drops_no_documents_when_all_labels_are_toxic(spark, tmp_path, caplog):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, enumerate(map(prose, range(9)))),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(LABEL_SCHEMA, [(doc_id, None, 1) for doc_id in range(5)]),
        tmp_path / "labels.parquet",
    )
    assert (
        corpus_pipeline.remove_toxic(
            spark, read_documents(spark, tmp_path), tmp_path
        ).count()
        == 9
    )
    assert "clean texts score" in caplog.text


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, make_documents(spark, []), data_dir).collect() == []


def test_pipeline_deduplicates_masks_pii_and_drops_most_toxic_documents(
    spark, data_dir, sample_texts, sample_labels, scratch_left
):
    token_ids_by_doc = {}
    decode = load_reference_encoding().decode
    for chunk in records(
        corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "start")
    ):
        token_ids_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    texts = {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    }

    assert sum(scratch_left()) == 1
    assert (
        len({"".join(text.split()) for text in texts.values()})
        == len(texts)
        > 0.75 * len(sample_texts)
    )
    assert not any(re.search(r"\w@\w", text) for text in texts.values())
    assert all(
        text == sample_texts[doc_id] or re.search(r"\[[A-Z]+\]", text)
        for doc_id, text in texts.items()
    )
    assert (
        np.mean([row["doc_id"] in texts for row in sample_labels if row["toxic"]])
        < 0.25
    )
