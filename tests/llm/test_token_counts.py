"""Compare the token ledger's incremental totals with a full recount."""

import pytest
from pyspark.sql import functions as F

from leadloom.llm import recipe
from leadloom.llm.token_counts import (
    TokenLedger,
    count_document_tokens,
    deletion_delta,
    update_delta,
)
from leadloom.llm.vocabularies import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_encoding,
    make_edge_case_documents,
    prose,
    collect_sorted_tuples,
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def compute_token_counts(spark, rows, vocab_name=recipe.BYTE_BPE_RANKS):
    return count_document_tokens(
        make_documents(spark, rows).coalesce(1), Vocabulary.read(vocab_name)
    )


def reference_token_counts(rows, vocab_name=recipe.BYTE_BPE_RANKS):
    encode = load_reference_encoding(vocab_name).encode_ordinary
    version = Vocabulary.read(vocab_name).version
    groups = {}
    for _, text, lang, source in rows:
        groups.setdefault((source, lang, version), []).append(text or "")
    return [
        (
            *group_key,
            len(texts),
            sum(len(encode(text)) for text in texts),
            len("".join(texts).encode()),
        )
        for group_key, texts in groups.items()
    ]


def test_totals_match_recount_after_inserts_deletes_and_updates(spark, ledger):
    unchanged = [(doc_id, prose(doc_id), "aa", "web") for doc_id in range(5)] + [
        (5, None, None, None)
    ]
    deleted = [(6, "gone", "aa", "forum")]
    original = [(7, "draft", None, "web")]
    updated = [(7, prose(7), "bb", "web")]
    ledger.commit(compute_token_counts(spark, unchanged + deleted + original), 1)
    ledger.commit(deletion_delta(compute_token_counts(spark, deleted)), 2)
    ledger.commit(
        update_delta(
            compute_token_counts(spark, original), compute_token_counts(spark, updated)
        ),
        3,
    )
    ledger.commit(compute_token_counts(spark, unchanged, recipe.MULTILINGUAL_RANKS), 4)
    assert collect_sorted_tuples(ledger.totals()) == sorted(
        reference_token_counts(unchanged + updated)
        + reference_token_counts(unchanged, recipe.MULTILINGUAL_RANKS),
        key=repr,
    )


def test_commit_is_idempotent_for_replayed_batches(spark, ledger, tmp_path):
    rows = [(1, "some words", "aa", "web")]
    assert ledger.totals().isEmpty()
    assert ledger.commit(compute_token_counts(spark, rows), "first") and ledger.commit(
        compute_token_counts(spark, []), "empty"
    )
    reopened = TokenLedger(spark, str(tmp_path / "ledger"))
    assert not any(
        reopened.commit(compute_token_counts(spark, rows), batch_id)
        for batch_id in ("first", "empty")
    )
    assert collect_sorted_tuples(reopened.totals()) == reference_token_counts(rows)


def test_failed_commit_leaves_ledger_unchanged_and_can_be_retried(spark, ledger):
    rows = [(1, "some words", "aa", "web")]
    with pytest.raises(Exception, match="removes more"):
        ledger.commit(deletion_delta(compute_token_counts(spark, rows)), 1)
    with pytest.raises(Exception, match="power cut"):
        ledger.commit(
            compute_token_counts(spark, rows).withColumn(
                "tokens", F.raise_error("power cut").cast("bigint")
            ),
            1,
        )
    assert not ledger.has_committed(1) and ledger.commit(
        compute_token_counts(spark, rows), 1
    )
    assert collect_sorted_tuples(ledger.totals()) == reference_token_counts(rows)


def test_totals_include_edge_case_rows(spark, ledger):
    ledger.commit(
        count_document_tokens(
            make_edge_case_documents(spark), Vocabulary.read(recipe.BYTE_BPE_RANKS)
        ),
        1,
    )
    assert collect_sorted_tuples(ledger.totals()) == reference_token_counts(
        [
            (0, text, None, None)
            for text in [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], "no id"]
        ]
    )


def test_vocabulary_version_changes_with_file_content():
    assert (
        Vocabulary("same.tiktoken", b"1").version
        != Vocabulary("same.tiktoken", b"2").version
    )
