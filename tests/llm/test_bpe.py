"""Tests for the BPE tree encoder: parity with tiktoken and lossless round trips."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadloom.llm import bpe, queries, recipe
from leadloom.llm.vocabularies import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_encoding,
    make_edge_case_documents,
)
from tests.support import collect_by_key, evaluate, records


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(recipe.BYTE_BPE_RANKS)


def test_join_is_associative_and_has_identity_element(vocabulary):
    encoder = bpe.TreeEncoder(vocabulary.ranks())
    byte_strings = st.text("aeinst =é", max_size=20).map(str.encode)

    @given(byte_strings, byte_strings, byte_strings)
    @settings(max_examples=300, deadline=None)
    def check_monoid_laws(first, second, third):
        a, b, c = map(encoder.reduce, (first, second, third))
        assert (
            encoder.join(encoder.join(a, b), c)
            == encoder.join(a, encoder.join(b, c))
            == encoder.reduce(first + second + third)
        )
        assert encoder.join((), a) == encoder.join(a, ()) == a

    check_monoid_laws()


@pytest.mark.parametrize("seed", range(20))
def test_window_expansion_matches_tiktoken_for_random_ranks(seed, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 50)
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    reference = tiktoken.Encoding(
        "made-up", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = bpe.TreeEncoder(ranks)
    for text in [
        "a" * 101,
        "ab" * 77,
        *("".join(rng.choices("ab", k=60)) for _ in range(30)),
    ]:
        assert list(encoder.reduce(text.encode())) == reference.encode_ordinary(text)


@pytest.mark.parametrize("name", [recipe.BYTE_BPE_RANKS, recipe.MULTILINGUAL_RANKS])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.read(name)
    reference = load_reference_encoding(name)
    encoded = make_edge_case_documents(spark).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    rows = records(
        encoded.select("text", "ids", bpe.decode("ids", vocabulary).alias("decoded"))
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        text = row["text"] or ""
        assert (row["ids"], row["decoded"]) == (
            reference.encode_ordinary(text),
            text.encode(),
        )


def test_decode_returns_null_only_for_rows_with_unknown_ids(spark, vocabulary):
    input_ids = [[64, 65], None, [], [64, 50256], [None], [-1, 64], [127]]
    decoded = evaluate(
        spark, lambda ids: bpe.decode(ids, vocabulary), input_ids, "ARRAY<INT>"
    )
    assert decoded == [b"ab", b"", b"", None, None, None, b"\xc3"]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    # The input is intentionally invalid UTF-8.
    round_trip = bpe.encode_and_decode(F.lit(b"a\xffb").cast("string"), vocabulary)
    assert spark.range(1).select(round_trip["decoded"]).first()[0] == "a�b".encode()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        make_documents(spark, [])
        .select(bpe.encode_and_decode("text", vocabulary))
        .collect()
        == []
    )


def test_sample_corpus_round_trips(spark, data_dir, sample_texts):
    reference = load_reference_encoding()

    def compute_expected(text):
        ids = reference.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        )

    actual = collect_by_key(
        queries.token_round_trips(spark, data_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_expected(text) for doc_id, text in sample_texts.items()
    }
