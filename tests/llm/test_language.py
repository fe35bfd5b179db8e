"""Tests for the forward algorithm against brute-force segmentation, and language identification on held-out texts."""

import math
import random
import string
import time

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import queries, recipe
from leadloom.llm.language import LanguageIdentifier, fit_language_identifier
from leadloom.llm.lattice import Lattice, PieceTrie, long_word_log_likelihoods
from leadloom.llm.vocabularies import Vocabulary
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import evaluate, records

PIECES = [bytes([byte]) for byte in range(256)] + [b"ab", b"ba", b"aba", b"bbab", b"aa"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def fit_identifier(docs):
    return fit_language_identifier(
        docs, Vocabulary.read(recipe.MULTILINGUAL_RANKS), iterations=2
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"ababbab", b"", b"c", b"aaaa", b"bba"]
    probabilities = np.random.default_rng(1).random((len(PIECES), 2))
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    weights = np.log(probabilities)[lattice.piece]
    likelihoods = np.zeros((len(words), 2))
    weighted_counts = np.zeros((len(words), len(PIECES), 2))
    for i, word in enumerate(words):
        for piece_ids in enumerate_segmentations(word):
            likelihoods[i] += probabilities[piece_ids].prod(axis=0)
            np.add.at(
                weighted_counts[i], piece_ids, probabilities[piece_ids].prod(axis=0)
            )
    assert np.exp(lattice.log_likelihoods(weights)) == pytest.approx(likelihoods)
    actual = np.zeros_like(weighted_counts)
    np.add.at(actual, (lattice.word, lattice.piece), lattice.arc_shares(weights))
    assert actual == pytest.approx(weighted_counts / likelihoods[:, None])


def test_long_word_does_not_underflow():
    lattice = Lattice(pa.array([b"c" * 5000]), PieceTrie(PIECES))
    assert lattice.log_likelihoods(np.full(5000, math.log(1e-9))) == pytest.approx(
        [5000 * math.log(1e-9)]
    )


def test_long_word_scoring_matches_lattice_and_scales_to_a_million_characters():
    word = bytes(random.Random(1).choices(b"ab", k=7000))
    trie = PieceTrie(PIECES)
    weights = np.log(np.random.default_rng(1).random((len(PIECES), 2)))
    lattice = Lattice(pa.array([word]), trie)
    expected = lattice.log_likelihoods(weights[lattice.piece])[0]
    assert long_word_log_likelihoods(word, trie, weights) == pytest.approx(
        expected, abs=1e-6
    )

    # With pieces of length one and two, the number of segmentations is a Fibonacci number.
    start_time = time.process_time()
    golden_ratio = (1 + math.sqrt(5)) / 2
    [actual] = long_word_log_likelihoods(
        b"a" * 1_000_000, trie, np.zeros((len(PIECES), 1))
    )
    assert actual == pytest.approx(
        1_000_001 * math.log(golden_ratio) - math.log(5) / 2, abs=1e-3
    )
    assert time.process_time() - start_time < 15


def test_splits_text_only_at_boundaries_no_piece_can_span():
    assert PieceTrie(PIECES).borders(np.frombuffer(b"abcbb", np.uint8)).tolist() == [
        False,
        True,
        True,
        False,
    ]


def test_fit_skips_unusable_rows_and_prediction_uses_full_text(spark):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 5)
    ]
    edge_cases = [
        rows[0],
        (None, prose(20), "aa"),
        (21, None, "cc"),
        (22, "123", "dd"),
        (23, prose(23), None),
    ]
    model = fit_identifier(
        with_conflicting_columns(make_documents(spark, rows + edge_cases))
    )
    assert model.languages == ("aa", "bb")
    assert np.exp(model.unigrams.block(0, 2), dtype=float).sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-4
    )

    texts = [
        *EDGE_CASE_TEXTS,
        prose(30, 3, "bb").upper(),
        prose(31, 3000, "bb") + LONG_TEXT,
    ]
    predictions = evaluate(spark, model.identify, texts)
    assert [predictions[i] for i in (0, 1, 2, 4)] == [{"lang": "und", "score": 0}] * 4
    assert all(
        pred["lang"] in model.languages and 0.5 <= pred["score"] <= 1
        for pred in predictions[5:]
    )
    assert [pred["lang"] for pred in predictions[-3:]] == ["aa", "bb", "aa"]


def test_ties_are_broken_by_language_sort_order(spark):
    model = fit_identifier(
        make_documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    assert evaluate(spark, model.identify, ["same"]) == [{"lang": "yy", "score": 0.5}]


def test_predicts_undetermined_without_training_data(spark):
    assert (
        evaluate(
            spark, fit_identifier(make_documents(spark, [])).identify, ["word", None]
        )
        == [{"lang": "und", "score": 0}] * 2
    )


def test_fits_and_predicts_600_languages(spark):
    rng = random.Random(1)
    words_by_lang = {
        f"l{n}": ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(4)]
        for n in range(600)
    }
    model = fit_identifier(
        make_documents(
            spark,
            [(None, " ".join(words), lang) for lang, words in words_by_lang.items()],
        )
    )
    predictions = evaluate(
        spark,
        model.identify,
        [" ".join(words[:0:-1]) for words in words_by_lang.values()],
    )
    assert [pred["lang"] for pred in predictions] == list(words_by_lang) and len(
        model.unigrams.cells
    ) < 100 * len(words_by_lang)


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, sample_docs):
    rows = records(queries.predicted_languages(spark, data_dir))
    labels = {
        doc_id: row["lang"]
        for doc_id, row in sample_docs.items()
        if row["lang"] and row["text"]
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        len(rows) == len(sample_docs)
        and 0.25 < len(is_correct) / len(rows) < 0.42
        and np.mean(is_correct) > 0.98
    )


@pytest.mark.parametrize(
    "rows", [[(1, prose(1), "aa"), (2, prose(2, lang="bb"), "bb")], []]
)
def test_load_preserves_predictions_and_rejects_mismatched_vocabulary(
    spark, tmp_path, rows
):
    model = fit_identifier(make_documents(spark, rows))
    path = f"{tmp_path}/model"
    texts = [prose(3), prose(4, 2, "bb"), None]
    model.save(spark, path)
    loaded = LanguageIdentifier.load(
        spark, path, Vocabulary.read(recipe.MULTILINGUAL_RANKS)
    )
    assert evaluate(spark, loaded.identify, texts) == evaluate(
        spark, model.identify, texts
    )
    with pytest.raises(ValueError, match="was fitted over"):
        LanguageIdentifier.load(spark, path, Vocabulary.read(recipe.BYTE_BPE_RANKS))
