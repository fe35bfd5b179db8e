"""Test toxicity features against hand-computed values, and scores on held-out texts. All insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import queries
from leadloom.llm.corpus import LABEL_SCHEMA
from leadloom.llm.toxicity import MIN_WEIGHT, ToxicityModel, fit_toxicity_model
from leadloom.llm.toxicity_features import FEATURES, INSULTS, Lexicon, dense_features
from tests.llm.support import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, make_df, records


def abuse(seed, suffix=""):
    return prose(seed).replace(". ", f" grobnak{suffix}. ", 4)


def labels(spark, pairs):
    return make_df(
        spark, LABEL_SCHEMA, [(doc_id, None, toxic) for doc_id, toxic in pairs]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 + n, abuse(n, "aeiou"[n % 5]) if n % 4 == 0 else prose(n))
        for n in range(240)
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).union(
        make_edge_case_documents(spark)
    )
    regular_labels = [(100 + n, int(n % 4 == 0)) for n in range(240)]
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (3, 0),
        (3, 0),
        (4, None),
        (None, 1),
        (100, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        docs, labels(spark, regular_labels + edge_case_labels), trees=4
    )


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grob 4"]), np.array([0.5]))
    texts = pa.array(["you", "YOU are a 1d10t! Grobnak grobnak", "idiot", ""])
    rows = dense_features(texts, lexicon, INSULTS).to_pylist()
    _, targeted, untargeted, empty = (dict(zip(FEATURES, row)) for row in rows)
    assert targeted == pytest.approx(
        {
            "insult_density": 1 / 6,
            "lexicon_density": 2 * 0.25 / 6,
            "strong_density": 3 / 6,
            "strongest_term": 0.5,
            "distinct_term_weight": 2 * 0.25,
            "second_person_density": 1 / 6,
            "second_person_proximity": (1 / 3 + 0.5 / 4 + 0.5 / 5) / 6,
            "capitals_rate": 1 / 6,
            "punctuation_rate": 1 / 6,
            "obfuscation_rate": 1 / 6,
            "obfuscated_hit_rate": 1 / 6,
        }
    )
    assert untargeted["second_person_proximity"] == 0 and set(empty.values()) == {0}


def test_detects_learned_insult_when_inflected_obfuscated_or_at_end_of_long_text(
    spark, model
):
    toxic_texts = [
        abuse(500, "ish"),
        abuse(501).replace("grobnak", "GR0BN4K"),
        LONG_TEXT + " grobnak" * 5000,
    ]
    scores = collect_by_key(
        model.score(make_documents(spark, [*toxic_texts, prose(502), LONG_TEXT])),
        "doc_id",
        "score",
    )
    assert [round(scores[doc_id]) for doc_id in range(5)] == [1, 1, 1, 0, 0]


def test_edge_case_rows_score_low_and_columns_are_preserved(spark, model):
    docs = make_edge_case_documents(spark)
    scored = model.score(docs)
    assert scored.columns == docs.columns and all(
        0 <= row["score"] < 0.3 for row in records(scored)
    )
    assert collect_sorted_tuples(model.drop_toxic(docs, 0.3)) == collect_sorted_tuples(
        docs
    )
    assert model.score(make_documents(spark, [])).collect() == []


def test_model_save_and_load_preserve_scores(spark, model, tmp_path):
    docs = make_documents(spark, [abuse(500), prose(501), None])
    for name, fitted in {"fitted": model, "base-rate": ToxicityModel(0.25)}.items():
        fitted.save(spark, f"{tmp_path}/{name}")
        assert collect_sorted_tuples(
            ToxicityModel.load(spark, f"{tmp_path}/{name}").score(docs)
        ) == collect_sorted_tuples(fitted.score(docs))


@pytest.mark.parametrize(
    "marks, expected", [([], 0), ([0, 0, 0, 0], 0), ([0, 0, 0, 1], 0.25)]
)
def test_falls_back_to_base_rate_without_training_signal(spark, marks, expected):
    docs = make_documents(spark, map(prose, range(len(marks))))
    fitted = fit_toxicity_model(docs, labels(spark, enumerate(marks)))
    assert collect_by_key(
        fitted.score(make_documents(spark, ["idiot"])), "doc_id", "score"
    ) == {0: expected}


@pytest.mark.parametrize("marks", [[1, 1, 1, 0, 0, 0, 0, 0, 0], [1, 1, 1]])
def test_uninformative_model_drops_no_rows_and_logs_warning(spark, caplog, marks):
    docs = make_documents(spark, [*map(abuse, range(3)), *map(prose, range(3, 9))])
    fitted = fit_toxicity_model(docs, labels(spark, enumerate(marks)), trees=2)
    assert (
        collect_sorted_tuples(fitted.drop_toxic(docs, 0.3))
        == collect_sorted_tuples(docs)
        and "clean texts score" in caplog.text
    )


def test_learns_from_few_labels_when_classes_are_separable(spark):
    docs = make_documents(spark, [prose(n) + " You idiot." * (n < 3) for n in range(9)])
    fitted = fit_toxicity_model(
        docs, labels(spark, [(n, int(n < 3)) for n in range(9)]), trees=2
    )
    assert collect_by_key(fitted.drop_toxic(docs, 0.3), "doc_id").keys() == set(
        range(3, 9)
    )


def test_keeps_clean_texts_when_indistinguishable_from_most_toxic_examples(spark):
    docs = make_documents(spark, ["idiot " * (n < 20) + f"text {n}" for n in range(80)])
    fitted = fit_toxicity_model(
        docs, labels(spark, [(n, int(n < 60)) for n in range(80)]), trees=2
    )
    assert fitted.clean_score > 0.3 and collect_by_key(
        fitted.drop_toxic(docs, 0.3), "doc_id"
    ).keys() == set(range(20, 80))


def test_lexicon_includes_every_term_meeting_min_weight(spark):
    slurs = [
        f"grob{n}".translate(str.maketrans("0123456789", "abcdefghij"))
        for n in range(60_000)
    ]
    toxic_texts = [
        " ".join(random.Random(seed).sample(slurs, len(slurs))) for seed in range(6)
    ]
    labels_df = labels(spark, [(n, int(n < len(toxic_texts))) for n in range(36)])
    fitted = fit_toxicity_model(
        make_documents(spark, [*toxic_texts, *map(prose, range(30))]),
        labels_df,
        trees=2,
    )
    assert fitted.lexicon.weigh(pa.array(slurs)).min() >= MIN_WEIGHT


def test_sample_corpus_predictions_match_held_out_labels(
    spark, data_dir, sample_texts, sample_labels
):
    results = collect_by_key(
        queries.toxicity_scores(spark, data_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert results.keys() == sample_texts.keys()
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (0.3 <= score <= 1)
    labelled_rows = [
        (row["toxic"], *results[row["doc_id"]])
        for row in sample_labels
        if row["toxic"] is not None
    ]
    toxic, _, score, predicted = np.array([row for row in labelled_rows if row[1]]).T
    assert predicted[toxic == 1].mean() >= 0.7 and predicted[toxic == 0].mean() <= 0.03
    assert np.mean((score - toxic) ** 2) < 0.5 * toxic.var()
