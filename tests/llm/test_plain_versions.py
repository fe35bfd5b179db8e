"""Compare operators with pure-Python reference implementations on small synthetic datasets."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from leadloom.llm import recipe, toxicity
from leadloom.llm.corpus import LABEL_SCHEMA
from leadloom.llm.exact_dedup import mark_exact_duplicates
from leadloom.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    MIN_ACCURACY_ON_BAD,
    fit_label_model,
)
from leadloom.llm.language import LONG_PART_BYTES, SMOOTHING, fit_language_identifier
from leadloom.llm.packing import SequenceLimits, pack_examples
from leadloom.llm.quality import NUM_BUCKETS, QualityClassifier
from leadloom.llm.toxicity_features import INSULTS, dense_features
from leadloom.llm.vocabularies import Vocabulary
from leadloom.llm.words import PUNCTUATION
from tests.llm.support import make_documents, load_reference_tokenizer, prose
from tests.support import collect_by_key, evaluate, make_df, records


def test_label_model_is_fixed_point_of_reference_em():
    rng = random.Random(1)
    vote_weights = [(1, 1, 8) if rng.random() < 0.7 else (8, 1, 1) for _ in range(2000)]
    vote_matrix = [
        rng.choices([BAD, ABSTAIN, GOOD], weights, k=5) for weights in vote_weights
    ]
    model = fit_label_model(*np.unique(vote_matrix, axis=0, return_counts=True))

    def compute_posteriors(row):
        joint = [
            prior
            * math.prod(
                {BAD: rate, GOOD: 1 - rate, ABSTAIN: 1}[vote]
                for vote, rate in zip(row, rates)
            )
            for prior, rates in zip(model.priors, model.objects)
        ]
        return [prob / sum(joint) for prob in joint]

    assert model.posterior(np.array(vote_matrix)) == pytest.approx(
        [compute_posteriors(row)[0] for row in vote_matrix]
    )
    for class_idx, posteriors in enumerate(zip(*map(compute_posteriors, vote_matrix))):
        assert model.priors[class_idx] == pytest.approx(
            sum(posteriors) / len(vote_matrix), abs=1e-3
        )
        for labeller, votes in enumerate(zip(*vote_matrix)):
            bad, good = (
                sum(prob for prob, vote in zip(posteriors, votes) if vote == label)
                for label in (BAD, GOOD)
            )
            rate = max(
                (bad + 1) / (bad + good + 2), MIN_ACCURACY_ON_BAD if class_idx else 0
            )
            assert model.objects[class_idx, labeller] == pytest.approx(rate, abs=1e-6)


def test_quality_scores_match_reference_over_hashed_words_and_shapes(spark):
    weights = np.random.default_rng(1).normal(size=NUM_BUCKETS)

    def score(text):
        words, bucket_counts = text.split(), Counter()
        for prev_word, word in zip([None, *words], words):
            shape = word
            for pattern, symbol in (
                (r"\p{Ll}", "a"),
                (r"\p{Lu}", "A"),
                (r"\d", "0"),
                (r"[$#]", "#"),
            ):
                shape = regex.sub(f"{pattern}+", symbol, shape)
            bucket_counts[
                xxhash.xxh64_intdigest(word.strip(PUNCTUATION).lower()) % NUM_BUCKETS
            ] += 1
            bucket_counts[
                (~xxhash.xxh64_intdigest(shape) + (word == prev_word)) % NUM_BUCKETS
            ] += 1
        log_odds = 0.5 + sum(
            weights[bucket] * math.sqrt(count / bucket_counts.total())
            for bucket, count in bucket_counts.items()
        )
        return 1 / (1 + math.exp(-log_odds))

    texts = [prose(1), prose(2, lang="bb"), "BUY BUY now!!! $$$ B2B### (50) ..."]
    assert evaluate(
        spark, QualityClassifier(None, weights, 0.5).score, texts
    ) == pytest.approx(list(map(score, texts)))


def test_language_scores_match_reference_forward_backward_on_full_texts(spark):
    vocabulary = Vocabulary.read(recipe.MULTILINGUAL_RANKS)
    token_ranks = vocabulary.ranks()

    def run_forward_backward(text, probability):
        """Return the text's log likelihood and the expected count of each token."""
        data = f" {text.lower()}".encode()
        spans = (
            (start, end)
            for start in range(len(data))
            for end in range(start + 1, min(start + 40, len(data)) + 1)
        )
        arcs = [
            (*span, math.log(probability(token)))
            for span in spans
            if (token := data[slice(*span)]) in token_ranks
        ]
        forward = [0] + [-math.inf] * len(data)
        backward = [-math.inf] * len(data) + [0]
        counts = Counter()
        for start, end, weight in arcs:
            forward[end] = np.logaddexp(forward[end], forward[start] + weight)
        for start, end, weight in reversed(arcs):
            backward[start] = np.logaddexp(backward[start], backward[end] + weight)
            counts[data[start:end]] += math.exp(
                forward[start] + weight + backward[end] - forward[-1]
            )
        return forward[-1], counts

    def fit_unigram_model(texts, iterations):
        if not iterations:
            return lambda token: 1 / len(token_ranks)
        prev_model = fit_unigram_model(texts, iterations - 1)
        counts = sum(
            (run_forward_backward(text, prev_model)[1] for text in texts), Counter()
        )
        total = counts.total()
        return lambda token: (1 - SMOOTHING) * counts[token] / total + SMOOTHING / len(
            token_ranks
        )

    train_texts = {"x": [prose(1, 60), prose(2, 60)], "y": [prose(3, 90)]}
    reference_models = {
        lang: fit_unigram_model(texts, 2) for lang, texts in train_texts.items()
    }
    docs = make_documents(
        spark,
        [(None, text, lang) for lang, texts in train_texts.items() for text in texts],
    )
    texts = [*(prose(seed, 4) for seed in range(10, 20)), "ta" * LONG_PART_BYTES]
    predictions = evaluate(
        spark, fit_language_identifier(docs, vocabulary, iterations=2).identify, texts
    )
    for text, prediction in zip(texts, predictions):
        joint = {
            lang: run_forward_backward(text, reference_models[lang])[0]
            + math.log(len(train_texts[lang]))
            for lang in train_texts
        }
        assert prediction["lang"] == max(joint, key=joint.get)
        assert prediction["score"] == pytest.approx(
            math.exp(joint[prediction["lang"]] - np.logaddexp(*joint.values())),
            abs=1e-4,
        )
    assert min(prediction["score"] for prediction in predictions) < 0.9


def test_exact_duplicates_match_reference_grouping(spark):
    rng, groups = random.Random(1), defaultdict(list)
    texts = [
        "".join(rng.choices("aé \t\xa0", k=rng.randint(0, 5))) or None
        for _ in range(400)
    ]
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {
        doc_id: (min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    }
    marked = mark_exact_duplicates(
        make_documents(spark, texts), **recipe.exact_dedup_options()
    )
    assert collect_by_key(marked, "doc_id", "keep_id", "group_size") == expected


def test_packed_sequences_match_reference_dot_product_packer(spark):
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    encode = load_reference_tokenizer().encode
    rows = [(n, prose(n, n * 7 % 20), prose(-n, n * 5 % 13)) for n in range(150)]
    loss_tokens = {
        n: len(encode(answer, add_special_tokens=False)) + 1 for n, _, answer in rows
    }
    pending = {
        n: (
            len(encode(question, add_special_tokens=False)) + loss_tokens[n],
            1,
            loss_tokens[n],
        )
        for n, question, _ in rows
    }
    expected, capacity = [], [0, 0, 0]

    def score_candidate(doc_id):
        return sum(
            size / limit * remaining / limit
            for size, remaining, limit in zip(pending[doc_id], capacity, limits)
        )

    while pending:
        if candidates := [
            n
            for n, sizes in pending.items()
            if all(size <= remaining for size, remaining in zip(sizes, capacity))
        ]:
            expected[-1].append(best := max(candidates, key=score_candidate))
            capacity = [
                remaining - size for remaining, size in zip(capacity, pending.pop(best))
            ]
        else:
            expected.append([])
            capacity = list(limits)

    examples = make_df(
        spark, "doc_id INT, question STRING, text STRING", rows
    ).coalesce(1)
    segments = pack_examples(
        examples,
        Vocabulary.read(recipe.BYTE_BPE_TOKENIZER),
        0,
        limits,
        prompt="question",
    )
    sequences = groupby(
        records(segments.orderBy("sequence_id", "offset")),
        lambda segment: segment["sequence_id"],
    )
    assert [
        [segment["doc_id"] for segment in sequence] for _, sequence in sequences
    ] == expected


def reference_lexicon(texts, labels):
    term_counts = Counter()
    toxic_counts = Counter()
    base_rate = np.mean(labels)
    for text, label in zip(texts, labels):
        for word in {word.strip(PUNCTUATION).lower() for word in text.split()}:
            for term in (word, f"{word[:4]} 4", f"{word[:5]} 5"):
                term_counts[term] += 1
                toxic_counts[term] += label

    def compute_weight(term):
        rate = toxic_counts[term] / term_counts[term]
        count = term_counts[term]
        lower_bound = (
            rate + 2 / count - 2 * math.sqrt(rate * (1 - rate) / count + 1 / count**2)
        ) / (1 + 4 / count)
        return (lower_bound - base_rate) / (1 - base_rate)

    return {
        term: compute_weight(term)
        for term in term_counts
        if compute_weight(term) >= toxicity.MIN_WEIGHT
    }


def predict_with_tree(tree, features):
    """Return a decision tree's prediction by evaluating the rules in its debug string."""
    depth = 2
    for line in tree.splitlines()[1:]:
        if line.startswith(" " * depth + "Predict:"):
            return float(line.split()[-1])
        if rule := re.fullmatch(
            " " * depth + r"(If|Else) \(feature (\d+) \S+ (\S+)\)", line
        ):
            depth += (features[int(rule[2])] <= float(rule[3])) == (rule[1] == "If")
    raise ValueError("no leaf was reached")


def reference_isotonic_fit(points):
    """Return the sorted distinct x values and their isotonic regression fit, using the max-min formula."""
    inputs = sorted({x for x, _ in points})

    def mean(low, high):
        return np.mean([y for x, y in points if low <= x <= high])

    fit = (
        max(min(mean(low, high) for high in inputs[n:]) for low in inputs[: n + 1])
        for n in range(len(inputs))
    )
    return inputs, list(fit)


def test_toxicity_scores_match_reference_lexicon_trees_and_calibration(
    spark, monkeypatch
):
    calibration_rows = []
    original_fit = toxicity.IsotonicRegression.fit

    def spy_fit(estimator, df):
        calibration_rows.extend(records(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(toxicity.IsotonicRegression, "fit", spy_fit)
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(200)]
    word_weights = [(21, 5, 9, 90) if label else (1, 0, 9, 90) for label in labels]
    words = [
        rng.choices(["Grobnak", "grobish!", "you", "fine"], weights, k=9)
        for weights in word_weights
    ]
    texts = [
        " ".join(f"{word} {doc_id}" for word in doc_words)
        for doc_id, doc_words in enumerate(words)
    ]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, None, label) for doc_id, label in enumerate(labels)],
    )
    model = toxicity.fit_toxicity_model(
        make_documents(spark, texts), labels_df, trees=3
    )
    lexicon = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.weights))
    assert lexicon == pytest.approx(reference_lexicon(texts, labels))

    trees = [
        (tree.toDebugString, weight)
        for tree, weight in zip(model.trees.trees, model.trees.treeWeights)
    ]

    def compute_margin(values):
        return sum(weight * predict_with_tree(tree, values) for tree, weight in trees)

    curve = reference_isotonic_fit(
        [(compute_margin(row["values"]), row["label"]) for row in calibration_rows]
    )
    features = dense_features(pa.array(texts), model.lexicon, INSULTS)
    expected = np.interp(list(map(compute_margin, features.to_pylist())), *curve)
    assert collect_by_key(
        model.score(make_documents(spark, texts)), "doc_id", "score"
    ) == pytest.approx(dict(enumerate(expected)))
    assert len(set(expected)) > 2
