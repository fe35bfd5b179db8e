"""Heuristic text quality labellers and a label model that estimates their accuracy.

Each labeller votes good, votes bad or abstains. There is no ground truth, but the labellers overlap, so
expectation-maximization (EM) can use their agreement to estimate each one's accuracy on good and bad
texts (Dawid and Skene, 1979). Abstentions contribute no evidence.

Bad texts have different failure modes, each triggering its own correlated group of labellers. A single
bad class would converge to the most common mode and underestimate the labellers that detect the others.
The model therefore selects the number of latent bad classes from the votes, each with its own accuracies.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from leadloom.llm.words import Words, map_texts

GOOD, ABSTAIN, BAD = 1, 0, -1

# Lower bound on each labeller's BAD vote rate for every bad class. With this floor, BAD votes that
# no other labeller supports are better explained as labeller errors than as a separate class.
MIN_ACCURACY_ON_BAD = 0.1

_WELL_FORMED_PATTERN = r"""^\pP?[\pL\pN][\p{Ll}\p{Lo}\pM\pN'’-]*[.,;:!?]?[)"”]?$"""


class Labeller(NamedTuple):
    """A rule that votes good if `signal` is in [`low`, `high`] and bad otherwise. Abstains below `min_words` words."""

    signal: str
    low: float
    high: float
    min_words: int


# Heuristics for prose in any language with space-delimited words.
LABELLERS = (
    Labeller("well_formed_share", 0.7, 1, min_words=5),
    Labeller("lettered_share", 0.8, 1, min_words=5),
    Labeller("symbol_share", 0, 0.1, min_words=5),
    Labeller("capitals_share", 0, 0.3, min_words=5),
    Labeller("stutter_share", 0, 0.2, min_words=10),
    Labeller("mean_word_length", 3, 10, min_words=10),
    Labeller("top_word_share", 0, 0.25, min_words=30),
    Labeller("word_variety", 0.8, 1, min_words=30),
    Labeller("short_word_share", 0.1, 0.75, min_words=30),
    Labeller("sentence_end_share", 0.01, 0.3, min_words=80),
)


class LabelModel(NamedTuple):
    """Class `priors` (good first, then the bad classes) and each labeller's BAD vote rate per class (`objects`)."""

    priors: np.ndarray
    objects: np.ndarray

    def accuracies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each labeller's accuracy on good texts and on bad texts, excluding abstentions."""
        return 1 - self.objects[0], np.average(
            self.objects[1:], axis=0, weights=self.priors[1:]
        )

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes and each class."""
        log_conditional = (votes == BAD) @ np.log(self.objects.T) + (
            votes == GOOD
        ) @ np.log1p(-self.objects.T)
        return np.log(self.priors) + log_conditional

    def log_likelihood(self, votes: np.ndarray) -> np.ndarray:
        """Return the marginal log probability of each row of votes."""
        return np.logaddexp.reduce(self.log_joint(votes), axis=1)

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        return np.exp(self.log_joint(votes) - self.log_likelihood(votes)[:, None])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return self.memberships(votes)[:, 0]


def votes(text: Column | str, labellers: Sequence[Labeller] = LABELLERS) -> Column:
    """Return an array with each labeller's vote on the text."""

    def compute_votes(texts: pa.Array) -> pa.Array:
        signals = _compute_signals(Words.split(texts))
        labeller_votes = [
            np.where((low <= signals[name]) & (signals[name] <= high), GOOD, BAD)
            * (signals["words"] >= min_words)
            for name, low, high, min_words in labellers
        ]
        flat_votes = np.stack(labeller_votes, axis=1).astype(np.int8).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(labellers), flat_votes
        )

    return map_texts(text, "ARRAY<TINYINT>", lambda: compute_votes)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit the label model from distinct vote patterns and their text counts.

    Start with one bad class per labeller, splitting each text evenly between the good class and the
    classes of the labellers that voted BAD. Then repeatedly drop the bad class that contributes least
    to the fit, and return the model with the best Bayesian information criterion (BIC).
    """
    voted_bad = patterns == BAD
    voted = patterns != ABSTAIN

    def run_em(memberships: np.ndarray) -> LabelModel:
        for _ in range(iterations):
            soft_counts = memberships.T * counts
            # Laplace smoothing keeps the estimates away from 0 and 1.
            bad_vote_rates = (soft_counts @ voted_bad + 1) / (soft_counts @ voted + 2)
            bad_vote_rates[1:] = np.maximum(bad_vote_rates[1:], MIN_ACCURACY_ON_BAD)
            model = LabelModel(
                (soft_counts.sum(axis=1) + 1 / len(soft_counts)) / (counts.sum() + 1),
                bad_vote_rates,
            )
            memberships = model.memberships(patterns)
        return model

    def bic_score(model: LabelModel) -> float:
        return (
            counts @ model.log_likelihood(patterns)
            - model.objects.size * np.log1p(counts.sum()) / 2
        )

    initial_weights = np.column_stack([np.ones(len(patterns)), voted_bad])
    models = [run_em(initial_weights / initial_weights.sum(axis=1, keepdims=True))]
    while (num_classes := len(models[-1].priors)) > 2:
        pruned = max(
            (
                _drop_class(models[-1], class_index)
                for class_index in range(1, num_classes)
            ),
            key=bic_score,
        )
        models.append(run_em(pruned.memberships(patterns)))
    return max(models, key=bic_score)


def _drop_class(model: LabelModel, class_index: int) -> LabelModel:
    priors = np.delete(model.priors, class_index)
    return LabelModel(
        priors / priors.sum(), np.delete(model.objects, class_index, axis=0)
    )


def mark_repeated_words(words: Words) -> np.ndarray:
    """Flag each word that equals the previous word in the same text."""
    return (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )


def _compute_signals(words: Words) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    word_counts = words.total()
    lengths = pc.utf8_length(vocabulary)
    word_features = {
        "well_formed_share": pc.match_substring_regex(vocabulary, _WELL_FORMED_PATTERN),
        "lettered_share": pc.match_substring_regex(vocabulary, r"\pL"),
        "symbol_share": pc.match_substring_regex(vocabulary, r"[\pS#%&*_]|[!?]{2}"),
        "capitals_share": pc.utf8_is_upper(vocabulary),
        "mean_word_length": lengths,
        "short_word_share": pc.and_(
            pc.less_equal(lengths, 3), pc.utf8_is_alpha(vocabulary)
        ),
        "sentence_end_share": pc.match_substring_regex(vocabulary, r"[^.!?][.!?]$"),
    }
    totals = {
        name: words.total(words.spread(values))
        for name, values in word_features.items()
    }
    totals["stutter_share"] = words.total(mark_repeated_words(words))
    text_indices, _, frequencies = words.frequencies()
    totals["top_word_share"] = np.zeros(words.texts, np.int64)
    np.maximum.at(totals["top_word_share"], text_indices, frequencies)
    # Use Herdan's C, which, unlike the type-token ratio, barely decreases with text length.
    lexical_diversity = np.log1p(
        np.bincount(text_indices, minlength=words.texts)
    ) / np.log1p(np.maximum(word_counts, 1))
    ratios = {
        name: total / np.maximum(word_counts, 1) for name, total in totals.items()
    }
    return {**ratios, "word_variety": lexical_diversity, "words": word_counts}
