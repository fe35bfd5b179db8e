"""Dense features for toxicity scoring, and term counts for learning the toxicity lexicon."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.llm.words import Words, normalize_words

# Common insults in English, German, French and Spanish. The rest of the lexicon is learned from labels.
INSULTS = (
    "asshole bastard bitch dumb fool idiot imbecile jerk loser moron scum stupid "
    "arschloch depp dummkopf trottel "
    "abruti connard crétin salaud "
    "cabrón estúpido idiota imbécil"
).split()

# Second-person pronouns in the same languages.
SECOND_PERSON = (
    "you your you're yours yourself du dich dir dein deine euch tu toi te ton vous votre tú usted ustedes vosotros"
).split()

# Leetspeak characters and the letters they replace.
DISGUISES, LETTERS = "013457@$!", "oieastasi"

# Inflected and compound forms of a word share a prefix, so prefixes of these lengths are also used as terms.
STEM_LENGTHS = (4, 5)

# Minimum weight for a learned term to count as strong.
STRONG_WEIGHT = 0.5

FEATURES = (
    "insult_density",
    "lexicon_density",
    "strong_density",
    "strongest_term",
    "distinct_term_weight",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)


class Lexicon(NamedTuple):
    """Learned `terms`, with `weights` from 0 to 1 for how strongly each indicates toxicity."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        """Look up the weight of each term, or 0 if it is not in the lexicon."""
        return np.append(self.weights, 0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


def term_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return terms and their counts: the document frequency for a word, and the sum over its words for a stem.

    Different forms of a stem in one text each add evidence, whereas repeats of the same word do not.
    """
    words = Words.split(texts)
    words = words.renamed(_normalize_leetspeak(normalize_words(words.vocabulary)))
    doc_freqs = np.bincount(words.frequencies()[1], minlength=len(words.vocabulary))
    term_groups = [
        terms.dictionary_encode() for terms in _words_and_stems(words.vocabulary)
    ]
    counts = [
        np.bincount(group.indices.to_numpy(), doc_freqs, len(group.dictionary))
        for group in term_groups
    ]
    return pa.concat_arrays(
        [group.dictionary for group in term_groups]
    ), np.concatenate(counts).astype(np.int64)


def dense_features(
    texts: pa.Array, lexicon: Lexicon, insults: Sequence[str]
) -> pa.ListArray:
    """Compute the `FEATURES` vector of each text. Densities and rates are normalized by word count."""
    words = Words.split(texts)
    normalized = normalize_words(words.vocabulary)
    deobfuscated = _normalize_leetspeak(normalized)
    vocab_weights = reduce(
        np.maximum, map(lexicon.weigh, _words_and_stems(deobfuscated))
    )
    weights = vocab_weights[words.codes]
    is_insult = words.spread(pc.is_in(deobfuscated, pa.array(insults, pa.string())))
    is_second_person = words.spread(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    is_obfuscated = words.spread(
        pc.match_substring_regex(normalized, r"\pL[\d@$!*#._]+\pL|^\d\pL{2}")
    )
    word_toxicity = np.maximum(weights, is_insult)

    per_word = {
        "insult_density": is_insult,
        "lexicon_density": weights**2,
        "strong_density": word_toxicity >= STRONG_WEIGHT,
        "second_person_density": is_second_person,
        "second_person_proximity": word_toxicity
        / _distances_to_marked(words, is_second_person),
        "capitals_rate": words.spread(pc.utf8_is_upper(words.vocabulary)),
        "punctuation_rate": words.spread(
            pc.match_substring_regex(words.vocabulary, "[!?]")
        ),
        "obfuscation_rate": is_obfuscated,
        "obfuscated_hit_rate": word_toxicity * is_obfuscated,
    }
    word_counts = words.total()
    features = {
        name: words.total(values) / np.maximum(word_counts, 1)
        for name, values in per_word.items()
    }
    in_lexicon = weights > 0
    text_ids, codes, _ = words._replace(
        codes=words.codes[in_lexicon], owners=words.owners[in_lexicon]
    ).frequencies()
    features["distinct_term_weight"] = np.bincount(
        text_ids, vocab_weights[codes] ** 2, len(texts)
    )
    features["strongest_term"] = np.zeros(len(texts))
    np.maximum.at(features["strongest_term"], text_ids, vocab_weights[codes])
    flat = np.stack([features[name] for name in FEATURES], axis=1).ravel()
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * len(FEATURES), flat)


def _normalize_leetspeak(words: pa.Array) -> pa.Array:
    """Replace leetspeak characters with letters, so that "1d10t" becomes "idiot"."""
    is_leetspeak = pc.match_substring_regex(
        words, rf"\pL[{DISGUISES}]|[{DISGUISES}]\pL"
    )
    table = str.maketrans(DISGUISES, LETTERS)
    translated = [
        word.translate(table) for word in words.filter(is_leetspeak).to_pylist()
    ]
    return pc.replace_with_mask(words, is_leetspeak, pa.array(translated, pa.string()))


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems of each length. A " <length>" suffix keeps stems distinct from words."""
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), str(n), " ")
        for n in STEM_LENGTHS
    )
    return [words, *stems]


def _distances_to_marked(words: Words, is_marked: np.ndarray) -> np.ndarray:
    """Return each word's distance in words to the nearest marked word in its text: at least 1, or infinity if none."""
    text_gap = len(is_marked) + 1
    positions = np.arange(len(is_marked)) + words.owners * 2 * text_gap
    marked_positions = np.concatenate([[-np.inf], positions[is_marked], [np.inf]])
    prev_idx = np.cumsum(is_marked)
    distances = np.minimum(
        positions - marked_positions[prev_idx],
        marked_positions[prev_idx + 1] - positions,
    )
    return np.where(distances < text_gap, np.maximum(distances, 1), np.inf)
