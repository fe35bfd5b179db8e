"""Language identification using unigram models marginalized over segmentations (based on Kudo, 2018).

Each language has its own distribution over the subword pieces of a fixed public vocabulary. A text's
likelihood is summed over all possible segmentations, so no language is penalized by a segmentation
optimized for another. The probabilities are learned by expectation-maximization (EM).

Texts are lowercased and split into pretokens at boundaries that no piece can span. The likelihood then
factorizes exactly over pretokens, and each distinct pretoken is scored once. Probabilities are stored
sparsely and languages are scored in blocks, so any number of languages is supported.

Null texts and texts without letters get 'und' with score 0, as do all texts if there was no usable
training data. Long texts are not truncated, and ties go to the language that sorts first. Training skips
rows without a language or a letter, and fits unigrams on deduplicated rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.corpus import sample
from leadloom.llm.lattice import Lattice, PieceTrie, long_word_log_likelihoods
from leadloom.llm.parameters import read_parameters, write_parameters
from leadloom.llm.vocabularies import Vocabulary
from leadloom.llm.words import (
    ArrayFunction,
    WordCache,
    as_numpy,
    split_texts,
    map_texts,
    slice_by_size,
)
from leadloom.operators.relational import broadcast_if_small
from leadloom.session import materialize

UNDETERMINED = "und"

# Number of languages whose probabilities are expanded into a dense matrix at a time.
LANGUAGES_PER_BLOCK = 32

# Longer pretokens are scored individually. Training splits them into chunks of this size without dropping any bytes.
LONG_PART_BYTES = 4096

# Fraction of each language's probability mass that is spread uniformly, so that no piece has zero probability.
SMOOTHING = 0.01

_LETTER = r"\p{L}"
_LATTICE_CELLS = 1 << 19
_PREDICTION_SCHEMA = "lang STRING, score DOUBLE"


class Unigrams(NamedTuple):
    """Sparse piece probabilities (`shares`), keyed by sorted flat indices (`cells`): language * `size` + piece."""

    size: int
    cells: np.ndarray
    shares: np.ndarray

    def log_probabilities(self, cells: np.ndarray) -> np.ndarray:
        """Return the smoothed log probability of each given cell."""
        indices = np.searchsorted(self.cells, cells).clip(max=len(self.cells) - 1)
        return self._smoothed(self.shares[indices] * (self.cells[indices] == cells))

    def block(self, start: int, stop: int) -> np.ndarray:
        """Return a dense matrix of smoothed log probabilities for all pieces (rows) and a range of languages (columns)."""
        cell_slice = slice(
            *np.searchsorted(self.cells, [start * self.size, stop * self.size])
        )
        languages, pieces = np.divmod(self.cells[cell_slice], self.size)
        block = np.full((self.size, stop - start), self._smoothed(np.zeros(1)))
        block[pieces, languages - start] = self._smoothed(self.shares[cell_slice])
        return block

    def _smoothed(self, probs: np.ndarray) -> np.ndarray:
        return np.log((1 - SMOOTHING) * probs + SMOOTHING / self.size).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with a log prior and a unigram model for each language."""

    vocabulary_version: str
    pieces: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    unigrams: Unigrams

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the text's most likely language (`lang`) and its posterior probability (`score`)."""
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return map_texts(text, _PREDICTION_SCHEMA, self._predictor)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, including the vocabulary version but not the vocabulary itself."""
        write_parameters(
            spark,
            path,
            vocabulary_version=pa.array([self.vocabulary_version]),
            languages=pa.array(self.languages, pa.string()),
            log_priors=pa.array(self.log_priors),
            cells=pa.array(self.unigrams.cells),
            shares=pa.array(self.unigrams.shares),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary: Vocabulary
    ) -> LanguageIdentifier:
        """Read a saved identifier. The `vocabulary` must be the one that it was fitted over."""
        params = read_parameters(spark, path)
        if (version := params["vocabulary_version"][0].as_py()) != vocabulary.version:
            raise ValueError(
                f"the identifier was fitted over {version}, not {vocabulary.version}"
            )
        trie = PieceTrie(list(vocabulary.ranks()))
        languages = tuple(params["languages"].to_pylist())
        unigrams = Unigrams(
            trie.size, params["cells"].to_numpy(), params["shares"].to_numpy()
        )
        return cls(version, trie, languages, params["log_priors"].to_numpy(), unigrams)

    def _predictor(self) -> ArrayFunction:
        num_languages = len(self.languages)
        names = np.array(self.languages, object)
        cached_log_likelihoods = WordCache(
            self._log_likelihoods, limit=4 * _LATTICE_CELLS // max(num_languages, 4)
        )

        def predict(texts: pa.Array) -> pa.Array:
            pretokens = _pretokenize(texts, self.pieces)
            text_indices = pretokens.value_parent_indices().to_numpy()
            scores = np.tile(self.log_priors, (len(texts), 1))
            for chunk in slice_by_size(
                np.full(len(text_indices), num_languages), 8 * _LATTICE_CELLS
            ):
                log_probs = (
                    cached_log_likelihoods(pretokens.values[chunk])
                    .flatten()
                    .to_numpy()
                    .reshape(-1, num_languages)
                )
                rows, starts = np.unique(text_indices[chunk], return_index=True)
                scores[rows] += np.add.reduceat(log_probs, starts, dtype=np.float64)
            posteriors = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = as_numpy(pc.match_substring_regex(texts, _LETTER))
            languages = pa.array(
                np.where(has_letter, names[scores.argmax(axis=1)], UNDETERMINED),
                pa.string(),
            )
            return pa.StructArray.from_arrays(
                [languages, posteriors * has_letter], ["lang", "score"]
            )

        def predict_in_chunks(texts: pa.Array) -> pa.Array:
            chunks = slice_by_size(np.full(len(texts), num_languages), _LATTICE_CELLS)
            return pa.concat_arrays([predict(texts[chunk]) for chunk in chunks])

        return predict_in_chunks

    def _log_likelihoods(self, pretokens: pa.Array) -> pa.Array:
        num_languages = len(self.languages)
        sizes = pc.binary_length(pretokens).to_numpy()
        results = np.empty((len(pretokens), num_languages), np.float32)
        short_indices = np.flatnonzero(sizes <= LONG_PART_BYTES)
        for start in range(0, num_languages, LANGUAGES_PER_BLOCK):
            stop = min(start + LANGUAGES_PER_BLOCK, num_languages)
            block = self.unigrams.block(start, stop)
            for chunk in slice_by_size(
                sizes[short_indices], _LATTICE_CELLS // max(stop - start, 4)
            ):
                lattice = Lattice(pretokens.take(short_indices[chunk]), self.pieces)
                results[short_indices[chunk], start:stop] = lattice.log_likelihoods(
                    block.take(lattice.piece, axis=0)
                )
            for i in np.flatnonzero(sizes > LONG_PART_BYTES):
                results[i, start:stop] = long_word_log_likelihoods(
                    pretokens[i].as_py(), self.pieces, block
                )
        return pa.FixedSizeListArray.from_arrays(results.ravel(), num_languages)


def fit_language_identifier(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Fit a language identifier on the `text` and `lang` columns using a `.tiktoken` vocabulary.

    Priors are estimated from all usable rows. Unigram probabilities are fitted on a sample of about
    `docs_per_language` full documents per language, or all of them if there are fewer.
    """
    trie = PieceTrie(list(vocabulary.ranks()))
    labelled = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    languages = labelled.groupBy("lang").count().toArrow().sort_by("lang")
    doc_counts = languages["count"].to_numpy()
    unigrams = Unigrams(trie.size, np.zeros(0, np.int64), np.zeros(0))
    if len(languages):
        language_lookup = docs.sparkSession.createDataFrame(
            languages.append_column("language", [np.arange(len(doc_counts))])
        )
        sampled = sample(
            labelled.join(broadcast_if_small(language_lookup), "lang"),
            docs_per_language / F.col("count"),
        )
        pretokens = map_texts(
            "text", "ARRAY<BINARY>", lambda: lambda texts: _pretokenize(texts, trie)
        )
        counts = (
            sampled.select("language", F.explode(pretokens).alias("part"))
            .groupBy("language", "part")
            .count()
        )
        starts = F.explode(
            F.sequence(F.lit(1), F.octet_length("part"), F.lit(LONG_PART_BYTES))
        )
        chunked = counts.withColumn("start", starts).withColumn(
            "part", F.substring("part", "start", LONG_PART_BYTES)
        )
        counts = materialize(chunked.drop("start"), "language-parts")
        for _ in range(iterations):
            unigrams = _reestimate_unigrams(unigrams, counts, trie)
    names = tuple(languages["lang"].to_pylist())
    return LanguageIdentifier(
        vocabulary.version, trie, names, np.log(doc_counts / doc_counts.sum()), unigrams
    )


def _pretokenize(texts: pa.Array, trie: PieceTrie) -> pa.ListArray:
    # Prepend a space so that the first word is tokenized the same way as it would be mid-text.
    return split_texts(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " "), trie.borders
    )


def _reestimate_unigrams(
    unigrams: Unigrams, counts: DataFrame, trie: PieceTrie
) -> Unigrams:
    """Run one EM step: normalize the expected piece counts under `unigrams`, or under a uniform model if it is empty."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["part"]).to_numpy(), _LATTICE_CELLS // 4
            ):
                lattice = Lattice(batch["part"][chunk], trie)
                language, count = (
                    batch[name].to_numpy()[chunk][lattice.word]
                    for name in ("language", "count")
                )
                cells, cell_indices = np.unique(
                    language * trie.size + lattice.piece, return_inverse=True
                )
                uniform_log_probs = np.full(len(cells), -np.log(trie.size))
                log_probs = (
                    unigrams.log_probabilities(cells)
                    if unigrams.cells.size
                    else uniform_log_probs
                )
                expected_counts = np.bincount(
                    cell_indices, count * lattice.arc_shares(log_probs[cell_indices])
                )
                yield pa.record_batch({"cell": cells, "uses": expected_counts})

    totals = (
        counts.mapInArrow(compute_expected_counts, "cell BIGINT, uses DOUBLE")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    cells, expected_counts = (
        column.to_numpy() for column in totals.sort_by("cell").columns
    )
    languages = cells // trie.size
    return Unigrams(
        trie.size,
        cells,
        expected_counts / np.bincount(languages, expected_counts)[languages],
    )
