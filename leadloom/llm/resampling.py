"""Importance resampling toward a target distribution, using hashed word n-grams (after Xie et al., 2023).

A feature's bucket is its CRC-32 modulo the number of buckets. Each bucket is assigned the log ratio of its
relative frequencies in the target and the corpus, and a document's weight is the sum over its features.
Adding Gumbel noise to the weights and taking the top scores gives a sample without replacement.

The vocabulary is split into a frequent head and a long tail. CRC states of head words and buckets of head
bigrams are precomputed and broadcast. Tail words are hashed directly, and tail bigrams resume from their
first word's CRC state. Both paths give the same bucket, so the head only affects performance. The corpus
is scanned three times (for the head, the bucket counts and the weights), and no text is shuffled.

A null or empty text has no features and weight 0. Long texts are not truncated. Every row is treated as a
document, including duplicates and rows with a null id; ties are broken by ascending id, nulls last. Other
columns are ignored by `rank_by_importance` and preserved by `resample`. An empty corpus gives an empty
result, and an empty target is treated as a uniform distribution over the buckets.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.corpus import identity, filter_by_identity
from leadloom.llm.words import (
    Words,
    as_numpy,
    count_pairs,
    flatten_bytes,
    map_slices,
    map_texts,
)
from leadloom.operators.relational import with_position
from leadloom.session import materialize

# Log ratios, weights and noise are fixed-point integers (thousandths), so their sums are order-independent.
SCALE = 1000

# Longer features stay in the tail, which bounds the broadcast size by `SamplingConfig.head_size` times this.
MAX_HEAD_BYTES = 64

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class SamplingConfig:
    """Feature extraction and sampling settings.

    percent: percentage of eligible documents to sample; the sample size is rounded down.
    min_words: minimum word count for a document to be eligible.
    pairs: whether to use bigrams (adjacent words joined by a space) in addition to unigrams.
    buckets: number of hash buckets.
    seed: seed for the Gumbel noise, combined with each `doc_id`.
    head_size: maximum number of frequent features to precompute and broadcast.
    """

    percent: int = 10
    min_words: int = 20
    pairs: bool = True
    buckets: int = 10_000
    seed: int = 0
    head_size: int = 1 << 16


class Features(NamedTuple):
    """The text index (`owners`) and hash bucket of each feature occurrence in a batch of texts."""

    owners: np.ndarray
    buckets: np.ndarray


class FrequentFeatures(NamedTuple):
    """Lookup tables from frequent `words` to CRC `states`, and from packed word-index `pairs` to `pair_buckets`."""

    words: pa.Array
    states: np.ndarray
    pairs: pa.Array
    pair_buckets: np.ndarray

    def features(self, words: Words, config: SamplingConfig) -> Features:
        """Extract hashed features, looking up those in the head and hashing the rest."""
        word_indices = _lookup_indices(words.vocabulary, self.words)
        states = np.append(self.states, 0)[word_indices]
        is_tail = word_indices < 0
        states[is_tail] = _crc32_from_states(
            words.vocabulary.filter(is_tail), np.zeros(is_tail.sum(), np.int64)
        )
        word_buckets = (states % config.buckets)[words.codes]
        if not config.pairs:
            return Features(words.owners, word_buckets)

        text_indices, first, second = _bigrams(words)
        # A tail word has index -1, which makes the packed key negative, so it never matches a head bigram.
        bigram_indices = _lookup_indices(
            word_indices[first] << 32 | word_indices[second], self.pairs
        )
        bigram_buckets = np.append(self.pair_buckets, 0)[bigram_indices]
        is_tail = bigram_indices < 0
        suffixes = pc.binary_replace_slice(
            words.vocabulary.take(second[is_tail]), 0, 0, " "
        )
        bigram_buckets[is_tail] = (
            _crc32_from_states(suffixes, states[first[is_tail]]) % config.buckets
        )
        return Features(
            np.append(words.owners, text_indices),
            np.append(word_buckets, bigram_buckets),
        )


def rank_by_importance(
    docs: DataFrame, target: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_features`, `weight`, `score` and 1-based `rank` (null if not sampled).

    `target` is any DataFrame whose `text` column represents the target distribution.
    """
    return _score_and_rank(docs, target, config).select(
        "identity.doc_id", "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame, target: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows sampled by `rank_by_importance`, plus any duplicates with the same id and text."""
    return filter_by_identity(
        docs,
        _score_and_rank(docs, target, config).filter(F.col("rank").isNotNull()),
        "semi",
    )


def find_frequent_features(docs: DataFrame, config: SamplingConfig) -> FrequentFeatures:
    """Find the most frequent features in the corpus.

    To keep the shuffle small, each slice emits only features that occur more than once per `head_size`
    words. A feature above that threshold in the whole corpus must exceed it in at least one slice.
    """

    def find_candidates(texts: pa.Array) -> pa.RecordBatch:
        words = _split(texts)
        threshold = len(words.codes) / max(config.head_size, 1)
        features, counts = words.vocabulary, np.bincount(
            words.codes, minlength=len(words.vocabulary)
        )
        if config.pairs:
            *bigram_codes, bigram_counts = count_pairs(*_bigrams(words)[1:])
            bigrams = pc.binary_join_element_wise(
                *(
                    features.take(codes[bigram_counts > threshold])
                    for codes in bigram_codes
                ),
                " ",
            )
            features, counts = pa.concat_arrays([features, bigrams]), np.append(
                counts, bigram_counts[bigram_counts > threshold]
            )
        return pa.record_batch({"feature": features, "uses": counts}).filter(
            counts > threshold
        )

    candidates = map_slices(
        docs, "feature STRING, uses BIGINT", find_candidates
    ).filter(F.octet_length("feature") <= MAX_HEAD_BYTES)
    frequent = (
        candidates.groupBy("feature")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "feature")
    )
    head = (
        frequent.limit(config.head_size)
        .select(F.split("feature", " "), F.crc32("feature"))
        .toArrow()
    )
    ngrams = head[0].combine_chunks()
    states = head[1].to_numpy()
    is_unigram = ngrams.value_lengths().to_numpy() == 1
    words = ngrams.filter(is_unigram).flatten().cast(pa.string())
    first, second = (
        _lookup_indices(ngrams.filter(~is_unigram).flatten(), words).reshape(-1, 2).T
    )
    bigram_keys = first << 32 | second
    return FrequentFeatures(
        words,
        states[is_unigram],
        pa.array(bigram_keys[bigram_keys >= 0]),
        states[~is_unigram][bigram_keys >= 0] % config.buckets,
    )


def count_features_by_bucket(
    docs: DataFrame, featurize: Callable[[Words], Features], num_buckets: int
) -> list[int]:
    """Count feature occurrences per bucket across all texts. Each task shuffles at most one row per bucket."""

    def count_batch(texts: pa.Array) -> pa.RecordBatch:
        counts = np.bincount(featurize(_split(texts)).buckets)
        return pa.record_batch(
            {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
        )

    bucket_counts = (
        map_slices(docs, "bucket BIGINT, features BIGINT", count_batch)
        .groupBy("bucket")
        .sum("features")
        .toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return totals.tolist()


def bucket_log_ratios(corpus_counts: list[int], target_counts: list[int]) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_size, target_size = (
        float(sum(counts) + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_count + 1) * corpus_size / ((corpus_count + 1) * target_size)
        for corpus_count, target_count in zip(corpus_counts, target_counts)
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])


def _score_and_rank(
    docs: DataFrame, target: DataFrame, config: SamplingConfig
) -> DataFrame:
    # Broadcast a plain tuple so executors can deserialize it without this package installed.
    head_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(find_frequent_features(docs, config))
    )

    def featurize(words: Words) -> Features:
        return FrequentFeatures(*head_broadcast.value).features(words, config)

    log_ratios = bucket_log_ratios(
        *(
            count_features_by_bucket(df, featurize, config.buckets)
            for df in (docs, target)
        )
    )

    def compute_weights(texts: pa.Array) -> pa.Array:
        words = _split(texts)
        text_indices, buckets = featurize(words)
        sums = words.total(), *(
            np.bincount(text_indices, values, len(texts))
            for values in (None, log_ratios[buckets])
        )
        return pa.StructArray.from_arrays(
            np.array(sums, np.int64), ["n_words", "n_features", "weight"]
        )

    stats = map_texts(
        "text",
        "n_words BIGINT, n_features BIGINT, weight BIGINT",
        lambda: compute_weights,
    )
    weighted = docs.select(identity(docs), stats.alias("figures")).select(
        "identity", "figures.*"
    )
    score = F.col("weight") + _gumbel_noise(F.col("identity.doc_id"), config.seed)
    scored = materialize(
        weighted.withColumns(
            {"score": score, "number": F.monotonically_increasing_id()}
        ),
        "weights",
    )
    head_broadcast.unpersist()

    is_eligible = F.col("n_words") >= config.min_words
    ordered = with_position(
        scored.filter(is_eligible),
        [F.desc("score"), F.asc("identity"), F.asc("number")],
    )
    is_sampled = (
        F.col("position") <= scored.filter(is_eligible).count() * config.percent // 100
    )
    ranked = ordered.withColumn("rank", F.when(is_sampled, F.col("position")))
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    hash_prefix = F.substring(F.sha2(F.concat_ws(":", F.lit(seed), doc_id), 256), 1, 8)
    uniform = (F.conv(hash_prefix, 16, 10).cast("double") + 0.5) / 16**8
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _split(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    return Words.split(
        pa.StringArray.from_buffers(
            len(texts),
            pa.py_buffer(offsets),
            pa.py_buffer(_BYTE_NORMALIZATION_TABLE[data]),
        )
    )


def _bigrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word code and second word code of each bigram."""
    same_text = words.owners[1:] == words.owners[:-1]
    return (
        words.owners[1:][same_text],
        words.codes[:-1][same_text],
        words.codes[1:][same_text],
    )


def _lookup_indices(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _crc32_from_states(texts: pa.Array, states: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each text, starting from its corresponding initial state."""
    return np.fromiter(
        map(zlib.crc32, as_numpy(texts.cast(pa.binary())), states.tolist()),
        np.int64,
        len(texts),
    )
