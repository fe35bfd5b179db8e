"""Document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of normalized words weighted by term frequency. Each sample draws two gamma variates
and one uniform variate per term, seeded only by the term, and uses them to select a term and a quantized
weight. The probability that two texts select the same pair equals their generalized Jaccard
similarity: the sum of the per-term minimum weights divided by the sum of the maximum weights.

Null, empty and blank texts share an all-zero fingerprint that is dissimilar to all others. Long texts
are not truncated. A fingerprint depends only on its text, so duplicates get identical fingerprints, and
other columns and empty tables need no special handling. Ties between terms go to the smaller hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.llm.words import Words, hash_words, map_texts, normalize_words

NUM_SAMPLES = 64

# Each sample is stored as a two-byte hash, so different samples collide with probability 1/65,536.
SAMPLE_BYTES = 2

_NUM_DRAWS = 5
_LOW_32_BITS_MASK = 0xFFFFFFFF


def fingerprint(text: Column | str, num_samples: int = NUM_SAMPLES) -> Column:
    """Compute a binary fingerprint. The standard error of `estimate_similarity` is at most 0.5 / sqrt(num_samples)."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _signatures(texts, num_samples)], pa.binary()
        )

    return map_texts(text, "BINARY", lambda: fingerprint_batch)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of matching samples in two equal-length fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))
    size = F.lit(SAMPLE_BYTES)
    matches = F.filter(
        starts,
        lambda start: F.substr(left, start, size) == F.substr(right, start, size),
    )
    return F.when(F.length(left) == F.length(right), F.size(matches) / F.size(starts))


def _signatures(texts: pa.Array, num_samples: int) -> np.ndarray:
    words = Words.split(texts)
    term_hashes, codes = np.unique(
        hash_words(normalize_words(words.vocabulary)), return_inverse=True
    )
    text_indices, codes, counts = words._replace(codes=codes[words.codes]).frequencies()
    nonempty_rows, starts = np.unique(text_indices, return_index=True)

    # Deduplicate (term, count) pairs across texts so that each is computed only once.
    pairs, pair_indices = np.unique(codes << 32 | counts, return_inverse=True)
    seeds = term_hashes[pairs >> 32]
    log_weights = np.log(pairs & _LOW_32_BITS_MASK).astype(np.float32)
    low = seeds.astype(np.uint32)
    high = (seeds >> 32).astype(np.uint32) | 1
    pair_ids = np.arange(len(seeds))
    salts = _fmix32(
        np.arange(1, num_samples * _NUM_DRAWS + 1, dtype=np.uint32)
    ).reshape(num_samples, _NUM_DRAWS, 1)

    signatures = np.zeros((len(texts), num_samples), f">u{SAMPLE_BYTES}")
    for i, salt in enumerate(salts):
        uniform = (
            (_fmix32(high * salt + low) >> 9).view(np.int32).astype(np.float32) + 0.5
        ) * 2.0**-23
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        shift = uniform[4]
        levels = np.floor(log_weights / step + shift)
        scores = scale * np.exp(step * (shift - levels - 1))
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum score and its pair ID.
        keys = scores.view(np.int32).astype(np.int64) << 32 | pair_ids
        selected = np.minimum.reduceat(keys[pair_indices], starts) & _LOW_32_BITS_MASK
        signatures[nonempty_rows, i] = _fmix32(
            (low[selected] ^ salt[0])
            + high[selected] * levels[selected].astype(np.uint32)
        )
    return signatures


def _fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer to unsigned 32-bit values in place."""
    values ^= values >> 16
    values *= 0x85EBCA6B
    values ^= values >> 13
    values *= 0xC2B2AE35
    values ^= values >> 16
    return values
