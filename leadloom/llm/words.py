"""Text processing within a task: size-bounded slices of Arrow batches and dictionary-encoded words.

In a few megabytes of prose, each word occurs six times on average. Operators therefore do expensive work
once per distinct word and map the result back to each occurrence by index.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text that a task processes at once. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 4 << 20

# Characters stripped from both ends of a word during normalization.
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„–—…"

_SPARK_HASH_SEED = 42

ArrayFunction = Callable[[pa.Array], pa.Array]


def text_or_empty(text: Column | str) -> Column:
    """Convert null to '' and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str, result_type: str, func_factory: Callable[[], ArrayFunction]
) -> Column:
    """Compute one value per text, treating null as empty.

    Each task calls `func_factory` once and applies the returned function to every slice.
    """

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for part in text_slices(batch):
                yield func(batch[part])

    return map_batches(text_or_empty(text))


def map_slices(
    docs: DataFrame, schema: str, func: Callable[[pa.Array], pa.RecordBatch]
) -> DataFrame:
    """Apply `func` to each slice of the `text` column and return the resulting rows, treating null as empty."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch["text"][part])
            for batch in batches
            for part in text_slices(batch["text"])
        )

    return docs.select(text_or_empty("text").alias("text")).mapInArrow(
        map_batches, schema
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain a task's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than `limit`."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Group whole texts into slices of about `SLICE_BYTES`."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets including the end offset."""
    _, offsets, data = (values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_texts(
    texts: pa.Array, find_split_points: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text into a list of byte strings at the byte boundaries flagged by `find_split_points`."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_split_points(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), parts)


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array, copying if necessary."""
    return values.to_numpy(zero_copy_only=False)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each word."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, as_numpy(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


def spark_hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word, matching Spark's `xxhash64`."""
    digests = map(
        xxhash.xxh64_intdigest,
        as_numpy(words.cast(pa.binary())),
        repeat(_SPARK_HASH_SEED),
    )
    return np.fromiter(digests, np.uint64, len(words)).view(np.int64)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. Word i is `vocabulary[codes[i]]`, in text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.values.dictionary_encode()
        non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
        text_ids = word_lists.value_parent_indices().to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            text_ids[non_empty],
            len(texts),
        )

    def renamed(self, replacements: pa.Array) -> Words:
        """Map each vocabulary entry to its replacement, merging entries that become equal."""
        encoded = replacements.dictionary_encode()
        return self._replace(
            vocabulary=encoded.dictionary, codes=encoded.indices.to_numpy()[self.codes]
        )

    def spread(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return as_numpy(vocab_values)[self.codes]

    def total(self, word_values: np.ndarray | None = None) -> np.ndarray:
        """Sum `word_values` for each text, or count its words if no values are given."""
        return np.bincount(self.owners, word_values, self.texts)

    def as_lists(self) -> pa.ListArray:
        """Return the list of words in each text."""
        offsets = np.searchsorted(self.owners, np.arange(self.texts + 1))
        return pa.ListArray.from_arrays(offsets, self.vocabulary.take(self.codes))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, code and count of each distinct word in each text, sorted by text index."""
        return count_pairs(self.owners, self.codes)


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays, with their counts. Values must be below 2**31."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class WordCache:
    """Memoizes a vectorized function per distinct byte string, caching about `limit` entries between calls."""

    def __init__(self, compute: ArrayFunction, limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.known = pa.array([], pa.binary())
        self.results: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self.known) > self.limit or self.known.nbytes > 2 * SLICE_BYTES:
            self.known, self.results = pa.array([], pa.binary()), []
        # Codes are assigned in order of first occurrence, so cached words keep their codes.
        encoded = pa.concat_arrays([self.known, words]).dictionary_encode()
        num_cached = len(self.known)
        self.known = encoded.dictionary
        self.results = [
            pa.concat_arrays([*self.results, self.compute(self.known[num_cached:])])
        ]
        return self.results[0].take(encoded.indices[num_cached:])
