"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and `join` returns the encoding of two
concatenated texts. Each split pattern match is therefore encoded by encoding its halves and joining them.

Joins are local because a token list is the encoding of its bytes if and only if every adjacent pair
is unchanged when re-encoded in isolation. (The first merge across a token boundary would also occur
in that pair alone.) A join therefore re-encodes a window around the boundary and expands it until
the pairs at both ends are stable. All other pairs are already valid.

Token ids match tiktoken without special tokens. Null or empty text encodes to an empty array, null or
empty id arrays decode to empty bytes, and texts and matches are never truncated. Rows are processed
independently, so duplicates, extra columns and empty DataFrames need no special handling.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.llm.vocabularies import SPLIT_PATTERN, Vocabulary, build_cached_encoder
from leadloom.llm.words import ArrayFunction, as_numpy, flatten_bytes, map_texts

Tokens = tuple[int, ...]

# Maximum entry count and key length for each of the per-task caches (encoded halves and windows).
MEMO_ENTRIES, MEMO_KEY_LENGTH = 150_000, 24


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text to token ids using the merge ranks of a `.tiktoken` vocabulary."""
    return map_texts(text, "ARRAY<INT>", lambda: _build_encoder(vocabulary.ranks()))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if any id is null or out of vocabulary."""

    @F.arrow_udf("BINARY")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_decoder(vocabulary.ranks()), batches)

    return decode_batches(F.coalesce(ids, F.array().cast("ARRAY<INT>")))


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the text's token `ids` and their `decoded` bytes, computed in a single Python UDF pass."""

    def build_round_trip() -> ArrayFunction:
        ranks = vocabulary.ranks()
        encoder = _build_encoder(ranks)
        decoder = _build_decoder(ranks)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return round_trip

    return map_texts(text, "ids ARRAY<INT>, decoded BINARY", build_round_trip)


class TreeEncoder:
    """Divide-and-conquer BPE encoder that implements the encoding monoid for a table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = _BoundedCache(self.reduce)
        self.windows = _BoundedCache(self._encode_anew)

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(data) < 2:
            return (self.ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self.halves[data[:middle]], self.halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left or right
        window_cache = self.windows
        left_size = 1
        right_size = 1
        while True:
            prefix = left[:-left_size]
            window = window_cache[left[-left_size:] + right[:right_size]]
            suffix = right[right_size:]
            if prefix and window_cache[pair := (prefix[-1], window[0])] != pair:
                left_size *= 2
            elif suffix and window_cache[pair := (window[-1], suffix[0])] != pair:
                right_size *= 2
            else:
                return prefix + window + suffix

    def _encode_anew(self, window: Tokens) -> Tokens:
        """Re-encode a window from single bytes by merging adjacent pairs, lowest rank first and leftmost on ties."""
        data = b"".join([self.tokens[token] for token in window])
        end_by_start = {start: start + 1 for start in range(len(data))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_merge(boundary: int) -> None:
            if (
                0 < boundary < len(data)
                and (
                    rank := self.ranks.get(
                        data[start_by_end[boundary] : end_by_start[boundary]]
                    )
                )
                is not None
            ):
                heapq.heappush(
                    merge_heap,
                    (rank, start_by_end[boundary], boundary, end_by_start[boundary]),
                )

        for boundary in range(1, len(data)):
            push_merge(boundary)
        while merge_heap:
            _, start, boundary, end = heapq.heappop(merge_heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                end_by_start[start], start_by_end[end] = end_by_start.pop(
                    boundary
                ), start_by_end.pop(boundary)
                push_merge(start)
                push_merge(end)
        return tuple(self.ranks[data[start:end]] for start, end in end_by_start.items())


class _BoundedCache(dict):
    """Memoization cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable[..., Tokens]):
        self.compute = compute

    def __missing__(self, key: Sized) -> Tokens:
        value = self.compute(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _build_encoder(ranks: dict[bytes, int]) -> ArrayFunction:
    encode_bytes = TreeEncoder(ranks).reduce
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_words(words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for word in as_numpy(words.cast(pa.string())):
            for match in map(str.encode, pretokenize(word)):
                ids += (ranks[match],) if match in ranks else encode_bytes(match)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    return build_cached_encoder(encode_words)


def _build_decoder(ranks: dict[bytes, int]) -> ArrayFunction:
    """Build a vectorized decoder. Concatenation is associative, so each row is a slice of one flat token buffer."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    token_lookup = pa.array(
        [tokens_by_id.get(token_id) for token_id in range(unknown_id + 1)], pa.binary()
    )

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = token_lookup.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_offsets = flatten_bytes(tokens)
        row_offsets = id_lists.offsets.to_numpy()
        buffers = [
            None,
            pa.py_buffer(token_offsets[row_offsets - row_offsets[0]]),
            pa.py_buffer(data),
        ]
        decoded = pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)
        if not tokens.null_count:
            return decoded
        row_indices = np.arange(len(id_lists))
        return decoded.take(
            pa.array(
                row_indices,
                mask=np.isin(
                    row_indices,
                    row_indices.repeat(np.diff(row_offsets))[
                        as_numpy(tokens.is_null())
                    ],
                ),
            )
        )

    return decode_lists
