"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each sequence has three limits: tokens, segments and loss tokens. The packer repeatedly adds the
unplaced piece that fits and whose demand vector has the largest dot product with the remaining
capacity, both normalised by the limits (Panigrahy et al., 2011). This favours pieces that consume
the least utilised resource.

Each task tokenises and packs its own partition in bounded pools, so no shuffle is needed. Rows are
sorted by id within the partition, so a retried task produces the same sequences.

A null or empty text is encoded as just the end token. Examples that exceed a limit are split into
pieces without dropping tokens. Every row is packed, including duplicates and rows with a null id,
and ties go to the smaller id. Other columns are ignored, and empty input produces no pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.vocabularies import Vocabulary
from leadloom.llm.words import (
    SLICE_BYTES,
    as_numpy,
    release_memory,
    slice_by_size,
    text_or_empty,
)

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, loss_tokens BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)
SEQUENCE_SCHEMA = "sequence_id BIGINT, doc_ids ARRAY<BIGINT>, input_ids ARRAY<INT>, segment_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"

# Number of candidate pieces packed at a time. Larger pools reduce padding but make each selection slower.
POOL_SIZE = 4096

_SEQUENCES_PER_TASK = 1 << 33
_TOKENS_PER_BATCH = 1 << 19


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024


class _Piece(NamedTuple):
    task: int
    doc_id: int | None
    start: int
    loss_tokens: int
    doc_tokens: int
    ids: np.ndarray


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | str | None = None,
) -> DataFrame:
    """Tokenise and pack examples into sequences, returning one row per piece.

    Each example consists of the optional `prompt` tokens, which are excluded from the loss, followed by
    the `text` tokens and `end_id`, which are included. A piece holds `length` of the example's
    `doc_tokens` tokens, beginning at `start` and stored as little-endian 32-bit `ids`. Its last
    `loss_tokens` tokens count towards the loss. Pieces are contiguous, each at `offset` in `sequence_id`.
    """
    return _pack_and_render(
        examples,
        vocabulary,
        end_id,
        limits,
        prompt,
        _build_placement_batch,
        PIECE_SCHEMA,
    )


def build_padded_sequences(
    examples: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | str | None = None,
) -> DataFrame:
    """Pack as in `pack_examples`, but return one row per training sequence, padded to `limits.tokens` with `end_id`.

    For each token in `input_ids`, `loss_mask` marks whether it counts towards the loss and `segment_ids`
    gives its piece as a 1-based index into `doc_ids`. Padding is segment 0 and is excluded from the loss.
    """
    build_batch = partial(_build_padded_batch, tokens=limits.tokens, pad_id=end_id)
    return _pack_and_render(
        examples, vocabulary, end_id, limits, prompt, build_batch, SEQUENCE_SCHEMA
    )


def bin_pack(demands: np.ndarray, limits: SequenceLimits) -> list[list[int]]:
    """Group the row indices of `demands` into bins that satisfy `limits`. Each row must fit on its own."""
    capacity = np.array(limits, np.float64)
    # Full-length pieces cannot share a sequence, so assign them up front to avoid rescanning them.
    is_full = demands[:, 0] == limits.tokens
    bins = [[index] for index in np.flatnonzero(is_full).tolist()]
    pending = np.flatnonzero(~is_full)
    pending_demands = np.ascontiguousarray(demands[pending].T, np.float64)
    unplaced = np.ones(len(pending), bool)
    while unplaced.any():
        remaining_capacity = capacity.copy()
        current_bin = []
        eligible = unplaced
        while eligible.any():
            best = np.argmax(
                (remaining_capacity / capacity**2) @ pending_demands * eligible
            )
            current_bin.append(int(pending[best]))
            remaining_capacity -= pending_demands[:, best]
            unplaced[best] = False
            eligible = unplaced & (pending_demands <= remaining_capacity[:, None]).all(
                axis=0
            )
        bins.append(current_bin)
    return bins


def _pack_and_render(
    examples: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits,
    prompt: Column | str | None,
    build_batch: Callable[[list[list[_Piece]], int], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Pack each partition, then call `build_batch` with each chunk of sequences and its first sequence id."""
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_count = 0
        for pool in batched(
            _tokenize_into_pieces(batches, vocabulary, end_id, limits), POOL_SIZE
        ):
            sequences = bin_pack(
                np.array([(len(piece.ids), 1, piece.loss_tokens) for piece in pool]),
                limits,
            )
            for chunk in batched(sequences, _TOKENS_PER_BATCH // limits.tokens + 1):
                first_id = pool[0].task * _SEQUENCES_PER_TASK + sequence_count
                yield build_batch(
                    [[pool[index] for index in indices] for indices in chunk], first_id
                )
                sequence_count += len(chunk)
        release_memory()

    input_df = examples.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty(F.lit("") if prompt is None else prompt).alias("prompt"),
        text_or_empty("text").alias("text"),
    )
    sorted_df = input_df.sortWithinPartitions(*input_df.columns).withColumn(
        "task", F.spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, schema)


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    encode = None
    end_token = np.array([end_id], np.int32)
    for batch in batches:
        encode = encode or vocabulary.encoder()
        sizes = pc.add(
            pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
        ).to_numpy()
        for rows in (
            batch[row_slice] for row_slice in slice_by_size(sizes, SLICE_BYTES)
        ):
            prompts, texts = np.split(
                as_numpy(encode(pa.concat_arrays([rows["prompt"], rows["text"]]))), 2
            )
            for task, doc_id, prompt, text in zip(
                rows["task"].to_pylist(), rows["doc_id"].to_pylist(), prompts, texts
            ):
                token_ids = np.concatenate([prompt, text, end_token], dtype="<i4")
                for start, stop, loss_tokens in _split_example(
                    len(token_ids), len(prompt), limits
                ):
                    yield _Piece(
                        task,
                        doc_id,
                        start,
                        loss_tokens,
                        len(token_ids),
                        token_ids[start:stop],
                    )


def _split_example(
    tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Split an example into the fewest pieces that fit `limits`, yielding (start, stop, loss token count)."""
    start = 0
    while start < tokens:
        loss_start = max(start, prompt_tokens)
        stop = min(tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop, max(stop - loss_start, 0)
        start = stop


def _build_placement_batch(
    sequences: list[list[_Piece]], first_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for _, doc_id, start, loss_tokens, doc_tokens, token_ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(token_ids),
                    loss_tokens,
                    doc_tokens,
                    sequence_id,
                    offset,
                    token_ids.tobytes(),
                )
            )
            offset += len(token_ids)
    *int_columns, token_ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(token_ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    )


def _build_padded_batch(
    sequences: list[list[_Piece]], first_id: int, tokens: int, pad_id: int
) -> pa.RecordBatch:
    shape = (len(sequences), tokens)
    input_ids = np.full(shape, pad_id, np.int32)
    segment_ids = np.zeros(shape, np.int32)
    loss_mask = np.zeros(shape, bool)
    for row, pieces in enumerate(sequences):
        stop = 0
        for segment_id, piece in enumerate(pieces, 1):
            start, stop = stop, stop + len(piece.ids)
            input_ids[row, start:stop], segment_ids[row, start:stop] = (
                piece.ids,
                segment_id,
            )
            loss_mask[row, stop - piece.loss_tokens : stop] = True
    to_list_array = partial(
        pa.ListArray.from_arrays, np.arange(len(sequences) + 1) * tokens
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "doc_ids": pa.array(
                [[piece.doc_id for piece in pieces] for pieces in sequences],
                pa.list_(pa.int64()),
            ),
            "input_ids": to_list_array(input_ids.ravel()),
            "segment_ids": to_list_array(segment_ids.ravel()),
            "loss_mask": to_list_array(loss_mask.ravel()),
        }
    )
