"""Load public tokenizer files and encode text with their native libraries."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from leadloom.llm.words import (
    ArrayFunction,
    WordCache,
    as_numpy,
    split_texts,
    flatten_bytes,
)

# Pre-tokenization pattern. Byte-level vocabularies encode each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class Vocabulary:
    """The content of a `.tiktoken`, `.json` (tokenizers) or `.model` (sentencepiece) file.

    The content is serialized with the job, so executors do not need access to the file.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )

    @property
    def version(self) -> str:
        """The name plus a content hash, so that the version changes whenever the file does."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def ranks(self) -> dict[bytes, int]:
        """Parse the token-to-id mapping of a `.tiktoken` file, which must contain all 256 single-byte tokens."""
        lines = map(bytes.split, self.content.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{self.name} is not a byte-level vocabulary")
        return ranks

    def encoder(self) -> ArrayFunction:
        """Return a function that encodes texts as lists of token ids. Special tokens are treated as plain text."""
        loaders = {
            ".tiktoken": _tiktoken_encoder,
            ".json": _tokenizers_encoder,
            ".model": _sentencepiece_encoder,
        }
        return loaders[Path(self.name).suffix](self)


def build_cached_encoder(encode_words: ArrayFunction) -> ArrayFunction:
    """Build a text encoder that encodes each distinct word once. Results are exact for `SPLIT_PATTERN`."""
    cache = WordCache(encode_words)

    def encode(texts: pa.Array) -> pa.Array:
        words = split_texts(texts, _safe_split_points)
        ids = cache(words.values)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    return encode


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries that no `SPLIT_PATTERN` match or lookahead crosses.

    These occur before a space or line feed that follows non-whitespace, and before a comma
    or period that follows a lowercase ASCII letter.
    """
    before, after = data[:-1], data[1:]
    non_space = before > 0x20
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three starting with E1 to E3.
    non_space[1:] &= before[:-1] != 0xC2
    non_space[2:] &= (before[:-2] < 0xE1) | (before[:-2] > 0xE3)
    is_lower = (before >= ord("a")) & (before <= ord("z"))
    return non_space & ((after == ord(" ")) | (after == ord("\n"))) | is_lower & (
        (after == ord(",")) | (after == ord("."))
    )


def _to_string_list(values: pa.Array) -> list[str]:
    return as_numpy(values.cast(pa.string())).tolist()


def _tiktoken_encoder(vocabulary: Vocabulary) -> ArrayFunction:
    ranks = vocabulary.ranks()
    encoding = tiktoken.Encoding(
        vocabulary.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return build_cached_encoder(
        lambda words: pa.array(
            map(encoding.encode_ordinary, _to_string_list(words)), TOKEN_IDS_TYPE
        )
    )


def _sentencepiece_encoder(vocabulary: Vocabulary) -> ArrayFunction:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    return lambda texts: pa.array(
        map(processor.encode, _to_string_list(texts)), TOKEN_IDS_TYPE
    )


def _tokenizers_encoder(vocabulary: Vocabulary) -> ArrayFunction:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not _uses_split_pattern(tokenizer):
        return lambda texts: pa.array(
            map(encode, _to_string_list(texts)), TOKEN_IDS_TYPE
        )

    # Byte-level tokens have one character per byte, so word boundaries can be recovered from token lengths.
    lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: pa.Array) -> pa.Array:
        ids = np.fromiter(
            chain.from_iterable(map(encode, _concat_words(words))), np.int32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(lengths[ids]), flatten_bytes(words)[1], "right"),
            ids,
        )

    return build_cached_encoder(encode_words)


def _concat_words(words: pa.Array) -> Iterator[str]:
    """Concatenate words where pre-tokenization is unaffected. This is faster than encoding them one at a time."""
    data, offsets = flatten_bytes(words)
    boundaries = offsets[1:-1]
    must_split = ~_safe_split_points(data)[boundaries - 1]
    must_split[::_WORDS_PER_CALL] = True
    return (
        str(data[start:stop], "utf-8")
        for start, stop in pairwise([0, *boundaries[must_split], len(data)])
    )


def _uses_split_pattern(tokenizer: tokenizers.Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
