"""Sentence encoders: an interface for user-supplied models, and an offline encoder that needs no download."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.functions.vectors import DIMENSIONS, normalize

EncodeFunction = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class Encoder:
    """A sentence embedding model.

    name: stored with each vector so that an index can detect stale rows.
    load: called once per task; returns a function that maps a list of texts to one vector per text.
        For example, `lambda: SentenceTransformer(name).encode`.
    batch_size: number of texts passed to that function per call.
    """

    name: str
    load: Callable[[], EncodeFunction]
    dimensions: int = DIMENSIONS
    batch_size: int = 64

    def vectorizer(self) -> Callable[[pa.Array], np.ndarray]:
        """Load the model and return a function that maps an Arrow column of texts to unit vectors."""
        encode = self.load()

        def vectorize(texts: pa.Array) -> np.ndarray:
            vectors = np.empty((len(texts), self.dimensions))
            for start in range(0, len(texts), self.batch_size):
                vectors[start : start + self.batch_size] = encode(
                    texts.slice(start, self.batch_size).to_pylist()
                )
            return normalize(vectors)

        return vectorize


class _WordCharacters(dict):
    """A `str.translate` table that keeps letters and decimal digits and maps everything else to a space."""

    def __missing__(self, code_point: int) -> int:
        character = chr(code_point)
        self[code_point] = (
            code_point if character.isalpha() or character.isdecimal() else ord(" ")
        )
        return self[code_point]


def hashed_word_counts(texts: list[str]) -> np.ndarray:
    """Count each text's lowercased words in 384 MD5 hash buckets.

    This is feature hashing (Weinberger et al., 2009). It measures word overlap, not semantic similarity.
    """
    word_characters = _WordCharacters()
    word_lists = pc.split_pattern(
        pa.array([text.lower().translate(word_characters) for text in texts], "string"),
        " ",
    )
    words = word_lists.flatten().dictionary_encode()
    # Consecutive separators produce empty strings. These go to an extra bucket, which is then dropped.
    buckets = [
        (
            int(hashlib.md5(word.encode(), usedforsecurity=False).hexdigest()[:8], 16)
            % DIMENSIONS
            if word
            else DIMENSIONS
        )
        for word in words.dictionary.to_pylist()
    ]
    width = DIMENSIONS + 1
    flat_idx = (
        pc.list_parent_indices(word_lists).to_numpy() * width
        + np.array(buckets, int)[words.indices.to_numpy()]
    )
    return np.bincount(flat_idx, minlength=len(texts) * width).reshape(-1, width)[
        :, :DIMENSIONS
    ]


HASHED_WORDS = Encoder("hashed-words", lambda: hashed_word_counts, batch_size=2048)
