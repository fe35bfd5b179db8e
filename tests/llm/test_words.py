"""Test batch slicing, word splitting, the word cache and the encoders built on them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import recipe
from leadloom.llm.corpus import sample
from leadloom.llm.vocabularies import Vocabulary
from leadloom.llm.words import (
    WordCache,
    Words,
    split_texts,
    normalize_words,
    slice_by_size,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_encoding,
    load_reference_tokenizer,
    collect_sorted_tuples,
)

TRICKY_PARTS = [
    "a",
    "Z",
    "é",
    "ß",
    "7",
    "'s",
    "'",
    ",",
    ".",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "商",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TRICKY_PARTS), max_size=12).map("".join), max_size=6
)


def test_slices_cover_all_items_and_end_after_oversized_item():
    assert list(slice_by_size(np.array([3, 3, 0, 50, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.array([], int), 5)) == []


def test_split_texts_preserves_bytes_and_row_boundaries():
    texts = pa.array(["skipped", "a b", "", " c", ""])[1:]
    assert split_texts(texts, lambda data: data[1:] == ord(" ")).to_pylist() == [
        [b"a", b" b"],
        [],
        [b" c"],
        [],
    ]


def test_counts_normalized_words_per_text():
    words = Words.split(pa.array([" The the,\n«THE» end", "", "end"]))
    terms = words.renamed(normalize_words(words.vocabulary))
    term_counts = [
        (text_idx, terms.vocabulary[term_id].as_py(), count)
        for text_idx, term_id, count in zip(*terms.frequencies())
    ]
    assert term_counts == [(0, "the", 3), (0, "end", 1), (2, "end", 1)]
    assert words.total().tolist() == [4, 0, 1]


def test_cache_computes_each_word_once_until_limit_is_exceeded():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, limit=2)
    for words in ([b"a", b"bb", b"a"], [], [b"bb", b"ccc"], [b"bb"]):
        assert cache(pa.array(words, pa.binary())).to_pylist() == list(map(len, words))
    assert cache_misses == [b"a", b"bb", b"ccc", b"bb"]


@pytest.mark.parametrize("name", [recipe.BYTE_BPE_RANKS, recipe.BYTE_BPE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    encode = Vocabulary.read(name).encoder()
    reference_encoding = load_reference_encoding()

    @given(TRICKY_TEXTS)
    @settings(max_examples=300, deadline=None)
    def assert_encodings_match(texts):
        assert encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encoding.encode_ordinary, texts)
        )

    assert_encodings_match()


def test_other_tokenizer_types_encode_full_texts():
    texts = EDGE_CASE_TEXTS[1:-1]
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.content
    ).encode(texts)
    assert vocabulary.encoder()(pa.array(texts)).to_pylist() == expected
    expected = load_reference_tokenizer("word_bpe_49k.json").encode_batch(
        texts, add_special_tokens=False
    )
    assert Vocabulary.read("word_bpe_49k.json").encoder()(
        pa.array(texts)
    ).to_pylist() == [encoding.ids for encoding in expected]


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError, match="not a byte-level"):
        Vocabulary("partial.tiktoken", b"YQ== 0\n").ranks()


def test_sample_is_independent_of_partitioning_and_duplicates(spark):
    docs = make_documents(spark, map(str, range(2000)))
    sampled = collect_sorted_tuples(sample(docs, 0.1))
    assert 150 < len(sampled) < 250 and sampled == collect_sorted_tuples(
        sample(docs.union(docs).repartition(5), 0.1)
    )
