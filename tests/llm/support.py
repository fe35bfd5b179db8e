"""Synthetic documents, edge-case rows that every operator must handle, and reference tokenizers."""

import random
from collections import defaultdict

import tiktoken
import tokenizers
from pyspark.sql import functions as F

from leadloom.llm import recipe
from leadloom.llm.conversations import MESSAGES_TYPE
from leadloom.llm.corpus import DOCUMENT_SCHEMA
from leadloom.llm.vocabularies import SPLIT_PATTERN, Vocabulary
from tests.support import make_df

SYLLABLES = {
    "aa": "ta ri mo ne ka su lo pe".split(),
    "bb": "sch ung ver ö ein keit zu ach".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "identity row rows kept keeper key digest content rank count fingerprint bucket score margin features values "
    "label prediction rawPrediction probability weight votes language part spans found term start length ids task "
    "prompt tokens documents tokenizer fold family words toxic length_before _hash number entities terms revealing "
    "path chars node parent depth shard figures position feature place piece numbered size goes_on turns_before"
).split()


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


LONG_TEXT = prose(0, 150_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 345 !!",
    "He said: \"don't, I'll go.\"  \n\n  Then\tleft .\r\n",
    "İstanbul ΣΟΦΟΣ straße é 👍🏽 商事の会議です。 ٣٤",
    "a\xa0 b  c　\nd\x85 e\x1c f\x00 g ",
    "<|endoftext|>",
    "a" * 3001,
    LONG_TEXT,
]


def make_documents(spark, rows):
    """Build a documents DataFrame from texts (assigned ids from 0) or from `(doc_id, text, ...)` tuples."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ],
    )


def make_conversations(spark, rows):
    """Build a conversations DataFrame from `(conv_id, [(role, text), ...])` pairs."""
    return make_df(spark, f"conv_id BIGINT, messages {MESSAGES_TYPE}", rows)


def reference_trie(rows) -> dict[tuple, dict]:
    """Compute statistics for every message prefix in `(conv_id, messages)` pairs by listing its conversations."""
    convs_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    nodes = {}
    for conv_id, messages in rows:
        for depth in range(len(messages) + 1):
            convs_by_prefix[tuple(messages[:depth])].append((conv_id, len(messages)))
    min_conv_ids = {
        prefix: min(
            (conv_id for conv_id, _ in convs if conv_id is not None), default=None
        )
        for prefix, convs in convs_by_prefix.items()
    }
    for prefix in sorted(convs_by_prefix, key=len, reverse=True):
        convs, children = convs_by_prefix[prefix], children_by_prefix[prefix]
        saved_chars = (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
        nodes[prefix] = {
            "conv_id": min_conv_ids[prefix],
            "depth": len(prefix),
            "parent_conv_id": min_conv_ids[prefix[:-1]] if prefix else None,
            "n_convs": len(convs),
            "n_children": len(children),
            "n_leaves": sum(child["n_leaves"] for child in children) or 1,
            "saved_chars": saved_chars
            + sum(child["saved_chars"] for child in children),
            "ends": sorted(
                conv_id
                for conv_id, length in convs
                if length == len(prefix) and conv_id is not None
            ),
        }
        children_by_prefix[prefix[:-1]].append(nodes[prefix])
    return nodes


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def make_edge_case_documents(spark):
    """Build documents from `EDGE_CASE_TEXTS`, a duplicate of id 3 and a null-id row, all with conflicting columns."""
    return with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
        )
    )


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def load_reference_encoding(name: str = recipe.BYTE_BPE_RANKS) -> tiktoken.Encoding:
    """Load a rank file as a `tiktoken` encoding."""
    ranks = Vocabulary.read(name).ranks()
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_tokenizer(
    name: str = recipe.BYTE_BPE_TOKENIZER,
) -> tokenizers.Tokenizer:
    """Load a tokenizer file with the `tokenizers` library."""
    tokenizer = tokenizers.Tokenizer.from_buffer(Vocabulary.read(name).content)
    tokenizer.encode_special_tokens = True
    return tokenizer
