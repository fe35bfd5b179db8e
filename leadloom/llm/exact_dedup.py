"""Exact deduplication: group by a 128-bit content hash, then compare bytes to rule out collisions.

For documents without duplicates, only hashes are shuffled. The rest are compared with the top-ranked
document in their hash group rather than pairwise, so even a text that makes up a third of the corpus
costs one comparison per duplicate, distributed across all tasks.

Null text is treated as empty, and long texts are compared in full. Rows with the same ID and text are
one document and are reported once, though each counts toward `group_size`. Rows that share only an ID,
null or not, are separate documents, and null IDs sort last. Other columns are ignored by
`mark_exact_duplicates` and kept by `drop_exact_duplicates`. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.corpus import identity, filter_by_identity, select_kept_documents
from leadloom.operators.relational import skew_join
from leadloom.session import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"
HASH_BYTES = 16


def remove_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def longest_first(text: Column | str) -> Column:
    """Return a sort key that orders texts by descending length in code points."""
    return -F.coalesce(F.length(text), F.lit(0))


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the content as bytes."""
    return F.unhex(F.sha2(content, 256))


def mark_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    prefer: Sequence[Column] = (),
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each document's `doc_id`, `keep_id` (its canonical document's ID), `group_size`, `kept` and `digest`.

    Among documents with equal `content`, the canonical one sorts first by `prefer` and then by ID, both
    ascending. The first 128 bits of the `digest` are the grouping key.
    """
    decisions = _dedup_decisions(docs, content, prefer, digest)
    return decisions.select(
        "identity.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | str = "text", prefer: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by `content`, returning one row per document that `mark_exact_duplicates` marks as kept."""
    return select_kept_documents(docs, _dedup_decisions(docs, content, prefer, sha256))


def _dedup_decisions(
    docs: DataFrame,
    content: Column | str,
    prefer: Sequence[Column],
    digest: Callable[[Column], Column],
) -> DataFrame:
    content = F.coalesce(content, F.lit("")).cast("binary")
    hash_key = F.substring("digest", 1, HASH_BYTES)
    hashed = materialize(
        docs.select(identity(docs), digest(content).alias("digest")), "hashes"
    ).withColumn("key", hash_key)
    duplicate_keys = materialize(
        hashed.groupBy("key").count().filter("count > 1").select("key"), "shared-hashes"
    )
    unique_docs = hashed.join(duplicate_keys, "key", "anti").selectExpr(
        "identity", "digest", "identity AS keeper", "1L AS rows", "1L AS group_size"
    )

    candidate_ids = materialize(
        hashed.join(duplicate_keys, "key", "semi").select("identity").distinct(),
        "suspects",
    )
    rank = F.struct(
        *(value.alias(f"preference_{i}") for i, value in enumerate(prefer)),
        identity(docs),
    )
    candidates = filter_by_identity(docs, candidate_ids, "semi").select(
        rank.alias("rank"), content.alias("content")
    )
    matched = _resolve_hash_collisions(
        candidates.withColumn("digest", digest(F.col("content"))).withColumn(
            "key", hash_key
        )
    )
    group_sizes = matched.groupBy("keeper").agg(F.count("*").alias("group_size"))
    row_counts = matched.groupBy("identity", "digest", "keeper").agg(
        F.count("*").alias("rows")
    )
    decisions = unique_docs.unionByName(skew_join(row_counts, group_sizes, "keeper"))
    return decisions.withColumn("kept", F.col("identity") == F.col("keeper"))


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Set each row's `keeper` to the identity of the top-ranked row with byte-identical content.

    Rows that differ from the top-ranked row for their hash are collisions and are regrouped in the next iteration.
    """
    pending = materialize(candidates, "bodies")
    resolved = []
    while not resolved or not pending.isEmpty():
        top_ranked = pending.groupBy("key").agg(
            F.min(F.struct("rank", "content")).alias("leader")
        )
        mismatched_content = F.nullif("content", "leader.content").alias("content")
        compared = skew_join(pending, top_ranked, "key").select(
            "key",
            "digest",
            "rank",
            mismatched_content,
            F.col("leader.rank.identity").alias("keeper"),
        )
        compared = materialize(compared, "compared")
        resolved.append(
            compared.filter(F.col("content").isNull()).select(
                "rank.identity", "digest", "keeper"
            )
        )
        pending = compared.filter(F.col("content").isNotNull()).drop("keeper")
    return reduce(DataFrame.union, resolved)
