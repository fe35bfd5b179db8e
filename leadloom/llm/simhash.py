"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

If two fingerprints differ in at most d bits and are split into d + k blocks, at least k blocks match.
Each distinct fingerprint is therefore bucketed by every combination of k blocks, and candidate pairs
within a bucket are verified by Hamming distance, with no false negatives. More blocks make longer
blocking keys, so k grows with the corpus to keep buckets small; it never changes the result.

Exact duplicates share a fingerprint, which is processed once. A bucket skewed by many near-duplicates
is split into strips (sub-buckets), once in sorted order and once by hash, and the edges within the strips
already connect nearly all of it. Only the strays (members outside the largest connected component) are
then compared with the whole bucket, since more edges inside that component would be redundant. Each
task emits only the edges needed for connectivity, never all pairs.

A null or blank text has fingerprint zero and is matched like any other. Long texts are not truncated.
Rows with the same id and text are one document, reported once; other rows that share an id or have a
null id are separate documents, and null ids sort last. Other columns are ignored by
`mark_near_duplicates` and preserved by `drop_near_duplicates`. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.corpus import identity, select_kept_documents
from leadloom.llm.words import as_numpy, map_texts
from leadloom.operators.components import (
    EDGE_SCHEMA,
    merge_stars,
    compute_star_edges,
    rebatch_by_key,
)
from leadloom.operators.relational import skew_join
from leadloom.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Blocking keys are sized so that at most about this many unrelated fingerprints share a bucket.
CHANCE_BUCKET_SIZE = 64

# Larger buckets are treated as skewed and split into strips of about this size. A tile is a pair of strips.
STRIP_SIZE = 1024

_SHINGLES_PER_BATCH = 1 << 16
_LINKS_AT_ONCE = 1 << 20


def fingerprint(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a BIGINT.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles. Words are split
    on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_size` words forms
    a single shingle. Every occurrence of a repeated shingle is counted.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(data, shingle_size)
                for data in as_numpy(texts.cast(pa.binary()))
            ],
            pa.int64(),
        )

    return map_texts(text, "BIGINT", lambda: hash_batch)


def mark_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint`, `component_id` and `kept` flag.

    `component_id` is the smallest `doc_id` reachable through edges of Hamming distance at most `max_distance`.
    """
    decisions = _dedup_decisions(docs, shingle_size, max_distance)
    return decisions.select(
        "identity.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, one per connected component."""
    return select_kept_documents(
        docs, _dedup_decisions(docs, shingle_size, max_distance)
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one."""
    if not 0 <= max_distance <= BITS // 8:
        raise ValueError(f"max_distance must be from 0 to {BITS // 8} bits")
    blocks_per_key = 1
    while (
        num_fingerprints >> BITS * blocks_per_key // (max_distance + blocks_per_key)
        > CHANCE_BUCKET_SIZE
    ):
        blocks_per_key += 1
    num_blocks = max_distance + blocks_per_key
    blocks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (`high`, `low`) edges between distinct fingerprints with the same connectivity as all matching pairs."""
    masks = F.lit(block_masks(fingerprints.count(), max_distance)).cast("ARRAY<BIGINT>")
    bucketed = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    # Hash collisions between buckets only cause extra comparisons.
    bucketed = bucketed.select(
        "fingerprint", F.xxhash64("mask", F.expr("fingerprint & mask")).alias("bucket")
    )
    bucketed = bucketed.withColumn("settled", F.lit(False))
    num_strips = F.ceil(F.count("*") / STRIP_SIZE).alias("strips")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(num_strips).filter("strips > 1"),
        "crowded-buckets",
    )
    if skewed_buckets.isEmpty():
        return _find_bucket_edges(_partition_by_bucket(bucketed), max_distance)

    members = materialize(bucketed.join(skewed_buckets, "bucket", "semi"), "crowds")
    strip_id = F.expr(f"monotonically_increasing_id() DIV {STRIP_SIZE}")
    sorted_strips = members.orderBy("bucket", "fingerprint").withColumn(
        "bucket", strip_id
    )
    # Non-skewed buckets have a null `strips` after the left join, so salting does not split them.
    salted_bucket = F.xxhash64(
        "bucket", F.pmod(F.xxhash64("bucket", "fingerprint"), "strips")
    )
    salted_strips = _partition_by_bucket(
        bucketed.join(skewed_buckets, "bucket", "left")
        .withColumn("bucket", salted_bucket)
        .drop("strips")
    )
    star_edges = merge_stars(
        _find_bucket_edges(sorted_strips, max_distance).union(
            _find_bucket_edges(salted_strips, max_distance)
        )
    )
    return star_edges.union(
        _find_bucket_edges(
            _partition_by_bucket(_stray_tiles(members, star_edges)), max_distance
        )
    )


def _simhash(data: bytes, shingle_size: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    bit_votes = np.zeros(BITS, np.int64)
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(digests)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _dedup_decisions(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    hashed = docs.select(
        identity(docs), fingerprint("text", shingle_size).alias("fingerprint")
    )
    hashed = materialize(
        hashed.groupBy("identity", "fingerprint").agg(F.count("*").alias("rows")),
        "simhashes",
    )
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "fingerprints",
    )

    with_roots = _with_component_root(
        fingerprints, merge_stars(find_near_duplicate_edges(fingerprints, max_distance))
    )
    canonical_docs = skew_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("keeper")),
        "root",
    )
    decisions = skew_join(
        hashed, canonical_docs.select("fingerprint", "keeper"), "fingerprint"
    )
    return decisions.withColumn("kept", F.col("identity") == F.col("keeper"))


def _with_component_root(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add a `root` column with the smallest fingerprint in each row's connected component."""
    roots = star_edges.selectExpr("high AS fingerprint", "low AS root")
    return df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _stray_tiles(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Split buckets into tiles so that each stray shares a tile with every other member of its bucket.

    Members of a bucket's largest component are marked `settled`. The rest are strays, assigned to the first strips.
    """
    with_roots = _with_component_root(members, star_edges)
    component_sizes = with_roots.groupBy("bucket", "root").count()
    tile_plans = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main_root"),
        F.ceil(F.max("count") / STRIP_SIZE).alias("main_strips"),
        F.ceil((F.sum("count") - F.max("count")) / STRIP_SIZE).alias("stray_strips"),
    )
    with_plans = with_roots.join(
        materialize(tile_plans.filter("stray_strips > 0"), "tile-plans"), "bucket"
    )

    in_main_component = F.col("root") == F.col("main_root")
    salt = F.xxhash64("fingerprint")
    stray_strips = F.col("stray_strips")
    main_strips = F.col("main_strips")
    strip_id = F.when(
        in_main_component, stray_strips + F.pmod(salt, main_strips)
    ).otherwise(F.pmod(salt, stray_strips))
    other_strip_ids = F.sequence(
        F.lit(0),
        F.when(in_main_component, stray_strips).otherwise(stray_strips + main_strips)
        - 1,
    )
    tile_id = F.xxhash64(
        "bucket", F.least(strip_id, "other"), F.greatest(strip_id, "other")
    )
    replicated = with_plans.withColumn("other", F.explode(other_strip_ids))
    return replicated.select(
        "fingerprint", tile_id.alias("bucket"), in_main_component.alias("settled")
    )


def _partition_by_bucket(df: DataFrame) -> DataFrame:
    return df.repartition("bucket").sortWithinPartitions("bucket", "settled")


def _find_bucket_edges(df: DataFrame, max_distance: int) -> DataFrame:
    """Find edges within each bucket. Partitions must be sorted by `bucket`, with each bucket's `settled` rows last."""
    return df.mapInArrow(
        lambda batches: (
            _verify_candidates(batch, max_distance)
            for batch in rebatch_by_key(batches, "bucket")
        ),
        EDGE_SCHEMA,
    )


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each non-`settled` row with all later rows in its bucket, and return the matches as star edges."""
    fingerprints = batch["fingerprint"].to_numpy()
    buckets = batch["bucket"].to_numpy()
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    indices = np.flatnonzero(~as_numpy(batch["settled"]))
    offset = 1
    edges = [np.empty((2, 0), np.int64)]
    num_pending = 0
    while (indices := indices[indices + offset < bucket_ends[indices]]).size:
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[offset:][indices]).view(np.uint64)
            )
            <= max_distance
        ]
        edges.append(np.stack([fingerprints[matches], fingerprints[matches + offset]]))
        if (num_pending := num_pending + len(matches)) > _LINKS_AT_ONCE:
            edges = [compute_star_edges(np.hstack(edges))]
            num_pending = 0
        offset += 1
    high, low = compute_star_edges(np.hstack(edges))
    return pa.record_batch({"high": high, "low": low})
