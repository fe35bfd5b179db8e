"""Compare SimHash fingerprints and connected components with a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from leadloom.llm import queries, simhash
from leadloom.operators.components import connect
from tests.llm.support import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, make_df, records

ALL_BITS = 2**64 - 1


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return sum(
        1 << 63 - position
        for position, bits in enumerate(bit_columns)
        if 2 * bits.count("1") > len(shingles)
    )


def reference_components(fingerprints: dict, max_distance: int) -> dict:
    groups = {key: {key} for key in fingerprints}
    for first, second in combinations(fingerprints, 2):
        if (
            (fingerprints[first] ^ fingerprints[second]) & ALL_BITS
        ).bit_count() <= max_distance and second not in groups[first]:
            groups |= dict.fromkeys(merged := groups[first] | groups[second], merged)
    return {key: min(group) for key, group in groups.items()}


def test_fingerprints_match_reference_for_edge_case_rows(spark):
    fingerprinted = make_edge_case_documents(spark).withColumn(
        "fingerprint", simhash.fingerprint("text", 3)
    )
    for row in records(fingerprinted):
        assert row["fingerprint"] & ALL_BITS == reference_fingerprint(row["text"], 3)


@pytest.mark.parametrize(
    "corpus_size, key_bits", [(0, 12), (10**7, 20), (10**9, 27), (10**11, 32)]
)
def test_blocking_keys_widen_with_corpus_size_without_losing_recall(
    corpus_size, key_bits
):
    masks = simhash.block_masks(corpus_size, 4)
    rng = random.Random(1)
    assert min((mask & ALL_BITS).bit_count() for mask in masks) == key_bits
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize(
    "distance, strip_size", [(4, 1024), (4, 7), (1, 1024), (0, 1024)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, settings, monkeypatch, distance, strip_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "29"})
    monkeypatch.setattr(simhash, "STRIP_SIZE", strip_size)
    monkeypatch.setattr(simhash, "_LINKS_AT_ONCE", 10)
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed = {value - 2**63 for value in fingerprints}
    edges = simhash.find_near_duplicate_edges(
        make_df(spark, "fingerprint BIGINT", zip(signed)), distance
    )
    roots = collect_by_key(connect(edges), "high", "low")
    assert {value: roots.get(value, value) for value in signed} == reference_components(
        dict(zip(signed, signed)), distance
    )


def test_large_near_duplicate_cluster_is_compared_only_with_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "STRIP_SIZE", 32)
    tiles, make_tiles = [], simhash._stray_tiles
    monkeypatch.setattr(
        simhash,
        "_stray_tiles",
        lambda *args: tiles.append(make_tiles(*args)) or tiles[0],
    )
    # Only fingerprint 1000 is a near duplicate of the first outlier. They share just three buckets, all oversized.
    cluster = range(2048)
    near_outlier = 1000 | 1 << 11 | 0b111 << 58
    far_outlier = 0b11111 << 52
    edges = simhash.find_near_duplicate_edges(
        make_df(
            spark, "fingerprint BIGINT", zip([*cluster, near_outlier, far_outlier])
        ),
        4,
    )
    assert collect_by_key(connect(edges), "high", "low") == dict.fromkeys(
        [*cluster[1:], near_outlier], 0
    )
    rows = records(tiles[0])
    assert {row["fingerprint"] for row in rows if not row["settled"]} == {
        near_outlier,
        far_outlier,
    }
    assert sum(row["settled"] for row in rows) == 3 * len(cluster)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    retained_rows = [
        (1, None),
        (3, prose(1)),
        (4, prose(2)),
        (4, prose(3)),
        (None, prose(4)),
        (5, LONG_TEXT),
    ]
    duplicate_rows = [
        (2, " "),
        (3, prose(1)),
        (None, prose(1).upper()),
        (None, prose(4)),
        (6, LONG_TEXT + " and more"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, retained_rows + duplicate_rows)
    )
    assert collect_sorted_tuples(
        simhash.drop_near_duplicates(docs)
    ) == collect_sorted_tuples(
        with_conflicting_columns(make_documents(spark, retained_rows))
    )
    assert collect_sorted_tuples(
        simhash.mark_near_duplicates(docs)
        .filter("NOT kept")
        .select("doc_id", "component_id")
    ) == [
        (2, 1),
        (6, 5),
        (None, 3),
    ]


def test_dedup_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_corpus_components_match_reference(spark, data_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints, 4).items()
    }
    assert (
        collect_by_key(
            queries.near_copies(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
