"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stationflow.llm import plans, simhash
from stationflow.llm.simhash import (
    SearchConfig,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_edges,
)
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, group_by_key


def _reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def _cluster_by_brute_force(fingerprints, max_distance=3):
    return _connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def reference_simhash_groups(rows):
    """Return each row's document ID, its fingerprint and the minimum document ID in its group."""
    fingerprints = [_reference_simhash(text) for _, text in rows]
    cluster_labels = _cluster_by_brute_force(fingerprints)
    ids_by_cluster = group_by_key(
        (cluster_labels[fp], doc_id) for fp, (doc_id, _) in zip(fingerprints, rows)
    )
    return [
        (doc_id, f"{fp:016x}", min(ids_by_cluster[cluster_labels[fp]], key=rank))
        for fp, (doc_id, _) in zip(fingerprints, rows)
    ]


def test_groups_match_reference_on_sample_edge_case_and_near_duplicate_documents(
    spark, small_dir, tmp_path
):
    near_duplicates = [
        (20_000 + i, f"{generate_text('base', 600)} {generate_text(i, i % 9)}")
        for i in range(150)
    ]
    rows = (
        read_rows(small_dir, "documents", "doc_id", "text")
        + make_edge_case_rows()
        + near_duplicates
        + [(None, "all alone")]
    )
    result = plans.simhash_groups(
        spark,
        write_corpus(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    assert_same_rows(result, reference_simhash_groups(rows))


@pytest.mark.parametrize(
    "ring",
    [
        SearchConfig(),
        SearchConfig(3, 8, 7),
        SearchConfig(3, 4, 3),
        SearchConfig(2, 5, 4),
        SearchConfig(0, 1, 1),
    ],
)
def test_pairs_within_max_hamming_distance_share_bucket_and_pass_chain_filter(ring):
    bit_flips = (
        bits
        for count in range(ring.max_distance + 1)
        for bits in combinations(range(64), count)
    )
    xor_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    assert (
        ((xor_masks[:, None] & np.array(ring.bucket_masks(), np.uint64)) == 0)
        .any(axis=1)
        .all()
    )
    assert ring.has_viable_chain(xor_masks).all()


def test_chain_filter_prunes_false_positives_from_single_segment_matches():
    xor_masks = np.random.default_rng(10).integers(0, 2**56, 10_000, np.uint64)
    assert SearchConfig(chain=1).has_viable_chain(xor_masks).all()
    assert SearchConfig().has_viable_chain(xor_masks).mean() < 0.001


@pytest.mark.parametrize(
    "ring, bucket_rows",
    [(SearchConfig(), 1_024), (SearchConfig(), 16), (SearchConfig(5, 8, 4), 50)],
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, ring, bucket_rows
):
    rng = random.Random(10)
    fingerprints = [0, 2**64 - 1]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample([*range(20), 63], rng.randint(2, 7)))
        )
    signed = np.array(list(set(fingerprints)), np.uint64).view(np.int64).tolist()
    edges = near_duplicate_edges(
        create_df(spark, "fingerprint bigint", [(value,) for value in signed]),
        ring,
        bucket_rows,
    ).collect()
    unsigned_edges = [
        (src % 2**simhash.BITS, dst % 2**simhash.BITS) for src, dst in edges
    ]
    assert _connected_components(
        fingerprints, unsigned_edges
    ) == _cluster_by_brute_force(fingerprints, ring.max_distance)


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text("base", 900)
    rows = [
        (3, text),
        (2, text.upper()),
        (2, text.upper()),
        (2, f" {text}"),
        (None, text),
    ]
    rows += [(5, None), (6, ""), (None, "x")]
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((row.doc_id for row in deduped_rows), key=rank) == [
        2,
        5,
        None,
    ] and set(map(tuple, deduped_rows)) <= set(rows)


def test_handles_edge_case_tables_and_rejects_invalid_config(spark):
    assert_handles_extra_columns_and_empty_input(
        spark, group_near_duplicates, keeps_columns=False
    )
    assert_handles_extra_columns_and_empty_input(spark, drop_near_duplicates)
    with pytest.raises(ValueError, match="segments"):
        SearchConfig(max_distance=8).bucket_masks()
