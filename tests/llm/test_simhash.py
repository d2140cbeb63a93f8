from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from afterward.llm import queries, simhash
from afterward.llm.components import connected_components
from afterward.runtime import create_local_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_retained_documents,
    make_corpus_df,
    lower_ascii,
    random_text,
    turn,
    words_of,
)


def reference_fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicates_matches_all_pairs_comparison(spark, corpus_dir):
    documents = [
        (row.doc_id, reference_fingerprint(row.text))
        for row in queries.read(spark, corpus_dir).collect()
    ]
    fingerprints = {fingerprint for _, fingerprint in documents}
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 3)
    )
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in documents
                    if other_fp in components[fp]
                ),
                key=turn,
            ),
        )
        for doc_id, fp in documents
    ]
    assert Counter(collect_rows(queries.near_duplicates(spark, corpus_dir))) == Counter(
        expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_ball_hashing_components_match_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]

    def flip_random_bits(centre):
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )

    unsigned = {
        *centres,
        *map(flip_random_bits, centres),
        *map(flip_random_bits, centres[:3] * 100),
    }
    fingerprints = [value - 2**63 for value in unsigned]
    edges = simhash.build_fingerprint_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), distance
    )
    assert reference_connected_components(
        fingerprints, collect_rows(edges)
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(20)]
        + [(node, 199) for node in range(100, 199)]
        + [(50, 50)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(90)]
    expected = [
        (node, min(component))
        for node, component in reference_connected_components(range(300), edges).items()
        if node != min(component)
    ]
    assert (
        sorted(
            collect_rows(
                connected_components(create_local_df(spark, edges, "a long, b long"))
            )
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    original = random_text(1, 3_000)
    other = random_text(2, 50)
    edited = next(
        text
        for text in (f"{original} {random_text(seed, 10)}" for seed in range(50))
        if 0
        < (reference_fingerprint(text) ^ reference_fingerprint(original)).bit_count()
        <= 3
    )
    documents = [
        (2, original),
        (1, edited),
        (None, original),
        (3, other),
        (3, other),
        (4, None),
        (5, " "),
        (None, "x"),
    ]
    assert_retained_documents(
        simhash.drop_near_duplicates(make_corpus_df(spark, documents)),
        [(1, edited), (3, other), (4, None), (None, "x")],
    )
