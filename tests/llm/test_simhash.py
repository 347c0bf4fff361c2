import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from blotter.llm import simhash
from blotter.llm.components import connected_components
from blotter.llm.hamming import find_close_pairs, find_spanning_edges
from blotter.operators.bounded import create_local_df
from tests.llm.corpus import documents, sort_rows, prose

BASE_TEXT = prose(1, 900)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \n",
            "One two",
            "ONE\ttwo",
            "É a b c d",
            "é a b c d",
            prose(2, 70_000),
            prose(3, 50),
        ]
    ),
    *[(100 + number, f"{BASE_TEXT} {prose(number, number)}") for number in range(40)],
    *[(7000, prose(4, 30))] * 3,
    (7000, prose(5, 30)),
    (None, BASE_TEXT),
    *[(None, prose(6, 30))] * 2,
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def reference_clusters(fingerprints, max_distance):
    close_pairs = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, close_pairs)


def make_clustered_fingerprints(seed, n_centres, cluster_size, max_flips):
    rng = Random(seed)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(n_centres)]]
    flips = [
        rng.sample(range(64), rng.randint(0, max_flips))
        for _ in range(cluster_size * len(centres))
    ]
    return sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips}
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    clusters = reference_clusters(fingerprints, 4)
    first_doc_ids = {}
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        first_doc_ids.setdefault(clusters[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, first_doc_ids[clusters[fingerprint]])
        for (doc_id, _), fingerprint in zip(ROWS, fingerprints)
    ], first_doc_ids


def test_components_match_brute_force(spark, expected):
    actual = simhash.simhash_components(documents(spark, ROWS)).collect()
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == sort_rows(expected[0])


def test_deduplication_keeps_one_row_per_component(spark, expected):
    docs_df = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and set(actual) <= set(
        docs_df.collect()
    )
    assert sort_rows([row.doc_id] for row in actual) == sort_rows(
        zip(expected[1].values())
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_finds_each_close_pair_once_per_group(budget):
    groups = [
        make_clustered_fingerprints(1, 3, 60, 7),
        [5],
        make_clustered_fingerprints(2, 0, 40, 3),
    ]
    keys = sum(groups, [])
    offsets = np.cumsum([0, *map(len, groups)])
    actual = [
        sorted(pair)
        for batch in find_close_pairs(np.array(keys, np.uint64), offsets, budget)
        for pair in zip(*batch)
    ]
    pairs = [
        pair
        for start, end in zip(offsets, offsets[1:])
        for pair in combinations(range(start, end), 2)
    ]
    assert sorted(actual) == [
        [a, b] for a, b in pairs if (keys[a] ^ keys[b]).bit_count() <= budget
    ]


@pytest.mark.parametrize("node_leaves", [10_000, 25], ids=["in_tasks", "crowded"])
def test_spanning_edges_preserve_connected_components(spark, node_leaves):
    fingerprints = [
        value - 2**63 for value in make_clustered_fingerprints(3, 2, 250, 8)
    ]
    edges = find_spanning_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), 4, node_leaves
    ).collect()
    assert reference_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, 4
    )


def test_connected_components_handles_paths_stars_and_cycles(spark):
    edges = [
        *zip(range(40), range(1, 41)),
        *[(900, leaf) for leaf in range(100, 160)],
        (-5, 77),
        (77, -5),
        (8, 8),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
