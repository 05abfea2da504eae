import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ringtrace.llm import queries
from ringtrace.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from ringtrace.llm.trie_join import Tries, hamming_links
from ringtrace.plans.scratch import save
from ringtrace.plans.settings import ROWS_PER_TASK_CONF
from tests.llm.brute import simhash, connected_components
from tests.support import bag, keyed, settings, collect_tuples

UINT64_MASK = (1 << 64) - 1


def find_pairs_within_hamming_distance(fingerprints, max_bits: int):
    return (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_bits
    )


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by random walks with steps near the Hamming threshold, to cover borderline links."""
    rng = random.Random(seed)
    fingerprints = [0, UINT64_MASK, 1 << 63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted({value - (value >> 63 << 64) for value in fingerprints})


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a b c", "a B\x0bc\td", "É é e f g h", "a b " * 40_000 + "c"],
)
def test_fingerprint_bits_follow_shingle_majority_vote(text):
    assert fingerprint(text.encode(), 4) & UINT64_MASK == simhash(text)


@pytest.mark.parametrize(
    ("max_bits", "lead_blocks"), [(0, 1), (3, 1), (4, 2), (4, 0), (6, 2)]
)
def test_hamming_join_components_match_brute_force(frame, max_bits, lead_blocks):
    fingerprints = generate_clustered_fingerprints(max_bits, 600)
    links = hamming_links(
        save(frame(zip(fingerprints), "fingerprint bigint")), max_bits, lead_blocks
    )
    assert connected_components(
        fingerprints, collect_tuples(links)
    ) == connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, max_bits)
    )


@pytest.mark.parametrize("lead_blocks", [0, 1])
def test_distributed_traversal_of_oversized_nodes_preserves_components(
    spark, frame, lead_blocks
):
    fingerprints = generate_clustered_fingerprints(9, 300)
    with settings(spark, {ROWS_PER_TASK_CONF: "1000"}):
        links = collect_tuples(
            hamming_links(
                save(frame(zip(fingerprints), "fingerprint bigint")), 4, lead_blocks
            )
        )
    assert connected_components(fingerprints, links) == connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )


def test_connects_dense_cluster_without_enumerating_all_links():
    tries = Tries(np.arange(1 << 18, dtype=np.uint64), np.array([0]))
    left_children = tries.child[tries.child > 0]
    assert not tries.connect(left_children, left_children + 1, 4).any()


def test_groups_and_deduplicates_edge_case_rows(documents, cluttered):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (None, None),
        (8, " "),
        (1, "x y"),
        (1, "x y"),
        (1, "z"),
        (None, "w"),
        (5, long_text + " end"),
        (6, long_text),
    ]
    docs = cluttered(documents(rows))
    assert bag(group_near_duplicates(docs).select("doc_id", "component_id")) == Counter(
        [(None, 8), (8, 8), (1, 1), (1, 1), (1, 1), (None, None), (5, 5), (6, 5)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert bag(deduplicated_df.select("doc_id", "text")) == Counter(
        rows[i] for i in (1, 2, 4, 5, 6)
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        group_near_duplicates(documents([])).isEmpty()
        and drop_near_duplicates(documents([])).isEmpty()
    )


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir, given):
    docs = given("documents")
    fingerprints = {doc["doc_id"]: simhash(doc["text"]) for doc in docs}
    links = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 4
    )
    component_ids = connected_components(fingerprints, links)
    assert len(set(component_ids.values())) < len({doc["text"] for doc in docs})
    expected = {
        doc_id: (f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert keyed(queries.near_duplicate_report(spark, corpus_dir)) == expected
