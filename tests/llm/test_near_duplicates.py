import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from linernotes.llm import jobs
from linernotes.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, prose, table, with_colliding_columns


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_simhash_components(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    )


def test_sample_components_match_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in table(sample, "documents")}
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_simhash_components(texts)
    ]
    assert collect_tuples(jobs.near_duplicate_components(spark, sample)) == expected


def test_edge_case_texts_and_skewed_group_match_brute_force(spark, no_broadcast):
    base_text = prose(1, 300)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "ONE\r\ntwo",
        "É a b",
        "é a b",
        "a\xa0b\x1fc",
    ]
    texts += (
        [base_text] * 30
        + [f"{base_text} {prose(n, 2)}" for n in range(60)]
        + [prose(2, 800_000)]
    )
    result = group_near_duplicates(
        with_colliding_columns(make_documents_df(spark, texts), "component_id")
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_tuples(result)
    ]
    assert unsigned_rows == reference_simhash_components(dict(enumerate(texts)))


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_splitting_oversized_buckets_preserves_components(spark, max_distance):
    rng = random.Random(max_distance)
    flip_masks = [-(2**63), *(1 << bit for bit in [*range(18), 30, 45, 60])]
    fingerprints = {
        12345678 << 20 ^ sum(rng.sample(flip_masks, rng.randint(1, 9)))
        for _ in range(900)
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = collect_tuples(
        link_fingerprints(fingerprints_df, max_distance, bucket_size=1)
    )
    pairs = combinations(fingerprints, 2)
    reference_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (prose(n, 50) for n in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (7, d),
    ]
    rows += [(3, None), (4, "")]
    docs = with_colliding_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    expected = make_documents_df(spark, [(5, a), (5, b), (None, c), (7, d), (3, None)])
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df) == collect_tuples(
        with_colliding_columns(expected)
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
