import random

import numpy as np
import pytest
import xxhash

from changeloom.llm.hamming import find_hamming_edges
from changeloom.llm.queries import find_near_duplicate_documents
from changeloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.builders import collect_multiset, make_df
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    numbered,
    generate_text,
    stored,
    words,
)

ALL_BITS = (1 << 64) - 1


def plain_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def groups(fingerprints, edges):
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@pytest.mark.parametrize(
    ("distance", "task_keys"), [(0, 2048), (2, 2048), (5, 2048), (2, 40)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_keys):
    rng = random.Random(distance)
    unsigned = {0, 3, ALL_BITS}
    for cluster_size in [200, *[2] * 150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(
                range(64), rng.randint(distance // 2, distance // 2 + 1)
            )
            unsigned.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [value - (value >> 63 << 64) for value in unsigned]
    edges = collect_multiset(
        find_hamming_edges(
            make_df(spark, "fingerprint long", zip(fingerprints)), distance, task_keys
        )
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, either_join
):
    long_text = generate_text(random.Random(14), 70_000)
    rows = [
        (3, None),
        (2, " \n"),
        (None, "A b"),
        (5, "a\tB"),
        (5, "a\tB"),
        (6, "É b"),
        (7, "é b"),
    ]
    rows += [
        (9, long_text),
        (8, long_text + " more"),
        (None, "no id"),
        (None, "no id"),
        (3, "id reused"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint root row leads text_hash component_id"
    )
    expected_components = [2, 2, 5, 5, 5, 6, 7, 8, 8, None, None, 3]
    actual = collect_multiset(find_near_duplicates(docs)).elements()
    assert collect_multiset(
        (doc_id, fingerprint & ALL_BITS, component)
        for doc_id, fingerprint, component in actual
    ) == collect_multiset(
        (doc_id, plain_fingerprint(text), component)
        for (doc_id, text), component in zip(rows, expected_components)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated, "doc_id", "text") == collect_multiset(
        rows[i] for i in (1, 3, 5, 6, 8, 9, 11)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(numbered(spark, [])).count() == 0


def test_near_duplicate_report_matches_brute_force(spark, sample, tmp_path):
    texts = [doc["text"] for doc in stored(sample, "documents")]
    texts += [f"{text} and more" for text in texts[:200]]
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = groups(
        fingerprints.values(), brute_force_hamming_pairs(set(fingerprints.values()), 2)
    )
    assert max(map(len, components.values())) > 1
    assert collect_multiset(
        find_near_duplicate_documents(spark, str(tmp_path))
    ) == collect_multiset(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    )
