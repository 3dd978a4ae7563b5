import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pacemark.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_simhash_groups,
)
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_documents,
    generate_documents,
    generate_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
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
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_near_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return [
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(2, 4096), (2, 40), (2, 1), (3, 40), (1, 40), (0, 40)]
)
def test_index_produces_same_components_as_brute_force(spark, distance, cell_rows):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(1500):
        base = rng.choice(
            [fingerprints[2], rng.choice(fingerprints), rng.choice(fingerprints)]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, distance, cell_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_grouping_and_deduplication_match_reference_implementation(spark):
    words = generate_text(2500, 77).split(" ")
    near_duplicates = [
        (500 + n, " ".join([*words[: 9 * n], "Edited", *words[9 * n + 1 :]]), "a")
        for n in range(15)
    ]
    docs = (
        generate_documents(60)
        + near_duplicates
        + generate_edge_case_documents()
        + [(600, "ONE", "a"), (601, "\tone\n", "a")]
    )
    fingerprints = [signed(reference_simhash(text)) for _, text, _ in docs]
    components = reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, 2)
    )
    doc_components = [
        (doc[0], components[value])
        for doc, value in zip(docs, fingerprints, strict=True)
        if doc[0] is not None
    ]
    min_doc_ids = dict.fromkeys(components.values()) | {
        component: doc_id for doc_id, component in sorted(doc_components, reverse=True)
    }
    assert len(min_doc_ids) < len(set(fingerprints))

    docs_df = create_df(spark, docs)
    expected = [
        (doc[0], value, min_doc_ids[components[value]])
        for doc, value in zip(docs, fingerprints, strict=True)
    ]
    assert to_multiset(find_simhash_groups(docs_df)) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(
        (components[signed(reference_simhash(row.text))], row.doc_id)
        for row in deduplicated_df.collect()
    ) == to_multiset(min_doc_ids.items())


def test_empty_input_produces_no_groups(spark):
    assert find_simhash_groups(create_df(spark, [])).collect() == []
