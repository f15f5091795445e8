import random
import re
from itertools import combinations

import pytest
import xxhash

from entreposto.llm import jobs
from entreposto.llm.pigeonring import link_similar_fingerprints, ring_probes
from entreposto.llm.simhash import near_duplicate_groups
from tests.llm.corpus import generate_random_text, texts
from tests.support import create_df, sort_rows, rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = (2 * bits.count("1") > len(hashes) for bits in zip(*hashes))
    return sum(bit << 63 - position for position, bit in enumerate(majority_bits))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_job_matches_brute_force(spark, data_dir, tmp_path):
    docs = rows(
        jobs.read_table(spark, str(data_dir / "sf0.001"), "documents"), "doc_id", "text"
    )
    docs += [(-1 - doc_id, f"{text} with a new ending") for doc_id, text in docs]
    texts(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert any(
        fingerprints[doc_id] != fingerprints[component_ids[doc_id]]
        for doc_id in fingerprints
    )
    assert rows(jobs.near_duplicates(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("chain_length", [1, 2, 3, 4])
def test_every_near_duplicate_pair_matches_a_probe_within_prefix_thresholds(
    chain_length,
):
    probes = list(ring_probes(0, 3, chain_length))
    for bits in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & prefix).bit_count() <= i
                for i, prefix in enumerate(probe.prefixes)
            )
            for probe in probes
            if not diff_mask & probe.key
        )


@pytest.mark.parametrize(
    ("distance", "chain_length", "bucket_rows"),
    [(3, 3, 1024), (3, 3, 12), (5, 2, 64), (0, 3, 4)],
)
def test_links_yield_same_connected_components_as_brute_force(
    spark, distance, chain_length, bucket_rows
):
    rng = random.Random(distance)
    centroids = [rng.getrandbits(64) for _ in range(20)]
    perturbed = (
        centroid ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for centroid in rng.choices(centroids, [20] + [1] * 19, k=700)
    )
    fingerprints = {value - 2**63: value - 2**63 for value in perturbed}
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))

    links = rows(
        link_similar_fingerprints(fingerprints_df, distance, chain_length, bucket_rows)
    )

    pairs = find_near_duplicate_pairs(fingerprints, distance)
    assert reference_connected_components(
        fingerprints, links
    ) == reference_connected_components(fingerprints, pairs)


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(random.Random(1), 150_000)
    values = [(9, None), (8, ""), (7, " \t\x0b\n"), (1, "One"), (2, "one"), (2, "one")]
    values += [(None, "ONE"), (3, "É two"), (4, "é\u00a0two")]
    values += [(5, long_text), (6, f"{long_text} x")]
    docs = texts(spark, values, "fingerprint", "root", "component_id")
    component_ids = [7, 7, 7, 1, 1, 1, 1, 3, 4, 5, 5]

    actual = rows(near_duplicate_groups(docs))

    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == sort_rows(
        (doc_id, reference_simhash(text), component_id)
        for (doc_id, text), component_id in zip(values, component_ids)
    )
    assert near_duplicate_groups(docs.limit(0)).count() == 0
