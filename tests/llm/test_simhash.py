"""Compare SimHash near-duplicate groups with a brute-force, all-pairs reference."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, make_edge_case_documents
from tests.tables import make_df
from webvane.llm import golay, simhash
from webvane.runtime import session_settings


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_components(fingerprints, max_distance: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance),
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value: int, bits) -> int:
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def test_groups_match_brute_force_on_edge_cases(spark, without_broadcasts):
    rows = make_edge_case_documents()
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = find_hamming_components([value for _, value in fingerprints])
    assert max(map(len, components.values())) > 1

    def get_min_doc_id(value: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in fingerprints
            if other in components[value] and doc_id is not None
        ]
        return min(ids, default=None)

    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint, row.component_id) for row in actual
    ) == Counter(
        (doc_id, to_signed_int64(value), get_min_doc_id(value))
        for doc_id, value in fingerprints
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b", "y"),
        (3, "a b", "x"),
        (3, "a b", "x"),
        (4, "A  b", "w"),
        (None, "a b", "v"),
    ]
    rows += [(None, "c", "u"), (None, "c", "u"), (None, "d", None), (3, "e", "t")]
    rows += [(8, "", "s"), (7, None, "r")]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, rows, "doc_id long, text string, row string")
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [
            (3, "a b", "x"),
            (None, "c", "u"),
            (None, "d", None),
            (3, "e", "t"),
            (7, None, "r"),
        ]
    )


def test_splitting_hot_keys_into_blocks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 8)
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        flip_bits(base_fingerprint, rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(500)
    }
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    component_rows = simhash.find_fingerprint_components(fingerprints_df, 4).collect()
    assert find_components(fingerprints, component_rows) == find_hamming_components(
        fingerprints
    )


def test_hot_key_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 8)
    # These fingerprints differ only in their high bits, so they share all keys built from the low bits.
    fingerprints_df = spark.range(1000).select(
        F.shiftleft("id", 54).alias("fingerprint")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hot_keys_df = simhash._find_colliding_keys(fingerprints_df, 4).filter(
            F.col("count") == 1000
        )
        partition_counts = (
            hot_keys_df.groupBy("key", F.spark_partition_id()).count().collect()
        )
    assert partition_counts and max(row["count"] for row in partition_counts) < 1000 / 3


def test_golay_code_corrects_up_to_three_bit_errors():
    rng = random.Random(4)
    codeword = golay.GENERATOR_POLYNOMIAL << 5 ^ golay.GENERATOR_POLYNOMIAL
    noisy_words = [
        flip_bits(codeword, rng.sample(range(23), rng.randint(0, 3)))
        for _ in range(500)
    ]
    assert set(golay.decode(np.array(noisy_words))) == {codeword >> golay.CHECK_BITS}


@pytest.mark.parametrize(
    "distance, key_bits", [(0, 23), (3, 23), (4, 23), (4, 30), (6, 23)]
)
def test_close_fingerprints_share_a_key_for_any_error_distribution(distance, key_bits):
    rng = random.Random(5)
    offsets = np.cumsum([0, *golay.SEGMENT_BITS]).tolist()
    originals, perturbed = [], []
    for error_segments in list(combinations_with_replacement(range(5), distance)) * 30:
        bits = [
            rng.sample(range(offsets[s], offsets[s + 1]), error_segments.count(s))
            for s in range(5)
        ]
        originals.append(to_signed_int64(rng.getrandbits(64)))
        perturbed.append(flip_bits(originals[-1], sum(bits, [])))
    scheme = golay.FuzzyKeys.within(distance, key_bits)

    def compute_keys(fingerprints: list[int]) -> set:
        return {
            pair for table in scheme.of(np.array(fingerprints)) for pair in zip(*table)
        }

    assert {row for row, _ in compute_keys(originals) & compute_keys(perturbed)} == set(
        range(len(originals))
    )
