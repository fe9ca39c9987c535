"""Near-duplicate detection using SimHash fingerprints, joined on Golay codeword indices.

Fingerprints are deduplicated before comparison. Candidates that share an LSH key (see `golay`) are
verified by Hamming distance, in blocks of bounded size. Each task emits a spanning forest of its
matches instead of all matching pairs.

A large cluster of near duplicates creates hot keys that span many blocks. Edges within blocks
already connect most of the cluster, so only fingerprints outside it are compared across blocks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.llm import arrays
from webvane.llm.arrays import Words
from webvane.llm.columns import doc_id, text_bytes, text_hash
from webvane.llm.golay import WORD_BITS, FuzzyKeys
from webvane.operators.graphs import connected_components
from webvane.operators.lookup import Lookup
from webvane.runtime import checkpoint_with_metrics, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 512


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_words`
    forms a single shingle. Null texts and texts with no words have fingerprint zero.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    return arrays.map_arrow_slices(compute, "fingerprint long", text_bytes())[
        "fingerprint"
    ]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only (doc_id, text_hash, fingerprint, group, component_id) for every input row.

    Fingerprints match if their Hamming distance is at most `max_distance`. Rows in the same
    connected component share a `group`, and their minimum `doc_id` is the `component_id`.

    Null texts and texts with no words share fingerprint zero. Rows with the same `doc_id` are
    grouped by their own texts. Rows with a null `doc_id` are matched normally; `component_id` is
    null only if every `doc_id` in the group is null. Texts are never truncated, and empty input
    produces an empty result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise WebvaneError(
            "shingle_words must be positive and max_distance not negative."
        )
    fingerprints_df = stage(
        docs.select(
            doc_id().alias("doc_id"),
            text_hash().alias("text_hash"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("n")
        )
    )
    components_df = find_fingerprint_components(distinct_df, max_distance)
    duplicates_df = stage(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter(F.col("group").isNotNull() | (F.col("n") > 1))
        .select(
            "fingerprint", "least", F.coalesce("group", "fingerprint").alias("group")
        )
    )
    component_id_lookup = Lookup.of(
        duplicates_df.groupBy("group").agg(F.min("least").alias("component_id"))
    )
    fingerprint_lookup = Lookup.of(
        component_id_lookup.join(duplicates_df.drop("least"), "group")
    )
    return fingerprint_lookup.join(fingerprints_df, "fingerprint", "left").select(
        *fingerprints_df.columns,
        F.coalesce("group", "fingerprint").alias("group"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with the columns of `docs`.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by row content, so the
    result does not depend on input order. Identical rows are deduplicated too.
    """

    def build_row_key(hash_col: Column) -> Column:
        fields = doc_id().isNull(), F.coalesce(doc_id(), F.lit(0)), hash_col
        return F.struct(*(field.alias(name) for field, name in zip(fields, join_keys)))

    join_keys = ["unnamed", "doc_id", "text_hash"]
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys_df = groups_df.groupBy("group").agg(
        F.min(build_row_key(F.col("text_hash"))).alias("identity")
    )
    keyed_df = docs.select(
        build_row_key(text_hash()).alias("identity"), F.struct("*").alias("row")
    )
    tie_breaker = (
        F.col("row").withField("text", F.col("row.text").isNull()).cast("string")
    )
    deduped_df = (
        keyed_df.select("identity.*", "row")
        .groupBy(join_keys)
        .agg(F.min_by("row", tie_breaker).alias("row"))
    )
    return deduped_df.join(
        canonical_keys_df.select("identity.*"), join_keys, "left_semi"
    ).select("row.*")


def find_fingerprint_components(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return (fingerprint, group) for each fingerprint with at least one match.

    The input must already be materialized and distinct.
    """

    def find_edges(candidates_df: DataFrame) -> DataFrame:
        blocks_df = candidates_df.groupBy("key", "block").agg(
            F.collect_list("fingerprint").alias("members")
        )
        verify = partial(_verify_candidates, max_distance)
        return (
            blocks_df.select("members")
            .mapInArrow(verify, "one long, other long")
            .distinct()
        )

    collisions_df, max_key_count = checkpoint_with_metrics(
        _find_colliding_keys(fingerprints_df, max_distance), F.max("count"), keep=stage
    )
    intra_block_edges_df = find_edges(
        collisions_df.withColumn("block", _block(F.col("count")))
    )
    components_df = connected_components(intra_block_edges_df).toDF(
        "fingerprint", "group"
    )
    if (max_key_count or 0) <= BLOCK_SIZE:
        return components_df
    cross_block_edges_df = find_edges(
        _build_block_pairs(
            collisions_df.filter(F.col("count") > BLOCK_SIZE), components_df
        )
    )
    return connected_components(cross_block_edges_df.union(components_df)).toDF(
        *components_df.columns
    )


def _find_colliding_keys(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return (key, fingerprint, count) for LSH keys shared by multiple fingerprints."""
    # Longer keys mean more keys per fingerprint, but keep random collisions rare.
    key_bits = max(WORD_BITS, fingerprints_df.count().bit_length() - 4)
    scheme = FuzzyKeys.within(max_distance, key_bits)
    # Each fingerprint explodes into dozens of rows, so default-sized splits would be too large.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    keyed_df = repartitioned_df.mapInArrow(
        partial(_generate_lsh_keys, scheme), "key long, fingerprint long"
    )
    # Count hot keys up front to avoid shuffling all of a key's rows to a single task.
    hot_key_lookup = Lookup.of(
        keyed_df.groupBy("key").count().filter(F.col("count") > BLOCK_SIZE)
    )
    rows_per_block = F.count("*").over(
        Window.partitionBy("key", _block(F.col("count")))
    )
    counts_df = hot_key_lookup.join(keyed_df, "key", "left").withColumn(
        "count", F.coalesce("count", rows_per_block)
    )
    return counts_df.filter(F.col("count") > 1)


def _block(member_count: Column) -> Column:
    return F.pmod(F.xxhash64("key", "fingerprint"), F.ceil(member_count / BLOCK_SIZE))


def _build_block_pairs(hot_keys_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Build all block pairs per key, except those entirely within its largest known component."""
    labeled_df = stage(
        hot_keys_df.join(components_df, "fingerprint", "left").withColumn(
            "group", F.coalesce("group", "fingerprint")
        )
    )
    largest_component_df = (
        labeled_df.groupBy("key", "group")
        .agg(F.count("*").alias("inside"))
        .groupBy("key")
        .agg(F.max(F.struct("inside", "group")).alias("largest"))
    )
    inside_count = F.col("largest.inside")
    is_inside = F.col("group") == F.col("largest.group")
    outside_count = F.col("count") - inside_count
    num_outside_blocks = F.ceil(outside_count / BLOCK_SIZE)
    num_inside_blocks = F.ceil(inside_count / BLOCK_SIZE)
    block_id = F.when(is_inside, num_outside_blocks + _block(inside_count)).otherwise(
        _block(outside_count)
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        num_outside_blocks + F.when(is_inside, 0).otherwise(num_inside_blocks) - 1,
    )
    return (
        Lookup.of(largest_component_df)
        .join(labeled_df, "key")
        .filter(outside_count > 0)
        .select(
            "key",
            "fingerprint",
            block_id.alias("own"),
            F.explode(paired_block_ids).alias("other"),
        )
        .filter(F.col("own") != F.col("other"))
        .withColumn(
            "block",
            F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other"),
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    data, offsets = arrays.to_byte_buffer(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    words = Words.of(arrays.from_byte_buffer(lowercased, offsets))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        arrays.concat_ranges(words.bounds[:-1], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    hash_bytes = arrays.hash_strings(shingles, HASH_SEED).view(np.uint8).reshape(-1, 8)

    # Building a histogram per byte takes one eighth of the work of counting individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    bin_offsets = 256 * arrays.parent_indices(shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    majority_bits = np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
    return {"fingerprint": majority_bits.view(np.int64).ravel()}


def _generate_lsh_keys(
    scheme: FuzzyKeys, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for rows, keys in scheme.of(fingerprints):
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints[rows]})


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.iter_slices(arrays.value_lengths(batch["members"])):
            yield _find_spanning_edges(batch["members"][rows], max_distance)


def _find_spanning_edges(blocks: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each block by increasing offset; return a spanning forest of matches."""
    members = blocks.flatten().to_numpy()
    sizes = arrays.value_lengths(blocks)
    fingerprints, nodes = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(fingerprints))
    num_remaining = np.repeat(sizes - 1, sizes) - arrays.concat_ranges(0, sizes)
    positions = np.flatnonzero(num_remaining)
    offset = 1
    while len(positions):
        matches = positions[
            np.bitwise_count(bits[positions] ^ bits[positions + offset]) <= max_distance
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        positions = positions[num_remaining[positions] > offset]
        offset = offset + 1
    child_nodes = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"one": fingerprints[roots[child_nodes]], "other": fingerprints[child_nodes]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges with union-find and return each node's root, the smallest node in its component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
