"""Shared Spark job for substring and suffix dedup: find windows that occur in an earlier document.

1. Sample the anchors to pick splitters. Each splitter ends in a tie-breaker, so a hot anchor can
   span multiple buckets and all buckets are roughly the same size.
2. Range-partition the excerpts into buckets by anchor, shuffling each excerpt once.
3. Within each bucket, use a `Matcher` to group equal windows and find their earliest document.
4. Only a bucket's first and last anchor can continue into adjacent buckets. Compare their unmatched
   windows across bucket boundaries in a small aggregation.

Windows are compared by content, not by hash, and pairs of occurrences are never materialized.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.llm import arrays
from webvane.llm.columns import doc_id, indices, text_bytes, text_hash, temp_column_name
from webvane.llm.excerpts import BLOCK_SCHEMA, Excerpts
from webvane.operators.salting import salted_join
from webvane.runtime import checkpoint_with_metrics, eager_shuffle_cleanup, stage

BUCKET_SIZE = 200_000
PASSES = 2

# Caps the number of splitters, which are sent to every task. Beyond this, buckets grow instead.
MAX_BUCKETS = 2**20
MAX_TASKS = 2**15
SAMPLES_PER_BUCKET = 64
# A sampled chunk must contain many windows, whether they are measured in bytes or words.
CHUNK_BYTES_PER_UNIT = 100
ANCHORS_PER_SAMPLE = 128
BUFFER_BYTES = 16 * 2**20
DEDUP_CACHE_ROWS = 100_000
_MATCH_SCHEMA = "doc_id long, text_hash long, span long, unsettled binary"


class Matcher(Protocol):
    """Strategy for defining windows, selecting anchors and matching windows within a bucket."""

    length: int

    def excerpts(self, docs: pa.RecordBatch) -> Iterator[Excerpts]:
        """Yield excerpts that cover every window of the texts exactly once."""

    def keys(self, excerpts: Excerpts) -> np.ndarray:
        """Return the anchor keys as a byte matrix with one row per excerpt."""

    def anchor_ranks(self, excerpts: Excerpts) -> np.ndarray:
        """Return small integer ranks with the same ordering as `keys`."""

    def equal_windows(self, excerpts: Excerpts) -> Iterator[np.ndarray]:
        """Yield content IDs for the windows of `excerpts.reaching(offset)`, offset = 0, 1, ..."""

    def windows(
        self, excerpts: Excerpts, rows: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return the content of window `offsets[i]` in excerpt `rows[i]` for each i."""


def with_duplicate_spans(
    docs: DataFrame, output_col: str, matcher: Matcher, bucket_size: int, passes: int
) -> DataFrame:
    """Add `output_col` with each text's packed duplicate spans, as input for `spans.merge_spans`.

    A task holds about `bucket_size` excerpts in memory, at roughly 600 bytes each. In total, the
    excerpts take just over twice the space of the raw text, so the buckets are split across
    `passes`. Each pass reads all texts, shuffles its share and frees that disk space for the next.
    """
    if min(bucket_size, passes) < 1:
        raise WebvaneError("bucket_size and passes must be positive.")
    texts = docs.select(
        doc_id().alias("doc_id"),
        text_hash().alias("text_hash"),
        text_bytes().alias("text"),
    ).filter(F.col("doc_id").isNotNull())
    splitters = sample_bucket_boundaries(texts, matcher, bucket_size)
    num_partitions = min(len(splitters) // passes + 1, MAX_TASKS)

    def find_pass_matches(share: int) -> DataFrame:
        assign_buckets = partial(deal_out, matcher, splitters, share, passes)
        # Buckets are similar in size, so round-robin assignment balances better than hashing.
        bucketed_df = arrays.map_arrow_partitions(
            assign_buckets, BLOCK_SCHEMA, texts
        ).repartitionById(num_partitions, "bucket")
        return bucketed_df.groupBy("bucket").applyInArrow(
            lambda blocks: _find_bucket_duplicates(matcher, Excerpts.unpacked(blocks)),
            _MATCH_SCHEMA,
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        matches_df = reduce(
            DataFrame.union,
            [stage(find_pass_matches(share)) for share in range(passes)],
        )

    join_keys = {temp_column_name(): doc_id(), temp_column_name(): text_hash()}
    spans_df = (
        _resolve_boundary_windows(matches_df)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("span"))
    )
    keyed_df = docs.withColumns(join_keys)
    return salted_join(
        keyed_df,
        spans_df.toDF(*join_keys, output_col),
        list(join_keys),
        "left",
        keyed_df,
    ).drop(*join_keys)


def sample_bucket_boundaries(
    texts: DataFrame, matcher: Matcher, bucket_size: int
) -> np.ndarray:
    """Return sorted splitters for range partitioning. They affect balance, never the result."""
    sample_rate = min(1.0, SAMPLES_PER_BUCKET / bucket_size)
    chunk_rate = min(1.0, sample_rate * ANCHORS_PER_SAMPLE)

    def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for excerpts in _extract_excerpts(matcher, batches):
            uniform_values = arrays.mix64(_tie_breakers(excerpts)) / 2.0**64
            sampled = excerpts.take(
                np.flatnonzero(uniform_values < sample_rate / chunk_rate)
            )
            if len(sampled.places):
                yield pa.record_batch({"key": _sort_keys(matcher, sampled).tolist()})

    chunks_df = _sample_chunks(texts, CHUNK_BYTES_PER_UNIT * matcher.length, chunk_rate)
    keys_df = arrays.map_arrow_partitions(sample_keys, "key binary", chunks_df)
    sample_df, count = checkpoint_with_metrics(keys_df, F.count("*"), keep=stage)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = math.ceil(
        max(
            min(bucket_size * sample_rate, count / num_partitions),
            count / MAX_BUCKETS,
            1,
        )
    )
    ranked_df = sample_df.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id()
    )
    splitter_rows = ranked_df.filter(F.col("place") % step == 0).select("key").collect()
    return np.unique(np.array([bytes(key) for (key,) in splitter_rows], "S"))


def deal_out(
    matcher: Matcher,
    splitters: np.ndarray,
    share: int,
    passes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's excerpts for pass `share` as blocks. Bucket IDs start at 0 in each pass."""
    buffer, buckets, buffered_bytes = [], [], 0
    for excerpts in _extract_excerpts(matcher, batches):
        bucket_ids, pass_ids = np.divmod(
            splitters.searchsorted(_sort_keys(matcher, excerpts)), passes
        )
        if len(rows := np.flatnonzero(pass_ids == share)):
            buffer.append(excerpts.take(rows))
            buckets.append(bucket_ids[rows])
            buffered_bytes += buffer[-1].places.nbytes + buffer[-1].content.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield Excerpts.concatenated(buffer).packed(np.concatenate(buckets))
            buffer, buckets, buffered_bytes = [], [], 0
    if buffer:
        yield Excerpts.concatenated(buffer).packed(np.concatenate(buckets))


def _sample_chunks(texts: DataFrame, chunk_size: int, rate: float) -> DataFrame:
    """Sample chunks instead of whole texts so that a few long documents cannot skew the sample."""
    chunk_indices = indices(F.ceil(F.length("text") / chunk_size).cast("int"))
    sampled_indices = F.filter(
        chunk_indices,
        lambda i: F.pmod(F.xxhash64("doc_id", "text_hash", i), 2**20) < rate * 2**20,
    )
    chunks = F.transform(
        sampled_indices,
        lambda i: F.struct(
            F.xxhash64("text_hash", i).alias("text_hash"),
            F.substring("text", i * chunk_size + 1, chunk_size).alias("text"),
        ),
    )
    return texts.select("doc_id", F.inline(chunks))


def _extract_excerpts(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[Excerpts]:
    """Yield excerpts, skipping duplicates of recently seen rows.

    Duplicate rows add no matches and cause skew that tie-breakers cannot resolve.
    """
    seen = set()
    for batch in batches:
        for rows in arrays.iter_slices(arrays.value_lengths(batch["text"])):
            docs = batch[rows]
            doc_keys = zip(docs["doc_id"].to_pylist(), docs["text_hash"].to_pylist())
            unseen_rows = {
                key: row for row, key in enumerate(doc_keys) if key not in seen
            }
            if len(seen) > DEDUP_CACHE_ROWS:
                seen.clear()
            seen.update(unseen_rows)
            if unseen_rows:
                yield from matcher.excerpts(docs.take(list(unseen_rows.values())))


def _tie_breakers(excerpts: Excerpts) -> np.ndarray:
    locations = excerpts.places
    position_keys = (locations["text_hash"] + locations["start"]).view(np.uint64)
    return arrays.mix64(
        arrays.mix64(position_keys) + locations["doc_id"].astype(np.uint64)
    )


def _sort_keys(matcher: Matcher, excerpts: Excerpts) -> np.ndarray:
    tie_breaker_bytes = _tie_breakers(excerpts).view(np.uint8).reshape(-1, 8)
    keys = np.hstack([matcher.keys(excerpts), tie_breaker_bytes])
    return keys.view(f"S{keys.shape[1]}").ravel()


def _find_bucket_duplicates(matcher: Matcher, excerpts: Excerpts) -> pa.Table:
    """Return a bucket's duplicate spans and the boundary windows it cannot resolve locally."""
    ranks = matcher.anchor_ranks(excerpts)
    is_boundary = (ranks == ranks.min()) | (ranks == ranks.max())
    doc_ids = excerpts.places["doc_id"]
    is_shared = (
        np.bincount(ranks, doc_ids > arrays.group_minima(ranks, doc_ids))[ranks] > 0
    )
    rows = np.flatnonzero(is_shared | is_boundary)
    excerpts = excerpts.take(rows)
    ranks = ranks[rows]
    is_boundary = is_boundary[rows]

    min_doc_ids, offsets = _min_doc_id_per_window(matcher, excerpts, ranks)
    match_batches = []
    for chunk in arrays.iter_slices(excerpts.places["size"]):
        chunk_excerpts = Excerpts(excerpts.places[chunk], excerpts.content[chunk])
        chunk_min_ids = min_doc_ids[
            arrays.concat_ranges(offsets[chunk], chunk_excerpts.places["windows"])
        ]
        match_batches += _build_match_batches(
            matcher, chunk_excerpts, chunk_min_ids, is_boundary[chunk]
        )
    return pa.Table.from_batches(match_batches)


def _min_doc_id_per_window(
    matcher: Matcher, excerpts: Excerpts, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum `doc_id` for each window, and each excerpt's offset into that array.

    Identical excerpts are deduplicated first. Individual windows are compared only when an anchor
    has multiple distinct excerpts, which happens near the ends of a shared passage.
    """
    content_ids = arrays.factorize(excerpts.content)
    distinct_rows = np.flatnonzero(arrays.is_first_occurrence(content_ids))
    window_counts = excerpts.places["windows"][distinct_rows]
    offsets = arrays.counts_to_offsets(window_counts)
    min_doc_ids = np.repeat(
        arrays.group_minima(content_ids, excerpts.places["doc_id"])[distinct_rows],
        window_counts,
    )

    candidate_indices = np.flatnonzero(
        np.bincount(ranks[distinct_rows])[ranks[distinct_rows]] > 1
    )
    if len(candidate_indices):
        candidates = excerpts.take(distinct_rows[candidate_indices])
        for anchor_offset, group_ids in enumerate(matcher.equal_windows(candidates)):
            rows = candidates.reaching(anchor_offset)
            window_indices = (
                offsets[candidate_indices[rows]]
                + candidates.places["anchor"][rows]
                - anchor_offset
            )
            min_doc_ids[window_indices] = arrays.group_minima(
                group_ids, min_doc_ids[window_indices]
            )
    return min_doc_ids, offsets[content_ids]


def _build_match_batches(
    matcher: Matcher,
    excerpts: Excerpts,
    min_doc_ids: np.ndarray,
    is_boundary: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield `_MATCH_SCHEMA` batches, given the minimum `doc_id` for each window of the excerpts."""
    locations = excerpts.places
    rows = arrays.parent_indices(locations["windows"])
    offsets = arrays.concat_ranges(0, locations["windows"])
    starts = locations["start"][rows] + offsets
    is_duplicate = min_doc_ids < locations["doc_id"][rows]

    def build_batch(
        first: np.ndarray, last: np.ndarray, unresolved_windows: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": locations["doc_id"][rows[first]],
                "text_hash": locations["text_hash"][rows[first]],
                "span": starts[first] << 32 | last - first + matcher.length,
                "unsettled": unresolved_windows.cast(pa.binary()),
            }
        )

    run_breaks = np.ones(len(rows) + 1, bool)
    run_breaks[1:-1] = (offsets[1:] == 0) | (is_duplicate[1:] != is_duplicate[:-1])
    first = np.flatnonzero(is_duplicate & run_breaks[:-1])
    last = np.flatnonzero(is_duplicate & run_breaks[1:])
    yield build_batch(first, last, pa.nulls(len(first)))
    if len(unresolved := np.flatnonzero(is_boundary[rows] & ~is_duplicate)):
        yield build_batch(
            unresolved,
            unresolved,
            matcher.windows(excerpts, rows[unresolved], offsets[unresolved]),
        )


def _resolve_boundary_windows(matches_df: DataFrame) -> DataFrame:
    """Return confirmed spans plus boundary windows with a smaller `doc_id` in another bucket."""
    unresolved_df = matches_df.filter(F.col("unsettled").isNotNull())
    earliest_df = unresolved_df.groupBy("unsettled").agg(
        F.min("doc_id").alias("earliest")
    )
    duplicates_df = unresolved_df.join(earliest_df, "unsettled").filter(
        F.col("earliest") < F.col("doc_id")
    )
    return matches_df.filter(F.col("unsettled").isNull()).unionByName(
        duplicates_df.drop("earliest")
    )
