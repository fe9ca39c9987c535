"""Byte-level substring deduplication using a distributed sparse suffix array.

Sorting every suffix would shuffle each byte of the corpus once per window that covers it. Instead,
each window selects one suffix that starts within it, using the mod-minimizer rule (Groot Koerkamp
and Pibiri, 2024), and is shuffled with that suffix. About one suffix in 15 is selected, and no
duplicate is missed.

Sampled splitters range-partition these suffixes by prefix. Each bucket sorts them with multikey
quicksort, then sorts the surrounding suffixes wherever adjacent prefixes match. Runs that straddle
a splitter are compared across the bucket boundary; see `repeats`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.llm import arrays
from webvane.llm.columns import text_bytes, temp_column_name, with_struct_fields
from webvane.llm.excerpts import Excerpts, find_anchor_runs, sliding_window_argmin
from webvane.llm.multikey import sorted_ranks
from webvane.llm.repeats import BUCKET_SIZE, PASSES, with_duplicate_spans
from webvane.llm.spans import SPANS_TYPE, merge_spans, remove_byte_ranges

# Small enough for the working arrays to fit in the CPU cache.
WINDOWS_PER_STEP = 2**16
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_size: int = BUCKET_SIZE,
    passes: int = PASSES,
) -> DataFrame:
    """Remove every run of `min_bytes` bytes that also occurs in a text with a smaller `doc_id`.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal UTF-8 byte ranges, end exclusive) and
    `kept_bytes`, which is binary because a span may split a multi-byte character. Matching uses the
    original input and never crosses document boundaries. `bucket_size` and `passes` only affect
    performance; see `repeats.with_duplicate_spans`.

    A null text is treated as empty. Rows with the same `doc_id` are evaluated separately and are
    not deduplicated against each other. Rows with a null `doc_id` are excluded from matching. Texts
    are never truncated, and empty input produces an empty result.
    """
    if min_bytes < 1:
        raise WebvaneError("min_bytes must be positive.")
    spans_col = temp_column_name()
    annotated_df = with_duplicate_spans(
        docs, spans_col, SuffixMatcher(min_bytes), bucket_size, passes
    )
    result_struct = arrays.map_arrow_slices(
        _remove_duplicate_spans, _RESULT_SCHEMA, text_bytes(), F.col(spans_col)
    )
    return with_struct_fields(annotated_df, result_struct).drop(spans_col)


@dataclass(frozen=True)
class SuffixMatcher:
    """A `repeats.Matcher` for byte windows, anchored at suffixes."""

    length: int

    @property
    def gram(self) -> int:
        """Length in bytes of the n-gram hashed at each position."""
        return min(8, self.length)

    @property
    def choices(self) -> int:
        """Number of leading positions in a window where its anchor suffix may start."""
        return (self.length - self.gram) // 2 + 1

    def excerpts(self, docs: pa.RecordBatch) -> Iterator[Excerpts]:
        data, byte_offsets = arrays.to_byte_buffer(docs["text"])
        max_width = self.length + self.choices - 1
        prefix_masks = (
            np.arange(max_width)
            < np.arange(self.choices + 1)[:, None] + self.length - 1
        )
        for start in range(0, len(data) - self.length + 1, WINDOWS_PER_STEP):
            chunk = data[start : start + WINDOWS_PER_STEP + self.length - 1]
            run_starts, locations = find_anchor_runs(
                self._anchors(chunk), byte_offsets - start, self.length, docs
            )
            padded_rows = arrays.gather_byte_windows(
                np.pad(chunk, (0, max_width)), run_starts, max_width
            )
            sizes = locations["windows"] + self.length - 1
            content = padded_rows[prefix_masks[locations["windows"]]]
            yield Excerpts(
                locations,
                arrays.from_byte_buffer(content, arrays.counts_to_offsets(sizes)),
            )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the start of each window's anchor suffix.

        This is the minimum-hash n-gram's position, minus `choices` if that is still in the window.
        """
        ngrams = np.ndarray(
            len(data) - self.gram + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
        )
        hashes = arrays.mix64(ngrams << 8 * (8 - self.gram))
        min_positions = sliding_window_argmin(hashes, self.length - self.gram + 1)
        shifted = min_positions - self.choices
        return np.where(
            shifted >= np.arange(len(min_positions)), shifted, min_positions
        )

    def keys(self, excerpts: Excerpts) -> np.ndarray:
        """Return the prefix of each suffix that is guaranteed to lie within all of its windows."""
        data, byte_offsets = arrays.to_byte_buffer(excerpts.content)
        suffix_starts = byte_offsets[:-1] + excerpts.places["anchor"]
        return arrays.gather_byte_windows(
            data, suffix_starts, self.length - self.choices + 1
        )

    def anchor_ranks(self, excerpts: Excerpts) -> np.ndarray:
        return sorted_ranks(self.keys(excerpts))

    def equal_windows(self, excerpts: Excerpts) -> Iterator[np.ndarray]:
        data, byte_offsets = arrays.to_byte_buffer(excerpts.content)
        suffix_starts = byte_offsets[:-1] + excerpts.places["anchor"]
        for anchor_offset in range(self.choices):
            starts = suffix_starts[excerpts.reaching(anchor_offset)] - anchor_offset
            yield sorted_ranks(arrays.gather_byte_windows(data, starts, self.length))

    def windows(
        self, excerpts: Excerpts, rows: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        data, byte_offsets = arrays.to_byte_buffer(excerpts.content)
        content = arrays.gather_byte_windows(
            data, byte_offsets[rows] + offsets, self.length
        )
        return arrays.from_byte_buffer(
            content.ravel(), np.arange(len(rows) + 1) * self.length
        )


def _remove_duplicate_spans(texts: pa.Array, found: pa.Array) -> dict:
    sizes = arrays.value_lengths(texts)
    spans, starts, ends = merge_spans(found, arrays.counts_to_offsets(sizes))
    deduped_texts = remove_byte_ranges(texts, starts, ends)
    return {
        "n_bytes": sizes,
        "n_removed": sizes - arrays.value_lengths(deduped_texts),
        "removed_spans": spans,
        "kept_bytes": deduped_texts,
    }
