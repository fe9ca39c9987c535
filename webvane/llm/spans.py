"""Merge and remove text spans. Intermediate spans are packed as `start << 32 | length`."""

import numpy as np
import pyarrow as pa

from webvane.llm import arrays

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    packed_spans: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans for concatenated texts delimited by `offsets`.

    Returns each text's spans as `SPANS_TYPE`, plus the starts and ends of all spans relative to the
    beginning of the first text.
    """
    rows = packed_spans.value_parent_indices().to_numpy().astype(np.int64)
    packed = packed_spans.flatten().to_numpy()
    # Put the row index in the upper 32 bits so that spans from different texts never merge.
    starts = rows << 32 | packed >> 32
    starts, ends = np.sort(starts), np.sort(starts + (packed & 0xFFFFFFFF))
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    rows = rows[is_gap[:-1]]
    starts = starts[is_gap[:-1]] & 0xFFFFFFFF
    ends = ends[is_gap[1:]] & 0xFFFFFFFF
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    spans_by_text = arrays.to_list_array(
        spans, np.searchsorted(rows, np.arange(len(offsets)))
    )
    return spans_by_text, offsets[rows] + starts, offsets[rows] + ends


def remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges, given as offsets into `arrays.to_byte_buffer(texts)`."""
    data, offsets = arrays.to_byte_buffer(texts)
    keep_mask = np.ones(len(data), bool)
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    cumulative_removed = arrays.counts_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return arrays.from_byte_buffer(data[keep_mask], offsets - cumulative_removed)
