"""Excerpts: a compact format for shuffling the sliding windows of a text.

Each byte or word window has a content-defined anchor (a minimizer), so identical windows have
identical anchors and adjacent windows usually share one. An excerpt stores a run of consecutive
windows with the same anchor in little more space than a single window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from webvane.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    value_lengths,
)

# `start` is the first window's offset in its text, `anchor` is relative to it, `size` is in bytes.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("anchor", "<i4"),
        ("size", "<i4"),
    ]
)
BLOCK_SCHEMA = "bucket int, places binary, content binary"
_POSITION_MASK = np.uint64(2**32 - 1)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each window, comparing the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def find_anchor_runs(
    anchors: np.ndarray, offsets: np.ndarray, window_size: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and LOCATION_DTYPE record of each run of windows sharing an anchor.

    `anchors` has one entry per sliding window over the concatenated texts of `docs`, which are
    delimited by `offsets`. Windows that cross a document boundary are excluded.
    """
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[np.clip([offsets, offsets - window_size + 1], 0, len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_within_doc = boundaries[:-1] + window_size <= offsets[row_indices + 1]
    run_starts = boundaries[:-1][is_within_doc]
    row_indices = row_indices[is_within_doc]

    locations = np.zeros(len(run_starts), LOCATION_DTYPE)
    for name in ("doc_id", "text_hash"):
        locations[name] = docs[name].to_numpy()[row_indices]
    locations["start"] = run_starts - offsets[row_indices]
    locations["windows"] = np.diff(boundaries)[is_within_doc]
    locations["anchor"] = anchors[run_starts] - run_starts
    return run_starts, locations


@dataclass(frozen=True)
class Excerpts:
    places: np.ndarray
    content: pa.Array

    @classmethod
    def concatenated(cls, parts: Sequence["Excerpts"]) -> "Excerpts":
        locations = np.concatenate([part.places for part in parts])
        return cls(locations, pa.concat_arrays([part.content for part in parts]))

    @classmethod
    def unpacked(cls, blocks: pa.Table) -> "Excerpts":
        decompress = zstandard.ZstdDecompressor().decompress

        def decompress_column(name: str) -> list[np.ndarray]:
            return [
                np.frombuffer(decompress(block.as_buffer()), np.uint8)
                for block in blocks[name]
            ]

        byte_planes = np.hstack(
            [
                block.reshape(LOCATION_DTYPE.itemsize, -1)
                for block in decompress_column("places")
            ]
        )
        locations = byte_planes.T.ravel().view(LOCATION_DTYPE)
        data = np.concatenate(decompress_column("content"))
        return cls(
            locations, from_byte_buffer(data, counts_to_offsets(locations["size"]))
        )

    def packed(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Compress into one BLOCK_SCHEMA row per bucket. One row per excerpt takes 3x the space."""
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        locations, content = zip(*self.take(order)._compressed([*starts, len(order)]))
        return pa.record_batch(
            {"bucket": np.int32(bucket_ids), "places": locations, "content": content}
        )

    def _compressed(
        self, block_offsets: Sequence[int]
    ) -> Iterator[tuple[bytes, bytes]]:
        compress = zstandard.ZstdCompressor().compress
        data, byte_offsets = to_byte_buffer(self.content)
        self.places["size"] = value_lengths(self.content)
        # Transpose the records into byte planes so the high bytes form long, compressible runs.
        byte_planes = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        for start, end in pairwise(block_offsets):
            content = data[byte_offsets[start] : byte_offsets[end]]
            yield compress(byte_planes[:, start:end].tobytes()), compress(content)

    def take(self, indices: np.ndarray) -> "Excerpts":
        return Excerpts(self.places.take(indices), self.content.take(indices))

    def reaching(self, anchor_offset: int) -> np.ndarray:
        """Return indices of excerpts with a window starting `anchor_offset` before the anchor."""
        window_index = self.places["anchor"] - anchor_offset
        return np.flatnonzero(
            (window_index >= 0) & (window_index < self.places["windows"])
        )
