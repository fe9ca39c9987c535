"""Word-level passage deduplication using seed-and-extend matching.

Winnowing selects the seed with the minimum hash in each window, so two copies of a sufficiently
long passage always share a seed. Documents are joined on their seeds, each carrying its surrounding
words as context. All matches of a seed are then extended left and right together, one word at a
time, and split into smaller groups wherever their words differ. Matches that reach the length
threshold are chained with those of subsequent seeds into maximal duplicate spans.

Extending groups instead of pairs keeps the cost linear when many documents share a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.llm import arrays
from webvane.llm.arrays import Words
from webvane.llm.columns import text_bytes, temp_column_name, with_struct_fields
from webvane.llm.excerpts import Excerpts, find_anchor_runs, sliding_window_argmin
from webvane.llm.repeats import BUCKET_SIZE, PASSES, with_duplicate_spans
from webvane.llm.spans import SPANS_TYPE, merge_spans, remove_byte_ranges

# Length of each excerpt's seed hash prefix. It only selects candidates; matches are verified by
# comparing words.
KEY_BYTES = 6
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    seed_words: int = 5,
    bucket_size: int = BUCKET_SIZE,
    passes: int = PASSES,
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a text with a smaller `doc_id`.

    Adds `n_words`, `n_removed`, `removed_spans` (maximal word ranges, end exclusive) and
    `kept_text`, which preserves the whitespace around each removed span. Words are split on ASCII
    whitespace and compared without normalization. Matching uses the original input. `seed_words`,
    `bucket_size` and `passes` only affect performance; see `repeats.with_duplicate_spans`.

    A null text has no words. Rows with the same `doc_id` are evaluated separately and are not
    deduplicated against each other. Rows with a null `doc_id` are excluded from matching. Texts are
    never truncated, and empty input produces an empty result.
    """
    if min(min_words, seed_words) < 1:
        raise WebvaneError("min_words and seed_words must be positive.")
    spans_col = temp_column_name()
    matcher = SeedMatcher(min_words, min(seed_words, min_words))
    annotated_df = with_duplicate_spans(docs, spans_col, matcher, bucket_size, passes)
    result_struct = arrays.map_arrow_slices(
        _remove_duplicate_spans, _RESULT_SCHEMA, text_bytes(), F.col(spans_col)
    )
    return with_struct_fields(annotated_df, result_struct).drop(spans_col)


@dataclass(frozen=True)
class SeedMatcher:
    """A `repeats.Matcher` for word windows, anchored at seeds selected by winnowing."""

    length: int
    seed_words: int

    @property
    def extension(self) -> int:
        """Number of words by which a seed match must extend to count as a duplicate."""
        return self.length - self.seed_words

    def excerpts(self, docs: pa.RecordBatch) -> Iterator[Excerpts]:
        words = Words.of(docs["text"])
        if len(words.values) < self.length:
            return
        seed_hashes = self._seed_hashes(words)
        anchors = sliding_window_argmin(seed_hashes, self.extension + 1)
        run_starts, locations = find_anchor_runs(
            anchors, words.bounds, self.length, docs
        )
        key_bytes = (
            seed_hashes[anchors[run_starts]].astype("<u8").view(np.uint8).reshape(-1, 8)
        )
        keys = arrays.from_byte_buffer(
            key_bytes[:, :KEY_BYTES].ravel(), np.arange(len(run_starts) + 1) * KEY_BYTES
        )
        phrases = words.phrases(run_starts, locations["windows"] + self.length - 1)
        separator = pa.scalar(b"", keys.type)
        yield Excerpts(locations, pc.binary_join_element_wise(keys, phrases, separator))

    def _seed_hashes(self, words: Words) -> np.ndarray:
        encoded = pc.dictionary_encode(words.values)
        seed_hashes = word_hashes = arrays.hash_strings(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        for offset in range(1, self.seed_words):
            seed_hashes = arrays.mix64(seed_hashes[:-1]) + word_hashes[offset:]
        return seed_hashes

    def keys(self, excerpts: Excerpts) -> np.ndarray:
        data, byte_offsets = arrays.to_byte_buffer(excerpts.content)
        return arrays.gather_byte_windows(data, byte_offsets[:-1], KEY_BYTES)

    def anchor_ranks(self, excerpts: Excerpts) -> np.ndarray:
        keys = np.pad(self.keys(excerpts), ((0, 0), (0, 8 - KEY_BYTES)))
        return np.unique(
            keys.view(">u8").ravel().astype(np.uint64), return_inverse=True
        )[1]

    def equal_windows(self, excerpts: Excerpts) -> Iterator[np.ndarray]:
        words = _tokenize_excerpts(excerpts)
        word_ids = arrays.factorize(words.values)
        seed_starts = words.bounds[:-1] + excerpts.places["anchor"]

        def extend_matches(group_ids: np.ndarray, offsets: range) -> list[np.ndarray]:
            """Return group IDs before and after each step. IDs past an excerpt's end are unused."""
            next_words = (
                word_ids.take(seed_starts + offset, mode="clip") for offset in offsets
            )
            return list(accumulate(next_words, arrays.pair_codes, initial=group_ids))

        seed_groups = extend_matches(word_ids[seed_starts], range(1, self.seed_words))[
            -1
        ]
        left_groups = extend_matches(seed_groups, range(-1, -self.extension - 1, -1))
        right_groups = extend_matches(seed_groups, range(self.seed_words, self.length))
        for anchor_offset, (left, right) in enumerate(
            zip(left_groups, reversed(right_groups))
        ):
            rows = excerpts.reaching(anchor_offset)
            yield arrays.pair_codes(left[rows], right[rows])

    def windows(
        self, excerpts: Excerpts, rows: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        words = _tokenize_excerpts(excerpts)
        return words.phrases(
            words.bounds[rows] + offsets, np.full(len(rows), self.length)
        )


def _tokenize_excerpts(excerpts: Excerpts) -> Words:
    return Words.of(pc.binary_replace_slice(excerpts.content, 0, KEY_BYTES, b""))


def _remove_duplicate_spans(texts: pa.Array, found: pa.Array) -> dict:
    words = Words.of(texts)
    spans, starts, ends = merge_spans(found, words.bounds)
    deduped_texts = remove_byte_ranges(
        texts, words.starts[starts], words.ends[ends - 1]
    )
    return {
        "n_words": words.counts,
        "n_removed": arrays.segment_sums(ends - starts, spans.offsets.to_numpy()),
        "removed_spans": spans,
        "kept_text": deduped_texts.view(pa.large_string()),
    }
