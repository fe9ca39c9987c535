"""Vectorized line-level counts and features for a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from webvane.llm import arrays
from webvane.llm.arrays import Words

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'"
REPEAT_WINDOW_WORDS = 5


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch, with per-text offsets in `bounds` and per-line `counts`."""

    values: pa.Array
    bounds: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        line_lists = pc.split_pattern(texts, b"\n")
        lines = line_lists.flatten()
        lines_per_text = arrays.value_lengths(line_lists)
        words = Words.of(lines)
        text_offsets = arrays.counts_to_offsets(lines_per_text)
        text_line_codes = arrays.pair_codes(
            arrays.parent_indices(lines_per_text), arrays.factorize(lines)
        )
        counts = {
            "words": words.counts,
            "duplicate": ~arrays.is_first_occurrence(text_line_codes),
            **_character_counts(words),
            **_repetition_counts(words, np.diff(words.bounds[text_offsets])),
        }
        has_words = words.counts > 0
        counts = {name: values[has_words] for name, values in counts.items()}
        return cls(
            lines.filter(has_words),
            arrays.counts_to_offsets(has_words)[text_offsets],
            counts,
        )

    def total(self, name: str) -> np.ndarray:
        """Sum the named count over the lines of each text."""
        return arrays.segment_sums(self.counts[name], self.bounds)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the lines selected by `mask`."""
        selected = self.values.filter(mask).cast(pa.binary()).view(pa.string())
        return pc.binary_join(
            arrays.to_list_array(selected, arrays.counts_to_offsets(mask)[self.bounds]),
            "\n",
        )

    def features(self) -> dict[str, np.ndarray]:
        """Return vocabulary-independent features in the range [0, 1] for each line."""
        counts = self.counts
        word_counts = self.counts["words"]
        return {
            "always": np.ones(len(word_counts)),
            "length": np.minimum(np.log(word_counts) / np.log(50), 1),
            "ends_sentence": counts["ends_sentence"],
            "capitals": counts["capitals"] / counts["characters"],
            "digits": counts["digits"] / counts["characters"],
            "symbols": np.minimum(counts["symbols"] / word_counts, 1),
            "exclamations": np.minimum(counts["exclamations"] / word_counts, 1),
            "duplicate": counts["duplicate"],
            "stutters": counts["stutters"] / word_counts,
            "repeat_words": counts["repeat_words"] / word_counts,
        }


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    data, word_offsets = arrays.to_byte_buffer(words.values)
    line_offsets = word_offsets[words.bounds]

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), line_offsets))

    def is_in(characters: str, values: np.ndarray = data) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode())).take(values)

    return {
        "characters": np.diff(line_offsets) - count_per_line(data & 0xC0 == 0x80),
        "capitals": count_per_line(is_in(string.ascii_uppercase)),
        "digits": count_per_line(is_in(string.digits)),
        "symbols": count_per_line(is_in(SYMBOLS)),
        "exclamations": count_per_line(is_in("!")),
        "ends_sentence": is_in(SENTENCE_ENDS, np.pad(data, (1, 0))[line_offsets[1:]]),
    }


def _repetition_counts(
    words: Words, words_per_text: np.ndarray
) -> dict[str, np.ndarray]:
    """Count, per line, consecutive duplicate words and words in n-grams repeated within a text."""
    text_ids = arrays.parent_indices(words_per_text)
    word_codes = arrays.pair_codes(text_ids, arrays.factorize(words.values))

    # An n-gram can repeat only if its prefix does, so prune candidates before each extension.
    starts = np.arange(len(word_codes))
    ngram_codes = word_codes
    remaining = np.repeat(words_per_text, words_per_text) - arrays.concat_ranges(
        0, words_per_text
    )
    for step in range(1, REPEAT_WINDOW_WORDS):
        is_candidate = (np.bincount(ngram_codes)[ngram_codes] > 1) & (
            remaining[starts] >= REPEAT_WINDOW_WORDS
        )
        starts = starts[is_candidate]
        ngram_codes = arrays.pair_codes(
            ngram_codes[is_candidate], word_codes[starts + step]
        )
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[
        starts[np.bincount(ngram_codes)[ngram_codes] > 1, None]
        + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return {
        "stutters": arrays.segment_sums(
            np.diff(word_codes, prepend=-1) == 0, words.bounds
        ),
        "repeat_words": arrays.segment_sums(is_repeated, words.bounds),
    }
