"""Quality filtering by content share, with lines labelled by a conditional random field (CRF).

Labels are usually available only at document level, so the CRF is trained on synthetic pages built
by concatenating line sequences. Lines from high-quality documents are labelled as content and lines
from low-quality ones as boilerplate. The model learns the features of both classes, and that
adjacent lines tend to share a label.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webvane.llm import arrays
from webvane.llm.columns import doc_id, text_bytes, with_struct_fields
from webvane.llm.crf import ChainCrf
from webvane.llm.lines import Lines

CONTENT, BOILERPLATE = 0, 1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LINES_PER_RUN = 8
LINES_PER_PAGE = 24

# Feature weights before training. Positive values favour the boilerplate label.
_DEFAULT_FEATURE_WEIGHTS = {
    "always": 1.0,
    "length": -3.0,
    "ends_sentence": -2.0,
    "capitals": 5.0,
    "digits": 3.0,
    "symbols": 6.0,
    "exclamations": 3.0,
    "duplicate": 4.0,
    "stutters": 5.0,
    "repeat_words": 2.0,
}
DEFAULT_LABELLER = ChainCrf(
    np.outer(list(_DEFAULT_FEATURE_WEIGHTS.values()), [0, 1]), np.eye(2) / 2
)
_SEQUENCE_SCHEMA = "doc_id long, label int, features array<double>"
_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, content string"""


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000
) -> ChainCrf:
    """Train a line labeller from document `labels` (doc_id, quality), where 1 is good and 0 is poor.

    Samples up to `sample_size` labelled documents by hash, then up to `sample_size` sequences of at
    most LINES_PER_RUN lines from them. Null labels and ids with conflicting labels are skipped.
    Returns DEFAULT_LABELLER unless the sample contains both classes.
    """
    sampled_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id().alias("doc_id"))
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter(F.col("worst") == F.col("best"))
        .select(
            "doc_id",
            F.when(F.col("best") == 1, CONTENT).otherwise(BOILERPLATE).alias("label"),
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    texts_df = docs.select(doc_id().alias("doc_id"), text_bytes().alias("text"))
    sequences_df = arrays.map_arrow_partitions(
        _extract_line_sequences,
        _SEQUENCE_SCHEMA,
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id"),
    )
    hash_ordered_df = sequences_df.distinct().orderBy(F.xxhash64("doc_id", "features"))
    sequences = hash_ordered_df.limit(sample_size).toArrow()
    if len(sequences["label"].unique()) < 2:
        return DEFAULT_LABELLER
    feature_lists = sequences["features"].combine_chunks()
    features = (
        feature_lists.flatten().to_numpy().reshape(-1, len(_DEFAULT_FEATURE_WEIGHTS))
    )
    line_labels = np.repeat(
        sequences["label"].to_numpy(),
        arrays.value_lengths(feature_lists) // len(_DEFAULT_FEATURE_WEIGHTS),
    )
    page_starts = np.arange(0, len(features), LINES_PER_PAGE)
    line_indices = (np.arange(LINES_PER_PAGE)[:, None] + page_starts) % len(features)
    return DEFAULT_LABELLER.fitted(features[line_indices], line_labels[line_indices])


def judge_quality(
    docs: DataFrame,
    labeller: ChainCrf = DEFAULT_LABELLER,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add per-document counts, the extracted `content`, its `content_share` and the `kept` flag.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in 5-grams repeated within the text).
    `base_failed` flags texts that are too short or too repetitive. For all other texts, `kept` is
    true if content lines account for at least `min_content_share` of `word_chars`.

    Null or empty text has zero counts and `kept` set to false. Labelling ties resolve to content.
    Each row is processed independently on its full text, so ids, duplicate rows and empty tables
    need no special handling.
    """
    compute_metrics = partial(_compute_quality_metrics, labeller, min_content_share)
    return with_struct_fields(
        docs, arrays.map_arrow_slices(compute_metrics, _RESULT_SCHEMA, text_bytes())
    )


def _feature_matrix(lines: Lines) -> np.ndarray:
    features = lines.features()
    return np.column_stack([features[name] for name in _DEFAULT_FEATURE_WEIGHTS])


def _extract_line_sequences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_slices(arrays.value_lengths(batch["text"])):
            lines = Lines.of(batch["text"][row_slice])
            line_counts = np.diff(lines.bounds)
            starts = np.flatnonzero(
                arrays.concat_ranges(0, line_counts) % LINES_PER_RUN == 0
            )
            offsets = np.append(starts, lines.bounds[-1]) * len(
                _DEFAULT_FEATURE_WEIGHTS
            )
            sequences = (
                batch[row_slice]
                .select(["doc_id", "label"])
                .take(arrays.parent_indices(line_counts)[starts])
            )
            features = arrays.to_list_array(_feature_matrix(lines).ravel(), offsets)
            yield sequences.append_column("features", features)


def _compute_quality_metrics(
    labeller: ChainCrf, min_content_share: float, texts: pa.Array
) -> dict:
    lines = Lines.of(texts)
    is_content = labeller.decode(_feature_matrix(lines), lines.bounds) == CONTENT
    n_words, word_chars, n_repeat_words = map(
        lines.total, ("words", "characters", "repeat_words")
    )
    content_chars = arrays.segment_sums(
        lines.counts["characters"] * is_content, lines.bounds
    )
    content_share = content_chars / np.maximum(word_chars, 1)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": lines.total("symbols"),
        "n_dup_lines": lines.total("duplicate"),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "content": lines.joined(is_content),
    }
