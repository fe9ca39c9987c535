"""Language identification with a nearest-centroid classifier over TF-IDF vectors.

Each text is an L2-normalized TF-IDF vector of hashed character bigrams and trigrams. Spherical
k-means fits several centroids per language, so different scripts and styles can have their own. A
text is assigned to the centroid with the highest cosine similarity, and is rejected if that
similarity is far below what is typical for texts of the same language and length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.functions.columns import lookup_value
from webvane.llm import arrays
from webvane.llm.columns import text_bytes, text_hash, with_struct_fields

UNDETERMINED = "und"
GRAM_BITS = 16
DIMENSIONS = 2**GRAM_BITS
# The model is shipped to every task and takes 256 kB per centroid.
MAX_CENTROIDS = 1024
CLUSTERING_STEPS = 5
# The rejection threshold is fitted at these distinct n-gram counts and interpolated between them.
LENGTH_KNOTS = 2.0 ** np.arange(GRAM_BITS + 1)
# Similarity is noisy for short texts, so the threshold is relaxed: halved at this many n-grams.
SHORT_TEXT_GRAMS = 200
# Weights are summed as fixed-point integers so the result does not depend on summation order.
_UNITS_PER_WEIGHT = 1024
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_MODEL_SCHEMA = "lang string, centroids array<array<float>>, typical array<double>"

# A sparse vector as (indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model with one `centroids` column and one `typical` row per entry in `languages`.

    Languages repeat once per centroid. `typical` holds the median similarities at LENGTH_KNOTS.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    typical: np.ndarray


def fit_language_model(
    labelled: DataFrame, centroids_per_language: int = 4, sample_size: int = 2000
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies use all such rows, with class-balanced weights so that the majority
    language's n-grams do not get a low IDF. Each language's centroids and rejection threshold are
    fitted in a single task, on a hash-based sample of at most `sample_size` distinct texts.
    """
    training_df = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        text_hash().alias("lot"),
        text_bytes().alias("text"),
    )
    counts = _estimate_text_counts(training_df, MAX_CENTROIDS // centroids_per_language)
    lang_text_count = lookup_value("lang", counts).cast("long")
    mean_count = sum(counts.values()) / max(len(counts), 1)
    idf = _inverse_document_frequencies(
        training_df, weight=mean_count / lang_text_count
    )
    is_sampled = F.pmod("lot", lang_text_count) < sample_size
    sample_df = training_df.filter(is_sampled).dropDuplicates(["lang", "lot"])

    def fit_group(texts: pa.Table) -> pa.Table:
        return _fit_language(
            texts.sort_by("lot")[:sample_size], idf, centroids_per_language
        )

    model_table = (
        sample_df.groupBy("lang")
        .applyInArrow(fit_group, _MODEL_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    centroids = model_table["centroids"].combine_chunks()
    centroid_metadata = model_table.select(["lang", "typical"]).take(
        centroids.value_parent_indices()
    )
    return LanguageModel(
        idf,
        centroids.flatten().flatten().to_numpy().reshape(-1, DIMENSIONS).T.copy(),
        tuple(centroid_metadata["lang"].to_pylist()),
        np.array(centroid_metadata["typical"].to_pylist()),
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, min_share: float = 0.4
) -> DataFrame:
    """Add `lang_pred` (the nearest language), `score` (its cosine similarity) and `rejected`.

    A text is rejected unless its score exceeds `min_share` times the typical score for its length
    and language. Text that is null or has no letters is labelled `und`, scores 0 and is rejected.
    An empty model labels every text `und` but rejects only those without letters. Ties go to the
    language that sorts first. Each row is classified independently, using only its full text.
    """
    predict = partial(_predict_batch, model, min_share)
    return with_struct_fields(
        docs_df, arrays.map_arrow_slices(predict, _PREDICTION_SCHEMA, text_bytes())
    )


def _estimate_text_counts(df: DataFrame, max_languages: int) -> dict[str, int]:
    """Return the approximate number of distinct texts per language."""
    counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("lot")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise WebvaneError(
            f"More than {max_languages} languages; give each fewer centroids."
        )
    return dict(counts)


def _inverse_document_frequencies(df: DataFrame, weight: Column) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield weighted document frequencies per n-gram, plus an entry for the total weight."""
        doc_freqs = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for (ngrams, _), doc_weight in zip(
                _count_ngrams(batch["text"]), batch["units"].to_numpy()
            ):
                doc_freqs[ngrams] += doc_weight
                doc_freqs[DIMENSIONS] += doc_weight * (len(ngrams) > 0)
        yield pa.record_batch(
            {"gram": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    weighted_df = df.select("text", F.ceil(weight * _UNITS_PER_WEIGHT).alias("units"))
    counts_df = arrays.map_arrow_partitions(
        count_partition, "gram long, holders long", weighted_df
    )
    ngrams, sums = counts_df.groupBy("gram").sum("holders").toArrow().columns
    doc_freqs = (
        np.bincount(ngrams.to_numpy(), sums.to_numpy(), DIMENSIONS + 1)
        / _UNITS_PER_WEIGHT
    )
    return (
        1 + np.log((1 + doc_freqs[DIMENSIONS]) / (1 + doc_freqs[:DIMENSIONS]))
    ).astype(np.float32)


def _count_ngrams(texts: pa.Array) -> Iterator[SparseVector]:
    """Yield the hashed character bigram and trigram counts of each text."""
    for batch_slice in arrays.iter_slices(arrays.value_lengths(texts)):
        padded = [
            f" {text.decode(errors='replace')} "
            for text in texts[batch_slice].to_pylist()
        ]
        letters = _to_letter_code_points("".join(padded))
        positions = np.flatnonzero(letters)
        counts = np.diff(
            np.searchsorted(positions, arrays.counts_to_offsets(list(map(len, padded))))
        )
        row_prefixes = arrays.parent_indices(counts).astype(np.uint32) << GRAM_BITS
        bigrams = _extend_ngram_hashes(
            _extend_ngram_hashes(np.uint32(0), letters[positions]),
            letters[positions + 1],
        )
        trigrams = _extend_ngram_hashes(bigrams, letters[positions - 1])
        keys = np.concatenate(
            [row_prefixes | hashes >> 32 - GRAM_BITS for hashes in (bigrams, trigrams)]
        )
        keys, counts = np.unique(keys, return_counts=True)
        ngrams = (keys % DIMENSIONS).astype(np.intp)
        for start, end in pairwise(
            np.searchsorted(keys, np.arange(len(padded) + 1) << GRAM_BITS)
        ):
            yield ngrams[start:end], counts[start:end]


def _to_letter_code_points(text: str) -> np.ndarray:
    """Convert text to code points, lowercasing letters and mapping all other characters to 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lowercase_table = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    return lowercase_table[code_points]


def _extend_ngram_hashes(ngram_hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return ((ngram_hashes ^ ngram_hashes >> 15) + letters) * np.uint32(0x9E3779B1)


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for ngrams, counts in _count_ngrams(texts):
        weights = np.sqrt(counts, dtype=np.float32) * idf[ngrams]
        yield ngrams, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    ngrams, weights = vector
    return weights @ centroids.take(ngrams, axis=0)


def _fit_language(sample: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    vectors = [
        vector
        for vector in _compute_tfidf_vectors(sample["text"].combine_chunks(), idf)
        if len(vector[0])
    ]
    centroids, median_scores = np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0)
    if vectors:
        centroids = _fit_spherical_kmeans(vectors, num_clusters)
        best_scores = np.array(
            [_cosine_similarities(vector, centroids).max() for vector in vectors]
        )
        median_scores = _median_cosines_by_length(
            np.array([len(ngrams) for ngrams, _ in vectors]), best_scores
        )
    centroid_array = pa.array([list(centroids.T)], pa.list_(pa.list_(pa.float32())))
    language = sample["lang"][0].as_py()
    return pa.table(
        {"lang": [language], "centroids": centroid_array, "typical": [median_scores]}
    )


def _fit_spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Fit spherical k-means. The vectors are in hash order, so the initial assignment is random."""
    assignments = np.arange(len(vectors)) % num_clusters
    ngrams, weights = map(np.concatenate, zip(*vectors))
    sizes = [len(indices) for indices, _ in vectors]
    for _ in range(CLUSTERING_STEPS):
        flat_indices = ngrams * num_clusters + np.repeat(assignments, sizes)
        sums = np.bincount(flat_indices, weights, DIMENSIONS * num_clusters).reshape(
            DIMENSIONS, num_clusters
        )
        sums = sums[:, sums.any(axis=0)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        assignments = [
            _cosine_similarities(vector, centroids).argmax() for vector in vectors
        ]
    return centroids


def _median_cosines_by_length(
    lengths: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return medians at LENGTH_KNOTS, scaled by sqrt(length) below the shortest observed length."""
    knots = np.round(np.log2(lengths)).astype(np.int64)
    observed_knots = np.unique(knots)
    medians = [np.median(similarities[knots == knot]) for knot in observed_knots]
    scale = np.sqrt(np.minimum(LENGTH_KNOTS / LENGTH_KNOTS[observed_knots[0]], 1))
    return np.interp(LENGTH_KNOTS, LENGTH_KNOTS[observed_knots], medians) * scale


def _predict_batch(model: LanguageModel, min_share: float, texts: pa.Array) -> dict:
    def predict(vector: SparseVector) -> tuple[str, float, bool]:
        length = len(vector[0])
        if not length or not model.languages:
            return UNDETERMINED, 0.0, not length
        similarities = _cosine_similarities(vector, model.centroids)
        nearest = similarities.argmax()
        score = min(float(similarities.max()), 1.0)
        median_score = float(np.interp(length, LENGTH_KNOTS, model.typical[nearest]))
        threshold = min_share * median_score * length / (length + SHORT_TEXT_GRAMS)
        return model.languages[nearest], score, score <= threshold

    columns = zip(*map(predict, _compute_tfidf_vectors(texts, model.idf)))
    return dict(zip(("lang_pred", "score", "rejected"), columns))
