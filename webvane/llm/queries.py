"""Queries that run each operator on a data directory and return one summary row per document.

Texts, spans and token ids are reported as SHA-256 digests, which is enough to audit or compare
runs. Call the operators directly for the full output.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.llm import arrays, bpe
from webvane.llm.columns import with_struct_fields
from webvane.llm.decontamination import find_contamination
from webvane.llm.language import fit_language_model, identify_language
from webvane.llm.license_scan import scan_licenses
from webvane.llm.license_templates import MENTION_TEMPLATES
from webvane.llm.quality import fit_line_labeller, judge_quality
from webvane.llm.secret_scan import PATTERNS, scan_secrets
from webvane.llm.simhash import near_duplicate_groups
from webvane.llm.substring_dedup import remove_repeated_passages
from webvane.llm.suffix_dedup import remove_repeated_bytes
from webvane.llm.tables import read_corpus_table


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum `doc_id` in its near-duplicate component."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deduplication of 50-byte substrings, keeping each only in its first document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deduplication of 13-word passages, keeping each only in its first document."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and `kept`, using a line labeller trained on `labels`."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labeller = fit_line_labeller(docs, read_corpus_table(spark, data_dir, "labels"))
    return judge_quality(docs, labeller).drop("text", "content")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of PATTERNS matches.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in PATTERNS]
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, top score and positions of MENTION_TEMPLATES matches."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    mentions = F.filter(
        "licenses", lambda notice: notice["template"] < len(MENTION_TEMPLATES)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(mentions).alias("n_base"),
        F.array_min(mentions["word"]).cast("long").alias("first_word"),
        F.array_max(mentions["word"]).cast("long").alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(rank_file)
    digests = arrays.map_arrow_slices(
        partial(_token_digests, vocabulary),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        bpe.encoded("text", vocabulary),
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(docs, digests).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _token_digests(vocabulary: bpe.Vocabulary, id_lists: pa.Array) -> dict:
    """Compute token counts and digests. Ids are hashed as little-endian uint32, as in token files."""
    counts = arrays.value_lengths(id_lists)
    ids_per_doc = np.split(
        id_lists.flatten().to_numpy().astype("<u4"), np.cumsum(counts)[:-1]
    )
    decoded_texts = vocabulary.bytes_of(id_lists).to_pylist()
    return {
        "n_tokens": counts,
        "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in ids_per_doc],
        "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded_texts],
    }


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
