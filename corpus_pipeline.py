"""Preprocess raw documents into token IDs for language model training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names, and all return an empty
DataFrame for empty input. Each result is checkpointed to shared storage as Parquet and read back,
so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.llm import bpe
from webvane.llm.decontamination import find_contamination
from webvane.llm.language import fit_language_model, identify_language
from webvane.llm.secret_scan import redact_secrets, scan_secrets
from webvane.llm.simhash import drop_near_duplicates
from webvane.llm.tables import read_corpus_table
from webvane.runtime import eager_shuffle_cleanup, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`.

    Rows with a null `lang` are excluded from training but are still classified.
    """
    classified_df = identify_language(
        _pack_input_columns(docs), fit_language_model(docs)
    )
    return classified_df.filter(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping the lowest `doc_id`."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null texts are kept."""
    flagged_df = find_contamination(
        _pack_input_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. Rows with no secrets or null text are unchanged."""
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row"))
    return (
        redact_secrets(scan_secrets(_pack_input_columns(docs)))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, token_ids) using the default vocabulary. Null text has no tokens."""
    return bpe.encode(docs, bpe.read_vocabulary()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all STAGES to the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        transformed_df = transform(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            docs = stage(transformed_df)
    return docs


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Return (text, row), nesting the input columns in a struct so operators can't overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))
