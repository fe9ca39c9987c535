"""Test the contract shared by all operators: accept any rows and pass extra columns through."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan
from tests.llm.corpus import make_documents_df
from tests.tables import make_df
from webvane.llm import bpe
from webvane.llm.chat import parse_transcripts
from webvane.llm.decontamination import find_contamination
from webvane.llm.language import fit_language_model, identify_language
from webvane.llm.license_scan import scan_licenses
from webvane.llm.quality import judge_quality
from webvane.llm.secret_scan import scan_secrets
from webvane.llm.simhash import drop_near_duplicates
from webvane.llm.substring_dedup import remove_repeated_passages
from webvane.llm.suffix_dedup import remove_repeated_bytes

# The token is a dummy value.
TEXT = "Released under the MIT License, one two three four five six seven. token=0123456789abcdef"
INTERNAL_COLUMN_NAMES = (
    "row key digest words window span start end count fingerprint bucket a.b".split()
)


def decontaminate(docs):
    benchmark_df = make_df(
        docs.sparkSession, [(1, TEXT, "x")], "item_id long, text string, words string"
    )
    return find_contamination(docs, benchmark_df)


def identify(docs):
    return identify_language(
        docs, fit_language_model(docs.withColumn("lang", F.lit("en")))
    )


def encode(docs):
    return bpe.encode(docs, bpe.read_vocabulary())


NATIVE_OPERATORS = [scan_secrets, scan_licenses, decontaminate]
OPERATORS = [
    *NATIVE_OPERATORS,
    remove_repeated_bytes,
    remove_repeated_passages,
    judge_quality,
    parse_transcripts,
    identify,
    encode,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, operator):
    empty_df = operator(make_documents_df(spark, []))
    assert empty_df.collect() == []

    rows = [(1, TEXT), (1, TEXT), (2, TEXT), (None, TEXT), (3, None), (4, "")]
    added_columns = empty_df.columns[2:]
    extra_columns = {
        name: F.lit("mine")
        for name in [*INTERNAL_COLUMN_NAMES, *map(str.upper, added_columns)]
    }
    result_df = operator(make_documents_df(spark, rows).withColumns(extra_columns))
    assert result_df.columns == [
        "doc_id",
        "text",
        *INTERNAL_COLUMN_NAMES,
        *added_columns,
    ]
    results = result_df.collect()
    passthrough_values = ("mine",) * len(INTERNAL_COLUMN_NAMES)
    assert Counter(row[: -len(added_columns)] for row in results) == Counter(
        row + passthrough_values for row in rows
    )
    assert all(
        value not in (None, "mine")
        for row in results
        for value in row[-len(added_columns) :]
    )


@pytest.mark.parametrize("operator", [*OPERATORS, drop_near_duplicates])
def test_handles_invalid_utf8(spark, operator):
    # Deliberately corrupted text.
    invalid_text = F.lit(TEXT.encode() + b" \xff\xc3 a\x80b \xf0\x9f").cast("string")
    result_df = operator(
        spark.range(2).select(F.col("id").alias("doc_id"), invalid_text.alias("text"))
    )
    assert result_df.select(F.hash("*")).collect()


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("operator", NATIVE_OPERATORS)
def test_native_operators_avoid_python_udfs_and_cartesian_products(spark, operator):
    plan = get_query_plan(
        operator(make_documents_df(spark, [(1, TEXT)]).repartition(2))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian"))
