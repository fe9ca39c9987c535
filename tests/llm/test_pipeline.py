"""Test the pipeline on a synthetic corpus with known cases. The password is a dummy value."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.losses import simulate_executor_loss, repeated_losses
from webvane.llm import bpe
from webvane.llm.tables import read_corpus_table
from webvane.runtime import stage

CLEAN_DOC_IDS = list(range(60))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Return the data directory and the expected output texts, keyed by `doc_id`."""
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, 400, lang), lang)
        for n, lang in zip(CLEAN_DOC_IDS, ["aa", "bb"] * 30)
    ]
    benchmark_text = generate_prose(rng, 25)
    body = generate_prose(rng, 100)
    rows += [
        (100, None, "aa"),
        (101, "1 2 3", "aa"),
        (102, generate_prose(rng, 200, "cc"), None),
    ]
    rows += [
        rows[0],
        (103, rows[1][1].encode().upper().decode(), None),
        (None, rows[2][1], "aa"),
    ]
    rows += [
        (104, f"{rows[3][1]} one", "bb"),
        (105, f"{generate_prose(rng, 90)} {benchmark_text.upper()}", "aa"),
    ]
    rows += [(106, f"{body} password=kq7Zr2xW91mPv4", "aa")]
    expected = {n: text for n, text, _ in rows[:60]} | {
        106: f"{body} password=[REDACTED]"
    }
    return (
        write_corpus(
            spark, tmp_path_factory.mktemp("planted"), rows, [(1, benchmark_text)]
        ),
        expected,
    )


def test_each_stage_affects_expected_rows_and_preserves_schema(spark, planted):
    data_dir, expected = planted
    extra_columns = {
        name: F.lit("mine")
        for name in ("row", "rejected", "contaminated", "secrets", "score")
    }
    docs = input_df = stage(
        read_corpus_table(spark, data_dir, "documents").withColumns(extra_columns)
    )
    extra_ids_by_stage = [[None, 0, 103, 104, 105, 106], [105, 106], [106], [106]]
    for (_, transform), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs = stage(transform(spark, docs, data_dir))
        assert docs.schema == input_df.schema
        doc_ids = [row.doc_id for row in docs.collect()]
        assert sorted(doc_ids, key=str) == sorted(CLEAN_DOC_IDS + extra_ids, key=str)
    (changed_row,) = docs.subtract(input_df).collect()
    assert changed_row == (
        106,
        expected[106],
        "aa",
        None,
        len(expected[106]),
        *["mine"] * len(extra_columns),
    )


def test_tokens_decode_to_clean_texts_despite_executor_loss(spark, planted):
    data_dir, expected = planted
    with repeated_losses(spark):
        tokens_df = corpus_pipeline.run(spark, data_dir)
    simulate_executor_loss(spark)
    decoded_text = bpe.decoded("token_ids", bpe.read_vocabulary()).cast("string")
    assert dict(collect_by_doc_id(tokens_df.select("doc_id", decoded_text))) == expected


@pytest.mark.parametrize("lang", ["aa", None])
def test_handles_edge_case_documents(spark, tmp_path, lang):
    data_dir = write_corpus(
        spark, tmp_path, [(*row, lang) for row in make_edge_case_documents()], [(None,)]
    )
    decoded_text = bpe.decoded("token_ids", bpe.read_vocabulary()).cast("string")
    text_counts = Counter(
        row[0]
        for row in corpus_pipeline.run(spark, data_dir).select(decoded_text).collect()
    )
    # Two distinct texts made of repeated "a" are redacted as long hexadecimal strings.
    assert text_counts.pop("[REDACTED]") == 2
    assert (
        len(text_counts) > 50 and all(text_counts) and set(text_counts.values()) == {1}
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
