"""Test the jobs on the sample tables against reference SQL, plain Python and held-out labels."""

import hashlib
import os
import struct
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import webvane
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_doc_id, write_corpus
from webvane.llm import queries
from webvane.plain_sql import read_raw_sql


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize("job", [queries.repeated_passages, queries.benchmark_overlap])
def test_jobs_match_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, table(sample_dir, name))
        expected = connection.sql(read_raw_sql(job))
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).toPandas()
    predictions = predictions.merge(table(sample_dir, "documents"))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.99
    assert not predictions.rejected.any()


def test_quality_accuracy_on_held_out_documents(spark, sample_dir, tmp_path):
    labels = table(sample_dir, "labels")
    labels[::2].to_parquet(tmp_path / "labels.parquet")
    table(sample_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    predictions = (
        queries.quality_verdicts(spark, str(tmp_path)).toPandas().merge(labels[1::2])
    )
    base_passed = predictions[~predictions.base_failed]
    assert (base_passed.kept == (base_passed.quality == 1)).groupby(
        base_passed.quality
    ).mean().min() > 0.95


def test_outputs_match_hand_computed_values(spark, tmp_path):
    # The API key is a dummy value.
    shared_text = "x" * 50
    secret_text = "é api_key=0123456789abcdef"
    texts = [
        shared_text,
        f"a{shared_text}b",
        secret_text,
        "See CC BY-NC. All rights reserved.",
    ]
    texts += ["Hello world", None]
    data_dir = write_corpus(
        spark, tmp_path, [(n, text, "en") for n, text in enumerate(texts)]
    )

    def get_result_row(job, doc_id: int) -> tuple:
        return collect_by_doc_id(job(spark, data_dir))[doc_id][1:]

    spans = "assign:2:26,hex:10:26"
    assert get_result_row(queries.simhash_components, 5) == ("0" * 16, 5)
    assert get_result_row(queries.repeated_bytes, 1) == (52, 50, 1, sha256("ab"))
    assert get_result_row(queries.secret_spans, 2) == (1, 0, 1, sha256(spans), spans)
    labels = ("cc-by-nc", "all-rights-reserved,cc-by-nc")
    assert get_result_row(queries.license_labels, 3) == (7, 1, 1, 1, *labels, 1.0)
    assert get_result_row(queries.license_labels, 5) == (0, 0, None, None, "", "", 0.0)
    packed_ids = struct.pack("<II", 15496, 995)
    assert get_result_row(queries.token_round_trip, 4) == (
        2,
        sha256(packed_ids),
        sha256("Hello world"),
    )


def test_secret_assignment_is_detected_by_value_and_span_starts_at_name(
    spark, tmp_path
):
    # The credentials are dummy values.
    cases = {
        "token=" + "x" * 12: (1, 0, 0, "assign:0:18"),
        "password = " + "x" * 11: (0, 0, 0, ""),
        "token=x 😀 'PassWd' : 'xxxxxxxxxxxx'": (1, 0, 0, "assign:11:34"),
        "secret=AKIA" + "0" * 16: (1, 1, 1, "assign:0:27,access:7:27,hex:11:27"),
        "0" * 15 + "apikey:" + "x" * 12: (1, 0, 1, "hex:0:16,assign:15:34"),
        None: (0, 0, 0, ""),
    }
    data_dir = write_corpus(
        spark, tmp_path, [(n, text, "en") for n, text in enumerate(cases)]
    )
    actual = [
        row[1:] for row in collect_by_doc_id(queries.secret_spans(spark, data_dir))
    ]
    assert actual == [
        (*counts, sha256(spans), spans) for *counts, spans in cases.values()
    ]


def test_jobs_run_without_package_installed_on_executors(sample_dir, tmp_path):
    script = f"""if True:
        import sys
        sys.path.insert(0, {str(Path(webvane.__file__).parents[1])!r})
        from webvane.llm.__main__ import JOBS_BY_AREA, main
        from webvane.session import open_session
        open_session({{"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": "shared"}})
        for job in sum(JOBS_BY_AREA.values(), ()):
            assert main([job.__name__, {sample_dir!r}], JOBS_BY_AREA) == 0
    """
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
