"""Compare byte-level and word-level passage deduplication with a brute-force reference."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    collect_by_doc_id,
    make_numbered_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.losses import repeated_losses
from webvane.llm import repeats
from webvane.llm.excerpts import Excerpts
from webvane.llm.multikey import sorted_ranks
from webvane.llm.substring_dedup import SeedMatcher, remove_repeated_passages
from webvane.llm.suffix_dedup import SuffixMatcher, remove_repeated_bytes


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def as_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force(rows: list[tuple], tokenize, length: int) -> Counter:
    """Return the expected (doc_id, token count, removed count, spans, kept tokens) of each row."""
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(
        (row[0], tokenize(row[1])) for row in rows if row[0] is not None
    ):
        for start in range(len(tokens) - length + 1):
            first_doc_by_ngram.setdefault(tokens[start : start + length], doc_id)
    expected = Counter()
    for doc_id, text in rows:
        tokens = tokenize(text)
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tokens[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        kept_tokens = tuple(
            token for token, removed in zip(tokens, removal_mask) if not removed
        )
        expected[doc_id, len(tokens), sum(removal_mask), spans, kept_tokens] += 1
    return expected


def run_byte_dedup(spark, rows, *args) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(row.removed_spans),
            tuple(row.kept_bytes),
        )
        for row in remove_repeated_bytes(
            make_documents_df(spark, rows), *args
        ).collect()
    )


def run_passage_dedup(spark, rows, *args) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(row.removed_spans),
            as_words(row.kept_text),
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), *args
        ).collect()
    )


@pytest.mark.parametrize(
    "length, bucket_size", [(50, 250_000), (50, 100), (9, 2000), (1, 20_000)]
)
def test_byte_dedup_matches_brute_force_on_edge_cases(spark, length, bucket_size):
    rows = make_edge_case_documents()
    assert run_byte_dedup(spark, rows, length, bucket_size) == brute_force(
        rows, as_bytes, length
    )


@pytest.mark.parametrize(
    "length, seed, bucket_size",
    [(13, 5, 250_000), (13, 5, 30), (50, 1, 100), (2, 5, 1000)],
)
def test_passage_dedup_matches_brute_force_on_edge_cases(
    spark, length, seed, bucket_size
):
    rows = make_edge_case_documents()
    assert run_passage_dedup(spark, rows, length, seed, bucket_size) == brute_force(
        rows, as_words, length
    )


def test_dedup_when_first_document_diverges_after_anchor(spark):
    rng = random.Random(1)
    rows = [(doc_id, " ".join(rng.choices("ab", k=150))) for doc_id in range(40)]
    assert run_passage_dedup(spark, rows, 13, 5, 40) == brute_force(rows, as_words, 13)
    assert run_byte_dedup(spark, rows, 24, 40) == brute_force(rows, as_bytes, 24)


def test_dedup_of_heavily_duplicated_row_survives_executor_loss(spark):
    rows = make_edge_case_documents()
    rows += [(1000, rows[-2][1])] * 3000
    with repeated_losses(spark):
        assert run_passage_dedup(spark, rows, 13, 5, 500) == brute_force(
            rows, as_words, 13
        )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = [
        letters[:26],
        letters[26:],
        letters,
        f"({letters[:49]})",
        f"<{letters[:50]}>",
    ]
    actual = collect_by_doc_id(
        remove_repeated_bytes(make_numbered_documents_df(spark, texts))
    )
    assert [row.n_removed for row in actual] == [0, 0, 0, 0, 50]
    assert actual[4].kept_bytes == b"<>"


def test_kept_text_preserves_line_breaks(spark):
    docs_df = make_numbered_documents_df(spark, ["b c d", "Title\n\na b  c\td\ne f"])
    assert (
        collect_by_doc_id(remove_repeated_passages(docs_df, 3))[1].kept_text
        == "Title\n\na \ne f"
    )


@pytest.mark.parametrize("matcher", [SuffixMatcher(50), SeedMatcher(13, 5)])
def test_hot_passage_is_distributed_across_buckets(spark, matcher):
    texts_df = make_numbered_documents_df(
        spark, [generate_prose(random.Random(2), 13)] * 6000
    ).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")
    )
    boundaries = repeats.sample_bucket_boundaries(texts_df, matcher, 500)
    (blocks,) = repeats.deal_out(
        matcher, boundaries, 0, 1, texts_df.toArrow().to_batches()
    )
    sizes = [
        len(Excerpts.unpacked(blocks[row : row + 1]).places)
        for row in range(len(blocks))
    ]
    assert sum(sizes) >= 6000 and max(sizes) < 1500


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(rows):
    strings = np.repeat(np.array(rows, np.uint8).reshape(-1, 3), 7, axis=1)
    assert sorted_ranks(strings).tolist() == [sorted(rows).index(row) for row in rows]
