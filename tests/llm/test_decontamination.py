"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    make_documents_df,
    collect_by_doc_id,
    make_numbered_documents_df,
    make_edge_case_documents,
)
from tests.settings import NO_BROADCAST_CONF
from tests.tables import make_df
from webvane.llm.decontamination import find_contamination
from webvane.operators.lookup import BROADCAST_BYTES_SETTING
from webvane.runtime import session_settings


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def assert_matches_brute_force(spark, rows, items) -> None:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    results = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        words, hit_positions, item_ids = tokenize_words(row.text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert [pos for span in row.hit_spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert row.contaminated == bool(hit_positions) and all(
            span.end not in hit_positions for span in row.hit_spans
        )


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_BYTES_SETTING: "6000"}, NO_BROADCAST_CONF],
    ids=["broadcast", "screened", "shuffled"],
)
def test_edge_cases_match_brute_force(spark, settings):
    rows = make_edge_case_documents()
    items = [
        (n % 7, text[15:160].swapcase())
        for n, (_, text) in enumerate(rows[::3])
        if text
    ]
    items += [
        (None, "ab " * 12),
        (8, None),
        (9, "?!"),
        (10, "ONE"),
        (10, "ONE"),
        (11, "12 34"),
    ]
    with session_settings(spark, settings):
        assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("item_lengths", [(10, 11, 30), (7, 9, 14), (4, 5, 12), ()])
def test_two_word_vocabulary_with_many_partial_matches(spark, item_lengths):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(200)]
    assert_matches_brute_force(
        spark, rows, [(n, " ".join(rng.choices("ab", k=n))) for n in item_lengths]
    )


@pytest.mark.parametrize("item_lengths", [(2, 7, 30), ()])
def test_heavily_duplicated_text_without_broadcasts(
    spark, without_broadcasts, item_lengths
):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefgh", k=40)) for _ in range(300)]
    items = [(n, " ".join(texts[0].split()[n : 2 * n])) for n in item_lengths]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:1] * 3000)), items)


def test_flags_ten_word_overlap_but_not_nine(spark):
    docs = make_numbered_documents_df(
        spark, ["x B, c-d e f g h i j K x", "b c d e f g h i j x k l"]
    )
    results = collect_by_doc_id(
        find_contamination(
            docs, make_benchmark_df(spark, [(4, "a b c d e f g h i j k l")])
        )
    )
    assert [(row.hit_spans, row.item_ids) for row in results] == [
        ([(1, 11)], [4]),
        ([], []),
    ]
