"""Test counts against plain Python, the CRF against brute force, and predictions on unseen text."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    collect_by_doc_id,
    make_numbered_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.tables import make_df
from webvane.llm.crf import ChainCrf
from webvane.llm.quality import DEFAULT_LABELLER, fit_line_labeller, judge_quality
from webvane.llm.viterbi import decode_best_paths

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text: str) -> list:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def path_score(scores, transitions, path) -> float:
    return scores[range(len(path)), path].sum() + sum(
        transitions[state_pair] for state_pair in pairwise(path)
    )


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "é#", "\r\n", "<|> "]
    rows = make_edge_case_documents() + [
        (0, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    results = judge_quality(make_documents_df(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [row[name] for name in COUNT_COLUMNS] == compute_reference_counts(
            row.text or ""
        )
        assert not (row.kept and row.base_failed)


def test_trained_labeller_separates_content_from_menus(spark):
    rng = random.Random(2)

    def generate_menu(n_words: int) -> str:
        return generate_prose(rng, n_words).replace(" ", " | ")

    texts = [
        generate_prose(rng, 80) if doc_id % 4 else generate_menu(80)
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels += [(None, 1), (1, None), (2, 0), (3, 1), (999, 0)]
    labeller = fit_line_labeller(
        make_numbered_documents_df(spark, texts),
        make_df(spark, labels, "doc_id long, quality int"),
        sample_size=150,
    )
    article = generate_prose(rng, 200)
    pages = [
        f"{generate_menu(12)}\n{article}\n\n{generate_menu(12)}",
        f"{generate_menu(200)}\n{generate_prose(rng, 30)}",
        article,
    ]
    with_menus, mostly_menu, article_only = collect_by_doc_id(
        judge_quality(make_numbered_documents_df(spark, pages), labeller)
    )
    assert (
        labeller is not DEFAULT_LABELLER
        and with_menus.content == article_only.content == article
    )
    assert (with_menus.kept, mostly_menu.kept, article_only.content_share) == (
        True,
        False,
        1,
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_falls_back_to_default_labeller_without_lines_of_both_classes(spark, labels):
    docs = make_numbered_documents_df(spark, ["a b", None])
    labels_df = make_df(spark, labels, "doc_id long, quality int")
    assert fit_line_labeller(docs, labels_df) is DEFAULT_LABELLER


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    bounds = np.cumsum([0, 3, 0, 1, 6, 6, 2, 0])
    scores = rng.normal(size=(bounds[-1], 3))
    transitions = rng.normal(size=(3, 3))
    states = decode_best_paths(scores, bounds, transitions)
    for start, end in pairwise(bounds):
        paths = map(list, product(range(3), repeat=end - start))
        best_path = max(
            paths, key=lambda path: path_score(scores[start:end], transitions, path)
        )
        assert states[start:end].tolist() == best_path


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(4, 3))
    labels = [0, 1, 1, 0]
    weights = rng.normal(size=(5, 2))

    def log_likelihood(params: np.ndarray) -> float:
        paths = [labels, *map(list, product(range(2), repeat=4))]
        gold_score, *all_scores = (
            path_score(features @ params[:3], params[3:], path) for path in paths
        )
        return gold_score - np.logaddexp.reduce(all_scores)

    perturbations = 1e-6 * np.eye(10).reshape(10, 5, 2)
    numerical_grad = [
        (log_likelihood(weights + delta) - log_likelihood(weights)) / 1e-6
        for delta in perturbations
    ]
    analytic_grad = ChainCrf(weights[:3], weights[3:]).gradient(
        features[:, None], np.array(labels)[:, None]
    )
    assert np.vstack(analytic_grad).ravel() == pytest.approx(numerical_grad, abs=1e-4)
