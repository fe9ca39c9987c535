"""Test license detection against a brute-force search at every word position."""

import random
import re

from tests.llm.corpus import (
    collect_by_doc_id,
    make_numbered_documents_df,
    generate_prose,
)
from webvane.llm.license_scan import scan_licenses
from webvane.llm.license_templates import MENTION_TEMPLATES, TEMPLATES

PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def collect_licenses(spark, texts) -> list[list]:
    return [
        row.licenses
        for row in collect_by_doc_id(
            scan_licenses(make_numbered_documents_df(spark, texts))
        )
    ]


def test_detects_each_mention_exactly_once(spark):
    rng = random.Random(1)
    fragments = [
        *PHRASES,
        "CC-BY-NC",
        "É",
        "m\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}t",
    ]
    fragments += " ".join(PHRASES).split() * 2
    texts = [rng.choice(" _\n").join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += [None, "", "nc", "mit license", "écc by nc", "cc by nc " * 20_000]
    for text, row in zip(
        texts,
        collect_by_doc_id(scan_licenses(make_numbered_documents_df(spark, texts))),
        strict=True,
    ):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        expected = [
            (pos, template_id)
            for pos in range(len(words))
            for template_id, phrase in enumerate(PHRASES)
            if words[pos : pos + phrase.count(" ") + 1] == phrase.encode().split()
        ]
        actual = [
            (n.word, n.template)
            for n in row.licenses
            if n.template < len(MENTION_TEMPLATES)
        ]
        assert (row.n_words, actual) == (len(words), expected)


def test_detects_each_template_embedded_in_prose(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_prose(rng, 20)} {template.text.upper()} {generate_prose(rng, 20)}"
        for template in TEMPLATES
    ]
    for template_id, notices in enumerate(collect_licenses(spark, texts)):
        assert (template_id, 1.0) in [
            (notice.template, notice.score) for notice in notices
        ]
        assert {notice.label for notice in notices} == {TEMPLATES[template_id].label}


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    notice_template = "under the terms of the GNU General Public License as {} Foundation, {} of the License"
    reworded, missing_key_phrase, reordered = collect_licenses(
        spark,
        [
            notice_template.format(
                "first put out by the Free Software", "either version 3"
            ),
            notice_template.format(
                "published by the Free Software", "either edition 3"
            ),
            "version 3 of the public General License, under the GNU",
        ],
    )
    assert [notice.label for notice in reworded] == ["gpl-3"] and 0.8 < reworded[
        0
    ].score < 1
    assert missing_key_phrase == reordered == []
