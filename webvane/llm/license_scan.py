"""License notice detection using a positional inverted index of rare words.

Each template is indexed by the key phrase words with the highest inverse document frequency (IDF)
across templates. Each occurrence of an indexed word in a text votes for a template start position.
Where all of a template's postings agree, its key phrases are matched exactly and the full template
is scored. The index is a literal in the query plan, so a scan needs no shuffle or Python worker.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.llm.columns import (
    indices,
    let,
    normalized_words,
    make_struct,
    total,
    text_or_empty,
    with_struct_fields,
)
from webvane.llm.license_templates import TEMPLATES, Template

POSTINGS_PER_TEMPLATE = 3
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, place: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, postings: int, words: array<string>, weights: array<double>,
    phrases: array<struct<place: int, words: array<string>>>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    slack: int = 3,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of (word, template, label, score) sorted by position.

    `word` is the word offset of the notice's first key phrase and `template` is an index into
    `templates`. Matching ignores case and punctuation, and allows a word to be up to `slack` words
    from its expected position. The score is the IDF-weighted fraction of template words matched.

    Null or empty text yields no words and no notices. Each row is processed independently on its
    full text, so ids, duplicate rows and empty tables need no special handling.
    """
    index = _TemplateIndex(templates, slack)

    def find_notices(words: Column) -> Column:
        verified = F.transform(
            index.candidates(words), lambda candidate: index.verified(words, candidate)
        )
        matches = F.array_distinct(F.filter(verified, lambda match: match.isNotNull()))
        notices = F.transform(
            F.sort_array(matches), lambda match: index.scored(words, match)
        )
        return make_struct(
            n_words=F.size(words).cast("long"),
            licenses=F.filter(notices, lambda notice: notice["score"] >= min_score),
        )

    return with_struct_fields(
        docs, let(normalized_words(text_or_empty()), find_notices)
    )


class _TemplateIndex:
    def __init__(self, templates: Sequence[Template], slack: int):
        if not all(
            any(words for _, words in template.key_phrases) for template in templates
        ):
            raise WebvaneError("Every licence template needs a key phrase in braces.")
        doc_freq = Counter(
            word for template in templates for word in set(template.words)
        )
        idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        postings, template_records = defaultdict(list), []
        for template_id, template in enumerate(templates):
            rare_words = _select_rarest_words(template, idf)
            for offset, word in rare_words:
                postings[word].append({"template": template_id, "place": offset})
            template_records.append(
                {
                    "label": template.label,
                    "postings": len(rare_words),
                    "words": template.words,
                    "weights": [idf[word] for word in template.words],
                    "phrases": [
                        {"place": pos, "words": words}
                        for pos, words in template.key_phrases
                    ],
                }
            )
        self._rare_words = list(postings)
        self._postings = F.from_json(F.lit(json.dumps(postings)), _POSTINGS_SCHEMA)
        self._templates = F.from_json(
            F.lit(json.dumps(template_records)), _TEMPLATES_SCHEMA
        )
        self._slack = slack

    def candidates(self, words: Column) -> Column:
        """Return the (template, start) pairs with as many votes as the template has postings."""

        def get_votes(pos: Column) -> Column:
            return F.transform(
                self._postings[words[pos]],
                lambda posting: make_struct(
                    template=posting["template"], start=pos - posting["place"]
                ),
            )

        def select_candidates(votes: Column) -> Column:
            def has_enough_votes(vote: Column, i: Column) -> Column:
                last_vote = F.get(
                    votes, i + self._templates[vote["template"]]["postings"] - 1
                )
                within_slack = last_vote["start"] <= vote["start"] + self._slack
                return (last_vote["template"] == vote["template"]) & within_slack

            return F.filter(votes, has_enough_votes)

        rare_positions = F.filter(
            indices(F.size(words)), lambda pos: words[pos].isin(self._rare_words)
        )
        return let(
            F.sort_array(F.flatten(F.transform(rare_positions, get_votes))),
            select_candidates,
        )

    def verified(self, words: Column, candidate: Column) -> Column:
        """Return `first_phrase_pos << 32 | template_id`, or null if any key phrase is missing."""
        shifts = F.lit(sorted(range(-self._slack, self._slack + 1), key=abs))

        def find_nearest_match(phrase: Column) -> Column:
            def matches_at(pos: Column) -> Column:
                window = F.slice(words, pos + 1, F.size(phrase["words"]))
                return F.when(pos >= 0, window == phrase["words"])

            positions = F.transform(
                shifts, lambda shift: candidate["start"] + phrase["place"] + shift
            )
            return F.coalesce(
                F.get(F.filter(positions, matches_at), 0), F.lit(-1)
            ).cast("long")

        return let(
            F.transform(
                self._templates[candidate["template"]]["phrases"], find_nearest_match
            ),
            lambda starts: F.when(
                F.array_min(starts) >= 0,
                F.shiftleft(starts[0], 32) + candidate["template"],
            ),
        )

    def scored(self, words: Column, match: Column) -> Column:
        first_phrase_pos = F.shiftright(match, 32).cast("int")
        template_id = (match % 2**32).cast("int")
        template = self._templates[template_id]

        def score_word(word: Column, offset: Column) -> Column:
            expected_pos = first_phrase_pos - template["phrases"][0]["place"] + offset
            start = F.greatest(expected_pos - self._slack, F.lit(0))
            window = F.slice(
                words,
                start + 1,
                F.greatest(expected_pos + self._slack + 1 - start, F.lit(0)),
            )
            return F.when(
                F.array_contains(window, word), template["weights"][offset]
            ).otherwise(0.0)

        score = total(F.transform(template["words"], score_word)) / total(
            template["weights"]
        )
        return make_struct(
            word=first_phrase_pos,
            template=template_id,
            label=template["label"],
            score=score,
        )


def _select_rarest_words(
    template: Template, idf: dict[str, float]
) -> list[tuple[int, str]]:
    """Return the (offset, word) pairs of the key phrase words with the highest IDF.

    Ties are broken by length, since longer words tend to be rarer in prose.
    """
    phrase_words = [
        pair
        for offset, words in template.key_phrases
        for pair in enumerate(words, offset)
    ]
    phrase_words.sort(key=lambda pair: (idf[pair[1]], len(pair[1])), reverse=True)
    return phrase_words[:POSTINGS_PER_TEMPLATE]
