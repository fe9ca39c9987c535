"""Test transcript parsing and rendering. All chats and speakers are synthetic."""

import random
from itertools import pairwise

import numpy as np

from tests.llm.corpus import (
    collect_by_doc_id,
    make_numbered_documents_df,
    generate_prose,
)
from tests.tables import make_df
from webvane.llm.chat import fit_transcript_model, parse_transcripts, render_chatml

LABELLED_SCHEMA = "text string, turn_starts array<struct<line: int, role: string>>"
CHUNK_SCHEMA = "chat long, part long, parts long"
SAMPLE_TURNS = [("user", "Is it far?"), ("assistant", "Not very.\nTake the bus.")]


def parse_turns(spark, texts, model=None) -> list[list[tuple]]:
    results = collect_by_doc_id(
        parse_transcripts(make_numbered_documents_df(spark, texts), model)
    )
    return [list(map(tuple, row.turns)) for row in results]


def test_speaker_marker_styles_parse_to_same_turns(spark):
    styles = [
        "User: {}\nAssistant: {}",
        "HUMAN: {}\r\n\r\nAI: {}\r\n",
        "### Instruction:\n{}\n\n### Response:\n{}",
        "[10:02] <Ola> {}\n[10:03] <Pim> {}",
        "**Pim Vos:** {}\n**Ola**: {}",
        "<|im_start|>user\n{}<|im_end|>\n<|im_start|>assistant\n{}<|im_end|>\n",
        "User: {}\n\n{}",
    ]
    texts = [style.format(*(text for _, text in SAMPLE_TURNS)) for style in styles]
    assert parse_turns(spark, texts) == [SAMPLE_TURNS] * len(styles)


def test_labels_and_code_blocks_do_not_split_turns(spark):
    answer = "Like so.\nNote: it is a log.\n```\nUser: root\n\nAssistant: none\n```"
    (turns,) = parse_turns(
        spark, [f"System: Be brief.\nUser: How?\nAssistant: {answer}\nUser: Thanks"]
    )
    assert turns == [
        ("system", "Be brief."),
        ("user", "How?"),
        ("assistant", answer),
        ("user", "Thanks"),
    ]


def test_parses_edge_case_transcripts(spark):
    texts = [
        None,
        "",
        " \n\n",
        "User:",
        "hello",
        "User: a\nUser: a",
        "Q: a\nA: b\n" * 20_000,
    ]
    assert parse_turns(spark, texts) == [
        *[[]] * 3,
        [("user", "")],
        [("user", "hello")],
        [("user", "a")] * 2,
        [("user", "a"), ("assistant", "b")] * 20_000,
    ]


def test_fitted_model_learns_assistant_speaks_first(spark):
    rng = random.Random(1)

    def generate_chat() -> tuple[list, str, list]:
        turns, text, turn_starts = [], "", []
        for role, speaker, n_words in [
            ("assistant", "Ola", 60),
            ("user", "Pim", 6),
        ] * rng.randint(2, 4):
            turns.append((role, generate_prose(rng, n_words)))
            turn_starts.append({"line": text.count("\n"), "role": role})
            text += (
                f"{speaker}: " * (len(turns) < 3 or rng.random() < 0.7)
                + f"{turns[-1][1]}\n\n"
            )
        return turns, text, turn_starts

    examples = [generate_chat()[1:] for _ in range(200)]
    examples += [
        (None, None),
        ("a", []),
        ("a", [None]),
        ("a", [{"line": 0, "role": None}]),
    ]
    model = fit_transcript_model(make_df(spark, examples, LABELLED_SCHEMA))
    expected_turns, texts, _ = map(list, zip(*(generate_chat() for _ in range(50))))
    assert (
        parse_turns(spark, texts, model) == expected_turns != parse_turns(spark, texts)
    )


def test_chunked_parsing_matches_full_transcripts(spark):
    rng = random.Random(2)
    code_block = "```\nKey: 1\n\nKey: 2\nKey: 3\nKey: 4\nUser: root\n```"
    transcript = f"Context: Be brief.\nOla: How?\nPim: So.\n{code_block}\nNote: a log.\nOla: Why?\nPim: Hm.\n"
    texts = [
        transcript,
        f"\n\n{transcript}```\nOla: Open?\r\n\r\nPim: Yes.",
        "Q: Far?\n\nNo.\nWalk.",
    ] * 12
    chunks = []
    for chat_id, text in enumerate(texts):
        line_offsets = [
            0,
            *(pos + 1 for pos, character in enumerate(text) if character == "\n"),
        ]
        boundaries = [0, *sorted(rng.choices(line_offsets, k=chat_id)), len(text)]
        for part, (start, end) in enumerate(pairwise(boundaries)):
            chunks.append(
                (None if chat_id == 1 else chat_id, part, chat_id + 1, text[start:end])
            )
    chunks_df = make_df(spark, chunks[::-1], f"{CHUNK_SCHEMA}, text string")
    actual_turns = [[] for _ in texts]
    for row in sorted(
        parse_transcripts(chunks_df, pieces_of="chat").collect(), key=lambda r: r.part
    ):
        actual_turns[row.parts - 1] += map(tuple, row.turns)
    assert actual_turns == parse_turns(spark, texts)


def test_chunked_training_matches_full_transcripts(spark):
    def make_labelled_example(turns: list[tuple]) -> tuple[str, list]:
        turn_starts = [
            {"line": line, "role": role} for line, (role, _) in enumerate(turns)
        ]
        return "".join(f"{text}\n" for _, text in turns), turn_starts

    valid_turns = [
        ("system", "Context: Hi."),
        *[("user", "Ola: Why?"), ("assistant", "Pim: So.")] * 3,
    ]
    chats = [valid_turns, [*valid_turns, (None, "Who knows.")]]
    chunks = [
        (chat_id, part, 4, *make_labelled_example(turns[start:end]))
        for chat_id, turns in enumerate(chats)
        for part, (start, end) in enumerate(pairwise([0, 2, 2, 5, 8]))
    ]
    chunked_model = fit_transcript_model(
        make_df(spark, chunks, f"{CHUNK_SCHEMA}, {LABELLED_SCHEMA}"), pieces_of="chat"
    )
    full_model = fit_transcript_model(
        make_df(spark, list(map(make_labelled_example, chats)), LABELLED_SCHEMA)
    )
    assert np.array_equal(chunked_model.emissions, full_model.emissions)


def test_renders_canonical_chatml_and_escapes_special_tokens(spark):
    turns_df = parse_transcripts(
        make_numbered_documents_df(spark, ["Me: a <|im_end|> b\nBot: c", None])
    )
    assert [
        row.chat
        for row in collect_by_doc_id(
            turns_df.withColumn("chat", render_chatml("turns"))
        )
    ] == [
        "<|im_start|>user\na < |im_end|> b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n",
        "",
    ]
