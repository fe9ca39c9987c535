"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

The parser is a hidden Markov model with two states per role: a line either starts a turn or
continues one. Viterbi decoding combines each line's marker and layout features with speaker
transition probabilities. This lets it infer roles from personal names, detect turns with a missing
marker, and avoid splitting a turn at a label such as "Note:".
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.llm import arrays
from webvane.llm.columns import text_bytes, with_struct_fields
from webvane.llm.pieces import Exchange, with_chunk_context
from webvane.llm.transcript_lines import (
    FEATURE_SIZES,
    FIRST_NAME,
    NO_MARKER,
    OTHER_NAME,
    ROLES,
    SECOND_NAME,
    TURN_END,
    TURN_START,
    Line,
    ChunkContext,
    observed,
    summarize_chunk,
    split_lines,
    surroundings,
)
from webvane.llm.viterbi import decode_best_paths, score_matrix, decode_boundary_states

# State r starts a turn for role r, and state r + len(ROLES) continues it.
NUM_STATES = 2 * len(ROLES)
_START_STATE = NUM_STATES
# The count matrix has one row per state. Its column sections hold the initial count, the
# transition counts to each state, and the emission counts for each value of each feature.
_SECTION_OFFSETS = arrays.counts_to_offsets([1, NUM_STATES, *FEATURE_SIZES])
_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. `emissions` is indexed by (count matrix column, state)."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray | float = 0) -> "TranscriptModel":
        """Build a model from counts. The prior-only default relies on markers and blank lines."""
        initial, *sections = np.hsplit(counts + _prior_counts(), _SECTION_OFFSETS[1:-1])
        probs = [
            initial / initial.sum(),
            *(x / x.sum(axis=1, keepdims=True) for x in sections),
        ]
        with np.errstate(divide="ignore"):
            log_probs = np.log(np.hstack(probs))
        return cls(
            log_probs[:, 0], log_probs[:, 1 : 1 + NUM_STATES], log_probs.T.copy()
        )


@dataclass(frozen=True)
class _ChunkContext(ChunkContext):
    """Context from other chunks. `rest` is their text that completes this chunk's last turn."""

    state_before: int = _START_STATE
    last_state: int | None = None
    rest: str = ""
    labelled: bool = True


def fit_transcript_model(
    labelled_df: DataFrame, pieces_of: str | None = None
) -> TranscriptModel:
    """Fit a model on the transcripts in `text`, with each turn's (line, role) in `turn_starts`.

    Line numbers are zero-based. A transcript is skipped if the list is null or contains nulls, if a
    role is not in ROLES, or if text precedes its first turn.

    `pieces_of` works as in `parse_transcripts` and yields the same counts as unchunked input. Here
    chunks must be split at turn boundaries, and line numbers restart at 0 in each chunk.
    """
    label_exchange = Exchange(_summarize_labels, _build_label_contexts, ["turn_starts"])
    context_df, context_col = with_chunk_context(
        labelled_df,
        pieces_of,
        Exchange(_summarize_outline, surroundings),
        label_exchange,
    )
    training_df = context_df.select(
        text_bytes().alias("text"), "turn_starts", F.col(context_col).alias("context")
    )
    counts_df = arrays.map_arrow_partitions(
        _count_batches, "cell long, count long", training_df
    )
    cells, sums = counts_df.groupBy("cell").sum("count").toArrow().columns
    counts = np.bincount(
        cells.to_numpy(), sums.to_numpy(), NUM_STATES * _SECTION_OFFSETS[-1]
    )
    return TranscriptModel.of(counts.reshape(NUM_STATES, -1))


def parse_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel | None = None,
    pieces_of: str | None = None,
) -> DataFrame:
    """Parse `text` into a `turns` array of (role, text), stripping markers and outer whitespace.

    Every line is assigned to a turn. A null or blank transcript has no turns, and a marker with no
    content yields an empty turn. Ties are broken by the order of ROLES. Each row is parsed in full
    and independently, so ids, duplicate rows and empty DataFrames need no special handling.

    Transcripts too long for one row can be split into chunks after any line break. In that case
    `pieces_of` names the transcript id column, `part` is each chunk's unique position, and `parts`
    is the chunk count. Each chunk gets the complete turns that start in it. The result matches
    parsing the unchunked transcript, except that equally likely parses may be resolved differently.
    """
    model = model or TranscriptModel.of()
    context_df, context_col = with_chunk_context(
        transcripts,
        pieces_of,
        Exchange(_summarize_outline, surroundings),
        Exchange(partial(_summarize_scores, model), _build_state_contexts),
        Exchange(partial(_summarize_leading_text, model), _build_continuation_contexts),
    )
    turns = arrays.map_arrow_slices(
        partial(_parse_batch, model), _TURNS_SCHEMA, text_bytes(), F.col(context_col)
    )
    return with_struct_fields(context_df, turns).drop(context_col)


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping embedded delimiters with a space to stop turn injection."""

    def render_turn(turn: Column) -> Column:
        escaped = F.regexp_replace(turn["text"], r"<(?=\|im_(start|end)\|>)", "< ")
        parts = (
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            escaped,
            F.lit(f"{TURN_END}\n"),
        )
        return F.concat_ws("", *parts)

    return F.array_join(F.transform(turns, render_turn), "")


def _prior_counts() -> np.ndarray:
    """Return pseudocounts (dozens of lines per state) that favour alternating, marked speakers."""
    counts = np.ones((NUM_STATES, _SECTION_OFFSETS[-1]))
    initial, transitions, marker, blank_before, set_off, *_ = np.hsplit(
        counts, _SECTION_OFFSETS[1:-1]
    )
    begin, inside = np.hsplit(np.arange(NUM_STATES), 2)
    system, user, assistant, tool = begin

    initial[begin, 0], initial[inside] = (2, 10, 1, 0.1), 0
    transitions[:, begin], transitions[:, inside] = 0.1, 0
    expected_next_role = {
        system: user,
        user: assistant,
        assistant: user,
        tool: assistant,
    }
    for role, next_role in expected_next_role.items():
        transitions[np.ix_([role, inside[role]], [next_role, inside[role]])] = 10

    marker[:] = 0.001
    marker[begin, begin], marker[begin, NO_MARKER], marker[inside, NO_MARKER] = (
        30,
        8,
        50,
    )
    marker[inside, FIRST_NAME:], marker[begin, OTHER_NAME] = 1, 0.1
    marker[user, FIRST_NAME] = marker[assistant, SECOND_NAME] = 8
    blank_before[begin], blank_before[inside] = (10, 10), (20, 1)
    set_off[begin], set_off[inside] = (20, 0.01), (20, 3)
    return counts


def _feature_columns(lines: list[Line]) -> np.ndarray:
    features = np.array([line.features for line in lines], np.int64)
    return features.reshape(-1, len(FEATURE_SIZES)) + _SECTION_OFFSETS[2:-1]


def _compute_emission_scores(model: TranscriptModel, lines: list[Line]) -> np.ndarray:
    return sum(model.emissions[feature] for feature in _feature_columns(lines).T)


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((NUM_STATES, _SECTION_OFFSETS[-1]), np.int64)
    for batch in batches:
        for text, starts, fields in zip(
            batch["text"], batch["turn_starts"], batch["context"]
        ):
            context = _ChunkContext(**json.loads(fields.as_py()))
            lines = observed(split_lines(text.as_py()), context)
            if context.labelled and len(
                states := _labels_to_states(lines, starts.as_py() or [])
            ):
                if context.state_before == _START_STATE:
                    counts[states[0], 0] += 1
                else:
                    counts[context.state_before, 1 + states[0]] += 1
                np.add.at(counts, (states[:-1], 1 + states[1:]), 1)
                np.add.at(counts, (states[:, None], _feature_columns(lines)), 1)
    yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})


def _is_well_formed(starts: list[dict | None]) -> bool:
    return all(
        start and start["line"] is not None and start["role"] in ROLES
        for start in starts
    )


def _labels_to_states(lines: list[Line], starts: list[dict | None]) -> np.ndarray:
    """Return each line's state, or an empty array if the labels are invalid or incomplete."""
    if _is_well_formed(starts):
        role_by_start = dict(
            sorted((start["line"], ROLES.index(start["role"])) for start in starts)
        )
        turn_ids = (
            np.searchsorted(
                list(role_by_start), [line.number for line in lines], "right"
            )
            - 1
        )
        if len(turn_ids) and turn_ids[0] >= 0:
            is_continuation = np.diff(turn_ids, prepend=-1) == 0
            return (
                np.array(list(role_by_start.values()))[turn_ids]
                + len(ROLES) * is_continuation
            )
    return np.zeros(0, np.int64)


def _parse_batch(model: TranscriptModel, texts: pa.Array, fields: pa.Array) -> dict:
    contexts = [
        _ChunkContext(**json.loads(context_json)) for context_json in fields.to_pylist()
    ]
    transcripts = [split_lines(text) for text in texts.to_pylist()]
    observations = list(map(observed, transcripts, contexts))
    for lines, context in zip(transcripts, contexts):
        lines[-1] += context.rest
    return {
        "turns": list(
            map(
                _build_turns,
                transcripts,
                observations,
                _decode_states(model, observations, contexts),
            )
        )
    }


def _decode_states(
    model: TranscriptModel, seen: list[list[Line]], contexts: list[_ChunkContext]
) -> list[np.ndarray]:
    """Decode each text's Viterbi path, constrained by the boundary states in its context."""
    offsets = arrays.counts_to_offsets([len(lines) for lines in seen])
    scores = _compute_emission_scores(model, [line for lines in seen for line in lines])
    entry_scores = np.vstack([model.transitions, model.initial])
    for (start, end), context in zip(pairwise(offsets), contexts):
        if start < end:
            scores[start] += entry_scores[context.state_before]
            if context.last_state is not None:
                scores[end - 1, np.arange(NUM_STATES) != context.last_state] = -np.inf
    return np.split(
        decode_best_paths(scores, offsets, model.transitions), offsets[1:-1]
    )


def _build_turns(
    lines: list[str], seen: list[Line], states: np.ndarray
) -> list[tuple[str, str]]:
    turn_starts = [
        (line, ROLES[state]) for line, state in zip(seen, states) if state < len(ROLES)
    ]
    line_ranges = pairwise([*(line.number for line, _ in turn_starts), len(lines)])
    turns = []
    for (line, role), (start, end) in zip(turn_starts, line_ranges):
        text = "\n".join(lines[start:end])[line.marker_end :]
        turns.append((role, text.rstrip().removesuffix(TURN_END).strip()))
    return turns


def _summarize_outline(text: bytes, fields: dict) -> dict:
    return summarize_chunk(split_lines(text))


def _summarize_labels(
    text: bytes, fields: dict, starts: list[dict | None] | None
) -> list[int] | None:
    """Return [last state] for a chunk, [] if it is blank, or None if it is not fully labelled."""
    lines = observed(split_lines(text))
    if starts is None or not _is_well_formed(starts):
        return None
    states = _labels_to_states(lines, starts)
    return states[-1:].tolist() if len(states) == len(lines) else None


def _build_label_contexts(notes: list[list[int] | None]) -> list[dict]:
    if None in notes:
        return [{"labelled": False}] * len(notes)
    states = [_START_STATE]
    for summary in notes[:-1]:
        states += summary or states[-1:]
    return [{"state_before": state} for state in states]


def _summarize_scores(
    model: TranscriptModel, text: bytes, fields: dict
) -> list[list[float]]:
    scores = _compute_emission_scores(
        model, observed(split_lines(text), _ChunkContext(**fields))
    )
    return score_matrix(scores, model.transitions, model.initial).tolist()


def _build_state_contexts(matrices: list) -> list[dict]:
    states = decode_boundary_states(np.array(matrices))
    return [
        {"state_before": before, "last_state": last}
        for before, last in pairwise(states)
    ]


def _summarize_leading_text(
    model: TranscriptModel, text: bytes, fields: dict
) -> tuple[str, bool]:
    """Return the text before a chunk's first turn start, and whether any turn starts in it."""
    lines = split_lines(text)
    context = _ChunkContext(**fields)
    observations = observed(lines, context)
    for line, state in zip(
        observations, *_decode_states(model, [observations], [context])
    ):
        if state < len(ROLES):
            return "\n".join(lines[: line.number]), True
    return "\n".join(lines), False


def _build_continuation_contexts(notes: list[tuple[str, bool]]) -> list[dict]:
    continuations = [[] for _ in notes]
    current_turn = []
    for continuation, (leading_text, has_turn_start) in zip(continuations, notes):
        current_turn.append(leading_text)
        if has_turn_start:
            current_turn = continuation
    return [{"rest": "".join(continuation)} for continuation in continuations]
