"""Per-line feature extraction for chat transcripts: speaker markers and formatting."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

ROLES = ("system", "user", "assistant", "tool")
# Speaker names that suggest a role, in the order of ROLES.
ROLE_ALIASES = (
    ("system", "context", "instructions", "notice"),
    (
        "user",
        "human",
        "customer",
        "client",
        "me",
        "you",
        "q",
        "question",
        "instruction",
        "prompt",
    ),
    (
        "assistant",
        "ai",
        "bot",
        "model",
        "agent",
        "support",
        "a",
        "answer",
        "response",
        "reply",
    ),
    ("tool", "function", "observation"),
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A marker type is either a role index or one of these values. The two most frequent non-role
# names in a transcript are treated as its speakers, in order of first appearance.
NO_MARKER, FIRST_NAME, SECOND_NAME, OTHER_NAME = range(len(ROLES), len(ROLES) + 4)
_END_PUNCTUATION = "?.:!"
_LENGTH_BUCKETS = 10
# Cardinality of each feature: marker type, preceding blank line, indent/bullet/code formatting,
# end punctuation and length bucket.
FEATURE_SIZES = (OTHER_NAME + 1, 2, 2, len(_END_PUNCTUATION) + 1, _LENGTH_BUCKETS)

_NAME_PATTERN = r"([^\W\d_][\w-]{0,23}(?:\ [\w-]{1,23})?)"
_MARKER_RE = re.compile(
    rf"""\s{{0,8}} (?: \[? \d\d?:\d\d (?::\d\d)? \]? \ )?  # a time of day
    (?: {re.escape(TURN_START)} {_NAME_PATTERN} $
      | <\|? {_NAME_PATTERN} \|?> :?
      | \[ {_NAME_PATTERN} \] :?
      | \*\* {_NAME_PATTERN} (?: :\*\* | \*\*: )
      | (?: \#+ \ )? {_NAME_PATTERN} :
    ) (?: \ | $ )""",
    re.VERBOSE,
)
_BOOLEAN_VALUES = (False, True)
_INDENT_OR_BULLET_RE = re.compile(r"\s|[>*-] |\d+[.)] ")
_ROLE_BY_ALIAS = {
    name: role for role, aliases in enumerate(ROLE_ALIASES) for name in aliases
}


@dataclass(frozen=True)
class Line:
    """A non-blank line. If it starts a turn, its text begins at offset `marker_end`."""

    number: int
    marker_end: int
    features: tuple[int, ...]


@dataclass(frozen=True)
class ChunkContext:
    """Context a chunk needs from the rest of its transcript. Defaults to a standalone chunk."""

    fence_open: bool = False
    fence_follows: bool = False
    after_text: bool = False
    speakers: Sequence[str] | None = None


def split_lines(transcript: bytes) -> list[str]:
    return transcript.decode(errors="replace").replace("\r\n", "\n").split("\n")


def observed(lines: list[str], around: ChunkContext = ChunkContext()) -> list[Line]:
    code_mask = _code_block_mask(lines, around.fence_open, around.fence_follows)
    markers, names = _match_markers(lines, code_mask)
    speakers = (
        _select_speakers(_count_non_role_names(names))
        if around.speakers is None
        else around.speakers
    )
    marker_types = {
        None: NO_MARKER,
        **_ROLE_BY_ALIAS,
        **dict(zip(speakers, (FIRST_NAME, SECOND_NAME))),
    }
    after_text = [around.after_text, *(bool(line.strip()) for line in lines)]
    return [
        Line(
            index,
            markers[index].end() if markers[index] else 0,
            (
                marker_types.get(names[index], OTHER_NAME),
                not (code_mask[index] or after_text[index]),
                code_mask[index] or bool(_INDENT_OR_BULLET_RE.match(line)),
                _END_PUNCTUATION.find(line.rstrip()[-1]) + 1,
                min(len(line).bit_length(), _LENGTH_BUCKETS) - 1,
            ),
        )
        for index, line in enumerate(lines)
        if line.strip()
    ]


def summarize_chunk(lines: list[str]) -> dict:
    """Return the summary needed to build the context of other chunks.

    Speaker names are counted for every combination of `fence_open` and `fence_follows`.
    """
    name_counts = [
        [
            _count_non_role_names(
                _match_markers(
                    lines, _code_block_mask(lines, fence_open, fence_follows)
                )[1]
            )
            for fence_follows in _BOOLEAN_VALUES
        ]
        for fence_open in _BOOLEAN_VALUES
    ]
    ends_in_text = bool(lines[-2].strip()) if len(lines) > 1 else None
    return {
        "fences": len(_find_code_fences(lines)),
        "names": name_counts,
        "ends_in_text": ends_in_text,
    }


def surroundings(outlines: list[dict]) -> list[dict]:
    """Build each chunk's `ChunkContext` fields from all `summarize_chunk` results, in order."""
    fences_before = 0
    fences_after = sum(summary["fences"] for summary in outlines)
    name_counts = Counter()
    after_text = False
    contexts = []
    for summary in outlines:
        fences_after -= summary["fences"]
        fence_open = fences_before % 2 == 1
        fence_follows = fences_after > 0
        contexts.append(
            {
                "fence_open": fence_open,
                "fence_follows": fence_follows,
                "after_text": after_text,
            }
        )
        name_counts.update(summary["names"][fence_open][fence_follows])
        fences_before += summary["fences"]
        if summary["ends_in_text"] is not None:
            after_text = summary["ends_in_text"]
    speakers = _select_speakers(name_counts)
    return [context | {"speakers": speakers} for context in contexts]


def _find_code_fences(lines: list[str]) -> list[int]:
    return [index for index, line in enumerate(lines) if line.count("```") == 1]


def _code_block_mask(
    lines: list[str], fence_open: bool, fence_follows: bool
) -> list[bool]:
    """Flag lines in code blocks, excluding the opening fence. An unclosed fence is ignored."""
    fences = (
        [-1] * fence_open + _find_code_fences(lines) + [len(lines) - 1] * fence_follows
    )
    mask = [False] * len(lines)
    for opening, closing in zip(fences[::2], fences[1::2]):
        mask[opening + 1 : closing + 1] = [True] * (closing - opening)
    return mask


def _match_markers(
    lines: list[str], code_mask: list[bool]
) -> tuple[list, list[str | None]]:
    """Return each line's marker match and lowercased speaker name, or None if it has no marker."""
    markers = [
        None if is_code else _MARKER_RE.match(line)
        for line, is_code in zip(lines, code_mask)
    ]
    return markers, [marker and marker[marker.lastindex].lower() for marker in markers]


def _count_non_role_names(names: list[str | None]) -> Counter:
    return Counter(name for name in names if name and name not in _ROLE_BY_ALIAS)


def _select_speakers(name_counts: Counter) -> list[str]:
    top_names = dict(name_counts.most_common(2))
    return [name for name in name_counts if name in top_names]
