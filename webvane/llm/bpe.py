"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of ranked tokens.

Text is split into pre-tokens (pieces), and the distinct pieces in a batch are encoded in two
stages. A vectorized minimal perfect hash lookup resolves pieces that are already single tokens.
The rest are merged from their bytes, lowest rank first, using a heap over a linked list.
"""

import base64
import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.llm import arrays
from webvane.llm.columns import make_struct, with_struct_fields
from webvane.llm.perfect_hash import PerfectHash

# Default vocabulary's pre-tokenizer: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_CACHED_PIECES = 200_000
MAX_CACHED_PIECE_LENGTH = 24


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary with a perfect hash index.

    `tokens` is indexed by token id, with nulls for unused ids. `slot_ids` maps hash slots to ids.
    """

    tokens: pa.Array
    index: PerfectHash
    slot_ids: np.ndarray
    pattern: str

    def whole_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's token id, or -1 if the piece is not a single token."""
        ids = self.slot_ids[self.index.slots(arrays.hash_strings(pieces))]
        return np.where(pc.equal(self.tokens.take(ids), pieces), ids, -1)

    def bytes_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or null if it contains an unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        token_lists = arrays.to_list_array(
            tokens, arrays.counts_to_offsets(arrays.value_lengths(id_lists))
        )
        return pc.binary_join(token_lists, pa.scalar(b"", tokens.type))


def read_vocabulary(
    rank_file: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a vocabulary from a local file with one base64 token and its rank per line.

    Defaults to DEFAULT_RANK_FILE in TOKENIZER_DIR.
    """
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise WebvaneError(
            "Name a rank file, or set TOKENIZER_DIR to the folder of the default."
        )
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    lines = (line.rpartition(b" ") for line in path.read_bytes().splitlines() if line)
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
    )


def build_vocabulary(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    if len(tokens_by_id) < len(ranks) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise WebvaneError(
            "A vocabulary needs a token for each byte, and no rank twice."
        )
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
        pa.large_binary(),
    )
    ids = np.array(list(tokens_by_id))
    hashes = arrays.hash_strings(tokens.take(ids))
    index = PerfectHash.of(hashes)
    return Vocabulary(tokens, index, ids[np.argsort(index.slots(hashes))], pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into a `token_ids` column. See `encoded` for details."""
    return with_struct_fields(docs, make_struct(token_ids=encoded("text", vocabulary)))


def encoded(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids, treating special tokens as ordinary text.

    Null or empty text yields no tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Each text
    is encoded in full and independently, so document ids, duplicate rows, other columns and empty
    tables need no special handling.
    """
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    return arrays.map_arrow_slices(
        Encoder(vocabulary).encoded, "array<int>", text_bytes
    )


def decoded(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes; null if it is null or contains an unknown id."""
    ids = F.coalesce(token_ids, F.array(F.lit(None)))
    return arrays.map_arrow_slices(vocabulary.bytes_of, "binary", ids)


def byte_pair_merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Encode a piece in O(n log n) by merging adjacent pairs, lowest rank first, leftmost on ties.

    Each segment is identified by its start offset, and heap entries are packed as
    `rank << offset_bits | offset`. Stale entries, whose rank no longer matches `pair_ranks`, are
    skipped when popped (lazy deletion).
    """
    size, get_rank = len(piece), ranks.get
    offset_bits = size.bit_length()
    next_starts = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pair_ranks = [
        get_rank(piece[offset : offset + 2]) for offset in range(size - 1)
    ] + [None]
    heap = [
        rank << offset_bits | offset
        for offset, rank in enumerate(pair_ranks)
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), 1 << offset_bits)
        if pair_ranks[start] != rank:
            continue
        middle = next_starts[start]
        end = next_starts[start] = next_starts[middle]
        pair_ranks[start] = pair_ranks[middle] = next_starts[middle] = None
        if end < size:
            prev_starts[end] = start
            rank = pair_ranks[start] = get_rank(piece[start : next_starts[end]])
            if rank is not None:
                heappush(heap, rank << offset_bits | start)
        if start:
            prev_start = prev_starts[start]
            rank = pair_ranks[prev_start] = get_rank(piece[prev_start:end])
            if rank is not None:
                heappush(heap, rank << offset_bits | prev_start)
    return tuple(
        [ranks[piece[start:end]] for start, end in enumerate(next_starts) if end]
    )


class Encoder:
    """Per-task batch encoder with a bounded cache of BPE merge results."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks: dict[bytes, int] = {}
        self._remembered: dict[bytes, tuple[int, ...]] = {}

    def encoded(self, texts: pa.Array) -> pa.Array:
        pretokenize = regex.compile(self._vocabulary.pattern).findall
        piece_lists = [
            pretokenize(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        pieces = pa.array(piece_lists, pa.list_(pa.large_binary()))
        dict_encoded = pc.dictionary_encode(pieces.flatten())
        ids = self._ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return arrays.to_list_array(ids.flatten(), ids.offsets.take(pieces.offsets))

    def _ids(self, pieces: pa.Array) -> pa.Array:
        lookup_ids = self._vocabulary.whole_ids(pieces)
        hits = np.flatnonzero(lookup_ids >= 0)
        misses = np.flatnonzero(lookup_ids < 0)
        hit_ids = arrays.to_list_array(
            lookup_ids[hits].astype(np.int32), np.arange(len(hits) + 1)
        )
        merged_ids = pa.array(self._merged(pieces.take(misses)), hit_ids.type)
        return pa.concat_arrays([hit_ids, merged_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _merged(self, pieces: pa.Array) -> list[tuple[int, ...]]:
        if not self._ranks:
            tokens = self._vocabulary.tokens.to_numpy(zero_copy_only=False)
            self._ranks = {token: rank for rank, token in enumerate(tokens)}
        cache, merged_ids = self._remembered, []
        for piece in pieces.to_numpy(zero_copy_only=False):
            if (ids := cache.get(piece)) is None:
                ids = byte_pair_merge(piece, self._ranks)
                if len(piece) <= MAX_CACHED_PIECE_LENGTH:
                    cache[piece] = ids
            merged_ids.append(ids)
        # Frequent pieces tend to appear early, so evict the newer half of the cache.
        if len(cache) > MAX_CACHED_PIECES:
            self._remembered = dict(islice(cache.items(), MAX_CACHED_PIECES // 2))
        return merged_ids
