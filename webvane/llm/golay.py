"""Join keys for matching 64-bit fingerprints within a small Hamming distance.

The perfect Golay code maps each 23-bit word to the unique codeword (of 4,096) within distance 3.
A word and its one-bit neighbours decode to either one or six codewords. Two words within distance 2
always share one of these: the codeword of the word between them.

Each fingerprint is split into two 23-bit segments and three short ones. By the pigeonhole
principle, some segments have few or no bit errors, however the errors are distributed. Each
distribution has a table whose keys combine the codeword indices of segments with one or two errors
and the raw bits of error-free segments, so there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
SEGMENT_BITS = (WORD_BITS, WORD_BITS, 6, 6, 6)

# The (segment, max bit errors) pairs that make up a join key.
TableSpec = tuple[tuple[int, int], ...]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error pattern of up to three bits."""
    error_positions = (
        bits for count in range(4) for bits in combinations(range(WORD_BITS), count)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()
_SINGLE_BIT_MASKS = 1 << np.arange(WORD_BITS)


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> CHECK_BITS


def nearby_indices(words: np.ndarray, max_errors: int) -> np.ndarray:
    """Return six codeword indices per word, -1 padded. Words within `max_errors` (1-2) share one."""
    neighbour_syndromes = _compute_syndromes(words)[:, None] ^ _compute_syndromes(
        _SINGLE_BIT_MASKS
    )
    indices = np.sort(
        (words[:, None] ^ _SINGLE_BIT_MASKS ^ _SYNDROME_TABLE[neighbour_syndromes])
        >> CHECK_BITS
    )
    if max_errors == 1:
        # Words one bit apart have opposite parity, so only the odd one must probe its neighbours.
        has_even_parity = np.bitwise_count(words) % 2 == 0
        indices[has_even_parity] = decode(words[has_even_parity])[:, None]
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -6:]


@dataclass(frozen=True)
class FuzzyKeys:
    tables: tuple[TableSpec, ...]

    @classmethod
    def within(cls, max_distance: int, key_bits: int) -> "FuzzyKeys":
        """Build tables for every distribution of `max_distance` errors, dropping redundant ones."""
        distributions = combinations_with_replacement(
            range(len(SEGMENT_BITS)), max_distance
        )
        tables = {_table(distribution, key_bits) for distribution in distributions}
        required = (
            table
            for table in tables
            if not any(_covers(other, table) for other in tables - {table})
        )
        return cls(tuple(sorted(required)))

    def of(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, join keys) for each table. A fingerprint may have multiple keys."""
        key_parts = {part for table in self.tables for part in table}
        values_by_part = {
            part: _segment_key_values(fingerprints, *part) for part in key_parts
        }
        for table_index, table in enumerate(self.tables):
            row_indices = np.arange(len(fingerprints))
            keys = np.zeros(len(fingerprints), np.int64)
            for part in table:
                candidates = values_by_part[part][row_indices]
                valid_rows, valid_cols = np.nonzero(candidates >= 0)
                row_indices = row_indices[valid_rows]
                keys = (
                    keys[valid_rows] << _segment_key_bits(*part)
                    | candidates[valid_rows, valid_cols]
                )
            yield row_indices, keys * len(self.tables) + table_index


def _table(distribution: tuple[int, ...], key_bits: int) -> TableSpec:
    """Select usable segments, fewest errors first, until the key reaches `key_bits` bits."""
    table = []
    for segment in sorted(range(len(SEGMENT_BITS)), key=distribution.count):
        num_errors = distribution.count(segment)
        is_usable = num_errors <= (2 if SEGMENT_BITS[segment] == WORD_BITS else 0)
        if is_usable and sum(_segment_key_bits(*part) for part in table) < key_bits:
            table.append((segment, num_errors))
    return tuple(sorted(table))


def _covers(table: TableSpec, other: TableSpec) -> bool:
    return all(
        dict(other).get(segment, WORD_BITS) <= max_errors
        for segment, max_errors in table
    )


def _segment_key_bits(segment: int, max_errors: int) -> int:
    return INDEX_BITS if max_errors else SEGMENT_BITS[segment]


def _segment_key_values(
    fingerprints: np.ndarray, segment: int, max_errors: int
) -> np.ndarray:
    words = (
        fingerprints >> sum(SEGMENT_BITS[:segment]) & (1 << SEGMENT_BITS[segment]) - 1
    )
    return nearby_indices(words, max_errors) if max_errors else words[:, None]
