"""NumPy and Arrow helpers for vectorized text processing within a task.

Nested lists are stored as flat values plus offsets: list i spans `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 2**19
ROW_OVERHEAD = 64
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def map_arrow_slices(func: Callable, schema: str, *columns: Column) -> Column:
    """Apply `func` to `columns` as an Arrow UDF. For a struct schema, `func` returns a dict.

    `func` receives slices of about SLICE_SIZE bytes or elements of the first column, which must be
    non-null. Its memory use therefore depends on the longest single value, not Spark's batch size.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(result: dict | pa.Array) -> pa.Array:
        if not isinstance(result, dict):
            return result.cast(arrow_type)
        field_arrays = [
            pa.array(result[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(field_arrays, type=arrow_type)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        inputs = (
            [array[row_slice] for array in arrays]
            for row_slice in iter_slices(value_lengths(arrays[0]))
        )
        chunks = [cast_result(func(*args)) for args in inputs]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    _set_default_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply_in_slices, spark_type)(*columns)


def map_arrow_partitions(func: Callable, schema: str, df: DataFrame) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since each text batch has several off-heap copies."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Split rows into non-empty slices with a total size of about SLICE_SIZE each."""
    slice_ids = np.cumsum(row_sizes + ROW_OVERHEAD) // SLICE_SIZE
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(row_sizes)])
    )


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list or byte string."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment delimited by `offsets`."""
    return np.diff(counts_to_offsets(values)[offsets])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, along with their offsets."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one row of `width` bytes per start offset."""
    return sliding_window_view(data, width)[starts]


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair of codes. Unlike hashes, these never collide."""
    return factorize(first << 32 | second)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code produced by `factorize`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def group_minima(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each element's group. Group ids must be small integers."""
    minima = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, np.ascontiguousarray(values))
    return minima[group_ids]


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each byte string."""
    hashes = map(
        xxhash.xxh64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace.

    `starts` and `ends` are byte offsets into the buffer from `to_byte_buffer`. `bounds` holds the
    word offsets that delimit each text.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = to_byte_buffer(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        values = from_byte_buffer(data[is_word_byte], counts_to_offsets(ends - starts))
        return cls(values, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def phrases(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join `counts[i]` consecutive words from each `start_indices[i]` with single spaces."""
        word_lists = to_list_array(
            self.values.take(concat_ranges(start_indices, counts)),
            counts_to_offsets(counts),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
