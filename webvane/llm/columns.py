"""Column expressions shared by the text operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because
# Java's regex engine matches a list of single characters much faster than a few ranges.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
WORD_PATTERN = "[^" + "".join(rf"\x{ord(char):02x}" for char in _SEPARATORS) + "]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_hash() -> Column:
    """Hash `text` to distinguish different texts that share a `doc_id`."""
    return F.xxhash64(text_or_empty())


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def normalized_words(text: Column) -> Column:
    """Tokenize text on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan, such as a cumulative sum or max, over non-negative integers.

    Each pass doubles the range that an element covers. Building the result by appending one element
    at a time would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(indices(F.ceil(F.log2(F.size(initial)))), initial, scan_step)

    return let(values, scan)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields to `df` as top-level columns, replacing any with the same names.

    The struct is passed through `explode` so that Catalyst cannot inline it into each field access.
    """
    temp_col = temp_column_name()
    struct_df = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
