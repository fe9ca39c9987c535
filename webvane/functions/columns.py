"""General-purpose column helpers that are not specific to any table."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def kilobytes(size: Column | str) -> Column:
    return as_column(size) / 1024


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, passing all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def lookup_value(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the `key` column in `mapping`, returning null for missing keys."""
    return F.from_json(F.lit(json.dumps(dict(mapping))), "map<string, string>")[
        as_column(key)
    ]


def subtotal_label(name: str) -> Column:
    """Label a cube's subtotal rows `all`. The grouping column must have no nulls in the input."""
    return F.coalesce(name, F.lit("all")).alias(name)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are used downstream.

    With `withColumns`, Catalyst pushes filters below the projection and inlines the expression
    into each one. Using a single-row generator blocks this predicate pushdown.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))
