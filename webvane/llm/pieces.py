"""Context sharing between the chunks of a long text, without reassembling the text.

Each chunk emits a small summary. The summaries of a text are processed in order to give each chunk
a context holding only what it needs from the others. Summaries and contexts are serialized as JSON.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.llm import arrays
from webvane.llm.columns import make_struct, text_bytes, temp_column_name
from webvane.runtime import stage

EMPTY_CONTEXT = "{}"


@dataclass(frozen=True)
class Exchange:
    """One round of context sharing between the chunks of a text.

    `note(text, context, *columns)` summarizes a chunk. `connect(summaries)` returns the fields to
    add to each chunk's context, in chunk order.
    """

    note: Callable
    connect: Callable[[list], list[dict]]
    columns: Sequence[str] = ()


def with_chunk_context(
    df: DataFrame, key_col: str | None, *exchanges: Exchange
) -> tuple[DataFrame, str]:
    """Run the exchanges and return `df` with a context column, along with that column's name.

    Chunks of the same text share a (possibly null) `key_col` value and the chunk count `parts`, and
    are ordered by their unique `part`. Unchunked texts are not shuffled and get an empty context,
    as do all rows if `key_col` is None.
    """
    context_col = temp_column_name()
    df = df.withColumn(context_col, F.lit(EMPTY_CONTEXT))
    is_chunked = (F.col("parts") > 1).eqNullSafe(True)
    if key_col is None or (chunks_df := stage(df.filter(is_chunked))).isEmpty():
        return df, context_col
    join_key = make_struct(key=F.col(key_col), part=F.col("part"))
    join_col = temp_column_name()
    enriched_df = chunks_df
    for exchange in exchanges:
        contexts_df = stage(
            _exchange_contexts(enriched_df, key_col, F.col(context_col), exchange)
        )
        lookup_df = contexts_df.select(F.struct("key", "part"), "context").toDF(
            join_col, context_col
        )
        enriched_df = (
            chunks_df.drop(context_col)
            .join(lookup_df, join_key == F.col(join_col))
            .drop(join_col)
        )
    return df.filter(~is_chunked).unionByName(enriched_df), context_col


def _exchange_contexts(
    chunks_df: DataFrame, key_col: str, context: Column, exchange: Exchange
) -> DataFrame:
    """Run one exchange and return the updated (key, part, context) rows."""

    def summarize_chunks(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        summaries = (
            exchange.note(text, json.loads(context_json), *args)
            for text, context_json, *args in rows
        )
        return pa.array(map(json.dumps, summaries), pa.string())

    def update_contexts(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        updates = exchange.connect(list(map(json.loads, summaries["note"].to_pylist())))
        existing = map(json.loads, summaries["context"].to_pylist())
        merged = [
            json.dumps(old | new) for old, new in zip(existing, updates, strict=True)
        ]
        contexts = pa.array(merged, summaries["context"].type)
        return summaries.select(["key", "part"]).append_column("context", contexts)

    summary = arrays.map_arrow_slices(
        summarize_chunks, "string", text_bytes(), context, *map(F.col, exchange.columns)
    )
    summaries_df = chunks_df.select(key_col, "part", context, summary).toDF(
        "key", "part", "context", "note"
    )
    return summaries_df.groupBy("key").applyInArrow(
        update_contexts, summaries_df.drop("note").schema
    )
