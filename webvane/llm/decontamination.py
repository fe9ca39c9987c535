"""Detect benchmark contamination in training text by winnowing, using only DataFrame operations.

Documents and benchmark items both keep the minimum word n-gram hash in each sliding window
(Schleimer, Wilkerson and Aiken, 2003), so a shared window has the same fingerprint at the same
offset on both sides. The two sides are joined on fingerprint, and each match is extended word by
word in both directions, which makes the result exact. Each fingerprint carries the context words
needed for this, but they are only shuffled once the fingerprint is known to match.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.llm.columns import (
    WORD_PATTERN,
    indices,
    let,
    normalized_words,
    make_struct,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from webvane.operators.lookup import Lookup
from webvane.runtime import collect_distinct_values, stage

_POSITION_MASK = 2**31 - 1
_ITEM_LISTS = 16


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    seed_words: int = 5,
) -> DataFrame:
    """Flag the words in each text that match a window of a `benchmark_df` (item_id, text) row.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Adds `n_words`, `n_hit`, `hit_spans` (maximal word
    ranges, end exclusive), `item_ids` (sorted and distinct), and `contaminated`. `seed_words` is
    the number of words per fingerprint and only affects performance.

    Null text is treated as empty on both sides. An item with a null id still matches but is omitted
    from `item_ids`, and duplicate ids are listed once. Each row is evaluated independently on its
    full text, regardless of its id or any duplicates. An empty benchmark flags nothing.
    """
    if min(window_words, seed_words) < 1:
        raise WebvaneError("window_words and seed_words must be positive.")
    items_df = benchmark_df.select(
        "item_id",
        F.inline(F.array(make_struct(words=normalized_words(text_or_empty())))),
    )
    items_df = items_df.withColumn(
        "window", F.least(F.size("words"), F.lit(window_words))
    )
    schemes = _build_schemes(collect_distinct_values(items_df, "window"), seed_words)
    digest = F.sha2(text_or_empty(), 256)
    matches_df = _find_matches(
        docs_df.select(digest.alias("digest"), "text"), items_df, schemes
    )

    join_key = temp_column_name()
    summary_col = temp_column_name()
    word_count_col = temp_column_name()
    keyed_df = docs_df.withColumns(
        {
            join_key: digest,
            word_count_col: F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)),
        }
    )
    joined_df = (
        Lookup.of(_aggregate_matches_by_text(matches_df))
        .named(join_key, summary_col)
        .join(keyed_df, join_key, "left")
    )
    result = make_struct(
        n_words=F.col(word_count_col).cast("long"),
        n_hit=F.coalesce(F.col(summary_col)["n_hit"], F.lit(0)).cast("long"),
        hit_spans=F.coalesce(F.col(summary_col)["hit_spans"], F.array()),
        item_ids=F.coalesce(F.col(summary_col)["item_ids"], F.array()),
        contaminated=F.col(summary_col).isNotNull(),
    )
    return with_struct_fields(joined_df, result).drop(
        join_key, summary_col, word_count_col
    )


@dataclass(frozen=True)
class _FingerprintScheme:
    """Uses `seed`-word fingerprints to detect any shared span of `shortest` to `longest` words."""

    seed: int
    shortest: int
    longest: int

    def fingerprints(self, words: Column) -> Column:
        """Build (fingerprint, place, before, onward) structs, null-padded; `before` is reversed."""
        seeds_per_window = self.shortest - self.seed + 1

        # Pack the position into the low bits so the minimum carries it and ties resolve leftmost.
        def hash_seeds(hashes: Column) -> Column:
            def hash_with_position(pos: Column) -> Column:
                seed_hash = F.xxhash64(
                    *_elements_at_offsets(hashes, pos, range(self.seed))
                )
                return seed_hash.bitwiseAND(~_POSITION_MASK) + pos

            return F.transform(
                indices(F.size(hashes) - self.seed + 1), hash_with_position
            )

        def winnow(seed_hashes: Column) -> Column:
            def window_min(pos: Column) -> Column:
                return reduce(
                    F.least,
                    _elements_at_offsets(seed_hashes, pos, range(seeds_per_window)),
                )

            return F.array_distinct(
                F.transform(
                    indices(F.size(seed_hashes) - seeds_per_window + 1), window_min
                )
            )

        def build_struct(packed_hash: Column, pos: Column) -> Column:
            return make_struct(
                fingerprint=F.shiftright(packed_hash, _POSITION_MASK.bit_length()),
                place=pos,
                before=F.array(
                    *_elements_at_offsets(words, pos, range(-1, -seeds_per_window, -1))
                ).cast("array<string>"),
                onward=F.array(*_elements_at_offsets(words, pos, range(self.longest))),
            )

        def build_structs(packed_hashes: Column) -> Column:
            positions = F.transform(
                packed_hashes, lambda x: x.bitwiseAND(_POSITION_MASK).cast("int")
            )
            return F.zip_with(packed_hashes, positions, build_struct)

        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return reduce(let, (hash_seeds, winnow, build_structs), word_hashes)


def _elements_at_offsets(values: Column, pos: Column, offsets: range) -> list[Column]:
    """Return the elements at `offsets` from `pos`. Much cheaper than `slice` inside a lambda."""
    return [F.get(values, pos + offset) for offset in offsets]


def _build_schemes(
    window_lengths: list[int], seed_words: int
) -> list[_FingerprintScheme]:
    """Build one scheme for windows of at least `seed_words` words, and one per shorter length."""
    long_lengths = [length for length in window_lengths if length >= seed_words] or [
        seed_words
    ]
    short_schemes = [
        _FingerprintScheme(length, length, length)
        for length in window_lengths
        if 0 < length < seed_words
    ]
    return [
        _FingerprintScheme(seed_words, min(long_lengths), max(long_lengths)),
        *short_schemes,
    ]


def _find_matches(
    texts_df: DataFrame, items_df: DataFrame, schemes: list[_FingerprintScheme]
) -> DataFrame:
    """Return (digest, item_id, start, end) for word spans shared by a text and a benchmark item."""
    item_fingerprints = (
        F.when(
            F.col("window").between(scheme.shortest, scheme.longest),
            scheme.fingerprints(F.col("words")),
        )
        for scheme in schemes
    )
    # Group items that share a phrase, such as a common instruction, to limit join fan-out.
    index = Lookup.of(
        items_df.select("item_id", "window", F.inline(F.coalesce(*item_fingerprints)))
        .groupBy(
            "fingerprint",
            "window",
            "before",
            "onward",
            F.xxhash64("item_id") % _ITEM_LISTS,
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(
            "fingerprint",
            F.struct("window", "before", "onward", "item_ids").alias("item"),
        )
    )
    text_fingerprints = let(
        normalized_words(text_or_empty()),
        lambda words: F.concat(*(scheme.fingerprints(words) for scheme in schemes)),
    )
    candidates_df = index.join(
        _find_candidates(texts_df, text_fingerprints, index), "fingerprint"
    )
    span = make_struct(
        start=F.col("place")
        - _common_prefix_length(F.col("before"), F.col("item.before")),
        end=F.col("place")
        + _common_prefix_length(F.col("onward"), F.col("item.onward")),
    )
    return (
        with_struct_fields(candidates_df, span)
        .filter(F.col("end") - F.col("start") >= F.col("item.window"))
        .select(
            "digest", F.explode_outer("item.item_ids").alias("item_id"), "start", "end"
        )
    )


def _find_candidates(
    texts_df: DataFrame, fingerprints: Column, index: Lookup
) -> DataFrame:
    """Explode fingerprints into rows, prefiltering against `index` if it cannot be broadcast."""
    fingerprints_df = texts_df.select("digest", F.inline(fingerprints))
    if index.fits_broadcast:
        return fingerprints_df
    # Without context words, the join keys of a much larger benchmark can still be broadcast.
    index_keys = Lookup.of(index.rows.select("fingerprint").distinct())
    if index_keys.fits_broadcast:
        return stage(index_keys.prefilter(fingerprints_df, "fingerprint"))
    return stage(_prefilter_with_shuffle_join(texts_df, fingerprints, index_keys))


def _prefilter_with_shuffle_join(
    texts_df: DataFrame, fingerprints: Column, index_keys: Lookup
) -> DataFrame:
    """Shuffle only three integers per fingerprint, then join matches back for their context words.

    Duplicate texts share a `text_key`. Collisions between distinct texts only add extra candidates.
    """
    keyed_df = texts_df.withColumn("text_key", F.xxhash64("digest"))
    exploded = F.posexplode(fingerprints["fingerprint"]).alias("number", "fingerprint")
    match_lookup = Lookup.of(
        index_keys.join(stage(keyed_df.select("text_key", exploded)), "fingerprint")
        .groupBy("text_key")
        .agg(F.collect_set("number").alias("numbers"))
    )
    matched_fingerprints = let(
        fingerprints, lambda arr: F.transform("numbers", lambda i: F.get(arr, i))
    )
    return match_lookup.join(keyed_df, "text_key").select(
        "digest", F.inline(matched_fingerprints)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.array_append(
        F.zip_with(left, right, lambda a, b: (a == b).eqNullSafe(True)), False
    )
    return (F.array_position(is_equal, False) - 1).cast("int")


def _aggregate_matches_by_text(matches_df: DataFrame) -> DataFrame:
    """Summarize matches per digest. Map-side aggregation deduplicates those of identical texts."""

    def summarize(positions: Column) -> Column:
        def is_span_boundary(direction: int):
            return lambda pos, i: ~F.get(positions, i + direction).eqNullSafe(
                pos + direction
            )

        spans = F.zip_with(
            F.filter(positions, is_span_boundary(-1)),
            F.filter(positions, is_span_boundary(1)),
            lambda first, last: make_struct(start=first, end=last + 1),
        )
        return make_struct(
            n_hit=F.size(positions), hit_spans=spans, item_ids=F.sort_array("item_ids")
        )

    run_positions = F.transform(
        "runs", lambda run: F.sequence(run["start"], run["end"] - 1)
    )
    matched_positions = F.sort_array(F.array_distinct(F.flatten(run_positions)))
    return (
        matches_df.groupBy("digest")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("runs"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .select("digest", let(matched_positions, summarize).alias("found"))
    )
