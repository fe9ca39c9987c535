"""Small test corpora. All languages, texts and credentials in them are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

SYLLABLES = {
    "aa": "ka lo mi tu ren sa ko li ma nu".split(),
    "bb": "sch ber ung ö ach pf ein ver tz ge".split(),
    "cc": "жа ри вол ня ст ко ше дю пр ым".split(),
}


def generate_prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows covering common edge cases.

    Includes duplicate texts, shared passages, nulls, tied IDs, identical rows and a long text.
    """
    rng = random.Random(7)
    original = generate_prose(rng, 200)
    passage = generate_prose(rng, 40, "bb")
    texts = [
        generate_prose(rng, rng.randint(1, 120), rng.choice(list(SYLLABLES)))
        for _ in range(30)
    ]
    texts += [original] * 4 + [
        apply_random_edits(rng, original, n_edits) for n_edits in (1, 1, 2, 3, 8, 30)
    ]
    texts += [
        f"{generate_prose(rng, 9)} {passage[rng.randrange(60) :]} {generate_prose(rng, 5)}"
        for _ in range(20)
    ]
    texts += [
        original.upper(),
        original.replace(" ", " \t\r\n"),
        f"{passage}\n{passage}",
    ]
    texts += [None, None, "", " \n\t\x0b\x0c\r", "one", "a\x00b \x1c\x85\xa0 É"]
    texts += ["😀 " * 40, "😀" * 30]
    texts += [
        "a" * 300,
        "a" * 70,
        "ab " * 90,
        "ab " * 14,
        "\x00" * 80,
        "\x00" * 60,
        "12 34 !?",
    ]
    texts.append(
        f"{generate_prose(rng, 12_000)} {original} {generate_prose(rng, 12_000, 'cc')}"
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    null_id_text = generate_prose(rng, 50)
    tied_id_text = generate_prose(rng, 50)
    rows += [
        (None, original),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (2**63 - 1, passage),
    ]
    return rows + [
        (500, tied_id_text),
        (500, tied_id_text),
        (500, f"{tied_id_text} {passage}"),
        (-(2**63), passage[:90]),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def make_numbered_documents_df(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(
    spark: SparkSession,
    data_dir: Path,
    rows: Sequence[tuple],
    benchmark_items: Sequence[tuple] = (),
) -> str:
    """Write (doc_id, text, lang) documents and (item_id, text) benchmark items; return the path."""
    docs = make_df(spark, rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)
