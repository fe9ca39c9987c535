"""Test BPE encoding against tiktoken and verify that decoding round-trips."""

import base64
import os
import random
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import make_documents_df, make_edge_case_documents
from tests.tables import make_df
from webvane.errors import WebvaneError
from webvane.llm import bpe
from webvane.llm.perfect_hash import PerfectHash


def load_tiktoken_encoding(name: str) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.read_vocabulary(str(path)), encoding


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    vocabulary, reference = load_tiktoken_encoding(name)
    rows = make_edge_case_documents() + [
        (1, "I'll don't  WE'RE <|endoftext|> 1234\n\n x "),
        (2, "ab" * 5000),
    ]
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary)
    results = encoded_df.withColumn(
        "decoded", bpe.decoded("token_ids", vocabulary)
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_assigned_code_points_match_tiktoken():
    vocabulary, reference = load_tiktoken_encoding(bpe.DEFAULT_RANK_FILE)
    # Skip unassigned code points: libraries with newer Unicode data may treat them as letters.
    characters = (
        c for c in map(chr, range(0x20000)) if category(c) not in ("Cs", "Cn")
    )
    texts = [f"{c}'s  {c}" for c in characters]
    token_ids = (
        bpe.Encoder(vocabulary).encoded(pa.array(texts, pa.binary())).to_pylist()
    )
    assert [
        text
        for text, ids in zip(texts, token_ids)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_unknown_ids_decode_to_null(spark):
    vocabulary = bpe.build_vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"hi": 300}
    )
    cases = [[300, 33], [], [299], [-1], [301], None]
    ids_df = make_df(spark, list(zip(cases)), "ids array<int>")
    decoded = [
        value for (value,) in ids_df.select(bpe.decoded("ids", vocabulary)).collect()
    ]
    assert decoded == [b"hi!", b"", None, None, None, None]


def test_vocabulary_requires_every_byte():
    with pytest.raises(WebvaneError, match="each byte"):
        bpe.build_vocabulary({b"a": 0})


@pytest.mark.parametrize("count", [1, 2, 7, 5000])
def test_hash_is_perfect_and_minimal(count):
    keys = np.array(random.Random(count).sample(range(2**62), count), np.uint64)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(count))
