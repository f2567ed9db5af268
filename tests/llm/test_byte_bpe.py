from __future__ import annotations

import base64
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from passbook.llm.byte_bpe import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    BpeModel,
    decode_tokens,
    encode_documents,
)
from passbook.llm.queries import token_digests
from tests.llm.corpus import documents, sha256, with_clashing_columns
from tests.support import load, rows


def get_ranks_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(name: str):
    entries = (
        line.rpartition(b" ") for line in get_ranks_path(name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips_on_edge_cases(spark, name):
    rng = random.Random(4)
    fragments = [
        *" \t\n\r\0\x1c\x1f\x85\xa0᠎ 　﻿�▁ſK٣½語😀é",
        "é",
        "'s",
        "'LL",
        "  ",
        " the",
        "12",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    texts += [
        "",
        None,
        "<|endoftext|> <unk> <s>",
        "a" * 20_001,
        " " * 5000,
        "=" * 777,
        "many words, " * 60_000,
    ]
    texts += [
        "".join(f" {chr(codepoint)}x{chr(codepoint)}" for codepoint in range(0x800))
    ]
    records = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    model = BpeModel.from_file(str(get_ranks_path(name)))
    encode = load_tiktoken_encoder(name)
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, records)), model
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in records
    ]
    assert rows(encoded_df.withColumn("bytes", decode_tokens("token_ids", model))) == [
        *expected[-2:],
        *expected[:-2],
    ]


def test_handles_vocabulary_with_rank_gaps_and_token_unreachable_by_merges(spark):
    model = BpeModel.from_ranks(
        {bytes([byte]): byte for byte in range(256)}
        | {b"bc": 256, b"ab": 258, b"xyz": 259}
    )
    encoded_df = encode_documents(
        documents(spark, [(1, "abc"), (2, "xyz"), (3, "xyzab")]), model
    )
    assert rows(encoded_df) == [(1, [97, 256]), (2, [259]), (3, [120, 121, 122, 258])]

    records = [
        (1, [258, 0]),
        (2, []),
        (3, None),
        (4, [257]),
        (5, [-1]),
        (6, [999]),
        (7, [None]),
    ]
    input_df = spark.createDataFrame(records, "n int, ids array<int>")
    decoded_df = input_df.select("n", decode_tokens("ids", model).alias("bytes"))
    assert rows(decoded_df) == [
        (1, b"ab\0"),
        (2, b""),
        *[(i, None) for i in range(3, 8)],
    ]
    assert encode_documents(documents(spark, []), model).isEmpty()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BpeModel.from_ranks({b"a": 0})


def test_sample_documents(spark, small_dir):
    encode = load_tiktoken_encoder(DEFAULT_RANKS_FILE)
    expected = []
    for row in load(small_dir, "documents"):
        ids = encode(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(row["text"]),
            )
        )
    assert rows(token_digests(spark, small_dir)) == sorted(expected)
