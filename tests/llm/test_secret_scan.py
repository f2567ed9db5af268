"""All credentials in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from passbook.llm import randomness
from passbook.llm.queries import secret_spans
from passbook.llm.secret_scan import find_secrets
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, sha256, with_clashing_columns
from tests.support import load, append_parquet_file, rows

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def compute_expected_matches(text: str | None) -> list[tuple]:
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def generate_random_key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def test_pattern_matches_equal_python_regex_on_edge_cases(spark):
    rng = random.Random(9)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "token=",
        "secret: '",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "ffff",
        "7",
        "x.y",
    ]
    values = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 80))))
        for doc_id in range(800)
    ]
    boundary_cases = [
        "token=12345678901",
        "token=123456789012",
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
        "f" * 15,
        "f" * 16,
    ]
    long_texts = ["é token=0123456789abcdef " * 20_000, "f" * 300_000]
    values += [
        *enumerate([*boundary_cases, *long_texts, None, ""], 1000),
        (None, boundary_cases[1]),
        (1001, boundary_cases[1]),
    ]
    actual = Counter(
        (
            doc_id,
            *[
                (span.kind, span.start, span.end)
                for span in secrets
                if span.kind != "random"
            ],
        )
        for doc_id, secrets in find_secrets(
            with_clashing_columns(documents(spark, values))
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *compute_expected_matches(text)) for doc_id, text in values
    )
    assert find_secrets(documents(spark, [])).isEmpty()


def test_assignment_span_includes_name_and_value(spark, tmp_path):
    texts = [
        "😀 Token: '" + "f" * 16 + "'",
        "api_key=AKIA" + "Z" * 14,
        "password = 12345678901",
    ]
    append_parquet_file(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, list(enumerate(texts))
    )
    assert rows(
        secret_spans(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    ) == [
        (0, 1, 0, 1, sha256("assign:2:26,hex:10:26")),
        (1, 1, 1, 0, sha256("assign:0:26,access:8:26")),
        (2, 0, 0, 0, sha256("")),
    ]


def test_distinguishes_bare_random_keys_from_words_and_patterns(spark):
    rng = random.Random(10)
    nouns = [
        "account",
        "manager",
        "factory",
        "request",
        "handler",
        "service",
        "builder",
        "context",
        "default",
    ]
    keys = [
        generate_random_key(rng, encoding, size)
        for encoding in randomness.ENCODINGS
        for size in (24, 40, 64) * 20
    ]
    non_secrets = ["".join(map(str.title, rng.sample(nouns, 4))) for _ in range(100)]
    non_secrets += [
        separator.join(rng.sample(nouns, 4))
        for separator in ("", "_", "/", "-")
        for _ in range(40)
    ]
    non_secrets += [
        "0123456789abcdef" * 2,
        "deadbeef" * 4,
        "A" * 40,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        str(3**60),
    ]
    texts = [f"é ({token}) end" for token in keys + non_secrets]
    detected = {
        texts[doc_id][span.start : span.end]
        for doc_id, secrets in find_secrets(
            documents(spark, enumerate(texts))
        ).collect()
        for span in secrets
        if span.kind == "random"
    }
    assert detected <= set(keys)
    assert len(detected) >= 0.97 * len(keys)


def test_detects_short_keys_and_keys_embedded_in_paths(spark):
    rng = random.Random(12)
    short_cases = [
        ("é ({}) end", generate_random_key(rng, "base62", size))
        for size in (16, 17, 18, 19) * 10
    ]
    url_template = "é https://host.invalid/my-files/{}/raw_view end"
    path_cases = [
        (url_template, generate_random_key(rng, encoding, 40))
        for encoding in ("base62", "base64url") * 15
    ]
    path_cases += [
        ("é old_key-{}_v2/raw end", generate_random_key(rng, "base64", 40))
        for _ in range(10)
    ]
    non_secrets = [
        "Responsibilities misunderstanding",
        "docs/internationalization-guide/getting_started",
    ]
    texts = [
        template.format(key) for template, key in short_cases + path_cases
    ] + non_secrets
    spans = {
        doc_id: [(span.start, span.end) for span in secrets if span.kind == "random"]
        for doc_id, secrets in find_secrets(
            documents(spark, enumerate(texts))
        ).collect()
    }
    detected = [
        any(key in texts[n][start:end] for start, end in spans[n])
        for n, (_, key) in enumerate(short_cases + path_cases)
    ]
    assert sum(detected[:40]) >= 39 and sum(detected[40:]) >= 39
    assert not spans[80] and not spans[81]
    assert all(
        left[1] <= right[0]
        for doc_spans in spans.values()
        for left, right in zip(doc_spans, doc_spans[1:])
    )


def test_p_values_for_known_patterns_and_random_tokens(spark):
    rng = random.Random(11)
    tokens = [
        "0f" * 8,
        "0123456789abcdef",
        *[generate_random_key(rng, "hex", 64) for _ in range(2000)],
    ]
    p_values = randomness.run_randomness_tests(
        col("text"), randomness.infer_encoding(col("text"))
    )
    p_values_df = (
        documents(spark, enumerate(tokens))
        .select("doc_id", p_values.alias("p"))
        .orderBy("doc_id")
    )
    alternating, ascending, *random_rows = p_values_df.withColumn(
        "all", randomness.combine_p_values(col("p"))
    ).collect()
    assert alternating.p.runs == pytest.approx(math.erfc(math.sqrt(15 / 2)), abs=1e-6)
    assert alternating.p.symbols < 1e-9 and alternating.p.serial < 1e-9
    assert (
        ascending.p.symbols > 0.99
        and ascending.p.classes > 0.9
        and ascending.p.runs < 0.001
    )
    for alpha in (0.05, 0.5):
        assert sum(row.all <= alpha for row in random_rows) / len(
            random_rows
        ) == pytest.approx(alpha, rel=0.4)


def test_secret_spans_match_reference_on_sample_documents(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in load(f"{data_root}/sf0.01", "documents")
    }
    actual = rows(secret_spans(spark, f"{data_root}/sf0.01"))
    assert [row[0] for row in actual] == sorted(texts) and any(row[1] for row in actual)
    for doc_id, *counts, base_sha256, spans, n_random in actual:
        matches = compute_expected_matches(texts[doc_id])
        expected_spans = [":".join(map(str, span)) for span in matches]
        assert counts == [
            sum(span[0] == kind for span in matches) for kind, *_ in PATTERNS
        ]
        assert base_sha256 == sha256(",".join(expected_spans))
        assert [
            span for span in spans.split(",") if span and not span.startswith("random")
        ] == expected_spans
        assert spans.count("random") == n_random
