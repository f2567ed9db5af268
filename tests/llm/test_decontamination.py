from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from passbook.llm.decontamination import (
    BROADCAST_BENCHMARK_BYTES,
    drop_contaminated,
    measure_contamination,
)
from passbook.llm.queries import benchmark_overlap
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_words,
    build_ngrams,
    sha256,
)
from tests.support import load, rows, create_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BENCHMARK_BYTES, 0], ids=["broadcast", "shuffle"]
)


def compute_expected_overlaps(texts, items) -> Counter:
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    overlaps = Counter()
    for item_id, text in items:
        for item_ngram in build_ngrams(
            split_words(text), min(13, len(split_words(text)) or 1)
        ):
            item_ids_by_ngram[item_ngram].add(item_id)
    for doc_id, text in texts:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(build_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        overlaps[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(map(str, matched_item_ids))),
            0 < 20 * len(matched_positions) >= len(words),
        ] += 1
    return overlaps


def collect_contamination(*args, **kwargs) -> Counter:
    return Counter(
        (*row[:3], tuple(row[3]), row[4])
        for row in measure_contamination(*args, **kwargs).collect()
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_finds_all_ngrams_of_variable_length_items_in_repetitive_texts(
    spark, broadcast_bytes
):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices("abc", k=5 + i % 25))) for i in range(75)]
    items += [
        (100 + size, " ".join(generate_words(size, size))) for size in range(1, 15)
    ]
    texts = []
    for i in range(150):
        excerpts = [
            text.split()[rng.randrange(3) :][: rng.choice([12, 13, 30])]
            for _, text in rng.sample(items, 2)
        ]
        texts.append(
            (
                i,
                " ".join(
                    excerpts[0] + rng.choices("abcd", k=rng.randrange(60)) + excerpts[1]
                ),
            )
        )
    actual = collect_contamination(
        documents(spark, texts),
        create_dataframe(spark, BENCHMARK_SCHEMA, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert actual == compute_expected_overlaps(texts, items)


@PARAMETRIZE_JOIN_STRATEGY
def test_handles_edge_case_rows(spark, broadcast_bytes):
    question = " ".join(generate_words("question", 13))
    items = [
        (10, question),
        (9, question),
        (9, question),
        (None, "Nameless item"),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, "la " * 900)]
    texts = [
        (1, f"{question} {'pad ' * 247}"),
        (2, f"{question} {'pad ' * 248}"),
        (3, question.replace(" ", "_\n-")),
    ]
    texts += [(4, None), (5, ""), (None, "NAMELESS, item."), (6, "la " * 100_000)]
    texts += [(7, "clean"), (7, question), texts[0]]
    input_df = corpus.with_clashing_columns(documents(spark, texts))
    benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, items)
    assert collect_contamination(
        input_df, benchmark_df, broadcast_bytes=broadcast_bytes
    ) == compute_expected_overlaps(texts, items)
    clean_df = drop_contaminated(
        input_df, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    corpus.assert_columns_untouched(clean_df, input_df)
    assert rows(clean_df, "doc_id", "text") == [
        texts[1],
        (4, None),
        (5, ""),
        (7, "clean"),
    ]


def test_handles_empty_inputs(spark):
    assert list(
        collect_contamination(
            documents(spark, [(1, "a b")]),
            create_dataframe(spark, BENCHMARK_SCHEMA, []),
        )
    ) == [(1, 2, 0, (), False)]
    assert not collect_contamination(
        documents(spark, []), create_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    )


def test_sample_documents(spark, small_dir):
    texts = [(row["doc_id"], row["text"]) for row in load(small_dir, "documents")]
    expected = compute_expected_overlaps(
        texts, [row.values() for row in load(small_dir, "benchmark")]
    )
    assert any(contaminated for *_, contaminated in expected)
    expected_digests = [
        (*counts, len(ids), sha256(",".join(ids)), contaminated)
        for *counts, ids, contaminated in expected
    ]
    assert rows(benchmark_overlap(spark, small_dir)) == sorted(expected_digests)
