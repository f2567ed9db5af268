from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from passbook.llm.count_tree import CountTree, TokenSets
from passbook.llm.jaccard_join import (
    TILE_WORDS,
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from passbook.llm.words import Words
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_words,
    shingles_of,
)
from tests.support import rows


def compute_expected_pairs(
    texts: dict[int, str], threshold_percent: int = 80
) -> list[tuple]:
    shingles = {doc_id: shingles_of(text) for doc_id, text in sorted(texts.items())}
    pairs = (
        (b, a, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in itertools.combinations(shingles, 2)
    )
    return sorted(
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= threshold_percent * pair[3]
    )


def compute_expected_groups(
    texts: dict[int, str], threshold_percent: int = 80
) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id in texts}
    for *pair, _, _ in compute_expected_pairs(texts, threshold_percent):
        min_label, max_label = sorted(map(labels.get, pair))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(shingles_of(texts[doc_id])), labels[doc_id])
        for doc_id in sorted(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate texts with varying Jaccard similarity.

    Includes near-duplicates above and below the threshold, a chain of overlapping texts, templates with
    variable-length suffixes, and exact duplicates.
    """
    rng = random.Random(5)
    base = generate_words("base", 120)
    chain = generate_words("chain", 400)
    template = generate_words("template", 44)
    word_lists = [replace_random_words(base, i, i % 5) for i in range(90)]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [
        template + generate_words(("tail", i % 30), 2 + i % 11) for i in range(60)
    ]
    word_lists += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(80)]
    word_lists += [generate_words(i, 50) for i in range(20)] + [
        generate_words(0, 50)
    ] * 5
    rng.shuffle(word_lists)
    return {i - 40: " ".join(words) for i, words in enumerate(word_lists)}


@pytest.mark.parametrize(
    ("percent", "tile_words"), [(80, TILE_WORDS), (80, 2500), (55, 4000)]
)
def test_groups_match_brute_force_reference(spark, texts, percent, tile_words):
    groups_df = group_near_duplicates(
        documents(spark, texts.items()), percent, tile_words=tile_words
    )
    assert rows(groups_df) == compute_expected_groups(texts, percent)


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    min_doc_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    expected = compute_expected_pairs(
        {doc_id: text for text, doc_id in min_doc_id_by_text.items()}
    )
    assert (
        rows(similar_pairs(documents(spark, texts.items()), tile_words=5000))
        == expected
    )


def test_count_tree_prunes_most_candidate_pairs(monkeypatch):
    word_lists = [
        replace_random_words(generate_words(i % 10, 300), i, 1) for i in range(400)
    ]
    token_sets = TokenSets(
        *Words.split(pa.array(map(" ".join, word_lists))).shingles(5), 80
    )
    verified_pairs = []
    original_overlap = token_sets.overlap
    monkeypatch.setattr(
        token_sets,
        "overlap",
        lambda *pair: verified_pairs.append(pair) or original_overlap(*pair),
    )
    doc_indices = np.arange(400)
    labels = np.arange(400)
    for probe, member, _ in CountTree.build(token_sets, doc_indices).similar(
        doc_indices, labels
    ):
        labels[labels == labels[probe]] = labels[member]
    assert len(set(labels)) == 10
    assert len(verified_pairs) < 450


def test_handles_edge_case_rows(spark):
    words = generate_words("edge", 15)
    long_doc = generate_words("long", 80_000)
    tokenized_docs = [
        *[
            (1, words[:12]),
            (2, words[:14]),
            (3, generate_words("apart", 11)),
            (4, generate_words("apart", 13)),
        ],
        *[
            (5, ["Two", "WORDS"]),
            (6, ["two\twords\n"]),
            (7, ["É"]),
            (8, ["é"]),
            (9, []),
            (10, [" "]),
        ],
        *[
            (11, long_doc),
            (12, replace_random_words(long_doc, 1, 100)),
            (12, replace_random_words(long_doc, 1, 100)),
            (None, long_doc),
            (13, ["é"]),
            (13, ["x"]),
        ],
    ]
    records = [(doc_id, " ".join(tokens)) for doc_id, tokens in tokenized_docs] + [
        (14, None),
        (14, None),
    ]
    input_df = corpus.with_clashing_columns(documents(spark, records))
    assert rows(group_near_duplicates(input_df)) == [
        *[
            (None, 79_996, None),
            (1, 8, 1),
            (2, 10, 1),
            (3, 7, 3),
            (4, 9, 4),
            (5, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
        ],
        *[
            (8, 1, 8),
            (9, 0, 9),
            (10, 0, 10),
            (11, 79_996, 11),
            (12, 79_996, 11),
            (12, 79_996, 11),
        ],
        *[(13, 1, 8), (13, 1, 8), (14, 0, 14), (14, 0, 14)],
    ]
    deduplicated_df = drop_near_duplicates(input_df)
    corpus.assert_columns_untouched(deduplicated_df, input_df)
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        14,
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
