from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from passbook.llm import shared_stretches, substring_dedup
from passbook.llm.census import run_map_reduce
from passbook.llm.compact_windows import find_compact_windows
from passbook.llm.crowds import SharedShingleJob
from passbook.llm.queries import repeated_passages
from passbook.llm.shared_stretches import DenseSpanSearch, dense_spans
from passbook.llm.substring_dedup import remove_passages, find_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lowercase_ascii,
    generate_words,
    shingles_of,
    words_of,
)
from tests.support import load, rows


def assert_sound_and_complete(
    texts: dict[int, str], passages: list, min_words: int = 50
) -> None:
    """Assert that reported similarities are correct and passages cover every ``min_words``-gram seen in a lower doc_id."""
    covered_spans = defaultdict(list)
    for passage in passages:
        passage_text = texts[passage.doc_id][passage.start : passage.end]
        left, right = map(
            shingles_of,
            (
                passage_text,
                texts[passage.source_doc_id][passage.source_start : passage.source_end],
            ),
        )
        assert passage.source_doc_id < passage.doc_id
        assert passage.n_words == len(words_of(passage_text)) >= min_words
        assert passage.similarity == len(left & right) / len(left | right) >= 0.8
        covered_spans[passage.doc_id].append((passage.start, passage.end))
    first_doc_by_ngram = {}
    for doc_id, text in sorted(texts.items()):
        for ngram in corpus.build_ngrams(
            list(re.finditer(r"[^ \t-\r]+", lowercase_ascii(text))), min_words
        ):
            if (
                first_doc_by_ngram.setdefault(tuple(word[0] for word in ngram), doc_id)
                < doc_id
            ):
                assert all(
                    any(
                        start <= word.start() < end
                        for start, end in covered_spans[doc_id]
                    )
                    for word in ngram
                )


def replace_words_at(words: list[str], seed: object, *positions: int) -> list[str]:
    replacements = dict(
        zip(positions, generate_words(("change", seed), len(positions)))
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_every_long_subsequence_lies_in_exactly_one_window_with_its_min_hash(
    texts, min_length
):
    tokens = [token for text in texts for token in text]
    offsets = np.cumsum([0, *map(len, texts)])
    windows = list(
        zip(
            *find_compact_windows(
                np.array(tokens, np.uint64) << np.uint64(32), offsets, min_length
            )
        )
    )
    for low, high in zip(offsets, offsets[1:]):
        for start, end in (
            (start, end)
            for start in range(low, high)
            for end in range(start + min_length, high + 1)
        ):
            min_hashes = [
                tokens[root]
                for first, root, last in windows
                if first <= start <= root < end <= last
            ]
            assert min_hashes == [min(tokens[start:end])]


@settings(deadline=None)
@given(st.lists(st.booleans(), max_size=40), st.integers(1, 12))
def test_dense_spans_match_brute_force(mask, min_length):
    spans = (
        (start, end)
        for start in range(len(mask))
        for end in range(start + min_length, len(mask) + 1)
    )
    expected = [
        (a, b)
        for a, b in spans
        if mask[a] and mask[b - 1] and 5 * sum(mask[a:b]) >= 4 * (b - a)
    ]
    actual = zip(*dense_spans(np.array(mask, bool), min_length, 0.8))
    assert {i for span in actual for i in range(*span)} == {
        i for span in expected for i in range(*span)
    }


@pytest.fixture(scope="module")
def planted(spark):
    passage = generate_words("passage", 50)
    lines = [generate_words(("line", i), 14) for i in range(4)]
    texts = {
        doc_id: generate_words(doc_id, 30 + doc_id)
        + passage
        + generate_words(-doc_id, 20)
        for doc_id in range(1, 40)
    }
    texts |= {
        50 + i: generate_words(50 + i, 60) + generate_words("short", 49)
        for i in range(2)
    }
    # Two documents share a full passage, while earlier documents each contain only one of its lines.
    texts |= {
        60 + i: generate_words(60 + i, 3) + line * 5 for i, line in enumerate(lines)
    }
    texts |= {70 + i: generate_words(70 + i, 80) + sum(lines, []) for i in range(2)}
    for doc_id in range(100, 160, 2):
        texts[doc_id] = (
            generate_words(doc_id, 70)
            + generate_words(("near", doc_id), 200)
            + generate_words(-doc_id, 70)
        )
        texts[doc_id + 1] = generate_words(doc_id + 1, 90) + replace_random_words(
            generate_words(("near", doc_id), 200), doc_id, 4
        )
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    texts[2] = texts[2].replace("a", "A").replace(" ", " \n\t")
    return texts, find_repeated_passages(documents(spark, texts.items())).collect()


def test_injected_passage_detection_is_sound_and_complete(planted):
    assert_sound_and_complete(*planted)


def test_shared_passage_yields_one_row_per_later_document(planted):
    actual = sorted(
        (row.doc_id, row.source_doc_id, row.n_words)
        for row in planted[1]
        if row.doc_id < 100
    )
    assert actual == [(doc_id, 1, 50) for doc_id in range(2, 40)] + [(71, 70, 56)]


def test_edited_passages_are_almost_fully_matched(planted):
    near_duplicate_ids = {
        row.doc_id for row in planted[1] if row.n_words >= 190 and row.similarity < 1
    }
    assert near_duplicate_ids == set(range(101, 160, 2))


def test_detects_excerpt_of_near_duplicate(spark):
    texts = {}
    for doc_id in range(0, 90, 3):
        texts[doc_id] = generate_words(doc_id, 300)
        texts[doc_id + 1] = replace_words_at(texts[doc_id], doc_id, 118, 136)
        texts[doc_id + 2] = (
            generate_words(doc_id + 1, 40)
            + texts[doc_id + 1][100:155]
            + generate_words(doc_id + 2, 40)
        )
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    passages = find_repeated_passages(documents(spark, texts.items())).collect()
    assert len({row.doc_id for row in passages if row.doc_id % 3 == 2}) == 30
    assert_sound_and_complete(texts, passages)


def test_variant_chains_match_all_pairs_comparison(spark):
    variants = {}
    for base_id in range(0, 300, 10):
        variants[base_id] = generate_words(("chain", base_id), 60)
        for variant_id, positions in enumerate(
            [(20, 40), (30,), (10,), (50,)], base_id + 1
        ):
            variants[variant_id] = replace_words_at(
                variants[variant_id - 1], variant_id, *positions
            )
    # Earlier documents together contain nearly all shingles of these pairs, but each contains only a few.
    for base_id in range(300, 500, 10):
        passage = generate_words(("scattered", base_id), 60)
        variants |= {base_id + i: passage[7 * i : 7 * i + 11] for i in range(8)}
        variants |= {
            base_id + 8: passage,
            base_id + 9: replace_words_at(passage, base_id, 30),
        }
    texts = {
        n: " ".join(
            generate_words(("head", n), 30) + words + generate_words(("tail", n), 30)
        )
        for n, words in variants.items()
    }
    shingles = {
        doc_id: shingles_of(" ".join(words)) for doc_id, words in variants.items()
    }
    expected = {
        a
        for a in shingles
        for b in shingles
        if b < a
        and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    }
    passages = find_repeated_passages(documents(spark, texts.items())).collect()
    actual = {
        row.doc_id
        for row in passages
        if texts[row.doc_id][row.start : row.end].split() == variants[row.doc_id]
    }
    assert len(actual) == len(expected) == 110 and actual == expected
    assert_sound_and_complete(texts, passages)


def test_passages_in_repetitive_texts_are_independent_of_partitioning(spark):
    rng = random.Random(1)
    lines = [generate_words(("line", i), 2 + i) for i in range(7)]
    texts = {
        doc_id: " ".join(sum(rng.choices(lines, k=rng.randint(1, 12)), []))
        for doc_id in range(120)
    }
    results = [
        sorted(
            find_repeated_passages(
                documents(spark, texts.items(), num_partitions), 20
            ).collect()
        )
        for num_partitions in (1, 7)
    ]
    assert results[0] == results[1]
    assert_sound_and_complete(texts, results[0], 20)


def build_tile(variants: list[list[str]], target_masks: list[list[bool]]) -> pa.Table:
    """Build a tile in which each text is both a source row and a search row that probes all its shingles."""
    sources = [
        {"doc_id": n, "text_key": 0, "start": 0, "text": " ".join(words)}
        for n, words in enumerate(variants)
    ]
    searches = [
        row | {"probes": list(range(len(mask))), "wanted": mask}
        for row, mask in zip(sources, target_masks)
    ]
    return pa.Table.from_pylist(searches + sources)


def test_dissimilar_variants_skip_pairwise_verification():
    verifier = substring_dedup._PassageVerifier(50, 5, 0.8)
    verify_calls = []

    def verify_spy(query, source, target_mask):
        verify_calls.append(len(query))
        return verifier.passages(query, source, target_mask)

    variants = [
        replace_words_at(generate_words("template", 60), seed, 20, 40)
        for seed in range(100)
    ]
    variants.append(replace_words_at(variants[70], "close", 30))
    result = DenseSpanSearch(50, 5, 0.8, verify_spy, verifier.longest_gap).compare(
        build_tile(variants, [[True] * 56] * 101)
    )
    assert result.select(["doc_id", "source_doc_id"]).to_pylist() == [
        {"doc_id": 100, "source_doc_id": 70}
    ]
    assert len(verify_calls) == 1


@pytest.mark.parametrize(
    "width, similarity", [(1, 0.8), (2, 0.5), (3, 0.8), (3, 1.0), (2, 0.01)]
)
def test_similarity_bound_pruning_drops_no_passages(monkeypatch, width, similarity):
    rng, variants = random.Random(width), []
    for doc_id in range(150):
        words = generate_words("template", 70)
        for step in range(rng.randint(1, 6)):
            edit_start = rng.randrange(len(words))
            copy_start = rng.randrange(len(words))
            count = rng.choice([0, 1, 1, 3, 14])
            replacements = (
                generate_words((doc_id, step), count),
                words[copy_start : copy_start + count],
                [words[edit_start]] * count,
            )
            words[edit_start : edit_start + rng.randint(0, 3)] = rng.choice(
                replacements
            )
        variants.append(words)
    tile = build_tile(
        variants,
        [[rng.random() < 0.3 for _ in words[width - 1 :]] for words in variants],
    )
    verifier = substring_dedup._PassageVerifier(20, width, similarity)
    search = DenseSpanSearch(
        20, width, similarity, verifier.passages, verifier.longest_gap
    )
    pruned_result = search.compare(tile)

    def find_unpruned_ranges(self, matches, target_mask):
        global_positions = matches.row * 100_000 + matches.place
        starts, ends = map(
            global_positions.searchsorted,
            shared_stretches._dense_spans_from_positions(
                global_positions, self.min_shingles, self.similarity
            ),
        )
        return starts, ends, [True] * len(starts)

    monkeypatch.setattr(DenseSpanSearch, "_promising", find_unpruned_ranges)
    assert len(pruned_result) > 100 and pruned_result.equals(search.compare(tile))


def test_small_blocks_do_not_replicate_source_rows(spark, monkeypatch):
    texts = {
        n: " ".join(replace_words_at(generate_words(("family", n % 40), 60), n, 20, 40))
        for n in range(400)
    }
    captured_dfs = []
    original_tiles = shared_stretches._tiles
    monkeypatch.setattr(shared_stretches, "_BLOCK_BYTES", 16_000)
    monkeypatch.setattr(shared_stretches, "_SEARCH_BYTES", 16_000)
    monkeypatch.setattr(
        shared_stretches,
        "_tiles",
        lambda *args: captured_dfs.append(original_tiles(*args)) or captured_dfs[0],
    )
    find_repeated_passages(documents(spark, texts.items()))
    tiles = (
        captured_dfs[0]
        .agg(expr("collect_list(if(wanted IS NULL, doc_id, NULL)) AS sources"))
        .collect()
    )
    assert len(tiles) > 20 and sorted(
        doc_id for tile in tiles for doc_id in tile.sources
    ) == list(range(360))


def test_shared_shingles_match_brute_force_document_counts(spark):
    rng = random.Random(2)
    lines = [generate_words(("line", i), 3 + i) for i in range(9)]
    texts = {
        doc_id: sum(rng.choices(lines, k=rng.randint(0, 5)), generate_words(doc_id, 2))
        for doc_id in range(60)
    }
    input_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    actual = run_map_reduce(
        input_df.withColumn("stretch", expr("shiftleft(1L, int(doc_id))")),
        SharedShingleJob(5),
    )
    actual = {
        (row.doc_id, position): (run.crowd, run.holders, run.first_doc_id)
        for row in actual.collect()
        for run in row.shared
        for position in range(run.place, run.place + run.length)
    }
    shingles = {
        doc_id: set(corpus.build_ngrams(words, 5)) for doc_id, words in texts.items()
    }
    expected = {}
    for doc_id, words in texts.items():
        for position, shingle in enumerate(corpus.build_ngrams(words, 5)):
            if (
                len(
                    matching_ids := [
                        other_id
                        for other_id in shingles
                        if shingle in shingles[other_id]
                    ]
                )
                > 1
            ):
                expected[doc_id, position] = (
                    sum(1 << other_id for other_id in matching_ids),
                    len(matching_ids),
                    matching_ids[0],
                )
    assert expected and actual == expected


def test_verified_duplicate_does_not_materialize_per_word_rows(spark, monkeypatch):
    row_counts = []
    original_materialize = substring_dedup.materialize

    def materialize_spy(*args):
        df = original_materialize(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(substring_dedup, "materialize", materialize_spy)
    text = " ".join(generate_words("copied", 5000))
    passages_df = find_repeated_passages(documents(spark, [(1, text), (2, text)]))
    assert rows(passages_df, "doc_id", "n_words") == [(2, 5000)]
    assert max(row_counts) < 1000


def test_remove_passages_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words("long", 60_000))
    passage = " ".join(generate_words("passage", 55))
    combined = f"é {passage} between {long_text} end"
    values = [
        (1, long_text),
        (2, passage),
        (3, combined),
        (3, combined),
        (3, "other"),
        (None, passage),
        (4, None),
        (5, ""),
    ]
    values += [(6, "la " * 200_000), (7, "la " * 70)]
    input_df = corpus.with_clashing_columns(documents(spark, values))
    result_df = remove_passages(input_df, find_repeated_passages(input_df))
    corpus.assert_columns_untouched(result_df, input_df)
    expected_tail = [
        (3, "other"),
        *[(3, "é  between  end")] * 2,
        (4, None),
        (5, ""),
        (6, "la " * 200_000),
        (7, " "),
    ]
    assert rows(result_df, "doc_id", "text") == [
        (None, passage),
        (1, long_text),
        (2, passage),
        *expected_tail,
    ]


def test_empty_input_yields_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_detection_is_sound_and_complete_on_sample_documents(spark, small_dir):
    passages = repeated_passages(spark, small_dir).collect()
    assert passages
    assert_sound_and_complete(
        {row["doc_id"]: row["text"] for row in load(small_dir, "documents")}, passages
    )
