from __future__ import annotations

import math
import random
from collections import Counter

from passbook.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm import corpus
from tests.llm.corpus import documents, lowercase_ascii
from tests.support import get_physical_plan, rows


def compute_expected_line_dedup(records: list[tuple]) -> Counter:
    first_doc_id_by_key, expected = {}, Counter()
    for doc_id, text in sorted(
        records, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        keyed_lines = [
            (line, lowercase_ascii(line).strip(" \t\n\x0b\x0c\r"))
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_id_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected[doc_id, text and "\n".join(retained_lines)] += 1
    return expected


def test_keep_bitmaps_match_known_values(spark):
    first_text = "Ten chars!\nnine char\nten chars!\nÉ is not folded"
    second_text = (
        "own first line\n \tTEN CHARS!\r\nnine char\né is not folded\nten chars!\n"
    )
    bitmaps_df = build_keep_bitmaps(
        documents(
            spark,
            [(1, first_text), (2, second_text), (3, "ten chars!"), (4, None), (5, "")],
        )
    )
    actual = [
        (*counts, [tuple(run.values()) for run in keep_runs])
        for *counts, keep_runs in rows(bitmaps_df.drop("text_key"))
    ]
    assert actual == [
        (1, 4, 0, [(0, 4)]),
        (2, 6, 2, [(0, 1), (2, 2), (5, 1)]),
        (3, 1, 1, []),
        (4, 1, 0, [(0, 1)]),
        (5, 1, 0, [(0, 1)]),
    ]
    assert get_physical_plan(bitmaps_df).count("rangepartitioning") == 2


def test_deduplication_matches_reference_on_edge_cases(spark):
    rng = random.Random(8)
    common_lines = [
        "",
        " ",
        "short",
        "😀" * 9,
        "😀" * 10,
        "\xa0a common line",
        "A Common Line\x0b",
        "a common line",
    ]

    def generate_text(num_lines: int) -> str:
        return "\n".join(
            rng.choice([*common_lines, f"line number {rng.randrange(900)}"] * 2)
            for _ in range(num_lines)
        )

    records = [
        (i - 20, generate_text(rng.choice([1, 3, 63, 64, 65, 128, 200])))
        for i in range(70)
    ]
    records += [
        (60 + size, "\n".join(f"own {size} line {n}" for n in range(size)))
        for size in (63, 64, 65, 128)
    ]
    records += [
        records[0],
        records[30],
        (5, generate_text(9)),
        (None, generate_text(70) + "\nonly without id"),
        (None, "only without id"),
    ]
    records += [
        (300, None),
        (301, ""),
        (302, generate_text(100_000)),
        (303, "x" * 1_000_000),
        (304, "X" * 1_000_000),
    ]
    input_df = corpus.with_clashing_columns(documents(spark, records))
    result_df = drop_repeated_lines(input_df)
    corpus.assert_columns_untouched(result_df, input_df)
    assert Counter(rows(result_df, "doc_id", "text")) == compute_expected_line_dedup(
        records
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
