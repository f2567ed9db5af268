from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from passbook.llm.words import Words, text_batch_slices
from tests.llm.corpus import lowercase_ascii, build_ngrams, words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "😀",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "abcdefgh",
    "x" * 31,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


def have_same_equivalence_classes(left, right) -> bool:
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_words_offsets_and_shingles_match_regex_tokenizer(texts):
    words = Words.split(pa.array(texts, pa.string()))
    matches = [
        match
        for text in texts
        for match in re.finditer(r"[^ \t-\r]+", lowercase_ascii(text))
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert list(zip(*words.code_points())) == [match.span() for match in matches]
    assert have_same_equivalence_classes(
        words.hashes.tolist(), [match[0] for match in matches]
    )
    expected = [
        ngram
        for tokens in map(words_of, texts)
        if tokens
        for ngram in build_ngrams(tokens, min(3, len(tokens)))
    ]
    assert have_same_equivalence_classes(
        words.shingles(3, keep_short=True)[0].tolist(), expected
    )


def test_batch_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["x" * 300, None, "y" * 5000, "", "z" * 900, "z" * 900])
    assert [(batch.start, batch.stop) for batch in text_batch_slices(texts, 1000)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
    assert not list(text_batch_slices(texts[:0]))
