"""A text classifier on bags of subwords (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016).

A word's vector is the sum of the vectors of its subwords: its runs of 3 to 8 bytes of UTF-8, with a mark at both ends
of the word. A text's vector is the average over its words, and a linear softmax turns that into probabilities.
Vectors and softmax are trained together. A misspelling never seen in training still shares most of its subwords with
the word that was.

The dictionary is pruned to the subwords whose frequency differs most surely between the classes; all others have the
zero vector. That keeps the model small and stops it from learning the training texts by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passbook.llm.arrays import distinct, offsets_of, owners, concat_ranges, run_offsets
from passbook.llm.words import NOT_ALPHANUMERIC, Words, mix64, text_batch_slices

SUBWORD_BYTES = range(3, 9)

# These signs stand for letters in disguised words, so they do not part words.
_SEPARATORS = NOT_ALPHANUMERIC.translate(None, b"@$")

_BUCKET_BITS = 22

# Subwords outnumber bytes, so they are listed for less text at a time than other kernels take.
_BATCH_BYTES = 2**20

Texts = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class SubwordModel:
    """The sorted ``subwords``, a row of ``embeddings`` for each, and the softmax's ``weights`` and ``bias``."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """The probability of class 1 for each text. A text without words has the zero vector."""
        # The softmax is linear, so each subword is projected first and only one number per word is averaged.
        pull = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        margins = np.full(len(texts), self.bias[1] - self.bias[0])
        for portion, bag in _iter_bags(texts):
            word, subword = bag.known(self.subwords)
            per_word = np.bincount(word, pull[subword], bag.distinct_words)
            per_text = np.bincount(bag.text, per_word[bag.word], len(bag.lengths))
            margins[portion] += per_text / np.maximum(bag.lengths, 1)
        return _sigmoid(margins)


def train(
    texts: Texts,
    labels: np.ndarray,
    dictionary_size: int = 4096,
    dimensions: int = 16,
    steps: int = 300,
    penalty: float = 1e-5,
) -> SubwordModel:
    """Fit a model to texts with labels 0 and 1 by full-batch Adam. The same input gives the same model.

    ``penalty`` weighs the lengths of the subword vectors, which drives the needless ones to zero. Without texts of
    both classes nothing is learned, and every text gets the smoothed share of class 1.
    """
    subwords, evidence = _select_subwords(texts, labels, dictionary_size)
    text, subword, share = _extract_features(texts, subwords)
    # A subword's vector moves faster the more evidence there is for it, and the smaller its usual share of a text.
    usual = np.bincount(subword, share, len(subwords)) / np.bincount(
        subword, minlength=len(subwords)
    )
    reach = (evidence / evidence.max(initial=0)) ** 2 / usual
    share = share * reach[subword]

    embeddings = np.zeros((len(subwords), dimensions))
    weights = np.random.default_rng(0).normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [1.0, 0.5])
    optimizer = _Adam([embeddings, weights, bias])
    signs = np.array([-1.0, 1.0])
    for _ in range(steps if len(subwords) else 0):
        margin = (
            np.bincount(
                text, share * (embeddings @ weights @ signs)[subword], len(labels)
            )
            + bias @ signs
        )
        error = (_sigmoid(margin) - labels) / len(labels)
        pull = np.bincount(subword, share * error[text], len(subwords))
        directions = embeddings / (
            np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-3
        )
        optimizer.step(
            np.outer(pull, weights @ signs) + penalty * directions,
            np.outer(pull @ embeddings, signs) + penalty * weights,
            error.sum() * signs,
        )
    return SubwordModel(subwords, embeddings * reach[:, None], weights, bias)


@dataclass(frozen=True)
class _BagOfWords:
    """Texts as words: each occurrence's ``text`` and ``word``, and the ``spelling`` of each distinct word."""

    text: np.ndarray
    word: np.ndarray
    lengths: np.ndarray
    data: np.ndarray
    spelling: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: Texts) -> _BagOfWords:
        words = Words.split(texts, _SEPARATORS)
        numbered = pa.array(words.hashes).dictionary_encode()
        word = numbered.indices.to_numpy()
        example = np.zeros(len(numbered.dictionary), np.int64)
        example[word] = np.arange(len(word))
        # The spaces on either side serve as the marks of a word's ends.
        spelling = words.start[example] - 1, words.end[example] + 1
        return cls(owners(words.offsets), word, words.counts, words.data, spelling)

    @property
    def distinct_words(self) -> int:
        return len(self.spelling[0])

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the word and the bytes, as one number, of every subword of the distinct words."""
        start, end = self.spelling
        counts = end - start - SUBWORD_BYTES[0] + 1
        word = owners(offsets_of(counts))
        place = concat_ranges(start, counts)
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[place]
        room = end[word] - place
        for length in SUBWORD_BYTES:
            fits = room >= length
            word = word[fits]
            eights = eights[fits]
            room = room[fits]
            yield word, eights & np.uint64((1 << 8 * length) - 1)

    def known(self, dictionary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word and the dictionary entry of every subword that has one."""
        found = []
        for word, subword in self.subwords():
            entry = pc.index_in(subword, pa.array(dictionary)).fill_null(-1).to_numpy()
            found.append((word[entry >= 0], entry[entry >= 0]))
        return tuple(map(np.concatenate, zip(*found)))


def _iter_bags(texts: Texts) -> Iterator[tuple[slice, _BagOfWords]]:
    return (
        (portion, _BagOfWords.of(texts[portion]))
        for portion in text_batch_slices(texts, _BATCH_BYTES)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """The softmax of two classes, as the probability of the second."""
    return np.exp(-np.logaddexp(0, -margin))


class _Adam:
    """Updates arrays in place (Kingma and Ba, 2014), with one step size per array rather than per entry."""

    def __init__(self, parameters: list[np.ndarray], rate: float = 0.05) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.means = [np.zeros_like(values) for values in parameters]
        self.squares = [0.0] * len(parameters)

    def step(self, *gradients: np.ndarray) -> None:
        self.steps += 1
        for number, (values, mean, gradient) in enumerate(
            zip(self.parameters, self.means, gradients)
        ):
            mean += 0.1 * (gradient - mean)
            self.squares[number] += 0.1 * (
                np.square(gradient).max() - self.squares[number]
            )
            unbiased = 1 - 0.9**self.steps
            values -= (
                self.rate
                * (mean / unbiased)
                / (np.sqrt(self.squares[number] / unbiased) + 1e-12)
            )


def _log_ratio_lower_bound(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """A lower confidence bound on the size of the log ratio of each subword's frequencies in the two classes.

    It lies three standard errors below the estimate, or less if the texts are too few for any subword to pass that.
    """
    smoothed = counts + (class_sizes / class_sizes.sum()).astype(np.float32)[:, None]
    ratio = np.abs(
        np.log(smoothed[1] / smoothed[0] * float(class_sizes[0] / class_sizes[1]))
    )
    error = np.sqrt((1 / smoothed).sum(axis=0))
    return ratio - min(3, (ratio / error).max(initial=0) / 2) * error


def _iter_subword_counts(
    texts: Texts, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The subwords of each distinct word, their buckets and, per class, the number of texts that hold the word."""
    for portion, bag in _iter_bags(texts):
        held = distinct(bag.word.astype(np.int64) << 32 | bag.text)
        in_class = labels[portion][held.astype(np.uint32)] * bag.distinct_words + (
            held >> 32
        )
        holders = (
            np.bincount(in_class, minlength=2 * bag.distinct_words)
            .reshape(2, -1)
            .astype(np.float32)
        )
        for word, subword in bag.subwords():
            yield subword, (mix64(subword) >> np.uint64(64 - _BUCKET_BITS)).view(
                np.int64
            ), holders.take(word, axis=1)


def _select_subwords(
    texts: Texts, labels: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` subwords with the most evidence, sorted, and that evidence.

    A first pass counts hashed buckets in fixed memory, and a second the subwords of the best buckets exactly.
    """
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        return np.zeros(0, np.uint64), np.zeros(0)

    def best(counts: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        evidence = _log_ratio_lower_bound(counts, class_sizes)
        positive = np.flatnonzero(evidence > 0)
        chosen = np.sort(
            positive[np.argsort(-evidence[positive], kind="stable")[:wanted]]
        )
        return chosen, evidence[chosen]

    counts = np.zeros((2, 2**_BUCKET_BITS), np.float32)
    for _, bucket, holders in _iter_subword_counts(texts, labels):
        for label in (0, 1):
            np.add.at(counts[label], bucket, holders[label])
    is_promising = np.zeros(2**_BUCKET_BITS, bool)
    is_promising[best(counts, 2 * size)[0]] = True

    found = []
    for subword, bucket, holders in _iter_subword_counts(texts, labels):
        kept = np.flatnonzero(is_promising[bucket])
        found.append((subword[kept], holders[:, kept]))
    subwords, entry = np.unique(
        np.concatenate([subword for subword, _ in found]), return_inverse=True
    )
    holders = np.concatenate([holders for _, holders in found], axis=1)
    chosen, evidence = best(
        np.stack([np.bincount(entry, of_class) for of_class in holders]), size
    )
    return subwords[chosen], evidence


def _extract_features(
    texts: Texts, dictionary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text, dictionary entry and its occurrences per word of the text, where there are any."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for portion, bag in _iter_bags(texts):
        word, entry = bag.known(dictionary)
        entry = entry[np.argsort(word, kind="stable")]
        count = np.bincount(word, minlength=bag.distinct_words)
        first = offsets_of(count)[bag.word]
        count = count[bag.word]
        pairs = np.sort(
            np.repeat(bag.text, count) * len(dictionary)
            + entry[concat_ranges(first, count)]
        )
        runs = run_offsets(pairs)
        text, entry = np.divmod(pairs[runs[:-1]], len(dictionary))
        found.append((text + portion.start, entry, np.diff(runs) / bag.lengths[text]))
    return tuple(map(np.concatenate, zip(*found)))
