"""A toxicity classifier on bags of subwords (Joulin et al., "Bag of tricks", 2017).

A word embedding is the mean of its character n-gram embeddings, a text embedding is the mean of its
word embeddings, and a linear softmax layer produces the score. The embeddings and the output layer
are trained jointly. An unseen misspelling shares most of its n-grams with the intended word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    batch_slices,
    concat_ranges,
    window_hashes,
)
from evenkeel.llm.tasks import broadcast_model, with_computed_from_text
from evenkeel.llm.training import Examples, sample_examples
from evenkeel.llm.words import split_words

THRESHOLD = 0.5

_NGRAM_SIZES = (3, 4, 5, 6)
_BUCKETS = 2**21
_PUNCTUATION = ".,;:!?\"'()[]{}«»“”„¿¡"
# Neutral padding words added to every average, so that one outlier can't dominate a short text.
_NEUTRAL_WORDS = 100
# An n-gram gets an embedding if it is at least _LEAST_RATIO times as frequent in toxic texts and
# its G statistic reaches _LEAST_EVIDENCE (p = 0.0001). Its step size saturates at _TELLING_RATIO.
_LEAST_RATIO = 2.0
_LEAST_EVIDENCE = 15.0
_TELLING_RATIO = 30.0
_TEXT_BYTES_AT_ONCE = 4 * 2**20
_WORD_BYTES_AT_ONCE = 2**16


class _Bags(NamedTuple):
    """A sparse COO matrix: ``share`` is the weight of embedding ``row`` in the mean of ``text``."""

    text: np.ndarray
    row: np.ndarray
    share: np.ndarray

    def average(self, vectors: np.ndarray, num_texts: int) -> np.ndarray:
        sums = (
            np.bincount(self.text, self.share * component[self.row], num_texts)
            for component in vectors.T
        )
        return np.column_stack(list(sums))

    def transposed(self) -> "_Bags":
        return _Bags(self.row, self.text, self.share)


class _WordCounts(NamedTuple):
    """Sparse term frequencies: the ``share`` of each ``vocabulary`` ``word`` in each ``text``."""

    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray
    share: np.ndarray


def _count_words(texts: pa.Array) -> _WordCounts:
    vocabularies, entries = [], []
    for batch in batch_slices(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_AT_ONCE):
        words = split_words(texts[batch])
        pairs, counts = np.unique(
            lengths_to_row_indices(words.counts) << 32 | words.codes, return_counts=True
        )
        text_ids = (pairs >> 32).astype(np.int32)
        word_ids = pairs.astype(np.int32)
        weights = counts / (words.counts[text_ids] + _NEUTRAL_WORDS)
        entries.append(
            (batch.start + text_ids, sum(map(len, vocabularies)) + word_ids, weights)
        )
        vocabularies.append(pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION))
    text_ids, word_ids, weights = map(np.concatenate, zip(*entries))
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    return _WordCounts(
        encoded.dictionary, text_ids, encoded.indices.to_numpy()[word_ids], weights
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word indices and hash buckets, with one entry per character n-gram."""
    padded = pc.binary_join_element_wise("<", vocabulary, ">", "")
    lengths = pc.utf8_length(padded).to_numpy()
    for batch in batch_slices(lengths, _WORD_BYTES_AT_ONCE):
        joined = "".join(padded[batch].to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        for size in _NGRAM_SIZES:
            hashes, counts = window_hashes(code_points, lengths[batch], size)
            yield batch.start + lengths_to_row_indices(counts), (
                hashes & _BUCKETS - 1
            ).view(np.int64)


def _build_ngram_bags(words: _WordCounts, rows: np.ndarray) -> _Bags:
    """Build each text's bag of n-grams. N-grams without an embedding count as zero vectors."""
    ngram_counts = np.zeros(len(words.vocabulary))
    known_ngrams = [np.empty((2, 0), np.int64)]
    for word_ids, buckets in _hash_ngrams(words.vocabulary):
        np.add.at(ngram_counts, word_ids, 1.0)
        row_ids = rows[buckets]
        known_ngrams.append(np.stack([word_ids[row_ids >= 0], row_ids[row_ids >= 0]]))
    word_ids, row_ids = np.hstack(known_ngrams)
    known_counts = np.bincount(word_ids, minlength=len(words.vocabulary))
    matches = np.flatnonzero(known_counts[words.word])
    text_ids = words.text[matches]
    matched_words = words.word[matches]
    weights = words.share[matches]
    row_ids = row_ids[np.argsort(word_ids, kind="stable")][
        concat_ranges(
            lengths_to_offsets(known_counts)[matched_words], known_counts[matched_words]
        )
    ]
    return _Bags(
        text_ids.repeat(known_counts[matched_words]),
        row_ids,
        (weights / ngram_counts[matched_words]).repeat(known_counts[matched_words]),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights. ``rows`` maps each hash bucket to its ``embeddings`` row, or to -1."""

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.probabilities(
            _build_ngram_bags(_count_words(texts), self.rows), len(texts)
        )[:, 1]

    def probabilities(self, bags: _Bags, num_texts: int) -> np.ndarray:
        # Averaging is linear, so the output layer can be applied first, to fewer vectors.
        logits = bags.average(self.embeddings @ self.output, num_texts) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _step_sizes(words: _WordCounts, labels: np.ndarray) -> np.ndarray:
    """Return a step size from 0 to 1 per bucket, based on how strongly it indicates toxicity.

    Toxic texts consist mostly of ordinary words. Unconstrained training would overfit to those and
    let harmless words offset insults, so the embeddings of their n-grams are fixed at zero.
    """
    counts = np.zeros((2, _BUCKETS))
    doc_freqs = [
        np.bincount(words.word, labels[words.text] == label) for label in (0, 1)
    ]
    for word_ids, buckets in _hash_ngrams(words.vocabulary):
        for label in (0, 1):
            np.add.at(counts[label], buckets, doc_freqs[label][word_ids])
    steps = np.zeros(_BUCKETS)
    candidates = np.flatnonzero(counts[1])
    if counts.any(axis=1).all():
        priors = counts.sum(axis=1, keepdims=True) / counts.sum()
        counts = counts[:, candidates]
        g_statistic = 2 * (
            counts * np.log(np.maximum(counts, 1) / (priors * counts.sum(axis=0)))
        ).sum(0)
        clean_rate, toxic_rate = counts / priors + 5
        ratio = toxic_rate / clean_rate
        strength = np.minimum(np.log(ratio) / np.log(_TELLING_RATIO), 1) ** 3
        steps[candidates] = np.where(
            (ratio >= _LEAST_RATIO) & (g_statistic >= _LEAST_EVIDENCE), strength, 0
        )
    return steps


def train(
    examples: Examples,
    embedding_dim: int = 8,
    epochs: int = 200,
    weight_decay: float = 5e-7,
) -> ToxicityModel:
    """Train the embeddings, output layer and bias jointly, minimising cross-entropy with Adam."""
    num_examples = len(examples.labels)
    rng = np.random.default_rng(0)
    output = rng.normal(0, 0.3, (embedding_dim, 2))
    bias = np.zeros(2)
    if not num_examples:
        unmapped_rows = np.full(_BUCKETS, -1, np.int32)
        return ToxicityModel(unmapped_rows, np.empty((0, embedding_dim)), output, bias)
    words = _count_words(examples.texts)
    steps = _step_sizes(words, examples.labels)
    rows = np.where(steps > 0, np.cumsum(steps > 0) - 1, -1).astype(np.int32)
    bags = _build_ngram_bags(words, rows)
    targets = np.eye(2)[examples.labels]
    # Averaging shrinks an embedding's contribution about a hundredfold, so scale it to compensate.
    scale = _NEUTRAL_WORDS * steps[steps > 0, None]
    unscaled = rng.normal(0, 0.01, (len(scale), embedding_dim))
    optimizers = [_Adam(weights) for weights in (unscaled, output, bias)]
    for _ in range(epochs):
        model = ToxicityModel(rows, scale * unscaled, output, bias)
        errors = (model.probabilities(bags, num_examples) - targets) / num_examples
        ngram_errors = bags.transposed().average(errors, len(scale))
        gradients = (
            scale * (ngram_errors @ output.T) + weight_decay * unscaled,
            model.embeddings.T @ ngram_errors + weight_decay * output,
            errors.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return ToxicityModel(rows, scale * unscaled, output, bias)


class _Adam:
    """Adam optimizer that updates one weight array in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, learning_rate: float = 0.1):
        self._weights, self._rate = weights, learning_rate
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-9
        self._weights -= self._rate * self._mean / (1 - 0.9**self._steps) / rms


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_rows: int = 12_000,
    max_bytes: int = 40 * 2**20,
) -> ToxicityModel:
    """Run `train` on a bounded sample of the labelled documents."""
    return train(sample_examples(docs, labels, label_col, max_rows, max_bytes))


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold, otherwise 0).

    Null or blank text is scored like harmless text. A model trained on no examples returns 0.5.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    scored = with_computed_from_text(
        docs, text, "score double", lambda texts: [model_broadcast.value.scores(texts)]
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
