"""A k-nearest-neighbours classifier for text quality.

Latent semantic analysis (Deerwester et al., 1990) projects each text's term counts to a
low-dimensional unit vector. The training vectors are broadcast. Each task multiplies batches of its
own vectors by all of them to get exact cosine similarities, then takes a similarity-weighted vote
of the nearest neighbours.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import unique_column_name
from evenkeel.llm.ragged import lengths_to_row_indices, batch_slices, window_hashes
from evenkeel.llm.tasks import broadcast_model, with_computed_from_text
from evenkeel.llm.training import Examples, sample_examples
from evenkeel.llm.words import split_words, string_hashes

THRESHOLD = 0.3

_WORD_TERMS = 768
_SHAPE_TERMS = 248
_PHRASE_TERMS = 8
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _PHRASE_TERMS
_PHRASE_WORDS = 3
# A word shape collapses each lower-case, upper-case or digit run to one character: "Aa," or "0.0%".
_SHAPE_REPLACEMENTS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
# Vote weight is the cosine to this power, so a few close neighbours outweigh several distant ones.
_SHARPNESS = 8
_BYTES_PER_BATCH = 2 * 2**20
_COSINES_AT_ONCE = 2**20


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix, with weights of sqrt(term count / word count).

    The terms are hashed words, hashed word shapes, and word n-grams bucketed by their frequency in
    the text (1, 2-3, 4-7 and so on). The last two distinguish low-quality text better than words
    do.
    """
    words = split_words(texts)
    shapes = words.distinct
    for pattern, replacement in _SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = string_hashes(pc.utf8_lower(words.distinct))
    ngrams, num_ngrams = window_hashes(
        word_hashes[words.codes], words.counts, _PHRASE_WORDS
    )
    ngrams, frequencies = np.unique(
        lengths_to_row_indices(num_ngrams) << 40 | (ngrams >> 24).view(np.int64),
        return_counts=True,
    )
    frequency_buckets = np.minimum(
        np.log2(frequencies).astype(np.int64), _PHRASE_TERMS - 1
    )

    def count_terms(
        rows: np.ndarray, terms: np.ndarray, width: int, weights=None
    ) -> np.ndarray:
        flat_indices = rows * width + terms.astype(np.int64)
        return np.bincount(flat_indices, weights, len(texts) * width).reshape(-1, width)

    rows = lengths_to_row_indices(words.counts)
    counts = [
        count_terms(rows, (word_hashes % _WORD_TERMS)[words.codes], _WORD_TERMS),
        count_terms(
            rows, (string_hashes(shapes) % _SHAPE_TERMS)[words.codes], _SHAPE_TERMS
        ),
        count_terms(ngrams >> 40, frequency_buckets, _PHRASE_TERMS, frequencies),
    ]
    term_frequencies = np.hstack(counts, dtype=np.float32)
    term_frequencies /= np.maximum(words.counts, 1)[:, None]
    return np.sqrt(term_frequencies)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model with a ``projection`` from terms to latent space and training ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's latent unit vector, or zeros for a text without words."""
        return _l2_normalize(term_weights(texts) @ self.projection)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted fraction of each text's neighbours that have label 1.

        Ties with the kth neighbour are all included. A text with no similar examples gets the
        positive class prior.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = np.full(len(texts), self.labels.mean())
        embeddings = self.embed(texts)
        kth = -min(self.neighbours, len(self.labels))
        for batch in batch_slices(
            np.full(len(texts), len(self.labels)), _COSINES_AT_ONCE
        ):
            cosines = embeddings[batch] @ self.vectors.T
            cutoff = np.partition(cosines, kth, axis=1)[:, [kth]]
            # Allow for floating-point error: equal vectors can give slightly different products.
            text_idx, neighbour_idx = np.nonzero(
                cosines > np.maximum(cutoff - 1e-12, 0)
            )
            weights = cosines[text_idx, neighbour_idx] ** _SHARPNESS
            total = np.bincount(text_idx, weights, len(cosines))
            positive = np.bincount(
                text_idx, weights * self.labels[neighbour_idx], len(cosines)
            )
            np.divide(positive, total, out=scores[batch], where=total > 0)
        return scores


def train(
    examples: Examples, dimensions: int = 32, neighbours: int = 7
) -> QualityModel:
    """Train a model by applying IDF weights and projecting onto the top singular vectors."""
    weights = np.zeros((len(examples.labels), _NUM_TERMS), np.float32)
    sizes = pc.binary_length(examples.texts).to_numpy() + _NUM_TERMS
    for batch in batch_slices(sizes, _BYTES_PER_BATCH):
        weights[batch] = term_weights(examples.texts[batch])
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    gram_matrix = np.zeros((_NUM_TERMS, _NUM_TERMS))
    for batch in batch_slices(sizes, _BYTES_PER_BATCH):
        tfidf = _l2_normalize(weights[batch] * idf)
        gram_matrix += tfidf.T @ tfidf
    projection = (
        idf[:, None] * np.linalg.eigh(gram_matrix).eigenvectors[:, -dimensions:]
    )
    vectors = np.zeros((len(weights), dimensions))
    for batch in batch_slices(sizes, _BYTES_PER_BATCH):
        vectors[batch] = _l2_normalize(weights[batch] @ projection)
    return QualityModel(projection, vectors, examples.labels, neighbours)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 8000,
    max_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Run `train` on a bounded sample of labelled documents. ``max_rows`` also caps model size."""
    return train(sample_examples(docs, labels, label_col, max_rows, max_bytes))


def score(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Null or blank text gets the positive class prior. A model with no examples always scores 0.5.
    """
    scored = _with_scores(docs, model, text, "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_score(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Keep the rows for which `score` predicts 1, preserving the input schema."""
    score_col = unique_column_name("score", docs)
    return (
        _with_scores(docs, model, text, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _with_scores(
    docs: DataFrame, model: QualityModel, text: str, score_col: str
) -> DataFrame:
    broadcast = broadcast_model(docs.sparkSession, model)
    return with_computed_from_text(
        docs, text, f"{score_col} double", lambda texts: [broadcast.value.scores(texts)]
    )
