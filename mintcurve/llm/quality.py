"""Document quality classification using k-nearest neighbours and latent semantic analysis (LSA).

The terms of a text are its words, word shapes (``Aa,`` for ``Hello,``) and shape bigrams. A word
that repeats the previous word gets a distinct shape. Shape features let the model generalize
patterns such as markup, all-caps text and keyword stuffing to unseen words and languages.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.llm.documents import document_id, document_text, stored
from mintcurve.llm.words import chain_hashes, hash_strings, map_texts, split_words

# Word shapes collapse each run of these classes to one character. Other characters are unchanged.
_SHAPE_CLASSES = {
    r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\pN+": "0",
}

_COSINES_PER_BLOCK = 1 << 20
# Cosine similarities within this tolerance are treated as tied, to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-9


class _LatentSpace(NamedTuple):
    """Sorted term hashes, the LSA projection matrix, and labelled unit-length training vectors."""

    terms: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted k-NN classifier whose training examples are broadcast to the executors."""

    space: Broadcast

    def score(self, docs: DataFrame, neighbours: int = 9) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for each input row, without a shuffle.

        The full text is compared with every training example. The score is the mean label of the
        nearest ``neighbours``, including ties, weighted by cosine similarity. A text with no
        similar example, such as a null or empty one, gets the overall mean label, or 0.5 if there
        are no examples. Null and duplicate ids pass through. Empty input gives empty output.
        """
        if neighbours < 1:
            raise ValueError("at least one neighbour must vote")
        broadcast_space = self.space

        def score_batch(texts: pa.Array) -> pa.Array:
            space = _LatentSpace(*broadcast_space.value)
            vectors = _l2_normalize(
                _term_weights(texts, space.terms) @ space.projection
            )
            return pa.array(
                predict_knn_scores(vectors, space.examples, space.labels, neighbours)
            )

        score = map_texts(score_batch, document_text(), "double")
        return docs.select(document_id(), score.alias("score"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 12_000,
    max_terms: int = 512,
    dimensions: int = 32,
) -> QualityClassifier:
    """Fit a classifier on at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has a ``doc_id`` and a 0/1 column named by ``label_col``. Rows with a null in either,
    or with no matching document, are ignored. For duplicate ids, labels are averaged and the
    lexicographically smallest text is used. The latent space is spanned by the top ``dimensions``
    singular vectors of the examples' TF-IDF matrix over ``max_terms`` terms, so these three limits
    bound the data collected and broadcast. Terms are selected by mean relative frequency, so a
    term that dominates only a few texts can still qualify.
    """
    examples = stored(_sample_training_examples(docs, labels, label_col, max_examples))
    term_freqs = map_texts(
        _term_frequencies, F.col("text"), "array<struct<term: long, share: long>>"
    )
    term_totals = (
        examples.select(F.inline_outer(term_freqs))
        .dropna()
        .groupBy("term")
        .sum("share")
    )
    top_terms = (
        term_totals.orderBy(F.desc("sum(share)"), "term").limit(max_terms).collect()
    )
    terms = np.sort(np.array([row.term for row in top_terms], np.int64))

    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _term_weights(texts, terms)], pa.binary()
        )

    weights = map_texts(vectorize, F.col("text"), "binary").alias("weights")
    rows = sorted(examples.select("doc_id", "label", weights).collect())
    matrix = np.frombuffer(b"".join(row.weights for row in rows), np.float32)
    matrix = matrix.reshape(len(rows), len(terms))
    projection = _fit_lsa_projection(matrix, dimensions)
    space = (
        terms,
        projection,
        _l2_normalize(matrix @ projection),
        np.array([row.label for row in rows]),
    )
    return QualityClassifier(docs.sparkSession.sparkContext.broadcast(space))


def predict_knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's exact nearest neighbours."""
    if not len(labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(labels) - neighbours, 0)
    block_size = max(_COSINES_PER_BLOCK // len(labels), 1)
    for start in range(0, len(vectors), block_size):
        cosines = vectors[start : start + block_size] @ examples.T
        cutoff = np.partition(cosines, kth, axis=1)[:, [kth]]
        rows, neighbour_indices = np.nonzero(
            cosines >= np.maximum(cutoff - _ROUNDING_TOLERANCE, _ROUNDING_TOLERANCE)
        )
        weights = cosines[rows, neighbour_indices]
        weight_sums = np.bincount(rows, weights, len(cosines))
        weighted_label_sums = np.bincount(
            rows, weights * labels[neighbour_indices], len(cosines)
        )
        np.divide(
            weighted_label_sums,
            weight_sums,
            out=scores[start : start + block_size],
            where=weight_sums > 0,
        )
    return scores.clip(0, 1)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id``, ``label`` and ``text``, shuffling no other text."""
    sampled_labels = stored(
        labels.select(document_id(), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select(document_id()).distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select(document_id(), document_text().alias("text"))
    labelled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every term occurrence."""
    vocabulary, codes, rows = split_words(texts)
    vocab_shapes = vocabulary
    for pattern, replacement in _SHAPE_CLASSES.items():
        vocab_shapes = pc.replace_substring_regex(vocab_shapes, pattern, replacement)
    word_hashes = hash_strings(pc.utf8_lower(vocabulary))[codes]
    has_previous = np.diff(rows, prepend=-1) == 0
    is_repeat = has_previous & (word_hashes == np.roll(word_hashes, 1))
    shape_hashes = chain_hashes(
        hash_strings(vocab_shapes)[codes], is_repeat.astype(np.uint64)
    )
    bigram_hashes = chain_hashes(np.roll(shape_hashes, 1), shape_hashes)[has_previous]
    hashes = np.concatenate([word_hashes, shape_hashes, bigram_hashes]).view(np.int64)
    return hashes, np.concatenate([rows, rows, rows[has_previous]])


def _term_frequencies(texts: pa.Array) -> pa.Array:
    """Return each text's terms with their relative frequencies, in integer parts per billion."""
    hashes, rows = _terms(texts)
    terms, codes = np.unique(hashes, return_inverse=True)
    flat_indices, counts = np.unique(rows * len(terms) + codes, return_counts=True)
    text_indices, term_indices = np.divmod(flat_indices, max(len(terms), 1))
    frequencies = counts * 10**9 // np.bincount(rows)[text_indices]
    entries = pa.StructArray.from_arrays(
        [terms[term_indices], frequencies], ["term", "share"]
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)


def _term_weights(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Return the document-term matrix over ``terms``, with square-root-scaled counts."""
    hashes, rows = _terms(texts)
    term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    flat_indices = (rows * len(terms) + term_indices)[term_indices >= 0]
    counts = np.bincount(flat_indices, minlength=len(texts) * len(terms))
    return np.sqrt(counts.reshape(len(texts), len(terms)), dtype=np.float32)


def _fit_lsa_projection(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Fit a matrix that scales term weights by IDF and projects onto the top singular vectors."""
    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    tfidf = _l2_normalize(matrix * idf.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    components = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues.max(initial=0)]
    return idf[:, None] * components[:, -dimensions:]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
