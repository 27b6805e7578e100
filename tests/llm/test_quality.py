"""Tests that blockwise k-NN scoring matches brute force and detects low-quality text."""

import zlib

import numpy as np
import pytest

from mintcurve.llm import queries
from mintcurve.llm.quality import fit_quality, predict_knn_scores
from mintcurve.runtime import create_local_df
from tests.llm.corpus import to_multiset, documents, make_random_text, read_table_rows


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Return uppercase text with exclamation marks (odd seed) or one repeated word (even seed)."""
    text = make_random_text(("junk", seed), num_words)
    return (
        text.upper().replace(" ", "!! ")
        if seed % 2
        else f"{text.split()[0]} " * num_words
    )


@pytest.fixture
def labels(spark):
    return lambda rows: create_local_df(
        spark, rows, "doc_id long, quality int, text string"
    )


@pytest.mark.parametrize("neighbours", [1, 7, 5000])
def test_knn_scores_match_brute_force(neighbours):
    rng = np.random.default_rng(5)
    vectors, examples = (rng.normal(size=(count, 6)) for count in (800, 3000))
    vectors, examples = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (vectors, examples)
    )
    example_labels = rng.integers(0, 2, len(examples)).astype(float)
    expected = []
    for vector in vectors:
        nearest = np.argsort(-(examples @ vector))[:neighbours]
        expected.append(
            np.average(
                example_labels[nearest], weights=(examples[nearest] @ vector).clip(0)
            )
        )
    assert predict_knn_scores(
        vectors, examples, example_labels, neighbours
    ) == pytest.approx(expected)


def test_knn_includes_all_ties_for_kth_neighbour():
    examples = np.array([[1.0, 0]] * 4 + [[0, 1.0]])
    scores = predict_knn_scores(
        np.array([[1.0, 0], [0, 0]]), examples, np.array([1.0, 0, 0, 0, 1]), 1
    )
    assert scores.tolist() == [0.25, 0.4]


def test_handles_edge_case_rows(spark, labels):
    rows = [(n, make_random_text(n, 60)) for n in range(30)] + [
        (n, make_low_quality_text(n, 60)) for n in range(30, 40)
    ]
    label_rows = [(n, int(n < 30)) for n in range(40)]
    classifier = fit_quality(
        documents(spark, [*rows, *rows[:5], (None, "no id"), (40, "no label")]),
        labels([*label_rows, *label_rows[:3], (None, 0), (40, None), (99, 0)]),
    )
    long_text = f"{make_random_text('start', 50)} {make_low_quality_text(51, 100_000)}"
    unseen = [
        (1, make_random_text("new", 90)),
        (1, make_random_text("new", 90)),
        (2, make_low_quality_text(50, 90)),
        (None, long_text),
    ]
    scores = classifier.score(
        documents(spark, [*unseen, (3, None), (4, "")]), neighbours=5
    )
    assert to_multiset(scores) == to_multiset(
        [(1, 1), (1, 1), (2, 0), (None, 0), (3, 0.75), (4, 0.75)]
    )
    assert classifier.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(2, 1), (2, 0), (2, 0), (2, 0)], 0.25)]
)
def test_falls_back_to_mean_label_without_labelled_text(spark, labels, marks, score):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert to_multiset(fit_quality(docs, labels(marks)).score(docs)) == to_multiset(
        [(1, score), (2, score)]
    )


def test_broadcast_model_size_is_bounded(spark, labels):
    docs = documents(spark, [(n, make_low_quality_text(n, 9 + n)) for n in range(100)])
    labels_df = labels([(n, n % 2) for n in range(100)])
    classifier = fit_quality(
        docs, labels_df, max_examples=20, max_terms=16, dimensions=3
    )
    assert [array.shape for array in classifier.space.value] == [
        (16,),
        (16, 3),
        (20, 3),
        (20,),
    ]


def test_query_beats_majority_baseline_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    ids = [doc_id for (doc_id,) in read_table_rows(sample_dir, "documents", "doc_id")]
    results = queries.quality_scores(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in results) == to_multiset(
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in ids
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in results
    )
    held_out_pairs = [
        (row.predicted, true_labels[row[0]])
        for row in results
        if row.held_out and row[0] in true_labels
    ]
    predicted, actual = np.array(held_out_pairs).T
    assert (predicted == actual).mean() > max(actual.mean(), 0.9)
