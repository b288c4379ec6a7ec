"""Test the accuracy of the toxicity and quality classifiers on held-out data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.frames import create_small_df
from evenkeel.llm import quality_classifier, queries, toxicity
from evenkeel.llm.training import Examples, sample_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_column_by_key,
)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_examples(negatives, positives):
    labels = np.array([0] * len(negatives) + [1] * len(positives), np.int32)
    return Examples(pa.array([*negatives, *positives], pa.string()), labels)


def make_toxic_text(seed, insults):
    """Generate prose with three randomly inserted words from ``insults``, which are synthetic."""
    rng = random.Random(seed)
    words = prose(seed, 120).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def junk(seed):
    """Generate synthetic low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    return ["$$$ ".join(words), " ".join(words[:3] * 30), " | ".join(words).upper()][
        seed % 3
    ]


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels(spark, given_dir, query, label, threshold):
    rows = collect_sorted_by_id(query(spark, given_dir))
    labels = read_column_by_key(given_dir, "labels", label)
    assert [row.doc_id for row in rows] == sorted(
        read_column_by_key(given_dir, "documents", "text")
    )
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            held_out(row.doc_id),
            row.score >= threshold,
        )
    for class_label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels.get(row.doc_id) == class_label
        ]
        assert np.mean([row.predicted == class_label for row in held_out_rows]) >= 0.8


def test_training_sample_respects_limits_and_excludes_held_out_rows(spark):
    texts = [f"text {n:03}" if n < 200 else "a copy" for n in range(300)]
    label_rows = [
        *((n, n % 2 if n < 200 else 1) for n in range(400)),
        (None, 1),
        (0, None),
        (0, 7),
    ]
    docs = documents(spark, texts)
    labels = create_small_df(spark, label_rows, "doc_id long, mark int")
    full_sample = sample_examples(docs, labels, "mark", max_rows=1000, max_bytes=10_000)
    expected = [(texts[n], n % 2) for n in range(200) if not held_out(n)]
    assert sorted(zip(full_sample.texts.to_pylist(), full_sample.labels)) == [
        ("a copy", 1),
        *expected,
    ]
    assert 0 < len(sample_examples(docs, labels, "mark", 20, 10_000).labels) <= 20
    assert len(sample_examples(docs, labels, "mark", 1000, 80).labels) == 10
    assert len(sample_examples(docs, labels.limit(0), "mark", 1000, 80).texts) == 0


def test_long_texts_do_not_exhaust_sample_byte_budget(spark):
    texts = [
        f"text {n:03}" * (1 if n < 100 else 120 if n < 150 else 500) for n in range(200)
    ]
    labels = create_small_df(
        spark, [(n, n % 2) for n in range(200)], "doc_id long, mark int"
    )
    sample = sample_examples(
        documents(spark, texts), labels, "mark", max_rows=200, max_bytes=1000
    )
    assert sorted(sample.texts.to_pylist()) == [
        texts[n] for n in range(100) if not held_out(n)
    ]


def test_toxicity_model_detects_unseen_misspellings():
    toxic = [
        make_toxic_text(seed, ["blorphead", "quaffwit"]) for seed in range(200, 260)
    ]
    model = toxicity.train(
        make_examples([prose(seed, 120) for seed in range(200)], toxic)
    )
    misspelt = [
        make_toxic_text(n, ["bl0rphead", "BLORPHEAAD!", "quaffwits"])
        for n in range(300, 340)
    ]
    assert (model.scores(pa.array(misspelt)) >= 0.5).mean() >= 0.9
    assert (
        model.scores(
            pa.array([prose(n, 5 * n) for n in range(40)] + EDGE_CASE_TEXTS[1:])
        ).max()
        < 0.5
    )


def test_detects_toxicity_at_end_of_long_text():
    toxic = [make_toxic_text(seed, ["blorphead"]) for seed in range(100, 130)]
    model = toxicity.train(
        make_examples([prose(seed, 120) for seed in range(100)], toxic)
    )
    non_toxic = prose(0, 50_000)
    assert list(
        model.scores(pa.array([non_toxic, non_toxic + " blorphead" * 2000])) > 0.5
    ) == [0, 1]


def test_batched_knn_scores_match_brute_force(monkeypatch):
    monkeypatch.setattr(quality_classifier, "_COSINES_AT_ONCE", 200)
    mislabelled = [prose(seed) for seed in range(100, 110)]
    examples = make_examples(
        [*map(junk, range(30)), *mislabelled], [*map(prose, range(50))]
    )
    model = quality_classifier.train(examples)
    texts = pa.array([*map(junk, range(200, 212)), *map(prose, range(200, 220))])
    expected = []
    for vector in model.embed(texts):
        votes = sorted(
            (vector @ other, label) for other, label in zip(model.vectors, model.labels)
        )
        similarities, labels = np.array(votes[-model.neighbours :]).T
        expected.append(
            np.average(labels, weights=similarities**quality_classifier._SHARPNESS)
        )
    assert model.scores(texts) == pytest.approx(expected)
    assert max(expected[:12]) < 0.3 < np.median(expected[12:])


@pytest.mark.parametrize(
    "classifier", [toxicity, quality_classifier], ids=["toxicity", "quality"]
)
def test_scores_are_valid_for_edge_case_texts_and_single_class_training(
    spark, classifier
):
    docs = documents(spark, EDGE_CASE_TEXTS * 2)
    train_texts = [prose(seed) for seed in range(5)]

    def train_and_score(negatives, positives):
        model = classifier.train(make_examples(negatives, positives))
        return [
            row.score for row in collect_sorted_by_id(classifier.score(docs, model))
        ]

    assert set(train_and_score([], [])) == {0.5}
    assert (
        max(train_and_score([*train_texts, ""], [])) < 0.1
        and min(train_and_score([], train_texts)) > 0.9
    )
    scores = train_and_score(train_texts, EDGE_CASE_TEXTS[1:])
    assert scores[0] == scores[1] == scores[2] and 0 <= min(scores) <= max(scores) <= 1
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
