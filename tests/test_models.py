"""Test the machine learning jobs on held-out data."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from evenkeel.frames import create_small_df
from evenkeel.operators import category_model, match_model
from evenkeel.queries import models
from evenkeel.queries.workspace import read_tables, write_and_read_back
from tests.support import CODES_SCHEMA, bag, read_file_rows, collect_tuples

PAIR_TABLES = ("match_labels", "codes_left", "codes_right")


def compute_accuracy(scored_df):
    return scored_df.agg(
        F.avg((F.col("predicted") == F.col("same_unit")).cast("int"))
    ).first()[0]


def test_scores_every_pair_with_existing_ids(spark, data_dir):
    pairs, left_rows, right_rows = (
        read_file_rows(data_dir, name) for name in PAIR_TABLES
    )
    left_ids, right_ids = ({row[0] for row in rows} for rows in (left_rows, right_rows))
    actual = collect_tuples(models.learned_row_match(spark, data_dir))
    expected = [
        pair[:3] for pair in pairs if pair[1] in left_ids and pair[2] in right_ids
    ]
    assert bag(row[:3] for row in actual) == bag(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )


def test_held_out_scores_are_accurate_without_label_leakage(spark, given_dir):
    pairs_df, left_df, right_df = read_tables(spark, given_dir, *PAIR_TABLES)

    def score_pairs(labelled_df):
        return match_model.fit_and_score(
            match_model.build_pair_features(labelled_df, left_df, right_df)
        )[1]

    scored_df = score_pairs(pairs_df)
    assert compute_accuracy(scored_df) >= 0.93
    assert bag(score_pairs(pairs_df.repartition(5))) == bag(scored_df)

    target_pair = scored_df.filter("same_unit = 1").first()
    is_target_pair = (F.col("left_id") == target_pair.left_id) & (
        F.col("right_id") == target_pair.right_id
    )
    conflicting_labels_df = create_small_df(
        spark,
        [(-n, target_pair.left_id, target_pair.right_id, 0) for n in range(500)],
        "pair_id long, left_id long, right_id long, same_unit int",
    )
    rescored_df = score_pairs(pairs_df.union(conflicting_labels_df)).filter(
        is_target_pair
    )
    assert collect_tuples(rescored_df.select("score").distinct()) == [
        (target_pair.score,)
    ]


def test_saved_match_model_scores_new_pairs(spark, given_dir):
    pairs_df, left_df, right_df = read_tables(spark, given_dir, *PAIR_TABLES)
    splits = pairs_df.randomSplit([0.6, 0.4], seed=1)
    train_df, test_df = (
        match_model.build_pair_features(split, left_df, right_df) for split in splits
    )
    model, _ = match_model.fit_and_score(train_df)
    assert (
        compute_accuracy(
            match_model.score(test_df, write_and_read_back(model, "model"))
        )
        >= 0.93
    )


def test_predicts_valid_category_for_every_row(spark, data_dir):
    codes = {row[0] for row in read_file_rows(data_dir, "unit_categories")}
    predictions = collect_tuples(models.learned_category_fill(spark, data_dir))
    labels = [
        (r[0], r[6] if r[6] in codes else None)
        for r in read_file_rows(data_dir, "codes_left")
    ]
    assert bag(row[:2] for row in predictions) == bag(labels)
    assert {row[2] for row in predictions} <= codes


def test_category_accuracy_beats_depth_baseline_by_ten_points(spark, given_dir):
    predictions = [
        row
        for row in collect_tuples(models.learned_category_fill(spark, given_dir))
        if row[1]
    ]
    depths = {
        row[0]: max((n for n in range(1, 6) if row[n] is not None), default=0)
        for row in read_file_rows(given_dir, "codes_left")
    }
    label_counts_by_depth = defaultdict(Counter)
    for row_id, label, _ in predictions:
        label_counts_by_depth[depths[row_id]][label] += 1
    baseline_correct = sum(
        max(counts.values()) for counts in label_counts_by_depth.values()
    )
    assert (
        sum(label == predicted for _, label, predicted in predictions)
        >= baseline_correct + len(predictions) / 10
    )


def test_unit_labels_apply_to_new_rows_without_leaking_into_own_predictions(spark):
    def make_units_df(*units):
        rows = [
            (n, code, *[None] * 4, *attributes)
            for n, (code, *attributes) in enumerate(units)
        ]
        return create_small_df(spark, rows, f"id long, {CODES_SCHEMA}")

    codes = ["C", "V"]
    train_df = make_units_df(
        *[("one", "C", "Zzzburg")] * 50, *((f"u{n}", "V", "Aaville") for n in range(60))
    )
    model = write_and_read_back(category_model.fit_model(train_df, codes), "model")
    train_predictions_df = category_model.classify(
        train_df, model, codes, learned_from_rows=True
    )
    assert collect_tuples(train_predictions_df.select("predicted").distinct()) == [
        ("V",)
    ]
    unseen_df = make_units_df(("x", None, "Old  OTHERBURG"), ("y", "?", None))
    assert bag(category_model.classify(unseen_df, model, codes)) == bag(
        [(0, None, "C"), (1, None, "V")]
    )
