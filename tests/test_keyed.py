from itertools import product

import pytest
from pyspark.sql import functions as F

from evenkeel.frames import create_small_df
from evenkeel.operators import keyed
from evenkeel.queries import comparisons
from tests.support import PAIR_SCHEMA, bag, make_pair_df, get_executed_plan, spark_work


def test_each_side_is_scanned_and_shuffled_once_without_aggregation(spark, given_dir):
    plan = get_executed_plan(comparisons.diff_by_unit_code(spark, given_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        2,
        2,
        4,
    )
    assert "Aggregate" not in plan


def test_hot_key_shuffles_one_row_per_task_despite_duplicate_ids(spark):
    def make_skewed_df(value):
        columns = (
            (F.col("id") % 3).alias("id"),
            F.lit("hot").alias("k"),
            F.lit(value).alias("v"),
        )
        return spark.range(20_000, numPartitions=4).select(*columns)

    with spark_work(spark) as metrics:
        actual = bag(
            keyed.changed_keys(make_skewed_df("a"), make_skewed_df("b"), ["k"])
        )
    assert actual == bag([("hot", "changed", 2, 2, "v")])
    assert metrics["shuffled"] <= 10


def test_null_keys_are_ignored_and_null_ids_rank_lowest(spark, either_size):
    left = [
        (1, None, "x"),
        (None, "a", "old"),
        (-5, "a", "x"),
        (None, "b", "x"),
        (2, "c", None),
    ]
    right = [
        (1, None, "y"),
        (2, "a", "x"),
        (None, "b", "y"),
        (3, "c", ""),
        *[(4, "", None)] * 2,
    ]
    dfs = (create_small_df(spark, rows, PAIR_SCHEMA) for rows in (left, right))
    assert bag(keyed.changed_keys(*dfs, ["k"])) == bag(
        [
            ("b", "changed", None, None, "v"),
            ("c", "changed", 2, 3, "v"),
            ("", "right_only", None, 4, None),
        ]
    )


@pytest.mark.parametrize("tasks", [1, 3])
def test_keeps_last_row_per_key_when_ids_tie(spark, tasks):
    columns = F.lit(7).alias("id"), (F.col("id") % 2).alias("k"), F.col("id").alias("v")
    df = spark.range(30, numPartitions=tasks).select(*columns)
    pairs_df = keyed.pair_by_key(df, df.filter("v < 20"), ["k"])
    assert bag(pairs_df.select("k", "left.v", "right.v")) == bag(
        [(0, 28, 18), (1, 29, 19)]
    )


def test_changed_keys_handles_empty_tables(spark):
    df = make_pair_df(spark, [("a", "x")])
    empty_df = make_pair_df(spark, [])
    assert bag(keyed.changed_keys(df, empty_df, ["k"])) == bag(
        [("a", "left_only", 1, None, None)]
    )
    assert keyed.changed_keys(empty_df, empty_df, ["k"]).isEmpty()


def test_supports_dotted_column_names_and_column_named_side(spark):
    left, right = (
        make_pair_df(spark, [("a", value)]).toDF("ID", "k.1", "side") for value in "xy"
    )
    assert bag(keyed.changed_keys(left, right, ["k.1"])) == bag(
        [("a", "changed", 1, 1, "side")]
    )
    assert keyed.changed_keys(left, left, ["side"]).isEmpty()


def test_column_duplicating_key_is_not_shuffled_in_full(spark):
    # Use keys long enough that shuffle compression cannot eliminate the duplicate value.
    key = F.expr(
        "array_join(transform(sequence(1, 1000), n -> sha2(id || '/' || n, 256)), '')"
    )
    df = spark.range(10).withColumn("k", key)

    def measure_shuffle_bytes(value):
        with spark_work(spark) as metrics:
            dfs = (
                df.filter(predicate).withColumn("v", value)
                for predicate in ("id < 5", "id >= 5")
            )
            assert bag(keyed.changed_keys(*dfs, ["k"])).total() == 10
        return metrics["shuffled_bytes"]

    assert measure_shuffle_bytes(F.col("k")) < 1.1 * measure_shuffle_bytes(
        F.col("id").cast("string")
    )


@pytest.mark.parametrize("code", ["a", "", "="])
def test_values_duplicating_key_are_compared_exactly(spark, code):
    cases = list(enumerate(product(["a", "b", "", "=", None], repeat=2)))
    left, right = (
        create_small_df(
            spark,
            [(n, code, pair[side], n) for n, pair in cases],
            f"{PAIR_SCHEMA}, n int",
        )
        for side in (0, 1)
    )
    expected = [(code, n, "changed", n, n, "v") for n, (a, b) in cases if a != b]
    assert bag(keyed.changed_keys(left, right, ["k", "n"])) == bag(expected)
