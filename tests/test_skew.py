import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evenkeel.frames import create_small_df
from evenkeel.operators import sheets
from evenkeel.operators.skew import (
    hot_key_condition,
    lookup_join,
    prefilter_by_keys,
    with_row_number_per_side,
    many_to_many_join,
    split_by_key_membership,
)
from evenkeel.settings import HOT_KEY_ROWS_CONF
from evenkeel.sources.scratch import Snapshot
from tests.support import bag, session_settings

ROW_COUNT = 6000


@pytest.fixture(autouse=True)
def eight_tasks_per_shuffle(spark, as_if_large):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_CONF: "100",
    }
    with session_settings(spark, no_coalesce_conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 50% key 0, 25% null keys and a large ID gap at the midpoint."""
    n = F.col("id")
    return spark.range(ROW_COUNT).select(
        F.when(n % 2 == 0, 0).when(n % 4 == 1, n % 400).alias("key"),
        F.when(n % 3 == 0, "left").otherwise("right").alias("side"),
        F.when(n < ROW_COUNT / 2, n).otherwise(n + 2**40).alias("id"),
    )


def largest_task_share(df, computed_col):
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(F.count(computed_col))
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_are_hot(skewed):
    hot_df = skewed.filter(hot_key_condition(skewed, ["key"]))
    assert bag(hot_df.select("key").distinct()) == bag([[0], [None]])
    assert hot_key_condition(skewed, ["id"]) is None


def test_hot_key_detection_scales_with_shuffle_partitions(spark):
    df = spark.range(1500 * 100).select((F.col("id") % 1500).alias("key"))
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    with session_settings(
        spark, {**coalesce_conf, "spark.sql.shuffle.partitions": "2000"}
    ):
        assert df.filter(~hot_key_condition(df, ["key"])).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(200).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("found")
    )
    assert bag(lookup_join(skewed, lookup_df, ["key"], how)) == bag(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    assert largest_task_share(skewed.join(lookup_df, "key"), "found") > 0.6
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"]), "found") < 0.3


def test_many_to_many_join_distributes_key_skewed_on_both_sides(skewed):
    left_df = skewed.filter("id < 600").select("key", F.col("id").alias("a"))
    right_df = skewed.filter("id < 300").select("key", F.col("id").alias("b"))
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert bag(joined_df) == bag(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df, "b") < 0.3


@pytest.mark.parametrize(("limit", "kept"), [("48", 3), ("47", ROW_COUNT)])
def test_prefilter_respects_broadcast_threshold(spark, limit, kept):
    df = spark.range(ROW_COUNT).select(F.col("id").cast("int"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert prefilter_by_keys(df, Snapshot(spark.range(3)), ["id"]).count() == kept


def test_prefilter_matches_null_nan_and_signed_zero(spark):
    df = create_small_df(spark, [[None], [float("nan")], [-0.0], [1.0]], "x double")
    keys_df = create_small_df(spark, [[None], [float("nan")], [0.0]], "x double")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert bag(prefilter_by_keys(df, Snapshot(keys_df), ["x"])) == bag(keys_df)


def test_prefilter_still_applies_when_key_hashes_exceed_broadcast_threshold(spark):
    df = spark.range(ROW_COUNT).select(F.col("id").cast("int"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        candidates = bag(prefilter_by_keys(df, Snapshot(spark.range(300)), ["id"]))
    assert candidates >= bag(spark.range(300)) and candidates.total() < 330


@pytest.mark.parametrize("limit", ["-1", "80", "1m"])
def test_membership_split_has_no_row_loss_or_false_negatives_at_any_filter_size(
    spark, limit
):
    matching_rows = [[None], [float("nan")], *([float(n)] for n in range(1, 60))]
    unmatched_rows = [[n + 0.5] for n in range(200)]
    df = create_small_df(
        spark, [*matching_rows, *matching_rows, [-0.0], *unmatched_rows], "_hash double"
    )
    keys_df = create_small_df(spark, [*matching_rows, [0.0]], "_hash double")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates, non_members = map(
            bag, split_by_key_membership(df, keys_df, ["_hash"])
        )
    assert candidates + non_members == bag(df) and not non_members & bag(keys_df)


def test_row_numbering_matches_plain_window_and_distributes_hot_groups(skewed):
    numbered_df = with_row_number_per_side(skewed, ["key"], "id", "place")
    expected_row_number = F.row_number().over(
        Window.partitionBy("key", "side").orderBy("id")
    )
    assert bag(numbered_df) == bag(skewed.withColumn("place", expected_row_number))
    assert largest_task_share(numbered_df, F.nullif("place", F.lit(0))) < 0.3


def test_hot_groups_stay_distributed_with_aqe_partition_coalescing(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        numbered_df = with_row_number_per_side(
            skewed.filter("key = 0"), ["key"], "id", "place"
        )
        assert largest_task_share(numbered_df, F.nullif("place", F.lit(0))) < 0.3


def test_clean_grid_distributes_large_sheet_across_partitions(spark):
    cells = F.array_repeat(F.lit("x"), 7).alias("cells")
    grid_df = spark.range(ROW_COUNT).select(
        F.lit(1).alias("file_id"), F.col("id").alias("row_no"), cells
    )
    cleaned_df = sheets.clean_grid(grid_df, sheets.REGISTER_LAYOUT)
    assert cleaned_df.count() == ROW_COUNT - 4
    assert largest_task_share(cleaned_df, "row_no") < 0.3
