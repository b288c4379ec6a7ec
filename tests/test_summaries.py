"""Test sketches, Bloom filters and fingerprints against exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from evenkeel.frames import union_sides
from evenkeel.operators import checksums, sketches
from evenkeel.operators.compare import symmetric_difference
from evenkeel.queries import summaries, syncs
from tests.support import (
    bag,
    read_file_rows,
    make_pair_df,
    spark_work,
    run_duckdb_query,
    collect_tuples,
)


def distinct_rows(data_dir):
    """Return each side's distinct rows, excluding IDs, grouped by region."""
    regions = {"left": defaultdict(set), "right": defaultdict(set)}
    for side, rows_by_region in regions.items():
        for row in read_file_rows(data_dir, f"codes_{side}"):
            rows_by_region[row[1]].add(row[1:])
    return regions


def test_distinct_counts_are_exact_for_small_regions(spark, data_dir):
    left, right = distinct_rows(data_dir).values()
    expected = [
        (r, len(left[r]), len(right[r]), len(left[r] | right[r]))
        for r in {*left, *right}
    ]
    assert bag(summaries.approx_distinct_by_region(spark, data_dir)) == bag(expected)


def test_large_region_sketches_are_accurate_bounded_and_ignore_duplicates(spark):
    def estimate_counts(copies):
        def make_side_df(start, count):
            range_df = spark.range(count * copies, numPartitions=copies)
            return range_df.select(
                F.lit("r").alias("k"), (F.col("id") % count + start).alias("v")
            )

        dfs = make_side_df(0, 300_000), make_side_df(200_000, 200_000)
        sketches_df = union_sides(*(sketches.size_sketches(df, "k") for df in dfs))
        assert all(len(row.sketch) < 70_000 for row in sketches_df.collect())
        return sketches.estimate_distinct_counts(sketches_df, "k").first()[1:]

    estimates = estimate_counts(copies=1)
    assert all(
        abs(approx / exact - 1) < 0.05
        for approx, exact in zip(estimates, (300_000, 200_000, 400_000))
    )
    assert estimate_counts(copies=5) == estimates


def test_bloom_filter_finds_nearly_all_missing_rows_and_no_others(spark, data_dir):
    left, right = (
        set().union(*regions.values()) for regions in distinct_rows(data_dir).values()
    )
    actual = bag(summaries.approx_missing_rows(spark, data_dir))
    expected = bag(left - right)
    assert actual <= expected
    assert (expected - actual).total() <= max(3, expected.total() / 100)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    members_df = spark.range(120_000).toDF("n")
    probe_df = spark.range(100_000, 320_000).toDF("n")
    bloom_filter = sketches.build_bloom_filter(members_df)
    assert bloom_filter.count() <= 10_001
    absent_df = sketches.filter_definitely_absent(probe_df, bloom_filter)
    min_value, count = absent_df.agg(F.min("n"), F.count("n")).first()
    assert min_value >= 120_000 and count > 0.999 * 200_000


def test_fingerprints_match_if_and_only_if_row_sets_match(spark, data_dir):
    regions = distinct_rows(data_dir)
    actual = collect_tuples(summaries.region_fingerprints(spark, data_dir))
    expected_counts = [
        (side, r, len(rows)) for side in regions for r, rows in regions[side].items()
    ]
    assert bag(row[:3] for row in actual) == bag(expected_counts)
    pairs = {
        (frozenset(regions[side][region]), fingerprint)
        for side, region, _, fingerprint in actual
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert all(len(fingerprint) <= 64 for _, fingerprint in pairs)


def test_fingerprints_detect_nulls_and_column_swaps_but_ignore_row_order_and_duplicates(
    spark,
):
    def compute_fingerprint(*rows):
        region_df = make_pair_df(spark, rows).withColumn("region", F.lit("r"))
        return (
            checksums.fingerprints(region_df, "region", ["k", "v"]).first().fingerprint
        )

    variants = [("a", None), ("a", ""), (None, "a"), ("a", "null"), ('a",null', None)]
    assert len({compute_fingerprint(row) for row in variants}) == len(variants)
    assert compute_fingerprint(*variants) == compute_fingerprint(
        *variants[::-1], variants[0]
    )


def test_prunes_only_groups_with_equal_fingerprints(spark, either_size):
    left_df = make_pair_df(
        spark, [(None, "a"), (None, "a"), ("x", "a"), ("x", "b"), ("y", "a")]
    )
    right_df = make_pair_df(spark, [(None, "a"), ("x", "a"), ("", "a")])
    fingerprints_df = union_sides(
        *(checksums.fingerprints(df, "k", ["v"]) for df in (left_df, right_df))
    )
    changed_left_df, changed_right_df = checksums.in_changed_groups(
        left_df, right_df, fingerprints_df, "k"
    )
    assert bag(changed_left_df) == bag(left_df.filter("k is not null"))
    assert bag(changed_right_df) == bag(right_df.filter("k is not null"))


def test_prunes_buckets_with_equal_checksums_and_preserves_differences(spark):
    shared_rows = [("k", str(n)) for n in range(2000)]
    unmatched_by_side = {"left": [("a", None)] * 2, "right": [(None, "a")] * 2}
    dfs = [
        make_pair_df(spark, shared_rows + rows) for rows in unmatched_by_side.values()
    ]
    for filtered_df, rows in zip(
        checksums.in_unequal_buckets(*dfs), unmatched_by_side.values()
    ):
        assert bag(rows) <= bag(filtered_df.drop("id")) and filtered_df.count() < 100


@pytest.mark.parametrize("by", [[], ["k"]], ids=["rows", "groups"])
def test_checksums_reduce_shuffle_for_nearly_identical_tables(spark, as_if_large, by):
    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "string(id % 200) AS k", "sha2(string(id), 256) AS v"
    )
    left_df = df.filter("id <> 7")
    right_df = df.filter("id <> 40000")
    with spark_work(spark) as baseline_metrics:
        expected = bag(symmetric_difference(left_df, right_df))
    with spark_work(spark) as checksum_metrics:
        actual = bag(
            symmetric_difference(*checksums.in_unequal_buckets(left_df, right_df, by))
        )
    assert actual == expected and len(actual) == 2
    assert checksum_metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 10


def test_sync_with_precomputed_fingerprints_matches_reference_sql(spark, odd_dir):
    fingerprints_df = summaries.region_fingerprints(spark, odd_dir)
    synced_df = syncs.sync_changed_regions(spark, odd_dir, fingerprints_df).drop("id")
    assert (
        bag(synced_df) == run_duckdb_query(odd_dir, syncs.SYNC_CHANGED_REGIONS_SQL)[1]
    )


def test_quantile_ranks_are_within_half_a_percent(spark, data_dir):
    quantiles = collect_tuples(summaries.approx_fact_quantiles(spark, data_dir))
    assert len({row[:3] for row in quantiles}) == len(quantiles) == 30
    for side, column_name, percentile, count, estimate in quantiles:
        column_index = 3 + summaries.NUMERIC_FACT_COLUMNS.index(column_name)
        raw_values = (
            row[column_index] for row in read_file_rows(data_dir, f"facts_{side}")
        )
        values = [
            float(value) for value in raw_values if value is not None and value == value
        ]
        assert count == len(values)
        assert estimate in (values or [None])
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * count - 1
        )
