"""Checks based on sketches and checksums, for when a row-level comparison is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.frames import union_sides
from evenkeel.operators import checksums, sketches
from evenkeel.queries.workspace import read_sides, write_and_read_back
from evenkeel.register import CODE_COLUMNS, REGION

NUMERIC_FACT_COLUMNS = ("population", "area_km2", "elevation_m")
PERCENTILES = (1, 25, 50, 75, 99)


def approx_distinct_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rows per region, on each side and after a sync, from stored sketches."""
    left, right = (
        sketches.size_sketches(df, REGION) for df in read_sides(spark, data_dir)
    )
    return sketches.estimate_distinct_counts(
        write_and_read_back(union_sides(left, right), "size_sketches"), REGION
    )


def approx_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows missing from the right register using only its stored Bloom filter.

    False positives in the filter can leave a few missing rows undetected.
    """
    left, right = read_sides(spark, data_dir)
    return sketches.filter_definitely_absent(
        left, write_and_read_back(sketches.build_bloom_filter(right), "membership")
    )


def region_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a checksum per side and region. Regions that match need no sync."""
    sides = read_sides(spark, data_dir)
    left, right = (checksums.fingerprints(df, REGION, CODE_COLUMNS) for df in sides)
    return write_and_read_back(union_sides(left, right), "fingerprints")


def approx_fact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the numeric fact columns on both sides as a cheap post-copy check."""
    sides = read_sides(spark, data_dir, "facts")
    return union_sides(
        *(sketches.quantiles(df, NUMERIC_FACT_COLUMNS, PERCENTILES) for df in sides)
    )
