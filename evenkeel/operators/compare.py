"""Compare tables as sets of whole rows.

Rows are compared on every column except ``id``. Null equals null, NaN equals NaN and -0.0 equals
0.0; strings must match exactly. All comparisons build on `count_row_occurrences`: one scan of each
table and one shuffle, with duplicates combined by map-side aggregation. Full rows are shuffled
rather than hashes, so hash collisions can't cause false matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.frames import union_sides, union_all, unique_column_name
from evenkeel.functions.rows import column, columns, when_side, as_struct, row_hash
from evenkeel.functions.text import normalize_text
from evenkeel.operators.schemas import common_columns
from evenkeel.operators.skew import (
    lookup_join,
    prefilter_by_keys,
    with_row_number_per_side,
)
from evenkeel.register import LEFT, RIGHT, SIDES, SURROGATE_KEY
from evenkeel.settings import get_parallelism
from evenkeel.sources.scratch import Snapshot

# Comparison outcomes, keyed by (has left-only rows, has right-only rows).
OUTCOMES = {
    (False, False): "identical",
    (True, False): "right_lacks",
    (False, True): "left_lacks",
    (True, True): "both_lack",
}


def count_row_occurrences(
    tables: Mapping[str, DataFrame], partition_key: Column | None = None
) -> DataFrame:
    """Return each distinct row with one occurrence count per table, named after the table's label.

    An optional ``partition_key``, derived from the compared columns, is added as the first column.
    Rows are then partitioned by it alone, so grouping the result by it needs no second shuffle.
    There is no map-side aggregation in that case, so the caller must exclude hot keys.
    """
    value_cols = columns(common_columns(*tables.values()))
    combined = union_all(
        df.select(*value_cols, F.lit(i).alias("_table"))
        for i, df in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("_table") == i).alias(label) for i, label in enumerate(tables)
    )
    if partition_key is None:
        return combined.groupBy(*value_cols).agg(*counts)
    # Each task does the work of two stages, so halve the partition size to keep memory use flat.
    num_partitions = 2 * get_parallelism(combined.sparkSession)
    return (
        combined.repartition(num_partitions, partition_key)
        .groupBy(partition_key, *value_cols)
        .agg(*counts)
    )


def count_occurrences_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of two tables with its ``left_copies`` and ``right_copies``."""
    return count_row_occurrences({"left_copies": left, "right_copies": right})


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in exactly one table, with that table's ``side``.

    If the tables already have a ``side`` column, the new one is named ``_side``.
    """
    return _filter_one_sided(
        count_row_occurrences({"_in_left": left, "_in_right": right})
    )


def _filter_one_sided(counts: DataFrame) -> DataFrame:
    side = F.when(F.col("_in_right") == 0, LEFT).when(F.col("_in_left") == 0, RIGHT)
    one_sided = counts.filter(side.isNotNull()).select(
        side.alias(unique_column_name("side", counts)), "*"
    )
    return one_sided.drop("_in_left", "_in_right")


def missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct source rows that are missing from the target."""
    counts = count_row_occurrences({"_in_source": source, "_in_target": target})
    return counts.filter(F.col("_in_target") == 0).drop("_in_source", "_in_target")


def occurrence_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the tables."""
    return count_occurrences_by_side(left, right).filter(
        F.col("left_copies") != F.col("right_copies")
    )


def table_size(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and number of ``distinct_rows``."""
    row_count = F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count")
    return count_row_occurrences({"_copies": df}).agg(
        row_count, F.count("*").alias("distinct_rows")
    )


def summary(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with the outcome, table sizes, and one-sided and common distinct counts."""
    row_counts = (
        F.coalesce(F.sum(f"{side}_copies"), F.lit(0)).alias(f"{side}_rows")
        for side in SIDES
    )
    return (
        count_occurrences_by_side(left, right)
        .agg(*row_counts, *_overlap_counts())
        .select(_outcome(), "*")
    )


def summary_by_group(
    left: DataFrame, right: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Roll up the comparison outcome by each prefix of ``levels``, including a grand total.

    ``group_depth`` is the number of levels grouped by, which distinguishes a null in the data from
    a rolled-up level. The grand total row is present even if both tables are empty.
    """
    leaf_counts = (
        count_occurrences_by_side(left, right).groupBy(*levels).agg(*_overlap_counts())
    )
    depths = F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
    total_row = left.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("group_depth")
    )
    expanded = union_all([leaf_counts.withColumn("group_depth", depths), total_row])
    rollup_cols = (
        F.when(F.col("group_depth") >= depth, F.col(level)).alias(level)
        for depth, level in enumerate(levels, 1)
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("left_only", "right_only", "common")
    )
    return (
        expanded.groupBy("group_depth", *rollup_cols).agg(*sums).select("*", _outcome())
    )


def _overlap_counts() -> list[Column]:
    in_left = F.col("left_copies") > 0
    in_right = F.col("right_copies") > 0
    return [
        F.count_if(~in_right).alias("left_only"),
        F.count_if(~in_left).alias("right_only"),
        F.count_if(in_left & in_right).alias("common"),
    ]


def _outcome() -> Column:
    has_left_only = F.col("left_only") > 0
    has_right_only = F.col("right_only") > 0
    cases = (
        F.when((has_left_only == left_flag) & (has_right_only == right_flag), outcome)
        for (left_flag, right_flag), outcome in OUTCOMES.items()
    )
    return F.coalesce(*cases).alias("outcome")


def cosmetic_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the symmetric difference, flagging formatting-only differences as ``cosmetic``.

    A row is cosmetic if it matches a row of the other table after `normalize_text` is applied to
    both. The tables are scanned once: the differences and the normalized rows are both derived
    from their distinct rows.
    """
    string_cols = {name for name, data_type in left.dtypes if data_type == "string"}
    normalized_key = F.struct(
        *(
            (
                normalize_text(column(name)) if name in string_cols else column(name)
            ).alias(name)
            for name in common_columns(left, right)
        )
    ).alias("_plain")
    counts = Snapshot(
        count_row_occurrences({"_in_left": left, "_in_right": right})
    ).rows
    differences = Snapshot(_filter_one_sided(counts).select("*", normalized_key))
    candidates = prefilter_by_keys(
        counts.select(normalized_key, "_in_left", "_in_right"), differences, ["_plain"]
    )
    on_both_sides = (F.max("_in_left") > 0) & (F.max("_in_right") > 0)
    cosmetic_flags = candidates.groupBy("_plain").agg(on_both_sides.alias("cosmetic"))
    return lookup_join(differences.rows, cosmetic_flags, ["_plain"]).drop("_plain")


def sample_differences(
    left: DataFrame,
    right: DataFrame,
    strata: Sequence[str],
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` differing rows per side and stratum, with the exact ``stratum_rows``.

    The rows with the lowest seeded hash are selected, so the sample is uniform, reproducible and
    independent of row order. Spark applies the limit in each task before the shuffle, so a large
    stratum shuffles only ``size`` rows per task.
    """
    differences = symmetric_difference(left, right)
    column_names = differences.columns
    stratified = differences.withColumn("_stratum", as_struct(["side", *strata]))
    sample_window = Window.partitionBy("_stratum").orderBy(
        "_ticket", *columns(column_names)
    )
    sampled = (
        stratified.withColumn(
            "_ticket", F.xxhash64(F.lit(seed), row_hash(column_names))
        )
        .withColumn("_place", F.row_number().over(sample_window))
        .filter(F.col("_place") <= size)
    )
    stratum_counts = stratified.groupBy("_stratum").agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_counts, "_stratum").select(
        *columns(column_names), "stratum_rows"
    )


def pair_row_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair the ids of equal rows across the tables, matching duplicates one-to-one in id order.

    Returns ``left_id``, ``right_id`` and ``copy_no``. An unmatched row has one null id.
    """
    column_names = common_columns(left, right)
    numbered = with_row_number_per_side(
        union_sides(left, right), column_names, SURROGATE_KEY, "copy_no"
    )
    ids = (F.max(when_side(side, SURROGATE_KEY)).alias(f"{side}_id") for side in SIDES)
    paired = numbered.groupBy(*columns(column_names), "copy_no").agg(*ids)
    return paired.select("left_id", "right_id", "copy_no")
