"""Audit reports on how the cleaning rules affect delivered sheets and which records were loaded."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_all
from evenkeel.functions.cells import row_width
from evenkeel.functions.rows import as_struct
from evenkeel.operators.checksums import fingerprints
from evenkeel.operators.compare import count_occurrences_by_side
from evenkeel.operators.sheets import (
    SheetLayout,
    join_file_metadata,
    clean_grid,
    compute_extents,
)
from evenkeel.operators.skew import lookup_join, prefilter_by_keys
from evenkeel.sources.scratch import Snapshot


def count_rows_by_rule(
    grid: DataFrame, deliveries: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Count the rows dropped by each cleaning rule, and the rows kept, per file.

    Each row is attributed to the first matching rule, so the counts sum to ``total_rows``. Files
    that are logged in ``deliveries`` but have no rows get zero counts.
    """
    rules = {
        "refused_rows": ~layout.fits(),
        "top_rows": ~layout.below_header(),
        "blank_rows": F.col("blank"),
        "footer_rows": ~layout.above_footer(),
        "nameless_rows": ~F.col("named"),
        "kept_rows": F.lit(True),
    }
    flags = grid.select(
        "file_id",
        "row_no",
        (row_width(F.col("cells")) == 0).alias("blank"),
        layout.has_required().alias("named"),
    )
    first_rule = F.coalesce(
        *(F.when(condition, i) for i, condition in enumerate(rules.values()))
    )
    classified = join_file_metadata(flags, compute_extents(grid, layout)).select(
        "file_id", first_rule.alias("rule")
    )
    counts = (
        F.count_if(F.col("rule") == i).alias(name) for i, name in enumerate(rules)
    )
    by_file = union_all([classified, deliveries.select("file_id")]).groupBy("file_id")
    return by_file.agg(F.count("rule").alias("total_rows"), *counts)


def count_null_markers(grid: DataFrame, layout: SheetLayout) -> DataFrame:
    """Count the body cells and files that contain each null marker, per column."""
    cells = grid.select(
        "file_id", "row_no", F.posexplode("cells").alias("position", "marker")
    )
    markers = cells.filter(
        (F.col("position") < len(layout.names))
        & F.col("marker").isin(*layout.null_markers)
    )
    body_markers = join_file_metadata(markers, compute_extents(grid, layout)).filter(
        layout.fits() & layout.in_body()
    )
    column_name = F.lit(list(layout.names))[F.col("position")]
    return body_markers.groupBy(column_name.alias("column_name"), "marker").agg(
        F.count("*").alias("cell_count"),
        F.count_distinct("file_id").alias("file_count"),
    )


def find_misclassified_rows(
    grid: DataFrame, layout: SheetLayout, data_predicate: Callable[[Column], Column]
) -> DataFrame:
    """Find rows that the fixed layout misclassifies, according to a predicate on their cells.

    ``hazard`` is ``lost_at_top`` or ``lost_as_footer`` for data outside the body, and
    ``kept_non_data`` for a record that fails the predicate, such as a repeated header.
    """
    flags = grid.select(
        "file_id",
        "row_no",
        F.coalesce(data_predicate(F.col("cells")), F.lit(False)).alias("is_data"),
        layout.has_required().alias("named"),
    )
    is_data = F.col("is_data")
    error_type = (
        F.when(is_data & ~layout.below_header(), "lost_at_top")
        .when(is_data & ~layout.above_footer(), "lost_as_footer")
        .when(~is_data & layout.in_body() & F.col("named"), "kept_non_data")
    )
    misclassified = join_file_metadata(flags, compute_extents(grid, layout)).filter(
        layout.fits() & error_type.isNotNull()
    )
    return misclassified.select("file_id", "row_no", error_type.alias("hazard"))


def count_loaded_records(
    grid: DataFrame, layout: SheetLayout, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Count each file's distinct records found in both tables, in only one, or in neither."""
    record = as_struct(layout.names).alias("record")
    delivered = Snapshot(clean_grid(grid, layout).drop("row_no").distinct())
    counts = count_occurrences_by_side(
        *(prefilter_by_keys(df, delivered, layout.names) for df in (left, right))
    )
    record_counts = counts.select(record, "left_copies", "right_copies")
    joined = lookup_join(
        delivered.rows.select("file_id", record), record_counts, ["record"], "left"
    )
    in_left, in_right = (
        F.coalesce(name, F.lit(0)) > 0 for name in ("left_copies", "right_copies")
    )
    return joined.groupBy("file_id").agg(
        F.count("*").alias("distinct_records"),
        F.count_if(in_left & in_right).alias("in_both"),
        F.count_if(in_left & ~in_right).alias("left_only"),
        F.count_if(~in_left & in_right).alias("right_only"),
        F.count_if(~in_left & ~in_right).alias("in_neither"),
    )


def find_duplicate_files(grid: DataFrame, layout: SheetLayout) -> DataFrame:
    """For each file with records, return the first id and count of files with the same record set.

    Files are grouped by a fingerprint of their record set, which avoids pairwise comparisons.
    """
    file_fingerprints = Snapshot(
        fingerprints(clean_grid(grid, layout), "file_id", layout.names)
    ).rows
    groups = file_fingerprints.groupBy("fingerprint").agg(
        F.min("file_id").alias("first_file_id"), F.count("*").alias("group_files")
    )
    return lookup_join(file_fingerprints, groups, ["fingerprint"]).select(
        "file_id",
        "first_file_id",
        "group_files",
        F.col("distinct_rows").alias("distinct_records"),
    )
