"""Track changes to an office's records across editions.

An edition is the last received file with records for an office and edition date. Window functions
here run over editions (at most one per office per calendar day), never over raw rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.rows import columns, as_struct
from evenkeel.functions.units import unit_code
from evenkeel.operators.sheets import (
    SheetLayout,
    join_file_metadata,
    compute_extents,
    records,
)


def list_editions(
    grid: DataFrame, deliveries: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Return one row per edition with its file extents, 1-based ``edition_no`` and ``next_date``."""
    files = compute_extents(grid, layout).filter("has_records")
    dated_files = deliveries.filter(F.col("edition_date").isNotNull()).join(
        files, "file_id"
    )
    last_received = F.max_by(
        as_struct(files.columns), as_struct(["received_at", "file_id"])
    )
    latest_files = dated_files.groupBy("office", "edition_date").agg(
        last_received.alias("file")
    )
    office_window = Window.partitionBy("office").orderBy("edition_date")
    return latest_files.select(
        "office",
        "edition_date",
        "file.*",
        F.row_number().over(office_window).alias("edition_no"),
        F.lead("edition_date").over(office_window).alias("next_date"),
    )


def changes(grid: DataFrame, deliveries: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the distinct records ``added`` or ``removed`` by each edition after an office's first.

    Each record emits two candidate changes: an addition in its own edition and a removal in the
    next. An addition and a removal on the same date cancel out, so a single shuffle compares all
    consecutive editions.
    """
    change_dates = F.array(
        F.when(F.col("edition_no") > 1, F.col("edition_date")),
        F.col("next_date"),
    )
    candidates = _edition_records(grid, deliveries, layout).select(
        "office",
        F.posexplode(change_dates).alias("_removed", "edition_date"),
        *columns(layout.names)
    )
    change_type = F.when(F.max("_removed") == 0, "added").when(
        F.min("_removed") == 1, "removed"
    )
    return (
        candidates.filter(F.col("edition_date").isNotNull())
        .groupBy("office", "edition_date", *columns(layout.names))
        .agg(change_type.alias("change"))
        .filter(F.col("change").isNotNull())
        .select("office", "edition_date", "change", *columns(layout.names))
    )


def build_history(
    grid: DataFrame, deliveries: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Build an SCD Type 2 history per office and unit.

    Each row covers a run of consecutive editions in which the record is unchanged. ``valid_from``
    is the run's first edition date, and ``valid_to`` is the date of the edition after the run, or
    null for a current record. If a unit appears more than once in an edition, its last row is used.
    """
    unit_records = (
        _edition_records(grid, deliveries, layout)
        .withColumn("unit_code", unit_code())
        .filter(F.col("unit_code").isNotNull())
        .groupBy("office", "unit_code", "edition_no", "edition_date", "next_date")
        .agg(F.max_by(as_struct(layout.names), "row_no").alias("record"))
    )
    # Gaps and islands: the edition number minus the row number is constant within a run.
    record_window = Window.partitionBy("office", "unit_code", "record").orderBy(
        "edition_no"
    )
    runs = unit_records.withColumn(
        "run", F.col("edition_no") - F.row_number().over(record_window)
    )
    return (
        runs.groupBy("office", "unit_code", "record", "run")
        .agg(
            F.min("edition_date").alias("valid_from"),
            F.max_by("next_date", "edition_no").alias("valid_to"),
        )
        .select("office", "unit_code", "valid_from", "valid_to", "record.*")
    )


def _edition_records(
    grid: DataFrame, deliveries: DataFrame, layout: SheetLayout
) -> DataFrame:
    edition_rows = join_file_metadata(grid, list_editions(grid, deliveries, layout))
    return records(
        edition_rows,
        layout,
        "office",
        "edition_no",
        "edition_date",
        "next_date",
        "row_no",
    )
