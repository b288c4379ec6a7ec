"""Queries that validate and load spreadsheet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.frames import union_all
from evenkeel.operators.compare import summary
from evenkeel.plans.loads import load_workbooks, validate_and_quarantine
from evenkeel.plans.refresh import refresh
from evenkeel.queries.workspace import (
    REGISTERS,
    WorkingCopy,
    new_scratch_table,
    read_table,
    unpack_workbooks,
    create_working_copies,
)
from evenkeel.sources.scratch import create_scratch_folder
from evenkeel.sources.tables import Table
from evenkeel.sources.workbooks import decode_workbooks


def workbook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty rows of each workbook's first sheet as arrays of strings."""
    decoded_df = decode_workbooks(
        read_table(spark, data_dir, "workbooks"), "workbook_id"
    )
    return decoded_df.filter(F.col("row_no").isNotNull()).select(
        "workbook_id", "row_no", "cells"
    )


def workbook_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook, quarantine the invalid ones and return the validation report."""
    workbooks_df = read_table(spark, data_dir, "workbooks")
    return validate_and_quarantine(
        workbooks_df, "workbook_id", new_scratch_table(spark, "quarantine")
    ).drop("reason")


def workbook_load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the right register with the workbook records and return it."""
    target = WorkingCopy(spark, data_dir, "codes_right")
    _load(data_dir, [target], "overwrite")
    return target.read()


def workbook_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the workbook records to the right register and return it."""
    target = WorkingCopy(spark, data_dir, "codes_right")
    _load(data_dir, [target], "append")
    return target.read_with_old_ids()


def workbook_load_own_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return a new table, taking its column names from the sheet headers."""
    target = new_scratch_table(spark, "units")
    _load(data_dir, [target], "append", own_names=True)
    return target.read()


def legacy_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return a new table from legacy .xls workbooks, using the same rules as .xlsx."""
    target = new_scratch_table(spark, "units")
    quarantine = new_scratch_table(spark, "refused_workbooks")
    folder = unpack_workbooks(spark, data_dir, "legacy_workbooks", "xls")
    load_workbooks(folder, [target], "append", refusals=quarantine)
    return target.read()


def workbook_load_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all three registers with the workbook records and summarize each one's changes."""
    targets = create_working_copies(spark, data_dir, *REGISTERS)
    snapshots = [target.read_frozen() for target in targets]
    _load(data_dir, targets, "overwrite")
    return union_all(
        summary(snapshot_df, target.read()).select(
            F.lit(target.name).alias("target"),
            F.col("left_rows").alias("rows_before"),
            F.col("right_rows").alias("rows_after"),
            F.col("left_only").alias("rows_lost"),
            F.col("right_only").alias("rows_gained"),
        )
        for target, snapshot_df in zip(targets, snapshots)
    )


def load_sync_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (load workbooks, sync, export) and return the warehouse table."""
    left, right = create_working_copies(spark, data_dir, "codes_left", "codes_right")
    warehouse = new_scratch_table(spark, "codes")
    quarantine = new_scratch_table(spark, "refused_workbooks")
    folder = unpack_workbooks(spark, data_dir)
    refresh(
        folder,
        left,
        right,
        create_scratch_folder(spark),
        warehouse,
        refusals=quarantine,
    )
    return right.with_old_ids(warehouse.read())


def _load(
    data_dir: str, targets: list[Table], mode: str, own_names: bool = False
) -> None:
    spark = targets[0].spark
    folder = unpack_workbooks(spark, data_dir)
    quarantine = new_scratch_table(spark, "refused_workbooks")
    load_workbooks(
        folder,
        targets,
        mode,
        own_names=own_names,
        refusals=quarantine,
        allow_empty=True,
    )
