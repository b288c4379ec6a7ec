"""Streaming ingestion of spreadsheet files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import run_concurrently
from evenkeel.functions.rows import as_struct
from evenkeel.operators import sheets
from evenkeel.operators.sheets import REGISTER_LAYOUT, SheetLayout
from evenkeel.operators.skew import lookup_join, prefilter_by_keys
from evenkeel.sources.scratch import Snapshot
from evenkeel.sources.tables import Table, build_change_set
from evenkeel.sources.workbooks import decode_workbooks, find_skipped_files
from evenkeel.streaming.runner import StreamJob


def load_arrivals(
    workbooks: DataFrame,
    key_column: str,
    target: Table,
    quarantine: Table,
    layout: SheetLayout = REGISTER_LAYOUT,
) -> StreamJob:
    """Append records from incoming workbooks to the target and quarantine rejected workbooks.

    Records include their workbook's ``key_column`` and their ``row_no``. A batch can only be a replay
    if it doesn't directly follow another batch of this run, so only then is it deduplicated against
    the tables.
    """
    expected_batch_id = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal expected_batch_id
        may_be_replay, expected_batch_id = batch_id != expected_batch_id, batch_id + 1

        def append_new_rows(table: Table) -> None:
            df = rows_by_table[table]
            if may_be_replay and table.exists():
                existing_keys = prefilter_by_keys(
                    table.read().select(key_column), decoded, [key_column]
                ).distinct()
                df = lookup_join(df, existing_keys, [key_column], "anti")
            table.write(df, "append")

        with Snapshot(decode_workbooks(batch_df, key_column)) as decoded:
            rows_by_table = {
                target: sheets.records(decoded.rows, layout, key_column, "row_no"),
                quarantine: batch_df.join(
                    sheets.refused_workbooks(decoded.rows, layout, key_column),
                    key_column,
                ),
            }
            run_concurrently(batch_df.sparkSession, append_new_rows, rows_by_table)

    return StreamJob(workbooks, process_batch)


def quarantine_skipped_files(folder: str, quarantine: Table) -> None:
    """Quarantine the empty and hidden spreadsheets that a file stream skips, once per path."""
    files = find_skipped_files(quarantine.spark, folder)
    if quarantine.exists():
        files = files.join(quarantine.read(), "path", "anti")
    null_content = F.lit(None).cast("binary").alias("content")
    status = F.lit("unreadable")
    with Snapshot(
        files.select("path", null_content, status.alias("status"), "reason")
    ) as new_files:
        if new_files.count:
            quarantine.write(new_files.rows, "append")


def keep_latest_editions(
    deliveries: DataFrame,
    grid: DataFrame,
    target: Table,
    layout: SheetLayout = REGISTER_LAYOUT,
) -> StreamJob:
    """Sync the target with the records of each office's latest file as delivery events arrive.

    Files without records are ignored. The streaming state tracks each office's latest file, so a
    late-arriving older edition can't overwrite it. A batch only replaces rows for its own offices.
    """
    files = Snapshot(sheets.compute_extents(grid, layout).filter("has_records")).rows
    latest_file = F.max_by(
        as_struct(files.columns), as_struct(["edition_date", "received_at", "file_id"])
    )
    latest_by_office = (
        deliveries.join(files, "file_id")
        .groupBy("office")
        .agg(latest_file.alias("file"))
    )

    def extract_records(office_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
        return sheets.records(
            sheets.join_file_metadata(sheet_rows, office_files),
            layout,
            "office",
            "file_id",
            "row_no",
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Snapshot(
            batch_df, first=F.min("file_id"), last=F.max("file_id")
        ) as snapshot:
            if not snapshot.count:
                return
            # File ids are clustered by period, so a range filter lets the scan skip most other files.
            in_id_range = F.col("file_id").between(
                snapshot.totals["first"], snapshot.totals["last"]
            )
            records = extract_records(snapshot.rows, grid.filter(in_id_range))
            changes = build_change_set(
                deletes=snapshot.rows.select("office"), inserts=records
            )
            target.merge(changes, ["office"])

    schema = extract_records(files.withColumn("office", F.lit("")), grid).schema
    target.ensure(schema, ["file_id", "row_no"])
    return StreamJob(latest_by_office.select("office", "file.*"), process_batch)
