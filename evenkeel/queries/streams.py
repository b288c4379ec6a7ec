"""Streaming jobs, run over recorded edits and deliveries with `replay_as_stream`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.frames import union_sides
from evenkeel.queries import sql_parts as sql
from evenkeel.queries.workspace import (
    new_scratch_table,
    read_table,
    read_tables,
    replay_as_stream,
    create_working_copies,
)
from evenkeel.register import LEFT, RIGHT, SURROGATE_KEY
from evenkeel.sources.scratch import create_scratch_folder
from evenkeel.streaming import deliveries, drift, monitors, replication
from evenkeel.streaming.journal import Journal
from evenkeel.streaming.totals import BATCH_NO


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming workbook's records to a table exactly once and return the table."""
    target = new_scratch_table(spark, "records")
    quarantine = new_scratch_table(spark, "quarantine")
    replay_as_stream(
        read_table(spark, data_dir, "workbooks"),
        lambda workbooks: deliveries.load_arrivals(
            workbooks, "workbook_id", target, quarantine
        ),
    )
    return target.read()


def stream_latest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each office's latest edition, handling out-of-order deliveries."""
    grid, delivery_log = read_tables(spark, data_dir, "sheet_rows", "sheet_files")
    target = new_scratch_table(spark, "current_records")
    replay_as_stream(
        delivery_log,
        lambda stream: deliveries.keep_latest_editions(stream, grid, target),
    )
    return target.read()


STREAM_LATEST_EDITION_SQL = f"""
WITH {sql.SHEET_CTES},
newest AS (
    SELECT office, file_id FROM sheet_files WHERE file_id IN (SELECT file_id FROM record)
    QUALIFY row_number() OVER (PARTITION BY office
        ORDER BY edition_date DESC NULLS LAST, received_at DESC, file_id DESC) = 1)
SELECT office, file_id, row_no, {sql.CODE_SELECT_LIST} FROM newest JOIN record USING (file_id)"""


def stream_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming insert-only sync and return the rows added to each register."""
    left, right = create_working_copies(spark, data_dir, "codes_left", "codes_right")
    edit_log = read_table(spark, data_dir, "code_edits")
    journal = Journal(spark, create_scratch_folder(spark))
    replay_as_stream(
        edit_log, lambda edits: replication.spread_inserts(edits, left, right, journal)
    )
    combined_df = union_sides(left.read_with_old_ids(), right.read_with_old_ids())
    return combined_df.filter(F.col("old_id").isNull()).drop("old_id", SURROGATE_KEY)


STREAM_INSERT_MISSING_SQL = f"""
WITH entered AS (SELECT * FROM code_edits WHERE edit_kind = 'insert')
SELECT 'left' AS side, * FROM {sql.set_difference("entered", "codes_left")}
UNION ALL SELECT 'right', * FROM {sql.set_difference("entered", "codes_right")}"""


def stream_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the right register's edit stream to a warehouse copy and return the result."""
    right, edit_log = read_tables(spark, data_dir, "codes_right", "code_edits")
    initial_df = right.withColumn("last_edit_id", F.lit(None).cast("long"))
    warehouse = new_scratch_table(spark, "codes").write(
        initial_df, "overwrite", [SURROGATE_KEY]
    )
    replay_as_stream(
        edit_log, lambda edits: replication.follow_edits(edits, RIGHT, warehouse)
    )
    return warehouse.read()


STREAM_WAREHOUSE_UPSERT_SQL = f"SELECT * FROM {sql.with_edits_applied(RIGHT)}"


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update drift counts after each micro-batch and return regions where the registers differ."""
    left, right, edit_log = read_tables(
        spark, data_dir, "codes_left", "codes_right", "code_edits"
    )
    counts = new_scratch_table(spark, "drift")
    journal = Journal(spark, create_scratch_folder(spark))
    replay_as_stream(
        edit_log, lambda edits: drift.drift_monitor(edits, left, right, counts, journal)
    )
    return counts.read().filter("left_only > 0 or right_only > 0").drop(BATCH_NO)


STREAM_DRIFT_MONITOR_SQL = f"""
WITH left_now AS {sql.with_edits_applied(LEFT)}, right_now AS {sql.with_edits_applied(RIGHT)}
SELECT first_level,
    count(*) FILTER (side = 'left') AS left_only, count(*) FILTER (side = 'right') AS right_only
FROM {sql.differences("left_now", "right_now")} GROUP BY first_level"""


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each inserted row appeared on each side and whether it replicated on time."""
    arrivals = new_scratch_table(spark, "arrivals")
    edit_log = read_table(spark, data_dir, "code_edits")
    replay_as_stream(edit_log, lambda edits: monitors.replication_lag(edits, arrivals))
    return arrivals.read().drop("row_key")


STREAM_REPLICATION_LAG_SQL = f"""
SELECT *, CASE WHEN right_at IS NULL THEN 'left_only' WHEN left_at IS NULL THEN 'right_only'
    WHEN left_at BETWEEN right_at - INTERVAL 1 HOUR AND right_at + INTERVAL 1 HOUR THEN 'in_time'
    ELSE 'slow' END AS status
FROM (
    SELECT {sql.CODE_SELECT_LIST}, min(edited_at) FILTER (side = 'left') AS left_at,
        min(edited_at) FILTER (side = 'right') AS right_at
    FROM code_edits WHERE edit_kind = 'insert' AND side IN ('left', 'right') GROUP BY ALL)"""


def stream_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving edits per database and hour."""
    counts = new_scratch_table(spark, "edit_counts")
    edit_log = read_table(spark, data_dir, "code_edits")
    replay_as_stream(edit_log, lambda edits: monitors.edit_activity(edits, counts))
    return counts.read().drop(BATCH_NO)


STREAM_EDIT_ACTIVITY_SQL = """
SELECT side, date_trunc('hour', edited_at) AS hour_start, count(*) AS edits,
    count(*) FILTER (edit_kind = 'insert') AS inserts,
    count(*) FILTER (edit_kind = 'update') AS updates,
    count(*) FILTER (edit_kind = 'delete') AS deletes,
    count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late_edits
FROM (SELECT DISTINCT * FROM code_edits) GROUP BY ALL"""
