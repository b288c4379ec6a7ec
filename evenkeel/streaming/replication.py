"""Replicate a stream of edits to target tables. See `evenkeel.operators.edits` for the schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import run_concurrently, union_all
from evenkeel.operators.compare import count_row_occurrences, missing_rows
from evenkeel.operators.edits import get_latest_edits
from evenkeel.register import CODE_COLUMNS, LEFT, RIGHT, SURROGATE_KEY
from evenkeel.sources.scratch import Snapshot
from evenkeel.sources.tables import ACTION_COLUMN, DELETE, UPSERT, Table
from evenkeel.streaming.journal import Journal
from evenkeel.streaming.runner import StreamJob


def spread_inserts(
    edits: DataFrame, left: Table, right: Table, journal: Journal, *, live: bool = False
) -> StreamJob:
    """Build a job that appends each inserted row to every table that doesn't contain it yet.

    The tables are read once to seed the streaming state, so the cost of a micro-batch depends only
    on its own edits. They are re-read only when a batch is replayed after a restart. Set ``live``
    if the edits were captured from these same tables, so each row already exists on its source side.
    """
    tables = {LEFT: left, RIGHT: right}
    initial_state = count_row_occurrences(
        {side: table.read() for side, table in tables.items()}
    )
    inserts = edits.filter(F.col("edit_kind") == "insert").select(
        *CODE_COLUMNS,
        *(
            F.when((F.col("side") == side) & live, 1).otherwise(0).alias(side)
            for side in tables
        ),
        # current_timestamp() is constant within a micro-batch and unchanged on replay.
        F.current_timestamp().alias("batch_time"),
    )
    grouped = union_all([journal.starting_with(initial_state), inserts]).groupBy(
        *CODE_COLUMNS
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    missing_flags = grouped.agg(
        *((is_new & (F.max(side) == 0)).alias(side) for side in tables)
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        def append_missing_rows(side: str) -> None:
            pending = snapshot.rows.filter(F.col(side)).select(*CODE_COLUMNS)
            tables[side].append(
                pending
                if is_first_attempt
                else missing_rows(pending, tables[side].read())
            )

        missing_counts = {side: F.count_if(side) for side in tables}
        with Snapshot(
            batch_df.filter(F.col(LEFT) | F.col(RIGHT)), **missing_counts
        ) as snapshot:
            is_first_attempt = journal.begin(batch_no)
            run_concurrently(
                batch_df.sparkSession,
                append_missing_rows,
                filter(snapshot.totals.get, tables),
            )

    return StreamJob(missing_flags, write_batch, seeded=True)


def follow_edits(edits: DataFrame, side: str, target: Table) -> StreamJob:
    """Build a job that syncs one side's table to a replica with an extra ``last_edit_id`` column.

    The streaming state holds the latest edit for every edited id, including deletes. Stale edits
    that arrive out of order therefore have no effect, and batches are merged without reading the table.
    """
    latest_edits = get_latest_edits(edits.filter(F.col("side") == side)).drop("side")
    return StreamJob(
        edits_to_change_set(latest_edits),
        lambda batch_df, _: target.merge(batch_df, [SURROGATE_KEY]),
    )


def edits_to_change_set(latest_edits: DataFrame) -> DataFrame:
    """Convert the output of `get_latest_edits` to the change set that `Table.merge` expects."""
    action = F.when(F.col("deleted"), DELETE).otherwise(UPSERT)
    return latest_edits.withColumn(ACTION_COLUMN, action).drop("deleted")
