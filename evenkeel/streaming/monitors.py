"""Monitoring tables built from a stream of edits. See `evenkeel.operators.edits` for its schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.rows import when_side, row_digest
from evenkeel.operators.edits import EDIT_KINDS
from evenkeel.register import CODE_COLUMNS, SIDES
from evenkeel.sources.tables import Table, build_change_set
from evenkeel.streaming.runner import StreamJob
from evenkeel.streaming.totals import increment_totals_idempotently, with_batch_no


def edit_activity(
    edits: DataFrame, counts_table: Table, late_after_minutes: int = 60
) -> StreamJob:
    """Maintain total, per-kind and late-arriving edit counts for each side and clock hour.

    Redelivered edits are deduplicated, and late edits count towards their event-time hour.
    """
    # date_trunc would convert via the session time zone and shift timestamps in its DST gap.
    time_parts = (
        extract("edited_at") for extract in (F.year, F.month, F.dayofmonth, F.hour)
    )
    hour_start = F.make_timestamp_ntz(*time_parts, F.lit(0), F.lit(0)).alias(
        "hour_start"
    )
    is_late = F.col("received_at") - F.col("edited_at") > _minutes_interval(
        late_after_minutes
    )
    key_columns = ["side", "hour_start"]

    # current_timestamp is constant within a batch, so it distinguishes a first delivery from a
    # redelivery. Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
    timestamped_edits = edits.withColumn("batch_time", F.current_timestamp())
    grouped_edits = timestamped_edits.groupBy(
        "edit_id", "side", "edit_kind", hour_start, is_late.alias("is_late")
    )
    deduped_edits = grouped_edits.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def aggregate_hourly(batch_df: DataFrame) -> DataFrame:
        kind_counts = (
            F.count_if(F.col("edit_kind") == kind).alias(f"{kind}s")
            for kind in EDIT_KINDS
        )
        late_count = F.count_if("is_late").alias("late_edits")
        return (
            batch_df.filter("is_new")
            .groupBy(*key_columns)
            .agg(F.count("*").alias("edits"), *kind_counts, late_count)
        )

    counts_table.ensure(
        with_batch_no(aggregate_hourly(deduped_edits)).schema, key_columns
    )
    return StreamJob(
        deduped_edits,
        lambda batch_df, batch_id: increment_totals_idempotently(
            counts_table, aggregate_hourly(batch_df), key_columns, batch_id
        ),
    )


def replication_lag(
    edits: DataFrame, lag_table: Table, slow_after_minutes: int = 60
) -> StreamJob:
    """Track each distinct row's first insert time on each side and its replication ``status``.

    The status is ``left_only``, ``right_only``, ``in_time`` or ``slow``. The output table is keyed
    by ``row_key``, a digest of the row, since the code columns may be null or too long for a key.
    """
    left_at = F.col("left_at")
    right_at = F.col("right_at")
    status = (
        F.when(right_at.isNull(), "left_only")
        .when(left_at.isNull(), "right_only")
        .when(
            F.abs(left_at - right_at) <= _minutes_interval(slow_after_minutes),
            "in_time",
        )
        .otherwise("slow")
    )
    first_insert_times = (
        F.min(when_side(side, "edited_at")).alias(f"{side}_at") for side in SIDES
    )
    lag_df = (
        edits.filter((F.col("edit_kind") == "insert") & F.col("side").isin(*SIDES))
        .groupBy(*CODE_COLUMNS)
        .agg(*first_insert_times)
        .withColumns({"status": status, "row_key": row_digest(CODE_COLUMNS)})
    )
    key_columns = ["row_key"]
    lag_table.ensure(lag_df.schema, key_columns)
    return StreamJob(
        build_change_set(upserts=lag_df),
        lambda batch_df, _: lag_table.merge(batch_df, key_columns),
    )


def _minutes_interval(minutes: int) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))
