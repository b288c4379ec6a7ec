"""Merge jobs that insert, update and delete rows.

Each job computes a table's full change set first and applies it in a single merge on ``id``, so a
failure leaves the table unchanged and a second run is a no-op. Tables with null or duplicate ids
are rejected, since a change by id would affect other rows as well.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import UnknownColumnsError
from evenkeel.frames import run_concurrently
from evenkeel.functions.rows import all_of, columns, all_not_null, as_struct
from evenkeel.operators.compare import count_row_occurrences
from evenkeel.operators.hierarchy import with_unit_code
from evenkeel.operators.keyed import pair_by_key, validate_key
from evenkeel.operators.schemas import common_columns, value_columns
from evenkeel.operators.skew import lookup_join
from evenkeel.register import CODE_COLUMNS, LEFT, RIGHT, SURROGATE_KEY
from evenkeel.sources.scratch import Snapshot
from evenkeel.sources.tables import (
    ACTION_COLUMN,
    DELETE,
    INSERT,
    UPSERT,
    Table,
    build_change_set,
)

log = logging.getLogger(__name__)


def mirror(master: DataFrame, replica: Table) -> None:
    """Sync the replica to the master's distinct rows: insert missing rows and delete extra ones."""
    replica_df = _snapshot_with_unique_ids(replica)
    counts = count_row_occurrences({"_in_master": master, "_in_replica": replica_df})
    row_struct = as_struct(value_columns(replica_df)).alias("_row")
    with Snapshot(counts.filter("_in_master = 0 or _in_replica = 0")) as differences:
        if differences.count:
            missing = differences.rows.filter("_in_replica = 0").drop(
                "_in_master", "_in_replica"
            )
            extra = differences.rows.filter("_in_master = 0").select(row_struct)
            to_delete = lookup_join(
                replica_df.select(SURROGATE_KEY, row_struct), extra, ["_row"], "semi"
            )
            replica.merge(
                build_change_set(inserts=missing, deletes=to_delete.drop("_row")),
                [SURROGATE_KEY],
            )
    log.info(
        "%s differed from its master in %d distinct rows",
        replica.name,
        differences.count,
    )


def remove_repeats(table: Table) -> DataFrame:
    """Deduplicate a table, keeping the smallest id in each group of identical rows.

    Returns the retained ids that had duplicates, with the number deleted in ``removed``. Only
    duplicates are ever deleted, so no distinct row can be lost at any point.
    """
    df = _snapshot_with_unique_ids(table)
    value_cols = value_columns(df)
    row_struct = as_struct(value_cols).alias("_row")
    groups = df.groupBy(*columns(value_cols)).agg(
        F.min(SURROGATE_KEY).alias("_kept"), (F.count("*") - 1).alias("_removed")
    )
    duplicate_groups = Snapshot(
        groups.filter("_removed > 0").select(row_struct, "_kept", "_removed")
    )
    if duplicate_groups.count:
        duplicates = lookup_join(
            df.select(SURROGATE_KEY, row_struct), duplicate_groups.rows, ["_row"]
        )
        to_delete = duplicates.filter(F.col(SURROGATE_KEY) > F.col("_kept")).select(
            SURROGATE_KEY
        )
        table.merge(build_change_set(deletes=to_delete), [SURROGATE_KEY])
    log.info("%s held %d rows more than once", table.name, duplicate_groups.count)
    return duplicate_groups.rows.select("_kept", "_removed").toDF(
        SURROGATE_KEY, "removed"
    )


def keep_newest(
    left: Table, right: Table, key: Sequence[str], updated_at: str
) -> DataFrame:
    """Sync both tables to exactly one row per key: the latest from either table (last write wins).

    Null timestamps sort oldest; ties go to the left table, then to the highest id. Rows with a null
    in any key column are left unchanged. Returns the latest rows with their ``source_side`` and
    ``source_id``.
    """
    tables = {LEFT: left, RIGHT: right}
    dfs = {side: _snapshot_with_unique_ids(table) for side, table in tables.items()}
    pairs = Snapshot(
        pair_by_key(dfs[LEFT], dfs[RIGHT], key, [updated_at, SURROGATE_KEY])
    ).rows
    value_cols = [name for name in value_columns(dfs[LEFT]) if name not in key]
    left_time, right_time = (F.array(F.col(side)[updated_at]) for side in tables)
    right_is_latest = F.col(LEFT).isNull() | (right_time > left_time)
    latest_row = F.when(right_is_latest, F.col(RIGHT)).otherwise(F.col(LEFT))
    latest_cols = [
        *columns(key),
        *(latest_row[name].alias(name) for name in value_cols),
    ]

    def merge_into(side: str) -> None:
        target_row = F.col(side)
        target_id = target_row[SURROGATE_KEY].alias(SURROGATE_KEY)
        is_current = all_of(
            target_row[name].eqNullSafe(latest_row[name]) for name in value_cols
        )
        keyed_ids = dfs[side].filter(all_not_null(key)).select(SURROGATE_KEY)
        changes = build_change_set(
            inserts=pairs.filter(target_row.isNull()).select(*latest_cols),
            upserts=pairs.filter(target_row.isNotNull() & ~is_current).select(
                target_id, *latest_cols
            ),
            deletes=keyed_ids.join(
                pairs.select(target_id).dropna(), SURROGATE_KEY, "anti"
            ),
        )
        _snapshot_and_merge(tables[side], changes).discard()

    run_concurrently(left.spark, merge_into, tables)
    return pairs.select(
        *latest_cols,
        F.when(right_is_latest, RIGHT).otherwise(LEFT).alias("source_side"),
        latest_row[SURROGATE_KEY].alias("source_id"),
    )


def upsert_by_unit_code(
    records: DataFrame, order: Sequence[str], target: Table
) -> DataFrame:
    """Upsert each unit code's latest record by ``order``, updating all target rows with that code.

    Nulls in ``order`` sort first. Returns the ids of the rows whose values changed.
    """
    target_df = _snapshot_with_unique_ids(target)
    record = as_struct(common_columns(target_df, records.select(*CODE_COLUMNS)))
    by_unit = with_unit_code(records).groupBy("unit_code")
    with Snapshot(
        by_unit.agg(F.max_by(record, as_struct(order)).alias("winner"))
    ) as latest:
        existing = with_unit_code(target_df)
        outdated = lookup_join(existing, latest.rows, ["unit_code"]).filter(
            record != F.col("winner")
        )
        new_units = latest.rows.join(
            existing.select("unit_code").distinct(), "unit_code", "anti"
        )
        changes = build_change_set(
            inserts=new_units.select("winner.*"),
            upserts=outdated.select(SURROGATE_KEY, "winner.*"),
        )
        applied_changes = _snapshot_and_merge(target, changes)
    return applied_changes.rows.filter(F.col(ACTION_COLUMN) == UPSERT).select(
        SURROGATE_KEY
    )


def _snapshot_with_unique_ids(table: Table) -> DataFrame:
    """Read a snapshot of the table and validate that its ids are non-null and unique."""
    df = table.read_frozen()
    if value_columns(df) == df.columns:
        raise UnknownColumnsError(f"{table.name} has no column {SURROGATE_KEY}")
    validate_key(df, [SURROGATE_KEY], table.name)
    return df


def _snapshot_and_merge(table: Table, changes: DataFrame) -> Snapshot:
    """Snapshot and count the changes, then merge them by id if there are any."""
    action_counts = {
        action: F.count_if(F.col(ACTION_COLUMN) == action)
        for action in (INSERT, UPSERT, DELETE)
    }
    snapshot = Snapshot(changes, **action_counts)
    if snapshot.count:
        table.merge(snapshot.rows, [SURROGATE_KEY])
    totals = (snapshot.totals[action] for action in action_counts)
    log.info("%s: %d rows inserted, %d updated, %d deleted", table.name, *totals)
    return snapshot
