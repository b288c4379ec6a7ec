"""Track per-region drift between two databases from a stream of their edits.

The tables are read only once, to seed the streaming state. The state has two kinds of key:

- per (side, id): the latest edit, and the row value last recorded in the journal;
- per distinct row: its occurrence count on each side.

When an id's latest edit differs from its journaled value, the old row's count is decremented and
the new row's is incremented. The job's `Journal` feeds these deltas into the next batch, which finds
the rows that became or stopped being one-sided (present on only one side) and updates the stored
counts. The cost of a batch therefore depends only on its own edits.

Each key and row is encoded as a single string, which is far cheaper to sort and store than many
columns. The strings contain the full values, so different rows never collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_sides, union_all
from evenkeel.operators.edits import EDIT_KINDS
from evenkeel.register import CODE_COLUMNS, LEFT, REGION, SIDES, SURROGATE_KEY
from evenkeel.sources.scratch import Snapshot
from evenkeel.sources.tables import Table
from evenkeel.streaming.journal import Journal
from evenkeel.streaming.runner import StreamJob
from evenkeel.streaming.totals import (
    BATCH_NO,
    increment_totals_idempotently,
    with_batch_no,
)

_SEED_BATCH = -1


def drift_monitor(
    edits: DataFrame,
    left: DataFrame,
    right: DataFrame,
    counts_table: Table,
    journal: Journal,
) -> StreamJob:
    """Maintain each region's ``left_only`` and ``right_only`` counts in ``counts_table``.

    ``left`` and ``right`` are the tables from before the first edit, each with unique ids.
    """
    encoded_row = _encode_row_key()
    seed_df = union_sides(left, right).select(
        _place(SURROGATE_KEY), encoded_row.alias("row"), *_steps(F.lit(1))
    )
    after_image = F.when(F.col("edit_kind") != "delete", encoded_row).alias("row")
    keyed_edits = edits.filter(
        F.col("side").isin(*SIDES) & F.col("edit_kind").isin(*EDIT_KINDS)
    ).select(
        _place("row_id").alias("key"),
        F.struct("edited_at", "edit_id", after_image).alias("edit"),
    )
    state = (
        union_all(
            [
                _key_journal_lines(
                    journal.starting_with(with_batch_no(seed_df, _SEED_BATCH))
                ),
                keyed_edits,
            ]
        )
        .groupBy("key")
        .agg(
            F.max("edit").alias("edit"),
            F.max_by("told", BATCH_NO).alias("old"),
            *(F.sum(side).alias(side) for side in SIDES),
            *(F.max_by(side, "stepped_in").alias(f"{side}_step") for side in SIDES),
        )
    )
    # A row with no delta yet was just loaded from the seed, so its previous counts are zero.
    before = _one_sided_indicators(
        *(F.zeroifnull(F.col(side) - F.col(f"{side}_step")) for side in SIDES)
    )
    after = _one_sided_indicators(*map(F.col, SIDES))
    drift_deltas = {name: after[name] - before[name] for name in before}
    row_changed = F.col("edit").isNotNull() & ~F.col("edit.row").eqNullSafe(
        F.col("old")
    )
    drift_changed = (F.col("left_only") != 0) | (F.col("right_only") != 0)
    updates = state.withColumns(drift_deltas).select(
        "key", "edit", "old", *drift_deltas
    )
    region = _extract_region(F.col("key")).alias(REGION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = batch_df.filter(row_changed | drift_changed).select(
            F.when(row_changed, F.col("key")).alias("place"),
            "old",
            F.col("edit.row").alias("new"),
            F.when(drift_changed, region).alias(REGION),
            *drift_deltas,
        )
        with Snapshot(changed_df, moved=F.count_if(drift_changed)) as snapshot:
            if snapshot.totals["moved"]:
                increments = snapshot.rows.filter(drift_changed).select(
                    REGION, *drift_deltas
                )
                increment_totals_idempotently(
                    counts_table, increments, [REGION], batch_id
                )
            if snapshot.count > snapshot.totals["moved"]:
                changes = snapshot.rows.filter(F.col("place").isNotNull())
                journal.add(
                    f"batch-{batch_id}", _build_journal_entry(changes, batch_id)
                )

    counts_table.ensure(with_batch_no(updates.select(region, *drift_deltas)).schema)
    return StreamJob(updates, process_batch, feeds_itself=True, seeded=True)


def _encode_row_key() -> Column:
    """Encode the code columns, region first, as one string of length-prefixed values.

    For example, ``2:ab:-1:0:`` encodes "ab", null and the empty string.
    """
    values = (
        F.col(name).cast("string") for name in dict.fromkeys([REGION, *CODE_COLUMNS])
    )
    length_value_pairs = (
        (F.coalesce(F.length(value), F.lit(-1)).cast("string"), value)
        for value in values
    )
    return F.concat_ws(":", *(part for pair in length_value_pairs for part in pair))


def _key(text: Column) -> Column:
    """Prefix a string with its CRC32, so that keys differ in their first bytes and sort quickly."""
    return F.concat(F.hex(F.crc32(text)), F.lit(":"), text)


def _extract_region(row_key: Column) -> Column:
    """Extract the region from a checksum-prefixed row key."""
    parts = F.split(row_key, ":", 3)
    length = parts[1].try_cast("int")
    return F.when(length >= 0, F.left(parts[2], length))


def _place(id_column: str) -> Column:
    """Build the state key for a (``side``, id) pair."""
    return _key(
        F.concat_ws(":", "side", F.col(id_column).cast("long").cast("string"))
    ).alias("place")


def _steps(delta: Column) -> list[Column]:
    """Return one count delta column per side: ``delta`` for the row's own ``side``, otherwise 0."""
    return [
        F.when(F.col("side") == s, delta).otherwise(0).cast("long").alias(s)
        for s in SIDES
    ]


def _build_journal_entry(changes: DataFrame, batch_id: int) -> DataFrame:
    """Build a journal entry of each changed id's new value and each distinct row's count deltas."""
    signed_rows = F.array(
        F.struct("old", F.lit(-1)), F.struct(F.col("new").alias("old"), F.lit(1))
    )
    side = F.split("place", ":")[1].alias("side")
    deltas = changes.select(side, F.inline(signed_rows).alias("row", "step")).filter(
        "row IS NOT NULL"
    )
    delta_sums = (
        F.sum(delta).alias(name) for name, delta in zip(SIDES, _steps(F.col("step")))
    )
    new_values = changes.select("place", F.col("new").alias("row"))
    return with_batch_no(
        union_all([new_values, deltas.groupBy("row").agg(*delta_sums)]), batch_id
    )


def _key_journal_lines(journal_df: DataFrame) -> DataFrame:
    """Key journal records by (side, id) or by row value. Seed records are emitted under both."""
    row_values = journal_df.filter(F.col("place").isNotNull()).select(
        F.col("place").alias("key"), F.col("row").alias("told"), BATCH_NO
    )
    delta_batch_id = F.nullif(F.col(BATCH_NO), F.lit(_SEED_BATCH)).alias("stepped_in")
    deltas = journal_df.filter(F.col(LEFT).isNotNull())
    return union_all(
        [
            row_values,
            deltas.select(_key(F.col("row")).alias("key"), *SIDES, delta_batch_id),
        ]
    )


def _one_sided_indicators(left_count: Column, right_count: Column) -> dict[str, Column]:
    """Return 0/1 indicators for whether a distinct row exists only on the left or only on the right."""
    return {
        "left_only": ((left_count > 0) & (right_count == 0)).cast("long"),
        "right_only": ((right_count > 0) & (left_count == 0)).cast("long"),
    }
