"""Apply a database's change log to its rows.

Each edit has an ``edit_id``, a ``side``, an ``edit_kind``, the affected ``row_id``, an
``edited_at`` timestamp, and the values of the row's code columns after the edit.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.rows import as_struct
from evenkeel.register import CODE_COLUMNS, SURROGATE_KEY

EDIT_KINDS = ("insert", "update", "delete")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the code columns and ``deleted`` flag from the latest edit per ``side`` and ``id``.

    Ties are broken by the highest edit id, returned as ``last_edit_id``. The max aggregation is
    unaffected by out-of-order or duplicate edits. Supports both batch and streaming DataFrames.
    """
    latest_edit = F.max(as_struct(["edited_at", "edit_id", "edit_kind", *CODE_COLUMNS]))
    return (
        edits.filter(F.col("edit_kind").isin(*EDIT_KINDS))
        .groupBy("side", F.col("row_id").alias(SURROGATE_KEY))
        .agg(latest_edit.alias("edit"))
        .select(
            "side",
            SURROGATE_KEY,
            *(f"edit.{name}" for name in CODE_COLUMNS),
            F.col("edit.edit_id").alias("last_edit_id"),
            (F.col("edit.edit_kind") == "delete").alias("deleted"),
        )
    )


def as_of(df: DataFrame, edits: DataFrame, side: str, cutoff: datetime) -> DataFrame:
    """Return one side's rows after applying its edits made before ``cutoff`` (wall-clock time)."""
    before_cutoff = F.col("edited_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    latest_edits = get_latest_edits(
        edits.filter((F.col("side") == side) & before_cutoff)
    )
    unchanged = df.join(latest_edits, SURROGATE_KEY, "anti")
    return unchanged.unionByName(
        latest_edits.filter(~F.col("deleted")).select(*df.columns)
    )
