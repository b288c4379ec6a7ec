"""Persisted running totals, updated exactly once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_all
from evenkeel.sources.tables import Table

BATCH_NO = "batch_no"


def with_batch_no(totals: DataFrame, batch_no: int = -1) -> DataFrame:
    """Add the ``batch_no`` column, which records the last batch applied to the stored totals."""
    return totals.withColumn(BATCH_NO, F.lit(batch_no).cast("long"))


def increment_totals_idempotently(
    table: Table, increments: DataFrame, key_cols: Sequence[str], batch_no: int
) -> None:
    """Add a batch's increments to the stored totals per key, unless the batch was already applied.

    The totals and batch number are overwritten in one write, so a failure can't leave them out of sync.
    """
    is_stored = F.col(BATCH_NO).isNotNull()
    is_applied = F.max(BATCH_NO) == batch_no
    sum_exprs = (
        F.when(is_applied, F.sum(F.when(is_stored, F.col(c))))
        .otherwise(F.sum(c))
        .alias(c)
        for c in increments.drop(*key_cols).columns
    )
    updated_totals = (
        union_all([table.read(), increments]).groupBy(*key_cols).agg(*sum_exprs)
    )
    table.overwrite(with_batch_no(updated_totals, batch_no))
