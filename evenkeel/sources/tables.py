"""Storage-agnostic table interfaces and shared write helpers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from evenkeel.errors import (
    ConcurrentWriteError,
    UnknownColumnsError,
    UnknownWriteModeError,
)
from evenkeel.frames import Result, union_all
from evenkeel.functions.rows import column
from evenkeel.register import SURROGATE_KEY
from evenkeel.sources.scratch import Snapshot

# The column that holds each row's `Table.merge` action, and its allowed values.
ACTION_COLUMN = "_action"
INSERT = "insert"
UPSERT = "upsert"
DELETE = "delete"

WRITE_MODES = ("append", "overwrite")
PREVIEW_ROWS = 20


class Table(ABC):
    """A persistent table with atomic writes.

    Input columns are matched to the table's columns by name. If the table has an integer ``id``
    column, rows inserted without an id get a generated surrogate key.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def exists(self) -> bool:
        """Return True if the table exists."""

    @abstractmethod
    def create(self, schema: StructType, key_columns: Sequence[str] = ()) -> Self:
        """Create an empty table, with ``key_columns`` as its primary key if the backend enforces one."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table using its stored schema."""

    @abstractmethod
    def read_frozen(self) -> DataFrame:
        """Return a snapshot of the table that is isolated from later writes, even when reused."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append all rows to the table."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows and keep the table's definition."""

    @abstractmethod
    def merge(self, changes: DataFrame, key_columns: Sequence[str]) -> None:
        """Apply changes from `build_change_set`, with at most one upsert or delete per key.

        A delete removes all existing rows with its key. An upsert replaces the matching row, or is
        inserted if there is none. An insert is always applied, even if its key is also deleted.
        """

    def preview(self, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to ``num_rows`` rows, unchanged and in no particular order."""
        return self.read().limit(num_rows)

    def ensure(self, schema: StructType, key_columns: Sequence[str] = ()) -> Self:
        """Create the table if it does not exist."""
        return self if self.exists() else self.create(schema, key_columns)

    def write(self, df: DataFrame, mode: str, key_columns: Sequence[str] = ()) -> Self:
        """Append or overwrite according to ``mode``, creating a missing table from ``df.schema``."""
        require_write_mode(mode)
        self.ensure(df.schema, key_columns)
        if mode == "append":
            self.append(df)
        else:
            self.overwrite(df)
        return self


class Database(ABC):
    """A connection that provides access to tables by name."""

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return the table with this name, which may be schema-qualified, as in ``dbo.codes``."""


def require_write_mode(mode: str) -> None:
    """Raise unless the mode is exactly ``append`` or ``overwrite``."""
    if mode not in WRITE_MODES:
        raise UnknownWriteModeError(
            f"unknown write mode {mode!r}: use {' or '.join(WRITE_MODES)}"
        )


def retry_on_conflict(write_fn: Callable[[], Result]) -> Result:
    """Run a write, retrying indefinitely on `ConcurrentWriteError`."""
    while True:
        with suppress(ConcurrentWriteError):
            return write_fn()


def build_change_set(
    *,
    inserts: DataFrame | None = None,
    upserts: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Build a change set for `Table.merge`. Deletes need only the key columns."""
    changes_by_action = {INSERT: inserts, UPSERT: upserts, DELETE: deletes}
    return union_all(
        df.withColumn(ACTION_COLUMN, F.lit(action))
        for action, df in changes_by_action.items()
        if df is not None
    )


def find_surrogate_key(schema: StructType) -> str | None:
    """Return the name of the schema's integer ``id`` column in its original case, or None."""
    for field in schema:
        if field.name.lower() == SURROGATE_KEY and isinstance(
            field.dataType, IntegralType
        ):
            return field.name
    return None


def resolve_column_names(schema: StructType, names: Iterable[str]) -> list[str]:
    """Resolve column names against the schema case-insensitively, preferring exact matches."""
    known_names = [*schema.names, ACTION_COLUMN]
    names_by_lowercase = {name.lower(): name for name in known_names}
    resolved = {
        name: name if name in known_names else names_by_lowercase.get(name.lower())
        for name in names
    }
    if unknown := [
        name for name, resolved_name in resolved.items() if resolved_name is None
    ]:
        raise UnknownColumnsError(f"the table has no column {', '.join(unknown)}")
    return list(resolved.values())


def assign_surrogate_ids(df: DataFrame, id_column: str, max_id: int) -> DataFrame:
    """Assign surrogate ids greater than ``max_id`` to inserted rows that have none.

    Partition p of n uses the offsets p, p + n, p + 2n and so on, which avoids a shuffle and a
    counting pass. Input with an adaptive (AQE) plan is materialized first, as n is only known after
    execution. Write the result without further transformations, so that a retried task replaces its
    own output and its ids can't collide with another task's.
    """
    has_ids = id_column in df.columns
    if has_ids and ACTION_COLUMN not in df.columns:
        return df
    if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        df = Snapshot(df).rows
    num_partitions = max(1, df._jdf.queryExecution().toRdd().getNumPartitions())
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    new_id = index_in_partition * num_partitions + F.spark_partition_id() + (max_id + 1)
    if has_ids:
        new_id = F.coalesce(
            column(id_column), F.when(F.col(ACTION_COLUMN) == INSERT, new_id)
        )
    return df.coalesce(num_partitions).withColumn(id_column, new_id)
