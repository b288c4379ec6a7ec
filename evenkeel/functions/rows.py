"""Row-level column expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [column(name) for name in names]


def as_struct(names: Iterable[str]) -> Column:
    """Combine the columns into a struct. Struct comparison is field by field and null-safe."""
    return F.struct(*columns(names))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true if all the columns are non-null."""
    return all_of(col.isNotNull() for col in columns(names))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_remove(
        F.array(
            *(F.when(cond, label).otherwise("") for label, cond in conditions.items())
        ),
        "",
    )


def row_hash(names: Sequence[str]) -> Column:
    """Compute a fast 64-bit row hash for sketches and sampling.

    Spark's hash skips nulls, so each value is preceded by its null flag. Otherwise, moving a value
    to an adjacent null column would produce the same hash.
    """
    return F.xxhash64(*(part for col in columns(names) for part in (col.isNull(), col)))


def row_digest(names: Sequence[str]) -> Column:
    """Compute a row's hex SHA-256, preserving column boundaries and null vs. empty string."""
    return F.sha2(
        F.to_json(F.array(*(col.cast("string") for col in columns(names)))), 256
    )


def when_side(side: str, value: Column | str, side_col: str = "side") -> Column:
    """Return the value for rows from ``side`` and null otherwise, for conditional aggregation."""
    return F.when(
        F.col(side_col) == side, column(value) if isinstance(value, str) else value
    )
