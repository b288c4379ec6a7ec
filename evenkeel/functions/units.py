"""Column expressions that derive unit attributes from a register row's five hierarchy levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.register import CODE_PATTERN, LEVELS


def unit_code() -> Column:
    """Return the row's unit code, which is its deepest non-null level."""
    return F.coalesce(*reversed(LEVELS))


def unit_depth() -> Column:
    """Return the 1-based position of the deepest non-null level, or 0 if all levels are null."""
    depths = (
        F.when(F.col(level).isNotNull(), depth) for depth, level in enumerate(LEVELS, 1)
    )
    return F.greatest(F.lit(0), *depths)


def parent_code() -> Column:
    """Return the nearest non-null level above the row's unit code, or null if there is none."""
    parent = F.lit(None).cast("string")
    for index in range(1, len(LEVELS)):
        nearest_ancestor = F.coalesce(*reversed(LEVELS[:index]))
        parent = F.when(F.col(LEVELS[index]).isNotNull(), nearest_ancestor).otherwise(
            parent
        )
    return parent


def is_valid_code(text: Column) -> Column:
    """Check whether the text is a well-formed unit code. Null input returns null."""
    return text.rlike(CODE_PATTERN)
