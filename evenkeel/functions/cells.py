"""Column expressions over a sheet row represented as an array of string cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell(cells: Column, index: Column | int) -> Column:
    """Return the cell at a 0-based index, or null if it is missing, null or empty."""
    return F.nullif(F.get(cells, index), F.lit(""))


def row_width(cells: Column) -> Column:
    """Return the 1-based position of the last non-empty cell, or 0 for an empty row."""
    non_empty_positions = F.transform(
        cells, lambda text, index: F.when(text != "", index + 1)
    )
    return F.coalesce(F.array_max(non_empty_positions), F.lit(0))


def column_names(header: Column, width: Column) -> Column:
    """Derive unique column names from a sheet's header row.

    A blank label becomes ``Unnamed: N``, where N is the 0-based index. The first occurrence of a
    label keeps it, and explicit labels take precedence over generated ones. Duplicates are suffixed
    with ``.1``, ``.2`` and so on, skipping names already in the header to avoid collisions.
    """

    def build_name(_: Column, index: Column) -> Column:
        label = cell(header, index)
        base = F.coalesce(label, F.format_string("Unnamed: %d", index))
        reserved_labels = F.when(label.isNull(), header).otherwise(
            F.slice(header, 1, index)
        )
        n_dups = F.size(F.filter(reserved_labels, lambda other: other == base))
        suffixes = F.sequence(F.lit(1), F.size(header))
        candidates = F.transform(
            suffixes, lambda suffix: F.format_string("%s.%d", base, suffix)
        )
        return F.when(
            n_dups > 0, F.array_except(candidates, header)[n_dups - 1]
        ).otherwise(base)

    return F.transform(F.array_repeat(F.lit(0), width), build_name)
