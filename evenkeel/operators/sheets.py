"""Extract records from raw sheet rows.

A grid has one row per sheet row: a key that identifies the file, a 0-based ``row_no``, and ``cells``.
A measured grid also has its sheet's ``width`` and ``last_row`` in every row, which reduces cleaning
to a filter. Decoded workbooks already have these columns; `measure` adds them to grids stored as rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import ConfigError
from evenkeel.functions.cells import cell, column_names, row_width
from evenkeel.functions.text import null_if_marker
from evenkeel.register import CODE_COLUMNS
from evenkeel.settings import get_salt_bucket_count, get_hot_key_threshold

# Strings that spreadsheets and export tools write for a missing value. Matched exactly.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class SheetLayout:
    """The location and column names of a sheet's records.

    Rows up to and including ``header_row`` (0-based) are the preamble and header. The footer is the
    ``footer_rows`` rows ending at the last non-empty row. A row in between is a record unless its
    ``required`` column is empty or a null marker.
    """

    names: tuple[str, ...] = CODE_COLUMNS
    header_row: int = 2
    footer_rows: int = 1
    null_markers: tuple[str, ...] = NULL_MARKERS
    required: str = "object_name"

    def __post_init__(self):
        if self.required not in self.names:
            raise ConfigError(
                f"the required column {self.required!r} is not among the names"
            )
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ConfigError("column names must differ by more than letter case")

    def value(self, position: Column | int) -> Column:
        """Return the cell at ``position``, or null if it is empty or a null marker."""
        return null_if_marker(
            F.get("cells", position), sorted({"", *self.null_markers})
        )

    def values(self) -> list[Column]:
        """Map a row's cells to the layout's column names by position."""
        return [
            self.value(position).alias(name) for position, name in enumerate(self.names)
        ]

    def has_required(self) -> Column:
        """Whether a row has a value in the required column."""
        return self.value(self.names.index(self.required)).isNotNull()

    def fits(self) -> Column:
        """Whether a measured sheet's width equals the layout's column count."""
        return F.col("width") == len(self.names)

    def below_header(self) -> Column:
        """Whether a row comes after the preamble and the header."""
        return F.col("row_no") > self.header_row

    def above_footer(self, row_no_col: str = "row_no") -> Column:
        """Whether a row of a measured sheet comes before the footer."""
        return F.col(row_no_col) <= F.col("last_row") - self.footer_rows

    def in_body(self) -> Column:
        """Whether a row of a measured sheet is between the header and the footer."""
        return self.below_header() & self.above_footer()

    def is_record(self) -> Column:
        """Whether a row of a measured sheet should be loaded as a record."""
        return self.fits() & self.in_body() & self.has_required()


REGISTER_LAYOUT = SheetLayout()


def compute_extents(
    grid: DataFrame, layout: SheetLayout, key: str = "file_id"
) -> DataFrame:
    """Compute each file's ``width``, ``last_row`` (the last non-empty row) and ``has_records``.

    Also returns ``end_row``, the last row whether empty or not, which `join_file_metadata` needs
    to split a large file into blocks.
    """
    by_file = grid.withColumn("width", row_width(F.col("cells"))).groupBy(key)
    candidate_row_no = F.when(
        layout.below_header() & layout.has_required(), F.col("row_no")
    )
    extents = by_file.agg(
        F.max("width").alias("width"),
        F.max(F.when(F.col("width") > 0, F.col("row_no"))).alias("last_row"),
        F.max("row_no").alias("end_row"),
        F.min(candidate_row_no).alias("first_named"),
    )
    has_records = F.coalesce(
        layout.fits() & layout.above_footer("first_named"), F.lit(False)
    )
    return extents.withColumn("has_records", has_records).drop("first_named")


def join_file_metadata(
    grid: DataFrame, file_metadata: DataFrame, key: str = "file_id"
) -> DataFrame:
    """Inner-join grid rows to per-file metadata derived from `compute_extents`.

    The join key includes a block of row numbers, so a very large file is spread across many tasks.
    """
    spark = grid.sparkSession
    num_buckets = get_salt_bucket_count(spark)

    def block_index(row_no_col: str) -> Column:
        return F.floor(F.greatest(row_no_col, F.lit(0)) / get_hot_key_threshold(spark))

    block_ids = F.sequence(
        F.lit(0), F.least(block_index("end_row"), F.lit(num_buckets - 1))
    )
    return (
        grid.withColumn("_block", block_index("row_no") % num_buckets)
        .join(file_metadata.withColumn("_block", F.explode(block_ids)), [key, "_block"])
        .drop("_block")
    )


def measure(grid: DataFrame, layout: SheetLayout, key: str = "file_id") -> DataFrame:
    """Add the sheet's extents to every row of the grid."""
    return join_file_metadata(grid, compute_extents(grid, layout, key), key)


def records(measured_grid: DataFrame, layout: SheetLayout, *keep: str) -> DataFrame:
    """Extract records from a measured grid: the ``keep`` columns, then values mapped by position.

    Sheets whose width doesn't match the layout yield no records.
    """
    return measured_grid.filter(layout.is_record()).select(*keep, *layout.values())


def clean_grid(grid: DataFrame, layout: SheetLayout, key: str = "file_id") -> DataFrame:
    """Extract a grid's records, with their file key and ``row_no``."""
    return records(measure(grid, layout, key), layout, key, "row_no")


def find_width_rejections(
    file_metadata: DataFrame, layout: SheetLayout, key: str = "file_id"
) -> DataFrame:
    """Return the files whose ``width`` doesn't match the layout, with a rejection ``reason``."""
    return file_metadata.filter(~layout.fits()).select(
        key, _width_reason(layout).alias("reason")
    )


def validate_workbooks(decoded: DataFrame, layout: SheetLayout, key: str) -> DataFrame:
    """Return each decoded workbook's ``status``, ``width``, ``record_count`` and ``reason``.

    The status is the first match among ``unreadable``, ``wrong_width``, ``no_records`` and ``ok``.
    Only the first two reject the workbook and have a reason.
    """
    by_workbook = decoded.groupBy(key, "width", "error")
    counts = by_workbook.agg(F.count_if(layout.is_record()).alias("record_count"))
    status = (
        _rejection_status(layout)
        .when(F.col("record_count") == 0, "no_records")
        .otherwise("ok")
    )
    return counts.select(
        key, status.alias("status"), "width", "record_count", _rejection_reason(layout)
    )


def refused_workbooks(decoded: DataFrame, layout: SheetLayout, key: str) -> DataFrame:
    """Return the rejected workbooks, with a ``status`` and a human-readable ``reason``."""
    rejected = decoded.filter(
        F.col("row_no").isNull() & _rejection_status(layout).isNotNull()
    )
    return rejected.select(
        key, _rejection_status(layout).alias("status"), _rejection_reason(layout)
    )


def _rejection_status(layout: SheetLayout) -> Column:
    return F.when(F.col("width").isNull(), "unreadable").when(
        ~layout.fits(), "wrong_width"
    )


def _rejection_reason(layout: SheetLayout) -> Column:
    return F.coalesce("error", F.when(~layout.fits(), _width_reason(layout))).alias(
        "reason"
    )


def _width_reason(layout: SheetLayout) -> Column:
    return F.format_string(
        f"the sheet is %d cells wide, not {len(layout.names)}", "width"
    )


def extract_headers(
    grid: DataFrame, layout: SheetLayout, key: str = "file_id"
) -> DataFrame:
    """Return each file's extents, ``header`` cells and header-derived column names (``own_names``).

    The extents come from `compute_extents`. A sheet with only a preamble has no column names.
    """
    header_rows = grid.filter(F.col("row_no") == layout.header_row)
    width = F.when(F.col("last_row") >= layout.header_row, F.col("width")).otherwise(0)
    return (
        compute_extents(grid, layout, key)
        .join(header_rows.select(key, F.col("cells").alias("header")), key, "left")
        .withColumn("own_names", column_names(F.col("header"), width))
    )


def header_names(headers: DataFrame, key: str = "file_id") -> DataFrame:
    """Explode `extract_headers` output into ``position``, ``label`` and ``column_name`` per column."""
    exploded = headers.select(
        key, "header", F.posexplode("own_names").alias("position", "column_name")
    )
    label = cell(F.col("header"), F.col("position"))
    return exploded.select(key, "position", label.alias("label"), "column_name")


def infer_column_names(
    headers: DataFrame, layout: SheetLayout, key: str = "file_id"
) -> dict[str, str]:
    """Map each name from `extract_headers` to a table column, for loads without an explicit schema.

    A table can't have two column names that differ only in case. On a collision, the required name,
    or else the first one, keeps its spelling and the others get a numeric suffix.
    """
    header_columns = header_names(headers.filter(_has_required_column(layout)), key)
    min_positions = header_columns.groupBy("column_name").agg(
        F.min("position").alias("position")
    )
    names = (
        min_positions.orderBy("position", "column_name")
        .toArrow()["column_name"]
        .to_pylist()
    )
    names_by_lowercase = {
        name.lower(): name for name in (*reversed(names), layout.required)
    }

    def assign_unique_name(name: str) -> str:
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        return next(
            c
            for c in candidates
            if names_by_lowercase.setdefault(c.lower(), name) == name
        )

    return {name: assign_unique_name(name) for name in names or [layout.required]}


def records_by_header(
    grid: DataFrame,
    headers: DataFrame,
    layout: SheetLayout,
    key: str = "file_id",
    keep: Sequence[str] = ("file_id", "row_no"),
    labels: Sequence[str] = (),
) -> DataFrame:
    """Extract records from a grid: the ``keep`` columns, then values mapped by header label.

    ``headers`` is the grid's `extract_headers` output. ``labels`` defaults to the layout's names.
    Columns missing from a sheet are null, and extra columns are ignored. Sheets without the
    required column yield no records.
    """
    header_labels = labels or layout.names
    positions = F.array(
        *(F.array_position("own_names", label) - 1 for label in header_labels)
    )
    valid_files = headers.filter(_has_required_column(layout)).select(
        key, "last_row", "end_row", positions.cast("array<int>").alias("positions")
    )
    values = {
        name: layout.value(F.col("positions")[i]) for i, name in enumerate(layout.names)
    }
    return (
        join_file_metadata(grid, valid_files, key)
        .filter(layout.in_body() & values[layout.required].isNotNull())
        .select(*keep, *(value.alias(name) for name, value in values.items()))
    )


def find_header_rejections(
    headers: DataFrame, layout: SheetLayout, key: str = "file_id"
) -> DataFrame:
    """Return the files from `extract_headers` that lack the required column, with a ``reason``."""
    reason = F.lit(f"the header has no column {layout.required}")
    return headers.filter(~_has_required_column(layout)).select(
        key, reason.alias("reason")
    )


def _has_required_column(layout: SheetLayout) -> Column:
    return F.array_contains("own_names", layout.required)
