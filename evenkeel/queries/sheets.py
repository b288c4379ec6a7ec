"""Jobs that clean, audit and load spreadsheets delivered as raw cell grids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.rows import any_of
from evenkeel.functions.units import is_valid_code
from evenkeel.operators import editions, sheet_audits, sheets
from evenkeel.operators.sheets import REGISTER_LAYOUT, SheetLayout
from evenkeel.plans.loads import insert_new_records
from evenkeel.plans.merges import upsert_by_unit_code
from evenkeel.queries import sql_parts as sql
from evenkeel.queries.workspace import (
    WorkingCopy,
    read_sides,
    read_table,
    read_tables,
    write_and_read_back,
)
from evenkeel.register import CODE_COLUMNS, LEVELS, SURROGATE_KEY
from evenkeel.sources.scratch import Snapshot


def sheet_clean(
    spark: SparkSession, data_dir: str, layout: SheetLayout = REGISTER_LAYOUT
) -> DataFrame:
    """Extract records by column position, logging files with the wrong column count to a table."""
    grid = read_table(spark, data_dir, "sheet_rows")
    extents = Snapshot(sheets.compute_extents(grid, layout)).rows
    write_and_read_back(sheets.find_width_rejections(extents, layout), "refused_files")
    return sheets.records(
        sheets.join_file_metadata(grid, extents), layout, "file_id", "row_no"
    )


SHEET_CLEAN_SQL = f"WITH {sql.SHEET_CTES} SELECT * FROM record"


def sheet_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names derived from each sheet's header row."""
    grid = read_table(spark, data_dir, "sheet_rows")
    return sheets.header_names(sheets.extract_headers(grid, REGISTER_LAYOUT))


SHEET_HEADER_NAMES_SQL = f"""
WITH {sql.SHEET_CTES},
labelled AS (
    SELECT file_id, (place - 1)::INTEGER AS position, nullif(text, '') AS label,
        coalesce(label, 'Unnamed: ' || position) AS base,
        row_number() OVER (PARTITION BY file_id, base ORDER BY label IS NULL, place) - 1 AS repeats
    FROM (SELECT file_id, unnest(range(1, width + 1)) AS place FROM extent WHERE last_row >= 2)
    LEFT JOIN (SELECT * FROM cell WHERE row_no = 2) USING (file_id, place)),
numbered AS (
    SELECT DISTINCT file_id, base, number, base || '.' || number AS name FROM labelled
    JOIN (SELECT file_id, position + 1 AS number FROM labelled) USING (file_id) WHERE repeats > 0),
unused AS (
    SELECT file_id, base, name,
        row_number() OVER (PARTITION BY file_id, base ORDER BY number) AS repeats
    FROM numbered ANTI JOIN (SELECT file_id, base AS name FROM labelled) USING (file_id, name))
SELECT file_id, position, label, coalesce(name, base) AS column_name
FROM labelled LEFT JOIN unused USING (file_id, base, repeats)"""


def sheet_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records by column header, logging files without a name column to a table."""
    grid = read_table(spark, data_dir, "sheet_rows")
    headers = Snapshot(sheets.extract_headers(grid, REGISTER_LAYOUT)).rows
    write_and_read_back(
        sheets.find_header_rejections(headers, REGISTER_LAYOUT), "refused_files"
    )
    return sheets.records_by_header(grid, headers, REGISTER_LAYOUT)


_HEADER_POSITIONS = ", ".join(
    f"min(place) FILTER (text = '{name}') AS {name}_at" for name in CODE_COLUMNS
)
_COLUMNS_BY_HEADER = ", ".join(
    f"CASE WHEN cells[{name}_at] NOT IN ({sql.NULL_MARKER_LITERALS}) THEN cells[{name}_at] END AS {name}"
    for name in CODE_COLUMNS
)
SHEET_LOAD_BY_HEADER_SQL = f"""
WITH {sql.SHEET_CTES}, header AS (SELECT file_id, {_HEADER_POSITIONS} FROM cell WHERE row_no = 2 GROUP BY file_id)
SELECT * FROM (
    SELECT file_id, row_no, {_COLUMNS_BY_HEADER}
    FROM sheet_rows JOIN header USING (file_id) JOIN extent USING (file_id)
    WHERE row_no > 2 AND row_no < last_row)
WHERE object_name IS NOT NULL"""


def sheet_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the sheet records missing from the right register and return them."""
    records = sheets.clean_grid(
        read_table(spark, data_dir, "sheet_rows"), REGISTER_LAYOUT
    )
    target = WorkingCopy(spark, data_dir, "codes_right")
    return insert_new_records(records, ["file_id", "row_no"], target)


SHEET_INSERT_MISSING_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT * FROM (SELECT * FROM record ANTI JOIN codes_right r ON {sql.row_match_condition("record", "r")})
QUALIFY row_number() OVER (PARTITION BY {sql.CODE_SELECT_LIST} ORDER BY file_id, row_no) = 1"""


def sheet_upsert_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each unit's latest delivered record into the right register and return the result."""
    grid, deliveries = read_tables(spark, data_dir, "sheet_rows", "sheet_files")
    order_columns = ["edition_date", "received_at", "file_id", "row_no"]
    file_metadata = sheets.compute_extents(grid, REGISTER_LAYOUT).join(
        deliveries, "file_id"
    )
    records = sheets.records(
        sheets.join_file_metadata(grid, file_metadata), REGISTER_LAYOUT, *order_columns
    )
    target = WorkingCopy(spark, data_dir, "codes_right")
    updated = upsert_by_unit_code(records, order_columns, target).withColumn(
        "change", F.lit("updated")
    )
    default_change = F.when(F.col("old_id").isNull(), "inserted").otherwise("unchanged")
    return (
        target.read_with_old_ids()
        .join(updated, SURROGATE_KEY, "left")
        .select(
            "old_id",
            SURROGATE_KEY,
            F.coalesce("change", default_change).alias("change"),
            *CODE_COLUMNS,
        )
    )


_MERGED_COLUMNS = ", ".join(
    f"if(w.code IS NULL, t.{name}, w.{name}) AS {name}" for name in CODE_COLUMNS
)
SHEET_UPSERT_BY_CODE_SQL = f"""
WITH {sql.SHEET_CTES},
w AS (
    SELECT {sql.UNIT_CODE} AS code, {sql.CODE_SELECT_LIST} FROM record JOIN sheet_files USING (file_id)
    WHERE {sql.UNIT_CODE} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {sql.UNIT_CODE}
        ORDER BY edition_date DESC NULLS LAST, received_at DESC, file_id DESC, row_no DESC) = 1),
t AS (SELECT {sql.UNIT_CODE} AS code, * FROM codes_right)
SELECT t.id AS old_id,
    if(w.code IS NULL OR {sql.row_match_condition("t", "w")}, 'unchanged', 'updated') AS change, {_MERGED_COLUMNS}
FROM t LEFT JOIN w ON t.code = w.code
UNION ALL SELECT NULL, 'inserted', {sql.CODE_SELECT_LIST} FROM w ANTI JOIN t USING (code)"""


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added and removed between each office's consecutive editions."""
    grid, deliveries = read_tables(spark, data_dir, "sheet_rows", "sheet_files")
    return editions.changes(grid, deliveries, REGISTER_LAYOUT)


_EDITION_CTE = """
edition AS (
    SELECT *, row_number() OVER in_order AS edition_no, lag(file_id) OVER in_order AS previous_file,
        lead(edition_date) OVER in_order AS next_date
    FROM (
        SELECT office, edition_date, file_id FROM sheet_files
        WHERE edition_date IS NOT NULL AND file_id IN (SELECT file_id FROM record)
        QUALIFY row_number() OVER (
            PARTITION BY office, edition_date ORDER BY received_at DESC, file_id DESC) = 1)
    WINDOW in_order AS (PARTITION BY office ORDER BY edition_date))"""
_EDITION_RECORD_COLUMNS = f"office, edition_date, {sql.CODE_SELECT_LIST}"
EDITION_CHANGES_SQL = f"""
WITH {sql.SHEET_CTES}, {_EDITION_CTE},
later AS (SELECT {_EDITION_RECORD_COLUMNS} FROM edition JOIN record USING (file_id) WHERE edition_no > 1),
earlier AS (SELECT {_EDITION_RECORD_COLUMNS} FROM edition JOIN record ON record.file_id = previous_file)
SELECT office, edition_date, 'added' AS change, {sql.CODE_SELECT_LIST}
FROM {sql.set_difference("later", "earlier", _EDITION_RECORD_COLUMNS)}
UNION ALL
SELECT office, edition_date, 'removed', {sql.CODE_SELECT_LIST}
FROM {sql.set_difference("earlier", "later", _EDITION_RECORD_COLUMNS)}"""


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history of every unit, built from successive editions."""
    grid, deliveries = read_tables(spark, data_dir, "sheet_rows", "sheet_files")
    return write_and_read_back(
        editions.build_history(grid, deliveries, REGISTER_LAYOUT), "unit_history"
    )


UNIT_HISTORY_SQL = f"""
WITH {sql.SHEET_CTES}, {_EDITION_CTE},
listed AS (
    SELECT *, {sql.UNIT_CODE} AS unit_code FROM edition JOIN record USING (file_id)
    WHERE {sql.UNIT_CODE} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, {sql.UNIT_CODE} ORDER BY row_no DESC) = 1),
run AS (
    SELECT a.*, sum((b.office IS NULL)::INTEGER) OVER (
        PARTITION BY a.office, a.unit_code ORDER BY a.edition_no) AS run_no
    FROM listed a LEFT JOIN listed b
        ON a.office = b.office AND a.edition_no = b.edition_no + 1 AND {sql.row_match_condition("a", "b")})
SELECT office, unit_code, min(edition_date) AS valid_from,
    CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS valid_to, {sql.CODE_SELECT_LIST}
FROM run GROUP BY office, unit_code, run_no, {sql.CODE_SELECT_LIST}"""


def sheet_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and the rows dropped by each cleaning rule, per file."""
    grid, deliveries = read_tables(spark, data_dir, "sheet_rows", "sheet_files")
    return sheet_audits.count_rows_by_rule(grid, deliveries, REGISTER_LAYOUT)


_ROW_OUTCOMES = ("refused", "top", "blank", "footer", "nameless", "kept")
SHEET_ROW_ACCOUNTING_SQL = f"""
WITH {sql.SHEET_CTES},
judged AS (
    SELECT file_id, CASE
        WHEN width IS DISTINCT FROM 7 THEN 'refused' WHEN row_no <= 2 THEN 'top'
        WHEN coalesce(array_to_string(cells, ''), '') = '' THEN 'blank'
        WHEN row_no = last_row THEN 'footer'
        WHEN cells[7] NOT IN ({sql.NULL_MARKER_LITERALS}) THEN 'kept' ELSE 'nameless' END AS fate
    FROM sheet_rows LEFT JOIN extent USING (file_id)
    UNION ALL SELECT file_id, NULL FROM sheet_files)
SELECT file_id, count(fate) AS total_rows,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}_rows" for outcome in _ROW_OUTCOMES)}
FROM judged GROUP BY file_id"""


def sheet_null_marker_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the marker strings that the load silently converts to null, by column and marker."""
    grid = read_table(spark, data_dir, "sheet_rows")
    return sheet_audits.count_null_markers(grid, REGISTER_LAYOUT)


SHEET_NULL_MARKER_CENSUS_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT {list(CODE_COLUMNS)}[place] AS column_name, text AS marker,
    count(*) AS cell_count, count(DISTINCT file_id) AS file_count
FROM cell JOIN extent USING (file_id)
WHERE width = 7 AND row_no > 2 AND row_no < last_row AND place <= 7 AND text IN ({sql.NULL_MARKER_LITERALS})
GROUP BY place, text"""


def sheet_layout_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data rows dropped and non-data rows kept by the fixed header and footer rule."""

    def has_valid_code(cells: Column) -> Column:
        return any_of(
            is_valid_code(F.get(cells, position)) for position in range(len(LEVELS))
        )

    grid = read_table(spark, data_dir, "sheet_rows")
    return sheet_audits.find_misclassified_rows(grid, REGISTER_LAYOUT, has_valid_code)


_HAS_UNIT_CODE = " OR ".join(
    f"regexp_full_match(cells[{n}], 'QZ[0-9]{{14}}')" for n in range(1, 6)
)
SHEET_LAYOUT_HAZARDS_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT * FROM (
    SELECT file_id, row_no, CASE
        WHEN {_HAS_UNIT_CODE} THEN CASE
            WHEN row_no <= 2 THEN 'lost_at_top' WHEN row_no = last_row THEN 'lost_as_footer' END
        WHEN row_no > 2 AND row_no < last_row AND cells[7] NOT IN ({sql.NULL_MARKER_LITERALS})
            THEN 'kept_non_data' END AS hazard
    FROM sheet_rows JOIN extent USING (file_id) WHERE width = 7)
WHERE hazard IS NOT NULL"""


def sheet_load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records that are present in both databases, only one, or neither."""
    grid = read_table(spark, data_dir, "sheet_rows")
    return sheet_audits.count_loaded_records(
        grid, REGISTER_LAYOUT, *read_sides(spark, data_dir)
    )


SHEET_LOAD_VERIFICATION_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT file_id, count(*) AS distinct_records,
    count(*) FILTER (left_copies > 0 AND right_copies > 0) AS in_both,
    count(*) FILTER (right_copies = 0) AS left_only,
    count(*) FILTER (left_copies = 0) AS right_only,
    count(*) FILTER (left_copies IS NULL) AS in_neither
FROM (SELECT DISTINCT file_id, {sql.CODE_SELECT_LIST} FROM record) delivered
LEFT JOIN {sql.COPY_COUNTS} held ON {sql.row_match_condition("delivered", "held")}
GROUP BY file_id"""


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify files that duplicate an earlier file's set of records, ignoring row order."""
    return sheet_audits.find_duplicate_files(
        read_table(spark, data_dir, "sheet_rows"), REGISTER_LAYOUT
    )


REPEATED_DELIVERIES_SQL = f"""
WITH {sql.SHEET_CTES},
numbered AS (SELECT DISTINCT file_id, dense_rank() OVER (ORDER BY {sql.CODE_SELECT_LIST}) AS n FROM record),
delivery AS (
    SELECT file_id, string_agg(n::VARCHAR, ',' ORDER BY n) AS members, count(*) AS distinct_records
    FROM numbered GROUP BY file_id)
SELECT file_id, min(file_id) OVER alike AS first_file_id, count(*) OVER alike AS group_files,
    distinct_records
FROM delivery WINDOW alike AS (PARTITION BY members)"""
