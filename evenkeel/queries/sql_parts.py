"""SQL fragments shared by the reference queries that define the jobs' expected output."""

from evenkeel.operators.sheets import NULL_MARKERS
from evenkeel.register import CODE_COLUMNS

CODE_SELECT_LIST = ", ".join(CODE_COLUMNS)
FACT_SELECT_LIST = (
    "unit_code, as_of, population, area_km2, elevation_m, is_seat, updated_at, remark"
)
NULL_MARKER_LITERALS = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
NAN_TO_NULL_COLUMNS = ", ".join(
    f"nullif({name}, 'nan') AS {name}" for name in CODE_COLUMNS
)

UNIT_CODE = (
    "coalesce(extra_level, fourth_level, third_level, second_level, first_level)"
)
PARENT_CODE = """CASE
    WHEN extra_level IS NOT NULL THEN coalesce(fourth_level, third_level, second_level, first_level)
    WHEN fourth_level IS NOT NULL THEN coalesce(third_level, second_level, first_level)
    WHEN third_level IS NOT NULL THEN coalesce(second_level, first_level)
    WHEN second_level IS NOT NULL THEN first_level END"""
DEPTH = """CASE
    WHEN extra_level IS NOT NULL THEN 5 WHEN fourth_level IS NOT NULL THEN 4
    WHEN third_level IS NOT NULL THEN 3 WHEN second_level IS NOT NULL THEN 2
    WHEN first_level IS NOT NULL THEN 1 ELSE 0 END"""
OUTCOME = """CASE
    WHEN left_only > 0 AND right_only > 0 THEN 'both_lack' WHEN left_only > 0 THEN 'right_lacks'
    WHEN right_only > 0 THEN 'left_lacks' ELSE 'identical' END"""


def row_match_condition(left: str, right: str) -> str:
    """Build a null-safe equality condition on all code columns of two tables."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in CODE_COLUMNS
    )


def set_difference(source: str, other: str, select_list: str = CODE_SELECT_LIST) -> str:
    """Build a subquery for the distinct rows in ``source`` that are not in ``other``."""
    return (
        f"(SELECT {select_list} FROM {source} EXCEPT SELECT {select_list} FROM {other})"
    )


def differences(left: str = "codes_left", right: str = "codes_right") -> str:
    """Build a subquery for the symmetric difference of two tables, with each row's ``side``."""
    return f"""(
        SELECT 'left' AS side, * FROM {set_difference(left, right)}
        UNION ALL SELECT 'right', * FROM {set_difference(right, left)})"""


def with_edits_applied(side: str, condition: str = "true") -> str:
    """Build a subquery for one side's table after applying its edits that match ``condition``."""
    from_matching_edits = f"""FROM code_edits
        WHERE side = '{side}' AND edit_kind IN ('insert', 'update', 'delete') AND {condition}"""
    return f"""(
        SELECT id, {CODE_SELECT_LIST}, NULL::BIGINT AS last_edit_id FROM codes_{side}
        WHERE id NOT IN (SELECT row_id {from_matching_edits})
        UNION ALL
        SELECT row_id, {CODE_SELECT_LIST}, edit_id FROM (
            SELECT * {from_matching_edits} QUALIFY
            row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1)
        WHERE edit_kind <> 'delete')"""


BOTH_SIDES = """(
    SELECT 'left' AS side, * FROM codes_left UNION ALL SELECT 'right', * FROM codes_right)"""
COPY_COUNTS = f"""(
    SELECT {CODE_SELECT_LIST},
        count(*) FILTER (side = 'left') AS left_copies,
        count(*) FILTER (side = 'right') AS right_copies
    FROM {BOTH_SIDES} GROUP BY {CODE_SELECT_LIST})"""

_COLUMNS_BY_POSITION = ", ".join(
    f"CASE WHEN cells[{n}] NOT IN ({NULL_MARKER_LITERALS}) THEN cells[{n}] END AS {name}"
    for n, name in enumerate(CODE_COLUMNS, 1)
)
# Common table expressions: every cell of sheet_rows, each sheet's extent, and the records.
SHEET_CTES = f"""
    cell AS (
        SELECT file_id, row_no, unnest(cells) AS text, generate_subscripts(cells, 1) AS place
        FROM sheet_rows),
    extent AS (
        SELECT file_id, max(place) AS width, max(row_no) AS last_row
        FROM cell WHERE text <> '' GROUP BY file_id),
    record AS (
        SELECT file_id, row_no, {_COLUMNS_BY_POSITION} FROM sheet_rows JOIN extent USING (file_id)
        WHERE width = 7 AND row_no > 2 AND row_no < last_row AND cells[7] NOT IN ({NULL_MARKER_LITERALS}))"""
