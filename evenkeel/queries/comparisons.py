"""Jobs that compare the left and right databases without modifying either."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import checksums, compare, edits, keyed
from evenkeel.operators.hierarchy import control_totals, with_unit_code
from evenkeel.operators.near_matches import find_near_matches
from evenkeel.queries import sql_parts as sql
from evenkeel.queries.workspace import read_sides, read_table, write_and_read_back
from evenkeel.register import CODE_COLUMNS, DISTRICT, FACT_KEY, LEFT, REGION, RIGHT

# Maximum difference per column that can be attributed to rounding in the two databases.
ROUNDING_TOLERANCES = {
    "area_km2": Decimal("0.005"),
    "elevation_m": 0.001,
    "updated_at": timedelta(seconds=1),
}


def sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the databases match and which of them a sync would write to."""
    return compare.summary(*read_sides(spark, data_dir))


SYNC_REPORT_SQL = f"""
SELECT {sql.OUTCOME} AS outcome, * FROM (SELECT
    (SELECT count(*) FROM codes_left) AS left_rows,
    (SELECT count(*) FROM codes_right) AS right_rows,
    (SELECT count(*) FROM {sql.set_difference("codes_left", "codes_right")}) AS left_only,
    (SELECT count(*) FROM {sql.set_difference("codes_right", "codes_left")}) AS right_only,
    (SELECT count(*) FROM {sql.COPY_COUNTS} WHERE left_copies > 0 AND right_copies > 0) AS common)"""


def diff_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows that exist in only one of the databases."""
    return compare.symmetric_difference(*read_sides(spark, data_dir))


DIFF_SYMMETRIC_SQL = f"SELECT * FROM {sql.differences()}"


def diff_by_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference, comparing only the buckets whose checksums differ."""
    return compare.symmetric_difference(
        *checksums.in_unequal_buckets(*read_sides(spark, data_dir))
    )


DIFF_BY_CHECKSUMS_SQL = DIFF_SYMMETRIC_SQL


def diff_left_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows that a sync would insert into the right database."""
    left, right = read_sides(spark, data_dir)
    return compare.missing_rows(left, right)


DIFF_LEFT_ONLY_SQL = f"SELECT * FROM {sql.set_difference('codes_left', 'codes_right')}"


def diff_right_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows that a sync would insert into the left database."""
    left, right = read_sides(spark, data_dir)
    return compare.missing_rows(right, left)


DIFF_RIGHT_ONLY_SQL = f"SELECT * FROM {sql.set_difference('codes_right', 'codes_left')}"


def diff_copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between sides. A sync ignores these counts."""
    return compare.occurrence_mismatches(*read_sides(spark, data_dir))


DIFF_COPY_COUNTS_SQL = (
    f"SELECT * FROM {sql.COPY_COUNTS} WHERE left_copies <> right_copies"
)


def diff_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sync outcome overall, per region and per district."""
    return compare.summary_by_group(*read_sides(spark, data_dir), [REGION, DISTRICT])


DIFF_BY_REGION_SQL = f"""
SELECT *, {sql.OUTCOME} AS outcome FROM (
    SELECT (2 - grouping(first_level) - grouping(second_level))::INTEGER AS group_depth,
        first_level, second_level,
        count(*) FILTER (right_copies = 0) AS left_only,
        count(*) FILTER (left_copies = 0) AS right_only,
        count(*) FILTER (left_copies > 0 AND right_copies > 0) AS common
    FROM {sql.COPY_COUNTS} GROUP BY ROLLUP (first_level, second_level))"""


def diff_normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences, flagging those due only to case, whitespace or Unicode form."""
    return compare.cosmetic_differences(*read_sides(spark, data_dir))


_NORMALIZED_COLUMNS = ", ".join(
    rf"trim(regexp_replace(lower(nfc_normalize(coalesce({name}, ''))), '[ \t\r\n\xA0]+', ' ', 'g'))"
    for name in CODE_COLUMNS
)
DIFF_NORMALIZED_TEXT_SQL = f"""
WITH spelling AS (
    SELECT DISTINCT side, concat_ws(chr(9), {_NORMALIZED_COLUMNS}) AS plain FROM {sql.BOTH_SIDES})
SELECT *, concat_ws(chr(9), {_NORMALIZED_COLUMNS})
    IN (SELECT plain FROM spelling GROUP BY plain HAVING count(*) = 2) AS cosmetic
FROM {sql.differences()}"""


def diff_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched rows in the same district whose names are within an edit distance of 2."""
    return find_near_matches(*read_sides(spark, data_dir), DISTRICT, "object_name")


# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
DIFF_NEAR_MATCHES_SQL = f"""
WITH unmatched AS (
    SELECT min(side) AS side, min(id) AS id, second_level, string_split(object_name, '') AS letters
    FROM {sql.BOTH_SIDES} GROUP BY {sql.CODE_SELECT_LIST} HAVING min(side) = max(side)),
pair AS (
    SELECT l.id AS left_id, r.id AS right_id,
        list_filter(l.letters, lambda c: c <> '') AS a,
        list_filter(r.letters, lambda c: c <> '') AS b,
        list_distinct(l.letters || r.letters) AS alphabet
    FROM unmatched l JOIN unmatched r USING (second_level)
    WHERE l.side = 'left' AND r.side = 'right' AND abs(len(l.letters) - len(r.letters)) <= 2)
SELECT * FROM (
    SELECT left_id, right_id, levenshtein(
        coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''), ''),
        coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''), '')
    )::INTEGER AS distance FROM pair)
WHERE distance <= 2"""


def diff_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 20 random differences per side and category for manual review before a sync."""
    return compare.sample_differences(
        *read_sides(spark, data_dir), ["category"], seed=seed
    )


def diff_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 7, 15)
) -> DataFrame:
    """Compare both databases as of ``moment``, so later edits are not reported as drift."""
    left, right = read_sides(spark, data_dir)
    edit_log = read_table(spark, data_dir, "code_edits")
    return compare.symmetric_difference(
        edits.as_of(left, edit_log, LEFT, moment),
        edits.as_of(right, edit_log, RIGHT, moment),
    )


_AS_OF_CONDITION = "edited_at < TIMESTAMP '2024-07-15 00:00:00'"
DIFF_AS_OF_SQL = f"""
WITH left_then AS {sql.with_edits_applied(LEFT, _AS_OF_CONDITION)}, right_then AS {sql.with_edits_applied(RIGHT, _AS_OF_CONDITION)}
SELECT * FROM {sql.differences("left_then", "right_then")}"""


def id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table that maps surrogate keys between the two databases."""
    return write_and_read_back(
        compare.pair_row_ids(*read_sides(spark, data_dir)), "id_crosswalk"
    )


_SELECT_WITH_COPY_NO = f"SELECT *, row_number() OVER (PARTITION BY {sql.CODE_SELECT_LIST} ORDER BY id) AS copy_no"
ID_CROSSWALK_SQL = f"""
SELECT l.id AS left_id, r.id AS right_id, coalesce(l.copy_no, r.copy_no) AS copy_no
FROM ({_SELECT_WITH_COPY_NO} FROM codes_left) l FULL JOIN ({_SELECT_WITH_COPY_NO} FROM codes_right) r
    ON l.copy_no = r.copy_no AND {sql.row_match_condition("l", "r")}"""


def diff_by_unit_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units that are missing on one side or changed, listing the changed columns."""
    left, right = map(with_unit_code, read_sides(spark, data_dir))
    return keyed.changed_keys(left, right, ["unit_code"])


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN l.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in CODE_COLUMNS
)
DIFF_BY_UNIT_CODE_SQL = f"""
WITH unit AS (
    SELECT *, {sql.UNIT_CODE} AS unit_code FROM {sql.BOTH_SIDES} WHERE {sql.UNIT_CODE} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, {sql.UNIT_CODE} ORDER BY id DESC) = 1)
SELECT * FROM (
    SELECT unit_code,
        CASE WHEN r.id IS NULL THEN 'left_only' WHEN l.id IS NULL THEN 'right_only'
            ELSE 'changed' END AS status,
        l.id AS left_id, r.id AS right_id,
        CASE WHEN l.id + r.id IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
    FROM (SELECT * FROM unit WHERE side = 'left') l
    FULL JOIN (SELECT * FROM unit WHERE side = 'right') r USING (unit_code))
WHERE changed_columns IS DISTINCT FROM ''"""


def diff_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per column between fact table rows with the same key."""
    return keyed.column_mismatches(*read_sides(spark, data_dir, "facts"), FACT_KEY)


_FACT_VALUE_COLUMNS = (
    "population",
    "area_km2",
    "elevation_m",
    "is_seat",
    "updated_at",
    "remark",
)
_DEDUPLICATE_BY_KEY = """WHERE unit_code IS NOT NULL AND as_of IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unit_code, as_of ORDER BY id DESC) = 1"""
_KEYED_FACTS_CTES = f"""
WITH l AS (SELECT * FROM facts_left {_DEDUPLICATE_BY_KEY}), r AS (SELECT * FROM facts_right {_DEDUPLICATE_BY_KEY})
"""
DIFF_COLUMN_MISMATCHES_SQL = _KEYED_FACTS_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS pairs,
        count(*) FILTER (l.{name} IS NULL AND r.{name} IS NOT NULL) AS null_on_left,
        count(*) FILTER (l.{name} IS NOT NULL AND r.{name} IS NULL) AS null_on_right,
        count(*) FILTER (l.{name} <> r.{name}) AS unequal
    FROM l JOIN r USING (unit_code, as_of)""" for name in _FACT_VALUE_COLUMNS
)


def diff_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys on which the fact tables differ, distinguishing rounding from real changes."""
    left, right = read_sides(spark, data_dir, "facts")
    return keyed.changed_keys_with_tolerance(left, right, FACT_KEY, ROUNDING_TOLERANCES)


_EQUALITY_CONDITIONS = {
    name: f"l.{name} IS NOT DISTINCT FROM r.{name}" for name in _FACT_VALUE_COLUMNS
}
DIFF_WITH_TOLERANCE_SQL = f"""{_KEYED_FACTS_CTES}
SELECT unit_code, as_of,
    CASE WHEN r.id IS NULL THEN 'left_only' WHEN l.id IS NULL THEN 'right_only'
        WHEN {_EQUALITY_CONDITIONS["population"]} AND {_EQUALITY_CONDITIONS["is_seat"]} AND {_EQUALITY_CONDITIONS["remark"]}
            AND ({_EQUALITY_CONDITIONS["area_km2"]} OR abs(l.area_km2 - r.area_km2) <= 0.005)
            AND ({_EQUALITY_CONDITIONS["elevation_m"]} OR abs(l.elevation_m - r.elevation_m) <= 0.001)
            AND ({_EQUALITY_CONDITIONS["updated_at"]}
                OR abs(epoch_us(l.updated_at) - epoch_us(r.updated_at)) <= 1000000)
        THEN 'close' ELSE 'different' END AS status,
    l.id AS left_id, r.id AS right_id
FROM l FULL JOIN r USING (unit_code, as_of)
WHERE l.id IS NULL OR r.id IS NULL OR NOT ({" AND ".join(_EQUALITY_CONDITIONS.values())})"""


def control_totals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both fact tables' row counts and sums per region and date to reconcile a sync."""
    left, right = read_sides(spark, data_dir, "facts")
    return control_totals(left, right, read_table(spark, data_dir, "codes_left"))


CONTROL_TOTALS_BY_REGION_SQL = f"""
WITH unit AS (
    SELECT {sql.UNIT_CODE} AS unit_code, first_level FROM codes_left
    QUALIFY row_number() OVER (PARTITION BY {sql.UNIT_CODE} ORDER BY id DESC) = 1),
fact AS (SELECT true AS is_left, * FROM facts_left UNION ALL SELECT false, * FROM facts_right)
SELECT first_level, as_of,
    count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows,
    coalesce(sum(population) FILTER (is_left), 0)::BIGINT AS left_population,
    coalesce(sum(population) FILTER (NOT is_left), 0)::BIGINT AS right_population,
    coalesce(sum(area_km2) FILTER (is_left), 0)::DECIMAL(28, 3) AS left_area,
    coalesce(sum(area_km2) FILTER (NOT is_left), 0)::DECIMAL(28, 3) AS right_area
FROM fact LEFT JOIN unit USING (unit_code) GROUP BY first_level, as_of"""
