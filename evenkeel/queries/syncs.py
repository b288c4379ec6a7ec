"""Database sync queries that run on working copies.

Inserted rows get nondeterministic ids, so the SQL here omits the ``id`` column.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from evenkeel.frames import union_sides, create_small_df
from evenkeel.operators.checksums import in_changed_groups, in_unequal_buckets
from evenkeel.plans import merges, sync
from evenkeel.queries import sql_parts as sql
from evenkeel.queries.workspace import (
    REGISTERS,
    WorkingCopy,
    read_table,
    create_working_copies,
)
from evenkeel.register import FACT_KEY, REGION, SURROGATE_KEY

TABLE_PAIRS = (
    ("codes_left", "codes_right"),
    ("facts_left", "facts_right"),
    ("codes_left", "facts_right"),
    ("codes_left", "codes_third"),
    ("codes_left", "codes_right"),
    ("codes_right", "codes_third"),
)


def _build_insert_missing_query(
    target: str, source: str, names: str = sql.CODE_SELECT_LIST
) -> str:
    return f"""
    SELECT id AS old_id, {names} FROM {target}
    UNION ALL SELECT NULL, * FROM {sql.set_difference(source, target, names)}"""


def sync_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each register's missing rows from the other and return both registers."""
    left, right = create_working_copies(spark, data_dir, "codes_left", "codes_right")
    sync.sync_two_way(left, right)
    return union_sides(left.read_with_old_ids(), right.read_with_old_ids())


SYNC_TWO_WAY_SQL = f"""
SELECT 'left' AS side, * FROM ({_build_insert_missing_query("codes_left", "codes_right")})
UNION ALL SELECT 'right', * FROM ({_build_insert_missing_query("codes_right", "codes_left")})"""


def sync_changed_regions(
    spark: SparkSession, data_dir: str, fingerprints: DataFrame | None = None
) -> DataFrame:
    """Run a two-way sync that skips regions known to match, and return both registers.

    Up-to-date ``fingerprints`` stored by `region_fingerprints` identify those regions without a
    scan. Otherwise per-region checksums are computed during the scan, and only those are shuffled.
    """
    left, right = create_working_copies(spark, data_dir, "codes_left", "codes_right")
    if fingerprints is None:
        region_filter = partial(in_unequal_buckets, by=[REGION])
    else:
        region_filter = partial(
            in_changed_groups, stored_fingerprints=fingerprints, group=REGION
        )
    sync.sync_two_way(left, right, focus=region_filter)
    return union_sides(left.read_with_old_ids(), right.read_with_old_ids())


SYNC_CHANGED_REGIONS_SQL = SYNC_TWO_WAY_SQL


def sync_left_to_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert left-only rows into the right register and return it."""
    right = WorkingCopy(spark, data_dir, "codes_right")
    sync.top_up(right, read_table(spark, data_dir, "codes_left"))
    return right.read_with_old_ids()


SYNC_LEFT_TO_RIGHT_SQL = _build_insert_missing_query("codes_right", "codes_left")


def sync_right_to_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert right-only rows into the left fact table and return it."""
    left = WorkingCopy(spark, data_dir, "facts_left")
    sync.top_up(left, read_table(spark, data_dir, "facts_right"))
    return left.read_with_old_ids()


SYNC_RIGHT_TO_LEFT_SQL = _build_insert_missing_query(
    "facts_left", "facts_right", sql.FACT_SELECT_LIST
)


def sync_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all three registers in one run and return the inserted rows."""
    return sync.sync_all(create_working_copies(spark, data_dir, *REGISTERS))


_DISTINCT_ROWS_PER_REGISTER = " UNION ALL ".join(
    f"SELECT DISTINCT {sql.CODE_SELECT_LIST} FROM {name}" for name in REGISTERS
)
SYNC_THREE_WAY_SQL = f"""
WITH held AS (SELECT {sql.CODE_SELECT_LIST}, count(*)::INTEGER AS holders FROM ({_DISTINCT_ROWS_PER_REGISTER}) GROUP BY ALL)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS target, * FROM held ANTI JOIN {name} ON {sql.row_match_condition('held', name)}"
    for name in REGISTERS
)


def sync_table_list(
    spark: SparkSession, data_dir: str, pairs: tuple[tuple[str, str], ...] = TABLE_PAIRS
) -> DataFrame:
    """Sync table pairs in order and return one report row per pair, including rejected pairs."""
    table_names = sorted({name for pair in pairs for name in pair})
    tables = dict(
        zip(table_names, create_working_copies(spark, data_dir, *table_names))
    )
    reports = sync.sync_pairs((tables[left], tables[right]) for left, right in pairs)
    return create_small_df(
        spark,
        ((pair_no, *report) for pair_no, report in enumerate(reports, 1)),
        "pair_no int, left_table string, right_table string, "
        "outcome string, left_only long, right_only long",
    )


SYNC_TABLE_LIST_SQL = f"""
WITH two AS (SELECT {sql.CODE_SELECT_LIST} FROM codes_left UNION SELECT {sql.CODE_SELECT_LIST} FROM codes_right),
third_only AS (SELECT count(*) AS n FROM {sql.set_difference("codes_third", "two")}),
pair AS (
    SELECT 1 AS pair_no, 'codes_left' AS left_table, 'codes_right' AS right_table,
        (SELECT count(*) FROM {sql.set_difference("codes_left", "codes_right")}) AS left_only,
        (SELECT count(*) FROM {sql.set_difference("codes_right", "codes_left")}) AS right_only
    UNION ALL SELECT 2, 'facts_left', 'facts_right',
        (SELECT count(*) FROM {sql.set_difference("facts_left", "facts_right", sql.FACT_SELECT_LIST)}),
        (SELECT count(*) FROM {sql.set_difference("facts_right", "facts_left", sql.FACT_SELECT_LIST)})
    UNION ALL SELECT 3, 'codes_left', 'facts_right', NULL, NULL
    UNION ALL SELECT 4, 'codes_left', 'codes_third',
        (SELECT count(*) FROM {sql.set_difference("two", "codes_third")}), n FROM third_only
    UNION ALL SELECT 5, 'codes_left', 'codes_right', n, 0 FROM third_only
    UNION ALL SELECT 6, 'codes_right', 'codes_third', 0, 0)
SELECT pair_no, left_table, right_table,
    CASE WHEN left_only IS NULL THEN 'schema_mismatch' ELSE {sql.OUTCOME} END AS outcome,
    left_only, right_only
FROM pair"""


def sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the right register a replica of the left one and return it."""
    replica = WorkingCopy(spark, data_dir, "codes_right")
    merges.mirror(read_table(spark, data_dir, "codes_left"), replica)
    return replica.read_with_old_ids()


SYNC_MIRROR_SQL = f"""
SELECT * FROM ({_build_insert_missing_query("codes_right", "codes_left")}) replica
SEMI JOIN codes_left ON {sql.row_match_condition("replica", "codes_left")}"""


def sync_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync both fact tables using last-write-wins and return the latest record for each key."""
    left, right = create_working_copies(spark, data_dir, "facts_left", "facts_right")
    return merges.keep_newest(left, right, FACT_KEY, "updated_at")


SYNC_NEWEST_WINS_SQL = f"""
SELECT {sql.FACT_SELECT_LIST}, side AS source_side, id AS source_id
FROM (SELECT 'left' AS side, * FROM facts_left UNION ALL SELECT 'right', * FROM facts_right)
WHERE unit_code IS NOT NULL AND as_of IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY unit_code, as_of ORDER BY updated_at DESC NULLS LAST, side, id DESC) = 1"""


def remove_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the left register and return it with a count of ``removed`` copies per row."""
    table = WorkingCopy(spark, data_dir, "codes_left")
    removed_counts_df = merges.remove_repeats(table)
    return (
        table.read()
        .join(removed_counts_df, SURROGATE_KEY, "left")
        .fillna({"removed": 0})
    )


REMOVE_REPEATED_ROWS_SQL = f"""
SELECT min(id) AS id, {sql.CODE_SELECT_LIST}, count(*) - 1 AS removed FROM codes_left GROUP BY {sql.CODE_SELECT_LIST}"""
