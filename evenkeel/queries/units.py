"""Queries on the register's units and their hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.frames import union_all
from evenkeel.operators import hierarchy
from evenkeel.operators.quality import clean_nan_text
from evenkeel.queries import sql_parts as sql
from evenkeel.queries.workspace import REGISTERS, read_sides, read_tables
from evenkeel.register import CODE_COLUMNS


def sync_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units that would have conflicting versions after an insert-only sync."""
    return hierarchy.conflicting_units(*read_sides(spark, data_dir))


SYNC_CONFLICT_REPORT_SQL = f"""
SELECT *, left_versions <= 1 AND right_versions <= 1 AS caused_by_sync FROM (
    SELECT {sql.UNIT_CODE} AS unit_code, count(*) AS versions,
        count(*) FILTER (left_copies > 0) AS left_versions,
        count(*) FILTER (right_copies > 0) AS right_versions
    FROM {sql.COPY_COUNTS} GROUP BY 1)
WHERE unit_code IS NOT NULL AND versions > 1"""


def majority_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each unit's canonical version by majority vote across the three registers."""
    register_dfs = read_tables(spark, data_dir, *REGISTERS)
    return hierarchy.resolve_versions_by_vote(
        [clean_nan_text(df) for df in register_dfs]
    )


_VOTES = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS voter, {sql.NAN_TO_NULL_COLUMNS} FROM {name}"
    for name in REGISTERS
)
MAJORITY_VERSION_SQL = f"""
WITH version AS (
    SELECT {sql.UNIT_CODE} AS unit_code, {sql.CODE_SELECT_LIST}, count(*)::INTEGER AS votes,
        bool_or(voter = 'codes_left') AS in_left, bool_or(voter = 'codes_right') AS in_right
    FROM ({_VOTES}) GROUP BY {sql.CODE_SELECT_LIST})
SELECT unit_code, {sql.CODE_SELECT_LIST}, votes, count(*) OVER (PARTITION BY unit_code) AS versions
FROM version WHERE unit_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY votes DESC, in_left DESC, in_right DESC,
    {", ".join(f"{name} NULLS FIRST" for name in CODE_COLUMNS)}) = 1"""


def orphan_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose parent is missing from their database, flagging those a sync would fix."""
    return hierarchy.find_orphans(*read_sides(spark, data_dir))


_UNIT_CTE = f"""unit AS (
    SELECT side, id, {sql.UNIT_CODE} AS unit_code, {sql.PARENT_CODE} AS parent_code, object_name
    FROM {sql.BOTH_SIDES} WHERE {sql.UNIT_CODE} IS NOT NULL)"""
ORPHAN_UNITS_SQL = f"""
WITH {_UNIT_CTE}
SELECT side, id, unit_code, parent_code,
    parent_code IN (SELECT unit_code FROM unit) AS mended_by_sync
FROM unit child
WHERE parent_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM unit WHERE unit.side = child.side AND unit.unit_code = child.parent_code)"""


def unit_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's ancestors across both registers, handling multiple parents and cycles."""
    return hierarchy.ancestors(union_all(read_sides(spark, data_dir)))


UNIT_ANCESTORS_SQL = f"""
WITH RECURSIVE {_UNIT_CTE},
link AS (SELECT DISTINCT unit_code, parent_code FROM unit WHERE unit_code <> parent_code),
walk AS (
    SELECT unit_code, parent_code AS ancestor_code, [unit_code, parent_code] AS seen FROM link
    UNION ALL
    SELECT walk.unit_code, link.parent_code, list_append(seen, link.parent_code)
    FROM walk JOIN link ON link.unit_code = walk.ancestor_code
    WHERE NOT list_contains(seen, link.parent_code))
SELECT unit_code, ancestor_code, (min(len(seen)) - 1)::INTEGER AS distance FROM walk GROUP BY ALL"""


def duplicate_unit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unit codes that refer to the same place as a result of recoding."""
    return hierarchy.duplicate_clusters(union_all(read_sides(spark, data_dir)))


DUPLICATE_UNIT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_UNIT_CTE},
link AS (
    SELECT DISTINCT a.unit_code AS one, b.unit_code AS other
    FROM unit a JOIN unit b USING (parent_code, object_name) WHERE a.unit_code <> b.unit_code),
reach AS (
    SELECT DISTINCT unit_code, unit_code AS member FROM unit
    UNION SELECT unit_code, other FROM reach JOIN link ON one = member)
SELECT *, count(*) OVER (PARTITION BY cluster_code) AS cluster_size
FROM (SELECT unit_code, min(member) AS cluster_code FROM reach GROUP BY unit_code)"""
