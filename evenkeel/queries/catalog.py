"""Schema compatibility checks and sync ordering for the other tables in the two databases."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import catalog
from evenkeel.queries.workspace import read_table


def catalog_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of the pre-sync schema check for each table."""
    return catalog.compare_catalog_schemas(
        read_table(spark, data_dir, "catalog_columns")
    )


_TABLE_CTES = """
listed AS (
    SELECT table_name, bool_or(side = 'left') AS on_left, bool_or(side = 'right') AS on_right
    FROM catalog_columns WHERE side IN ('left', 'right') GROUP BY table_name),
compared AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, side ORDER BY ordinal) AS place,
        row_number() OVER (PARTITION BY table_name, side, column_name ORDER BY ordinal) AS repeat_no
    FROM catalog_columns JOIN listed USING (table_name)
    WHERE on_left AND on_right AND lower(column_name) <> 'id')"""
CATALOG_SCHEMA_GATE_SQL = f"""
WITH {_TABLE_CTES},
difference AS (
    SELECT table_name, min(place)::INTEGER AS first_difference
    FROM (SELECT * FROM compared WHERE side = 'left') l
    FULL JOIN (SELECT * FROM compared WHERE side = 'right') r USING (table_name, place)
    WHERE l.column_name IS DISTINCT FROM r.column_name OR l.data_type IS DISTINCT FROM r.data_type
    GROUP BY table_name)
SELECT table_name,
    CASE WHEN NOT on_right THEN 'left_only' WHEN NOT on_left THEN 'right_only'
        WHEN first_difference IS NULL THEN 'match' ELSE 'mismatch' END AS verdict,
    first_difference
FROM listed LEFT JOIN difference USING (table_name)"""


def catalog_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level schema drift between the two databases."""
    return catalog.column_drift(read_table(spark, data_dir, "catalog_columns"))


_DRIFT_CONDITIONS = {
    "left_only": "r.data_type IS NULL",
    "right_only": "l.data_type IS NULL",
    "type": "l.data_type <> r.data_type",
    "length": "l.side <> r.side AND l.max_length IS DISTINCT FROM r.max_length",
    "nullability": "l.is_nullable <> r.is_nullable",
}
CATALOG_COLUMN_DRIFT_SQL = f"""
WITH {_TABLE_CTES},
l AS (SELECT * FROM compared WHERE side = 'left' AND repeat_no = 1),
r AS (SELECT * FROM compared WHERE side = 'right' AND repeat_no = 1)
""" + " UNION ALL ".join(
    f"""SELECT table_name, column_name, '{drift_type}' AS drift,
        l.data_type AS left_type, r.data_type AS right_type
    FROM l FULL JOIN r USING (table_name, column_name) WHERE {condition}"""
    for drift_type, condition in _DRIFT_CONDITIONS.items()
)


def catalog_sync_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table a sync wave so that it loads after all the tables it references."""
    return catalog.sync_waves(read_table(spark, data_dir, "catalog_columns"))


CATALOG_SYNC_ORDER_SQL = """
WITH RECURSIVE listed AS (SELECT DISTINCT table_name FROM catalog_columns),
link AS (
    SELECT DISTINCT table_name, refers_to FROM catalog_columns
    WHERE refers_to <> table_name AND refers_to IN (SELECT table_name FROM listed)),
reach AS (
    SELECT table_name, refers_to FROM link
    UNION SELECT reach.table_name, link.refers_to
    FROM reach JOIN link ON link.table_name = reach.refers_to),
stuck AS (
    SELECT table_name FROM reach
    WHERE refers_to IN (SELECT table_name FROM reach WHERE table_name = refers_to)),
chain AS (
    SELECT table_name, 0 AS links FROM listed WHERE table_name NOT IN (SELECT * FROM stuck)
    UNION SELECT link.table_name, links + 1 FROM chain JOIN link ON refers_to = chain.table_name
    WHERE link.table_name NOT IN (SELECT * FROM stuck))
SELECT table_name, max(links) AS wave FROM listed LEFT JOIN chain USING (table_name) GROUP BY ALL"""
