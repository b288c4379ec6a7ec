"""Queries that export the register to the warehouse, using working copies."""

import logging

from pyspark.sql import DataFrame, SparkSession

from evenkeel.errors import KeyViolation
from evenkeel.operators.hierarchy import unit_dimension
from evenkeel.operators.keyed import key_violations
from evenkeel.plans.exports import export
from evenkeel.queries import sql_parts as sql
from evenkeel.queries.workspace import (
    WorkingCopy,
    new_scratch_table,
    read_table,
    read_tables,
)
from evenkeel.register import LEVELS, SURROGATE_KEY
from evenkeel.sources.scratch import create_scratch_folder
from evenkeel.sources.stage import Stage

log = logging.getLogger(__name__)


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a stale warehouse table with the right register via Parquet staging; return it."""
    source_df = read_table(spark, data_dir, "codes_right")
    warehouse = WorkingCopy(spark, data_dir, "codes_left")
    export(source_df, create_scratch_folder(spark), warehouse, [SURROGATE_KEY])
    return warehouse.read()


WAREHOUSE_EXPORT_SQL = "SELECT * FROM codes_right"


def warehouse_key_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to export the third register and return its key violations (empty on success)."""
    source_df = read_table(spark, data_dir, "codes_third")
    warehouse = WorkingCopy(spark, data_dir, "codes_right")
    try:
        export(source_df, create_scratch_folder(spark), warehouse, [SURROGATE_KEY])
    except KeyViolation as violation:
        log.error("the warehouse was left unchanged: %s", violation)
        return violation.keys
    return key_violations(warehouse.read(), [SURROGATE_KEY])


WAREHOUSE_KEY_REFUSAL_SQL = """
SELECT id, if(id IS NULL, 'null_key', 'repeated_key') AS problem,
    sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM codes_third GROUP BY ALL)
GROUP BY id HAVING id IS NULL OR sum(copies) > 1"""


def stage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the left register partitioned by category and read it back."""
    stage = Stage(spark, create_scratch_folder(spark))
    stage.write(read_table(spark, data_dir, "codes_left"), split_by="category")
    return stage.read()


STAGE_BY_CATEGORY_SQL = "SELECT * FROM codes_left"


def warehouse_unit_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the unit dimension table, including category and ancestor names."""
    dimension_df = unit_dimension(
        *read_tables(spark, data_dir, "codes_right", "unit_categories")
    )
    return (
        new_scratch_table(spark, "units")
        .write(dimension_df, "overwrite", ["unit_code"])
        .read()
    )


_ANCESTOR_NAMES = ", ".join(
    f"(SELECT a.object_name FROM unit a WHERE a.unit_code = u.{level}) AS {level}_name"
    for level in LEVELS[:4]
)
WAREHOUSE_UNIT_DIMENSION_SQL = f"""
WITH unit AS (
    SELECT *, {sql.UNIT_CODE} AS unit_code, {sql.DEPTH} AS depth FROM codes_right
    WHERE {sql.UNIT_CODE} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {sql.UNIT_CODE} ORDER BY id DESC) = 1)
SELECT unit_code, depth, object_name, category_name, {_ANCESTOR_NAMES}
FROM unit u LEFT JOIN unit_categories USING (category)"""
