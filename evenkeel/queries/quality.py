"""Jobs that clean, profile and validate the register's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import quality
from evenkeel.plans.loads import load_valid_rows
from evenkeel.queries import sql_parts as sql
from evenkeel.queries.workspace import (
    REGISTERS,
    new_scratch_table,
    read_table,
    read_tables,
)
from evenkeel.register import CODE_COLUMNS, LEVELS, SURROGATE_KEY


def cast_all_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column of the left fact table to string, preserving nulls."""
    return quality.all_as_text(read_table(spark, data_dir, "facts_left"))


def nan_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the string ``nan`` with null in the third register and drop rows with no name."""
    return quality.clean_nan_text(
        read_table(spark, data_dir, "codes_third"), "object_name"
    )


NAN_TEXT_CLEANUP_SQL = (
    f"SELECT id, {sql.NAN_TO_NULL_COLUMNS} FROM codes_third WHERE object_name <> 'nan'"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and lengths of the code columns in all three registers."""
    tables = dict(zip(REGISTERS, read_tables(spark, data_dir, *REGISTERS)))
    return quality.profile_text_columns(tables, CODE_COLUMNS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count,
        max(length({name}))::INTEGER AS max_chars, max(strlen({name}))::INTEGER AS max_bytes
    FROM {table}""" for table in REGISTERS for name in CODE_COLUMNS
)


def validated_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the left register, returning the quarantined rows' rule violations."""
    df, categories = read_tables(spark, data_dir, "codes_left", "unit_categories")
    target = new_scratch_table(spark, "codes")
    quarantine = new_scratch_table(spark, "quarantine")
    load_valid_rows(
        quality.with_rule_violations(df, categories), target, quarantine, "overwrite"
    )
    return quarantine.read().select(
        SURROGATE_KEY, F.explode(F.split("rules", ",")).alias("rule")
    )


_VIOLATION_CONDITIONS = {
    "no_code": f"{sql.UNIT_CODE} IS NULL",
    "bad_code": " OR ".join(
        f"NOT regexp_full_match({level}, 'QZ[0-9]{{14}}')" for level in LEVELS
    ),
    "level_gap": f"list_count([{', '.join(LEVELS)}]) < {sql.DEPTH}",
    "unknown_category": "unit_depth IS NULL",
    "wrong_depth": f"nullif({sql.DEPTH}, 0) <> unit_depth",
    "no_name": "object_name IS NULL",
    "long_name": "length(object_name) > 255",
}
VALIDATED_TABLE_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT id, '{rule}' AS rule FROM codes_left LEFT JOIN unit_categories USING (category)
    WHERE {condition}"""
    for rule, condition in _VIOLATION_CONDITIONS.items()
)
