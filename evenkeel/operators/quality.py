"""Data quality operators for cleaning, profiling and validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import create_small_df, union_all
from evenkeel.functions.rows import any_of, column, columns, matching_labels
from evenkeel.functions.text import NAN_TEXT, as_text, null_if_marker
from evenkeel.functions.units import is_valid_code, unit_depth
from evenkeel.operators.skew import lookup_join
from evenkeel.register import LEVELS


def all_as_text(df: DataFrame) -> DataFrame:
    """Convert every column to a string, preserving column names and nulls."""
    return df.select(
        *(as_text(column(f.name), f.dataType).alias(f.name) for f in df.schema)
    )


def clean_nan_text(df: DataFrame, required_col: str | None = None) -> DataFrame:
    """Replace exact ``nan`` strings with null, then drop rows where ``required_col`` is null."""
    string_cols = (name for name, data_type in df.dtypes if data_type == "string")
    cleaned = df.withColumns(
        {name: null_if_marker(column(name), [NAN_TEXT]) for name in string_cols}
    )
    return cleaned.filter(column(required_col).isNotNull()) if required_col else cleaned


def profile_text_columns(
    tables: Mapping[str, DataFrame], text_cols: Sequence[str]
) -> DataFrame:
    """Return row, null, empty and distinct counts and maximum lengths per table and text column.

    Each table is scanned once. Values are counted before the shuffle, and lengths are computed
    once per distinct value.
    """
    unpivoted = union_all(
        df.select(F.lit(i).alias("table"), F.posexplode(F.array(*columns(text_cols))))
        for i, df in enumerate(tables.values())
    ).toDF("table", "column", "value")
    value_counts = unpivoted.groupBy("table", "column", "value").agg(
        F.count("*").alias("rows")
    )
    # Add a zero-count row per column so that empty tables still appear in the report.
    zero_rows = [
        (table, position, 0)
        for table in range(len(tables))
        for position in range(len(text_cols))
    ]
    zero_counts = create_small_df(
        unpivoted.sparkSession, zero_rows, "table int, column int, rows long"
    )
    value = F.col("value")
    return (
        union_all([value_counts, zero_counts])
        .groupBy(
            F.lit(list(tables))[F.col("table")].alias("table_name"),
            F.lit(list(text_cols))[F.col("column")].alias("column_name"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(value.isNull(), F.col("rows")).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(value == "", F.col("rows")).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_chars"),
            F.max(F.octet_length(value)).alias("max_bytes"),
        )
    )


def with_rule_violations(
    df: DataFrame, categories: DataFrame, max_name_length: int = 255
) -> DataFrame:
    """Add a ``rules`` column listing the rules each register row violates, without cleaning it."""
    levels = columns(LEVELS)
    depth = unit_depth()
    expected_depth = F.col("unit_depth")
    rules = {
        "no_code": depth == 0,
        "bad_code": any_of(~is_valid_code(level) for level in levels),
        "level_gap": any_of(
            a.isNull() & b.isNotNull() for a, b in zip(levels, levels[1:])
        ),
        "unknown_category": expected_depth.isNull(),
        "wrong_depth": (depth > 0) & (depth != expected_depth),
        "no_name": F.col("object_name").isNull(),
        "long_name": F.length("object_name") > max_name_length,
    }
    joined = lookup_join(
        df, categories.select("category", "unit_depth"), ["category"], "left"
    )
    return joined.select(*columns(df.columns), matching_labels(rules).alias("rules"))
