"""Key-based table comparison, which distinguishes changed rows from missing ones.

Rows are deduplicated by key, keeping the one with the highest id. Each task deduplicates locally
before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.errors import KeyViolation
from evenkeel.frames import union_sides, unique_column_name
from evenkeel.functions.rows import (
    all_of,
    column,
    columns,
    all_not_null,
    when_side,
    as_struct,
)
from evenkeel.operators.schemas import common_columns
from evenkeel.register import LEFT, RIGHT, SIDES, SURROGATE_KEY

Tolerance = int | float | Decimal | timedelta

# Replaces a string equal to its row's key. Any short string would give the same results.
_KEY_PLACEHOLDER = "="


def pair_by_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (SURROGATE_KEY,),
) -> DataFrame:
    """Full outer join each side's last row per key by ``order_by``, skipping keys with nulls.

    The rows are returned as ``left`` and ``right`` structs, which are null for a side that lacks
    the key. Each side is shuffled once, as flat columns, and the join reuses those shuffles.
    """
    row_struct = as_struct([SURROGATE_KEY, *_non_key_columns(left, right, key)])
    side_col = unique_column_name("side", left)
    combined = union_sides(left, right, side_col)
    key_first_cols = sorted(
        common_columns(left, right), key=lambda name: name not in key
    )

    def deduplicate_side(side: str) -> DataFrame:
        keyed = combined.filter(when_side(side, all_not_null(key), side_col))
        latest = _last_per_key(
            keyed.select(*columns(key_first_cols), SURROGATE_KEY), key, order_by
        )
        return latest.select(*columns(key), row_struct.alias(side))

    return deduplicate_side(LEFT).join(deduplicate_side(RIGHT), list(key), "full")


def changed_keys(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``left_only``, ``right_only`` and ``changed`` keys, listing any changed columns."""
    value_cols = _non_key_columns(left, right, key)
    changed_cols = F.concat_ws(
        ",", *(F.when(~_column_matches(name), name) for name in value_cols)
    )
    left, right = (_encode_key_repeats(key[0], df, value_cols) for df in (left, right))
    return _mismatched_pairs(left, right, key).select(
        *columns(key),
        _one_sided_status().otherwise("changed").alias("status"),
        *_ids(),
        F.when(_one_sided_status().isNull(), changed_cols).alias("changed_columns"),
    )


def changed_keys_with_tolerance(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tolerances: Mapping[str, Tolerance],
) -> DataFrame:
    """Classify mismatched keys as ``left_only``, ``right_only``, ``close`` or ``different``.

    A key is close if every column that differs has a tolerance and stays within it.
    """

    def is_within_tolerance(name: str) -> Column:
        if name not in tolerances:
            return _column_matches(name)
        abs_diff = F.abs(F.col(LEFT)[name] - F.col(RIGHT)[name])
        return _column_matches(name) | (
            abs_diff <= _tolerance_literal(tolerances[name])
        )

    is_close = all_of(
        is_within_tolerance(name) for name in _non_key_columns(left, right, key)
    )
    status = _one_sided_status().when(is_close, "close").otherwise("different")
    return _mismatched_pairs(left, right, key).select(
        *columns(key), status.alias("status"), *_ids()
    )


def column_mismatches(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count one-sided nulls and unequal values per column, over keys present in both tables."""

    def count_mismatches(name: str) -> Column:
        left_value = F.col(LEFT)[name]
        right_value = F.col(RIGHT)[name]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("pairs"),
            F.count_if(left_value.isNull() & right_value.isNotNull()).alias(
                "null_on_left"
            ),
            F.count_if(left_value.isNotNull() & right_value.isNull()).alias(
                "null_on_right"
            ),
            F.count_if(left_value != right_value).alias("unequal"),
        )

    mismatch_counts = F.array(
        *map(count_mismatches, _non_key_columns(left, right, key))
    )
    pairs = pair_by_key(left, right, key).filter(all_not_null(SIDES))
    return pairs.agg(mismatch_counts.alias("tallies")).select(F.inline("tallies"))


def has_key_violations(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key has nulls or duplicates. Only key columns are read and shuffled."""
    counts = df.groupBy(*columns(key)).agg(F.count("*").alias("_rows"))
    return not counts.filter((F.col("_rows") > 1) | ~all_not_null(key)).isEmpty()


def validate_key(df: DataFrame, key: Sequence[str], table_label: str) -> None:
    """Raise `KeyViolation`, naming ``table_label``, if any key has nulls or duplicates."""
    if has_key_violations(df, key):
        raise KeyViolation(key, key_violations(df, key), table_label)


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each ``null_key`` or ``repeated_key`` with its row and distinct version counts."""
    versions = df.groupBy(*columns(df.columns)).agg(F.count("*").alias("_copies"))
    key_stats = versions.groupBy(*columns(key)).agg(
        F.when(all_not_null(key), "repeated_key")
        .otherwise("null_key")
        .alias("problem"),
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("versions"),
    )
    return key_stats.filter((F.col("row_count") > 1) | ~all_not_null(key))


def _last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorting lowest.

    For a stored table, ties are broken in favour of the row read last.
    """
    descending = [col.desc() for col in columns([*order_by, "_part"])]
    indexed = df.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_read"),
        "*",
    )
    # Each task breaks ties in the local sort it needs anyway, so _read is never shuffled.
    presorted = indexed.sortWithinPartitions(
        *columns(key), *descending, F.desc("_read")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*columns(key)).orderBy(*descending)
    )
    return (
        presorted.withColumn("_place", row_number)
        .filter("_place = 1")
        .select(*columns(df.columns))
    )


def _encode_key_repeats(
    key_col: str, df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Replace strings equal to the key column with a short placeholder.

    These are common: one level of every unit repeats its code. The key value and the placeholder
    are swapped, which preserves equality exactly within a key. Use the result only for comparison.
    """
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    if key_col not in string_cols:
        return df

    def encode(text: Column) -> Column:
        return (
            F.when(text == column(key_col), _KEY_PLACEHOLDER)
            .when(text == _KEY_PLACEHOLDER, column(key_col))
            .otherwise(text)
        )

    return df.withColumns(
        {name: encode(column(name)) for name in value_cols if name in string_cols}
    )


def _non_key_columns(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> list[str]:
    return [name for name in common_columns(left, right) if name not in key]


def _mismatched_pairs(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    all_match = all_of(map(_column_matches, _non_key_columns(left, right, key)))
    return pair_by_key(left, right, key).filter(~(all_not_null(SIDES) & all_match))


def _column_matches(name: str) -> Column:
    return F.col(LEFT)[name].eqNullSafe(F.col(RIGHT)[name])


def _one_sided_status() -> Column:
    return F.when(F.col(RIGHT).isNull(), "left_only").when(
        F.col(LEFT).isNull(), "right_only"
    )


def _ids() -> list[Column]:
    return [F.col(side)[SURROGATE_KEY].alias(f"{side}_id") for side in SIDES]


def _tolerance_literal(tolerance: Tolerance) -> Column:
    if isinstance(tolerance, timedelta):
        return F.expr("INTERVAL '0.000001' SECOND") * (
            tolerance // timedelta(microseconds=1)
        )
    return F.lit(tolerance)
