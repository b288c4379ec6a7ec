"""Theta sketches, Bloom filters and approximate quantiles, computed independently per database.

Use them to compare two tables when transferring either table's rows would be too expensive. Except
for the quantiles, results don't depend on ids or row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.rows import all_of, columns, when_side, row_hash
from evenkeel.operators.schemas import value_columns
from evenkeel.operators.skew import lookup_join
from evenkeel.register import SIDES

# A theta sketch keeps the 2^13 lowest row hashes (at most 64 KiB). It is exact below that many rows
# and has a standard error of 1.1% above.
_SKETCH_BITS = 13

# A Bloom filter block has four 64-bit words, and a row sets two bits in each. At twelve rows per
# block, the false positive rate is about 0.03%.
_WORD_COLUMNS = [f"word_{i}" for i in range(4)]
_ROWS_PER_BLOCK = 12


def size_sketches(df: DataFrame, group: str) -> DataFrame:
    """Build a bounded-size theta ``sketch`` per group for estimating distinct row counts."""
    sketch = F.theta_sketch_agg(row_hash(value_columns(df)), _SKETCH_BITS)
    return df.groupBy(group).agg(sketch.alias("sketch"))


def estimate_distinct_counts(sketches: DataFrame, group: str) -> DataFrame:
    """Estimate distinct rows per group, for each side and their union, from their `size_sketches`."""

    def estimate_distinct(sketch: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, _SKETCH_BITS))

    return sketches.groupBy(group).agg(
        *(
            estimate_distinct(when_side(side, "sketch")).alias(f"{side}_distinct")
            for side in SIDES
        ),
        estimate_distinct(F.col("sketch")).alias("union_distinct"),
    )


def build_bloom_filter(df: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter as a DataFrame, using about three bytes per input row.

    Returns one row per ``block``, with the total block count in ``blocks``. Because the filter is
    a DataFrame, it is built and probed in parallel and has no size limit.
    """
    num_blocks = df.count() // _ROWS_PER_BLOCK + 1
    word_aggs = (
        F.bit_or(_word_bitmask(i)).alias(name) for i, name in enumerate(_WORD_COLUMNS)
    )
    blocks = (
        _with_block(df, num_blocks)
        .groupBy(F.col("_block").alias("block"))
        .agg(*word_aggs)
    )
    return blocks.withColumn("blocks", F.lit(num_blocks).cast("long"))


def filter_definitely_absent(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the distinct rows that are definitely absent from a `build_bloom_filter` result.

    The filter has no false negatives, so rows it was built from are never returned.
    """
    first_block = bloom_filter.select("blocks").first()
    blocks = bloom_filter.select(
        F.col("block").alias("_block"), F.array(*_WORD_COLUMNS).alias("_words")
    )
    hashed = _with_block(df, first_block.blocks if first_block else 1)
    probed = lookup_join(hashed, blocks, ["_block"], "left")
    all_bits_set = all_of(
        F.col("_words")[i].bitwiseAND(_word_bitmask(i)).eqNullSafe(_word_bitmask(i))
        for i in range(len(_WORD_COLUMNS))
    )
    return probed.filter(~all_bits_set).select(*columns(value_columns(df))).distinct()


def _with_block(df: DataFrame, num_blocks: int) -> DataFrame:
    hashed = df.withColumn("_hash", row_hash(value_columns(df)))
    return hashed.withColumn("_block", F.pmod(F.xxhash64("_hash"), F.lit(num_blocks)))


def _word_bitmask(word_index: int) -> Column:
    """Return the mask of a row's two bits in one word of its block. Six hash bits select each bit."""
    first_bit, second_bit = (
        f"shiftleft(1L, int(_hash >> {12 * word_index + shift} & 63))"
        for shift in (0, 6)
    )
    return F.expr(f"{first_bit} | {second_bit}")


def quantiles(
    df: DataFrame,
    numeric_cols: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute an ``estimate`` and the exact ``value_count`` per numeric column and percentile.

    The estimate is a value from the column whose rank is off by at most ``rank_error`` times the
    count. Nulls and NaN are ignored. All columns are summarised in a single scan.
    """
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarise_column(name: str) -> Column:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, probabilities, round(1 / rank_error)).alias(
                "estimates"
            ),
        )

    summaries = df.agg(
        F.array(*map(summarise_column, numeric_cols)).alias("all")
    ).select(F.inline("all"))
    return summaries.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("n", "percent")
    ).select(
        "column_name",
        "percent",
        "value_count",
        F.get("estimates", "n").alias("estimate"),
    )
