"""Skew-resistant joins and row numbering for data with hot keys.

Aggregations don't need this, because Spark partially aggregates before the shuffle. Its adaptive
(AQE) skew handling doesn't apply to windows, or to a join that reuses an aggregate's shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.frames import estimate_size_bytes, unique_column_name
from evenkeel.functions.rows import all_of, column, columns, as_struct, row_hash
from evenkeel.settings import (
    get_broadcast_threshold,
    get_salt_bucket_count,
    get_hot_key_threshold,
    get_parallelism,
)
from evenkeel.sources.scratch import Snapshot

# A key needs splitting once it reaches this fraction of the average row count per task.
_TASK_SHARE = 1 / 8
# Expected number of sampled rows for a key at the hot key threshold. Sets the sampling fraction.
_HOT_KEY_SAMPLE_HITS = 200
# Size of a Spark row that holds a single 64-bit value.
_BYTES_PER_HASH = 16
# A key sets one bit in each word of one Bloom filter block. A block is stored as a row, with its id.
_WORDS_PER_BLOCK = 8
_BYTES_PER_BLOCK = _BYTES_PER_HASH + 8 * _WORDS_PER_BLOCK


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' planned size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def prefilter_by_keys(
    df: DataFrame, keys: Snapshot, on: Sequence[str], key_filter: Column | None = None
) -> DataFrame:
    """Drop rows of a large table that have no match in ``keys`` on the ``on`` columns, at scan time.

    Broadcasts the key hashes if they fit, and otherwise falls back to `split_by_key_membership`.
    Both allow false positives, so an exact comparison must follow, which then has little to
    shuffle. ``key_filter`` restricts the keys to a subset of the snapshot.
    """
    keys_df = keys.rows if key_filter is None else keys.rows.filter(key_filter)
    # Cast the keys to the table's types, because a value's hash depends on its type.
    key_schema = df.select(*columns(on)).schema
    cast_keys = keys_df.select(
        *(column(f.name).try_cast(f.dataType) for f in key_schema)
    ).toDF(*on)
    if keys.count * _BYTES_PER_HASH > get_broadcast_threshold(df.sparkSession):
        return split_by_key_membership(df, cast_keys, on)[0]
    key_hashes = F.broadcast(cast_keys.select(row_hash(on).alias("_wanted")))
    return df.join(key_hashes, row_hash(on) == F.col("_wanted"), "semi")


def split_by_key_membership(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible key matches and definite non-matches, without shuffling it.

    The ``on`` columns must have the same types in both DataFrames. The keys are broadcast as a Bloom
    filter sized to ``spark.sql.autoBroadcastJoinThreshold``. At the default 10 MB, seven million keys
    give a false positive rate of about 1%, which rises with more keys. If the threshold is too small
    for a filter, all rows are returned as possible matches.
    """
    num_blocks = get_broadcast_threshold(df.sparkSession) // _BYTES_PER_BLOCK
    if num_blocks < 1:
        return df, df.limit(0)
    hash_col = unique_column_name("_hash", df)
    block_col = unique_column_name("_block", df)
    block_id = F.pmod(F.xxhash64(hash_col), F.lit(num_blocks))
    bitmasks = {
        unique_column_name(f"_word_{i}", df): F.expr(
            f"shiftleft(1L, int(({hash_col} >> {6 * i}) & 63))"
        )
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (F.bit_or(mask).alias(word_col) for word_col, mask in bitmasks.items())
    bloom_filter = (
        keys.select(row_hash(on).alias(hash_col))
        .groupBy(block_id.alias(block_col))
        .agg(*word_aggs)
    )
    hashed = df.select("*", row_hash(on).alias(hash_col))
    probed = hashed.join(
        F.broadcast(bloom_filter), block_id == F.col(block_col), "left"
    )
    all_bits_set = all_of(
        F.col(word_col).bitwiseAND(mask) != 0 for word_col, mask in bitmasks.items()
    )
    might_match = F.coalesce(all_bits_set, F.lit(False))
    input_cols = columns(df.columns)
    return probed.filter(might_match).select(*input_cols), probed.filter(
        ~might_match
    ).select(*input_cols)


def hot_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching keys too frequent for one task, or None if there are none.

    Hot keys are detected by sampling and affect only partitioning, never the result. Every key above
    both the session's threshold and an eighth of the average rows per task is included. There are at
    most eight such keys per task, so their number scales with cluster size rather than data size.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = F.xxhash64(*columns(key))
    counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("key_hash")).count()
    frequent_keys = counts.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_keys = frequent_keys.take(
        math.ceil(get_parallelism(df.sparkSession) / _TASK_SHARE)
    )
    hashes = [row.key_hash for row in hot_keys]
    return key_hash.isin(hashes) if hashes else None


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a DataFrame with possibly skewed keys to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. A lookup within the broadcast threshold
    uses a regular join. Otherwise each hot key is salted across all tasks and its lookup rows are
    replicated to match. Detecting hot keys takes an extra scan of ``df``; if that is expensive,
    pass a cheaper DataFrame with the same hot keys as ``probe``.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, list(on), how)
    is_hot = hot_key_condition(df if probe is None else probe, on)
    if is_hot is None:
        return df.join(lookup, list(on), how)
    df, lookup = _salt_hot_keys(df, lookup, is_hot, "_salt")
    return df.join(lookup, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames, either or both of which may have hot keys."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(on))
    is_hot_left = hot_key_condition(left, on)
    is_hot_right = hot_key_condition(right, on)
    salt_cols = []
    if is_hot_left is not None:
        left, right = _salt_hot_keys(left, right, is_hot_left, "_left_salt")
        salt_cols.append("_left_salt")
    if is_hot_right is not None:
        right, left = _salt_hot_keys(right, left, is_hot_right, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, is_hot: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``skewed_df`` and replicate those of ``other_df`` for every salt.

    The salt is deterministic: it depends on a row's values and partition id, not on row order, so a
    retried task sends every row to the same shuffle partition.
    """
    num_buckets = get_salt_bucket_count(skewed_df.sparkSession)
    row_salt = F.pmod(
        F.hash(F.spark_partition_id(), *columns(skewed_df.columns)), F.lit(num_buckets)
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    return (
        skewed_df.withColumn(salt_col, F.when(is_hot, row_salt).otherwise(0)),
        other_df.withColumn(salt_col, F.explode(all_salts)),
    )


def with_row_number_per_side(
    df: DataFrame, group: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each group and ``side``.

    ``order_col`` must be numeric, non-null and unique within a group and side. Hot groups are split
    into ranges of ``order_col``. Each range is numbered independently, then offset by the row count
    of the preceding ranges.
    """
    partition_cols = [*group, "side"]
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*columns(partition_cols)).orderBy(order_col))
        .cast("long")
    )
    is_hot = hot_key_condition(df, group)
    if is_hot is None:
        # Co-locate both sides of a group, so pairing them later needs no second shuffle.
        return df.repartition(*columns(group)).withColumn(output_col, row_number)

    bucketed = _with_range_buckets(df.filter(is_hot), order_col).withColumn(
        "_run", as_struct(partition_cols)
    )
    bucket_sizes = bucketed.groupBy("_run", "_range").agg(F.count("*").alias("_size"))
    running_total = F.sum("_size").over(Window.partitionBy("_run").orderBy("_range"))
    offsets = bucket_sizes.select(
        "_run", "_range", (running_total - F.col("_size")).alias("_offset")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_run", "_range").orderBy(order_col)
    )
    # Pin the partition count: duplicate rows compress so well that AQE would coalesce the ranges.
    repartitioned = bucketed.repartition(
        get_parallelism(df.sparkSession), "_run", "_range"
    )
    hot_rows = repartitioned.join(offsets, ["_run", "_range"]).select(
        *columns(df.columns), (F.col("_offset") + bucket_row_number).alias(output_col)
    )
    return df.filter(~is_hot).withColumn(output_col, row_number).unionByName(hot_rows)


def _with_range_buckets(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_range``, an index of similarly sized quantile buckets that increases with ``order_col``."""
    num_buckets = get_salt_bucket_count(df.sparkSession)
    bounds = df.approxQuantile(
        order_col, [i / num_buckets for i in range(num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted({0.0, *bounds}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range"
    ).transform(df)
    # Cast to int: a join on a floating-point key can't reuse an existing partitioning by that key.
    return bucketed.withColumn("_range", F.col("_range").cast("int"))
