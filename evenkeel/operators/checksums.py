"""Checksums that identify matching parts of two tables, so that a comparison can skip those rows.

Checksums are computed independently for each table. Using them is opt-in: the comparisons in
`evenkeel.operators.compare` never apply them automatically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_all
from evenkeel.functions.rows import all_of, columns, as_struct, row_digest, row_hash
from evenkeel.operators.schemas import common_columns
from evenkeel.operators.skew import lookup_join
from evenkeel.settings import get_broadcast_threshold
from evenkeel.sources.scratch import Snapshot

# Buckets are flagged in a bitmap of 64-bit words. This is the size in Spark of a word and its index.
_BYTES_PER_WORD = 24
# A broadcast size that is safe on any cluster, regardless of the auto-broadcast threshold.
_SMALL_BROADCAST = 2**20


def fingerprints(df: DataFrame, group: str, column_names: Sequence[str]) -> DataFrame:
    """Return each group's ``distinct_rows`` count and a ``fingerprint`` of those rows.

    The fingerprint is the XOR of 240 bits of each row's SHA-256. XOR is order-independent, so a
    large group doesn't have to be sorted or collected in a single task.
    """
    deduplicated = df.select(*columns(dict.fromkeys([group, *column_names]))).distinct()
    digests = deduplicated.select(group, row_digest(column_names).alias("_digest"))
    chunks = (
        F.conv(F.substring("_digest", 1 + 15 * i, 15), 16, 10).cast("long")
        for i in range(4)
    )
    return digests.groupBy(group).agg(
        F.count("*").alias("distinct_rows"),
        F.format_string("%015x" * 4, *map(F.bit_xor, chunks)).alias("fingerprint"),
    )


def in_changed_groups(
    left: DataFrame, right: DataFrame, stored_fingerprints: DataFrame, group: str
) -> list[DataFrame]:
    """Return both tables, excluding groups whose stored fingerprint is the same on both sides."""
    group_key = as_struct([group]).alias("_group")
    side_counts = stored_fingerprints.groupBy(group_key, "fingerprint").agg(
        F.count_distinct("side").alias("sides")
    )
    matching_groups = side_counts.filter("sides = 2").select("_group")
    return [
        lookup_join(
            df.select("*", group_key), matching_groups, ["_group"], "anti"
        ).drop("_group")
        for df in (left, right)
    ]


def in_unequal_buckets(
    left: DataFrame, right: DataFrame, by: Sequence[str] = (), rows_per_bucket: int = 32
) -> list[DataFrame]:
    """Return both tables, excluding hash buckets whose row hash sums match on both sides.

    Rows are bucketed on the ``by`` columns, or on all compared columns by default. This pays off
    when nearly all rows, or most ``by`` groups, match: at the cost of an extra scan, only the sums
    and mismatched buckets are shuffled. The bucket count grows with the row count, capped so that
    one bit per bucket can be broadcast. A mismatch goes undetected with probability about 2^-64.
    """
    column_names = common_columns(left, right)
    max_words = (
        max(get_broadcast_threshold(left.sparkSession), _SMALL_BROADCAST)
        // _BYTES_PER_WORD
    )
    combined = union_all(
        df.select(*columns(column_names), F.lit(sign).alias("_sign"))
        for df, sign in ((left, 1), (right, -1))
    )
    num_buckets = min(combined.count() // rows_per_bucket + 1, 64 * max_words)
    bucket = F.pmod(F.xxhash64(*columns(by or column_names)), F.lit(num_buckets)).alias(
        "_bucket"
    )
    # Summing 32-bit halves allows for billions of rows. Overflow gives null, treated as a mismatch.
    hash_halves = F.shiftright(row_hash(column_names), 32), row_hash(
        column_names
    ).bitwiseAND(2**32 - 1)
    sums_match = all_of(
        F.try_sum(half * F.col("_sign")).eqNullSafe(0) for half in hash_halves
    )
    mismatched = (
        combined.groupBy(bucket)
        .agg(sums_match.alias("balanced"))
        .filter("not balanced")
    )
    word_index = F.shiftright("_bucket", 6)
    bit_mask = F.expr("shiftleft(1L, int(_bucket % 64))")
    bitmap = Snapshot(
        mismatched.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    ).rows
    is_flagged = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return [
        df.select("*", bucket)
        .join(F.broadcast(bitmap), is_flagged, "semi")
        .drop("_bucket")
        for df in (left, right)
    ]
