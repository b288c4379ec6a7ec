"""An exact string similarity join with an edit distance threshold.

If a string is split into k + 1 segments, k edits leave one segment intact near its original
position. Strings therefore only need comparing within buckets that share a segment (Li et al.,
"Pass-Join", 2011). Frequent segments, such as common place name suffixes, produce oversized
buckets. In those, the shared segment is removed and the remainders are split and bucketed again
until every bucket is small. No candidate is dropped, and no large group is fully cross joined.

Splitting multiplies the rows to shuffle: for two edits, a left string goes to 3 buckets and a right
one to up to 19. Each group therefore starts as one bucket and is split only if it is oversized.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_sides, union_all
from evenkeel.functions.rows import columns, all_not_null
from evenkeel.operators.schemas import common_columns
from evenkeel.operators.skew import lookup_join, many_to_many_join
from evenkeel.register import LEFT, SURROGATE_KEY
from evenkeel.sources.scratch import Snapshot

PAIRS_PER_BUCKET = 4096


def find_near_matches(
    left: DataFrame,
    right: DataFrame,
    group: str,
    text_col: str,
    max_edits: int = 2,
    pairs_per_bucket: int = PAIRS_PER_BUCKET,
) -> DataFrame:
    """Fuzzy match left-only rows to right-only rows on ``text_col`` within each ``group``.

    Duplicate rows are represented by their smallest id. Returns ``left_id``, ``right_id`` and the
    edit ``distance`` in code points. ``pairs_per_bucket`` trades passes for comparisons and doesn't
    change the result.
    """
    is_left = F.col("side") == LEFT
    unmatched = (
        union_sides(left, right)
        .filter(all_not_null([group, text_col]))
        .groupBy(*columns(common_columns(left, right)))
        .agg(
            F.min(SURROGATE_KEY).alias("_id"),
            F.bool_and(is_left).alias("_only_left"),
            F.bool_or(is_left).alias("_any_left"),
        )
        .filter(F.col("_only_left") == F.col("_any_left"))
        .select("_only_left", group, text_col, "_id")
    )
    rows = Snapshot(unmatched.toDF("is_left", "group", "text", "id")).rows
    pairs = find_similar_texts(rows.drop("id"), max_edits, pairs_per_bucket)
    for side, condition in (("left", F.col("is_left")), ("right", ~F.col("is_left"))):
        ids = (
            rows.filter(condition)
            .drop("is_left")
            .toDF("group", f"{side}_text", f"{side}_id")
        )
        pairs = many_to_many_join(Snapshot(pairs).rows, ids, ["group", f"{side}_text"])
    return pairs.select("left_id", "right_id", "distance")


def find_similar_texts(
    texts: DataFrame, max_edits: int, pairs_per_bucket: int
) -> DataFrame:
    """Find all left and right strings in the same group that are at most ``max_edits`` apart.

    Takes ``is_left``, ``group`` and ``text`` columns. Returns ``group``, ``left_text``,
    ``right_text`` and ``distance``, one row per pair. The input may contain duplicates: oversized
    groups are deduplicated before they are split.
    """
    bucketed = _bucket_by_group(texts)
    candidates = []
    for split_depth in count():
        oversized = Snapshot(
            _find_oversized_buckets(bucketed, max_edits, pairs_per_bucket),
            to_cut=F.count_if("cut_again"),
        )
        if oversized.count == 0:
            left, right = _split_sides(bucketed)
            # Spark underestimates exploded rows, and might otherwise broadcast a large side.
            candidates.append(left.hint("merge").join(right, ["bucket", "group"]))
            break
        flagged = Snapshot(
            lookup_join(bucketed, oversized.rows, ["bucket"], "left")
        ).rows
        to_join = flagged.filter(~F.col("cut_again").eqNullSafe(True))
        candidates.append(
            many_to_many_join(*_split_sides(to_join), ["bucket", "group"])
        )
        if oversized.totals["to_cut"] == 0:
            break
        to_split = flagged.filter("cut_again").drop("cut_again")
        if split_depth:
            to_split = _strip_common_affixes(to_split)
        else:
            # A whole group rarely shares a prefix or suffix, so checking isn't worth a shuffle.
            to_split = _bucket_by_group(to_split.select(*texts.columns).distinct())
        bucketed = _bucket_by_segment(to_split, max_edits)

    distance = F.levenshtein("left_text", "right_text", max_edits).alias("distance")
    scored = union_all(candidates).select("group", "left_text", "right_text", distance)
    return scored.filter(F.col("distance") >= 0).distinct()


def _bucket_by_group(texts: DataFrame) -> DataFrame:
    """Assign each unsplit string to its group's initial bucket."""
    return texts.withColumns(
        {
            "bucket": F.xxhash64("group"),
            "rest": F.col("text"),
            "extra": F.lit(None).cast("int"),
        }
    )


def _bucket_by_segment(bucketed: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into one sub-bucket per segment of ``rest``, removing that segment.

    A left string is split evenly. A right string emits every substring that could match a segment
    of a left string ``extra`` characters shorter. At least one intact segment has no more edits
    than segments before it, and likewise after it, which bounds how far it can have shifted.
    """
    num_segments = max_edits + 1

    def build_segment_specs(max_shift: int) -> Column:
        structs = (
            f"named_struct('longer', {length_diff}, 'piece', {index}, 'shift', {shift})"
            for length_diff in range(-max_shift, max_shift + 1)
            for index in range(num_segments)
            for shift in range(-max_shift, max_shift + 1)
            if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
        )
        return F.expr(f"array({', '.join(structs)})")

    left_length = F.length("rest") - F.col("longer")
    start, end = (
        (left_length * (F.col("piece") + offset) / num_segments).cast("int")
        + F.col("shift")
        for offset in (0, 1)
    )
    specs = F.when(F.col("is_left"), build_segment_specs(0)).otherwise(
        build_segment_specs(max_edits)
    )
    valid_segments = bucketed.select("*", F.inline(specs)).filter(
        (F.coalesce("extra", "longer") == F.col("longer"))
        & (left_length >= 0)
        & (start >= 0)
        & (end <= F.length("rest"))
    )
    segment = F.substring("rest", start + 1, end - start)
    return valid_segments.select(
        "is_left",
        "group",
        "text",
        F.xxhash64("bucket", left_length, "piece", segment).alias("bucket"),
        F.overlay("rest", F.lit(""), start + 1, end - start).alias("rest"),
        F.col("longer").alias("extra"),
    )


def _find_oversized_buckets(
    bucketed: DataFrame, max_edits: int, pairs_per_bucket: int
) -> DataFrame:
    """Return buckets too large to cross join in one task, flagging those to split again.

    Splitting helps only if both sides are present and the remainders are longer than ``max_edits``.
    """
    sizes = bucketed.groupBy("bucket").agg(
        F.count_if("is_left").alias("lefts"),
        F.count_if(~F.col("is_left")).alias("rights"),
        F.max(F.length("rest") - F.coalesce("extra", F.lit(0))).alias("left_length"),
    )
    should_split = (F.least("lefts", "rights") > 0) & (F.col("left_length") > max_edits)
    pair_count = (F.col("lefts") + 1.0) * (F.col("rights") + 1.0)
    return sizes.filter(pair_count > pairs_per_bucket).select(
        "bucket", should_split.alias("cut_again")
    )


def _strip_common_affixes(bucketed: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, which preserves edit distances.

    Long strings that differ in one place are reduced to the differing part in a single pass.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (F.split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        first_mismatch = F.array_position(
            F.zip_with(min_chars, max_chars, F.equal_null), False
        )
        return F.when(first_mismatch > 0, first_mismatch - 1).otherwise(
            F.min(F.length(text))
        )

    affix_lengths = bucketed.groupBy("bucket").agg(
        common_prefix_length(F.col("rest")).cast("int").alias("head"),
        common_prefix_length(F.reverse("rest")).cast("int").alias("tail"),
        F.min(F.length("rest")).alias("shortest"),
    )
    strip_length = F.least(F.col("head") + F.col("tail"), F.col("shortest"))
    remainder = F.substring("rest", F.col("head") + 1, F.length("rest") - strip_length)
    trimmed = lookup_join(bucketed, affix_lengths, ["bucket"]).withColumn(
        "rest", remainder
    )
    return Snapshot(trimmed.select(*bucketed.columns).distinct()).rows


def _split_sides(bucketed: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = bucketed.filter("is_left")
    right = bucketed.filter(~F.col("is_left"))
    return (
        left.select("group", "bucket", F.col("text").alias("left_text")),
        right.select("group", "bucket", F.col("text").alias("right_text")),
    )
