"""Predict a unit's category from its depth and name suffix.

Place names in the same category tend to share a suffix. The model counts categories by depth and
suffix. A prediction sums the votes of three features: the full suffix, a shorter suffix and the
depth alone. Counts are additive, so a single pass over the rows yields both the full model and
every leave-one-fold-out model. The model is a DataFrame with no size limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import Refusal
from evenkeel.functions.units import unit_code, unit_depth
from evenkeel.operators.skew import lookup_join
from evenkeel.register import SURROGATE_KEY
from evenkeel.sources.scratch import Snapshot

_NUM_FOLDS = 5
# Lengths of the name suffixes used as features. Length 0 gives a depth-only feature.
_SUFFIX_LENGTHS = (0, 2, 4)
# A feature's votes are its category proportions, smoothed by adding this to the denominator.
_SMOOTHING = 5
# The columns that fully determine a prediction.
_CASE_COLUMNS = ["depth", "ending", "fold"]


def category_codes(categories: DataFrame) -> list[str]:
    """Return the sorted, distinct category codes, which are the model's classes."""
    [codes] = categories.agg(F.sort_array(F.collect_set("category"))).first()
    if not codes:
        raise Refusal("there must be at least one category")
    return codes


def fit_model(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Fit the model by counting ``rows`` per ``depth``, ``ending``, ``fold`` and ``category``."""
    labelled = _extract_features(df.filter(F.col("category").isin(*codes)))
    return labelled.groupBy(*_CASE_COLUMNS, "category").agg(F.count("*").alias("rows"))


def classify(
    df: DataFrame,
    model: DataFrame,
    codes: Sequence[str],
    *,
    learned_from_rows: bool = False
) -> DataFrame:
    """Return each row's id, ``known_category`` (null if invalid) and ``predicted`` category.

    Set ``learned_from_rows`` if the model was trained on ``df`` to get out-of-fold predictions.
    Rows with the same unit code always belong to the same fold.
    """
    features = _extract_features(df)
    join_keys = ["depth", "cue"]
    if learned_from_rows:
        other_folds = F.array_remove(F.lit(list(range(_NUM_FOLDS))), F.col("fold"))
        model = model.withColumn("fold", F.explode(other_folds))
        join_keys = [*join_keys, "fold"]
    vote_totals = (
        F.struct(
            F.coalesce(F.sum(F.col("votes")[i]), F.lit(0)),
            F.lit(code).alias("category"),
        )
        for i, code in enumerate(codes)
    )
    # Score the few distinct feature combinations first, so the full input needs only one join.
    distinct_features = _with_suffix_features(
        features.select(*_CASE_COLUMNS).distinct()
    )
    predictions = (
        lookup_join(
            distinct_features,
            _compute_votes(model, join_keys, codes),
            join_keys,
            "left",
            probe=_with_suffix_features(model),
        )
        .groupBy(*_CASE_COLUMNS)
        .agg(F.array_max(F.array(*vote_totals))["category"].alias("predicted"))
    )
    known_category = F.when(F.col("category").isin(*codes), F.col("category"))
    classified = lookup_join(
        features, Snapshot(predictions).rows, _CASE_COLUMNS, "left"
    )
    return classified.select(
        SURROGATE_KEY, known_category.alias("known_category"), "predicted"
    )


def _extract_features(df: DataFrame) -> DataFrame:
    suffix = F.right(F.trim("object_name"), F.lit(max(_SUFFIX_LENGTHS)))
    return df.select(
        SURROGATE_KEY,
        "category",
        unit_depth().alias("depth"),
        F.coalesce(F.lower(suffix), F.lit("")).alias("ending"),
        F.pmod(F.hash(unit_code()), F.lit(_NUM_FOLDS)).alias("fold"),
    )


def _with_suffix_features(df: DataFrame) -> DataFrame:
    suffixes = F.array(
        *(F.right("ending", F.lit(length)) for length in _SUFFIX_LENGTHS)
    )
    return df.withColumn("cue", F.explode(F.array_distinct(suffixes)))


def _compute_votes(
    model: DataFrame, group_cols: Sequence[str], codes: Sequence[str]
) -> DataFrame:
    """Return each feature's ``votes`` for the categories, in the order of ``codes``."""
    proportions = (
        F.sum(F.when(F.col("category") == code, F.col("rows")))
        / (F.sum("rows") + _SMOOTHING)
        for code in codes
    )
    # Fixed-point sums don't depend on the order of addition, so tie-breaking is deterministic.
    votes = F.array(*(F.floor(proportion * 10**6) for proportion in proportions))
    return _with_suffix_features(model).groupBy(*group_cols).agg(votes.alias("votes"))
