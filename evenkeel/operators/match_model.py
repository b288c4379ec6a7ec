"""A classifier, trained on manual labels, for whether two differing register rows are the same unit.

Each pair has a few binary comparison features, so one aggregation reduces any number of pairs to a
bounded table of feature patterns and counts. A logistic regression is fitted to that table.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import run_concurrently, create_small_df, union_all
from evenkeel.functions.rows import row_hash
from evenkeel.functions.text import normalize_text
from evenkeel.functions.units import parent_code, unit_code, unit_depth
from evenkeel.operators.skew import lookup_join
from evenkeel.register import (
    CODE_COLUMNS,
    DISTRICT,
    LEFT,
    LEVELS,
    REGION,
    RIGHT,
    SURROGATE_KEY,
)
from evenkeel.sources.scratch import Snapshot

_NUM_FOLDS = 5
_REG_PARAM = 0.003


def build_pair_features(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return pairs whose ``left_id`` and ``right_id`` exist, adding ``features`` and ``fold``.

    Both columns depend only on the two rows' values, so identical pairs share a fold.
    """
    attributes = F.struct(
        unit_code().alias("code"),
        parent_code().alias("parent"),
        unit_depth().alias("depth"),
        *LEVELS,
        F.upper("category").alias("category"),
        normalize_text(F.col("object_name")).alias("name"),
        row_hash(CODE_COLUMNS).alias("hash"),
    )
    joined = pairs
    for side, df in ((LEFT, left), (RIGHT, right)):
        by_id = df.select(F.col(SURROGATE_KEY).alias(f"{side}_id"), *CODE_COLUMNS)
        matched = lookup_join(joined, by_id, [f"{side}_id"], probe=pairs)
        joined = matched.select(*joined.columns, attributes.alias(side))
    features = F.array(
        *(
            F.when(condition, 1.0).otherwise(0.0)
            for condition in _feature_expressions().values()
        )
    )
    fold = F.pmod(F.hash("left.hash", "right.hash"), F.lit(_NUM_FOLDS))
    return joined.select(*pairs.columns, features.alias("features"), fold.alias("fold"))


def _feature_expressions() -> dict[str, Column]:
    left, right = F.col(LEFT), F.col(RIGHT)

    def matches(field: str) -> Column:
        return left[field] == right[field]

    # A level that is null on either side counts as neither a match nor a mismatch.
    mismatch_depths = (
        F.when(~matches(level), depth) for depth, level in enumerate(LEVELS, 1)
    )
    first_mismatch = F.coalesce(*mismatch_depths, F.lit(len(LEVELS) + 1))
    max_depth = F.greatest(left["depth"], right["depth"])
    close_name = F.levenshtein(left["name"], right["name"], 2) >= 0
    return {
        "same_code": matches("code"),
        "same_parent": matches("parent"),
        "same_district": matches(DISTRICT),
        "same_region": matches(REGION),
        "same_depth": matches("depth"),
        "same_category": matches("category"),
        "same_name": matches("name"),
        "close_name": close_name,
        "close_name_under_same_parent": close_name & matches("parent"),
        "close_name_under_fitting_ancestors": close_name
        & (first_mismatch >= max_depth),
        "fitting_codes": first_mismatch > max_depth,
        "name_missing": left["name"].isNull() | right["name"].isNull(),
    }


def fit_and_score(pair_features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train a match model and return it with out-of-fold scores for every pair.

    Takes the output of `build_pair_features` with a ``same_unit`` label column. The model, one
    ``weight`` per ``feature``, is trained on all labels, for `score` to use on new pairs. Each
    input pair is scored by a model trained with that pair's fold held out.
    """
    spark = pair_features.sparkSession
    pair_features = Snapshot(pair_features).rows
    labelled = pair_features.filter(F.col("same_unit").isin(0, 1))
    counts = labelled.groupBy(
        "fold", "features", F.col("same_unit").alias("label")
    ).count()
    # A small pseudocount per class keeps the fit defined when one or both classes are absent.
    zero_features = [0.0] * len(_feature_expressions())
    pseudocounts = create_small_df(
        spark,
        [(-1, zero_features, label, 0.01) for label in (0, 1)],
        "fold int, features array<double>, label int, count double",
    )
    # A single sorted partition makes the floating-point sums in each fit deterministic.
    patterns = (
        union_all([counts, pseudocounts])
        .repartition(1)
        .sortWithinPartitions(*counts.columns)
    )
    with Snapshot(patterns) as snapshot:
        training_sets = (
            snapshot.rows.filter(F.col("fold") != fold)
            for fold in range(_NUM_FOLDS + 1)
        )
        *fold_weights, final_weights = run_concurrently(spark, _fit, training_sets)
    model_rows = zip([*_feature_expressions(), "intercept"], final_weights)
    model = create_small_df(spark, model_rows, "feature string, weight double")
    return model, _score_pairs(pair_features, F.lit(fold_weights)[F.col("fold")])


def score(pair_features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's ``score`` (0 to 1) and ``predicted`` (0 or 1) to `build_pair_features` output."""
    features = [*_feature_expressions(), "intercept"]
    weights = dict(model.select("feature", "weight").take(len(features)))
    return _score_pairs(
        pair_features, F.lit([weights[feature] for feature in features])
    )


def _fit(patterns: DataFrame) -> list[float]:
    """Fit a logistic regression and return its coefficients followed by the intercept."""
    regression = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-4)
    model = regression.fit(patterns.withColumn("features", array_to_vector("features")))
    return [*model.coefficients.toArray().tolist(), model.intercept]


def _score_pairs(pair_features: DataFrame, weights: Column) -> DataFrame:
    num_features = len(_feature_expressions())
    terms = (F.col("weights")[i] * F.col("features")[i] for i in range(num_features))
    probability = 1 / (1 + F.exp(-sum(terms, F.col("weights")[num_features])))
    return (
        pair_features.withColumn("weights", weights)
        .withColumn("score", probability)
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .drop("features", "fold", "weights")
    )
