"""Record matching and category prediction, trained on the register and on manual labels."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import category_model, match_model
from evenkeel.queries.workspace import read_tables, write_and_read_back


def learned_row_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each candidate pair of rows describes the same unit."""
    pairs, left, right = read_tables(
        spark, data_dir, "match_labels", "codes_left", "codes_right"
    )
    model, scored_pairs = match_model.fit_and_score(
        match_model.build_pair_features(pairs, left, right)
    )
    write_and_read_back(model, "match_model")
    return scored_pairs.select("pair_id", "left_id", "right_id", "score", "predicted")


def learned_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each left register row's predicted category and, if valid, its current one."""
    df, categories = read_tables(spark, data_dir, "codes_left", "unit_categories")
    category_codes = category_model.category_codes(categories)
    model = write_and_read_back(
        category_model.fit_model(df, category_codes), "category_model"
    )
    return category_model.classify(df, model, category_codes, learned_from_rows=True)
