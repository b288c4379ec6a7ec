import pytest
from pyspark.sql import functions as F

from evenkeel.frames import create_small_df
from evenkeel.operators.hierarchy import resolve_versions_by_vote
from evenkeel.queries import units
from evenkeel.settings import HOT_KEY_ROWS_CONF
from tests.support import (
    CODES_SCHEMA,
    bag,
    get_executed_plan,
    session_settings,
    spark_work,
)


def version(code, name, region="r"):
    return region, code, None, None, None, "V", name


def make_register_df(spark, versions):
    """Build a synthetic register DataFrame with duplicate or null IDs."""
    rows = [(n % 2 or None, *row) for n, row in enumerate(versions)]
    return create_small_df(spark, rows, f"id long, {CODES_SCHEMA}")


def test_vote_count_and_version_selection_share_one_shuffle(spark, given_dir):
    assert (
        get_executed_plan(units.majority_version(spark, given_dir)).count("Exchange")
        == 1
    )


def test_vote_ignores_ids_and_duplicates_and_breaks_ties_by_table_order(
    spark, either_size
):
    no_code_row = version(None, "Nowhere", region=None)
    tables = [
        [
            *[version("a", "Old")] * 9,
            version("b", "Z"),
            version("c", ""),
            version("c", None),
        ],
        [version("a", "New"), version("b", "A"), no_code_row, version("", "Blank")],
        [
            version("a", "New"),
            version("a", "New", region=None),
            version(None, "Region"),
            no_code_row,
        ],
    ]
    assert bag(
        resolve_versions_by_vote([make_register_df(spark, rows) for rows in tables])
    ) == bag(
        [
            ("a", *version("a", "New"), 2, 3),
            ("b", *version("b", "Z"), 1, 2),
            ("c", *version("c", None), 1, 2),
            ("", *version("", "Blank"), 1, 1),
            ("r", *version(None, "Region"), 1, 1),
        ]
    )


@pytest.mark.parametrize("copies", [0, 1, 9])
def test_empty_tables_contribute_no_votes(spark, either_size, copies):
    tables = [
        make_register_df(spark, rows)
        for rows in ([], [version("a", "Only")] * copies, [])
    ]
    assert bag(resolve_versions_by_vote(tables)) == bag(
        [("a", *version("a", "Only"), 1, 1)][:copies]
    )


def test_hot_key_rows_are_deduplicated_before_shuffle(spark):
    code_col = F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).otherwise(
        "hot"
    )
    template_df = make_register_df(spark, [version("hot", "Name")]).drop("id")
    skewed_df = (
        spark.range(50_000).crossJoin(template_df).withColumn("second_level", code_col)
    )
    with (
        session_settings(spark, {HOT_KEY_ROWS_CONF: "1000"}),
        spark_work(spark) as metrics,
    ):
        actual = bag(resolve_versions_by_vote([skewed_df, skewed_df]))
    assert actual.total() == 501 and actual["hot", *version("hot", "Name"), 2, 1] == 1
    assert metrics["shuffled"] < 5000
