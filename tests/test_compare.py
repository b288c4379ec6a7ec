from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from evenkeel.errors import Refusal, SchemaMismatch
from evenkeel.frames import create_small_df
from evenkeel.functions.text import normalize_text
from evenkeel.operators import compare
from evenkeel.operators.quality import all_as_text, clean_nan_text
from evenkeel.operators.schemas import schema_differences
from evenkeel.queries import comparisons, quality
from tests.support import (
    bag,
    read_file_rows,
    jvm_default,
    make_pair_df,
    get_executed_plan,
    spark_work,
    run_duckdb_query,
    collect_tuples,
)

texts = st.sampled_from([None, "", "a", "A", "a "])
tables = st.lists(st.tuples(texts, texts), max_size=12)


@given(tables, tables)
def test_diff_matches_set_subtraction(spark, left, right):
    left_df = make_pair_df(spark, left)
    right_df = make_pair_df(spark, right)
    actual = bag(compare.symmetric_difference(left_df, right_df))
    expected = [("left", *row) for row in set(left) - set(right)]
    expected += [("right", *row) for row in set(right) - set(left)]
    assert actual == bag(expected)
    assert bag(compare.missing_rows(left_df, right_df)) == bag(
        left_df.drop("id").subtract(right_df.drop("id"))
    )


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("", "", ("identical", 0, 0, 0, 0, 0)),
        ("aa", "a", ("identical", 2, 1, 0, 0, 1)),
        ("abb", "a", ("right_lacks", 3, 1, 1, 0, 1)),
        ("", "a", ("left_lacks", 0, 1, 0, 1, 0)),
        ("ab", "ac", ("both_lack", 2, 2, 1, 1, 1)),
    ],
)
def test_summary_reports_status_and_row_counts(spark, left, right, expected):
    dfs = (make_pair_df(spark, [(key, None) for key in side]) for side in (left, right))
    assert collect_tuples(compare.summary(*dfs)) == [expected]


def test_nans_and_signed_zeros_compare_equal(spark):
    left = create_small_df(spark, [[float("nan")], [-0.0], [None]], "x double")
    right = create_small_df(spark, [[float("nan")], [0.0]], "x double")
    assert collect_tuples(compare.symmetric_difference(left, right)) == [("left", None)]


def test_supports_dots_spaces_and_backticks_in_column_names(spark):
    left = make_pair_df(spark, [("a", "b")]).toDF("ID", "name.1", "Unnamed: `2`")
    assert collect_tuples(compare.symmetric_difference(left, left.limit(0))) == [
        ("left", "a", "b")
    ]


def test_diff_scans_each_table_once_and_shuffles_once(spark, given_dir):
    plan = get_executed_plan(comparisons.diff_symmetric(spark, given_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)
    assert "id#" not in plan


@pytest.mark.parametrize(
    ("other", "positions"),
    [
        ("a int, b string", []),
        ("a int not null, b string, ID string", []),
        ("id long, a long, b string", [1]),
        ("b string, a int", [1, 2]),
        ("a int, B string", [2]),
        ("a int", [2]),
        ("a int, b string, c date", [3]),
    ],
)
def test_schemas_compare_by_position_name_and_type(spark, other, positions):
    schemas = map(StructType.fromDDL, ["id long, a int, b string", other])
    assert [
        difference.position for difference in schema_differences(*schemas)
    ] == positions


def test_schema_comparison_ignores_declared_lengths():
    schemas = (
        StructType([StructField("a", StringType(), metadata={"size": n})])
        for n in (20, 30)
    )
    assert schema_differences(*schemas) == []


def test_rejects_mismatched_or_id_only_schemas(spark):
    df = make_pair_df(spark, [])
    with pytest.raises(
        SchemaMismatch, match="column 2 is v string on the left and nothing"
    ):
        compare.summary(df, df.drop("v"))
    with pytest.raises(Refusal, match="no column to compare"):
        compare.summary(df.select("id"), df.select("id"))


def test_normalize_text(spark):
    cases = {
        "O\N{COMBINING DIAERESIS}BY": "öby",
        " a\t\r\n\N{NO-BREAK SPACE}b ": "a b",
        "a\N{EM SPACE}b": "a\N{EM SPACE}b",
        "ΟΔΟΣ": "οδος",
        "null": "null",
        " \t": None,
        None: None,
    }
    df = create_small_df(spark, ([text] for text in cases), "text string")
    assert (
        dict(collect_tuples(df.select("text", normalize_text(F.col("text"))))) == cases
    )


def test_samples_up_to_twenty_differences_per_stratum(spark, data_dir):
    _, differences = run_duckdb_query(data_dir, comparisons.DIFF_SYMMETRIC_SQL)
    stratum_sizes = Counter((row[0], row[6]) for row in differences)
    sample = collect_tuples(comparisons.diff_review_sample(spark, data_dir))
    assert bag(row[:-1] for row in sample) <= differences
    assert all(row[-1] == stratum_sizes[row[0], row[6]] for row in sample)
    assert Counter((row[0], row[6]) for row in sample) == {
        s: min(n, 20) for s, n in stratum_sizes.items()
    }


def test_sample_depends_on_seed_but_not_order_or_duplicates(spark):
    rows = [("stratum", str(n)) for n in range(200)]

    def sample_rows(left_rows, seed):
        dfs = make_pair_df(spark, left_rows), make_pair_df(spark, [])
        return bag(compare.sample_differences(*dfs, ["k"], seed=seed))

    assert (
        sample_rows(rows, 1)
        == sample_rows(rows[::-1] + rows[:5] * 50, 1)
        != sample_rows(rows, 2)
    )


def test_sample_limit_is_applied_before_shuffle(spark, given_dir):
    assert ", 20, Partial" in get_executed_plan(
        comparisons.diff_review_sample(spark, given_dir)
    )


def test_casts_all_values_to_strings_and_preserves_nulls(spark, data_dir):
    def to_string(value):
        if value is None or str(value) == "nan":
            return None
        return (
            f"{value:%Y-%m-%d %H:%M:%S.%f}"
            if isinstance(value, datetime)
            else str(value)
        )

    actual = collect_tuples(quality.cast_all_to_text(spark, data_dir))
    normalized = [(*row[:5], row[5] and str(float(row[5])), *row[6:]) for row in actual]
    assert bag(normalized) == bag(
        map(to_string, row) for row in read_file_rows(data_dir, "facts_left")
    )


def test_text_cleaning_supports_special_characters_in_column_names(spark):
    df = make_pair_df(spark, [("nan", "nan "), ("NaN", "nan")]).toDF(
        "id", "name.1", "b c"
    )
    assert collect_tuples(clean_nan_text(df, "b c")) == [(1, None, "nan ")]
    assert bag(all_as_text(df)) == bag([("1", None, "nan "), ("2", "NaN", None)])


def test_normalize_text_is_locale_independent(spark):
    java_locale = spark._jvm.java.util.Locale
    icu_locale = spark._jvm.com.ibm.icu.util.ULocale
    with jvm_default(java_locale, java_locale("tr")), jvm_default(
        icu_locale, icu_locale("tr")
    ):
        df = create_small_df(spark, [["IVÉ"], ["IV"]], "name string")
        assert collect_tuples(df.select(normalize_text(F.col("name")))) == [
            ("ivé",),
            ("iv",),
        ]


def test_cosmetic_differences_scans_each_table_once(spark, either_size):
    left, right = (
        spark.range(5000).select(F.lit(name).alias("name")) for name in ("Öby", "öby ")
    )
    with spark_work(spark) as metrics:
        actual = bag(compare.cosmetic_differences(left, right))
    assert actual == bag([("left", "Öby", True), ("right", "öby ", True)])
    assert 10_000 <= metrics["read"] < 10_100
