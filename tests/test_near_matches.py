import random

import pytest

from evenkeel.frames import create_small_df
from evenkeel.operators import near_matches as near
from tests.support import PAIR_SCHEMA, bag, make_pair_df, spark_work


def edit_distance(a, b):
    previous = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        current = [i]
        for j, char_b in enumerate(b, 1):
            substitution = previous[j - 1] + (char_a != char_b)
            current.append(min(previous[j] + 1, current[-1] + 1, substitution))
        previous = current
    return previous[-1]


def brute_force_matches(left, right, max_edits):
    def find_unmatched(rows, other_rows):
        return [
            (rows.index(row) + 1, *row)
            for row in set(rows) - set(other_rows)
            if None not in row
        ]

    return [
        (left_id, right_id, distance)
        for left_id, left_group, left_text in find_unmatched(left, right)
        for right_id, right_group, right_text in find_unmatched(right, left)
        if left_group == right_group
        and (distance := edit_distance(left_text, right_text)) <= max_edits
    ]


def assert_matches_brute_force(
    spark, left, right, max_edits=2, pairs_per_bucket=near.PAIRS_PER_BUCKET
):
    dfs = make_pair_df(spark, left), make_pair_df(spark, right)
    expected = brute_force_matches(left, right, max_edits)
    assert expected
    assert bag(
        near.find_near_matches(*dfs, "k", "v", max_edits, pairs_per_bucket)
    ) == bag(expected)


def random_rows(seed, count, max_length):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["d", "d", "e", None]),
            "".join(rng.choices("aб😀", k=rng.randint(0, max_length))),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_finds_all_pairs_within_edit_distance(spark, max_edits):
    assert_matches_brute_force(
        spark, random_rows(1, 150, 9), random_rows(2, 150, 9), max_edits
    )


def test_resplitting_oversized_buckets_preserves_all_matches(spark, either_size):
    assert_matches_brute_force(
        spark, random_rows(3, 200, 8), random_rows(4, 200, 8), pairs_per_bucket=12
    )


def test_matches_long_nearly_identical_strings(spark):
    def make_rows(numbers):
        return [("d", f"{'Lower ' * 5}{n % 7}{' upon' * 5} {n}") for n in numbers]

    assert_matches_brute_force(
        spark,
        make_rows(range(0, 150, 4)),
        make_rows(range(1, 150, 4)),
        pairs_per_bucket=20,
    )


def test_matches_long_strings_with_edits_at_both_ends(spark):
    middle = "".join(random.Random(5).choices("abc", k=5000))
    left_df = make_pair_df(spark, [("d", f"x{middle}"), ("d", None)])
    right_df = make_pair_df(
        spark, [("d", f"{middle}y"), ("d", f"z{middle}yy"), ("d", "")]
    )
    assert bag(near.find_near_matches(left_df, right_df, "k", "v")) == bag([(1, 1, 2)])


def generate_names_with_typos(groups, rows_per_group):
    """Return random (group, name) rows and a copy with each name's first character replaced."""
    rng = random.Random(6)
    left = [
        (g, "".join(rng.choices("abcdefgh", k=12)))
        for g in groups
        for _ in range(rows_per_group)
    ]
    return left, [(group, f"x{name[1:]}") for group, name in left]


def test_small_groups_are_not_shuffled_once_per_segment(spark, either_size):
    left, right = generate_names_with_typos(map(str, range(50)), 10)
    with spark_work(spark) as metrics:
        assert_matches_brute_force(spark, left, right)
    assert metrics["shuffled"] < 10 * len(left + right)


def test_oversized_group_does_not_cause_small_groups_to_split(spark):
    small = generate_names_with_typos(map(str, range(50)), 10)
    oversized = generate_names_with_typos(["town"], 70)
    left, right = (a + b for a, b in zip(small, oversized))
    with spark_work(spark) as metrics:
        assert_matches_brute_force(spark, left, right)
    assert metrics["shuffled"] < 10 * len(left + right)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_finds_all_matches_across_split_and_unsplit_groups(spark, max_edits):
    left = random_rows(1, 150, 9)
    right = random_rows(2, 150, 9)
    assert_matches_brute_force(spark, left, right, max_edits, pairs_per_bucket=1500)


@pytest.mark.parametrize("pairs_per_bucket", [4, near.PAIRS_PER_BUCKET])
def test_matches_per_row_with_duplicate_names_duplicate_ids_and_nulls(
    spark, pairs_per_bucket
):
    left = [
        *[(1, "d", "Oakby", "V")] * 2,
        (1, "d", "Oakby", "H"),
        (None, "d", "Oakby", None),
        (2, "e", "", "V"),
        (3, "e", "", "H"),
        (4, None, "Oakby", "V"),
        (5, "d", None, "V"),
        (6, "d", "Oakly", "V"),
    ]
    right = [
        (1, "d", "Oakbi", "V"),
        (2, "d", "Oakby", "T"),
        (3, "e", "ab", "V"),
        (4, None, "Oakbi", "V"),
        (5, "d", None, "H"),
        (6, "d", "Oakly", "V"),
    ]
    dfs = (
        create_small_df(spark, rows, f"{PAIR_SCHEMA}, kind string")
        for rows in (left, right)
    )
    duplicate_name_matches = [
        (left_id, *match) for left_id in (1, 1, None) for match in ((1, 1), (2, 0))
    ]
    matches_df = near.find_near_matches(
        *dfs, "k", "v", pairs_per_bucket=pairs_per_bucket
    )
    assert bag(matches_df) == bag([*duplicate_name_matches, (2, 3, 2), (3, 3, 2)])


@pytest.mark.parametrize("count", [0, 50])
def test_returns_no_matches_for_empty_table(spark, count):
    dfs = make_pair_df(spark, random_rows(7, count, 9)), make_pair_df(spark, [])
    assert near.find_near_matches(*dfs, "k", "v", pairs_per_bucket=4).isEmpty()
