import threading

import pytest
from hypothesis import strategies as st

from evenkeel.errors import KeyViolation
from evenkeel.frames import create_small_df
from evenkeel.plans import merges
from evenkeel.sources import parquet
from evenkeel.sources.scratch import create_scratch_folder
from tests.support import (
    CODES_SCHEMA,
    bag,
    make_pair_df,
    create_pair_table,
    count_row_values,
)

A = ("a", None)
B = (None, None)
C = ("c", "")
D = ("c", None)
tables = st.lists(st.sampled_from([A, B, C, D]), max_size=6)


def forbid_writes(monkeypatch, *target_tables):
    for table in target_tables:
        for method_name in ("append", "overwrite", "merge"):
            monkeypatch.setattr(
                table, method_name, lambda *_: pytest.fail("nothing should be written")
            )


@pytest.mark.parametrize("second_id", [1, None], ids=["shared_id", "null_id"])
def test_duplicate_or_null_id_raises_key_violation_before_writing(
    spark, lake, monkeypatch, second_id
):
    df = create_small_df(
        spark, [(0, *A), (1, *A), (second_id, *C)], "id long, k string, v string"
    )
    target = lake.table("a").write(df, "append")
    source = create_pair_table(lake, "b", [C])
    forbid_writes(monkeypatch, target, source)
    for job, args in [
        (merges.mirror, (source.read(), target)),
        (merges.remove_repeats, (target,)),
        (merges.keep_newest, (source, target, ["k"], "v")),
        (merges.upsert_by_unit_code, (source.read(), ["id"], target)),
    ]:
        with pytest.raises(KeyViolation) as exc_info:
            job(*args)
    assert bag(exc_info.value.keys.select("id")) == bag([[second_id]])


def test_mirror_deletes_all_copies_of_rows_missing_from_source(
    spark, database, monkeypatch
):
    replica = create_pair_table(database, "b", [A, A, B, B, D])
    source_df = make_pair_df(spark, [A, C, C])
    merges.mirror(source_df, replica)
    assert count_row_values(replica) == bag([A, A, C])
    forbid_writes(monkeypatch, replica)
    merges.mirror(source_df, replica)


def test_deduplication_keeps_smallest_id(database, monkeypatch):
    table = create_pair_table(database, "a", [B, A, B, C, B, A])
    assert bag(merges.remove_repeats(table)) == bag([(1, 2), (2, 1)])
    assert bag(table.read()) == bag([(1, *B), (2, *A), (4, *C)])
    forbid_writes(monkeypatch, table)
    merges.remove_repeats(table)


def test_latest_version_replaces_all_others_in_both_tables(
    spark, database, monkeypatch
):
    def create_table(name, rows):
        df = create_small_df(spark, rows, "id long, k int, changed int, v string")
        return database.table(name).write(df, "append", ["id"])

    null_key_row = (None, 1, "no key")
    left = create_table(
        "a",
        [(1, 1, 5, "old"), (2, 1, None, "older"), (3, 2, 7, "tie"), (4, *null_key_row)],
    )
    right = create_table(
        "b",
        [(1, 1, 6, "new"), (2, 1, 6, "new"), (3, 2, 7, "lost"), (4, 3, None, "only")],
    )
    latest_df = merges.keep_newest(left, right, ["k"], "changed")
    expected = [
        (1, 6, "new", "right", 2),
        (2, 7, "tie", "left", 3),
        (3, None, "only", "right", 4),
    ]
    assert bag(latest_df) == bag(expected)
    assert count_row_values(right) == bag(row[:3] for row in expected)
    assert count_row_values(left) == count_row_values(right) + bag([null_key_row])
    forbid_writes(monkeypatch, left, right)
    merges.keep_newest(left, right, ["k"], "changed")


def test_upsert_updates_all_rows_for_unit_code_and_is_idempotent(
    spark, database, monkeypatch
):
    def make_unit(code, name):
        return code, None, None, None, None, None, name

    target_rows = [
        (1, *make_unit("x", "old")),
        (2, *make_unit("x", "new")),
        (3, *make_unit(None, "no code")),
    ]
    source_rows = [
        (1, *make_unit("x", "older")),
        (2, *make_unit("x", "new")),
        (None, *make_unit("y", "added")),
    ]
    target = database.table("units")
    target.write(
        create_small_df(spark, target_rows, f"id long, {CODES_SCHEMA}"),
        "append",
        ["id"],
    )
    source_df = create_small_df(spark, source_rows, f"edition int, {CODES_SCHEMA}")
    assert bag(merges.upsert_by_unit_code(source_df, ["edition"], target)) == bag([[1]])
    assert count_row_values(target) == bag(
        [make_unit("x", "new")] * 2 + [target_rows[2][1:], make_unit("y", "added")]
    )
    forbid_writes(monkeypatch, target)
    merges.upsert_by_unit_code(source_df, ["edition"], target)
