"""Tests for behavior shared by both table backends and behavior specific to Parquet tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from evenkeel.errors import (
    ConcurrentWriteError,
    UnknownColumnsError,
    UnknownWriteModeError,
)
from evenkeel.frames import create_small_df
from evenkeel.sources import parquet, scratch
from evenkeel.sources.stage import Stage
from evenkeel.sources.tables import build_change_set
from tests.support import (
    PAIR_SCHEMA,
    assert_unique_ids,
    bag,
    make_pair_df,
    create_pair_table,
    session_settings,
    spark_work,
    count_row_values,
)

ROWS = [("a", None), ("a", None), ("", " x\r\n😀 ")]


def test_append_matches_columns_by_name_and_generates_ids(spark, database):
    table = create_pair_table(database, "dbo.units", ROWS)
    new_df = spark.range(50, numPartitions=20).select(
        F.lit("v").alias("V"), F.lit("k").alias("k")
    )
    table.append(new_df)
    table.append(new_df.select("k"))
    assert count_row_values(table) == bag(ROWS + [("k", "v"), ("k", None)] * 50)
    assert bag(table.read().filter("id <= 3")) == bag(make_pair_df(spark, ROWS))
    assert_unique_ids(table.read())


def test_overwrite_preserves_schema_and_can_read_from_target(database):
    table = create_pair_table(database, "units", ROWS)
    table.overwrite(table.read().filter("v is null").select("v", "k"))
    assert table.read().dtypes == [("id", "bigint"), ("k", "string"), ("v", "string")]
    assert count_row_values(table) == bag(ROWS[:2])
    assert_unique_ids(table.read())


def test_merge_inserts_updates_and_deletes(spark, database):
    table = create_pair_table(database, "units", ROWS)
    changes = build_change_set(
        inserts=create_small_df(spark, [("new", None)], "k string, v string"),
        upserts=create_small_df(
            spark, [(3, None, "updated"), (-9, "un", "known")], PAIR_SCHEMA
        ),
        deletes=create_small_df(spark, [[1], [77]], "id long"),
    )
    table.merge(changes, ["id"])
    expected = [(2, "a", None), (3, None, "updated"), (-9, "un", "known")]
    assert bag(table.read().filter("id <= 3")) == bag(expected)
    assert bag(table.read().filter("id > 3").drop("id")) == bag([("new", None)])

    table.merge(
        build_change_set(upserts=make_pair_df(spark, [("back", "again")])), ["id"]
    )
    assert bag(table.read().filter("id <= 3")) == bag([*expected, (1, "back", "again")])


def test_generated_ids_do_not_collide_with_explicit_ids_in_same_merge(spark, database):
    table = create_pair_table(database, "units", ROWS)
    source_df = make_pair_df(spark, [("given", "id")] * 40)
    table.merge(
        build_change_set(upserts=source_df, inserts=source_df.drop("id")), ["id"]
    )
    assert table.read().count() == 80
    assert_unique_ids(table.read())


def test_empty_partitions_do_not_consume_ids(spark, lake):
    table = lake.table("units").write(
        create_small_df(spark, [], "id int, n long"), "append"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        table.append(spark.range(1000, numPartitions=1).toDF("n"))
        table.append(spark.range(1000, numPartitions=1).toDF("n").distinct())
    assert table.highest_id() == 2000


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_write_preserves_existing_rows(spark, database, mode):
    table = create_pair_table(database, "units", ROWS)
    failing_col = (
        F.when(F.col("id") == 99, F.raise_error(F.lit("lost")))
        .otherwise("k")
        .alias("k")
    )
    with pytest.raises(PySparkException):
        table.write(spark.range(100, numPartitions=10).select(failing_col), mode)
    assert count_row_values(table) == bag(ROWS)


def test_write_rejects_unknown_modes_and_columns(spark, database):
    table = create_pair_table(database, "units", ROWS)
    df = make_pair_df(spark, ROWS).drop("id")
    for mode in ("upsert", "Overwrite", ""):
        with pytest.raises(UnknownWriteModeError):
            table.write(df, mode)
    with pytest.raises(UnknownColumnsError, match="w"):
        table.overwrite(df.withColumnRenamed("v", "w"))
    assert count_row_values(table) == bag(ROWS)


def test_read_frozen_is_isolated_from_later_writes(spark, database):
    assert not database.table("units").exists()
    table = create_pair_table(database, "units", ROWS)
    snapshot_df = table.read_frozen()
    table.overwrite(make_pair_df(spark, []))
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


def test_preview_returns_complete_rows(database):
    table = create_pair_table(database, "dbo.units", ROWS * 10)
    assert table.preview().count() == 20
    assert bag(table.preview()) <= bag(table.read())


def test_compaction_preserves_rows_and_deletes_no_files(spark, lake):
    table = create_pair_table(lake, "units", ROWS)
    table.merge(
        build_change_set(deletes=create_small_df(spark, [[3]], "id long")), ["id"]
    )
    table.merge(
        build_change_set(upserts=make_pair_df(spark, [("by a null key", None)])), ["v"]
    )
    files_before = set(Path(table.path).rglob("*.parquet"))
    table.compact()
    assert bag(table.read()) == bag([(1, "by a null key", None)])
    assert len(table.unused_folders()) == 3
    assert files_before < set(Path(table.path).rglob("*.parquet"))
    assert table.highest_id() == 3


def test_small_writes_are_compacted_without_rewriting_base_files(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(parquet, "_CROWDED", 4)
    expected = {n: (n, str(n**5), None) for n in range(1, 5001)}
    table = create_pair_table(lake, "units", [row[1:] for row in expected.values()])
    base_files = set(table.read().inputFiles())
    for batch in range(9):
        updated_row, deleted_id = (batch % 3 + 1, "changed", str(batch)), batch + 2
        expected = {n: row for n, row in expected.items() if n != deleted_id} | {
            updated_row[0]: updated_row
        }
        upserts_df = create_small_df(spark, [updated_row], PAIR_SCHEMA)
        table.merge(
            build_change_set(
                upserts=upserts_df, deletes=spark.range(deleted_id, deleted_id + 1)
            ),
            ["id"],
        )
    files = set(table.read().inputFiles())
    assert bag(table.read()) == bag(expected.values())
    assert base_files < files and len({Path(file).parent for file in files}) <= 4


def test_create_from_and_preview_avoid_full_id_scan(spark, lake, tmp_path):
    spark.range(100_000, numPartitions=1).write.parquet(f"{tmp_path}/plain")
    with spark_work(spark) as metrics:
        table = lake.table("units").create_from(f"{tmp_path}/plain")
        assert len(table.preview().collect()) == 20
    assert metrics["read"] < 10_000 and table.highest_id() == 99_999


def test_table_created_from_parquet_never_modifies_source_files(spark, lake, tmp_path):
    def read_source_files():
        return {
            file: file.read_bytes() for file in (tmp_path / "plain").rglob("*.parquet")
        }

    make_pair_df(spark, [("a", "x"), ("b", "y")]).write.parquet(
        f"{tmp_path}/plain", partitionBy="v"
    )
    files_before = read_source_files()
    table = lake.table("units").create_from(f"{tmp_path}/plain")
    table.append(make_pair_df(spark, [("c", None)]).drop("id"))
    table.merge(
        build_change_set(upserts=make_pair_df(spark, [("a", "changed")])), ["id"]
    )
    assert count_row_values(table) == bag([("a", "changed"), ("b", "y"), ("c", None)])
    assert_unique_ids(table.read())
    table.overwrite(make_pair_df(spark, []))
    assert table.read().isEmpty() and read_source_files() == files_before


def test_concurrent_write_rejects_later_commit(spark, lake, monkeypatch):
    table = create_pair_table(lake, "units", [])
    original_publish = parquet.publish_manifest

    def publish_after_concurrent_write(*args):
        monkeypatch.undo()
        table.append(make_pair_df(spark, [("first", None)]))
        original_publish(*args)

    monkeypatch.setattr(parquet, "publish_manifest", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.append(make_pair_df(spark, [("second", None)]))
    assert count_row_values(table) == bag([("first", None)])


def test_stage_writes_edge_case_values_to_separate_partitions(spark, tmp_path):
    values = [
        None,
        "",
        "null",
        "V",
        "v",
        "\N{CYRILLIC CAPITAL LETTER EN}",
        "H",
        "../=%",
        "x" * 999,
    ]
    values += ["7", "007", "NULL", "no_value", "V\n"]
    stage = Stage(spark, str(tmp_path))
    stage.write(spark.range(5))
    output_dir = stage.write(
        make_pair_df(spark, [(value, "row") for value in values]), split_by="k"
    )
    assert bag(stage.read().select("k")) == bag([value] for value in values)
    assert len(list(Path(output_dir).glob("*=*"))) == len(values)
    assert Path(output_dir, "stage_part=V").exists()
    for row_id, value in enumerate(values, 1):
        assert bag(stage.read_part(value)) == bag([(row_id, value, "row")])
    assert stage.read_part("unknown").isEmpty()


def test_snapshot_is_stored_in_shared_folder_and_deleted_on_exit(spark):
    shared_dir = (
        spark.conf.get(scratch.SHARED_FOLDER, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.Snapshot(spark.range(4), highest=F.max("id")) as snapshot:
        file = Path(snapshot.rows.inputFiles()[0].removeprefix("file://"))
        assert (snapshot.count, snapshot.totals["highest"]) == (4, 3)
        assert file.is_relative_to(shared_dir.removeprefix("file:")) and file.exists()
    assert not file.exists()


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.create_scratch_folder(spark)


def test_read_shuffles_only_candidate_rows_when_changes_exceed_broadcast_threshold(
    spark, lake
):
    table = create_pair_table(lake, "a", [(str(n), "old") for n in range(5000)])
    upserts_df = make_pair_df(spark, [(str(n), "new") for n in range(100)])
    table.merge(
        build_change_set(upserts=upserts_df, deletes=spark.range(101, 151)), ["id"]
    )
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "400"}),
        spark_work(spark) as metrics,
    ):
        actual = bag(table.read())
    assert actual == bag(upserts_df) + bag(
        (n + 1, str(n), "old") for n in range(150, 5000)
    )
    assert metrics["shuffled"] < 1000
