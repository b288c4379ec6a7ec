import shutil
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from evenkeel import cli
from evenkeel.config import Config
from evenkeel.frames import create_small_df
from evenkeel.queries import streams
from evenkeel.register import SIDES
from evenkeel.settings import HOT_KEY_ROWS_CONF, get_hot_key_threshold
from evenkeel.sources.edit_log import EDIT_SCHEMA
from tests.support import (
    CODES_SCHEMA,
    bag,
    make_pair_df,
    create_pair_table,
    session_settings,
    run_duckdb_query,
    collect_tuples,
    count_row_values,
)
from tests.xlsx_files import build_register_workbook, text_workbook

A, B, C = ("a", None), ("b", "x"), ("c", "y")


@pytest.fixture
def run(lake, sql_database, tmp_path):
    """Return a CLI runner that replaces ``{}`` in the command with ``tmp_path``."""
    (tmp_path / "files").mkdir()
    (tmp_path / "evenkeel.toml").write_text(f"""
        connections.lake.folder = "{lake.folder}"
        connections.db = {{ url = "{sql_database.url}", connections = 2 }}
        connections.split = {{ url = "{sql_database.url}", split_by = {{ numbers = "n" }} }}
        connections.locked = {{ url = "jdbc:mysql://host/db", password_env = "MADE_UP_PASSWORD" }}
        pairs = [{{ left = "lake:a", right = "lake:odd" }}, {{ left = "lake:a", right = "db:b" }}]
        """)
    config_args = ["--config", str(tmp_path / "evenkeel.toml")]
    return lambda command: cli.main(
        config_args + [arg.format(tmp_path) for arg in command.split()]
    )


def test_load_and_preview(run, tmp_path, capsys):
    (tmp_path / "files/a.xlsx").write_bytes(build_register_workbook("Öby"))
    # Simulate a corrupt file.
    (tmp_path / "files/bad.xlsx").write_bytes(b"")
    assert run("load {}/files db:dbo.codes lake:codes --mode append") == 1
    assert "bad.xlsx" in capsys.readouterr().out
    assert run("preview db:dbo.codes") == 0
    assert "Öby" in capsys.readouterr().out
    assert (
        run(
            "load {}/files/a.xlsx lake:a --mode overwrite --own-names --required category"
        )
        == 0
    )
    assert run("load {}/files db:dbo.codes --mode upsert") == 1
    assert run("load {}/files db:dbo.codes --mode overwrite --strict") == 1
    assert run("load {}/files/bad.xlsx db:dbo.codes --mode overwrite") == 1
    assert run("preview db:dbo.codes") == 0
    assert "Öby" in capsys.readouterr().out


def test_watch_loads_each_file_once(run, lake, tmp_path):
    for name in "AB":
        (tmp_path / f"files/{name}.xlsx").write_bytes(build_register_workbook(name))
        # Simulate a corrupt file.
        (tmp_path / f"files/bad {name}.xlsx").write_bytes(b"?")
        assert run("watch {}/files lake:codes lake:quarantine {}/checkpoint") == 0
    assert bag(lake.table("codes").read().select("object_name")) == bag(["A", "B"])
    assert bag(lake.table("quarantine").read().select("content")) == bag([[b"?"]] * 2)


def test_no_input_file_is_silently_skipped(run, lake, tmp_path):
    (tmp_path / "files/sub").mkdir()
    files = {
        "sub/a.xlsx": build_register_workbook("A"),
        "_b.xlsx": build_register_workbook("B"),
        "c.xlsx": b"",
    }
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content)
    for _ in range(2):
        assert run("watch {}/files lake:codes lake:quarantine {}/checkpoint") == 0
    assert bag(lake.table("codes").read().select("object_name")) == bag(["A"])
    quarantined = [
        path.rpartition("/")[2]
        for path, *_ in collect_tuples(lake.table("quarantine").read())
    ]
    assert sorted(quarantined) == ["_b.xlsx", "c.xlsx"]
    assert run("load-once {}/files lake:once lake:ledger") == 1


def test_load_once_skips_duplicate_and_already_loaded_files(run, lake, tmp_path):
    first = build_register_workbook("A")
    second = build_register_workbook("B")
    for new_files in ({"a": first}, {"copy of a": first, "b": second}):
        for name, content in new_files.items():
            (tmp_path / f"files/{name}.xlsx").write_bytes(content)
        assert run("load-once {}/files lake:codes db:ledger") == 0
    assert bag(lake.table("codes").read().select("object_name")) == bag(["A", "B"])


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        ("track-activity {}/files lake:out", streams.STREAM_EDIT_ACTIVITY_SQL),
        ("track-lag {}/files lake:out", streams.STREAM_REPLICATION_LAG_SQL),
        (
            "track-drift {}/files lake:l lake:r lake:out",
            streams.STREAM_DRIFT_MONITOR_SQL,
        ),
    ],
    ids=["activity", "lag", "drift"],
)
def test_track_commands_match_reference_sql(
    run, lake, odd_dir, tmp_path, line, statement
):
    for name in ("first", "again"):
        shutil.copy(f"{odd_dir}/code_edits.parquet", tmp_path / f"files/{name}.parquet")
    for side in SIDES:
        lake.table(side[0]).create_from(f"{odd_dir}/codes_{side}.parquet")
    assert run(line + " {}/checkpoint --files-per-batch 1") == 0
    columns, expected = run_duckdb_query(odd_dir, statement)
    actual = collect_tuples(lake.table("out").read().select(*columns))
    assert bag(row for row in actual if row[1:] != (0, 0)) == expected


def test_replicates_edits_from_directory(spark, run, lake, sql_database, tmp_path):
    unit = ("x", *[None] * 6)
    timestamp = datetime(2024, 7, 1)
    edits_df = create_small_df(
        spark, [(7, "left", "insert", 1, timestamp, timestamp, *unit)], EDIT_SCHEMA
    )
    edits_df.write.parquet(str(tmp_path / "edits"))
    schema = StructType.fromDDL(f"id long, {CODES_SCHEMA}")
    left = lake.table("a").create(schema)
    right = sql_database.table("b").create(schema)
    mart = sql_database.table("mart").create(schema.add("last_edit_id", "long"), ["id"])
    assert run("spread-inserts {0}/edits lake:a db:b {0}/inserts") == 0
    assert run("follow-edits {0}/edits db:mart {0}/follow --side left") == 0
    assert count_row_values(left) == count_row_values(right) == bag([unit])
    assert collect_tuples(mart.read()) == [(1, *unit, 7)]


def test_compare_and_sync_commands(run, lake, sql_database, capsys):
    a = create_pair_table(lake, "a", [A, A])
    c = create_pair_table(lake, "c", [C])
    b = create_pair_table(sql_database, "b", [B])
    assert run("diff lake:a db:b --into lake:differences") == 0
    assert count_row_values(lake.table("differences")) == bag(
        [("left", *A), ("right", *B)]
    )
    assert run("compare lake:a db:b") == 0 and "both_lack" in capsys.readouterr().out
    assert run("top-up lake:a db:b") == 0 and count_row_values(b) == bag([A, B])
    assert run("sync-live lake:a db:b") == 0 and count_row_values(a) == bag([A, A, B])
    assert run("remove-repeats lake:a") == 0 and count_row_values(a) == bag([A, B])
    assert run("mirror lake:c db:b") == 0 and count_row_values(b) == bag([C])
    assert run("sync-all lake:a db:b lake:c") == 0 and count_row_values(c) == bag(
        [A, B, C]
    )
    assert run("compact lake:a") == 0 and count_row_values(a) == bag([A, B, C])


def test_column_case_mismatch_requires_ignore_case(spark, run, lake, sql_database):
    left = create_pair_table(lake, "a", [A])
    right = sql_database.table("b").write(
        make_pair_df(spark, [B]).toDF("ID", "K", "V"), "append"
    )
    assert run("sync lake:a db:b") == 1
    assert run("sync lake:a db:b --ignore-case --by-checksums") == 0
    assert count_row_values(left) == count_row_values(right) == bag([A, B])


def test_keep_newest_retains_latest_row_per_key(run, lake):
    left = create_pair_table(lake, "a", [("k", "1"), B])
    right = create_pair_table(lake, "b", [("k", "2")])
    assert run("keep-newest lake:a lake:b --key k --updated-at v") == 0
    assert count_row_values(left) == count_row_values(right) == bag([("k", "2"), B])


def test_supports_column_named_side(spark, run, lake):
    left, right = (
        lake.table(name).write(
            make_pair_df(spark, [("k", name)]).toDF("id", "side", "v"), "append"
        )
        for name in "ab"
    )
    assert run("diff lake:a lake:b --into lake:out") == 0
    assert lake.table("out").read().columns == ["_side", "side", "v"]
    assert run("keep-newest lake:a lake:b --key side --updated-at v") == 0
    assert count_row_values(left) == count_row_values(right) == bag([("k", "b")])


def test_sync_live_fails_when_max_passes_exhausted(run, lake):
    create_pair_table(lake, "a", [A])
    create_pair_table(lake, "b", [])
    assert [run("sync-live lake:a lake:b --most-passes 1") for _ in range(2)] == [1, 0]


def test_config_sets_jdbc_partition_column(spark, run, sql_database, tmp_path):
    sql_database.table("numbers").write(spark.range(100).toDF("n"), "append")
    table = Config(tmp_path / "evenkeel.toml").table("split:numbers")
    assert table.read().rdd.getNumPartitions() == 8


def test_adopt_imports_plain_parquet_only_once(spark, run, lake, tmp_path):
    make_pair_df(spark, [A, B]).write.parquet(str(tmp_path / "plain"))
    assert [run("adopt {}/plain lake:a") for _ in range(2)] == [0, 1]
    assert count_row_values(lake.table("a")) == bag([A, B])


def test_lists_and_runs_builtin_jobs(run, lake, odd_dir, capsys):
    assert run("jobs") == 0 and "column_profile" in capsys.readouterr().out
    assert (
        run(f"run sync_report {odd_dir}") == 0
        and "both_lack" in capsys.readouterr().out
    )
    assert run(f"run column_profile {odd_dir} --into lake:profile") == 0
    assert lake.table("profile").read().count() == 21
    assert run(f"run no_such_job {odd_dir}") == 1


def test_loads_spark_settings_from_config_file(spark, tmp_path):
    (tmp_path / "own.toml").write_text("[spark]\nevenkeel.hotKeyRows = 77")
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "1"}):
        assert get_hot_key_threshold(Config(tmp_path / "own.toml").spark) == 77


def test_fails_on_missing_config_file(tmp_path):
    assert cli.main(["--config", str(tmp_path / "absent.toml"), "jobs"]) == 1


def test_rejected_pair_fails_command_but_other_pairs_sync(
    spark, run, lake, sql_database
):
    create_pair_table(lake, "a", [A])
    right = create_pair_table(sql_database, "b", [])
    lake.table("odd").write(make_pair_df(spark, []).drop("v"), "append")
    assert run("sync lake:a lake:odd") == 1
    assert run("sync-list") == 1
    assert count_row_values(right) == bag([A])


def test_copy_export_and_refresh_commands(run, lake, sql_database, tmp_path, capsys):
    create_pair_table(lake, "a", [A, A])
    (tmp_path / "files/b.xlsx").write_bytes(text_workbook([["header"], B]))
    assert run("copy lake:a db:b --key id") == 0
    assert run("export db:b {}/stage lake:mart --key k") == 1
    assert "repeated_key" in capsys.readouterr().out
    layout_args = "--names k v --required k --header-row 0 --footer-rows 0"
    assert run("refresh {}/files lake:a db:b {}/stage lake:mart " + layout_args) == 0
    assert bag(lake.table("mart").read()) == bag(sql_database.table("b").read())
    assert (
        count_row_values(lake.table("a"))
        == count_row_values(lake.table("mart"))
        == bag([A, A, B])
    )


@pytest.mark.parametrize(
    "address", ["codes", "nowhere:codes", "locked:codes", "lake:absent", "db:absent"]
)
def test_rejects_invalid_table_address(run, address):
    assert run(f"preview {address}") == 1


def test_reads_password_from_environment(spark, run, tmp_path, monkeypatch):
    # Dummy password for this test only.
    monkeypatch.setenv("MADE_UP_PASSWORD", "sesame")
    table = Config(tmp_path / "evenkeel.toml").table("locked:codes")
    assert table.database.properties["password"] == "sesame"
