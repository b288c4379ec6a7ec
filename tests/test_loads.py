import logging
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from evenkeel.errors import (
    ConfigError,
    SchemaMismatch,
    UnknownWriteModeError,
    UnusableFiles,
)
from evenkeel.frames import create_small_df
from evenkeel.operators import sheets
from evenkeel.operators.quality import with_rule_violations
from evenkeel.operators.sheets import SheetLayout
from evenkeel.plans import loads
from evenkeel.plans.refresh import refresh
from evenkeel.queries.workspace import read_table, read_tables
from evenkeel.sources.workbooks import write_workbook_files
from tests import xls_files
from tests.support import (
    bag,
    make_pair_df,
    create_pair_table,
    get_executed_plan,
    collect_tuples,
    count_row_values,
)
from tests.xlsx_files import (
    build_xlsx_package,
    reference_column_names,
    build_register_workbook,
    text_workbook,
)

# Synthetic files that the loader must reject: corrupt, wrong width or hidden.
BAD_FILES = {
    "empty ї+%20.xlsx": b"",
    "text.xlsx": b"a;b;c",
    "cut off.xlsx": build_register_workbook("lost")[:500],
    "broken inside.xlsx": build_xlsx_package(
        '<row><c><v>1</v></c></row><row><c t="s"><v>5</v></c></row>'
    ),
    "cut off.xls": xls_files.workbook([], [])[:600],
    "narrow.xlsx": text_workbook([["a", "b"]] * 6),
    "_hidden.xlsx": build_register_workbook("passed over"),
    ".hidden.xlsx": build_register_workbook("passed over"),
    "sub/_drafts/in a hidden folder.xlsx": build_register_workbook("passed over"),
}


def write_input_folder(path, files):
    for name, content in files.items():
        (path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (path / "files" / name).write_bytes(content)
    return str(path / "files")


def read_object_names(table):
    return sorted(
        name for (name,) in collect_tuples(table.read().select("object_name"))
    )


def make_archive_df(spark, *contents, first_id=0):
    """Build a workbook DataFrame in which higher IDs have earlier `received_at` timestamps."""
    rows = [
        (n, datetime(2024, 1, 28 - n), content)
        for n, content in enumerate(contents, first_id)
    ]
    return create_small_df(
        spark, rows, "workbook_id long, received_at timestamp_ntz, content binary"
    )


def make_grid_df(spark, *files):
    rows = [
        (file_id, row_no, cells)
        for file_id, file in enumerate(files)
        for row_no, cells in enumerate(file)
    ]
    return create_small_df(spark, rows, "file_id long, row_no int, cells array<string>")


def test_loads_folder_and_records_all_rejected_files(database, tmp_path):
    valid_files = {
        "a.xlsx": build_register_workbook("A", "N/A", "A"),
        "sub/b.XLSX": build_register_workbook("B"),
    }
    folder = write_input_folder(
        tmp_path, {**valid_files, **BAD_FILES, "notes.txt": b"not a delivery"}
    )
    target = database.table("dbo.units")
    rejections = database.table("refusals")
    loads.load_workbooks(folder, [target], "append", refusals=rejections)
    assert read_object_names(target) == ["A", "A", "B"]
    reasons = {
        path.rpartition("/files/")[2]: reason
        for path, reason in collect_tuples(rejections.read())
    }
    assert reasons.keys() == BAD_FILES.keys() and all(reasons.values())
    assert reasons["narrow.xlsx"] == "the sheet is 2 cells wide, not 7"

    loads.load_workbooks(f"{folder}/sub/b.XLSX", [target], "overwrite")
    assert read_object_names(target) == ["B"]
    with pytest.raises(UnknownWriteModeError):
        loads.load_workbooks(folder, [target], "replace")


def test_strict_load_writes_nothing_on_sheet_width_mismatch(lake, tmp_path):
    files = {
        "a.xlsx": build_register_workbook("A"),
        "narrow.xlsx": BAD_FILES["narrow.xlsx"],
    }
    target = lake.table("units")
    with pytest.raises(UnusableFiles) as exc_info:
        loads.load_workbooks(
            write_input_folder(tmp_path, files), [target], "overwrite", strict=True
        )
    assert exc_info.value.files.count() == 1 and not target.exists()


def test_empty_overwrite_preserves_existing_rows_unless_allowed(lake, tmp_path):
    folder = write_input_folder(
        tmp_path, {"good/a.xlsx": build_register_workbook("A"), "bad/b.xlsx": b"PK"}
    )
    target = lake.table("units")
    loads.load_workbooks(f"{folder}/good", [target], "overwrite")
    with pytest.raises(UnusableFiles):
        loads.load_workbooks(f"{folder}/bad", [target], "overwrite")
    assert read_object_names(target) == ["A"]
    loads.load_workbooks(f"{folder}/bad", [target], "overwrite", allow_empty=True)
    assert read_object_names(target) == []


def test_writes_workbooks_to_path_with_special_characters(spark, tmp_path):
    (folder := tmp_path / "set aside 100%").mkdir()
    file_name = F.format_string("%d.xlsx", "workbook_id")
    write_workbook_files(make_archive_df(spark, b"first", b""), file_name, str(folder))
    written_files = {file.name: file.read_bytes() for file in folder.iterdir()}
    assert written_files == {"0.xlsx": b"first", "1.xlsx": b""}


def test_infers_column_names_from_header(spark, tmp_path):
    rows = [
        ["size", None, "size", "town"],
        ["1", "2", "NA", "A"],
        ["1", "2", "3"],
        ["end"],
    ]
    files = {
        "a.xlsx": text_workbook(rows),
        "b.xlsx": build_register_workbook("B"),
        "c.xlsx": build_xlsx_package(""),
    }
    layout = SheetLayout(("town",), header_row=0, required="town")
    folder = write_input_folder(tmp_path, {**files, "d.xlsx": b"?"})
    result = loads.read_workbooks(spark, folder, layout, own_names=True)
    assert result.records.columns == ["size", "Unnamed: 1", "size.1", "town"]
    assert collect_tuples(result.records) == [("1", "2", None, "A")]
    rejected_files = sorted(path[-6:] for path, _ in collect_tuples(result.refused))
    assert rejected_files == ["b.xlsx", "c.xlsx", "d.xlsx"]


def test_preserves_all_columns_with_duplicate_headers(lake, tmp_path):
    files = {
        "a.xlsx": text_workbook(
            [["a", "a", "a.1", "Code", "TOWN", "town"], list("123456")]
        ),
        "b.xlsx": text_workbook(
            [["town", "A", None, None, "code"], ["7", "8", None, None, "9"]]
        ),
    }
    target = lake.table("units")
    layout = SheetLayout(("town",), 0, 0, required="town")
    loads.load_workbooks(
        write_input_folder(tmp_path, files), [target], "append", layout, own_names=True
    )
    rows = target.read().orderBy("town").toArrow().to_pylist()
    assert [{name: text for name, text in row.items() if text} for row in rows] == [
        {"a": "1", "a.2": "2", "a.1": "3", "Code": "4", "TOWN.1": "5", "town": "6"},
        {"town": "7", "A.3": "8", "code.1": "9"},
    ]


def test_extract_headers_deduplicates_column_names(spark):
    headers = list(map(list, product(["a", "a.1", "Unnamed: 1", None], repeat=4)))
    grid_df = make_grid_df(spark, *([header, ["x"] * 5] for header in headers))
    headers_df = sheets.extract_headers(grid_df, SheetLayout(header_row=0)).select(
        "file_id", "own_names"
    )
    assert bag(headers_df) == bag(
        enumerate(reference_column_names(header, 5) for header in headers)
    )


@pytest.mark.parametrize(
    ("footer_rows", "kept"), [(0, [1, 3, 4]), (1, [1, 3]), (2, [1])]
)
def test_sheet_layout_is_fully_configurable(spark, footer_rows, kept):
    valid_sheet = [
        ["head"],
        ["NA", "-"],
        ["-", "x"],
        ["b"],
        ["c", ""],
        [None, ""],
        None,
    ]
    grid_df = make_grid_df(spark, valid_sheet, [["too", "wide", "here"]] * 4)
    layout = SheetLayout(("k", "v"), 0, footer_rows, ("-",), "k")
    assert bag(sheets.clean_grid(grid_df, layout)) == bag(
        (0, n, valid_sheet[n][0], None) for n in kept
    )
    rejected_df = sheets.find_width_rejections(
        sheets.compute_extents(grid_df, layout), layout
    )
    assert collect_tuples(rejected_df) == [(1, "the sheet is 3 cells wide, not 2")]


def test_invalid_layout_raises_config_error():
    with pytest.raises(ConfigError):
        SheetLayout(("a", "b"))
    with pytest.raises(ConfigError):
        SheetLayout(("a", "A"), required="a")


def test_validation_quarantines_original_bytes(spark, database):
    contents = [
        build_register_workbook("A"),
        build_register_workbook(),
        build_xlsx_package(""),
        b"a;b;c",
    ]
    quarantine = database.table("quarantine")
    validation_df = loads.validate_and_quarantine(
        make_archive_df(spark, *contents), "workbook_id", quarantine
    )
    assert bag(validation_df.drop("reason")) == bag(
        [
            (0, "ok", 7, 1),
            (1, "no_records", 7, 0),
            (2, "wrong_width", 0, 0),
            (3, "unreadable", None, 0),
        ]
    )
    quarantined_df = (
        quarantine.read().filter("reason is not null").select("workbook_id", "content")
    )
    assert bag(quarantined_df) == bag([(2, contents[2]), (3, contents[3])])


@pytest.mark.parametrize("stored_before_the_stop", [0, 1, 3])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, database, monkeypatch, stored_before_the_stop
):
    workbook_a = build_register_workbook("A", "A")
    workbook_b = build_register_workbook("B")
    workbooks_df = make_archive_df(spark, workbook_a, workbook_a, workbook_b, b"?")
    target = database.table("units")
    ledger = database.table("ledger")
    original_append = target.append

    def fail_during_append(df):
        original_append(df.limit(stored_before_the_stop))
        raise ConnectionError

    monkeypatch.setattr(target, "append", fail_during_append)
    with pytest.raises(ConnectionError):
        loads.load_each_once(workbooks_df, target, ledger)
    # A late-arriving duplicate with an earlier `received_at` appears before the restart.
    workbooks_df = workbooks_df.union(make_archive_df(spark, workbook_b, first_id=9))
    loads.load_each_once(
        workbooks_df, database.table("units"), database.table("ledger")
    )
    loads.load_each_once(workbooks_df, target, ledger)

    loaded_df = target.read().select("workbook_id", "row_no", "object_name")
    assert bag(loaded_df) == bag([(1, 3, "A"), (1, 4, "A"), (2, 3, "B")])
    assert bag(ledger.read().select("workbook_id", "status")) == bag(
        [(0, "skipped"), (1, "loaded"), (2, "loaded"), (3, "refused"), (9, "skipped")]
    )


def test_new_workbook_detection_shuffles_digests_not_content(
    spark, lake, as_if_large, odd_dir
):
    workbooks_df = read_table(spark, odd_dir, "workbooks")
    ledger = lake.table("ledger").write(spark.range(5).toDF("workbook_id"), "append")
    new_digests_df = loads.get_unlisted_digests(
        workbooks_df, ledger.read(), "workbook_id"
    )
    assert new_digests_df.count() == workbooks_df.count() - 5
    plan = get_executed_plan(new_digests_df)
    assert plan.index("Exchange") < plan.index("sha2(")


def test_insert_new_records_is_idempotent(spark, database):
    target = create_pair_table(database, "units", [("a", None)])
    source_df = make_pair_df(
        spark, [("a", None), ("a", ""), ("a", "")]
    ).withColumnRenamed("id", "line")
    assert collect_tuples(loads.insert_new_records(source_df, ["line"], target)) == [
        (2, "a", "")
    ]
    assert collect_tuples(loads.insert_new_records(source_df, ["line"], target)) == []
    assert count_row_values(target) == bag([("a", None), ("a", "")])
    with pytest.raises(SchemaMismatch):
        loads.insert_new_records(source_df.drop("v"), ["line"], target)


def test_each_row_is_written_once_to_target_or_quarantine(spark, database, odd_dir):
    source_df, categories_df = read_tables(
        spark, odd_dir, "codes_left", "unit_categories"
    )
    target = database.table("units")
    quarantine = database.table("quarantine")
    loads.load_valid_rows(
        with_rule_violations(source_df, categories_df), target, quarantine, "append"
    )
    assert bag(target.read()) + bag(quarantine.read().drop("rules")) == bag(source_df)


def test_refresh_logs_each_phase_and_stops_on_failure(lake, tmp_path, caplog):
    folder = write_input_folder(tmp_path, {"a.xlsx": build_register_workbook("A")})
    left = create_pair_table(lake, "left", [])
    right = lake.table("right")
    warehouse = lake.table("mart")
    with caplog.at_level(logging.INFO, "evenkeel"), pytest.raises(SchemaMismatch):
        refresh(folder, left, right, str(tmp_path / "stage"), warehouse)
    assert "phase load done" in caplog.text and "phase sync failed" in caplog.text
    assert read_object_names(right) == ["A"] and not warehouse.exists()
