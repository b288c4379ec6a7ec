"""Compare the workbook jobs with a reference implementation that reads one file at a time."""

import pytest

from evenkeel.operators.sheets import NULL_MARKERS
from evenkeel.queries import streams, workbooks
from evenkeel.queries.workspace import REGISTERS
from evenkeel.sources import cell_text, xls
from tests.support import assert_unique_ids, bag, read_file_rows
from tests.xlsx_files import (
    reference_column_names,
    plain_reading,
    reference_records,
    text_workbook,
)


@pytest.fixture
def contents(data_dir):
    return {row[0]: row[3] for row in read_file_rows(data_dir, "workbooks")}


@pytest.fixture
def records(contents):
    return [
        record[1:]
        for content in contents.values()
        for record in reference_records(content)
    ]


def test_decode(spark, data_dir, contents):
    expected = [
        (workbook_id, *row)
        for workbook_id, content in contents.items()
        for row in (plain_reading(content) or {}).items()
    ]
    assert bag(workbooks.workbook_decode(spark, data_dir)) == bag(expected)


def test_intake_report(spark, data_dir, contents):
    def build_expected_report(content):
        if (rows := plain_reading(content)) is None:
            return "unreadable", None, 0
        width = max(map(len, rows.values()), default=0)
        count = len(reference_records(content))
        return (
            "wrong_width" if width != 7 else "ok" if count else "no_records",
            width,
            count,
        )

    expected = [
        (workbook_id, *build_expected_report(content))
        for workbook_id, content in contents.items()
    ]
    assert bag(workbooks.workbook_intake_report(spark, data_dir)) == bag(expected)


def test_overwrite(spark, data_dir, records):
    target_df = workbooks.workbook_load_overwrite(spark, data_dir)
    assert bag(target_df.drop("id")) == bag(records)
    assert_unique_ids(target_df)


def test_append(spark, data_dir, records):
    target_df = workbooks.workbook_load_append(spark, data_dir)
    appended_rows = [(None, *record) for record in records]
    assert bag(target_df.drop("id")) == bag(
        read_file_rows(data_dir, "codes_right") + appended_rows
    )
    assert_unique_ids(target_df)


def test_load_with_column_names_from_header(spark, data_dir, contents):
    expected = []
    for rows in filter(None, map(plain_reading, contents.values())):
        columns = reference_column_names(rows.get(2, []), max(map(len, rows.values())))
        for cells in (
            cells for row_no, cells in rows.items() if 2 < row_no < max(rows)
        ):
            record = {
                name: text
                for name, text in zip(columns, cells)
                if text not in (None, *NULL_MARKERS)
            }
            expected += [sorted(record.items())] if "object_name" in record else []
    loaded_rows = (
        workbooks.workbook_load_own_names(spark, data_dir).toArrow().to_pylist()
    )
    assert bag(
        sorted(item for item in row.items() if item[1]) for row in loaded_rows
    ) == bag(expected)


def test_xls_cleaning_matches_xlsx(spark, data_dir):
    def convert_to_xlsx(content):
        try:
            rows = cell_text.cells_to_rows(xls.first_sheet_cells(content))
        except Exception:
            return content
        return text_workbook(
            [rows.get(row_no) for row_no in range(max(rows, default=0) + 1)]
        )

    converted_files = (
        convert_to_xlsx(row[3]) for row in read_file_rows(data_dir, "legacy_workbooks")
    )
    expected = [
        record[1:]
        for content in converted_files
        for record in reference_records(content)
    ]
    assert bag(workbooks.legacy_workbook_load(spark, data_dir)) == bag(expected)


def test_all_targets(spark, data_dir, records):
    expected = []
    for name in REGISTERS:
        existing_rows = [row[1:] for row in read_file_rows(data_dir, name)]
        removed = set(existing_rows) - set(records)
        added = set(records) - set(existing_rows)
        expected.append(
            (name, len(existing_rows), len(records), len(removed), len(added))
        )
    assert bag(workbooks.workbook_load_all_targets(spark, data_dir)) == bag(expected)


def test_load_sync_export_end_to_end(spark, data_dir, records):
    left, right = (
        read_file_rows(data_dir, name) for name in ("codes_left", "codes_right")
    )
    synced = {row[1:] for row in left} - {row[1:] for row in right} - set(records)
    warehouse_df = workbooks.load_sync_export(spark, data_dir)
    assert bag(warehouse_df.drop("id")) == bag(
        right + [(None, *row) for row in (*records, *synced)]
    )
    assert_unique_ids(warehouse_df)


def test_streaming(spark, data_dir, contents):
    expected = [
        (workbook_id, *record)
        for workbook_id, content in contents.items()
        for record in reference_records(content)
    ]
    assert bag(streams.stream_workbook_load(spark, data_dir)) == bag(expected)
