from struct import pack

import pytest

from evenkeel.sources import xls, xlsx
from evenkeel.sources.cell_text import NumberStyles
from tests import xls_files
from tests.xls_files import record, section
from tests.xlsx_files import build_xlsx_package

RICH_TEXT_XML = "<si><r><t>Ri</t></r><r><t xml:space='preserve'>ch </t></r><rPh><t>guide</t></rPh></si>"


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>1</v></c>', "Rich "),
        ('<c t="inlineStr"><is><t> N/A&#13;\n</t></is></c>', " N/A\r\n"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>', "a\rb_x000D_"),
        ('<c t="str"><f>TRIM("x ")</f><v>x</v></c>', "x"),
        ("<c><f>1+1</f></c>", None),
        ('<c t="e"><v>#N/A</v></c>', None),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ("<c><v>17.0</v></c>", "17"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>1E+22</v></c>", "1" + "0" * 22),
        ("<c><v>1.2E-7</v></c>", "0.00000012"),
        ("<c><v>1.1000000000000001</v></c>", "1.1"),
        ("<c><v>9007199254740993</v></c>", "9007199254740993"),
        ('<c s="1"><v>43831</v></c>', "2020-01-01"),
        ('<c s="1"><v>59</v></c>', "1900-02-28"),
        ('<c s="1"><v>99999999</v></c>', "99999999"),
        ('<c s="2"><v>43831.5208333333</v></c>', "2020-01-01 12:30:00"),
        ('<c s="3"><v>43831</v></c>', "43831"),
        ('<c t="d"><v>2020-01-01T00:00:00Z</v></c>', "2020-01-01"),
    ],
)
def test_xlsx_cell_text(cell, text):
    content = build_xlsx_package(
        f"<row>{cell}</row>", shared_strings=f"<si><t/></si>{RICH_TEXT_XML}"
    )
    assert list(xlsx.first_sheet_cells(content)) == [(0, 0, text)]


def test_xlsx_infers_missing_cell_references_from_previous_position():
    rows = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert list(xlsx.first_sheet_cells(build_xlsx_package(rows))) == [
        (2, 27, "1"),
        (2, 28, "2"),
        (3, 0, "3"),
    ]


def test_xlsx_parses_rows_and_strings_across_read_chunks():
    texts = ["ї" * (n * 97 % 30_000) + str(n) for n in range(400)]
    strings = "".join(f"<si><t>{text}</t></si>" for text in texts)
    rows = "".join(f'<row><c t="s"><v>{n % 400}</v></c></row>' for n in range(4000))
    cells = xlsx.first_sheet_cells(build_xlsx_package(rows, shared_strings=strings))
    assert list(cells) == [(n, 0, texts[n % 400]) for n in range(4000)]


def test_recognizes_east_asian_built_in_date_formats():
    styles = NumberStyles.of([31, 57, 37], {}, from_1904=False)
    assert [styles.text(45000, style) for style in range(3)] == ["2023-03-15"] * 2 + [
        "45000"
    ]


def test_xlsx_supports_1904_date_system():
    content = build_xlsx_package(
        '<row><c s="1"><v>1</v></c></row>', settings='<workbookPr date1904="1"/>'
    )
    assert list(xlsx.first_sheet_cells(content)) == [(0, 0, "1904-01-02")]


@pytest.mark.parametrize(
    "padding", [0, 1, 900], ids=["small", "ordinary", "over_7_megabytes"]
)
def test_xls_cell_text(padding):
    # The second shared string switches from one-byte to two-byte characters in a CONTINUE record.
    # Its trailing formatting run is also split across records.
    global_records = [
        record(0x41E, "HHB", 164, 5, 0, tail=b"yy-mm"),
        record(0xE0, "HH", 0, 0),
        record(0xE0, "HH", 0, 164),
        record(0xFC, "IIHB", 3, 3, 1, 0, tail=b"\xe9" + pack("<HBH", 5, 8, 1) + b"ab"),
        record(0x3C, "B", 1, tail="ї😀".encode("utf-16-le") + b"\0\0"),
        record(0x3C, "2xHB", 4, 0, tail=b"last"),
        *[record(0x999, "8000x")] * padding,
    ]
    cell_records = [
        *(record(0xFD, "HHHI", 0, n, 0, n) for n in range(3)),
        record(0x203, "HHHd", 1, 0, 0, 0.25),
        record(0x203, "HHHd", 1, 1, 1, 43831.0),
        record(0x27E, "HHHi", 2, 0, 0, -17 << 2 | 2),
        record(0xBD, "HHHiHiH", 2, 1, 0, 1234 << 2 | 3, 0, 0x3FF80000, 2),
        section(record(0x203, "HHHd", 9, 9, 0, 9.0)),
        record(0x205, "HHHBB", 3, 0, 0, 1, 0),
        record(0x205, "HHHBB", 3, 1, 0, 42, 1),
        record(0x06, "HHHd6x", 4, 0, 0, 2.0),
        record(0x06, "HHHBxB3xH6x", 4, 1, 0, 1, 0, 0xFFFF),
        record(0x06, "HHH6xH6x", 4, 2, 0, 0xFFFF),
        record(0x207, "HB", 3, 0, tail=b"sum"),
        record(0x204, "HHHHB", 5, 0, 0, 2, 0, tail=b"NA"),
    ]
    rows = {}
    for row_no, col_no, text in xls.first_sheet_cells(
        xls_files.workbook(global_records, cell_records)
    ):
        rows.setdefault(row_no, {})[col_no] = text
    assert rows == {
        0: {0: "é", 1: "abї😀", 2: "last"},
        1: {0: "0.25", 1: "2020-01-01"},
        2: {0: "-17", 1: "12.34", 2: "1.5"},
        3: {0: "True", 1: None},
        4: {0: "2", 1: "False", 2: "sum"},
        5: {0: "NA"},
    }


def test_encrypted_xls_raises_value_error():
    with pytest.raises(ValueError, match="encrypted"):
        list(xls.first_sheet_cells(xls_files.workbook([record(0x2F, "H", 1)], [])))
