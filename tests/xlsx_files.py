"""Build small synthetic .xlsx files and parse simple ones independently of the library's reader."""

import io
import re
from datetime import date, timedelta
from html import unescape
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

from evenkeel.operators.sheets import NULL_MARKERS
from evenkeel.register import CODE_COLUMNS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
# Style indexes: 0 = general, 1 = built-in date, 2 = custom date, 3 = number with a quoted unit.
_STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def build_xlsx_package(
    sheet_data: str, shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build a workbook whose first sheet contains `sheet_data` and is stored after the second."""

    def build_rels_xml(*targets):
        relationships = "".join(
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships {_PACKAGE_XMLNS}>{relationships}</Relationships>"

    sheets_xml = '<sheets><sheet name="Units" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets>'
    sheet_template = f"<worksheet {_MAIN_XMLNS}><sheetData>%s</sheetData></worksheet>"
    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}">{settings}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": sheet_template
        % '<row r="1"><c r="A1"><v>999</v></c></row>',
        "xl/worksheets/sheet2.xml": sheet_template % sheet_data,
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def text_workbook(rows) -> bytes:
    """Build a workbook from rows of strings, omitting cells whose value is None."""

    def build_row_xml(row_no, cells):
        cells_xml = "".join(
            f'<c r="{chr(65 + n)}{row_no}" t="inlineStr"><is><t>{escape(text, {"\r": "&#13;"})}</t>'
            "</is></c>"
            for n, text in enumerate(cells or [])
            if text is not None
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    return build_xlsx_package(
        "".join(build_row_xml(row_no, cells) for row_no, cells in enumerate(rows, 1))
    )


def build_register_workbook(*names: str) -> bytes:
    """Build a valid register workbook with one record per name."""
    data_rows = [["code", None, None, None, None, "V", name] for name in names]
    return text_workbook(
        [["List of units"], [], CODE_COLUMNS, *data_rows, ["End of list"]]
    )


def plain_reading(content: bytes) -> dict[int, list] | None:
    """Parse the first sheet with regexes. Return non-empty rows by index, or None if not a ZIP."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(xml):
        return unescape("".join(re.findall("<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.S
    )
    rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="(.*?)"', parts["_rels/workbook.xml.rels"]
    )[1]
    rows = {}
    for col_letter, row_no, attrs, body in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[sheet_path], re.S
    ):
        value = unescape("".join(re.findall("<v>(.*?)</v>", body, re.S)))
        if 't="s"' in attrs:
            value = extract_text(shared_strings[int(value)])
        elif "inlineStr" in attrs:
            value = extract_text(body)
        elif 't="b"' in attrs:
            value = str(value == "1")
        elif re.search('s="[12]"', attrs):
            value = str(date(1899, 12, 30) + timedelta(int(value)))
        elif "t=" not in attrs:
            value = value.removesuffix(".0")
        if value and 't="e"' not in attrs:
            cells = rows.setdefault(int(row_no) - 1, [])
            cells += [None] * (ord(col_letter) - 65 - len(cells)) + [value]
    return rows


def reference_records(content: bytes) -> list[tuple]:
    """Return the row number and code columns of each workbook record, computed in plain Python."""
    rows = plain_reading(content) or {}
    if max(map(len, rows.values()), default=0) != 7:
        return []
    return [
        (row_no, *(None if text in NULL_MARKERS else text for text in cells))
        for row_no, cells in rows.items()
        if 2 < row_no < max(rows) and len(cells) == 7 and cells[6] not in NULL_MARKERS
    ]


def reference_column_names(header: list, width: int) -> list[str]:
    """Derive unique column names from the header, naming labelled columns before unlabelled ones."""
    labels = (header + [None] * width)[:width]
    base_names = [label or f"Unnamed: {n}" for n, label in enumerate(labels)]
    names = {}
    for col_index in sorted(range(width), key=lambda n: not labels[n]):
        name, suffix = base_names[col_index], 0
        while name in names.values() or suffix and name in base_names:
            suffix += 1
            name = f"{base_names[col_index]}.{suffix}"
        names[col_index] = name
    return [names[col_index] for col_index in range(width)]
