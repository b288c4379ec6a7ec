"""Read the cells of an .xlsx file (Office Open XML). Runs inside a Spark task."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from typing import IO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

from evenkeel.sources.cell_text import NumberStyles, format_datetime

# Maximum sheet dimensions allowed by the format.
_MOST_ROWS, _MOST_COLUMNS = 1_048_576, 16_384
# OOXML escape sequences for characters that are not valid in XML.
_ESCAPED_CONTROL = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")
_BYTES_PER_READ = 16_384


def first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str | None]]:
    """Yield (row, column, text), zero-indexed, for each cell of the first worksheet in tab order."""
    workbook = _Workbook(content)
    col_index_cache = {}
    row_index = -1
    for row in workbook.first_sheet_rows():
        row_index = int(row.get("r", row_index + 2)) - 1
        col_index = -1
        for cell in row.findall(workbook.cell_tag):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in col_index_cache:
                col_index_cache[letters] = _column_position(letters)
            col_index = col_index_cache.get(letters, col_index + 1)
            if not (0 <= row_index < _MOST_ROWS and 0 <= col_index < _MOST_COLUMNS):
                raise ValueError(
                    f"cell {letters}{row_index + 1} lies outside the sheet"
                )
            yield row_index, col_index, workbook.cell_text(cell)


class _Workbook:
    """An open workbook, with the shared strings and styles that its cells refer to."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        [workbook_part] = self._links_of("")["officeDocument"].values()
        self._parts = self._links_of(workbook_part)
        self._book = fromstring(self._archive.read(workbook_part))
        self._ns = ns = self._book.tag.removesuffix("workbook")
        self.cell_tag = f"{ns}c"
        self._value_tag = f"{ns}v"
        self._inline_tag = f"{ns}is"
        self._text_tag, self._run_tag = f"{ns}t", f"{ns}r"
        self._styles = self._number_styles()
        self._strings = [
            self._rich_text(item)
            for part in self._parts.get("sharedStrings", {}).values()
            for item in _iter_children(self._archive.open(part), "*")
        ]

    def first_sheet_rows(self) -> Iterator[Element]:
        """Iterate over the first worksheet's row elements, skipping other tabs such as charts."""
        worksheets = self._parts.get("worksheet", {})
        for sheet in self._book.iter(f"{self._ns}sheet"):
            for attribute, rel_id in sheet.items():
                if attribute.endswith("}id") and rel_id in worksheets:
                    return _iter_children(
                        self._archive.open(worksheets[rel_id]), f"*/{self._ns}sheetData"
                    )
        raise ValueError("the workbook has no worksheet")

    def cell_text(self, cell: Element) -> str | None:
        """Return a cell's value as text, or None for an error or a formula with no cached result."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._inline_tag)
            return None if item is None else self._rich_text(item)
        raw_value = cell.findtext(self._value_tag)
        if not raw_value or cell_type == "e":
            return None
        match cell_type:
            case "s":
                return self._strings[int(raw_value)]
            case "b":
                return str(raw_value in ("1", "true"))
            case "d":
                return format_datetime(datetime.fromisoformat(raw_value))
            case "n":
                number = (
                    int(raw_value)
                    if raw_value.lstrip("-").isdigit()
                    else float(raw_value)
                )
                return self._styles.text(number, int(cell.get("s", 0)))
        return _unescape(raw_value)

    def _rich_text(self, item: Element) -> str:
        """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
        text = item.findtext(self._text_tag, "")
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        return _unescape(text) if "_x" in text else text

    def _links_of(self, part: str) -> dict[str, dict[str, str]]:
        """Return a part's relationship targets, keyed by relationship type and then by id."""
        folder, name = posixpath.split(part)
        targets_by_type = {}
        for rel in fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            rel_type = rel.get("Type").rpartition("/")[2]
            target = posixpath.normpath(posixpath.join(folder, rel.get("Target")))
            targets_by_type.setdefault(rel_type, {})[rel.get("Id")] = target.lstrip("/")
        return targets_by_type

    def _number_styles(self) -> NumberStyles:
        ns, format_ids, format_codes = self._ns, [], {}
        for part in self._parts.get("styles", {}).values():
            styles = fromstring(self._archive.read(part))
            cell_styles = styles.findall(f"{ns}cellXfs/{ns}xf")
            format_ids = [int(style.get("numFmtId", 0)) for style in cell_styles]
            custom_formats = styles.findall(f"{ns}numFmts/{ns}numFmt")
            format_codes = {
                int(fmt.get("numFmtId")): fmt.get("formatCode")
                for fmt in custom_formats
            }
        settings = self._book.iter(f"{ns}workbookPr")
        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        return NumberStyles.of(format_ids, format_codes, uses_1904_epoch)


def _iter_children(stream: IO[bytes], parent_path: str) -> Iterator[Element]:
    """Yield an element's children incrementally, without holding the whole XML tree in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    while chunk := stream.read(_BYTES_PER_READ):
        parser.feed(chunk)
        for parent in document.findall(parent_path):
            # The last child may continue in the next chunk.
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _column_position(letters: str) -> int:
    position = 0
    for letter in letters:
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1


def _unescape(text: str) -> str:
    return _ESCAPED_CONTROL.sub(lambda match: chr(int(match[1], 16)), text)
