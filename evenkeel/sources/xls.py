"""Read the cells of a binary .xls file (BIFF8, Excel 97-2003). Runs inside a Spark task.

Layouts follow the published specifications [MS-CFB] for the container and [MS-XLS] for the records.
"""

import io
from collections.abc import Iterator, Sequence
from struct import iter_unpack, pack, unpack, unpack_from

from evenkeel.sources.cell_text import NumberStyles

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

# Record types, named as in the specification.
_FORMULA = 0x06
_EOF = 0x0A
_DATE1904 = 0x22
_FILEPASS = 0x2F
_CONTINUE = 0x3C
_BOUNDSHEET = 0x85
_MULRK = 0xBD
_XF = 0xE0
_SST = 0xFC
_LABELSST = 0xFD
_NUMBER = 0x203
_LABEL = 0x204
_BOOLERR = 0x205
_STRING = 0x207
_RK = 0x27E
_FORMAT, _BOF = 0x41E, 0x809


def first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str | None]]:
    """Yield (row, column, text), zero-indexed, for each cell of the first worksheet in tab order."""
    stream = _read_workbook_stream(content)
    sheet_offset, shared_strings, styles = _parse_workbook_globals(stream)
    for record in _iter_records(stream, sheet_offset):
        if record.kind in (_LABELSST, _LABEL, _NUMBER, _BOOLERR, _FORMULA):
            row_index, col_index, style_index = record.take("HHH", 6)
            yield row_index, col_index, _read_cell_text(
                record, shared_strings, styles, style_index
            )
        elif record.kind == _STRING:
            # A STRING record holds the text result of the preceding formula.
            yield row_index, col_index, record.take_text()
        elif record.kind in (_RK, _MULRK):
            row_index, first_col = record.take("HH", 4)
            for col_index in range(first_col, first_col + (record.size - 4) // 6):
                style_index, rk_value = record.take("Hi", 6)
                yield row_index, col_index, styles.text(
                    _decode_rk_number(rk_value), style_index
                )


class _Record:
    """A sequential reader over one BIFF record and its CONTINUE records."""

    def __init__(self, kind: int, fragments: Sequence[bytes]):
        self.kind = kind
        self.size = sum(map(len, fragments))
        self._pieces = [io.BytesIO(fragment) for fragment in reversed(fragments)]

    def take(self, layout: str, size: int) -> tuple:
        data = self._pieces[-1].read(size)
        while len(data) < size:
            self._pieces.pop()
            data += self._pieces[-1].read(size - len(data))
        return unpack(f"<{layout}", data)

    def take_text(self) -> str:
        """Read a string. Each CONTINUE record it spans starts with a new character width flag."""
        length, flags = self.take("HB", 3)
        trailer_size = 4 * self.take("H", 2)[0] if flags & 8 else 0
        trailer_size += self.take("I", 4)[0] if flags & 4 else 0
        utf16 = b""
        while remaining := 2 * length - len(utf16):
            if flags & 1:
                utf16 += self._pieces[-1].read(remaining)
            else:
                utf16 += (
                    self._pieces[-1]
                    .read(remaining // 2)
                    .decode("latin-1")
                    .encode("utf-16-le")
                )
            if len(utf16) < 2 * length:
                [flags] = self.take("B", 1)
        self.take(f"{trailer_size}x", trailer_size)
        return utf16.decode("utf-16-le")


def _iter_records(stream: bytes, offset: int) -> Iterator[_Record]:
    """Yield the records of the substream that starts at ``offset``, skipping embedded charts."""
    depth = 0
    while True:
        kind = unpack_from("<H", stream, offset)[0]
        fragments = []
        while not fragments or stream[offset : offset + 2] == pack("<H", _CONTINUE):
            [size] = unpack_from("<H", stream, offset + 2)
            fragments.append(stream[offset + 4 : offset + 4 + size])
            offset += 4 + size
        depth += (kind == _BOF) - (kind == _EOF)
        if depth <= 0:
            return
        if depth == 1:
            yield _Record(kind, fragments)


def _parse_workbook_globals(stream: bytes) -> tuple[int, list[str], NumberStyles]:
    """Return the first worksheet's offset, the shared strings and the cell styles."""
    sheets = []
    shared_strings = []
    format_ids = []
    format_codes = {}
    uses_1904_epoch = False
    for record in _iter_records(stream, 0):
        if record.kind == _FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record.kind == _BOUNDSHEET:
            sheets.append(record.take("IxB", 6))
        elif record.kind == _SST:
            shared_strings = [
                record.take_text() for _ in range(record.take("4xI", 8)[0])
            ]
        elif record.kind == _XF:
            format_ids.append(record.take("2xH", 4)[0])
        elif record.kind == _FORMAT:
            [format_id] = record.take("H", 2)
            format_codes[format_id] = record.take_text()
        elif record.kind == _DATE1904:
            uses_1904_epoch = record.take("H", 2) == (1,)
    worksheet_offsets = [offset for offset, sheet_type in sheets if sheet_type == 0]
    return (
        worksheet_offsets[0],
        shared_strings,
        NumberStyles.of(format_ids, format_codes, uses_1904_epoch),
    )


def _read_cell_text(
    record: _Record, shared_strings: list[str], styles: NumberStyles, style_index: int
) -> str | None:
    if record.kind == _LABELSST:
        return shared_strings[record.take("I", 4)[0]]
    if record.kind == _LABEL:
        return record.take_text()
    if record.kind == _BOOLERR:
        bool_value, is_error = record.take("??", 2)
        return None if is_error else str(bool_value)
    [value] = record.take("8s", 8)
    if record.kind == _FORMULA and value.endswith(b"\xff\xff"):
        result_type, bool_value = unpack("<Bx?5x", value)
        return str(bool_value) if result_type == 1 else None
    return styles.text(unpack("<d", value)[0], style_index)


def _decode_rk_number(rk_value: int) -> int | float:
    """Decode a 30-bit integer or the top 30 bits of a double, dividing by 100 if bit 0 is set."""
    number = (
        rk_value >> 2 if rk_value & 2 else unpack("<d", pack("<4xi", rk_value & ~3))[0]
    )
    return number / 100 if rk_value & 1 else number


def _read_workbook_stream(content: bytes) -> bytes:
    """Extract the ``Workbook`` stream from a compound file by following its sector chain."""
    (
        sector_shift,
        num_fat_sectors,
        directory_start,
        mini_stream_cutoff,
        mini_fat_start,
        difat_sector,
    ) = unpack_from("<H12xIi4xIi4xi", content, 30)
    size = 1 << sector_shift
    sectors = [
        content[start : start + size] for start in range(size, len(content), size)
    ]
    fat_sector_ids = _unpack_int32s(content[76:512])
    while len(fat_sector_ids) < min(num_fat_sectors, len(sectors)):
        *difat_entries, difat_sector = _unpack_int32s(sectors[difat_sector])
        fat_sector_ids += difat_entries
    fat = _unpack_int32s(b"".join(sectors[n] for n in fat_sector_ids[:num_fat_sectors]))

    entries = list(
        iter_unpack("<64sH50xiI4x", _read_sector_chain(sectors, fat, directory_start))
    )
    for name, name_size, first_sector, length in entries:
        if name[:name_size].decode("utf-16-le").lower() != "workbook\0":
            continue
        if length < mini_stream_cutoff:
            # Small streams are stored in the root entry's mini stream, in 64-byte sectors.
            mini_stream = _read_sector_chain(sectors, fat, entries[0][2])
            fat = _unpack_int32s(_read_sector_chain(sectors, fat, mini_fat_start))
            sectors = [
                mini_stream[start : start + 64]
                for start in range(0, len(mini_stream), 64)
            ]
        return _read_sector_chain(sectors, fat, first_sector)[:length]
    raise ValueError("the file holds no workbook of the 1997 to 2003 format")


def _unpack_int32s(data: bytes) -> list[int]:
    return list(unpack(f"<{len(data) // 4}i", data))


def _read_sector_chain(
    sectors: Sequence[bytes], fat: Sequence[int], sector_id: int
) -> bytes:
    chunks = []
    while sector_id >= 0:
        if len(chunks) > len(sectors):
            raise ValueError("a chain of sectors runs in a circle")
        chunks.append(sectors[sector_id])
        sector_id = fat[sector_id]
    return b"".join(chunks)
