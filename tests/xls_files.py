"""Build small synthetic .xls files from BIFF records."""

from struct import pack

from evenkeel.sources.xls import SIGNATURE

_SECTOR = 512
_SMALL_SECTOR = 64
_SMALL_LIMIT = 4096
_END = -2


def record(record_type: int, fmt: str = "", *values, tail: bytes = b"") -> bytes:
    payload = pack(f"<{fmt}", *values) + tail
    return pack("<HH", record_type, len(payload)) + payload


def section(*records: bytes) -> bytes:
    return record(0x809, "H14x", 0x600) + b"".join(records) + record(0x0A)


def workbook(global_records: list[bytes], cell_records: list[bytes]) -> bytes:
    """Build an .xls file with a chart sheet, then a worksheet (stored last) of the given cells."""

    def build_globals(offset):
        sheet_records = record(0x85, "IxB", offset, 2), record(
            0x85, "IxB", offset + 24, 0
        )
        return section(*sheet_records, *global_records)

    return _build_compound_file(
        build_globals(len(build_globals(0))) + section() + section(*cell_records)
    )


def text_workbook(rows: list[list | None]) -> bytes:
    """Build an .xls file whose worksheet contains the given rows of strings."""
    cell_records = [
        record(0x204, "HHHHB", row_no, col_index, 0, len(utf16) // 2, 1, tail=utf16)
        for row_no, row in enumerate(rows)
        for col_index, text in enumerate(row or [])
        if (utf16 := (text or "").encode("utf-16-le"))
    ]
    return workbook([], cell_records)


def _build_compound_file(stream: bytes) -> bytes:
    """Build an OLE compound file. Sector chains are reversed to force readers to follow them."""
    sectors, fat = [], []

    def append_chain(data, sector_size, target_sectors, target_fat):
        next_sector = _END
        for offset in reversed(range(0, len(data), sector_size)):
            target_sectors.append(
                data[offset : offset + sector_size].ljust(sector_size, b"\0")
            )
            target_fat.append(next_sector)
            next_sector = len(target_sectors) - 1
        return next_sector

    def write_stream(data):
        return append_chain(data, _SECTOR, sectors, fat)

    def pack_sector_ids(sector_ids):
        return pack(f"<{len(sector_ids)}i", *sector_ids)

    def pack_dir_entry(name, start_sector, size):
        return pack(
            "<64sH50xiI4x",
            f"{name}\0".encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            size,
        )

    mini_sectors, mini_fat = [], []
    use_mini_stream = len(stream) < _SMALL_LIMIT
    stream_start = (
        append_chain(stream, _SMALL_SECTOR, mini_sectors, mini_fat)
        if use_mini_stream
        else write_stream(stream)
    )
    root_entry = pack_dir_entry(
        "Root Entry",
        write_stream(b"".join(mini_sectors)),
        _SMALL_SECTOR * len(mini_sectors),
    )
    directory_start = write_stream(
        root_entry + pack_dir_entry("Workbook", stream_start, len(stream))
    )
    mini_fat_start = write_stream(pack_sector_ids(mini_fat))

    fat_bytes = pack_sector_ids(fat) + b"\xff" * (-4 * len(fat) % _SECTOR)
    fat_sector_ids = list(range(len(sectors), len(sectors) + len(fat_bytes) // _SECTOR))
    # The header lists the first 109 allocation table (FAT) sectors; one DIFAT sector lists the rest.
    difat_sector = pack_sector_ids(fat_sector_ids[109:]).ljust(_SECTOR, b"\xff")
    header = SIGNATURE + pack(
        "<22xH12xIi4xIi4xi4x",
        9,
        len(fat_sector_ids),
        directory_start,
        _SMALL_LIMIT,
        mini_fat_start,
        fat_sector_ids[-1] + 1,
    )
    header = (header + pack_sector_ids(fat_sector_ids[:109])).ljust(_SECTOR, b"\xff")
    return header + b"".join(sectors) + fat_bytes + difat_sector
