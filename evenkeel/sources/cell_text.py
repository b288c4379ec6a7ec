"""Conversion of spreadsheet cells to rows of strings, shared by the .xls and .xlsx readers."""

import re
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Self

# Ids of the built-in date and time number formats, including the East Asian ones.
_BUILT_IN_DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# Literal parts of a format code: quoted, escaped, padding and bracketed sections.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


@dataclass(frozen=True)
class NumberStyles:
    """A workbook's date-formatted cell styles and its date system (1900 or 1904)."""

    date_styles: frozenset[int]
    counts_from_1904: bool

    @classmethod
    def of(
        cls, format_ids: Iterable[int], format_codes: Mapping[int, str], from_1904: bool
    ) -> Self:
        """Build an instance from each style's format id and the workbook's custom format codes."""

        def is_date_format(format_id: int) -> bool:
            if format_id in format_codes:
                return bool(
                    re.search(
                        "[dmyhs]",
                        _FORMAT_LITERAL_PATTERN.sub(
                            "", format_codes[format_id]
                        ).lower(),
                    )
                )
            return format_id in _BUILT_IN_DATE_FORMATS

        return cls(
            frozenset(style for style, f in enumerate(format_ids) if is_date_format(f)),
            from_1904,
        )

    def text(self, number: int | float, style: int) -> str:
        """Format a numeric cell as an ISO date, an integer or its shortest plain decimal form."""
        if style in self.date_styles and number >= 0:
            # Fall back to numeric formatting if the value is outside the supported date range.
            with suppress(OverflowError):
                elapsed = timedelta(seconds=round(number * 86400))
                return format_datetime(self._day_zero(number) + elapsed)
        return format(Decimal(repr(number or 0)), "f").removesuffix(".0")

    def _day_zero(self, serial: float) -> datetime:
        if self.counts_from_1904:
            return datetime(1904, 1, 1)
        # Excel's serial 60 is the nonexistent 1900-02-29, so lower serials use an epoch a day later.
        return datetime(1899, 12, 31 if serial < 60 else 30)


def format_datetime(timestamp: datetime) -> str:
    """Format a datetime as ``yyyy-MM-dd HH:mm:ss``, omitting the time at midnight."""
    return (
        timestamp.replace(tzinfo=None)
        .isoformat(" ", "seconds")
        .removesuffix(" 00:00:00")
    )


def cells_to_rows(
    cells: Iterable[tuple[int, int, str | None]],
) -> dict[int, list[str | None]]:
    """Group cells by row number, filling gaps with None and dropping empty rows and trailing blanks."""
    rows = {}
    for row_no, column_index, text in cells:
        if text:
            row = rows.setdefault(row_no, [])
            row.extend([None] * (column_index + 1 - len(row)))
            row[column_index] = text
    return rows
