"""Generate a small synthetic dataset with a high density of edge cases.

Values are sampled from small pools, so nulls, duplicates, ties, cycles and near-duplicates
frequently occur together.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from evenkeel.register import CODE_COLUMNS
from tests import xls_files
from tests.xlsx_files import text_workbook

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_CODE_FIELDS = dict.fromkeys(CODE_COLUMNS, _TEXT)
_FACT_FIELDS = dict(
    id=_LONG,
    unit_code=_TEXT,
    as_of=pa.date32(),
    population=_INT,
    area_km2=pa.decimal128(12, 3),
    elevation_m=pa.float64(),
    is_seat=pa.bool_(),
    updated_at=_TIME,
    remark=_TEXT,
)
_WORKBOOK_FIELDS = dict(
    workbook_id=_LONG, file_name=_TEXT, received_at=_TIME, content=pa.binary()
)
_SCHEMAS = {
    **dict.fromkeys(
        ["codes_left", "codes_right", "codes_third"], dict(id=_LONG, **_CODE_FIELDS)
    ),
    **dict.fromkeys(["facts_left", "facts_right"], _FACT_FIELDS),
    "archive_facts": dict(**_FACT_FIELDS, object_name=_TEXT),
    **dict.fromkeys(["workbooks", "legacy_workbooks"], _WORKBOOK_FIELDS),
    "sheet_files": dict(
        file_id=_LONG,
        file_name=_TEXT,
        office=_TEXT,
        edition_date=pa.date32(),
        received_at=_TIME,
    ),
    "sheet_rows": dict(file_id=_LONG, row_no=_INT, cells=pa.list_(_TEXT)),
    "code_edits": dict(
        edit_id=_LONG,
        side=_TEXT,
        edit_kind=_TEXT,
        row_id=_LONG,
        edited_at=_TIME,
        received_at=_TIME,
        **_CODE_FIELDS,
    ),
    "catalog_columns": dict(
        table_name=_TEXT,
        side=_TEXT,
        ordinal=_INT,
        column_name=_TEXT,
        data_type=_TEXT,
        max_length=_INT,
        is_nullable=pa.bool_(),
        refers_to=_TEXT,
    ),
    "match_labels": dict(pair_id=_LONG, left_id=_LONG, right_id=_LONG, same_unit=_INT),
    "unit_categories": dict(category=_TEXT, category_name=_TEXT, unit_depth=_INT),
}

_CATEGORIES = [("R", "province", 1), ("D", "district", 2), ("V", "village", 4)]
_UNIT_CODES = [f"QZ{n:014d}" for n in range(9)] + [
    "QZ00000000000001\n",
    "",
    "nan",
    "😀",
    "￮",
]
_NAMES = [
    None,
    "",
    " ",
    "nan",
    "NA",
    "Öby",
    "Öby",
    "öby ",
    " ÖBY",
    "Öbi",
    "byÖ",
    "Бір",
    "Бip",
    "a😀b",
    "ab",
    "x\r\ny",
    "x y",
    "o'\"k;",
    "w" * 300,
    "w" * 299 + "z",
]
# The first timestamp doesn't exist in New York because it falls in the daylight saving gap.
_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    datetime(2024, 7, 15),
]
_DELAYS = [
    timedelta(microseconds=n)
    for n in (0, 1, 10**6, 10**6 + 1, 36 * 10**8, 36 * 10**8 + 1)
]
_DAYS = [None, *(date(2023, month, 1) for month in range(1, 6))]
_IDS = [*range(-5, 200), *range(2**32, 2**32 + 20)]


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table and return the directory path.

    Omitted tables are written empty, except ``unit_categories``, which has default rows.
    """
    rows_by_table = {"unit_categories": _CATEGORIES, **rows_by_table}
    for name, fields in _SCHEMAS.items():
        records = [
            dict(zip(fields, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_table_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate random test rows, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    units = [(None,) * 7, *(_generate_unit(rng) for _ in range(60))]
    units += [(*choice(units)[:6], choice(_NAMES)) for _ in range(70)]
    units += [units[1]] * 60

    def generate_code_rows(ids):
        return [(row_id, *choice(units)) for row_id in ids]

    unit_samples = [
        [choice(units[:12] + units[60:80]) for _ in range(8)] for _ in range(3)
    ]
    grids = [_generate_grid(rng, choice(unit_samples)) for _ in range(50)]
    # Include deliberately corrupt files: empty, plain text, and truncated.
    files = [
        *map(text_workbook, grids[:10]),
        b"",
        b"a;b;c",
        text_workbook(grids[0])[:300],
    ]
    return {
        "codes_left": generate_code_rows(rng.sample(_IDS, 150)),
        "codes_right": generate_code_rows(rng.sample(_IDS, 140)),
        "codes_third": generate_code_rows(rng.choices([None, *_IDS[::6]], k=90)),
        "facts_left": _generate_facts(rng),
        "facts_right": _generate_facts(rng),
        "workbooks": [
            (n, "units.xlsx", choice(_TIMES), choice(files)) for n in range(30)
        ],
        "sheet_files": [
            (n, "units.xlsx", choice("ab"), choice(_DAYS), choice(_TIMES))
            for n in range(3, 54)
        ],
        "sheet_rows": [
            (file_id, row_no, cells)
            for file_id, grid in enumerate(grids)
            for row_no, cells in enumerate(grid)
            if rng.random() < 0.95
        ],
        "code_edits": _generate_edits(rng, units),
        "catalog_columns": _generate_catalog(rng),
        "match_labels": [
            (n, choice(_IDS[:20]), choice(_IDS), choice([0, 1, None, 2]))
            for n in range(120)
        ],
        "archive_facts": [
            (*row, choice(["a\0b", *_NAMES])) for row in _generate_facts(rng)
        ],
        "legacy_workbooks": [
            (n, "units.xls", _TIMES[0], content)
            for n, content in enumerate(
                [*map(xls_files.text_workbook, grids), b"", b"a;b;c"]
            )
        ],
    }


def _generate_unit(rng: random.Random) -> tuple:
    depth = rng.randint(1, 5)
    levels = [
        rng.choice([None, *_UNIT_CODES[: 2 if n < 2 else None]]) if n < depth else None
        for n in range(5)
    ]
    return (
        *levels,
        rng.choice([None, "", "R", "D", "V", "V", "v", "/", "null"]),
        rng.choice(_NAMES),
    )


def _generate_grid(rng: random.Random, units: list[tuple]) -> list[list | None]:
    choice = rng.choice
    labels = [*CODE_COLUMNS, "object_name", "", None, "NA", "category.1"]
    header = choice(
        [
            list(CODE_COLUMNS),
            rng.sample(CODE_COLUMNS, 7),
            rng.choices(labels, k=7),
            None,
        ]
    )
    body = [[text or choice([None, "", "N/A"]) for text in unit] for unit in units]
    body += rng.choices(
        [None, [], ["", None], ["section"], choice(body), [None] * 9], k=2
    )
    rng.shuffle(body)
    if rng.random() < 0.15:
        body = choice([[], body[:1], [*body, ["x"] * 8], [["narrow"] * 6]])
    preamble = choice(
        [[["title"], []]] * 6 + [[["title"]], [["title"], None, ["note"]]]
    )
    footer = choice(
        [[["end"]]] * 5 + [[], [["end"], [""], None], [["end"] * 7, ["signed"]]]
    )
    return [*preamble, header, *body, *footer]


def _generate_facts(rng: random.Random) -> list[tuple]:
    def sample_value(default, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.2 else default

    return [
        (
            row_id,
            rng.choice([None, *_UNIT_CODES]),
            rng.choice(_DAYS),
            sample_value(2**31 - 1, -7),
            sample_value(Decimal("0.100"), Decimal("0.105"), Decimal("0.106")),
            sample_value(0.0, -0.0, float("nan"), float("inf"), 0.0009, 0.0011, 1e22),
            sample_value(True, False),
            sample_value(
                _TIMES[0], _TIMES[1], *(_TIMES[0] + delay for delay in _DELAYS[:4])
            ),
            sample_value("", "nan", "NaN", "r" * 5000),
        )
        for row_id in rng.sample(_IDS, 200)
    ]


def _generate_edits(rng: random.Random, units: list[tuple]) -> list[tuple]:
    choice, edits = rng.choice, []
    for edit_id in range(160):
        side = choice(["left", "right"] * 5 + ["LEFT"])
        edit_kind = choice(["insert", "insert", "update", "delete", "Insert"])
        edited_at = choice(_TIMES) + choice(_DELAYS)
        received_at = edited_at + choice(
            [*_DELAYS, timedelta(days=100), timedelta(days=200)]
        )
        row = (None,) * 7 if edit_kind == "delete" else choice(units)
        edits.append(
            (edit_id, side, edit_kind, choice(_IDS[:30]), edited_at, received_at, *row)
        )
    return edits + rng.sample(edits, 20)


def _generate_catalog(rng: random.Random) -> list[tuple]:
    choice, rows = rng.choice, []
    tables = [f"s.t{n}" for n in range(40)]

    def generate_column(table_idx):
        refers_to = choice(
            [
                None,
                None,
                "s.gone",
                choice(tables[max(0, table_idx - 4) : table_idx + 2]),
            ]
        )
        name = choice(["id", "ID", "a", "A", "b"])
        return (
            name,
            choice(["int", "string"]),
            choice([None, 5]),
            choice([True, False]),
            refers_to,
        )

    for table_idx, table in enumerate(tables):
        columns = [generate_column(table_idx) for _ in range(choice([1, 2, 3, 9]))]
        for side in choice(
            [["left", "right"]] * 5 + [["left"], ["right", "Left"], ["other"]]
        ):
            side_columns = [
                generate_column(table_idx) if rng.random() < 0.15 else column
                for column in columns
            ]
            ordinals = sorted(rng.sample(range(-3, 40), len(side_columns)))
            rows += [
                (table, side, ordinal, *values)
                for ordinal, values in zip(ordinals, side_columns)
            ]
    return rows
