"""Normalize prompt, instruction and message records of any known layout into canonical turns.

A record's fingerprint is a hash of its non-null nested field paths, such as ``messages[].role``.
The fingerprint selects one of the declarative `LAYOUTS`. All layouts are compiled into a single
projection, so rows in the same table may use different layouts.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from evenkeel.functions.rows import column

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


class _Fields:
    """Access a record's or message's fields by path. Paths missing from the schema are null."""

    def __init__(self, value: Column | None, kind: DataType):
        self._value, self._kind = value, kind

    def _at(self, path: str) -> "_Fields":
        value, dtype = self._value, self._kind
        for name in filter(None, path.split(".")):
            if not isinstance(dtype, StructType) or name not in dtype.names:
                return _Fields(None, StructType())
            value = column(name) if value is None else value[name]
            dtype = dtype[name].dataType
        return _Fields(value, dtype)

    def each(self, path: str, func) -> Column | None:
        """Apply ``func`` to each array element's fields. Return None for a non-array path."""
        node = self._at(path)
        if not isinstance(node._kind, ArrayType):
            return None
        return F.transform(
            node._value, lambda item: func(_Fields(item, node._kind.elementType))
        )

    def text(self, path: str) -> Column:
        """Return the value at ``path`` as a string, joining array values with newlines."""
        head, is_array, rest = path.partition("[]")
        if is_array:
            parts = self.each(head, lambda item: item.text(rest))
            if parts is not None:
                return F.when(self.holds(path), F.array_join(parts, "\n"))
        elif not isinstance(
            (node := self._at(path))._kind, (StructType, ArrayType, MapType)
        ):
            return node._value.cast("string")
        return F.lit(None).cast("string")

    def holds(self, path: str) -> Column:
        """Check whether ``path`` is non-null, in at least one element of any array it traverses."""
        head, is_array, rest = path.partition("[]")
        if not is_array:
            return self.text(path).isNotNull()
        present = self.each(
            head, lambda item: item.holds(rest) if rest else F.lit(True)
        )
        return (
            F.lit(False)
            if present is None
            else F.array_contains(present, True).eqNullSafe(True)
        )


@dataclass(frozen=True)
class FieldLayout:
    """A layout with one or more fields per role, in turn order. All-null roles are skipped."""

    name: str
    roles: Mapping[str, Sequence[str]]

    @property
    def paths(self) -> list[str]:
        return [path for paths in self.roles.values() for path in paths]

    def turns(self, record: _Fields) -> Column:
        turns = []
        for role, paths in self.roles.items():
            parts = [record.text(path) for path in paths]
            text = F.concat_ws("\n\n", *(F.nullif(part, F.lit("")) for part in parts))
            turns.append(
                F.when(F.coalesce(*parts).isNotNull(), _turn_struct(F.lit(role), text))
            )
        return F.array_compact(F.array(*turns))


@dataclass(frozen=True)
class ListLayout:
    """A layout with an array of messages. Roles are preserved unless remapped by ``names``."""

    name: str
    messages: str
    role: str
    text: str
    names: Mapping[str, str] = field(default_factory=dict)
    system: str = "system"

    @property
    def paths(self) -> list[str]:
        nested_paths = (f"{self.messages}[].{path}" for path in (self.role, self.text))
        return [self.system, f"{self.messages}[]", *nested_paths]

    def turns(self, record: _Fields) -> Column:
        def to_turn(message: _Fields) -> Column:
            raw_role = message.text(self.role)
            mapped_roles = (
                F.when(raw_role == name, role) for name, role in self.names.items()
            )
            role = F.coalesce(*mapped_roles, raw_role, F.lit(""))
            return _turn_struct(role, F.coalesce(message.text(self.text), F.lit("")))

        system = FieldLayout(self.name, {"system": [self.system]}).turns(record)
        messages = record.each(self.messages, to_turn)
        return (
            system
            if messages is None
            else F.coalesce(F.concat(system, messages), system)
        )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


Layout = FieldLayout | ListLayout

# Common layouts of published chat and instruction datasets.
LAYOUTS: tuple[Layout, ...] = (
    ListLayout("turns", "turns", role="role", text="text"),
    ListLayout("messages", "messages", role="role", text="content"),
    ListLayout("message_parts", "messages", role="role", text="content[].text"),
    ListLayout("contents", "contents", "role", "parts[].text", {"model": "assistant"}),
    ListLayout(
        "speakers",
        "conversations",
        "from",
        "value",
        {"human": "user", "gpt": "assistant"},
    ),
    FieldLayout(
        "prompt",
        {
            "system": ["system"],
            "user": ["prompt"],
            "assistant": ["completion", "response"],
        },
    ),
    FieldLayout(
        "instruction",
        {
            "system": ["system"],
            "user": ["instruction", "context", "input"],
            "assistant": ["output", "response"],
        },
    ),
    FieldLayout(
        "question",
        {
            "system": ["system_prompt"],
            "user": ["question"],
            "assistant": ["answer", "response"],
        },
    ),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return the fingerprint of a record whose non-null layout paths are exactly ``paths``."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _fingerprints(layout: Layout) -> Iterator[str]:
    """Yield a fingerprint for every subset of the layout's paths, as all fields are optional."""
    for count in range(len(layout.paths) + 1):
        yield from map(fingerprint, combinations(layout.paths, count))


def normalize_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text) columns to each record.

    The first matching layout is used, and fields outside all layouts are ignored. A null role or
    text in a message array becomes an empty string, and an all-null record has no turns. Records
    that mix fields from several layouts are ambiguous, so they are kept with null layout and turns.
    """
    record = _Fields(None, df.schema)
    paths = sorted({path for layout in layouts for path in layout.paths})
    present_paths = F.concat_ws(
        "\n", *(F.when(record.holds(path), path) for path in paths)
    )
    hashed_df = df.withColumn(
        "fingerprint", F.substring(F.sha2(present_paths, 256), 1, 16)
    )
    name = turns = F.when(F.lit(False), None)
    for layout in layouts:
        is_match = F.col("fingerprint").isin(list(_fingerprints(layout)))
        name = name.when(is_match, layout.name)
        turns = turns.when(is_match, layout.turns(record))
    return hashed_df.withColumns({"layout": name, "turns": turns.cast(_TURNS_SCHEMA)})


def nest_turn_rows(
    df: DataFrame, key_col: str = "conv_id", order_col: str = "turn"
) -> DataFrame:
    """Aggregate rows of ``role`` and ``text`` into one ``turns`` array per conversation key.

    Duplicate rows are preserved. Turns are sorted by ``order_col`` with nulls last, then by role
    and text. Rows with a null key are dropped. Each conversation becomes a single row, as does its
    formatted text, so it must fit in a task's memory.
    """
    position = column(order_col)
    turn = F.struct(
        position.isNull().alias("unplaced"), position.alias("place"), "role", "text"
    )
    keyed_df = df.filter(column(key_col).isNotNull())
    return keyed_df.groupBy(column(key_col)).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
