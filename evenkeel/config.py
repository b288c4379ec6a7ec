"""TOML configuration for Spark settings, named connections and the table pairs to sync."""

import os
import tomllib
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

from evenkeel.errors import ConfigError
from evenkeel.sources.parquet import ParquetDatabase
from evenkeel.sources.sql import SqlDatabase
from evenkeel.sources.tables import Table

DEFAULT_PATH = Path("evenkeel.toml")
_SQL_SETTINGS = (
    "url",
    "driver",
    "user",
    "password_env",
    "connections",
    "direct_append",
    "split_by",
    "options",
)


class Config:
    """Provides the Spark session and resolves ``connection:table`` addresses to tables.

    A connection is either a ``folder`` of Parquet tables or a JDBC ``url``. Passwords are not
    stored in the file: ``password_env`` names the environment variable to read. If ``path`` is
    omitted, ``evenkeel.toml`` in the working directory is used if it exists. ``split_by`` maps each
    table without an ``id`` to the integer partition column used for parallel reads.
    """

    def __init__(self, path: Path | None = None):
        self._settings = {}
        if path or DEFAULT_PATH.exists():
            try:
                self._settings = tomllib.loads(
                    (path or DEFAULT_PATH).read_text(encoding="utf-8")
                )
            except (OSError, tomllib.TOMLDecodeError) as error:
                raise ConfigError(
                    f"can't read {path or DEFAULT_PATH}: {error}"
                ) from error

    @cached_property
    def spark(self) -> SparkSession:
        """Get or create the Spark session, applying the settings in the ``[spark]`` section."""
        settings = dict(_flatten_settings("spark", self._settings.get("spark", {})))
        return (
            SparkSession.builder.appName("evenkeel").config(map=settings).getOrCreate()
        )

    def table(self, address: str) -> Table:
        """Resolve an address such as ``office:dbo.codes`` to a table, which may not exist yet."""
        connection_name, _, table_name = address.partition(":")
        if not table_name:
            raise ConfigError(f"{address!r} is not of the form connection:table")
        return self._table(connection_name, table_name)

    def existing_table(self, address: str) -> Table:
        """Resolve an address to a table, raising ``ConfigError`` if it does not exist."""
        table = self.table(address)
        if not table.exists():
            raise ConfigError(f"there is no table {address}")
        return table

    def pairs(self) -> list[tuple[Table, Table]]:
        """Return the table pairs configured under ``[[pairs]]``, in order."""
        return [
            (
                self.existing_table(pair.get("left", "")),
                self.existing_table(pair.get("right", "")),
            )
            for pair in self._settings.get("pairs", [])
        ]

    def _table(self, connection_name: str, table_name: str) -> Table:
        settings = dict(self._settings.get("connections", {}).get(connection_name, {}))
        if settings.keys() == {"folder"}:
            return ParquetDatabase(self.spark, settings["folder"]).table(table_name)
        if "url" not in settings or settings.keys() - _SQL_SETTINGS:
            allowed = ", ".join(_SQL_SETTINGS)
            raise ConfigError(
                f"connection {connection_name!r} needs either a folder or some of {allowed}"
            )
        if env_var := settings.pop("password_env", None):
            if env_var not in os.environ:
                raise ConfigError(
                    f"connection {connection_name!r} needs the environment variable {env_var}"
                )
            settings["password"] = os.environ[env_var]
        partition_col = settings.pop("split_by", {}).get(table_name)
        return SqlDatabase(self.spark, **settings).table(table_name, partition_col)


def _flatten_settings(prefix: str, settings: Mapping) -> Iterator[tuple[str, object]]:
    """Flatten settings into the dotted keys Spark expects, which TOML parses as nested tables."""
    for key, value in settings.items():
        if isinstance(value, Mapping):
            yield from _flatten_settings(f"{prefix}.{key}", value)
        else:
            yield f"{prefix}.{key}", value
