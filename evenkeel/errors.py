"""Exceptions raised when a job rejects its input or aborts a write."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class Refusal(Exception):
    """Base exception for a job that deliberately skips some or all work for a known reason."""


class ColumnDifference(NamedTuple):
    """A schema mismatch at a 1-based column position. A side with no column there has None."""

    position: int
    left_name: str | None
    left_type: str | None
    right_name: str | None
    right_type: str | None

    def __str__(self) -> str:
        left = f"{self.left_name} {self.left_type}" if self.left_type else "nothing"
        right = f"{self.right_name} {self.right_type}" if self.right_type else "nothing"
        return f"column {self.position} is {left} on the left and {right} on the right"


class SchemaMismatch(Refusal):
    """Two tables differ in column names, order or types."""

    def __init__(self, differences: Sequence[ColumnDifference]):
        super().__init__("schemas differ: " + "; ".join(map(str, differences)))
        self.differences = list(differences)


class KeyViolation(Refusal):
    """A required key has null or duplicate values. ``keys`` lists every offending key."""

    def __init__(self, key: Sequence[str], keys: DataFrame, dataset_name: str):
        super().__init__(
            f"the key ({', '.join(key)}) is null or repeated in {dataset_name}"
        )
        self.keys = keys


class UnusableFiles(Refusal):
    """A load rejected some input files. ``files`` lists each with its rejection reason."""

    def __init__(self, files: DataFrame, outcome: str):
        super().__init__(f"not every spreadsheet could be used; {outcome}")
        self.files = files


class LossyCopyError(Refusal):
    """A copy would alter values. ``counts`` holds the number of affected values per column."""

    def __init__(self, vendor: str, counts: Mapping[str, int]):
        details = ", ".join(f"{count} of {name}" for name, count in counts.items())
        super().__init__(f"{vendor} can't hold some values as they are: {details}")
        self.counts = dict(counts)


class NotConvergedError(Refusal):
    """A live sync did not converge within its pass limit. ``reports`` holds each pass's result."""

    def __init__(self, reports: Sequence[tuple]):
        super().__init__(
            "the last pass allowed still found differences; run the sync again"
        )
        self.reports = list(reports)


class UnknownWriteModeError(Refusal, ValueError):
    """The write mode is neither ``append`` nor ``overwrite``."""


class UnknownColumnsError(Refusal, ValueError):
    """The rows being written have columns that are not in the target schema."""


class ConcurrentWriteError(Refusal):
    """Another job modified a Parquet table or staging directory during this write."""


class ConfigError(Refusal, ValueError):
    """A connection, table address or sheet layout is missing or invalid."""
