"""Spark jobs for loading spreadsheets and for comparing, reconciling and exporting tables."""

from evenkeel.errors import KeyViolation, Refusal, SchemaMismatch, UnusableFiles
from evenkeel.operators.compare import summary, symmetric_difference
from evenkeel.operators.sheets import SheetLayout
from evenkeel.plans.loads import load_workbooks, read_workbooks
from evenkeel.plans.merges import keep_newest, mirror
from evenkeel.plans.refresh import refresh
from evenkeel.sources.parquet import ParquetDatabase

__version__ = "0.2.0"

__all__ = [
    "KeyViolation",
    "ParquetDatabase",
    "Refusal",
    "SchemaMismatch",
    "SheetLayout",
    "UnusableFiles",
    "keep_newest",
    "load_workbooks",
    "mirror",
    "read_workbooks",
    "refresh",
    "summary",
    "symmetric_difference",
]
