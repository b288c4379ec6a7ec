"""Helpers for operators built entirely from native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.functions.rows import column


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced.

    Spark re-evaluates an expression at each reference inside a lambda, and the optimizer may inline
    a named column there. Binding the value to a lambda variable avoids both.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
