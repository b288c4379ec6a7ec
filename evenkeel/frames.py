"""Helpers for building DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.register import LEFT, RIGHT

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sides(left: DataFrame, right: DataFrame, side_col: str = "side") -> DataFrame:
    """Union two DataFrames, prepending a ``side_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(side).alias(side_col), "*")
        for side, df in ((LEFT, left), (RIGHT, right))
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix a temporary column name with underscores until it collides with no existing column."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimizer uses for join planning, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
