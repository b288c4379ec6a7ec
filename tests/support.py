"""Helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from evenkeel.frames import create_small_df
from evenkeel.register import CODE_COLUMNS
from evenkeel.settings import HOT_KEY_ROWS_CONF

LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_CONF: "4"}
CODES_SCHEMA = ", ".join(f"{name} string" for name in CODE_COLUMNS)
PAIR_SCHEMA = "id long, k string, v string"


@contextmanager
def session_settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def bag(rows) -> Counter:
    """Return the rows as a multiset, treating NaN values as equal."""

    def to_hashable(value):
        if isinstance(value, float) and math.isnan(value):
            return "not a number"
        return tuple(value) if isinstance(value, list) else value

    records = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(to_hashable, row)) for row in records)


def read_file_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a Parquet table from the data directory as tuples, without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_duckdb_query(data_dir: str, query: str) -> tuple[list[str], Counter]:
    """Query the data directory with DuckDB and return the column names and a multiset of rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), bag(result.fetchall())


def make_pair_df(spark, pairs) -> DataFrame:
    """Create a DataFrame from string pairs, with sequential IDs starting at 1."""
    return create_small_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs, 1)], PAIR_SCHEMA
    )


def create_pair_table(database, name, pairs):
    return database.table(name).write(
        make_pair_df(database.spark, pairs), "overwrite", ["id"]
    )


def count_row_values(table) -> Counter:
    return bag(table.read().drop("id"))


def assert_unique_ids(rows: DataFrame, *group_columns: str) -> None:
    ids = collect_tuples(rows.select("id", *group_columns))
    assert len(set(ids)) == len(ids)
    assert all(row[0] is not None for row in ids)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_work(spark):
    """Yield a Counter that is populated on exit with the block's input and shuffle metrics."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = spark_context.dagScheduler().numTotalJobs()
    yield metrics
    spark_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, spark_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        # Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = spark_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
            )


@contextmanager
def jvm_default(kind, value):
    """Temporarily override the JVM's default ``TimeZone`` or ``Locale``."""
    original = kind.getDefault()
    kind.setDefault(value)
    try:
        yield
    finally:
        kind.setDefault(original)
