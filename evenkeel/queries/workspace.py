"""Helpers for reading a data directory and creating writable working copies of its tables."""

import secrets
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.frames import run_concurrently
from evenkeel.register import SURROGATE_KEY
from evenkeel.sources.parquet import ParquetDatabase, ParquetTable
from evenkeel.sources.scratch import is_local_mode, create_scratch_folder
from evenkeel.sources.sql import SqlDatabase, SqlTable
from evenkeel.sources.workbooks import write_workbook_files
from evenkeel.streaming.runner import StreamJob

REGISTERS = ("codes_left", "codes_right", "codes_third")
SCRATCH_DATABASE_URL_CONF = "spark.evenkeel.scratchDatabaseUrl"
_REPLAY_PERIODS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the data directory concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_sides(
    spark: SparkSession, data_dir: str, name: str = "codes"
) -> list[DataFrame]:
    """Read the left and right databases' copies of a table."""
    return read_tables(spark, data_dir, f"{name}_left", f"{name}_right")


def new_scratch_table(spark: SparkSession, name: str) -> ParquetTable:
    """Return a handle to a table in a new scratch folder, without creating the table."""
    return ParquetDatabase(spark, create_scratch_folder(spark)).table(name)


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write the DataFrame to a new scratch table and read it back."""
    return new_scratch_table(df.sparkSession, name).write(df, "overwrite").read()


class WorkingCopy(ParquetTable):
    """A writable copy of a source table that distinguishes original rows from inserted ones.

    All writes go to the scratch folder. Files in the data directory are never modified.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        super().__init__(spark, create_scratch_folder(spark), name)
        self.create_from(f"{data_dir}/{name}.parquet")
        self._last_old_id = self.highest_id()

    def read_with_old_ids(self) -> DataFrame:
        """Read the table with a leading ``old_id`` column, null for rows added since the copy."""
        return self.with_old_ids(self.read())

    def with_old_ids(self, df: DataFrame) -> DataFrame:
        """Prepend the ``old_id`` column to a DataFrame derived from this table."""
        old_id = F.when(F.col(SURROGATE_KEY) <= self._last_old_id, F.col(SURROGATE_KEY))
        return df.select(old_id.alias("old_id"), "*")


def create_working_copies(
    spark: SparkSession, data_dir: str, *names: str
) -> list[WorkingCopy]:
    """Create a `WorkingCopy` of each table concurrently."""
    return run_concurrently(
        spark, lambda name: WorkingCopy(spark, data_dir, name), names
    )


def unpack_workbooks(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "workbooks",
    extension: str = "xlsx",
) -> str:
    """Extract the workbook files stored in a table to a scratch folder and return its path."""
    folder = create_scratch_folder(spark)
    file_name = F.format_string(f"%d.{extension}", "workbook_id")
    write_workbook_files(read_table(spark, data_dir, table_name), file_name, folder)
    return folder


def replay_as_stream(
    log_df: DataFrame, job_factory: Callable[[DataFrame], StreamJob]
) -> None:
    """Replay a table through a streaming job, one ``received_at`` period at a time.

    The job stops after each period and resumes from its checkpoint, simulating scheduled runs.
    """
    spark = log_df.sparkSession
    received_day = F.unix_date(F.to_date("received_at"))
    input_dir = create_scratch_folder(spark)
    checkpoint_dir = create_scratch_folder(spark)
    min_day, max_day = (
        day or 0 for day in log_df.agg(F.min(received_day), F.max(received_day)).first()
    )
    period = F.floor(
        (received_day - min_day) * _REPLAY_PERIODS / (max_day - min_day + 1)
    )
    job = job_factory(spark.readStream.schema(log_df.schema).parquet(input_dir))
    for period_index in range(_REPLAY_PERIODS):
        log_df.filter(period == period_index).write.parquet(input_dir, mode="append")
        job.catch_up(checkpoint_dir)


@contextmanager
def scratch_sql_table(spark: SparkSession) -> Iterator[SqlTable]:
    """Yield a handle to a scratch SQL table that is dropped on exit.

    On a cluster, ``spark.evenkeel.scratchDatabaseUrl`` must point to a database that the executors
    can reach. In local mode it is optional and defaults to a new embedded Derby database.
    """
    name = f"evenkeel_{uuid.uuid4().hex}"
    url = spark.conf.get(SCRATCH_DATABASE_URL_CONF, None)
    if url is None:
        with embedded_database(spark) as database:
            yield database.table(name)
        return
    table = SqlDatabase(spark, url).table(name)
    try:
        yield table
    finally:
        if table.exists():
            table.database.execute(f"DROP TABLE {name}")


@contextmanager
def embedded_database(
    spark: SparkSession, *, guarded: bool = False
) -> Iterator[SqlDatabase]:
    """Yield an empty Derby database embedded in a local session's JVM, and shut it down on exit.

    If ``guarded`` is set, enable authentication and authorization and connect as the owner.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors can't reach an embedded database: set {SCRATCH_DATABASE_URL_CONF}"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    scheme, _, path = create_scratch_folder(spark).partition(":")
    # Use on-disk storage if Derby can access the scratch folder, so that tables can be large.
    url = f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path}/database"
    credentials = ("keeper", secrets.token_hex()) if guarded else ()
    database = SqlDatabase(spark, url, *credentials, connections=4)

    def shut_down() -> None:
        # Derby reports a successful shutdown as an exception.
        with suppress(Py4JJavaError):
            replace(database, url=f"{url};shutdown=true").execute()

    replace(database, url=f"{url};create=true").execute()
    try:
        if guarded:
            # Creating the first user enables authentication and authorization after a restart.
            database.execute(f"CALL SYSCS_UTIL.SYSCS_CREATE_USER{credentials}")
            shut_down()
        yield database
    finally:
        shut_down()
