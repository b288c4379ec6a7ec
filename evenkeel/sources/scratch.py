"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evenkeel.sources.files import resolve_hadoop_path

SHARED_FOLDER = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if tasks run in the driver JVM rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    base_dir = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER} to a folder that every executor can reach"
            )
        base_dir = "file:" + tempfile.gettempdir()
    file_system, folder = resolve_hadoop_path(
        spark, f"{base_dir}/evenkeel-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return file_system.makeQualified(folder).toString()


class Snapshot:
    """A DataFrame materialized as Parquet in a scratch folder.

    ``rows`` reads the data back. It is isolated from source changes, has a truncated lineage, and
    gives Spark size statistics for join planning. ``count`` and the aggregates passed as keyword
    arguments (``totals``) are observed during the write, avoiding a second pass. When used as a
    context manager, the snapshot is discarded on exit.
    """

    def __init__(self, rows: DataFrame, **totals: Column):
        self._spark = rows.sparkSession
        self._folder = create_scratch_folder(self._spark)
        observation = Observation()
        aggregates = (expr.alias(name) for name, expr in totals.items())
        observed_df = rows.observe(
            observation, F.count("*").alias("count"), *aggregates
        )
        observed_df.write.mode("append").parquet(self._folder)
        self.totals = observation.get
        self.count: int = self.totals["count"]
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the snapshot's scratch folder. ``rows`` can't be used afterwards."""
        file_system, folder = resolve_hadoop_path(self._spark, self._folder)
        file_system.cancelDeleteOnExit(folder)
        file_system.delete(folder, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()
