"""File and path utilities for any file system in the cluster's Hadoop configuration."""

from contextlib import closing
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.frames import create_small_df


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every process resolves it to the same location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with the given content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def list_paths(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list everything at or under a path, with ``path`` and ``hidden`` columns.

    Spark scans skip hidden names, which start with ``_`` or ``.``. Like Spark's own file listing
    during scan planning, this listing stays inside the JVM.
    """
    paths_df = create_small_df(spark, [], "path string, hidden boolean")
    for depth in count():
        file_system, pattern = resolve_hadoop_path(spark, path + "/*" * depth)
        if not (statuses := file_system.globStatus(pattern)):
            return paths_df
        is_hidden = F.substring_index("path", "/", -max(depth, 1)).rlike(r"(\A|/)[_.]")
        paths_df = paths_df.union(
            _statuses_to_paths(spark, statuses).select("path", is_hidden)
        )


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject) -> DataFrame:
    apache = spark._jvm.org.apache
    commons = apache.commons.collections4
    paths = commons.IteratorUtils.getIterator(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    to_string = commons.TransformerUtils.stringValueTransformer()
    path_strings = commons.CollectionUtils.collect(paths, to_string)
    dataset = spark._jsparkSession.createDataset(
        path_strings, apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")
