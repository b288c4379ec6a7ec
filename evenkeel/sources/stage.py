"""A Parquet staging area for bulk-loading a table into a warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.functions.rows import column
from evenkeel.sources.manifests import (
    read_latest_manifest,
    new_data_folder_name,
    publish_manifest,
)

_PARTITION_COLUMN = "stage_part"


@dataclass(frozen=True)
class Stage:
    """A staging area for one table. Each write replaces the previous one once it completes."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, split_by: str | None = None) -> str:
        """Write the DataFrame to a dedicated staging folder and return the folder's path.

        ``split_by`` partitions the output by a string column, which is also kept in the data files.
        There is no shuffle: each task writes its own rows for every partition value, however skewed
        the column is.
        """
        try:
            version = read_latest_manifest(self.spark, self.path)["version"] + 1
        except FileNotFoundError:
            version = 0
        folder, writer = new_data_folder_name(), df.write
        if split_by:
            df = df.withColumn(
                _PARTITION_COLUMN, _encode_partition_value(column(split_by))
            )
            writer = df.write.partitionBy(_PARTITION_COLUMN)
        writer.parquet(f"{self.path}/{folder}")
        manifest = {
            "version": version,
            "folder": folder,
            "definition": df.schema.jsonValue(),
        }
        publish_manifest(self.spark, self.path, manifest)
        return f"{self.path}/{folder}"

    def read(self) -> DataFrame:
        """Read all staged rows with the schema they were written with."""
        return self._scan().drop(_PARTITION_COLUMN)

    def read_part(self, value: str | None) -> DataFrame:
        """Read the rows for one value of the ``split_by`` column, pruning all other partitions."""
        partition_value = _encode_partition_value(F.lit(value).cast("string"))
        return (
            self._scan()
            .filter(F.col(_PARTITION_COLUMN) == partition_value)
            .drop(_PARTITION_COLUMN)
        )

    def _scan(self) -> DataFrame:
        manifest = read_latest_manifest(self.spark, self.path)
        schema = StructType.fromJson(manifest["definition"])
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{manifest['folder']}"
        )


def _encode_partition_value(value: Column) -> Column:
    """Keep short uppercase alphanumeric values as they are and hash other strings with SHA-256.

    Spark's default partition names would conflate null with the empty string, and uppercase with
    lowercase on case-insensitive file systems.
    """
    safe_value = F.when(value.rlike(r"\A[A-Z0-9]{1,32}\z"), value)
    return F.coalesce(safe_value, F.sha2(value, 256), F.lit("no_value"))
