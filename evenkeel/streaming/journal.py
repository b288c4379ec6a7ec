"""An append-only log of rows that a streaming job feeds into its own state, such as seed data."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.files import resolve_hadoop_path, read_bytes, write_bytes


@dataclass(frozen=True)
class Journal:
    """A journal folder on shared storage, tied to one checkpoint. Always reset the two together."""

    spark: SparkSession
    folder: str

    def starting_with(self, seed_df: DataFrame) -> DataFrame:
        """Stream the seed rows and all rows added later. Only the first run evaluates ``seed_df``."""
        self.add("seed", seed_df)
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        return self.spark.readStream.load(
            f"{self.folder}/rows", "parquet", seed_df.schema, **options
        )

    def add(self, name: str, df: DataFrame) -> None:
        """Atomically publish rows to the stream, unless an entry with this name already exists."""
        file_system, entry_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/rows/{name}"
        )
        if not file_system.exists(entry_path):
            _, staging_path = resolve_hadoop_path(
                self.spark, f"{self.folder}/drafts/{uuid.uuid4().hex}"
            )
            df.write.parquet(staging_path.toString())
            file_system.mkdirs(entry_path.getParent())
            if not file_system.rename(staging_path, entry_path):
                raise OSError(f"{entry_path.toString()} could not be added")

    def begin(self, batch_id: int) -> bool:
        """Record that a batch is about to write. Return True if this is its first write attempt."""
        path = f"{self.folder}/begun"
        marker = str(batch_id).encode()
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        if file_system.exists(hadoop_path) and read_bytes(self.spark, path) == marker:
            return False
        write_bytes(self.spark, path, marker)
        return True
