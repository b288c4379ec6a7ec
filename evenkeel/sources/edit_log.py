"""Streaming source for the database edit log. See `evenkeel.operators.edits` for edit semantics."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.register import CODE_COLUMNS

EDIT_SCHEMA = (
    "edit_id long, side string, edit_kind string, row_id long, "
    "edited_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in CODE_COLUMNS)
)


def read_edit_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int
) -> DataFrame:
    """Read a stream of edits from the Parquet files arriving in a directory."""
    reader = spark.readStream.schema(EDIT_SCHEMA).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(input_dir)
