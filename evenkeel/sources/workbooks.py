"""Read spreadsheet files into a DataFrame with one row per sheet row.

A workbooks DataFrame has each file's bytes in ``content`` and a key column that identifies the file.
Spark distributes the files across tasks, which only decode cells to text. All cleaning rules are
DataFrame expressions in `evenkeel.operators.sheets`.
"""

from collections.abc import Iterator
from itertools import batched, chain, starmap
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.frames import union_all
from evenkeel.sources import cell_text, xls, xlsx
from evenkeel.sources.files import list_paths, qualify_path
from evenkeel.sources.scratch import Snapshot

# Pickle the reader modules by value so that executors don't need this package installed.
for _reader in (cell_text, xls, xlsx):
    cloudpickle.register_pickle_by_value(_reader)

_SCAN_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS]{,[xX],[mM]}",
    "recursiveFileLookup": "true",
}
_FILE_EXTENSION_PATTERN = r"(?i)\.xls[xm]?\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_DECODED_SCHEMA = (
    "row_no int, cells array<string>, width int, last_row int, error string"
)
_ROWS_PER_BATCH = 20_000


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path``, ``received_at`` and ``content`` for one spreadsheet or all under a folder."""
    files = spark.read.load(path, "binaryFile", **_SCAN_OPTIONS)
    return files.select(
        "path", F.col("modificationTime").alias("received_at"), "content"
    )


def find_skipped_files(
    spark: SparkSession, path: str, scanned_files: DataFrame | None = None
) -> DataFrame:
    """Return ``path`` and ``reason`` for the empty or hidden spreadsheets that Spark skips.

    ``scanned_files`` has the ``path`` of each file that was read. It defaults to the result of
    `read_workbook_files`.
    """
    scanned_files = (
        read_workbook_files(spark, path) if scanned_files is None else scanned_files
    )
    reason = F.when(F.col("hidden"), "its name or its folder's starts with _ or .")
    return (
        list_paths(spark, path)
        .where(F.col("path").rlike(_FILE_EXTENSION_PATTERN))
        .join(scanned_files, "path", "anti")
        .select(
            "path",
            reason.otherwise("the file is empty or arrived too late").alias("reason"),
        )
    )


def decode_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the workbooks at a path, materializing the result so they are decoded only once.

    The output matches `decode_workbooks`. Files from `find_skipped_files` are reported as errors,
    like any other unreadable file.
    """
    decoded_df = Snapshot(
        _decode_with_arrow(read_workbook_files(spark, path), "path")
    ).rows
    skipped_files = find_skipped_files(
        spark, path, decoded_df.where(F.col("row_no").isNull())
    )
    return union_all([decoded_df, skipped_files.withColumnRenamed("reason", "error")])


def read_workbook_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` and ``content`` of spreadsheet files as they land under a folder.

    Files must arrive atomically, for example by a rename. Empty and hidden files are excluded; see
    `find_skipped_files`.
    """
    options = {**_SCAN_OPTIONS, "maxFilesPerTrigger": files_per_batch}
    files = spark.readStream.load(folder, "binaryFile", _FILE_SCHEMA, **options)
    return files.select("path", "content")


def write_workbook_files(workbooks: DataFrame, file_name: Column, folder: str) -> None:
    """Export archived or quarantined workbooks to an existing folder, writing from the executors."""
    # Tasks write through Arrow's file systems, which use the s3 scheme instead of Hadoop's s3a.
    uri = quote(qualify_path(workbooks.sparkSession, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values()):
                with file_system.open_output_stream(
                    f"{base_path}/{name}", compression=None
                ) as file:
                    file.write(content)
            yield batch.select(["name"])

    files = workbooks.select(file_name.alias("name"), "content")
    files.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )


def decode_workbooks(workbooks: DataFrame, key_column: str) -> DataFrame:
    """Return the non-empty rows of each workbook's first sheet, plus one trailer row per workbook.

    Rows have the key, ``row_no`` and ``cells``, as well as the sheet's ``width`` and ``last_row`` so
    that cleaning needs no shuffle. The trailer row has a null ``row_no``. Content that can't be read
    as .xlsx or .xls produces only a trailer row, with a null width and the ``error``.
    """
    # Repartition first: decoding costs far more per byte than a shuffle, and an archive table may
    # be stored in only a few files.
    num_partitions = workbooks.sparkSession.sparkContext.defaultParallelism
    return _decode_with_arrow(
        workbooks.select(key_column, "content").repartition(num_partitions, key_column),
        key_column,
    )


def _decode_with_arrow(workbooks: DataFrame, key_column: str) -> DataFrame:
    schema = StructType(
        [workbooks.schema[key_column], *StructType.fromDDL(_DECODED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_workbook(workbook_key: object, content: bytes) -> Iterator[tuple]:
        try:
            reader = xls if content.startswith(xls.SIGNATURE) else xlsx
            rows = cell_text.cells_to_rows(reader.first_sheet_cells(content))
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can fail at any layer, from the zip archive to a shared string lookup.
            yield workbook_key, None, None, None, None, f"{type(error).__name__}: {error}"
            return
        width = max(map(len, rows.values()), default=0)
        last_row = max(rows, default=None)
        for row_no, cells in rows.items():
            yield workbook_key, row_no, cells, width, last_row, None
        yield workbook_key, None, None, width, last_row, None

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheets = starmap(
                decode_workbook,
                zip(batch[key_column].to_pylist(), batch["content"].to_pylist()),
            )
            for chunk in batched(chain.from_iterable(sheets), _ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return workbooks.select(key_column, "content").mapInArrow(decode_partition, schema)
