"""Helpers for running vectorized code in Spark tasks on size-bounded sub-batches of rows."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.rows import column
from evenkeel.llm.ragged import batch_slices, row_sums

# Target bytes of text that a task processes at once. A larger text is never split.
_SUB_BATCH_BYTES = 4 * 2**20
# Overhead added to each row's size, to bound the row count of a sub-batch of very short texts.
_ROW_BYTES = 512
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Compute = Callable[[pa.Array], Sequence]


class _PickleByValue:
    """Unpickles as the value that it wraps, even where that value's class isn't installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model once per Python worker. Its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _sizes(values: pa.Array) -> np.ndarray:
    """Return the size of each value in bytes, including nested data."""
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        lengths = values.value_lengths().fill_null(0).to_numpy()
        if pa.types.is_primitive(values.type.value_type):
            return lengths * np.int64(values.type.value_type.byte_width)
        return row_sums(_sizes(values.flatten()), lengths)
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.byte_width)
    return pc.binary_length(values).fill_null(0).to_numpy()


def with_computed_columns(
    df: DataFrame, input_col: str, added_ddl: str, compute: Compute
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``compute`` to ``input_col``.

    ``compute`` receives a sub-batch of that column and returns one sequence per new column. If the
    session has no Arrow batch size configured, this sets it to fit a sub-batch: a task would
    otherwise hold several copies of a 64 MB batch off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, _SUB_BATCH_BYTES * 3 // 4)
    added_schema = StructType.fromDDL(added_ddl)
    added_types = to_arrow_schema(added_schema).types
    passthrough_schema = df.drop(*added_schema.names).schema
    schema = StructType([*passthrough_schema, *added_schema])
    # Reference columns by position, since names may be duplicated or contain special characters.
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name in passthrough_schema.names
    ]
    input_index = [name.lower() for name in df.columns].index(input_col.lower())
    names = [f"c{i}" for i in range(len(df.columns) + len(added_schema))]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(input_index)
            for row_slice in batch_slices(
                _sizes(values) + _ROW_BYTES, _SUB_BATCH_BYTES
            ):
                added_arrays = map(pa.array, compute(values[row_slice]), added_types)
                arrays = [
                    *batch[row_slice].select(passthrough_indices).columns,
                    *added_arrays,
                ]
                yield pa.record_batch(arrays, names=names[: len(arrays)])
        # The worker is reused, and its next task may need this memory for NumPy rather than Arrow.
        pa.default_memory_pool().release_unused()

    positional_schema = StructType()
    for name, field in zip(names, schema):
        positional_schema.add(name, field.dataType)
    return (
        df.toDF(*names[: len(df.columns)])
        .mapInArrow(add_columns, positional_schema)
        .toDF(*schema.names)
    )


def with_computed_from_text(
    docs: DataFrame, text: str, added_ddl: str, compute: Compute
) -> DataFrame:
    """Apply `with_computed_columns` to a text column.

    Nulls are passed to ``compute`` as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    sanitized_df = docs.withColumn(text, F.make_valid_utf8(column(text).cast("string")))
    return with_computed_columns(
        sanitized_df, text, added_ddl, lambda texts: compute(texts.fill_null(""))
    )
