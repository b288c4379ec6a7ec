"""Schema compatibility checks for table comparison."""

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from evenkeel.errors import ColumnDifference, Refusal, SchemaMismatch
from evenkeel.register import SURROGATE_KEY


def value_columns(df: DataFrame) -> list[str]:
    """Return all column names except ``id``, which is matched case-insensitively."""
    return [name for name in df.columns if name.lower() != SURROGATE_KEY]


def with_lower_case_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    return df.toDF(*map(str.lower, df.columns))


def schema_differences(left: StructType, right: StructType) -> list[ColumnDifference]:
    """Return the positions where two schemas differ in column name or type, excluding ``id``.

    The comparison is sensitive to case and column order. Nullability and declared string lengths
    are ignored: they vary between vendors for the same table and don't affect how values compare.
    """

    def get_dtypes(schema: StructType) -> list[tuple[str, str]]:
        return [
            (f.name, f.dataType.simpleString())
            for f in schema
            if f.name.lower() != SURROGATE_KEY
        ]

    pairs = zip_longest(get_dtypes(left), get_dtypes(right), fillvalue=(None, None))
    return [
        ColumnDifference(position, *left_field, *right_field)
        for position, (left_field, right_field) in enumerate(pairs, 1)
        if left_field != right_field
    ]


def common_columns(first: DataFrame, *others: DataFrame) -> list[str]:
    """Return the columns to compare, raising if the schemas differ or there are no such columns."""
    for other in others:
        if differences := schema_differences(first.schema, other.schema):
            raise SchemaMismatch(differences)
    if not (value_cols := value_columns(first)):
        raise Refusal(f"the tables have no column to compare besides {SURROGATE_KEY}")
    return value_cols
