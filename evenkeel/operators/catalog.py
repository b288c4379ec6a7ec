"""Compare the catalogs of two databases to determine which tables can be synced and in what order.

A catalog has one row per side, table and column: ``table_name``, ``side``, ``ordinal``,
``column_name``, ``data_type``, ``max_length``, ``is_nullable`` and ``refers_to``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_all
from evenkeel.functions.rows import matching_labels, when_side, as_struct
from evenkeel.operators.graphs import dependency_depths
from evenkeel.operators.skew import lookup_join, with_row_number_per_side
from evenkeel.register import LEFT, RIGHT, SIDES, SURROGATE_KEY


def compare_catalog_schemas(catalog: DataFrame) -> DataFrame:
    """Return each table's expected sync schema check result and its ``first_difference``.

    The ``verdict`` is ``left_only``, ``right_only``, ``match`` or ``mismatch``. As in the sync,
    ``id`` is dropped and the other columns are compared by position on name and type.
    """
    entries = _filter_known_sides(catalog)
    data_columns = entries.filter(~_is_surrogate())
    numbered = with_row_number_per_side(
        data_columns, ["table_name"], "ordinal", "position"
    )
    definition = as_struct(["column_name", "data_type"])
    positions = numbered.groupBy("table_name", "position").agg(
        *(F.max(when_side(side, definition)).alias(side) for side in SIDES)
    )
    differences = positions.filter(~F.col(LEFT).eqNullSafe(F.col(RIGHT)))
    first_differences = differences.groupBy("table_name").agg(
        F.min("position").cast("int").alias("position")
    )
    status = (
        F.when(~F.col("on_right"), "left_only")
        .when(~F.col("on_left"), "right_only")
        .when(F.col("position").isNull(), "match")
        .otherwise("mismatch")
    )
    tables = _table_presence(entries).join(first_differences, "table_name", "left")
    return tables.select(
        "table_name",
        status.alias("verdict"),
        F.when(status == "mismatch", F.col("position")).alias("first_difference"),
    )


def column_drift(catalog: DataFrame) -> DataFrame:
    """Report schema drift for tables on both sides, with one row per column name and drift type.

    The ``drift`` is ``left_only``, ``right_only``, ``type``, ``length`` or ``nullability``.
    """
    entries = _filter_known_sides(catalog)
    common_tables = (
        _table_presence(entries).filter("on_left and on_right").select("table_name")
    )
    data_columns = lookup_join(
        entries.filter(~_is_surrogate()), common_tables, ["table_name"], "semi"
    )
    definition = as_struct(["data_type", "max_length", "is_nullable"])
    matched = data_columns.groupBy("table_name", "column_name").agg(
        *(
            F.min_by(definition, when_side(side, "ordinal")).alias(side)
            for side in SIDES
        )
    )
    left, right = F.col(LEFT), F.col(RIGHT)

    def field_differs(field: str) -> Column:
        return (
            left.isNotNull() & right.isNotNull() & ~left[field].eqNullSafe(right[field])
        )

    drift_conditions = {
        "left_only": right.isNull(),
        "right_only": left.isNull(),
        "type": field_differs("data_type"),
        "length": field_differs("max_length"),
        "nullability": field_differs("is_nullable"),
    }
    return matched.select(
        "table_name",
        "column_name",
        F.explode(matching_labels(drift_conditions)).alias("drift"),
        left["data_type"].alias("left_type"),
        right["data_type"].alias("right_type"),
    )


def sync_waves(catalog: DataFrame) -> DataFrame:
    """Assign each table a ``wave`` so that it is loaded after every table it references.

    The wave is null for a table that is part of, or depends on, a foreign key cycle.
    Self-references and references to tables missing from the catalog are ignored.
    """
    tables = catalog.select(F.col("table_name").alias("source")).distinct()
    foreign_keys = catalog.filter(F.col("refers_to") != F.col("table_name")).select(
        F.col("table_name").alias("source"), F.col("refers_to").alias("target")
    )
    edges = lookup_join(foreign_keys, tables.toDF("target"), ["target"], "semi")
    depths = dependency_depths(edges).withColumn("linked", F.lit(True))
    wave = F.when(F.max("linked"), F.max("depth")).otherwise(0)
    per_table = union_all([tables, depths]).groupBy(F.col("source").alias("table_name"))
    return per_table.agg(wave.alias("wave"))


def _filter_known_sides(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("side").isin(*SIDES))


def _is_surrogate() -> Column:
    return F.col("column_name").rlike(rf"(?i)\A{SURROGATE_KEY}\z")


def _table_presence(catalog: DataFrame) -> DataFrame:
    presence = (F.bool_or(F.col("side") == side).alias(f"on_{side}") for side in SIDES)
    return catalog.groupBy("table_name").agg(*presence)
