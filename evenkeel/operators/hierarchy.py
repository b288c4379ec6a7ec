"""Operators on the register's unit hierarchy: versions, parents, ancestors and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_sides, union_all
from evenkeel.functions.rows import all_not_null, when_side
from evenkeel.functions.units import parent_code, unit_code, unit_depth
from evenkeel.operators.compare import count_row_occurrences, count_occurrences_by_side
from evenkeel.operators.graphs import connected_components, transitive_closure
from evenkeel.operators.skew import hot_key_condition, lookup_join
from evenkeel.register import (
    CODE_COLUMNS,
    FACT_KEY,
    LEFT,
    LEVELS,
    REGION,
    RIGHT,
    SIDES,
    SURROGATE_KEY,
)
from evenkeel.sources.scratch import Snapshot


def with_unit_code(rows: DataFrame) -> DataFrame:
    """Add a ``unit_code`` column and drop rows where it is null."""
    return rows.withColumn("unit_code", unit_code()).filter(
        F.col("unit_code").isNotNull()
    )


def conflicting_units(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return units that would have multiple ``versions`` after an insert-only sync.

    ``caused_by_sync`` is true if neither table currently has more than one version of the unit.
    """
    version_counts = (
        F.count_if(F.col(f"{side}_copies") > 0).alias(f"{side}_versions")
        for side in SIDES
    )
    return (
        with_unit_code(count_occurrences_by_side(left, right))
        .groupBy("unit_code")
        .agg(F.count("*").alias("versions"), *version_counts)
        .filter(F.col("versions") > 1)
        .withColumn(
            "caused_by_sync", F.greatest("left_versions", "right_versions") <= 1
        )
    )


def resolve_versions_by_vote(tables: Sequence[DataFrame]) -> DataFrame:
    """Return each unit's version found in the most tables, with ``votes`` and ``versions`` counts.

    Ties are broken by table order, then by the code columns in ascending order.

    Counting and voting share one shuffle by unit. Only hot keys take two shuffles, so that counting
    their versions is spread across all tasks.
    """
    labelled = {f"copies_{i}": with_unit_code(rows) for i, rows in enumerate(tables)}
    is_hot_key = hot_key_condition(
        union_all(rows.select("unit_code") for rows in labelled.values()), ["unit_code"]
    )

    def filter_tables(condition: Column) -> dict[str, DataFrame]:
        return {
            label: rows.filter(condition).drop("unit_code")
            for label, rows in labelled.items()
        }

    non_skewed = filter_tables(F.lit(True) if is_hot_key is None else ~is_hot_key)
    version_counts = [count_row_occurrences(non_skewed, unit_code().alias("unit_code"))]
    if is_hot_key is not None:
        version_counts.append(
            with_unit_code(count_row_occurrences(filter_tables(is_hot_key)))
        )
    return union_all(
        _select_top_voted(versions, list(labelled)) for versions in version_counts
    )


def _select_top_voted(versions: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Select the top-voted version per ``unit_code``, given its occurrence count in each table."""
    votes = sum((F.col(name) > 0).cast("int") for name in count_cols)
    missing_flags = ((F.col(name) == 0).alias(name) for name in count_cols)
    best = F.min(F.struct((-votes).alias("minus_votes"), *missing_flags, *CODE_COLUMNS))
    return (
        versions.groupBy("unit_code")
        .agg(best.alias("best"), F.count("*").alias("versions"))
        .select(
            "unit_code",
            *(f"best.{name}" for name in CODE_COLUMNS),
            (-F.col("best.minus_votes")).alias("votes"),
            "versions",
        )
    )


def find_orphans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose parent is missing from their table, and whether the other table has it.

    Missing parents are identified first, using only the codes. There are usually few of them, so
    the full rows do not need to be shuffled.
    """
    rows = union_sides(left, right).select(
        "side",
        SURROGATE_KEY,
        unit_code().alias("unit_code"),
        parent_code().alias("parent_code"),
    )
    code_refs = rows.select(
        "side",
        F.posexplode(F.array("unit_code", "parent_code")).alias("as_parent", "code"),
    )
    # Per side: 0 if the code has a row, 1 if it is only referenced as a parent, null if neither.
    codes = code_refs.filter(F.col("code").isNotNull()).groupBy(
        F.col("code").alias("parent_code")
    )
    codes = codes.agg(
        *(F.min(when_side(side, "as_parent")).alias(side) for side in SIDES)
    )
    missing_parents = codes.filter(F.greatest(*SIDES) == 1)
    own_status, other_status = (
        F.when(F.col("side") == s, F.col(LEFT)).otherwise(F.col(RIGHT)) for s in SIDES
    )
    return (
        lookup_join(rows, Snapshot(missing_parents).rows, ["parent_code"])
        .filter(own_status == 1)
        .select(*rows.columns, other_status.eqNullSafe(0).alias("mended_by_sync"))
    )


def unit_dimension(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the unit dimension from each unit's highest-id row, with category and ancestor names."""
    upper_levels = LEVELS[:4]
    attributes = F.struct(
        unit_depth().alias("depth"), "object_name", "category", *upper_levels
    )
    units = Snapshot(
        _latest_value_per_unit(rows, attributes, "unit").select("unit_code", "unit.*")
    ).rows

    # There are few distinct ancestor paths. Resolve their names first so units need only one join.
    ancestor_path = F.array(
        *(F.nullif(F.col(level), F.col("unit_code")) for level in upper_levels)
    )
    units_with_path = units.withColumn("line", ancestor_path)
    paths = units_with_path.select("line").distinct()
    path_nodes = paths.select(
        "line", F.posexplode("line").alias("level", "unit_code")
    ).dropna()
    ancestor_names = (
        lookup_join(
            Snapshot(path_nodes).rows,
            units.select("unit_code", "object_name"),
            ["unit_code"],
        )
        .groupBy("line")
        .agg(
            *(
                F.max(F.when(F.col("level") == i, F.col("object_name"))).alias(
                    f"{level}_name"
                )
                for i, level in enumerate(upper_levels)
            )
        )
    )
    enriched = lookup_join(units_with_path, ancestor_names, ["line"], "left")
    category_names = categories.select("category", "category_name")
    return lookup_join(
        enriched, category_names, ["category"], "left", probe=units
    ).select(
        "unit_code",
        "depth",
        "object_name",
        "category_name",
        *(
            F.when(F.col(level) == F.col("unit_code"), F.col("object_name"))
            .otherwise(F.col(f"{level}_name"))
            .alias(f"{level}_name")
            for level in upper_levels
        ),
    )


def ancestors(rows: DataFrame) -> DataFrame:
    """Return each unit's ancestors via any of its parents, with the shortest ``distance`` in edges."""
    edges = rows.select(unit_code().alias("source"), parent_code().alias("target"))
    return transitive_closure(edges).toDF("unit_code", "ancestor_code", "distance")


def duplicate_clusters(rows: DataFrame) -> DataFrame:
    """Return each unit code with the smallest code and the size of its cluster of duplicates.

    Two codes are duplicates if they have rows with the same parent and name, and clusters are
    transitive. Duplicates are linked only to the smallest code in their group, never pairwise.
    """
    match_key = ["parent_code", "object_name"]
    units = with_unit_code(rows).select(
        "unit_code", parent_code().alias(match_key[0]), match_key[1]
    )
    keyed_units = units.filter(all_not_null(match_key))
    duplicate_groups = (
        keyed_units.groupBy(*match_key)
        .agg(F.min("unit_code").alias("target"), F.max("unit_code").alias("highest"))
        .filter(F.col("target") < F.col("highest"))
    )
    edges = lookup_join(keyed_units, duplicate_groups, match_key).withColumnRenamed(
        "unit_code", "source"
    )
    members = connected_components(edges).toDF("unit_code", "cluster_code")
    sizes = members.groupBy("cluster_code").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    representatives = sizes.withColumn("unit_code", F.col("cluster_code"))
    clustered = union_all(
        [lookup_join(members, sizes, ["cluster_code"]), representatives]
    )
    codes = units.select("unit_code").distinct()
    return codes.join(clustered, "unit_code", "left").select(
        "unit_code",
        F.coalesce("cluster_code", "unit_code").alias("cluster_code"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def control_totals(
    left_facts: DataFrame, right_facts: DataFrame, units: DataFrame
) -> DataFrame:
    """Return each side's fact row count, total population and total area by region and date.

    A fact's region comes from its unit's highest-id row. Facts are pre-aggregated by unit and day,
    so each unit contributes at most one row per day to the join.
    """
    measures = {
        "rows": F.lit(1),
        "population": F.col("population"),
        "area": F.col("area_km2"),
    }
    sums = {
        f"{side}_{name}": F.sum(when_side(side, measure))
        for name, measure in measures.items()
        for side in SIDES
    }
    per_unit = union_sides(left_facts, right_facts).groupBy(*FACT_KEY)
    per_unit = per_unit.agg(*(total.alias(name) for name, total in sums.items()))
    regions = _latest_value_per_unit(units, F.col(REGION), REGION)
    totals = (
        F.coalesce(F.sum(name), F.lit(0))
        .cast("decimal(28,3)" if name.endswith("_area") else "long")
        .alias(name)
        for name in sums
    )
    return (
        per_unit.join(regions, "unit_code", "left")
        .groupBy(REGION, "as_of")
        .agg(*totals)
    )


def _latest_value_per_unit(
    rows: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return ``value`` from the highest-id row for each ``unit_code``."""
    return (
        with_unit_code(rows)
        .groupBy("unit_code")
        .agg(F.max_by(value, SURROGATE_KEY).alias(output_col))
    )
