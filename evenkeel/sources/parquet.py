"""Tables stored as Parquet folders on shared storage."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from evenkeel.functions.rows import column, as_struct
from evenkeel.operators.skew import fits_broadcast, lookup_join, split_by_key_membership
from evenkeel.sources.files import resolve_hadoop_path, qualify_path
from evenkeel.sources.manifests import (
    read_latest_manifest,
    new_data_folder_name,
    publish_manifest,
    list_data_folders,
)
from evenkeel.sources.tables import (
    ACTION_COLUMN,
    DELETE,
    INSERT,
    Database,
    Table,
    resolve_column_names,
    find_surrogate_key,
    assign_surrogate_ids,
)

# Metadata column holding the table version in which each row was written.
_VERSION_COLUMN = "_version"
# Subfolder count at which a write first compacts the most recent subfolders into one.
_CROWDED = 16


@dataclass(frozen=True)
class _Manifest:
    """A table's schema and data locations.

    ``origin`` is the path of the Parquet data the table was created from, while still in use.
    ``folders`` maps the subfolder of each later write to its merge key, if it has one.
    ``highest_id`` is None until it has been computed from the origin.
    """

    definition: dict
    version: int = 0
    highest_id: int | None = 0
    origin: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, schema: StructType) -> Self:
        schema_without_metadata = StructType(
            [StructField(f.name, f.dataType) for f in schema]
        )
        return cls(schema_without_metadata.toNullable().jsonValue())

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.definition)

    def emptied(self) -> Self:
        return replace(self, origin=None, folders={})


class ParquetTable(Table):
    """A merge-on-read table. If two writes overlap, the later commit raises `ConcurrentWriteError`.

    Every write adds an immutable subfolder. An append or merge writes only its own rows, so its
    cost is independent of table size; reads filter out rows superseded by a later merge. Small
    writes are compacted automatically as they accumulate; `compact` runs a full compaction.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        super().__init__(spark, name or path)
        self.path = path
        self._highest_first_id = None

    def exists(self) -> bool:
        try:
            self._manifest()
        except FileNotFoundError:
            return False
        return True

    def create(self, schema: StructType, key: Sequence[str] = ()) -> Self:
        self._publish(_Manifest.of(schema))
        return self

    def create_from(
        self, parquet_path: str, exclude_columns: Sequence[str] = ()
    ) -> Self:
        """Create the table from a plain Parquet file or folder, optionally excluding columns.

        The files are referenced in place and are neither modified nor scanned. They must be
        retained until the table is overwritten or compacted.
        """
        schema = self.spark.read.parquet(parquet_path).drop(*exclude_columns).schema
        origin = qualify_path(self.spark, parquet_path)
        highest_id = None if find_surrogate_key(schema) else 0
        self._publish(
            replace(_Manifest.of(schema), highest_id=highest_id, origin=origin)
        )
        return self

    def read(self) -> DataFrame:
        manifest = self._manifest()
        df = self._scan(manifest, list(manifest.folders))
        if manifest.origin:
            origin_df = self.spark.read.schema(manifest.schema).parquet(manifest.origin)
            if not manifest.folders:
                return origin_df
            origin_df = origin_df.withColumn(_VERSION_COLUMN, F.lit(0))
            df = df.unionByName(origin_df, allowMissingColumns=True)
        data_df = df.filter(~F.col(ACTION_COLUMN).eqNullSafe(DELETE))
        return self._unreplaced(data_df, manifest, manifest.folders).drop(
            ACTION_COLUMN, _VERSION_COLUMN
        )

    def read_frozen(self) -> DataFrame:
        return self.read()

    def append(self, rows: DataFrame) -> None:
        self._add(self._tidied(), rows)

    def overwrite(self, rows: DataFrame) -> None:
        self._add(self._numbered().emptied(), rows)

    def merge(self, changes: DataFrame, key: Sequence[str]) -> None:
        self._add(self._tidied(), changes, key)

    def highest_id(self) -> int:
        """Return the highest id the table has ever held. New ids are generated above it."""
        return self._numbered().highest_id

    def compact(self) -> None:
        """Rewrite the current rows into one subfolder, so that reads are a plain scan again."""
        self._add(self._numbered().emptied(), self.read())

    def unused_folders(self) -> list[str]:
        """List subfolders orphaned by superseded or failed writes, for the storage retention job."""
        unused = set(list_data_folders(self.spark, self.path)) - set(
            self._manifest().folders
        )
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _manifest(self) -> _Manifest:
        return _Manifest(**read_latest_manifest(self.spark, self.path))

    def _numbered(self) -> _Manifest:
        """Return the manifest, computing ``highest_id`` from the origin if it is not yet set."""
        manifest = self._manifest()
        if manifest.highest_id is not None:
            return manifest
        if self._highest_first_id is None:
            origin_df = self.spark.read.schema(manifest.schema).parquet(manifest.origin)
            max_id = F.greatest(F.max(find_surrogate_key(manifest.schema)), F.lit(0))
            [self._highest_first_id] = origin_df.agg(max_id).first()
        return replace(manifest, highest_id=self._highest_first_id)

    def _tidied(self) -> _Manifest:
        """Return the base manifest for a write, compacting recent subfolders if there are too many.

        Compaction starts at the first subfolder no larger than all later ones combined. A row is
        thus rewritten only when its subfolder doubles, and small writes never copy the whole table.
        """
        manifest = self._numbered()
        folders = list(manifest.folders)
        if len(folders) < _CROWDED:
            return manifest
        resolved_paths = (
            resolve_hadoop_path(self.spark, f"{self.path}/{name}") for name in folders
        )
        sizes = [
            file_system.getContentSummary(path).getLength()
            for file_system, path in resolved_paths
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        merge_keys = {
            tuple(key) for name in folders[start:] if (key := manifest.folders[name])
        }
        if len(merge_keys) > 1:
            # A subfolder can only have one merge key, so fall back to a full compaction.
            self.compact()
            return self._numbered()
        folder = new_data_folder_name()
        retained_folders = {name: manifest.folders[name] for name in folders[:start]}
        compacted_df = self._unreplaced(
            self._scan(manifest, folders[start:]), manifest, folders[start:]
        )
        compacted_df.write.parquet(f"{self.path}/{folder}")
        return replace(
            manifest, folders={**retained_folders, folder: list(*merge_keys)}
        )

    def _unreplaced(
        self, rows: DataFrame, manifest: _Manifest, by: Iterable[str]
    ) -> DataFrame:
        """Filter out rows superseded by a merge in any of the subfolders listed in ``by``."""
        folders_by_key = defaultdict(list)
        for folder in by:
            if key := manifest.folders[folder]:
                folders_by_key[tuple(key)].append(folder)
        for key, folders in folders_by_key.items():
            rows = _drop_superseded_rows(rows, self._scan(manifest, folders), key)
        return rows

    def _publish(self, manifest: _Manifest) -> None:
        publish_manifest(self.spark, self.path, asdict(manifest))

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        storage_schema = manifest.schema.add(ACTION_COLUMN, "string").add(
            _VERSION_COLUMN, "long"
        )
        return self.spark.read.schema(storage_schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _add(self, base: _Manifest, rows: DataFrame, key: Sequence[str] = ()) -> None:
        """Write the rows to a new subfolder, then commit it on top of the ``base`` manifest."""
        folder = new_data_folder_name()
        id_metrics = self._write(base, rows, folder)
        base = replace(
            base, highest_id=max(base.highest_id, id_metrics.get("highest") or 0)
        )
        if id_metrics.get("clash"):
            # Explicit ids in the input may collide with the generated ones, so retry above them.
            self._add(base, rows, key)
        else:
            folders = {**base.folders, folder: resolve_column_names(base.schema, key)}
            self._publish(replace(base, version=base.version + 1, folders=folders))

    def _write(self, base: _Manifest, rows: DataFrame, folder: str) -> dict:
        """Write the rows using the table's schema and return the observed id metrics."""
        schema = base.schema
        surrogate_key = find_surrogate_key(base.schema)
        observation = Observation()
        rows = rows.toDF(*resolve_column_names(schema, rows.columns))
        if surrogate_key:
            row_id = column(surrogate_key)
            explicit_id = F.col("_given")
            rows = rows.withColumn(
                "_given", row_id if surrogate_key in rows.columns else F.lit(None)
            )
            rows = assign_surrogate_ids(rows, surrogate_key, base.highest_id)
            may_collide = F.min(F.when(explicit_id.isNull(), row_id)) <= F.max(
                explicit_id
            )
            rows = rows.observe(
                observation, F.max(row_id).alias("highest"), may_collide.alias("clash")
            )
        rows = rows.to(
            schema.add(ACTION_COLUMN, "string")
            if ACTION_COLUMN in rows.columns
            else schema
        )
        version = F.lit(base.version + 1).cast("long")
        rows.withColumn(_VERSION_COLUMN, version).write.parquet(f"{self.path}/{folder}")
        return observation.get if surrogate_key else {}


def _drop_superseded_rows(
    rows: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key was updated or deleted in a later version.

    Rows are joined only to the latest change per key, however often that key changed. If the
    changes are too large to broadcast, only potentially affected rows are shuffled for the join.
    """
    key_struct = as_struct(key).alias("_key")
    superseding_df = changes.filter(F.col(ACTION_COLUMN) != INSERT)
    latest_df = superseding_df.groupBy(key_struct).agg(
        F.max(_VERSION_COLUMN).alias("_since")
    )
    keyed_df = rows.select("*", key_struct)
    if fits_broadcast(latest_df):
        joined_df = keyed_df.join(latest_df, ["_key"], "left")
    else:
        candidate_df, unaffected_df = split_by_key_membership(
            keyed_df, superseding_df.select(key_struct), ["_key"]
        )
        joined_df = lookup_join(
            candidate_df, latest_df, ["_key"], "left", probe=keyed_df
        )
        joined_df = joined_df.unionByName(unaffected_df, allowMissingColumns=True)
    return joined_df.filter(
        F.col(_VERSION_COLUMN) >= F.coalesce("_since", F.lit(0))
    ).drop("_key", "_since")


@dataclass(frozen=True)
class ParquetDatabase(Database):
    """A database stored as a folder with one subfolder per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}", name)
