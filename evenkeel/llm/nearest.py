"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

A query probes the cells of `Codebooks` in order until it has enough candidates, which are then
reranked by exact distance. The index is partitioned into shards of consecutive cells; an oversized
cell spans several shards. Each query is routed only to the shards that contain its cells.

Input rows have a ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if
its id or vector is null, or if its vector is zero, contains a null, NaN or infinity, or does not
have the most common length. Rows with duplicate ids are indexed separately and are never returned
as neighbours of that id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.codebooks import Codebooks
from evenkeel.llm.ragged import nest, lengths_to_offsets, concat_ranges, unnest
from evenkeel.llm.tasks import broadcast_model, with_computed_columns
from evenkeel.settings import get_parallelism
from evenkeel.sources.scratch import Snapshot

_MATCH_SCHEMA = "query_id long, vec_id long, cell int, score double"
_SHARD_BYTES = 2 * 2**20
_QUERIES_PER_TASK = 512
_ENTRIES_PER_CELL = 4


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unnest(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)


class _IndexEntries:
    """A task-local subset of the index entries, sorted by cell."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        rows = rows.sort_by("cell")
        self._ids = rows["vec_id"].to_numpy()
        self._cells = rows["cell"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"])

    def in_cells(self, cells: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._cells, cells)
        return concat_ranges(
            starts, np.searchsorted(self._cells, cells, "right") - starts
        )

    def rerank(
        self, queries: pa.Table, candidates: Iterator[np.ndarray], k: int
    ) -> pa.Table:
        """Return each query's k nearest candidates by exact distance, breaking ties by id."""
        query_ids = queries["vec_id"].to_numpy()
        nearest = []
        scores = []
        for query_id, query, rows in zip(
            query_ids, _to_matrix(queries["embedding"]), candidates
        ):
            rows = rows[self._ids[rows] != query_id]
            differences = self._vectors[rows]
            differences -= query
            distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
            if len(rows) > k:
                within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
                rows = rows[within_cutoff]
                distances = distances[within_cutoff]
            top_k = np.lexsort((self._ids[rows], distances))[:k]
            nearest.append(rows[top_k])
            scores.append(distances[top_k])
        rows = np.concatenate(nearest)
        return pa.table(
            {
                "query_id": query_ids.repeat(
                    [len(neighbours) for neighbours in nearest]
                ),
                "vec_id": self._ids[rows],
                "cell": self._cells[rows],
                "score": np.concatenate(scores),
            }
        )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialized ``entries`` with their ``cell``, plus cell sizes."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int

    @classmethod
    def build(
        cls, vectors: DataFrame, max_centroids: int = 1024, sample_rows: int = 20_000
    ) -> "MultiIndex":
        """Fit the codebooks on at most ``sample_rows`` random vectors, and index every vector.

        The cell count grows with the number of vectors, up to ``max_centroids`` squared. This
        bounds the cell size table, which is broadcast to every task.
        """
        valid = _filter_valid_vectors(vectors)
        length_counts = valid.groupBy(F.size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid = valid.where(F.size("embedding") == dimensions)
        sample = _sample_rows(valid, sample_rows, seed=0)
        points = _to_matrix(sample["embedding"]) if count else np.zeros((1, dimensions))
        num_centroids = min(max_centroids, math.isqrt(count // _ENTRIES_PER_CELL) + 1)
        codebooks = Codebooks.fit(points, num_centroids)
        assigned = with_computed_columns(
            valid,
            "embedding",
            "cell int",
            lambda batch: [codebooks.cells_of(_to_matrix(batch))],
        )
        entries = Snapshot(assigned).rows
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cell_count, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, cell_sizes, dimensions)

    def entries_for_recall(
        self, recall: float, k: int = 10, num_queries: int = 200
    ) -> int:
        """Estimate how many entries a search must scan to reach the target recall@k.

        Runs a brute-force search of the whole index for ``num_queries`` random entries, then counts
        the entries that the traversal scans before it reaches each true neighbour's cell.
        """
        queries = _sample_rows(self.entries, num_queries, seed=1)

        def brute_force_knn(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                all_rows = [np.arange(len(batch))] * len(queries)
                yield from _IndexEntries(batch).rerank(
                    queries, all_rows, k
                ).to_batches()

        exact = _rank_top_k(
            self.entries.mapInArrow(brute_force_knn, _MATCH_SCHEMA), k
        ).toArrow()
        query_ids = exact["query_id"].to_numpy()
        neighbour_cells = exact["cell"].to_numpy()
        scan_counts = [0]
        for query in queries.to_pylist():
            costs = self.codebooks.costs(np.array(query["embedding"]))
            neighbour_costs = costs[neighbour_cells[query_ids == query["vec_id"]]]
            scan_counts += [
                self.cell_sizes.sum(where=costs < cost) for cost in neighbour_costs
            ]
        return int(np.quantile(scan_counts, recall, method="higher")) + 1

    def search(self, queries: DataFrame, entries: int, k: int = 10) -> DataFrame:
        """Find each query's top k, probing its nearest cells for at least ``entries`` candidates.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties
        go to the smaller id. Queries are deduplicated by id, keeping the smallest vector.
        """
        shard_rows = max(1, _SHARD_BYTES // (8 * self.dimensions))
        valid = _filter_valid_vectors(queries).where(
            F.size("embedding") == self.dimensions
        )
        deduplicated = valid.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        # Repartition explicitly: traversal costs far more than the input size suggests to Spark.
        repartitioned = deduplicated.repartition(
            get_parallelism(queries.sparkSession), "vec_id"
        )
        # Scan at least k + 1 entries, since one of them may be the query itself.
        routed = Snapshot(
            self._routed(repartitioned, max(entries, k + 1), shard_rows)
        ).rows
        # Salt hot shards: split their queries into blocks and replicate the shard for each block.
        blocks = routed.groupBy("shard").agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("n")
        )
        query_block = F.pmod(F.xxhash64("vec_id"), "n")
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
        query_side, index_side = (
            rows.join(blocks, "shard").withColumn("block", block).drop("n")
            for rows, block in (
                (routed, query_block),
                (self._sharded(shard_rows), all_blocks),
            )
        )
        empty_result = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA)).empty_table()

        def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(block) or not len(shard):
                return empty_result
            shard_entries = _IndexEntries(shard)
            rows = (
                shard_entries.in_cells(cells.values.to_numpy())
                for cells in block["cells"]
            )
            return shard_entries.rerank(block, rows, k)

        grouped = query_side.groupBy("shard", "block").cogroup(
            index_side.groupBy("shard", "block")
        )
        top_k = _rank_top_k(grouped.applyInArrow(rerank, _MATCH_SCHEMA), k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _sharded(self, shard_rows: int) -> DataFrame:
        """Assign each entry a ``shard`` by hashing it to a position within its cell's row range."""
        starts = lengths_to_offsets(self.cell_sizes)[:-1]
        cells = np.flatnonzero(self.cell_sizes)
        layout = pa.table(
            {"cell": cells, "start": starts[cells], "size": self.cell_sizes[cells]}
        )
        with_layout = self.entries.join(
            F.broadcast(self.entries.sparkSession.createDataFrame(layout)), "cell"
        )
        position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
        shard = F.floor(position / shard_rows).alias("shard")
        return with_layout.select(shard, "vec_id", "embedding", "cell")

    def _routed(self, queries: DataFrame, entries: int, shard_rows: int) -> DataFrame:
        """Return one row per query and target ``shard``, with the ``cells`` to probe there."""
        broadcast = broadcast_model(
            queries.sparkSession, (self.codebooks, self.cell_sizes)
        )

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codebooks, cell_sizes = broadcast.value
            sizes = cell_sizes.tolist()
            offsets = lengths_to_offsets(cell_sizes)
            first_shard = offsets[:-1] // shard_rows
            shard_counts = (offsets[1:] - 1) // shard_rows - first_shard + 1
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["embedding"])):
                    cells = _select_probe_cells(
                        codebooks.traverse(query), sizes, entries
                    )
                    cell_shards = concat_ranges(first_shard[cells], shard_counts[cells])
                    shards, lengths = np.unique(cell_shards, return_counts=True)
                    probe_cells = nest(cells.repeat(shard_counts[cells]), lengths)
                    copies = batch.take(np.full(len(shards), row))
                    yield copies.append_column("shard", shards).append_column(
                        "cells", probe_cells
                    )

        schema = f"{queries.schema.toDDL()}, shard long, cells array<int>"
        return queries.mapInArrow(route, schema)


def _select_probe_cells(
    cells: Iterator[int], sizes: list[int], entries: int
) -> np.ndarray:
    """Take non-empty cells until their total size reaches ``entries``; return them sorted by id."""
    selected = []
    for cell in cells:
        if sizes[cell]:
            selected.append(cell)
            entries -= sizes[cell]
            if entries <= 0:
                break
    return np.sort(np.array(selected, np.int32))


def _sample_rows(vectors: DataFrame, count: int, seed: int) -> pa.Table:
    return (
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id", "embedding"))
        .limit(count)
        .toArrow()
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Build an index, calibrate the search depth for the target recall, and run the search."""
    index = MultiIndex.build(vectors)
    return index.search(queries, index.entries_for_recall(recall, k), k)
