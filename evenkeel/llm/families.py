"""Group highly similar sets into families and derive their overlaps from a pivot member.

A family stores one full set, the pivot, and delta-encodes each member as added or removed shingles.
Treating sets as indicator vectors, members P + a and Q + b have an overlap of
dot(P, Q) + dot(P, b) + dot(a, Q) + dot(a, b). Only pivots need a full intersection; the cost of
every other overlap depends on the size of the deltas.

Links within a family are computed when it is built and split it into connected groups. Edges
between families are emitted per group, regardless of how many members are linked.
"""

from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    batch_slices,
    unnest,
)
from evenkeel.llm.shingles import Similarity
from evenkeel.operators.skew import lookup_join
from evenkeel.sources.scratch import Snapshot

# Sets larger than this count as several members, which also bounds a family's memory usage.
_SHINGLES_PER_MEMBER = 1024
_CHANGES_PER_BATCH = 2048
_ROWS_PER_BATCH = 1024


def _search_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return insertion indices and a membership mask for values in a sorted, non-empty array."""
    indices = np.searchsorted(sorted_array, values)
    return indices, sorted_array.take(indices, mode="clip") == values


class Family:
    """Sets of the given ``sizes``, delta-encoded against a sorted ``pivot``.

    ``changes`` holds the concatenated deltas, and ``counts`` the length of each member's delta.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        pivot: np.ndarray,
        changes: np.ndarray,
        counts: np.ndarray,
    ):
        self._sizes = sizes
        self._pivot = pivot
        self._changes = changes
        self._members = lengths_to_row_indices(counts)
        self._signs = np.where(_search_sorted(changes, pivot)[1], -1, 1)

    def links_with(self, other: "Family", similarity: Similarity) -> np.ndarray:
        """Return a boolean matrix of links between this family's members and those of ``other``."""
        base_overlap = np.count_nonzero(_search_sorted(self._pivot, other._pivot)[1])
        pivot_overlaps = base_overlap + other._gains(self._pivot)
        overlaps = pivot_overlaps + self._gains(other._pivot)[:, None]
        common_changes = np.intersect1d(self._changes, other._changes)
        for start in range(0, len(common_changes), _CHANGES_PER_BATCH):
            batch = common_changes[start : start + _CHANGES_PER_BATCH]
            overlaps += self._signs_of(batch) @ other._signs_of(batch).T
        return similarity.links(overlaps, self._sizes[:, None] + other._sizes)

    def _gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``shingles`` minus the pivot's overlap."""
        overlap_deltas = self._signs * _search_sorted(self._changes, shingles)[1]
        return np.bincount(self._members, overlap_deltas, len(self._sizes)).astype(
            np.float64
        )

    def _signs_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return a member-by-shingle matrix: 1 if added to the pivot, -1 if removed, else 0."""
        indices, found = _search_sorted(self._changes, shingles)
        signs = np.zeros((len(self._sizes), len(shingles)), np.float32)
        signs[self._members[found], indices[found]] = self._signs[found]
        return signs


def group_into_families(
    sets_df: DataFrame, similarity: Similarity, family_size: int
) -> DataFrame:
    """Group distinct sets by anchor into families of at most roughly ``family_size`` members.

    Each row has a ``family`` ID, the ``content`` used by `compare_families`, the prefix
    ``postings``, and the ``members``: each one's digest, its group's minimum key, and its link
    count within the family. The grouping affects only performance, not the join result.
    """
    weight = F.sum(F.greatest(F.col("size") / _SHINGLES_PER_MEMBER, F.lit(1)))
    splits_df = sets_df.groupBy("anchor").agg(
        F.ceil(weight / family_size).alias("parts")
    )
    skewed_anchors_df = Snapshot(splits_df.where("parts > 1")).rows
    salt = F.coalesce(F.pmod(F.xxhash64("digest"), "parts"), F.lit(0))
    member = F.struct("key", "digest", "copies", "size", "shared")
    grouped_df = (
        lookup_join(sets_df, skewed_anchors_df, ["anchor"], "left")
        .groupBy(F.xxhash64("anchor", salt).alias("family"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    key_type = sets_df.schema["key"].dataType.simpleString()
    schema = StructType.fromDDL(
        "family long,"
        " content struct<copies: array<long>, sizes: array<long>, pivot: array<long>,"
        f"  changes: array<array<long>>, group_starts: array<long>, group_keys: array<{key_type}>>,"
        " postings struct<shingle: array<long>, size: array<long>, position: array<long>>,"
        f" members array<struct<digest: binary, group_key: {key_type}, links: long>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                batch["members"].value_lengths().to_numpy(), family_size
            ):
                rows = [
                    {
                        "family": family_id.as_py(),
                        **_build_family_row(members.values, similarity),
                    }
                    for family_id, members in zip(*batch[row_slice].columns)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return grouped_df.mapInArrow(build_families, schema)


def _build_family_row(members: pa.StructArray, similarity: Similarity) -> dict:
    """Build the output columns for one family. ``members`` must be sorted by key."""
    keys, digests = (members.field(name).to_pylist() for name in ("key", "digest"))
    copies, sizes = (members.field(name).to_numpy() for name in ("copies", "size"))
    shingles, lengths = unnest(members.field("shared"))
    ranked = np.split(shingles, lengths_to_offsets(lengths)[1:-1])
    pivot = np.sort(max(ranked, key=len))
    changes = [
        np.setxor1d(member_set, pivot, assume_unique=True) for member_set in ranked
    ]
    family = Family(
        sizes, pivot, np.concatenate(changes), np.fromiter(map(len, changes), int)
    )
    adjacency = family.links_with(family, similarity) | np.eye(len(sizes), dtype=bool)
    roots = _label_components(adjacency)
    link_counts = adjacency @ copies - 1
    order = np.argsort(roots, kind="stable")
    group_roots, group_starts = np.unique(roots[order], return_index=True)
    content = {
        "copies": copies[order],
        "sizes": sizes[order],
        "pivot": pivot,
        "changes": [changes[i] for i in order],
        "group_starts": group_starts,
        "group_keys": [keys[root] for root in group_roots],
    }
    return {
        "content": content,
        "postings": _build_postings(ranked, sizes, similarity),
        "members": [(digests[i], keys[roots[i]], link_counts[i]) for i in order],
    }


def _build_postings(
    ranked: list[np.ndarray], sizes: np.ndarray, similarity: Similarity
) -> dict:
    """Build one posting per distinct prefix shingle, admitting every member's candidates.

    Each posting uses the minimum set size and the position that leaves the longest suffix among
    the members whose prefix contains the shingle.
    """
    suffix_lengths = [
        np.arange(len(member_set), similarity.least_overlap(size) - 1, -1)
        for member_set, size in zip(ranked, sizes)
    ]
    prefixes = [
        member_set[: len(lengths)]
        for member_set, lengths in zip(ranked, suffix_lengths)
    ]
    shingles, posting_indices = np.unique(np.concatenate(prefixes), return_inverse=True)
    min_size = np.full(len(shingles), sizes.max())
    max_suffix = np.zeros(len(shingles), np.int64)
    np.minimum.at(
        min_size, posting_indices, sizes.repeat([len(prefix) for prefix in prefixes])
    )
    np.maximum.at(max_suffix, posting_indices, np.concatenate(suffix_lengths))
    return {"shingle": shingles, "size": min_size, "position": min_size - max_suffix}


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def compare_families(df: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each pair of families ``low`` and ``high``, with contents ``first`` and ``second``.

    If any members are linked, emit one row per ``family``, where ``links`` counts each member's
    links to documents in the other family. The first row also has ``edges``, a spanning forest
    over the group keys that preserves the connectivity of those links.
    """
    key_type = (
        df.schema["first"].dataType["group_keys"].dataType.elementType.simpleString()
    )
    edges_type = f"array<struct<source: {key_type}, target: {key_type}>>"
    schema = StructType.fromDDL(f"family long, links array<long>, edges {edges_type}")
    arrow_schema = to_arrow_schema(schema)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _compare_family_pair(row[:2], row[2:], similarity)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for rows in batched(chain.from_iterable(results), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.select("low", "high", "first", "second").mapInArrow(
        compare_batches, schema
    )


def _compare_family_pair(
    family_ids: tuple[pa.Scalar, ...],
    contents: tuple[pa.StructScalar, ...],
    similarity: Similarity,
) -> Iterator[tuple]:
    """Yield the `compare_families` output rows for one pair of families."""

    def get_arrays(name: str) -> list[np.ndarray]:
        return [content[name].values.to_numpy() for content in contents]

    changes = zip(*(unnest(content["changes"].values) for content in contents))
    first, second = map(Family, get_arrays("sizes"), get_arrays("pivot"), *changes)
    adjacency = first.links_with(second, similarity)
    if not adjacency.any():
        return
    copies, (row_starts, col_starts) = get_arrays("copies"), get_arrays("group_starts")
    keys = [key for content in contents for key in content["group_keys"].as_py()]
    group_graph = np.zeros((len(keys), len(keys)), bool)
    by_group = np.logical_or.reduceat(adjacency, col_starts, axis=1)
    group_graph[: len(row_starts), len(row_starts) :] = np.logical_or.reduceat(
        by_group, row_starts
    )
    roots = _label_components(group_graph | group_graph.T)
    edges = [
        (keys[group], keys[root]) for group, root in enumerate(roots) if group != root
    ]
    yield family_ids[0].as_py(), np.einsum("ij,j", adjacency, copies[1]), edges
    yield family_ids[1].as_py(), np.einsum("ij,i", adjacency, copies[0]), []
