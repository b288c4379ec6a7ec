"""Candidate pair generation from an inverted prefix index, with block-level positional filtering.

Two similar sets share a shingle in their prefixes, and their overlap is bounded by the shorter of
their suffixes from the first shared shingle. Each posting list is split into blocks of equal set
size, sorted by position. A probe skips blocks whose set size is too large, and stops scanning any
other block at the first entry whose position rules out the required overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    batch_slices,
    concat_ranges,
)
from evenkeel.llm.shingles import Similarity
from evenkeel.operators.skew import lookup_join
from evenkeel.sources.scratch import Snapshot

_PAIRS_PER_BATCH = 1_000_000


def candidate_pairs(
    postings: DataFrame, similarity: Similarity, segment_size: int
) -> DataFrame:
    """Return the distinct pairs of families (``low``, ``high``) that may contain similar sets.

    ``postings`` has a ``family``, ``shingle``, ``size`` and ``position`` per row. A posting list
    longer than ``segment_size`` is split into segments, and each segment pair is probed separately.
    """
    counts = postings.groupBy("shingle").agg(
        F.ceil(F.count("*") / segment_size).alias("segments")
    )
    hot_shingles = Snapshot(counts.filter("segments > 1")).rows
    num_segments = F.coalesce("segments", F.lit(1))
    segment = F.pmod("family", num_segments)
    entry = F.struct("size", "position", "family")
    posting_lists = (
        lookup_join(postings, hot_shingles, ["shingle"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_segments - 1)))
        .groupBy("shingle", F.least(segment, "other"), F.greatest(segment, "other"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .filter(F.size("entries") > 1)
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                batch["entries"].value_lengths().to_numpy(), _PAIRS_PER_BATCH
            ):
                for pairs in probe_posting_lists(batch["entries"][chunk], similarity):
                    ordered = pa.table(
                        {"low": np.minimum(*pairs), "high": np.maximum(*pairs)}
                    )
                    distinct = ordered.group_by(
                        ["low", "high"], use_threads=False
                    ).aggregate([])
                    yield from distinct.to_batches()

    return (
        posting_lists.select("entries")
        .mapInArrow(probe, "low long, high long")
        .distinct()
    )


def probe_posting_lists(
    posting_lists: pa.ListArray, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join sorted posting lists, yielding family pairs that pass size and position filters."""
    size, position, family = (
        field.to_numpy() for field in posting_lists.flatten().flatten()
    )
    lengths = posting_lists.value_lengths().to_numpy()
    entry_ids = np.arange(len(size))
    list_ids = lengths_to_row_indices(lengths)
    max_size = similarity.largest_partner(size, size - position)
    block_keys, block_starts, block_ids = np.unique(
        (list_ids << 32) + size, return_index=True, return_inverse=True
    )
    # No lower size bound: an entry stores its family's minimum size but represents larger sets too.
    first_block = np.searchsorted(block_keys, list_ids << 32)
    end_block = np.searchsorted(
        block_keys, (list_ids << 32) + np.minimum(size, max_size), "right"
    )
    block_counts = np.maximum(end_block - first_block, 0)
    # The maximum partner size never increases within a block, so a binary search finds the cutoff.
    position_keys = (block_ids << 32) - max_size
    for chunk in batch_slices(
        entry_ids - lengths_to_offsets(lengths)[list_ids], _PAIRS_PER_BATCH
    ):
        probe = entry_ids[chunk].repeat(block_counts[chunk])
        block = concat_ranges(first_block[chunk], block_counts[chunk])
        cutoff = np.searchsorted(position_keys, (block << 32) - size[probe], "right")
        num_pairs = np.minimum(cutoff, probe) - block_starts[block]
        yield family[probe.repeat(num_pairs)], family[
            concat_ranges(block_starts[block], num_pairs)
        ]
