"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Documents are hash-partitioned into shards of a few megabytes. Each shard pre-aggregates its shingle
counts, which are then summed by bucket. Only shingles that occur more than once are joined back to
the shards, so a very frequent shingle costs one entry per shard and unique shingles are shuffled
only once.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.ragged import (
    nest,
    lengths_to_offsets,
    row_sums,
    unnest,
    window_hashes,
)
from evenkeel.llm.words import split_words, string_hashes

_SHARD_BYTES = 2 * 2**20
_SHARDS_PER_BUCKET = 4
_ROW_BYTES = 64
_RANKED_SCHEMA = "size long, digest binary, shared array<long>, anchor long"


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: texts match if their ``width``-word shingle sets reach ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def links(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets with the given overlap and sum of sizes meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return -(-size * self.percent // 100)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that matches a set of ``size`` with this overlap."""
        return overlap * (100 + self.percent) // self.percent - size


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Lowercasing is ASCII-only."""
    words = split_words(pc.ascii_lower(texts))
    hashes, counts = window_hashes(
        string_hashes(words.distinct)[words.codes], words.counts, width
    )
    rows = map(
        np.sort, np.split(hashes.view(np.int64), lengths_to_offsets(counts)[1:-1])
    )
    return [np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in rows]


def ranked_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``key`` and shingle set ``size`` for rows of ``key`` and non-null ``text``.

    Each row also has a ``digest`` of the whole set, its ``shared`` shingles in ascending frequency
    order, and an ``anchor``: a shingle that near-duplicates are likely to select too. These three
    columns are null if the set has too many unique shingles to match any other set.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_shards = total_bytes // _SHARD_BYTES + 1
    n_buckets = n_shards // _SHARDS_PER_BUCKET + 1
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_RANKED_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def to_counter_keys(shingles: np.ndarray) -> np.ndarray:
        # A key is a bucket id plus 32 hash bits. Collisions only inflate a shingle's frequency,
        # and do so consistently across shards.
        return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF

    def count_shingles(shard: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            shingle_sets(shard["text"].combine_chunks(), similarity.width)
        )
        keys, counts = np.unique(to_counter_keys(shingles), return_counts=True)
        bucket_ids, lengths = np.unique(keys >> 32, return_counts=True)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(bucket_ids)),
                "bucket": bucket_ids,
                "counters": nest(keys.astype(np.int32), lengths),
                "counts": nest(counts.astype(np.int32), lengths),
            }
        )

    def rank_shingles(shard: pa.Table, freqs: pa.Table) -> pa.Table:
        sets = shingle_sets(shard["text"].combine_chunks(), similarity.width)
        sizes = np.fromiter(map(len, sets), np.int64)
        keys, lengths = unnest(freqs["counters"])
        shared_keys = freqs["bucket"].to_numpy().repeat(lengths) << 32 | keys.view(
            np.uint32
        )
        indices = pd.Index(shared_keys).get_indexer(
            to_counter_keys(np.concatenate(sets))
        )
        levels = np.append(unnest(freqs["levels"])[0], np.int8(0))[indices]
        summaries = (
            _summarize_set(shingles, set_levels, similarity)
            for shingles, set_levels in zip(
                sets, np.split(levels, lengths_to_offsets(sizes)[1:-1])
            )
        )
        return pa.table([shard["key"], sizes, *zip(*summaries)], schema=arrow_schema)

    by_shard = texts.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(n_shards))
    ).groupBy("shard")
    key_ddl = "shard long, bucket long, counters array<int>"
    counts = by_shard.applyInArrow(count_shingles, f"{key_ddl}, counts array<int>")
    freqs = counts.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, f"{key_ddl}, levels array<byte>"
    )
    return by_shard.cogroup(freqs.groupBy("shard")).applyInArrow(rank_shingles, schema)


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return the frequency level (log2 of the total count) of each shard's non-unique shingles."""
    keys, lengths = unnest(bucket["counters"])
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, unnest(bucket["counts"])[0])[codes]
    is_shared = totals > 1
    lengths = row_sums(is_shared, lengths)
    return pa.table(
        {
            "shard": bucket["shard"],
            "bucket": bucket["bucket"],
            "counters": nest(keys[is_shared], lengths),
            "levels": nest(np.log2(totals[is_shared]).astype(np.int8), lengths),
        }
    ).filter(lengths > 0)


def _summarize_set(
    shingles: np.ndarray, levels: np.ndarray, similarity: Similarity
) -> tuple:
    """Return a sorted set's digest, shared shingles and anchor, or nulls if it cannot match."""
    min_overlap = similarity.least_overlap(len(shingles))
    n_shared = np.count_nonzero(levels)
    if not 0 < min_overlap <= n_shared:
        return None, None, None
    order = np.argsort(levels, kind="stable")[-n_shared:]
    # Anchor at the frequency level of the last prefix shingle: document-specific edits are rarer,
    # and boilerplate is more frequent.
    anchor = shingles[levels == levels[order[n_shared - min_overlap]]][0]
    return xxhash.xxh3_128_digest(shingles), shingles[order], anchor
