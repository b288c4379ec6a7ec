"""Bin packing of documents into fixed-size training sequences, using minimum bin slack.

Pieces of equal length are interchangeable, so packing is planned from a histogram of piece lengths,
which has at most ``capacity`` entries regardless of corpus size. One global plan covers all pieces.
Spark then numbers the pieces within each length and looks up each number's slot in the plan.
"""

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.frames import create_small_df
from evenkeel.functions.rows import columns
from evenkeel.llm.ragged import nest, lengths_to_offsets, unnest
from evenkeel.llm.tasks import broadcast_model, with_computed_from_text
from evenkeel.llm.tokenizing import (
    CHUNK_END,
    PROBE_TEXT,
    ChunkCache,
    join_chunks,
    load_tokenizer,
    pack_token_ids,
    split_ids_by_chunk,
)
from evenkeel.settings import get_salt_bucket_count
from evenkeel.sources.scratch import Snapshot

_SLOTS_SCHEMA = (
    "array<struct<first: long, last: long, copies: int, sequence: long, offset: long>>"
)


class _LibraryEncoder:
    """Encoder for any ``tokenizers`` file whose tokens don't cross word boundaries."""

    def __init__(self, tokenizer_file: str | Path):
        self._library = load_tokenizer(tokenizer_file)
        expected = self._library.encode(PROBE_TEXT, add_special_tokens=False).ids
        self._library.add_special_tokens([CHUNK_END])
        if (
            ChunkCache(self._encode_chunks)(pa.array([PROBE_TEXT]))[0].as_py()
            != expected
        ):
            raise ValueError(f"the tokens of {tokenizer_file} reach across white space")

    @cached_property
    def encode(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode, ids = self._library.encode_batch_fast, []
        for text in join_chunks(chunks):
            ids += encode([text], add_special_tokens=False)[0].ids
        return split_ids_by_chunk(
            np.array(ids, np.int32), self._library.token_to_id(CHUNK_END)
        )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``token_ids``, packed as
    little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than the
    capacity. Null or empty text produces one piece containing only the end token. Every row is
    processed, including rows with null or duplicate ids.
    """
    encoder = broadcast_model(docs.sparkSession, _LibraryEncoder(tokenizer_file))

    def encode_pieces(texts: pa.Array) -> list[pa.Array]:
        ids, sizes = unnest(encoder.value.encode(texts))
        ids = np.insert(ids, lengths_to_offsets(sizes)[1:], end_id)
        counts = sizes // capacity + 1
        lengths = np.full(counts.sum(), capacity)
        lengths[lengths_to_offsets(counts)[:-1]] = sizes % capacity + 1
        starts = lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(sizes + 1)[
            :-1
        ].repeat(counts)
        fields = {
            "start": starts,
            "length": lengths,
            "token_ids": pack_token_ids(nest(ids, lengths)),
        }
        return [nest(pa.record_batch(fields).to_struct_array(), counts)]

    schema = "pieces array<struct<start: long, length: long, token_ids: binary>>"
    encoded = with_computed_from_text(
        docs.select("doc_id", "text"), "text", schema, encode_pieces
    )
    pieces = encoded.select("doc_id", F.posexplode("pieces").alias("piece", "content"))
    return pieces.select("doc_id", "piece", "content.*")


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the lengths with the largest sum up to ``max_sum``, within their available counts.

    Bit n of ``sums`` is set if some subset adds up to n. Long pieces are tried first and the
    search stops at an exact fit, which saves short pieces for the gaps that need them.
    """
    sums, mask, history = 1, (2 << max_sum) - 1, []
    for length in sorted(available, reverse=True):
        for _ in range(min(available[length], max_sum // length)):
            history.append((length, sums))
            sums |= sums << length & mask
        if sums >> max_sum:
            break
    remaining, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern and its sequence count, given a histogram of piece lengths.

    A pattern combines the longest remaining piece with the subset that best fills the rest. It
    stays the best choice until its pieces run out, so all its repeats are allocated at once.
    """
    available = Counter(counts)
    while available:
        longest = max(available)
        available[longest] -= 1
        pattern = Counter([longest, *solve_subset_sum(available, capacity - longest)])
        available[longest] += 1
        repeats = min(available[length] // copies for length, copies in pattern.items())
        available -= {length: copies * repeats for length, copies in pattern.items()}
        yield pattern, repeats


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence.

    Each sequence is filled contiguously from offset 0. Raises ``ValueError`` if any ``length`` is
    null or not between 1 and ``capacity``. The rows are materialized once and shuffled once, so
    drop unneeded columns first.
    """
    spark = pieces.sparkSession
    materialized = Snapshot(pieces.drop("sequence_id", "offset")).rows
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    slots = create_small_df(
        spark,
        _assign_slots(counts, capacity).items(),
        f"length long, slots {_SLOTS_SCHEMA}",
    )
    # Safe to broadcast: one row per length, and slots scale with capacity rather than corpus size.
    numbered = _number_within_length(materialized, counts).join(
        F.broadcast(slots), "length"
    )
    number, slot = F.col("number"), F.col("slot")
    assigned = numbered.withColumn(
        "slot", F.filter("slots", lambda s: number.between(s["first"], s["last"]))[0]
    )
    index_in_slot = number - slot["first"]
    return assigned.select(
        "row.*",
        (slot["sequence"] + F.floor(index_in_slot / slot["copies"])).alias(
            "sequence_id"
        ),
        (slot["offset"] + index_in_slot % slot["copies"] * F.col("length")).alias(
            "offset"
        ),
    )


def _assign_slots(counts: Mapping[int, int], capacity: int) -> dict[int, list[tuple]]:
    """For each length, map ranges of piece numbers to same-pattern sequences and an offset."""
    slots = defaultdict(list)
    used = Counter()
    sequence_id = 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            first = used[length]
            used[length] += copies * repeats
            slots[length].append((first, used[length] - 1, copies, sequence_id, offset))
            offset += copies * length
        sequence_id += repeats
    return slots


def _number_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Return each piece as ``row``, with its ``length`` and 0-based ``number`` within that length.

    Each length is salted into buckets (``stripe``) in proportion to its count. Buckets are numbered
    independently, then offset by the sizes of the preceding buckets. Bucket and order depend only
    on row values, so the numbering is deterministic across retries.
    """
    spark = pieces.sparkSession
    rows_per_bucket = sum(counts.values()) / get_salt_bucket_count(spark)
    num_buckets = [
        (length, math.ceil(count / rows_per_bucket)) for length, count in counts.items()
    ]
    rows = pieces.select("length", F.struct(*columns(pieces.columns)).alias("row"))
    salted = rows.join(
        F.broadcast(create_small_df(spark, num_buckets, "length long, width int")),
        "length",
    )
    salted = salted.select(
        "length", "row", F.pmod(F.hash("row"), "width").alias("stripe")
    )
    sizes = salted.groupBy("length", "stripe").count()
    offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    # Safe to broadcast: there are at most `capacity + get_salt_bucket_count(spark)` buckets.
    offsets = F.broadcast(sizes.select("length", "stripe", offset.alias("before")))
    row_number = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("row")
    )
    numbered = salted.withColumn("place", row_number - 1).join(
        offsets, ["length", "stripe"]
    )
    return numbered.select(
        "length", "row", (F.col("before") + F.col("place")).alias("number")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_ids``, and list its pieces' document ids and offsets."""
    piece = F.struct("offset", "doc_id", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    token_ids = F.aggregate(
        "all.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.offset").alias("offsets"),
    )
