import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.frames import create_small_df
from evenkeel.llm import packing, queries
from evenkeel.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    generate_fuzz_texts,
    read_column_by_key,
)
from tests.support import bag

VOCABULARY = tokenizer_file("byte_bpe_50k.json")


def reference_pieces(rows, capacity):
    """Yield expected (doc_id, piece, start, length, packed ids) per (doc_id, text), via `tokenizers`."""
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that sequences are numbered from 0, contiguous and within capacity; return their count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in sums if total <= capacity)


def test_plan_outperforms_best_fit_decreasing():
    # Best-fit decreasing packs 5 + 4 first and then needs a third sequence.
    plan = packing.plan_sequences(Counter([5, 4, 3, 3, 3, 2]), capacity=10)
    assert [sorted(pattern.elements()) for pattern, _ in plan] == [[2, 3, 5], [3, 3, 4]]


def test_plan_size_does_not_grow_with_corpus_size():
    counts = {length: 10**9 + 7919 * length**2 % 10**9 for length in range(1, 257)}
    plan = list(packing.plan_sequences(counts, 256))
    planned_counts = Counter()
    for pattern, repeats in plan:
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == counts and len(plan) < 4 * 256


def test_packs_all_rows_with_skewed_lengths_and_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (n % 700, 7 if n % 3 == 0 else rng.randint(1, 64), None) for n in range(3000)
    ]
    pieces = create_small_df(spark, rows, "row long, length int, Offset string")
    packed = packing.pack(pieces, 64)
    assert packed.columns == ["row", "length", "sequence_id", "offset"]
    assert bag(packed.select("row", "length")) == bag(row[:2] for row in rows)
    assert (
        validate_and_count_sequences(packed.collect(), 64)
        <= 1.01 * sum(row[1] for row in rows) / 64
    )


@pytest.mark.parametrize("length", [0, 65, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack(create_small_df(spark, [[3], [length]], "length int"), 64)


def test_assembled_sequences_contain_each_token_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(),
        prose(0, 20_000),
        " a" * 15,
        " a" * 16,
        "x",
        "x",
    ]
    ids = [None, *range(len(texts) - 3), -1, -1]
    pieces = packing.tokenize_and_split(
        documents(spark, texts, ids), VOCABULARY, 16, end_id=2
    )
    packed = packing.pack(pieces, 16)
    rows = packed.collect()
    sequences = dict(row[:2] for row in packing.assemble_sequences(packed).collect())
    assert bag(row[:5] for row in rows) == bag(reference_pieces(zip(ids, texts), 16))
    assert validate_and_count_sequences(rows, 16) == len(sequences)
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


def test_corpus_packing_is_within_one_percent_of_optimal(spark, given_dir):
    rows = queries.packed_pieces(spark, given_dir).collect()
    expected = reference_pieces(
        read_column_by_key(given_dir, "documents", "text").items(), 1024
    )
    assert bag(row[:5] for row in rows) == bag(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert validate_and_count_sequences(rows, 1024) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 1024
    )
