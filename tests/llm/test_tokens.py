"""Test token counting and BPE against the reference tokenizer libraries."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenkeel.frames import create_small_df
from evenkeel.llm import bpe, queries, token_counts, tokenizing
from evenkeel.llm.merge_table import MergeTable
from evenkeel.llm.tokenizing import apply_bpe_merges, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    generate_fuzz_texts,
    read_column_by_key,
)

SENTENCEPIECE_MODEL = tokenizer_file("piece_bpe_32k.model")
WORD_BPE = tokenizer_file("word_bpe_49k.json")
BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
TEXTS = [*EDGE_CASE_TEXTS, *generate_fuzz_texts()]
LONG_TEXTS = [prose(0, 100_000), "z" * 200_000, "字" * 30_000]


@pytest.fixture(scope="module")
def count():
    model = SentencePieceProcessor(model_file=str(SENTENCEPIECE_MODEL))
    return lambda text: len(model.encode(text or ""))


def test_prefix_table_has_token_count_for_every_prefix(spark, count):
    texts = [text and text[:200] for text in TEXTS]
    counts_df = token_counts.count_tokens(
        documents(spark, texts), SENTENCEPIECE_MODEL, 6, keep_table=True
    )
    rows = collect_sorted_by_id(
        counts_df.withColumn(
            "within_3", token_counts.chars_within_budget("prefix_tokens", 3)
        )
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        prefix_counts = [count(text[:end]) for end in range(len(text) + 1)]
        assert row.prefix_tokens == prefix_counts
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), prefix_counts[-1])
        assert row.over_limit == (prefix_counts[-1] > 6)
        for actual, budget in ((row.fitting_chars, 6), (row.within_3, 3)):
            assert actual == max(
                end
                for end, num_tokens in enumerate(prefix_counts)
                if num_tokens <= budget
            )


def test_long_texts_are_fully_counted_and_truncated_to_budget(spark, count):
    rows = collect_sorted_by_id(
        token_counts.truncate(
            documents(spark, [*LONG_TEXTS, None]), SENTENCEPIECE_MODEL, 4096
        )
    )
    assert [row.n_tokens for row in rows] == [*map(count, LONG_TEXTS), 0]
    assert [count(row.text) for row in rows] == [4096, 4096, 4096, 0]
    assert all(text.startswith(row.text) for text, row in zip(LONG_TEXTS, rows))


def test_corpus_token_counts_match_sentencepiece(spark, given_dir, count):
    texts = read_column_by_key(given_dir, "documents", "text")
    actual = {
        row.doc_id: row[1:4] for row in queries.token_counts(spark, given_dir).collect()
    }
    assert actual == {
        n: (len(t.encode()), count(t), count(t) > 4096) for n, t in texts.items()
    }


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE], ids=["word_ends", "bytes"])
def test_encode_and_decode_match_reference_tokenizer(spark, file):
    tokenizer = Tokenizer.from_file(str(file))
    texts = [*TEXTS, *LONG_TEXTS]
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), file), file)
    )
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert file == WORD_BPE or row.decoded == (text or "")


def test_corpus_round_trip_digests_match_reference_tokenizer(spark, given_dir):
    tokenizer = Tokenizer.from_file(str(WORD_BPE))

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        buffers = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(buffer).hexdigest() for buffer in buffers)

    texts = read_column_by_key(given_dir, "documents", "text")
    actual = {
        row.doc_id: row[1:]
        for row in queries.token_round_trip(spark, given_dir).collect()
    }
    assert actual == {doc_id: compute_digests(text) for doc_id, text in texts.items()}


def test_decode_tolerates_truncated_sequences_and_invalid_ids(spark):
    tokenizer = Tokenizer.from_file(str(BYTE_BPE))
    truncated_ids = tokenizer.encode("a🦉").ids[:-1]
    sequences = [None, [], truncated_ids, [64, None, -1, 99_999, 65]]
    df = create_small_df(
        spark, enumerate(sequences), "doc_id long, token_ids array<int>"
    )
    decoded = [row.decoded for row in collect_sorted_by_id(bpe.decode(df, BYTE_BPE))]
    assert decoded == ["", "", tokenizer.decode(truncated_ids), "ab"]
    assert bpe.Decoder(BYTE_BPE).decode(pa.array([None, b"", b"@\0\0\0"])) == [
        "",
        "",
        "a",
    ]


def test_adjacent_token_check_rejects_only_incorrect_proposals():
    # The base vocabulary is 0 and 1. Merging a token with itself exercises tie-breaking.
    merges = [
        (0, 0, 2),
        (0, 1, 3),
        (2, 2, 4),
        (1, 1, 5),
        (3, 0, 6),
        (2, 3, 7),
        (1, 2, 8),
    ]
    table = MergeTable(np.array(merges), size=9)
    rng = random.Random(0)
    ranks = {(a, b): (rank, merged_id) for rank, (a, b, merged_id) in enumerate(merges)}
    outcomes = set()
    for word in (rng.choices((0, 1), k=rng.randint(1, 10)) for _ in range(500)):
        proposal, _ = table.propose(np.array(word), np.array([len(word)]))
        is_compatible = table.compatible(proposal[:-1], proposal[1:]).all()
        assert is_compatible == (proposal.tolist() == apply_bpe_merges(word, ranks.get))
        outcomes.add(is_compatible)
    assert outcomes == {True, False}


def test_full_chunk_cache_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 500)
    cache = tokenizing.ChunkCache(
        lambda chunks: pa.array(
            [list(chunk.encode()) for chunk in chunks], pa.list_(pa.int32())
        )
    )
    texts = pa.array(TEXTS[1:])
    for start in range(0, len(texts), 7):
        batch = texts[start : start + 9]
        assert cache(batch).to_pylist() == [
            list(text.encode()) for text in batch.to_pylist()
        ]
    assert cache(pa.array(["", ""])).to_pylist() == [[], []]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(BYTE_BPE.read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        bpe.Encoder(tmp_path / "other.json")
    with pytest.raises(ValueError, match="order"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]), size=4)
