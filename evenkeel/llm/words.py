"""Batch tokenization with dictionary encoding, so expensive work runs once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenkeel.llm.ragged import row_sums


class Words(NamedTuple):
    """``codes`` holds each token's index into ``distinct``; ``counts`` holds tokens per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space and the characters from tab to carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = row_sums(is_word, token_lists.value_lengths().to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
