"""Shared tokenization utilities: tokenizer loading, text chunking and BPE merging."""

import heapq
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from evenkeel.llm.ragged import nest, lengths_to_offsets, batch_slices

# Synthetic text used to validate an operator against the reference tokenizer before it runs.
PROBE_TEXT = " It's  a probe:\n\nthe 2024 naïve  Ｗords,\tслова\r\n   and 字 🦉 interleaved\nonce "

_CLOSING_PUNCTUATION = '.,;:!?)"#$%&*'
# Matches a `split_chunks` boundary inside a token.
CROSS_CHUNK_PATTERN = re.compile(rf"[^\s▁][ ▁\n]|[A-Za-z][{_CLOSING_PUNCTUATION}]")
# UTF-8 lead bytes of all non-ASCII whitespace and of SentencePiece's space marker.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# This delimiter cannot occur inside a chunk, because it would be split at the space.
CHUNK_END = "<chunk end>"
_CHUNKS_PER_CALL = 128
_UNCACHED_BYTES_PER_BATCH = 2**18
_MEMO_BYTES = 48 * 2**20


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled. No token may span chunks."""
    tokenizer = Tokenizer.from_file(str(path))
    if any(map(CROSS_CHUNK_PATTERN.search, tokenizer.get_vocab())):
        raise ValueError(f"the tokens of {path} reach beyond the ends of words")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def join_chunks(chunks: list[str]) -> Iterator[str]:
    """Join chunks in batches to reduce tokenizer calls, terminating each chunk with `CHUNK_END`."""
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        yield CHUNK_END.join(chunks[start : start + _CHUNKS_PER_CALL]) + CHUNK_END


def split_ids_by_chunk(ids: np.ndarray, chunk_end_id: int) -> pa.ListArray:
    """Split the token ids of `join_chunks` output into one list per chunk."""
    is_end = ids == chunk_end_id
    return nest(
        ids[~is_end].astype(np.int32), np.diff(np.flatnonzero(is_end), prepend=-1) - 1
    )


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    offsets = pa.array(
        4 * lengths_to_offsets(ids.value_lengths().to_numpy()), pa.int32()
    )
    data = pa.py_buffer(ids.flatten().to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks that no token spans; also return each text's first chunk index.

    Splits occur before a space or line feed that follows a character known not to be whitespace,
    and between an ASCII letter and closing punctuation such as a comma.
    """
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    content = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
    data = np.frombuffer(content, np.uint8)
    text_offsets = text_offsets - text_offsets[0]
    space_pos = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(space_pos - lag, mode="clip") for lag in (1, 2, 3))
    lead_bytes = np.where(prev1 < 0x80, prev1, np.where(prev2 >= 0xC0, prev2, prev3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_pos[(lead_bytes > ord(" ")) & ~np.isin(lead_bytes, _SPACE_LEAD_BYTES)]
    ] = True
    punct_pos = np.flatnonzero((data > ord(" ")) & (data < ord("A")))
    punct_pos = punct_pos[np.isin(data[punct_pos], list(_CLOSING_PUNCTUATION.encode()))]
    prev_lower = data.take(punct_pos - 1, mode="clip") | 0x20
    is_boundary[punct_pos[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.string(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), content]
    )
    return chunks, np.searchsorted(boundaries, text_offsets)


class ChunkCache:
    """Maps texts to lists of numbers chunk by chunk, caching the result for each chunk.

    A few frequent words make up most of a corpus, so ``compute`` runs on only a small part of it.
    When the cache is full, the newer half is evicted, since frequent words tend to be cached early.
    """

    def __init__(self, compute: Callable[[list[str]], pa.ListArray]):
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, first_chunk_indices = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        cache_indices = self._learn(encoded.dictionary)
        results = self._results.take(cache_indices[encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            results.offsets.take(first_chunk_indices), results.values
        )

    def _learn(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Compute and store results for cache misses, and return every chunk's cache index."""
        if self._chunks.nbytes + self._results.nbytes > _MEMO_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        results = (
            self._compute(misses[batch].to_numpy(zero_copy_only=False).tolist())
            for batch in batch_slices(
                pc.binary_length(misses).to_numpy(), _UNCACHED_BYTES_PER_BATCH
            )
        )
        self._results = pa.concat_arrays([self._results, *results])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return cache_indices


def apply_bpe_merges(
    symbols: Sequence, lookup_merge: Callable[[tuple], tuple | None]
) -> list:
    """Apply byte-pair encoding: repeatedly merge the best-ranked pair, leftmost first on ties.

    ``lookup_merge`` returns a pair's rank and merged symbol, or None. Runs in O(n log n) for n
    symbols.
    """
    tokens = [*symbols, None]
    next_pos = list(range(1, len(tokens) + 1))
    prev_pos = list(range(-1, len(tokens)))
    heap = []

    def push_candidate(pos: int) -> None:
        pair = tokens[pos], tokens[next_pos[pos]]
        if merge := lookup_merge(pair):
            heapq.heappush(heap, (merge[0], pos, pair, merge[1]))

    for pos in range(len(symbols) - 1):
        push_candidate(pos)
    while heap:
        _, pos, pair, merged = heapq.heappop(heap)
        right_pos = next_pos[pos]
        if (tokens[pos], tokens[right_pos]) == pair:
            tokens[pos], tokens[right_pos] = merged, None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            if pos:
                push_candidate(prev_pos[pos])
            if tokens[next_pos[pos]] is not None:
                push_candidate(pos)
    return [token for token in tokens if token is not None]
