"""Exact token counts for every prefix of a text, for SentencePiece BPE models.

A sequence of pieces is a text's encoding if and only if every adjacent pair re-encodes to itself.
So among the pieces that end at a given position, only one can follow the last piece of the
preceding prefix. A single left-to-right pass finds that piece and the token count for every prefix.
Truncation and token budget queries then become lookups in the resulting table.
"""

from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from evenkeel.functions.rows import column
from evenkeel.llm.ragged import nest, lengths_to_offsets, unnest
from evenkeel.llm.tasks import broadcast_model, with_computed_from_text
from evenkeel.llm.tokenizing import (
    CROSS_CHUNK_PATTERN,
    PROBE_TEXT,
    ChunkCache,
    apply_bpe_merges,
)

_SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 2**18


class PrefixCounter:
    """Counts tokens exactly as the model does, excluding BOS and EOS tokens.

    The model must use BPE with byte fallback, prepend a space and apply no normalisation.
    """

    def __init__(self, model_file: str | Path):
        model = SentencePieceProcessor(model_file=str(model_file))
        exclusion_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._merges = {
            model.id_to_piece(token_id): (
                -model.get_score(token_id),
                model.id_to_piece(token_id),
            )
            for token_id in range(model.get_piece_size())
            if not any(is_excluded(token_id) for is_excluded in exclusion_checks)
        }
        expected = [
            len(model.encode(PROBE_TEXT[: end + 1])) for end in range(len(PROBE_TEXT))
        ]
        actual = _Recurrence(self._merges).counts(" " + PROBE_TEXT)[2:]
        if actual != expected or any(map(CROSS_CHUNK_PATTERN.search, self._merges)):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            )

    @cached_property
    def _steps(self) -> ChunkCache:
        return ChunkCache(_Recurrence(self._merges).steps)

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return, for each text, the token counts of its first 0, 1, 2, ... characters."""
        deltas, lengths = unnest(
            self._steps(pc.binary_join_element_wise(" ", texts, ""))
        )
        tables = [
            row.cumsum(dtype=np.int32)
            for row in np.split(deltas, lengths_to_offsets(lengths)[1:-1])
        ]
        for table in tables:
            # The model only prepends a space to non-empty text.
            table[0] = 0
        return tables


class _Recurrence:
    """Computes token counts for the prefixes of a chunk by dynamic programming."""

    def __init__(self, merges: dict[str, tuple[float, str]]):
        self._merges = merges
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._pieces = ahocorasick.Automaton()
        for piece in merges:
            self._pieces.add_word(piece, (piece, len(piece)))
        self._pieces.make_automaton()

    def _stay_apart(self, previous: str, piece: str) -> bool:
        """Check that the pair re-encodes to itself. ``previous`` is empty if no piece precedes."""
        pieces = apply_bpe_merges(
            previous + piece, lambda pair: self._merges.get(pair[0] + pair[1])
        )
        return pieces == ([previous, piece] if previous else [piece])

    def counts(self, chunk: str) -> list[int]:
        """Return the token count of each prefix, starting with the empty prefix.

        An out-of-vocabulary character counts as one token per UTF-8 byte.
        """
        last_piece = [""] * (len(chunk) + 1)
        may_follow = self._may_follow
        counts, last_end = [0] * (len(chunk) + 1), 0
        # Prepend one character so that a match's end index equals its prefix length.
        for end, (piece, length) in self._pieces.iter(
            " " + chunk.replace(" ", _SPACE_MARK)
        ):
            if end > last_end and may_follow(last_piece[end - length], piece):
                if end > last_end + 1:
                    _fill_byte_fallback_counts(chunk, counts, last_end, end - 1)
                last_piece[end], counts[end], last_end = (
                    piece,
                    counts[end - length] + 1,
                    end,
                )
        if last_end < len(chunk):
            _fill_byte_fallback_counts(chunk, counts, last_end, len(chunk))
        return counts

    def steps(self, chunks: list[str]) -> pa.ListArray:
        """Return the change in token count at each character of each chunk."""
        counts = np.fromiter(chain.from_iterable(map(self.counts, chunks)), np.int32)
        deltas = np.diff(counts)[counts[1:] > 0].astype(np.int16)
        return nest(deltas, np.fromiter(map(len, chunks), np.int64))


def _fill_byte_fallback_counts(
    chunk: str, counts: list[int], start: int, end: int
) -> None:
    """Fill ``counts`` in place for a span of out-of-vocabulary characters, one token per byte."""
    for pos in range(start, end):
        counts[pos + 1] = counts[pos] + len(chunk[pos].encode())


def count_tokens(
    docs: DataFrame,
    model_file: str | Path,
    budget: int = 4096,
    *,
    keep_table: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` for a token budget.

    ``fitting_chars`` is the length of the longest prefix within the budget. Token counts are not
    monotonic, so a shorter prefix may still exceed the budget. ``keep_table`` also adds
    ``prefix_tokens``, where entry n is the token count of the first n characters. Null and empty
    texts have no tokens, and control strings such as ``</s>`` are treated as ordinary text.
    """
    if budget < 0:
        raise ValueError("the budget can't be negative")
    counter = broadcast_model(docs.sparkSession, PrefixCounter(model_file))

    def count_batch(texts: pa.Array) -> list:
        tables = counter.value.tables(texts)
        totals = np.array([table[-1] for table in tables], np.int64)
        fitting_chars = [
            len(table) - 1 - np.argmax(table[::-1] <= budget) for table in tables
        ]
        outputs = [pc.binary_length(texts), totals, totals > budget, fitting_chars]
        return [*outputs, tables] if keep_table else outputs

    added_ddl = "n_bytes long, n_tokens long, over_limit boolean, fitting_chars int"
    if keep_table:
        added_ddl += ", prefix_tokens array<int>"
    return with_computed_from_text(docs, text, added_ddl, count_batch)


def chars_within_budget(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Compute ``fitting_chars`` for any budget from stored prefix counts, without retokenizing."""
    return F.array_max(
        F.transform(prefix_tokens, lambda count, n: F.when(count <= budget, n))
    )


def truncate(
    docs: DataFrame, model_file: str | Path, budget: int, *, text: str = "text"
) -> DataFrame:
    """Run `count_tokens`, then truncate each text to its longest prefix within the budget."""
    with_counts = count_tokens(docs, model_file, budget, text=text)
    return with_counts.withColumn(text, F.left(column(text), "fitting_chars"))
