"""Encode text to token ids and decode it, using byte-level BPE from a ``tokenizers`` JSON file.

The file's normalizer and pre-tokenizer split text into words. `MergeTable` applies the BPE merges.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from evenkeel.llm.merge_table import MergeTable
from evenkeel.llm.ragged import nest, row_sums
from evenkeel.llm.tasks import (
    broadcast_model,
    with_computed_columns,
    with_computed_from_text,
)
from evenkeel.llm.tokenizing import (
    CHUNK_END,
    PROBE_TEXT,
    ChunkCache,
    join_chunks,
    load_tokenizer,
    pack_token_ids,
    split_ids_by_chunk,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_UNSUPPORTED_BPE_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class Encoder:
    """BPE encoder that matches ``tokenizers`` without added special tokens, truncation or padding.

    Raises ``ValueError`` if the file does not define a plain BPE tokenizer.
    """

    def __init__(self, tokenizer_file: str | Path):
        tokenizer = load_tokenizer(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        vocab = tokenizer.get_vocab()
        model = config["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_BPE_OPTIONS)):
            raise ValueError(f"{tokenizer_file} is not a plain BPE tokenizer")
        # With no merges, the tokenizer only splits text into words and emits their base symbols.
        self._speller = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"merges": []}})
        )
        self._speller.add_special_tokens([CHUNK_END])
        self._chunk_end = self._speller.token_to_id(CHUNK_END)
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._table = MergeTable(
            np.array(merges, np.int64).reshape(-1, 3), self._chunk_end + 1
        )
        probe_ids = ChunkCache(self._encode_chunks)(pa.array([PROBE_TEXT]))[0].as_py()
        if probe_ids != tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids:
            raise ValueError(f"the tokens of {tokenizer_file} reach across white space")

    @cached_property
    def encode(self) -> ChunkCache:
        """Return a callable that encodes an array of texts into lists of token ids."""
        return ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        symbol_ids, word_ids = [], []
        for text in join_chunks(chunks):
            encoding = self._speller.encode(text, add_special_tokens=False)
            symbol_ids += encoding.ids
            word_ids += encoding.word_ids
        symbols = np.array(symbol_ids, np.int64)
        is_word_end = (np.diff(word_ids, append=-1) != 0) | (symbols == self._chunk_end)
        token_ids = self._table.encode(
            symbols, np.diff(np.flatnonzero(is_word_end), prepend=-1)
        )
        return split_ids_by_chunk(token_ids, self._chunk_end)


class Decoder:
    """Decoder that matches ``tokenizers`` with special tokens preserved.

    A byte-level decoder restores the bytes. If the file has no decoder, tokens are space-joined.
    """

    def __init__(self, tokenizer_file: str | Path):
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        decoder_type = tokenizer.decoder and type(tokenizer.decoder).__name__
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(
                f"{tokenizer_file} has a decoder of the kind {decoder_type}"
            )
        id_to_bytes = {
            token_id: (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if decoder_type and set(token) <= _CHAR_TO_BYTE.keys()
                else token.encode()
            )
            for token, token_id in tokenizer.get_vocab().items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list or packed binary value of token ids to text, skipping unknown ids."""
        if pa.types.is_binary(ids.type):
            ids = pa.array(
                [np.frombuffer(row or b"", "<u4") for row in ids.to_pylist()]
            )
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=out_of_range))
        is_valid = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_counts = row_sums(is_valid, ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(nest(tokens.drop_null(), token_counts), self._separator)
        return [
            text_bytes.decode(errors="replace") for text_bytes in joined.to_pylist()
        ]


def encode(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    packed: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Special tokens found in the text map to their ids.

    The ids are an array or, if ``packed``, a binary value of little-endian uint32s, the format that
    training data loaders memory-map. Null and empty texts produce no ids.
    """
    encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_file))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.value.encode(texts)
        return [pack_token_ids(ids) if packed else ids, ids.value_lengths()]

    added_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_from_text(docs, text, added_schema, encode_batch)


def decode(
    df: DataFrame, tokenizer_file: str | Path, *, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column from array or packed ids. Null or empty ids give an empty string."""
    decoder = broadcast_model(df.sparkSession, Decoder(tokenizer_file))
    return with_computed_columns(
        df, ids, "decoded string", lambda batch: [decoder.value.decode(batch)]
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str | Path, *, text: str = "text"
) -> DataFrame:
    """Run `encode` with packed ids, then `decode`, in one pass to show the text a model sees."""
    codec = broadcast_model(
        docs.sparkSession, (Encoder(tokenizer_file), Decoder(tokenizer_file))
    )

    def round_trip_batch(texts: pa.Array) -> list:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return [pack_token_ids(ids), ids.value_lengths(), decoder.decode(ids)]

    added_schema = "token_ids binary, n_tokens long, decoded string"
    return with_computed_from_text(docs, text, added_schema, round_trip_batch)
