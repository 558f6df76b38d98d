"""Byte-level BPE encoding and decoding of Arrow batches with the ``tokenizers`` library.

The library merges printable characters, so every byte is first mapped to one. Decoding inverts
that mapping and concatenates all token bytes before interpreting them as UTF-8, because a token
may contain only part of a character. Both operations run in a single pass without a shuffle.
"""

from __future__ import annotations

import base64
import os
import pickle
from array import array
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.llm.arrays import bounds_to_row_indices, pack, text_slices, unpack

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# The dtype of packed token ids, as stored in training shards.
PACKED_ID_DTYPE = np.dtype("<u4")

SLICE_BYTES = 1 << 20

# Each task clears its cache of encoded words once the estimated size exceeds this limit.
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 128

# Whether a byte can end a UTF-8 whitespace character. U+3000 is the highest such code point.
IS_WHITESPACE_END_BYTE = np.zeros(256, bool)
IS_WHITESPACE_END_BYTE[
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
] = True


def byte_characters() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused_chars = map(chr, count(256))
    return [
        c if c.isprintable() and c != " " else next(unused_chars)
        for c in map(chr, range(256))
    ]


class ByteBpe:
    """A byte-level BPE tokenizer, without special tokens, that operates on Arrow columns."""

    def __init__(self, ranks_path: str | None = None) -> None:
        """Load a file of base64-encoded tokens and ranks, by default from ``$TOKENIZER_DIR``."""
        path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        byte_to_char = byte_characters()
        ranks = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        # Rank files do not list merges: two tokens merge if their concatenation is also a token.
        merges = [
            (token[:split_idx], token[split_idx:])
            for token in sorted(ranks, key=ranks.get)
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self.tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        # Reserve an extra entry after the last id as the fallback for unknown ids.
        token_bytes = ["\ufffd".encode()] * (max(ranks.values()) + 2)
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
        for token, rank in ranks.items():
            token_bytes[rank] = token.translate(char_to_byte).encode("latin-1")
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._widths = np.diff(unpack(self._spellings)[1])
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts into a ragged array of token ids.

        A pre-tokenizer match never extends from a non-whitespace character into a space, so the
        texts can be split at those points and each distinct word encoded only once.
        """
        data, bounds = unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & ~IS_WHITESPACE_END_BYTE.take(
            data[:-1]
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        words = pack(data, split_points).view(pa.string()).dictionary_encode()
        encoded_words = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_bounds = unpack(encoded_words.take(words.indices), np.int32)
        return ids, word_bounds[np.searchsorted(split_points, bounds)]

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in code points.

        A character split across several tokens is included in the span of each one.
        """
        data, text_bounds = unpack(texts)
        cumulative_chars = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=cumulative_chars[1:])
        widths = self._widths[ids]
        byte_ends = np.cumsum(widths)
        row_offsets = cumulative_chars[text_bounds][bounds_to_row_indices(bounds)]
        return (
            cumulative_chars[byte_ends - widths + 1] - 1 - row_offsets,
            cumulative_chars[byte_ends] - row_offsets,
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each row of a ragged array of ids to bytes. Unknown ids decode to U+FFFD."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, token_bounds = unpack(self._spellings.take(lookup_ids))
        return pack(data, token_bounds[bounds])

    def _encode_words(self, words: list[str]) -> pa.Array:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        cache_misses = [word for word in words if word not in self._cache]
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self.tokenizer.encode_batch_fast(
            cache_misses, add_special_tokens=False
        )
        encoded_words = [array("i", encoding.ids).tobytes() for encoding in encodings]
        self._cache.update(zip(cache_misses, encoded_words))
        self._cached_bytes += CACHE_ENTRY_BYTES * len(cache_misses) + 2 * sum(
            map(len, encoded_words)
        )
        return pa.array(list(map(self._cache.get, words)), pa.large_binary())


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    packed: bool = False,
    offsets: bool = False,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row and return its id, ``n_tokens`` and ``token_ids`` in input order.

    Token ids are returned as an array or, if ``packed``, as one binary value of little-endian
    uint32s. ``offsets`` adds the arrays ``token_starts`` and ``token_ends``, in code points, and
    ``round_trip`` adds ``decoded``, the bytes decoded from the ids. Texts are never truncated. Null
    is treated as empty, invalid UTF-8 as U+FFFD, and special token strings as ordinary text.
    Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(_PickleByValue(tokenizer))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                texts = batch["text"][row_slice]
                ids, bounds = tokenizer_bc.value.encode(texts)
                token_ids = (
                    pack(ids.astype(PACKED_ID_DTYPE), bounds)
                    if packed
                    else _to_list_array(ids, bounds)
                )
                columns = {"id": batch["id"][row_slice], "n_tokens": np.diff(bounds)}
                columns["token_ids"] = token_ids
                if offsets:
                    starts, ends = tokenizer_bc.value.offsets(texts, ids, bounds)
                    columns["token_starts"] = _to_list_array(starts, bounds)
                    columns["token_ends"] = _to_list_array(ends, bounds)
                if round_trip:
                    columns["decoded"] = tokenizer_bc.value.decode(ids, bounds)
                yield pa.record_batch(columns)

    input_df = docs.select(
        *aliased_exprs(
            id=quoted(id_column), text=f"make_valid_utf8(string({quoted(text_column)}))"
        )
    )
    schema = (
        f"id {input_df.dtypes[0][1]}, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        + (", token_starts array<int>, token_ends array<int>" if offsets else "")
        + (", decoded binary" if round_trip else "")
    )
    return input_df.mapInArrow(encode_batches, schema).withColumnRenamed(
        "id", id_column
    )


def decode_tokens(
    df: DataFrame,
    tokenizer: ByteBpe,
    *,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Decode array or packed token ids into each row's id, raw ``decoded`` bytes and ``text``.

    A null sequence decodes to empty output; a null or unknown token id decodes to U+FFFD. If a
    sequence starts or ends mid-character, ``decoded`` keeps the partial bytes and ``text``
    replaces them with U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(_PickleByValue(tokenizer))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            if pa.types.is_list(tokens.type):
                ids = tokens.values.fill_null(-1).to_numpy()
                bounds = tokens.offsets.to_numpy()
            else:
                ids, bounds = unpack(tokens, PACKED_ID_DTYPE)
            yield pa.record_batch(
                {"id": batch["id"], "decoded": tokenizer_bc.value.decode(ids, bounds)}
            )

    input_df = df.select(
        *aliased_exprs(id=quoted(id_column), tokens=quoted(tokens_column))
    )
    return input_df.mapInArrow(
        decode_batches, f"id {input_df.dtypes[0][1]}, decoded binary"
    ).selectExpr(
        f"id AS {quoted(id_column)}",
        "decoded",
        "make_valid_utf8(string(decoded)) AS text",
    )


class _PickleByValue:
    """Wrapper that unpickles to its value, even on executors that cannot import the value's class."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
