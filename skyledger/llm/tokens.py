"""Tokenize documents into chunks of token ids, using a ``tokenizers`` library tokenizer file."""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    slice_batches_by_size,
    split_words,
)
from skyledger.llm.rows import repartition_if_small
from skyledger.llm.shipping import broadcast_with_code

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
MOST_CACHED_WORDS = 2_000_000

_ENCODE_BATCH_SIZE = 1024
_WHITESPACE_PROBE = " It's  a\ttest,\nof 12 words .\r\n\nDone\x0b!\x0c(x) "


class CachingEncoder:
    """Text encoder that caches token ids per word if the tokenizer treats whitespace as a delimiter.

    Each worker reuses its encoder across tasks and clears the cache when it grows too large.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._ignores_spacing:
            ids, sizes = self._encode_each(texts.fill_null("").to_pylist())
            return ids, sizes_to_offsets(sizes)
        words = split_words(texts)
        cache_indices = self._entries_of(words.distinct)
        starts = self._bounds[cache_indices]
        sizes = (self._bounds[cache_indices + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        full_text_ids, _ = self._encode_each([_WHITESPACE_PROBE])
        return np.array_equal(
            full_text_ids, self._encode_each(_WHITESPACE_PROBE.split())[0]
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return (
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE, sizes.sum()),
            sizes,
        )

    def _entries_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and adding any cache misses."""
        if len(self._words) > MOST_CACHED_WORDS:
            self._forget()
        # Probe with the cached words so that the hash table is built on the smaller side.
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        missing = np.flatnonzero(cache_indices < 0)
        cache_indices[missing] = len(self._words) + np.arange(len(missing))
        new_words = distinct_words.take(missing)
        ids, sizes = self._encode_each(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.empty(0, TOKEN_ID_DTYPE)


def tokenize_documents(
    docs_df: DataFrame, tokenizer_path: str, most_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id`` and split into chunks of ``most_tokens``.

    Only documents over the limit are split, and the last chunk may be shorter. Each chunk has a
    zero-based ``piece`` index, the ``start`` offset of its ``ids`` in the document and their
    ``length``. Null or empty text produces only ``end_id``. Rows with null or duplicate ids are
    kept, because a data mix repeats documents intentionally. Other columns are ignored. Empty
    input produces empty output.

    The tokenizer file is read on the driver, and its size depends on the vocabulary.
    """
    if most_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_with_code(docs_df.sparkSession, CachingEncoder(tokenizer_json))
    texts_df = repartition_if_small(
        docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    return texts_df.mapInArrow(
        partial(_tokenize_batches, encoder, most_tokens, end_id), PIECE_SCHEMA
    )


def _tokenize_batches(
    encoder: Broadcast, most_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        ids, doc_offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        sizes = np.diff(doc_offsets) + 1
        chunk_counts = -(-sizes // most_tokens)
        row_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(
            sizes[row_indices] - chunk_indices * most_tokens, most_tokens
        )
        byte_offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * most_tokens,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
